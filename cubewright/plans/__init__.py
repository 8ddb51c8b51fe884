"""End-to-end jobs, one per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(panels, queues, serving tables) put their output under the session's shared
checkpoint folder unless given a path.
"""

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL (DuckDB dialect) that states what a query returns, for tests."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
