"""cubewright: turn statistical data cubes into analysis-ready tables on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms and Spark
connectors that ingest population-statistics cube slices (landed API
responses, delivered cube files, queue messages, SQL tables), select and total
their dimensions, flatten and pivot cells, merge indicators into one integer
panel, publish the panel as JSON records or queue messages, and compute the
yearly population report and its chart series.

Modules:

- ``functions``  column expressions (strict integer parsing, BOM removal, checks)
- ``operators``  reusable transforms over cubes, responses, panels and reports
- ``sources``    declared-schema readers and writers (Parquet, JSON, JDBC,
                 statistics API, queue)
- ``plans``      end-to-end jobs, one per query, taking ``(spark, tables_dir)``
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
