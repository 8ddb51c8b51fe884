"""Run one job over a tables folder.

    python -m cubewright population_report /data/tables --show 20
    spark-submit --py-files cubewright.zip -m cubewright build_panel /data/tables --out /data/panel.parquet

``--out`` writes the job's result as Parquet (replacing the folder); without
it the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cubewright.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="cubewright", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cubewright-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
