"""The yearly population report kept current while serving rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cubewright.operators.report import population_report, sort_by_year
from cubewright.session import job_dir
from cubewright.streaming.sources import read_landing
from cubewright.streaming.triggers import trigger


def start_report_stream(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running male/female totals per year; the whole (small) report is rewritten each batch.

    The running sums live in the stream's state store; the report has one row
    per year, so complete mode keeps the output bounded by the year domain.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = population_report(stream).writeStream.outputMode("complete").foreachBatch(write)
    return trigger(writer.option("checkpointLocation", checkpoint), once).start()


def population_report_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the serving table into the yearly report; return the final report."""
    base = out or job_dir(spark, "population_report_stream", fresh=True)
    stream = read_landing(spark, tables_dir, "population_data", files="population_data.parquet")
    start_report_stream(stream, f"{base}/report", f"{base}/checkpoint").awaitTermination()
    schema = "year bigint, male_population bigint, female_population bigint"
    return sort_by_year(spark.read.schema(schema).parquet(f"{base}/report"))
