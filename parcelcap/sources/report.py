"""The report sink: display formats and a table that is replaced as a whole.

The report is published as a table folder (Parquet, or CSV with a header)
with the spreadsheet header spelling that report consumers expect. Readers get
the previous report until the new one is complete, also when a run stops while
it computes or writes. An empty result still writes a table with the six columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap.plans.capacity import conform_report
from parcelcap.schemas import PUBLISHED_REPORT
from parcelcap.sources.published import current_folder, publish


def format_report(report: DataFrame) -> DataFrame:
    """Display copy of a report: the published header, whole numbers for
    volume, available seconds (half away from zero) and capacity, and at
    most eight decimals for seconds per parcel."""
    r = conform_report(report)
    return r.select(
        F.col("area").alias("Area"),
        F.col("day"),
        F.col("deliveries").cast("long").alias("deliveries"),
        F.round("predicted_time_per_delivery", 8).alias("predicted_time_per_delivery"),
        F.round("available_delivery_time", 0).cast("long").alias("available_delivery_time"),
        F.col("max_shipping").cast("long").alias("MAX_shipping"),
    )


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The report that is published at ``path``."""
    reader = spark.read.schema(PUBLISHED_REPORT)
    folder = current_folder(spark, path)
    return reader.option("header", "true").csv(folder) if fmt == "csv" else reader.parquet(folder)


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Publish ``report`` at ``path``, replacing the previous report, and
    return the rows read back from the written table."""
    publish(format_report(report).coalesce(1), path, fmt)
    return read_report(report.sparkSession, path, fmt)
