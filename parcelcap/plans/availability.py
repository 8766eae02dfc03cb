"""Typical available delivery time per area and weekday.

Availability shifts lose every repeated courier day; the rest are kept
inside their area's interquartile fences (weekdays pooled) and the profile
is the exact median per area and weekday.

Available seconds are whole numbers between 0 and 86,400, so the exact
quantile aggregates hold at most 86,401 counters per group however many
shifts an area has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.cleaning import drop_repeated_keys, iqr_filter

VALUE = "available_delivery_time"


def availability_outlier_filter(availability_shifts: DataFrame, config: RunConfig) -> DataFrame:
    """Unrepeated availability shifts inside their area's fences; the
    courier column is dropped and null values fail."""
    unrepeated = drop_repeated_keys(availability_shifts, ("date", "user_id"))
    numeric = unrepeated.withColumn(VALUE, X.to_number(VALUE).cast("long"))
    kept = iqr_filter(numeric, VALUE, ("area",), config.iqr_k)
    return kept.select("date", VALUE, "area", "day", "deliveries")


def median_available_time(filtered: DataFrame) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per
    (area, day), with the number of shifts."""
    return filtered.groupBy("area", "day").agg(
        F.median(F.col(VALUE).cast("double")).alias(VALUE),
        F.count(F.lit(1)).alias("n"),
    )


def availability_profile(availability_shifts: DataFrame, config: RunConfig) -> DataFrame:
    """One row per (area, day) with a kept shift: the median available seconds."""
    return median_available_time(availability_outlier_filter(availability_shifts, config)).select(
        "area", "day", VALUE
    )
