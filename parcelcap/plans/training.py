"""The training set of the duration model and its vocabularies.

Training shifts lose every repeated courier day, are summed per area-day,
and the area-days must carry more than the volume floor and pass two global
interquartile passes: seconds per parcel, then total seconds with fences
recomputed on the survivors. The vocabularies are fitted before the floor
and the outlier passes, so an area with no surviving training row is still
known to the model.

The area-day table has at most one row per area and local date, so it is
bounded by the sector count times the look-back, whatever the item volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.cleaning import drop_repeated_keys, iqr_fences, iqr_filter

COURIER_DAY = ("date", "user_id")


def unrepeated_courier_days(training_shifts: DataFrame) -> DataFrame:
    return drop_repeated_keys(training_shifts, COURIER_DAY)


def area_day_totals(training_shifts: DataFrame) -> DataFrame:
    """Parcels and shift seconds per (date, area, day) over unrepeated
    training shifts; rows with a null key are dropped."""
    keys = ("date", "area", "day")
    kept = unrepeated_courier_days(training_shifts)
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.sum("deliveries_time").cast("long").alias("deliveries_time"),
    )


def busy_area_days(totals: DataFrame, config: RunConfig) -> DataFrame:
    return totals.filter(F.col("deliveries") > config.min_volume)


def rate() -> F.Column:
    """Seconds per parcel of an area-day."""
    return X.per_item("deliveries_time", "deliveries")


def rate_fences(busy: DataFrame, config: RunConfig) -> DataFrame:
    """Fences of the first pass: seconds per parcel over busy area-days."""
    return iqr_fences(busy.withColumn("_rate", rate()), "_rate", (), config.iqr_k)


def _outlier_passes(busy: DataFrame, config: RunConfig, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Survivors of pass 1 (seconds per parcel) and of pass 2 (total
    seconds, fences recomputed on the pass-1 survivors), each ``by`` group
    judged on its own."""
    with_rate = busy.withColumn("_rate", rate())
    pass1 = iqr_filter(with_rate, "_rate", by, config.iqr_k).drop("_rate")
    pass2 = iqr_filter(pass1, "deliveries_time", by, config.iqr_k)
    return pass1, pass2


def outlier_cascade(busy: DataFrame, config: RunConfig) -> DataFrame:
    """Busy area-days surviving pass 1 with ``passes_kept`` = 1, or both
    passes with ``passes_kept`` = 2."""
    pass1, pass2 = _outlier_passes(busy, config)
    survivors = pass2.select("date", "area", F.lit(2).alias("passes_kept"))
    return pass1.join(survivors, ["date", "area"], "left").select(
        "date", "area", "day", "deliveries", "deliveries_time",
        F.coalesce(F.col("passes_kept"), F.lit(1)).alias("passes_kept"),
    )


def training_set_from_totals(totals: DataFrame, config: RunConfig, by: Sequence[str] = ()) -> DataFrame:
    """Busy area-days that survive both outlier passes of their ``by`` group."""
    _, pass2 = _outlier_passes(busy_area_days(totals, config), config, by)
    return pass2.select(*by, "date", "area", "day", "deliveries", "deliveries_time")


def training_set(training_shifts: DataFrame, config: RunConfig) -> DataFrame:
    """Area-days the duration model learns from (may be empty)."""
    return training_set_from_totals(area_day_totals(training_shifts), config)


def fit_vocabulary(df: DataFrame, column: str, code: str = "code") -> DataFrame:
    """Sorted distinct values of ``column`` with 0-based codes in ascending
    code-point order.

    The distinct values are area-sized (at most one per sector code or
    weekday), so the ranking window over them is small.
    """
    values = df.select(column).filter(F.col(column).isNotNull()).distinct()
    w = Window.orderBy(F.col(column).cast("binary"))
    return values.select(column, (F.row_number().over(w) - 1).cast("int").alias(code))


def area_vocabulary(totals: DataFrame) -> DataFrame:
    return fit_vocabulary(totals, "area")


def weekday_vocabulary(totals: DataFrame) -> DataFrame:
    return fit_vocabulary(totals, "day")


def encode(df: DataFrame, vocabulary: DataFrame, column: str, code_column: str) -> DataFrame:
    """Attach the vocabulary code of ``column``; rows with unseen values are
    dropped (inner join against the area-sized vocabulary)."""
    vocab = vocabulary.select(F.col(column), F.col(vocabulary.columns[1]).alias(code_column))
    return df.join(vocab, column)


def decode(df: DataFrame, vocabulary: DataFrame, code_column: str, column: str) -> DataFrame:
    """Replace a code column by the vocabulary value it stands for."""
    vocab = vocabulary.select(F.col(vocabulary.columns[0]).alias(column), F.col(vocabulary.columns[1]).alias(code_column))
    return df.join(vocab, code_column).drop(code_column)


def area_rates(training_set_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Historical seconds per parcel of each area: its total seconds over
    its total parcels in the training set (of each ``by`` group)."""
    return training_set_df.groupBy(*by, "area").agg(
        X.per_item(F.sum("deliveries_time"), F.sum("deliveries")).alias("rate")
    )
