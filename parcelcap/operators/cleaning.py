"""Group-level cleaning operators: repeat removal, single-area courier days
and interquartile outlier fences.

Quartiles are exact and linearly interpolated (value at position
``(n - 1) p`` of the sorted values), computed with Spark's ``percentile``
aggregate. That aggregate keeps one counter per distinct value and merges
partial counters across tasks, so a large group costs memory in its number
of distinct values, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row whose key occurs more than once (all copies go).

    Rows with a null in any key column stay, as a null never equals another
    key. This is not ``dropDuplicates``: no copy of a repeated key survives.
    """
    w = Window.partitionBy(*keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    n = F.count(F.lit(1)).over(w)
    return df.withColumn("_key_rows", n).filter(any_null | (F.col("_key_rows") == 1)).drop("_key_rows")


def single_area_groups(df: DataFrame, by: Sequence[str] = ("date", "user_id"), area: str = "area") -> DataFrame:
    """Keep rows whose ``by`` group has exactly one distinct non-null area.

    Rows with a null in a ``by`` column are dropped. One stray group in a
    second area removes every group of that courier day.
    """
    w = Window.partitionBy(*by)
    lo = F.min(area).over(w)
    hi = F.max(area).over(w)
    keyed = F.lit(True)
    for k in by:
        keyed = keyed & F.col(k).isNotNull()
    return (
        df.withColumn("_area_lo", lo)
        .withColumn("_area_hi", hi)
        .filter(keyed & F.col("_area_lo").isNotNull() & (F.col("_area_lo") == F.col("_area_hi")))
        .drop("_area_lo", "_area_hi")
    )


def iqr_fences(df: DataFrame, value: str | Column, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Exact quartiles and fences of ``value``, per ``by`` group or overall.

    Columns: ``by``..., ``n``, ``q1``, ``q3``, ``lower`` = q1 - k IQR,
    ``upper`` = q3 + k IQR. Without groups the result is one row, with
    ``n`` = 0 and null quartiles when ``df`` is empty. Null values are
    ignored.
    """
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    aggs = [
        F.count(v).alias("n"),
        F.percentile(v, [0.25, 0.75]).alias("_q"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    q1 = F.col("_q")[0]
    q3 = F.col("_q")[1]
    return grouped.select(
        *by,
        F.col("n"),
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def within_fences(df: DataFrame, value: str | Column, fences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies inside its group's fences, inclusive.

    A semi join against the fence rows (one per group, or a single row):
    nothing from ``fences`` is added and no row is repeated. A null value
    fails. Without ``by`` there is one fence row, which is broadcast; with it
    the planner picks the join from the sizes it sees.
    """
    v = F.col(value) if isinstance(value, str) else value
    f = fences.select(
        *[F.col(b).alias(f"_f_{b}") for b in by], F.col("lower").alias("_f_lower"), F.col("upper").alias("_f_upper")
    )
    cond = v.cast("double").between(F.col("_f_lower"), F.col("_f_upper"))
    for b in by:
        cond = (F.col(b) == F.col(f"_f_{b}")) & cond
    return df.join(f if by else F.broadcast(f), cond, "left_semi")


def iqr_filter(df: DataFrame, value: str | Column, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Keep rows inside the interquartile fences of their group (or of all
    rows when ``by`` is empty). A single row or all-equal values all stay."""
    return within_fences(df, value, iqr_fences(df, value, by, k), by)
