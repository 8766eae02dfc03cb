"""Exact, reproducible row selection without a single-task sort.

Rows are ordered by a seeded hash of their key columns (ties broken by the
keys). The top bits of the hash pick one of ``buckets`` buckets, so bucket
order agrees with hash order; each bucket is ranked on its own, and
per-bucket row counts (one small row per bucket) give every bucket's
offset. The result depends only on the rows and the seed, never on
partitioning, input order or the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def hash_ranked(df: DataFrame, keys: Sequence[str], seed: int, buckets: int = 64) -> DataFrame:
    """Add ``_rank`` (1-based position in the seeded hash order) and
    ``_total`` (row count) to every row."""
    bits = max(0, (buckets - 1).bit_length())
    h = seeded_hash(keys, seed)
    # Flipping the sign bit turns signed order into unsigned order, so the
    # top bits rise with the hash.
    unsigned = F.col("_hash").bitwiseXOR(F.lit(-(2**63)))
    bucket = F.shiftrightunsigned(unsigned, 64 - bits) if bits else F.lit(0)
    hashed = df.withColumn("_hash", h).withColumn("_bucket", bucket)
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the prefix sum runs over at most `buckets` rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_bucket").orderBy("_hash", *keys)
    return (
        hashed.join(F.broadcast(offsets), "_bucket")
        .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
        .drop("_hash", "_bucket", "_offset")
    )


def holdout_assignment(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int, buckets: int = 64
) -> DataFrame:
    """Add boolean ``holdout``: exactly ceil(fraction * n) rows are true,
    chosen at random by the seeded hash of ``keys`` (which must identify a
    row)."""
    ratio = Fraction(fraction).limit_denominator(10_000)
    ranked = hash_ranked(df, keys, seed, buckets)
    # ceil(n * p / q) in integers; a float product can land just above a whole number.
    k = F.floor((F.col("_total") * ratio.numerator + (ratio.denominator - 1)) / ratio.denominator)
    return ranked.withColumn("holdout", F.col("_rank") <= k).drop("_rank", "_total")


def placed_within(df: DataFrame, group: str, key: str, buckets: int = 1024) -> DataFrame:
    """Add ``place``: a 0-based number without gaps inside each ``group``.

    ``key`` identifies a row. A group of any size is numbered in buckets of its
    keys' hash, so no task has to hold it whole.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        dealt.join(offsets, [group, "_bucket"])
        .withColumn("place", F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_bucket", "_offset")
    )


def positioned(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 1-based rank of each row in ascending ``order``
    (which should identify a row).

    Rows are range-partitioned on ``order`` and the partition assignment is
    checkpointed, so the per-partition counts (one row per partition) and
    the per-partition row numbers are computed from the same split. No task
    holds more than one range partition.
    """
    from parcelcap.session import checkpointed

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_part", "_offset")
    )
