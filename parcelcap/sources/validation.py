"""Ingest checks of the source tables, with a quarantine of failing rows.

Every table is read with its declared schema (a type mismatch fails the
read). Each check selects the failing rows of one table; they are written,
labelled with the check, to ``<quarantine>/<table>`` partitioned by check,
and the counts are read back from that table. Checks on one column carry
its name, as ``bad_json:shop_order.metadata``. A quarantined row is a
distinct row with ``copies``, the number of failing rows it stands for
(for exact repeats, its extra copies). Only failing rows are shuffled whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.operators.joins import checked_broadcast
from parcelcap.schemas import SOURCE_SCHEMAS
from parcelcap.session import checkpointed
from parcelcap.sources.tables import Tables

JSON_COLUMNS = {"shop_order": ("metadata",), "dispatch": ("sector_list",)}

# (table, column) -> (referenced table, referenced key)
REFERENCES = {
    ("shipping_item", "designated_sector_id"): ("location_sector", "id"),
    ("shipping_item", "order_id"): ("shop_order", "id"),
    ("shipping_item", "shipping_container_id"): ("shipping_container", "id"),
    ("shop_order", "shop_id"): ("shop", "id"),
    ("dispatch", "schedule_id"): ("dispatch_schedule", "id"),
}


def check_names(table: str) -> list[str]:
    names = ["null_key", "repeated_key", "exact_repeat"]
    names += [f"bad_json:{table}.{c}" for c in JSON_COLUMNS.get(table, ())]
    names += [f"dangling_ref:{t}.{c}" for (t, c) in REFERENCES if t == table]
    return names


def _grouped(df: DataFrame) -> DataFrame:
    """Distinct rows with ``copies``. Copies collapse in each task, and the rest is dealt by whole rows, not by key."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def failing_rows(tables: Tables, table: str) -> DataFrame:
    """All failing rows of ``table`` with ``check_name`` and ``copies``.

    Keys and references are counted first, by their values alone. Only the rows
    that such a count names are then fetched, and null keys and invalid JSON are
    found where they lie. So rows that pass are never shuffled.
    """
    df = tables[table]
    key = df.columns[0]
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = checkpointed(keys.where("rows > 1").select(key))
    # Equal rows have equal keys, so these are the only ones that can repeat exactly.
    alike = _grouped(df.where(F.col(key).isNull()).unionByName(df.join(checked_broadcast(repeated), key, "left_semi")))
    check = lambda name, copies: F.struct(copies.alias("copies"), name.alias("check_name"))
    checks = F.array(
        check(F.when(F.col(key).isNull(), "null_key").otherwise("repeated_key"), F.col("copies")),
        check(F.lit("exact_repeat"), F.col("copies") - 1),
    )
    parts = [alike.select(*df.columns, F.inline(F.filter(checks, lambda c: c["copies"] > 0)))]
    for c in JSON_COLUMNS.get(table, ()):
        parts.append(_grouped(df.where(~X.valid_json(c))).withColumn("check_name", F.lit(f"bad_json:{table}.{c}")))
    for (t, c), (ref_table, ref_key) in REFERENCES.items():
        if t == table:
            known = tables[ref_table].select(F.col(ref_key).alias(c))
            missing = checkpointed(df.where(F.col(c).isNotNull()).select(c).distinct().join(known, c, "left_anti"))
            dangling = _grouped(df.join(checked_broadcast(missing), c, "left_semi").select(*df.columns))
            parts.append(dangling.withColumn("check_name", F.lit(f"dangling_ref:{t}.{c}")))
    return reduce(DataFrame.unionByName, parts)


def _check_table(spark: SparkSession, tables: Tables, table: str, quarantine: str) -> list[tuple]:
    path = f"{quarantine.rstrip('/')}/{table}"
    failing = failing_rows(tables, table)
    failing.write.mode("overwrite").partitionBy("check_name").parquet(path)
    # Read with the known schema: a table with no failing rows has no files.
    written = spark.read.schema(failing.schema).parquet(path)
    counts = {
        r["check_name"]: int(r["failing_rows"])
        for r in written.groupBy("check_name").agg(F.sum("copies").alias("failing_rows")).collect()
    }
    rows_read = tables[table].count()
    return [(table, name, counts.get(name, 0), rows_read) for name in check_names(table)]


def source_ingest_validation(
    spark: SparkSession, tables: Tables, quarantine: str, parallel_tables: int = 4
) -> DataFrame:
    """Per table and check: failing rows and rows read. Failing rows are
    written to ``<quarantine>/<table>/check_name=<check>/``.

    Each table costs one write of its failing rows and one row count; the
    per-check totals (a few numbers per table) are then read back from the
    quarantine. Tables are checked as concurrent Spark jobs, so the small
    lookup tables share the cluster with the large ones instead of waiting.
    """
    names = list(SOURCE_SCHEMAS)
    for name in names:
        tables[name]
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        parts = list(pool.map(lambda t: _check_table(spark, tables, t, quarantine), names))
    result = [row for part in parts for row in part]
    return spark.createDataFrame(
        result, "table_name STRING, check_name STRING, failing_rows BIGINT, rows_read BIGINT"
    )


def timetable_dedup_quarantine(timetable: DataFrame, quarantine: str) -> DataFrame:
    """One timetable row per item; the extra copies of repeated rows are
    written with their count to ``quarantine``.

    One aggregation per item id serves both outputs; it is checkpointed so
    the quarantine write and the returned rows share one computation.
    """
    cols = [c for c in timetable.columns if c != "shipping_item_id"]
    per_item = timetable.groupBy("shipping_item_id").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in cols],
        F.count(F.lit(1)).alias("_rows"),
    )
    saved = checkpointed(per_item)
    extra = saved.filter(F.col("_rows") > 1).select(
        "shipping_item_id", *cols, (F.col("_rows") - 1).cast("long").alias("extra_copies")
    )
    extra.write.mode("overwrite").parquet(quarantine)
    return saved.select("shipping_item_id", *cols)
