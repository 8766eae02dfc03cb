"""Every version of an item's timetable row that a nightly run saw.

Source tables hold only the present state, so a past run can't be repeated on
them once times have been added or corrected. This table can: it is partitioned
by the run that first saw a version, and a new run only adds its own partition.
A version ends where the item's next one starts, so nothing that was written has
to be touched again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcap.config import RunConfig
from parcelcap.plans import facts as FX
from parcelcap.plans.history import dates_between, first_unfinished, read_existing, write_dates
from parcelcap.plans.replay import Runs, earliest_run
from parcelcap.schemas import TIMETABLE_TIMES
from parcelcap.sources.tables import Tables

ITEM = "shipping_item_id"


def new_versions(runs: Runs, kept: DataFrame | None) -> DataFrame:
    """Versions that start with one of ``runs``, each with its times as that run saw them.

    A time is known from the first run after it on, and not before the row was
    created. The first of the runs is compared with the newest ``kept`` version
    of each item, so it also takes in corrected times.
    """
    created = runs.seeing(FX.CREATED)
    known_from = {name: F.greatest(created, runs.seeing(name)) for name in TIMETABLE_TIMES}
    starts = F.array_distinct(F.array(*(F.greatest(day, F.lit(runs.first)) for day in known_from.values())))
    rows = FX.unique_timetable(runs.tables["item_timetable"]).withColumn("valid_from", F.explode(starts)).where(F.col("valid_from") <= F.lit(runs.last))
    seen = rows.select(ITEM, "valid_from", *(F.when(day <= F.col("valid_from"), F.col(name)).alias(name) for name, day in known_from.items()))
    if kept is None:
        return seen
    newest = kept.groupBy(ITEM).agg(F.max_by(F.struct(*TIMETABLE_TIMES), "valid_from").alias("before"))
    same = (F.col("valid_from") == F.lit(runs.first)) & F.col("before").eqNullSafe(F.struct(*TIMETABLE_TIMES))
    return seen.join(newest, ITEM, "left").where(~same).drop("before")


def timetable_history(
    spark: SparkSession, tables: Tables, path: str, config: RunConfig, rerun_from: dt.date | None = None
) -> DataFrame:
    """The versions kept at ``path``, brought up to the run at ``config.as_of``, each with the
    run that ended it (null for the newest). Only runs that are not finished, or those from
    ``rerun_from`` on, are computed."""
    last = config.as_of.date()
    existing = read_existing(spark, path)
    start = rerun_from or first_unfinished(existing, "valid_from", earliest_run(tables) or last, last)
    if start <= last:
        kept = None if existing is None else existing.where("not finished").where(F.col("valid_from") < F.lit(start))
        write_dates(new_versions(Runs(tables, config, start, last), kept), path, "valid_from", dict.fromkeys(dates_between(start, last)), ITEM)
    versions = spark.read.parquet(path).where("not finished").where(F.col("valid_from") <= F.lit(last))
    next_start = F.lead("valid_from").over(Window.partitionBy(ITEM).orderBy("valid_from"))
    return versions.select(ITEM, F.col("valid_from").cast("date").alias("valid_from"), next_start.cast("date").alias("valid_to"), *TIMETABLE_TIMES)


def seen_by(history: DataFrame, run_date: dt.date) -> DataFrame:
    """The timetable that the run of a past date saw. In place of today's, it lets any job repeat that run."""
    day = F.lit(run_date)
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.where(valid).select(ITEM, *TIMETABLE_TIMES)
