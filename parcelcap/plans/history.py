"""Incremental and replayed runs over dated tables.

* The training-shift history is a table partitioned by local date. Each date
  keeps a digest of the timetable rows it was computed from. A nightly run
  compares the digests with today's timetable and computes just the dates that
  are new or differ, so completions that arrive late are taken in. It replaces
  exactly those partitions (dynamic partition overwrite): a rerun replaces and
  never duplicates, even with an empty result, and a stopped run resumes
  without a gap.
* The availability-profile backfill replays many nightly runs in one job:
  every availability shift is computed once and expanded to the runs whose
  look-back contains its date, and the per-run fences and medians are
  grouped by run date. Each run date is its own partition.

Shift rules only look inside one courier day, so a shift of date D is the
same in every run whose look-back holds D; only the per-area fences and
medians depend on the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.cleaning import drop_repeated_keys, iqr_filter
from parcelcap.plans import facts as FX
from parcelcap.plans import shifts
from parcelcap.schemas import AVAILABILITY_PROFILE, SOURCE_SCHEMAS, TRAINING_SHIFTS
from parcelcap.session import checkpointed
from parcelcap.sources.tables import Tables


#: Tasks that write one date of a table with many rows. Adaptive execution puts small ones together.
SPREAD = 64


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def dates_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def write_dates(df: DataFrame, path: str, column: str, dates: Mapping[dt.date, str | None], spread_by: str | None = None) -> None:
    """Replace the partitions of the given dates; each may have a digest of what it was computed from.

    A date is written by one task, or by up to ``SPREAD`` if its rows are many and
    ``spread_by`` names a column that tells them apart.

    Each date also gets one row with ``finished`` set and its digest. It makes
    a date without results replace its earlier ones, and it records which dates
    are complete: a partition appears with its record or not at all.
    """
    records = df.sparkSession.createDataFrame(
        [(day, True, digest) for day, digest in dates.items()], f"{column} date, finished boolean, digest string"
    )
    rows = df.withColumn("finished", F.lit(False)).unionByName(records, allowMissingColumns=True)
    (
        checkpointed(rows.repartition(column, *([F.pmod(F.xxhash64(spread_by), F.lit(SPREAD))] if spread_by else [])))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", "5000000")
        .partitionBy(column)
        .parquet(path)
    )


def _digest(df: DataFrame) -> list[F.Column]:
    """Aggregates that tell the rows of a group apart from any other rows, in any order."""
    # The hash skips nulls, so it also takes in where they are.
    hashed = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    return [F.count(F.lit(1)).alias("rows"), F.bit_xor(hashed).alias("hashes")]


def departure_digests(tables: Tables, config: RunConfig) -> dict[dt.date, str]:
    """A digest of every local departure date's timetable rows and of the sector table.

    The timetable is summed up in each task, so one short row per date is
    shuffled. The sector table is small and its rules apply to all dates.
    """
    sectors = tables["location_sector"].select("id", "allowed", "code")
    lookup = sectors.agg(*_digest(sectors)).first()
    timetable = tables["item_timetable"].where(F.col(FX.DEPARTURE).isNotNull()).select(*SOURCE_SCHEMAS["item_timetable"].fieldNames())
    date = X.local_date(FX.DEPARTURE, config.utc_offset_hours)
    return {
        row["date"]: f"{row['rows']}:{row['hashes']}:{lookup['rows']}:{lookup['hashes']}"
        for row in timetable.groupBy(date.alias("date")).agg(*_digest(timetable)).collect()
    }


def departing_on(tables: Tables, dates: Collection[dt.date], config: RunConfig) -> Tables:
    """The tables with only the timetable rows that left on ``dates``; each run of dates is one range of the stored column."""
    starts = [day for day in dates if day - dt.timedelta(days=1) not in dates]
    ends = [day for day in dates if day + dt.timedelta(days=1) not in dates]
    bounds = [config.calendar.local_date_bounds_utc(*ends_of) for ends_of in zip(sorted(starts), sorted(ends))]
    wanted = reduce(or_, [(F.col(FX.DEPARTURE) >= FX.ntz(a)) & (F.col(FX.DEPARTURE) < FX.ntz(b)) for a, b in bounds])
    return tables.replacing("item_timetable", tables["item_timetable"].where(wanted))


def first_unfinished(existing: DataFrame | None, column: str, first: dt.date, last: dt.date) -> dt.date:
    """The earliest date from ``first`` on that has no record; the day after ``last`` if all have one."""
    finished = set() if existing is None else {r[0] for r in existing.where("finished").select(F.col(column).cast("date")).distinct().collect()}
    day = first
    while day <= last and day in finished:
        day += dt.timedelta(days=1)
    return day


def changed_dates(now: Mapping[dt.date, str], kept: Mapping[dt.date, str], through: dt.date) -> dict[dt.date, str | None]:
    """Dates up to ``through`` whose digest isn't the kept one, with today's; null for a date without rows."""
    known = [*now, *kept]
    dates = dates_between(min(known), through) if known else []
    return {day: now.get(day) for day in dates if day not in kept or kept[day] != now.get(day)}


def shift_history_upsert(
    spark: SparkSession,
    tables: Tables,
    path: str,
    through: dt.date,
    config: RunConfig,
    rerun_from: dt.date | None = None,
) -> DataFrame:
    """Bring the dated training-shift history at ``path`` up to ``through``.

    Dates that are new, or whose timetable rows have changed since they were
    computed, are computed in one job and merged by replacing their partitions.
    Corrected items or containers don't show in the timetable; ``rerun_from``
    computes all dates from there on. Returns the table up to ``through``.
    """
    existing = read_existing(spark, path)
    kept = {} if existing is None else {
        r["date"]: r["digest"] for r in existing.where("finished").select(F.col("date").cast("date").alias("date"), "digest").collect()
    }
    if rerun_from is not None:
        kept = {day: digest if day < rerun_from else "" for day, digest in kept.items()}
    stale = changed_dates(departure_digests(tables, config), kept, through)
    if stale:
        rows = shifts.training_shifts(departing_on(tables, stale, config), config.for_departure_dates(min(stale), max(stale)))
        write_dates(rows, path, "date", stale)
    table = read_existing(spark, path)
    if table is None:
        return spark.createDataFrame([], TRAINING_SHIFTS)
    shown = table.where("not finished").where(F.col("date") <= F.lit(through))
    return shown.select(*[F.col(f.name).cast(f.dataType) for f in TRAINING_SHIFTS.fields])


def availability_profile_backfill(
    spark: SparkSession,
    tables: Tables,
    path: str,
    first_run: dt.date,
    last_run: dt.date,
    config: RunConfig,
) -> DataFrame:
    """Profiles of the nightly runs dated ``first_run..last_run`` (each at
    03:10 UTC of its date, as ``config.as_of``'s clock time), written one
    partition per run date. Returns the table restricted to those runs."""
    days = config.lookback_days
    window_first = first_run - dt.timedelta(days=days)
    avail = shifts.availability_shifts(tables, config.for_departure_dates(window_first, last_run))
    unrepeated = drop_repeated_keys(avail, ("date", "user_id"))
    runs = F.sequence(
        F.greatest(F.col("date"), F.lit(first_run)),
        F.least(F.date_add(F.col("date"), days), F.lit(last_run)),
    )
    per_run = unrepeated.withColumn("run_date", F.explode(runs))
    kept = iqr_filter(per_run, "available_delivery_time", ("run_date", "area"), config.iqr_k)
    profile = kept.groupBy("run_date", "area", "day").agg(
        F.median(F.col("available_delivery_time").cast("double")).alias("available_delivery_time")
    )
    write_dates(profile, path, "run_date", dict.fromkeys(dates_between(first_run, last_run)))
    table = spark.read.parquet(path).where("not finished").filter(F.col("run_date").between(F.lit(first_run), F.lit(last_run)))
    return table.select(
        F.col("run_date").cast("date"), *[F.col(f.name).cast(f.dataType) for f in AVAILABILITY_PROFILE.fields]
    )
