"""Replayed past runs must equal single runs over the tables as they were then."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import tables as made_tables
from conftest import assert_same_rows, source_dir
from parcelcap.config import RunConfig
from parcelcap.plans import facts as FX
from parcelcap.plans.replay import Runs, kept_reports, overload_lateness
from parcelcap.plans.run import DailyRun
from parcelcap.schemas import TIMETABLE_TIMES
from parcelcap.sources.tables import Tables, load_tables

LOOSE = RunConfig(min_volume=0, min_items=2, max_seconds_per_item=10**6)


@pytest.fixture(scope="module")
def late_tables(spark):
    """Small source tables in which, made up for this test, many times were recorded days late."""
    tables = dict(load_tables(spark, source_dir("sf0.001")))
    late = {FX.COMPLETION: (4, 1), FX.BOX_ASSIGNED: (5, 2), FX.INCOMPLETE: (6, 3)}
    timetable = tables["item_timetable"]
    for name, (share, days) in late.items():
        chosen = F.pmod(F.xxhash64("shipping_item_id", F.lit(name)), F.lit(share)) == 0
        source = FX.COMPLETION if name == FX.INCOMPLETE else name
        timetable = timetable.withColumn(name, F.when(chosen, F.col(source) + F.lit(dt.timedelta(days=days))).otherwise(F.col(name)))
    tables["item_timetable"] = timetable
    return tables


def as_seen(tables: dict, as_of: dt.datetime) -> Tables:
    seen = [
        F.col("shipping_item_id"), F.col(FX.CREATED),
        *(F.when(F.col(name) <= FX.ntz(as_of), F.col(name)).alias(name) for name in TIMETABLE_TIMES if name != FX.CREATED),
    ]
    return Tables.from_frames(tables | {"item_timetable": tables["item_timetable"].where(F.col(FX.CREATED) <= FX.ntz(as_of)).select(*seen)})


def test_replayed_reports_equal_single_runs(spark, late_tables):
    first, last = dt.date(2024, 5, 29), dt.date(2024, 6, 2)
    replayed = Runs(Tables.from_frames(late_tables), LOOSE, first, last).reports().toPandas()
    assert len(replayed)
    for day in (first, dt.date(2024, 5, 31), last):
        as_of = dt.datetime.combine(day, dt.time(3, 10))
        config = dataclasses.replace(LOOSE, as_of=as_of, active_statuses=(*LOOSE.active_statuses, "COMPLETED"))
        single = DailyRun(as_seen(late_tables, as_of), config).ratio_report.toPandas()
        assert_same_rows(replayed[replayed.run_date == day].drop(columns="run_date"), single)


def test_kept_reports_resume_and_replace_their_dates(spark, late_tables, tmp_path):
    tables, path = Tables.from_frames(late_tables), str(tmp_path / "reports")
    early = LOOSE.with_as_of(dt.datetime(2024, 5, 30, 3, 10))
    before = kept_reports(spark, tables, path, early).toPandas()
    assert len(before) and before.run_date.max() <= dt.date(2024, 5, 30)
    later = LOOSE.with_as_of(dt.datetime(2024, 6, 1, 3, 10))
    after = kept_reports(spark, tables, path, later).toPandas()
    assert_same_rows(after[after.run_date <= dt.date(2024, 5, 30)], before)
    assert after.run_date.max() > dt.date(2024, 5, 30)
    # Without open items the rerun has no rows, and the old ones of its dates go.
    none = Tables.from_frames(late_tables | {"shipping_item": late_tables["shipping_item"].limit(0)})
    cleared = kept_reports(spark, none, path, later, rerun_from=dt.date(2024, 5, 31)).toPandas()
    assert_same_rows(cleared, before)


def test_loads_are_judged_by_the_capacity_of_their_day(spark):
    left = dt.datetime(2024, 5, 20, 9)  # 18:00 local
    done = {1: 1, 2: 1, 3: 7, 4: 1, 5: 1}  # item 3 comes after local midnight
    tables = made_tables(
        spark,
        location_sector=[(1, "A1", 1)],
        shipping_container=[(1, 7, "BLUE"), (2, 8, "BLUE"), (3, None, "BLUE")],
        shipping_item=[(i, f"u{i}", None, 1, box, 1, None, None) for i, box in ((1, 1), (2, 1), (3, 1), (4, 2), (5, 3))],
        item_timetable=[(i, left, left, left, left + dt.timedelta(hours=h), left if i == 2 else None) for i, h in done.items()],
    )
    reports = spark.createDataFrame([(dt.date(2024, 5, 20), "A", 2), (dt.date(2024, 5, 21), "A", 9)], "run_date date, area string, max_shipping long")
    got = {tuple(row) for row in overload_lateness(reports, tables, RunConfig()).collect()}
    assert got == {("A", True, 1, 3, 1, 1 / 3), ("A", False, 1, 1, 1, 1.0)}


def test_joins_move_no_times_that_only_date_an_item(spark):
    runs = Runs(load_tables(spark, source_dir("sf0.001")), RunConfig(), dt.date(2024, 5, 1), dt.date(2024, 6, 3))
    unneeded = [
        (runs.area_day_totals(), ("timestamp_created", "timestamp_delivery_incomplete")),
        (runs.backlog_volumes(), ("timestamp_created", "timestamp_delivery_complete")),
    ]
    for result, times in unneeded:
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        moved = [line for line in plan.splitlines() if "Aggregate [shipping_item_id" in line]
        assert moved and not any(time in line for time in times for line in moved)
