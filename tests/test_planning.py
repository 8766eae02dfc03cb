"""Risk of the published capacity, the week ahead, and timetable versions, each against a plain version."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from fractions import Fraction

import pandas as pd
from pyspark.sql import functions as F

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import demand, planning, replay
from parcelcap.plans import timetable_versions as versions
from parcelcap.schemas import REPORT
from parcelcap.sources.tables import load_tables

from conftest import assert_same_rows, source_dir


def plain_risk(report, shifts, share=Fraction(9, 10)):
    rows = []
    for area, day, _, _, available, most in report:
        own = [(d, s) for a, d, s in shifts if a == area and s > 0]
        fits = lambda n: sum(n * s <= Fraction(available) * d for d, s in own)
        safe = None
        if own:
            safe = 0
            while fits(safe + 1) >= share * len(own):
                safe += 1
        rows.append((area, day, len(own), fits(most), safe))
    return sorted(rows)


def test_capacity_risk_equals_trying_every_load(spark):
    shifts = [("A", 20 + i, 1000 + 371 * i % 9000) for i in range(40)] + [("B", 30, 9000)] * 9 + [("B", 30, 18000), ("B", 30, 0), ("C", 49, 4900)]
    report = [("A", "monday", 5, 1.0, 7200.5, 60), ("B", "monday", 5, 1.0, 9000.0, 30), ("C", "monday", 5, 1.0, 4900.0, 49), ("C", "friday", 5, 1.0, 0.0, 1), ("D", "monday", 5, 1.0, 100.0, -3)]
    got = planning.capacity_risk(spark.createDataFrame(report, REPORT), spark.createDataFrame(shifts, "area string, deliveries long, deliveries_time long"))
    assert got.columns == ["area", "day", "available_delivery_time", "max_shipping", "shifts", "in_time", "safe_shipping"]
    assert sorted((r.area, r.day, r.shifts, r.in_time, r.safe_shipping) for r in got.collect()) == plain_risk(report, shifts)


def test_safe_load_law_on_the_test_tables(spark):
    rows = jobs.capacity_risk(spark, source_dir("sf0.01")).where("shifts > 0").collect()
    assert rows
    for r in rows:
        assert (r.safe_shipping >= r.max_shipping) == (10 * r.in_time >= 9 * r.shifts)


def test_week_ahead_beats_the_mean_of_all_areas(spark):
    source = source_dir("sf0.01")
    got = jobs.week_ahead_couriers(spark, source).toPandas()
    volume = jobs.area_daily_volume(spark, source).toPandas()
    today = CFG.calendar.local_today
    volume = volume[volume["date"] < today]
    areas, tested = sorted(set(volume["area"])), today - dt.timedelta(days=7)
    assert sorted(zip(got["date"], got["area"])) == [(tested + dt.timedelta(days=n), a) for n in range(14) for a in areas]
    assert (got["expected_items"] >= 0).all() and got.loc[got["date"] >= today, "items"].isna().all()
    test = got[got["date"] < today]
    items = volume.set_index(["date", "area"])["items"].to_dict()
    assert [items.get(key, 0) for key in zip(test["date"], test["area"])] == test["items"].astype(int).tolist()
    before = volume[volume["date"] < tested]
    mean = before["items"].sum() / (len(areas) * ((tested - before["date"].min()).days))
    error = lambda expected: math.sqrt(((test["items"].astype(float) - expected) ** 2).mean())
    assert error(test["expected_items"]) < error(mean)
    # The forecast of the test week doesn't know that week.
    a, day = areas[0], tested + dt.timedelta(days=2)
    recent = before[before["date"] >= tested - dt.timedelta(days=28)]
    days = min(28, (tested - before["date"].min()).days)
    start = tested - dt.timedelta(days=days)
    same = [start + dt.timedelta(days=n) for n in range(days) if (start + dt.timedelta(days=n)).weekday() == day.weekday()]
    busy = (recent[recent["date"].isin(same)]["items"].sum() / len(same)) / (recent["items"].sum() / days)
    want = recent[recent["area"] == a]["items"].sum() / days * busy
    assert math.isclose(got[(got["date"] == day) & (got["area"] == a)]["expected_items"].iloc[0], want, rel_tol=1e-9)
    for r in got.itertuples():
        if not pd.isna(r.couriers):
            assert (r.couriers - 1) * r.max_shipping < r.expected_items <= r.couriers * r.max_shipping or r.expected_items == r.couriers == 0


def test_week_ahead_without_history(spark):
    none = spark.createDataFrame([], "date date, area string, items long")
    capacities = spark.createDataFrame([], "area string, day string, max_shipping long")
    assert planning.week_ahead_couriers(none, capacities, CFG).count() == 0
    new = spark.createDataFrame([(CFG.calendar.local_today - dt.timedelta(days=1), "A", 7)], none.schema)
    got = {r.date: r.expected_items for r in planning.week_ahead_couriers(new, capacities, CFG).collect()}
    assert len(got) == 14 and sum(v for d, v in got.items() if d < CFG.calendar.local_today) == 0 and got[CFG.calendar.local_today] == 7


def test_timetable_versions_night_by_night(spark):
    tables, path = load_tables(spark, source_dir("sf0.001")), f"{tempfile.mkdtemp(prefix='run-test-')}/versions"
    nights = [CFG.with_as_of(CFG.as_of - dt.timedelta(days=n)) for n in (20, 1, 0)]
    for config in nights:
        stepped = versions.timetable_history(spark, tables, path, config).toPandas()
    at_once = versions.timetable_history(spark, tables, f"{path}-at-once", CFG)
    assert_same_rows(stepped, at_once.toPandas())
    assert_same_rows(versions.timetable_history(spark, tables, path, CFG, rerun_from=CFG.as_of.date()).toPandas(), stepped)
    # A past run, repeated on what it saw, gives the backlog that the replay finds for it.
    day = CFG.as_of.date() - dt.timedelta(days=1)
    then = tables.replacing("item_timetable", versions.seen_by(at_once, day))
    again = demand.backlog_volume(demand.open_backlog(then, nights[1])).select("area", "deliveries").toPandas()
    replayed = replay.Runs(tables, CFG, day, day).backlog_volumes().select("area", "deliveries").toPandas()
    assert_same_rows(again, replayed)


def test_a_corrected_time_starts_a_version(spark):
    tables, path = load_tables(spark, source_dir("sf0.001")), f"{tempfile.mkdtemp(prefix='run-test-')}/versions"
    yesterday = CFG.with_as_of(CFG.as_of - dt.timedelta(days=1))
    before = versions.timetable_history(spark, tables, path, yesterday).where("valid_to is null and timestamp_delivery_complete is not null")
    item = before.agg(F.min("shipping_item_id")).first()[0]
    done = F.col("timestamp_delivery_complete")
    corrected = tables["item_timetable"].withColumn("timestamp_delivery_complete", F.when(F.col("shipping_item_id") == item, done - F.expr("interval 1 minute")).otherwise(done))
    after = versions.timetable_history(spark, tables.replacing("item_timetable", corrected), path, CFG)
    kept = after.where(F.col("shipping_item_id") == item).orderBy("valid_from").collect()
    assert kept[-1].valid_from == CFG.as_of.date() == kept[-2].valid_to
    assert kept[-2].timestamp_delivery_complete - kept[-1].timestamp_delivery_complete == dt.timedelta(minutes=1)
