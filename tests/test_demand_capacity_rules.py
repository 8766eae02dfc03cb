"""Roster, backlog and capacity rules on hand-made rows (invented data)."""

from __future__ import annotations

import datetime as dt

from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import capacity, demand
from parcelcap.schemas import REPORT

from builders import tables

TODAY = dt.date(2024, 6, 3)
AS_OF = dt.datetime(2024, 6, 3, 3, 10)


def test_backlog_window_shops_and_deferral(spark):
    items = [(i, f"u{i}", None, 1, None, 10 + i, None, None) for i in range(1, 9)]
    # Order 16 has no row: item 6 has no order.
    orders = [
        (11, 5, "{}"), (12, 5, "{}"), (13, 1, "{}"), (14, 5, '{"delivery_date": "20240604"}'),
        (15, 5, '{"delivery_date": 20240604}'), (17, 5, '{"delivery_date": "2024-06-04"}'),
        (18, 5, '{"delivery_date": "2024'),
    ]
    created = {1: AS_OF - dt.timedelta(hours=72), 2: AS_OF - dt.timedelta(hours=72, seconds=1)}
    tt = [(i, created.get(i, AS_OF - dt.timedelta(hours=1)), None, None, None, None) for i in range(1, 9)]
    t = tables(spark, shipping_item=items, shop_order=orders, shop=[(1, "s1"), (5, "s5")], item_timetable=tt,
               location_sector=[(1, "A1", 1)])
    got = sorted(r.id for r in demand.open_items(t, CFG).collect())
    assert got == [1, 7, 8]
    recent = sorted(r.id for r in demand.recent_open_items(t, CFG).collect())
    assert recent == [1, 4, 5, 7, 8]
    backlog = demand.open_backlog(t, CFG).collect()
    assert {(r.area, r.day) for r in backlog} == {("A", "monday")}


def test_completed_items_leave_the_backlog_but_failed_ones_stay(spark):
    items = [(1, "u1", None, None, None, 11, None, None), (2, "u2", None, None, None, 11, None, None)]
    tt = [(1, AS_OF - dt.timedelta(hours=3), None, None, AS_OF, None),
          (2, AS_OF - dt.timedelta(hours=3), None, AS_OF, None, AS_OF)]
    t = tables(spark, shipping_item=items, shop_order=[(11, 5, None)], shop=[(5, "s")], item_timetable=tt)
    rows = demand.open_backlog(t, CFG).collect()
    assert [(r.uuid, r.area) for r in rows] == [("u2", None)]
    assert demand.backlog_volume(demand.open_backlog(t, CFG)).count() == 0


def _roster_tables(spark, dispatches, schedules):
    return tables(
        spark,
        dispatch=dispatches,
        dispatch_schedule=schedules,
        rider_account=[(r, f"a{r}", True, None) for r in range(1, 10)],
        rider_profile=[(r, f"Rider {r}") for r in range(1, 9)],
        location_sector=[(12, "A_1", 1), (13, "B2", 1)],
    )


def test_roster_rules(spark):
    schedules = [(101, 1, "BLUE"), (102, 2, "OFFROAD"), (103, 3, "blue"), (104, 4, None), (105, 5, "WHITE"),
                 (109, 9, "BLUE")]
    dispatches = [
        (1, 101, TODAY, "REFUSED", "[12, 13]"),
        (2, 102, TODAY, "CONFIRMED", "[12]"),
        (3, 103, TODAY, "PENDING", '["13"]'),
        (4, 104, TODAY, "CONFIRMED", "[12]"),
        (5, 105, TODAY, "CANCELED", "[12]"),
        (6, 105, TODAY + dt.timedelta(days=1), "CONFIRMED", "[12]"),
        (7, None, TODAY, "CONFIRMED", "[12]"),
        (8, 105, TODAY, "SUBMITTED", "[]"),
        (9, 109, TODAY, "SUBMITTED", "[13]"),
    ]
    t = _roster_tables(spark, dispatches, schedules)
    roster = demand.daily_roster(t, CFG).collect()
    # Rider 9 has no profile, so dispatch 9 is dropped.
    assert sorted((r.type, r.code, r.area) for r in roster) == [("BLUE", "A_1", "A"), ("blue", "B2", "B")]
    covered = [r.area for r in demand.covered_areas(demand.daily_roster(t, CFG), CFG).collect()]
    assert covered == ["A"]


def _volumes(spark, rows):
    return spark.createDataFrame(rows, "area STRING, day STRING, deliveries BIGINT")


def test_roster_area_rule_differs_from_backlog_rule(spark):
    roster = spark.createDataFrame([(TODAY, "BLUE", "FW_2", "REFUSED", "x", "FW")],
                                   "date DATE, type STRING, code STRING, dispatch_status STRING, fullname STRING, area STRING")
    vol = _volumes(spark, [("FW_", "monday", 3), ("FW", "monday", 4)])
    assert [r.area for r in capacity.uncovered(vol, roster, CFG).collect()] == ["FW_"]
    empty = roster.limit(0)
    assert capacity.uncovered(vol, empty, CFG).count() == 2


def test_report_rows_with_and_without_profile(spark):
    preds = spark.createDataFrame([("A", "monday", 10, 400.0), ("B", "monday", 5, 0.0), ("C", "monday", 5, -400.0)],
                                  "area STRING, day STRING, deliveries BIGINT, predicted_time_per_delivery DOUBLE")
    profile = spark.createDataFrame([("A", "monday", 19500.0), ("C", "monday", 19500.0), ("A", "sunday", 1.0)],
                                    "area STRING, day STRING, available_delivery_time DOUBLE")
    roster = spark.createDataFrame([], "date DATE, type STRING, code STRING, dispatch_status STRING, fullname STRING, area STRING")
    rep = {r.area: (r.available_delivery_time, r.max_shipping) for r in capacity.capacity_report(preds, roster, profile, CFG).collect()}
    assert rep == {"A": (19500.0, 48), "B": (0.0, 0), "C": (19500.0, -49)}


def test_report_without_predictions_keeps_six_columns(spark):
    preds = spark.createDataFrame([], "area STRING, day STRING, deliveries BIGINT, predicted_time_per_delivery DOUBLE")
    roster = spark.createDataFrame([], "date DATE, type STRING, code STRING, dispatch_status STRING, fullname STRING, area STRING")
    profile = spark.createDataFrame([], "area STRING, day STRING, available_delivery_time DOUBLE")
    rep = capacity.capacity_report(preds, roster, profile, CFG)
    assert rep.schema == REPORT and rep.count() == 0


def test_conform_report_fills_and_lowercases(spark):
    df = spark.createDataFrame([("A", "Monday", 3)], "Area STRING, day STRING, deliveries BIGINT")
    r = capacity.conform_report(df).collect()[0]
    assert (r.area, r.day, r.deliveries, r.predicted_time_per_delivery, r.available_delivery_time, r.max_shipping) == (
        "A", "monday", 3, None, None, 0)


def test_known_categories_keep_unfiltered_areas_and_drop_unseen(spark):
    vol = _volumes(spark, [("A", "monday", 40), ("Z", "monday", 3), ("A", "holiday", 1)])
    areas = spark.createDataFrame([("A", 0)], "area STRING, code INT")
    days = spark.createDataFrame([("monday", 0)], "day STRING, code INT")
    got = [(r.area, r.day) for r in capacity.scorable_backlog_volume(vol, areas, days).collect()]
    assert got == [("A", "monday")]


def test_couriers_needed_rounds_up(spark):
    rows = [("A", "monday", 40, 20), ("B", "monday", 41, 20), ("C", "monday", 5, 0), ("D", "monday", 5, -3), ("E", "monday", 0, 9)]
    report = spark.createDataFrame(rows, "area string, day string, deliveries long, max_shipping long")
    assert [r.couriers for r in capacity.couriers_needed(report).orderBy("area").collect()] == [2, 3, None, None, 0]
