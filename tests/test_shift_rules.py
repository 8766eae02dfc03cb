"""Item and shift rules of the shift jobs on hand-made rows (invented data).

Run instant 2024-06-03 03:10 UTC; local dates are UTC+9.
"""

from __future__ import annotations

import datetime as dt

import pytest

from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import monitoring, shifts, training
from parcelcap.plans.availability import availability_outlier_filter, availability_profile

from builders import shift_items, tables, utc

SECTORS = [(1, "A1", 1), (2, "B2", 1), (3, "취소", 1), (4, None, 1), (5, "C5", 0), (6, "A_6", 1)]


def containers(*rows):
    return list(rows)


def tt_rows(spark, rows):
    return spark.createDataFrame(rows, "shipping_item_id BIGINT, timestamp_created TIMESTAMP_NTZ, "
                                 "timestamp_boxassigned TIMESTAMP_NTZ, timestamp_outfordelivery TIMESTAMP_NTZ, "
                                 "timestamp_delivery_complete TIMESTAMP_NTZ, timestamp_delivery_incomplete TIMESTAMP_NTZ")


def test_departure_windows(spark):
    clocks = ["16:59:59", "17:00:00", "20:00:00", "20:00:01", "21:00:01", "20:00:00.5"]
    rows = [(i, utc("2024-05-01 10:00:00"), None, utc(f"2024-05-01 {c}"), None, None) for i, c in enumerate(clocks)]
    got = {r.shipping_item_id: (r.training, r.availability)
           for r in monitoring.evening_departures(tt_rows(spark, rows), CFG).collect()}
    assert got == {1: (True, True), 2: (True, True), 3: (False, True), 5: (False, True)}


def test_completion_windows(spark):
    clocks = ["2024-05-01 23:59:59", "2024-05-01 23:59:59.5", "2024-05-02 02:59:59", "2024-05-02 03:00:00",
              "2024-05-03 18:00:00"]
    rows = [(i, utc("2024-05-01 10:00:00"), None, None, utc(c), None) for i, c in enumerate(clocks)]
    got = {r.shipping_item_id: (r.training, r.availability)
           for r in monitoring.evening_completions(tt_rows(spark, rows), CFG).collect()}
    # The date is ignored: a completion two days later at 18:00 passes.
    assert got == {0: (True, True), 2: (True, False), 4: (True, True)}


def test_lookback_keeps_90_days_and_drops_91(spark):
    rows = [
        (1, utc("2024-03-01 10:00:00"), None, utc("2024-03-05 00:00:00"), None, None),
        (2, utc("2024-03-01 10:00:00"), None, utc("2024-03-04 23:59:59.999"), None, None),
        (3, utc("2024-06-01 10:00:00"), None, utc("2024-06-03 23:59:59"), None, None),
        (4, utc("2024-06-01 10:00:00"), None, utc("2024-06-04 00:00:00"), None, None),
        (1, utc("2024-03-01 10:00:00"), None, utc("2024-03-05 00:00:00"), None, None),
    ]
    got = sorted((r.shipping_item_id, str(r.local_date))
                 for r in monitoring.trailing_window_items(tt_rows(spark, rows), CFG).collect())
    assert got == [(1, "2024-03-05"), (3, "2024-06-03")]


def _groups(spark, spec):
    return spark.createDataFrame(spec, "date DATE, area STRING, user_id BIGINT, color STRING, day STRING, "
                                 "deliveries BIGINT, group_rows BIGINT, deliveries_time BIGINT, time_per_delivery DOUBLE")


def test_size_and_pace_rules(spark):
    d = dt.date(2024, 5, 1)
    spec = [
        (d, "A", 1, "W", "wednesday", 14, 14, 1000, 1.0),
        (d, "A", 2, "W", "wednesday", 15, 15, 1000, 1.0),
        (d, "A", 3, "W", "wednesday", 69, 69, 1000, 1.0),
        (d, "A", 4, "W", "wednesday", 70, 70, 1000, 1.0),
        (d, "A", 5, "W", "wednesday", 20, 20, 24000, 1.0),
        (d, "A", 6, "W", "wednesday", 20, 20, 24001, 1.0),
        (d, "A", 464, "W", "wednesday", 20, 20, 1000, 1.0),
        (d, "A", None, "W", "wednesday", 20, 20, 1000, 1.0),
    ]
    got = {r.user_id: (r.training, r.sizes_only) for r in monitoring.plausible_shift_sizes(_groups(spark, spec), CFG).collect()}
    assert got == {2: (True, True), 3: (True, True), 5: (True, True), 6: (False, True),
                   464: (False, True), None: (False, True)}


def test_shift_durations_counts_tracking_numbers_and_divides_by_rows(spark):
    items, tt = shift_items(100, 20, 1, 10, "2024-05-01 17:30:00", "2024-05-01 19:10:00",
                            tracking=[True] * 18 + [False] * 2)
    t = tables(spark, location_sector=SECTORS, shipping_item=items, item_timetable=tt + tt[:3],
               shipping_container=[(10, 7, "WHITE")])
    r = shifts.shift_durations(t, CFG).collect()
    assert len(r) == 1
    assert (r[0].deliveries, r[0].group_rows, r[0].deliveries_time, r[0].time_per_delivery) == (18, 20, 6000, 300.0)
    assert (r[0].area, r[0].day, str(r[0].date)) == ("A", "wednesday", "2024-05-01")


def test_sector_rules_drop_cancelled_null_and_disallowed(spark):
    rows_items, rows_tt = [], []
    for k, sector in enumerate([3, 4, 5, 6]):
        items, tt = shift_items(200 + 20 * k, 16, sector, 10 + k, "2024-05-01 17:30:00", "2024-05-01 19:00:00")
        rows_items += items
        rows_tt += tt
    t = tables(spark, location_sector=SECTORS, shipping_item=rows_items, item_timetable=rows_tt,
               shipping_container=[(10, 1, "W"), (11, 2, "W"), (12, 3, "W"), (13, 4, "W")])
    got = [(r.area, r.user_id) for r in shifts.shift_durations(t, CFG).collect()]
    assert got == [("A_", 4)]


def test_one_stray_parcel_in_another_area_drops_the_courier_day(spark):
    a_items, a_tt = shift_items(300, 30, 1, 10, "2024-05-01 17:30:00", "2024-05-01 19:00:00")
    b_items, b_tt = shift_items(400, 1, 2, 10, "2024-05-01 17:40:00", "2024-05-01 19:00:00")
    t = tables(spark, location_sector=SECTORS, shipping_item=a_items + b_items, item_timetable=a_tt + b_tt,
               shipping_container=[(10, 7, "WHITE")])
    assert shifts.training_shifts(t, CFG).count() == 0
    assert shifts.shift_durations(t, CFG).count() == 2


@pytest.mark.parametrize("second_bag, kept", [(5, {20}), (20, set())])
def test_repeated_courier_days_drop_every_copy(spark, second_bag, kept):
    a_items, a_tt = shift_items(500, 20, 1, 10, "2024-05-01 17:30:00", "2024-05-01 19:00:00")
    b_items, b_tt = shift_items(600, second_bag, 1, 11, "2024-05-01 17:35:00", "2024-05-01 19:00:00")
    t = tables(spark, location_sector=SECTORS, shipping_item=a_items + b_items, item_timetable=a_tt + b_tt,
               shipping_container=[(10, 7, "WHITE"), (11, 7, "GREEN")])
    ts = shifts.training_shifts(t, CFG)
    totals = training.area_day_totals(ts).collect()
    assert {r.deliveries for r in totals} == kept


def test_available_time_uses_latest_departure_and_first_completion(spark):
    a_items, a_tt = shift_items(700, 10, 1, 10, "2024-05-01 17:50:00", "2024-05-01 18:35:00")
    b_items, b_tt = shift_items(710, 10, 1, 10, "2024-05-01 18:00:00", "2024-05-01 19:00:00")
    t = tables(spark, location_sector=SECTORS, shipping_item=a_items + b_items, item_timetable=a_tt + b_tt,
               shipping_container=[(10, 7, "WHITE")])
    r = shifts.availability_shifts(t, CFG).collect()
    assert [(x.available_delivery_time, x.deliveries, x.day) for x in r] == [(19500, 20, "wednesday")]


def test_available_time_is_zero_when_first_completion_is_next_day(spark):
    items, tt = shift_items(800, 20, 1, 10, "2024-05-01 18:00:00", "2024-05-02 18:00:00")
    t = tables(spark, location_sector=SECTORS, shipping_item=items, item_timetable=tt,
               shipping_container=[(10, 7, "WHITE")])
    assert [x.available_delivery_time for x in shifts.availability_shifts(t, CFG).collect()] == [0]


def test_availability_weekday_comes_from_box_assignment(spark):
    items, tt = shift_items(900, 20, 1, 10, "2024-05-01 18:00:00", "2024-05-01 19:00:00",
                            box_local="2024-04-30 23:00:00")
    t = tables(spark, location_sector=SECTORS, shipping_item=items, item_timetable=tt,
               shipping_container=[(10, 7, "WHITE")])
    assert [x.day for x in shifts.availability_shifts(t, CFG).collect()] == ["tuesday"]


def _avail(spark, values, area="A"):
    rows = [(dt.date(2024, 5, 1 + k), v, area, "wednesday", 100 + k, 20) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "date DATE, available_delivery_time BIGINT, area STRING, day STRING, "
                                 "user_id BIGINT, deliveries BIGINT")


def test_per_area_fences_and_median(spark):
    df = _avail(spark, [100, 18000, 19000, 20000, 21000])
    kept = sorted(r.available_delivery_time for r in availability_outlier_filter(df, CFG).collect())
    assert kept == [18000, 19000, 20000, 21000]
    prof = availability_profile(df, CFG).collect()
    assert [(p.area, p.day, p.available_delivery_time) for p in prof] == [("A", "wednesday", 19500.0)]


@pytest.mark.parametrize("values", [[5000], [7000, 7000, 7000]])
def test_single_or_equal_values_all_stay(spark, values):
    assert availability_outlier_filter(_avail(spark, values), CFG).count() == len(values)


def test_volume_floor_is_strict(spark):
    d = dt.date(2024, 5, 1)
    totals = spark.createDataFrame([(d, "A", "wednesday", 50, 100), (d, "B", "wednesday", 51, 100)],
                                   "date DATE, area STRING, day STRING, deliveries BIGINT, deliveries_time BIGINT")
    assert [r.area for r in training.busy_area_days(totals, CFG).collect()] == ["B"]


def test_outlier_cascade_recomputes_fences_on_survivors(spark):
    d0 = dt.date(2024, 4, 1)
    rows = [(d0 + dt.timedelta(days=k), "A", "x", 100, 20000 + 10 * k) for k in range(12)]
    rows.append((d0 + dt.timedelta(days=40), "A", "x", 100, 99000))     # rate outlier
    rows.append((d0 + dt.timedelta(days=41), "A", "x", 500, 100000))    # rate normal, total outlier
    busy = spark.createDataFrame(rows, "date DATE, area STRING, day STRING, deliveries BIGINT, deliveries_time BIGINT")
    got = {r.deliveries_time: r.passes_kept for r in training.outlier_cascade(busy, CFG).collect()}
    assert 99000 not in got and got[100000] == 1
    assert all(v == 2 for k, v in got.items() if k != 100000)


def test_training_set_may_be_empty(spark):
    t = tables(spark, location_sector=SECTORS)
    assert shifts.training_shifts(t, CFG).count() == 0
    assert training.training_set(shifts.training_shifts(t, CFG), CFG).count() == 0
