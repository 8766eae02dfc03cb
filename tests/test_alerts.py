"""Late-finish alerts against a walk through every moment of every load."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import facts as FX
from parcelcap.sources.tables import load_tables
from parcelcap.streaming.alerts import late_finishes

from builders import tables
from conftest import source_dir

LOCAL = dt.timedelta(hours=9)


def plain(source, rates):
    """Alerts of every load, found by trying its moments in order."""
    loads = defaultdict(list)
    items = FX.sectored_items(source, CFG, F.col(FX.DEPARTURE).isNotNull())
    couriers = source["shipping_container"].select(F.col("id").alias("shipping_container_id"), "user_id")
    for r in items.join(couriers, "shipping_container_id").where("user_id is not null").collect():
        left, done, failed = (t and t + LOCAL for t in (r[FX.DEPARTURE], r[FX.COMPLETION], r[FX.INCOMPLETE]))
        loads[left.date(), r.area, r.user_id].append((left, done, failed))
    found = {}
    for (date, area, user), parcels in loads.items():
        midnight = dt.datetime.combine(date + dt.timedelta(days=1), dt.time())
        for t in sorted({t for parcel in parcels for t in parcel if t and t < midnight}):
            still_open = sum(left <= t and not any(end and end <= t for end in ends) for left, *ends in parcels)
            if area in rates and still_open * rates[area] > (midnight - t).total_seconds():
                late = sum(done is None or done >= midnight for _, done, _ in parcels)
                found[date, area, user] = (t, still_open, late)
                break
    return found


def shown(df):
    return {(r.date, r.area, r.user_id): (r.alerted_at, r.open_parcels, r.late_parcels) for r in df.collect()}


def test_alerts_equal_a_walk_through_all_moments(spark):
    source = load_tables(spark, source_dir("sf0.01"))
    rates = {r.area: r.rate for r in jobs.daily(spark, source_dir("sf0.01")).area_rates.collect()}
    want = plain(source, rates)
    assert want
    assert shown(jobs.late_finish_alerts(spark, source_dir("sf0.01"))) == want


def test_odd_times(spark):
    utc = lambda text: dt.datetime.fromisoformat(f"2024-05-01 {text}") - LOCAL
    rows = [
        (1, utc("12:00"), None, utc("18:00"), None, utc("17:00")),
        (2, utc("12:00"), None, utc("18:00"), utc("23:59:59.5"), None),
        (3, utc("12:00"), None, utc("18:00"), None, None),
        (4, utc("12:00"), None, utc("18:00"), utc("23:00"), utc("22:00")),
    ]
    items = [(i, f"u{i}", None, 1, 10, 1, None, None) for i in range(1, 5)]
    given = tables(spark, location_sector=[(1, "A1", 1)], shipping_container=[(10, 5, "W")], shipping_item=items, item_timetable=rows + rows[:2])
    for rate in (7000.0, 7200.0, 7201.0, 1800.0, 0.4, 0.0):
        rates = spark.createDataFrame([("A", rate), ("B", None)], "area string, rate double")
        assert shown(late_finishes(given, rates, CFG)) == plain(given, {"A": rate})
