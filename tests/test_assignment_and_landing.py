"""Dealing the backlog to couriers, explaining what is left out, landing relational extracts, and testing predictors on later days."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest

from builders import tables as made_tables
from parcelcap.config import BoostingParams, RunConfig
from parcelcap.ml.duration_model import EmptyTrainingSetError, future_test
from parcelcap.operators.ranking import placed_within
from parcelcap.plans.assignment import backlog_exclusion_audit, parcel_assignment
from parcelcap.schemas import SOURCE_SCHEMAS
from parcelcap.sources.tables import SourceSchemaError, column_counts, land_tables, safely_cast

CONFIG = RunConfig()
RECENT = dt.datetime(2024, 6, 2, 12)


def test_places_have_no_gaps_in_any_group(spark):
    rows = spark.range(500).selectExpr("id", "if(id < 400, 'hot', if(id < 499, 'cold', 'one')) as area")
    placed = placed_within(rows, "area", "id", buckets=8).toPandas()
    for _, group in placed.groupby("area"):
        assert sorted(group.place) == list(range(len(group)))


def test_parcels_are_dealt_evenly_within_capacity(spark):
    areas = {1: "A_1", 2: "B1", 3: "C1"}
    items = [(i, f"u{i}", None, 1 + i % 3, 1, 1, None, None) for i in range(30)]
    today = dt.date(2024, 6, 3)
    dispatches = [
        (1, 1, today, "CONFIRMED", "[1]"), (2, 1, today, "PENDING", "[1, 2]"), (3, 1, today, "REFUSED", "[1]"),
        (4, 1, today, "SUBMITTED", "[2]"), (5, 1, today - dt.timedelta(days=1), "CONFIRMED", "[2]"),
    ]
    tables = made_tables(
        spark, location_sector=[(i, code, 1) for i, code in areas.items()], shop=[(2, "s")], shop_order=[(1, 2, None)],
        shipping_item=items, item_timetable=[(i[0], RECENT, None, None, None, None) for i in items],
        dispatch=dispatches, dispatch_schedule=[(1, 1, "GREEN")], rider_account=[(1, "r", True, None)], rider_profile=[(1, "n")],
    )
    report = spark.createDataFrame([("A_", 3), ("B", 50), ("C", 5)], "area string, max_shipping long")
    got = parcel_assignment(tables, report, CONFIG).toPandas()
    assert sorted(got.id) == list(range(30))
    assert got.groupby("dispatch_id").size().to_dict() == {1: 3, 2: 3, 4: 10}
    assert set(got[got.dispatch_id == 4].area) == {"B"} and got[got.area == "C"].dispatch_id.isna().all()


def test_every_reason_of_the_audit(spark):
    old = dt.datetime(2024, 5, 31, 3, 9, 59)
    # order, sector, created, completed
    cases = {
        "no_times": (1, 1, None, None), "no_shop": (9, 1, RECENT, None), "internal_shop": (2, 1, old, None),
        "too_old": (1, 1, old, None), "deferred": (3, 1, RECENT, None), "no_area": (1, 99, RECENT, None),
        "not_scored": (1, 2, RECENT, None), "blue_area": (1, 3, RECENT, None), "reported": (1, 1, RECENT, None),
        "done": (1, 1, RECENT, RECENT),
    }
    tables = made_tables(
        spark, location_sector=[(1, "A1", 1), (2, "B1", 1), (3, "C1", 1)], shop=[(1, "in"), (2, "out")],
        shop_order=[(1, 2, None), (2, 1, None), (3, 2, '{"delivery_date": 20240604}')],
        shipping_item=[(i, name, None, case[1], 1, case[0], None, None) for i, (name, case) in enumerate(cases.items())],
        item_timetable=[(i, case[2], None, None, case[3], None) for i, case in enumerate(cases.values()) if case[2]] * 2,
    )
    rates = spark.createDataFrame([("A", 1.0), ("C", 2.0)], "area string, rate double")
    covered = spark.createDataFrame([("C",)], "area string")
    monday, tuesday = (spark.createDataFrame([(day,)], "day string") for day in ("monday", "tuesday"))
    got = {row.id: row.reason for row in backlog_exclusion_audit(tables, rates, monday, covered, CONFIG).collect()}
    assert got == {i: name for i, name in enumerate(cases) if name != "done"}
    unknown_day = {row.reason for row in backlog_exclusion_audit(tables, rates, tuesday, covered, CONFIG).collect()}
    assert "reported" not in unknown_day and "blue_area" not in unknown_day


def test_landed_values_are_exact_in_any_time_zone(spark, tmp_path):
    joined = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    tables = dict(made_tables(spark, rider_account=[(2**62 + 1, " R ", True, joined), (2, None, None, None)], location_sector=[(1, "a", 0)]))
    delivered = dict(tables)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        delivered["rider_account"] = spark.sql(
            "select cast(4611686018427387905 as decimal(20,0)) id, ' R ' uuid, 1L is_active, timestamp '2024-03-10 02:30:00.123456Z' date_joined "
            "union all select 2, null, null, null"
        )
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        landed = land_tables(delivered, str(tmp_path))
        assert landed["rider_account"].schema == SOURCE_SCHEMAS["rider_account"]
        assert set(landed["rider_account"].collect()) == set(tables["rider_account"].collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    counts = {(r.table_name, r.column_name): tuple(r)[2:] for r in column_counts(landed).collect()}
    assert counts["rider_account", "date_joined"] == ("timestamp_ntz", 2, 1, 1)
    assert len(counts) == sum(len(schema) for schema in SOURCE_SCHEMAS.values())


@pytest.mark.parametrize("value", [2, -1])
def test_a_value_that_would_change_fails(spark, value):
    raw = spark.createDataFrame([(Decimal(1), "u", value, None)], "id decimal(20,0), uuid string, is_active long, date_joined timestamp")
    with pytest.raises(Exception, match="is_active cannot hold"):
        safely_cast(raw, SOURCE_SCHEMAS["rider_account"]).collect()


def test_a_column_without_an_exact_counterpart_is_refused(spark, tmp_path):
    delivered = dict(made_tables(spark)) | {"shop": spark.createDataFrame([(1.5, "s")], "id double, name string")}
    with pytest.raises(SourceSchemaError, match="id is double"):
        land_tables(delivered, str(tmp_path))


def test_predictors_only_learn_from_earlier_days(spark):
    days = [dt.date(2024, 5, 1) + dt.timedelta(days=i) for i in range(20)]
    rows = [(day, area, day.strftime("%A").lower(), 60 + 3 * i, (60 + 3 * i) * pace) for i, day in enumerate(days) for area, pace in (("A", 100), ("B", 200))]
    rows += [(days[-1], "new", "monday", 70, 7000)]
    config = dataclasses.replace(CONFIG, boosting=BoostingParams(step_size=0.3, max_rounds=4, patience=2, chunk_rounds=4))
    schema = "date date, area string, day string, deliveries long, deliveries_time long"
    got = future_test(spark.createDataFrame(rows, schema), config).toPandas()
    assert sorted(got.date.unique()) == days[-4:] and set(got.area) == {"A", "B"}
    assert ((got.rate_seconds - got.deliveries_time).abs() < 1e-6).all() and got.model_seconds.notna().all()
    with pytest.raises(EmptyTrainingSetError):
        future_test(spark.createDataFrame([], schema), config)
