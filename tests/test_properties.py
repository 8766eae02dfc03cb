"""Properties: results ignore row order and partitioning, filters return
subsets, and capacity never falls as available time rises."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelcap import functions as X
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import demand, shifts
from parcelcap.schemas import SOURCE_SCHEMAS
from parcelcap.sources.tables import Tables, load_tables

from conftest import assert_same_rows, source_dir


# Seconds per parcel that an area or a prediction can have.
RATES = st.one_of(st.just(0.0), st.floats(0.01, 2000), st.floats(-2000, -0.01))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 86400), st.floats(0, 86400), RATES), min_size=1, max_size=40))
def test_capacity_never_falls_as_available_time_rises(spark, triples):
    rows = [(min(a, b), max(a, b), p) for a, b, p in triples]
    df = spark.createDataFrame(rows, "lo DOUBLE, hi DOUBLE, p DOUBLE")
    got = df.select(X.max_capacity("lo", "p").alias("c_lo"), X.max_capacity("hi", "p").alias("c_hi"), "p").collect()
    for r in got:
        if r.p > 0:
            assert r.c_lo <= r.c_hi
        if r.p == 0 or math.isnan(r.p):
            assert r.c_lo == r.c_hi == 0


def test_results_ignore_row_order_and_partitioning(spark):
    path = source_dir("sf0.01")
    plain = load_tables(spark, path)
    shuffled = Tables.from_frames(
        {name: plain[name].repartition(7).sortWithinPartitions(plain[name].columns[-1]) for name in SOURCE_SCHEMAS}
    )
    for build in (shifts.training_shifts, shifts.availability_shifts, demand.open_backlog):
        assert_same_rows(build(shuffled, CFG).toPandas(), build(plain, CFG).toPandas())


def test_shift_rules_return_subsets(spark):
    path = source_dir("sf0.01")
    t = load_tables(spark, path)
    groups = shifts.shift_durations(t, CFG)
    keys = ["date", "area", "user_id", "color"]
    kept = shifts.training_shifts(t, CFG)
    assert kept.select(*keys).subtract(groups.select(*keys)).count() == 0
    single = shifts.single_area_shifts(groups)
    assert kept.select(*keys).subtract(single.select(*keys)).count() == 0
