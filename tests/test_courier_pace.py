"""Pace of areas and couriers against the same least squares solved directly."""

from __future__ import annotations

import math
import random

import numpy as np

from parcelcap import jobs
from parcelcap.ml.courier_pace import courier_capacity

from conftest import source_dir


def solved(shifts):
    """Level and terms that minimise the squared errors plus the squared terms."""
    names = sorted({("area", a) for a, *_ in shifts} | {("courier", c) for _, c, *_ in shifts})
    x = np.zeros((len(shifts), len(names) + 1))
    for i, (a, c, *_) in enumerate(shifts):
        x[i, [0, 1 + names.index(("area", a)), 1 + names.index(("courier", c))]] = 1
    y = np.array([math.log(t / d) for *_, d, t in shifts])
    penalty = np.diag([0.0] + [1.0] * len(names))
    level, *terms = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return level, dict(zip(names, terms))


def test_pace_equals_direct_least_squares(spark):
    draw = random.Random(8)
    shifts = [(f"A{c % 5}" if draw.random() < 0.8 else "A0", c, draw.randrange(15, 70), draw.randrange(3000, 20000)) for c in range(30) for _ in range(c % 7 + 1)]
    level, terms = solved(shifts)
    assert abs(sum(v for (kind, _), v in terms.items() if kind == "area")) < 1e-9
    dispatches = [(1, 3, "A3"), (2, 3, "A1"), (3, 999, "A2"), (4, 5, "elsewhere"), (5, 5, "A0"), (6, 6, "A0")]
    got = courier_capacity(
        spark.createDataFrame(dispatches, "dispatch_id long, user_id long, area string"),
        spark.createDataFrame([*shifts, ("elsewhere", 5, 20, 0)], "area string, user_id long, deliveries long, deliveries_time long").repartition(3),
        spark.createDataFrame([("A0", "monday", 20000.0), ("A3", "monday", 9000.0), ("A1", "friday", 1.0)], "area string, day string, available_delivery_time double"),
        "monday",
    )
    rows = {r.dispatch_id: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6]
    for i, courier, area in dispatches:
        if i in rows:
            want = math.exp(level + terms["area", area] + terms.get(("courier", courier), 0.0))
            assert math.isclose(rows[i].time_per_delivery, want, rel_tol=1e-6)
            assert rows[i].max_shipping == rows[i].available_delivery_time // rows[i].time_per_delivery
    assert rows[2].available_delivery_time == 0


def test_a_faster_courier_never_gets_less_in_the_same_area(spark):
    rows = sorted(jobs.courier_capacity(spark, source_dir("sf0.01")).collect(), key=lambda r: (r.area, r.time_per_delivery))
    assert rows and len({r.dispatch_id for r in rows}) == len(rows)
    for a, b in zip(rows, rows[1:]):
        assert a.area != b.area or a.max_shipping >= b.max_shipping


def test_without_shifts_there_is_no_row(spark):
    dispatches = spark.createDataFrame([(1, 3, "A3")], "dispatch_id long, user_id long, area string")
    shifts = spark.createDataFrame([], "area string, user_id long, deliveries long, deliveries_time long")
    profile = spark.createDataFrame([], "area string, day string, available_delivery_time double")
    assert courier_capacity(dispatches, shifts, profile, "monday").count() == 0
