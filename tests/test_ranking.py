"""Exact distributed ranking and the seeded holdout split, against brute force."""

from __future__ import annotations

import math
import random

import pytest

from parcelcap.operators.ranking import holdout_assignment, positioned


def keyed_rows(spark, n, seed=7):
    rnd = random.Random(seed)
    rows = [(k, f"a{rnd.randint(0, 5)}", rnd.randint(0, 50)) for k in range(n)]
    return spark.createDataFrame(rows, "k BIGINT, area STRING, v BIGINT")


@pytest.mark.parametrize("n", [0, 1, 4, 5, 35, 347])
def test_holdout_has_exactly_ceil_fifth(spark, n):
    df = keyed_rows(spark, n)
    flagged = holdout_assignment(df, ("k", "area"), 0.2, 42)
    assert flagged.filter("holdout").count() == math.ceil(n / 5)
    assert flagged.count() == n


def test_holdout_ignores_partitioning_and_order(spark):
    df = keyed_rows(spark, 300)
    a = {r.k for r in holdout_assignment(df, ("k", "area"), 0.2, 42).filter("holdout").collect()}
    shuffled = df.repartition(7).orderBy("v")
    b = {r.k for r in holdout_assignment(shuffled, ("k", "area"), 0.2, 42, buckets=5).filter("holdout").collect()}
    assert a == b
    c = {r.k for r in holdout_assignment(df, ("k", "area"), 0.2, 43).filter("holdout").collect()}
    assert c != a


def test_positions_equal_a_full_sort(spark):
    df = keyed_rows(spark, 500).repartition(6)
    got = [(r.position, r.v, r.area, r.k) for r in positioned(df, ("v", "area", "k"), partitions=5).collect()]
    expected = sorted((r.v, r.area, r.k) for r in df.collect())
    assert sorted(got) == [(i + 1, *t) for i, t in enumerate(expected)]
