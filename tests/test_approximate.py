"""Approximate statistics stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import numpy as np

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import facts as FX
from parcelcap.sources.tables import load_tables
from parcelcap import functions as X

from conftest import source_dir


def test_quartiles_within_one_percent_of_rank(spark):
    path = source_dir("sf0.01")
    approx = jobs.approx_area_rate_quartiles(spark, path).toPandas().set_index("area")
    exact = jobs.training_shifts(spark, path).toPandas()
    for area, grp in exact.groupby("area"):
        values = np.sort(grp["time_per_delivery"].to_numpy())
        n = len(values)
        row = approx.loc[area]
        assert row["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = p * (n - 1)
            ranks = np.nonzero(values == row[col])[0]
            assert len(ranks) and min(abs(r - target) for r in ranks) <= tol, (area, col)


def test_distinct_couriers_within_five_percent(spark):
    path = source_dir("sf0.01")
    approx = jobs.approx_distinct_couriers(spark, path).toPandas()
    tables = load_tables(spark, path)
    facts = FX.training_items(tables, CFG).join(
        tables["shipping_container"].selectExpr("id AS shipping_container_id", "user_id"), "shipping_container_id"
    ).select(X.local_date(FX.DEPARTURE, 9).alias("date"), "area", "user_id").toPandas()
    exact = facts.groupby(["date", "area"])["user_id"].nunique().reset_index(name="exact")
    merged = exact.merge(approx, on=["date", "area"], how="outer")
    assert merged["couriers"].notna().all() and merged["exact"].notna().all()
    assert ((merged["couriers"] - merged["exact"]).abs() <= 0.05 * merged["exact"]).all()
