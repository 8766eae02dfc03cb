"""The nightly run's own outputs: the model-based report, its summary and
the dataset previews, each against a brute-force version built from the
run's datasets."""

from __future__ import annotations

import json
import math

import pandas as pd

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import facts, monitoring, shifts, training
from parcelcap.plans.run import dataset_preview, run_summary
from parcelcap.sources.tables import load_tables

from conftest import source_dir


def test_daily_report_rows_and_capacity(spark):
    path = source_dir("sf0.01")
    run = jobs.daily(spark, path)
    report = jobs.daily_capacity_run(spark, path).toPandas()
    forecast = run.backlog_forecast.toPandas()
    roster = run.daily_roster.toPandas()
    profile = run.availability_profile.toPandas()
    blue = set(roster.loc[roster["type"] == "BLUE", "area"].dropna())
    expected = forecast[~forecast["area"].isin(blue)].merge(profile, on=["area", "day"], how="left")
    expected["available_delivery_time"] = expected["available_delivery_time"].fillna(0.0)
    assert len(report) == len(expected)
    merged = report.merge(expected, on=["area", "day"], suffixes=("", "_x"))
    assert len(merged) == len(report)
    for r in merged.itertuples():
        assert r.deliveries == r.deliveries_x
        assert math.isclose(r.predicted_time_per_delivery, r.predicted_time_per_delivery_x, rel_tol=1e-12)
        q = r.available_delivery_time / r.predicted_time_per_delivery if r.predicted_time_per_delivery else float("nan")
        assert r.max_shipping == (math.floor(q) if math.isfinite(q) else 0)
    again = jobs.daily_capacity_run(spark, path).toPandas()
    pd.testing.assert_frame_equal(
        report.sort_values(["area", "day"]).reset_index(drop=True),
        again.sort_values(["area", "day"]).reset_index(drop=True),
    )


def test_previews_follow_the_output_order(spark):
    path = source_dir("sf0.01")
    run = jobs.daily(spark, path)
    previews = dataset_preview(run).toPandas().set_index("dataset")
    summary = run_summary(run).toPandas().set_index("dataset")
    assert set(previews.index) == {"training_shifts", "daily_roster", "availability_shifts", "open_backlog", "report"}
    for name, row in previews.iterrows():
        assert row["row_count"] == summary.loc[name, "rows"]
        assert row["sample_rows"] == min(20, row["row_count"]) == len(row["sample"])
        sample = [json.loads(s) for s in row["sample"]]
        assert all(list(s) == list(row["columns"]) for s in sample)
    assert "fullname" not in previews.loc["daily_roster", "columns"]
    rows = run.training_shifts.toPandas().sort_values(["area", "date"])
    got = [(s["area"], s["date"]) for s in map(json.loads, previews.loc["training_shifts", "sample"])]
    want = [(a, str(d)) for a, d in zip(rows["area"], rows["date"])][:20]
    assert [a for a, _ in got] == [a for a, _ in want]
    assert got == sorted(got)


def test_funnel_counts_equal_each_step_on_its_own(spark):
    tables = load_tables(spark, source_dir("sf0.01"))
    groups = shifts.shift_durations(tables, CFG)
    single = shifts.single_area_shifts(groups)
    kept = shifts.training_shifts(tables, CFG)
    totals = training.area_day_totals(kept)
    cascade = training.outlier_cascade(training.busy_area_days(totals, CFG), CFG)
    steps = {
        "facts": facts.delivery_facts(tables), "item_filters": facts.training_items(tables, CFG), "shift_groups": groups,
        "single_area": single, "training_shifts": kept, "unrepeated": training.unrepeated_courier_days(kept), "area_days": totals,
        "volume_floor": training.busy_area_days(totals, CFG), "rate_iqr": cascade, "training_set": cascade.where("passes_kept = 2"),
    }
    got = {r.stage: r.row_count for r in monitoring.training_funnel_counts(tables, CFG).collect()}
    assert got == {stage: df.count() for stage, df in steps.items()}
