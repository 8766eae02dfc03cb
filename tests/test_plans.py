"""Physical plan properties: filters reach the scans, only used columns are
read, no Python UDF runs, and no item-level step funnels into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from parcelcap import jobs

from conftest import source_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


ITEM_LEVEL_JOBS = [
    "training_shifts", "availability_shifts", "open_backlog", "delivery_facts", "open_item_context",
    "shift_durations", "shift_availability", "area_daily_volume", "local_item_times", "backlog_volume",
    "completed_items", "trailing_window_items", "recent_open_items",
]


@pytest.mark.parametrize("name", ITEM_LEVEL_JOBS)
def test_no_python_and_no_single_partition_exchange(spark, name):
    text = plan_text(getattr(jobs, name)(spark, source_dir("sf0.01")))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "SinglePartition" not in text


def test_lookback_bounds_reach_the_timetable_scan(spark):
    text = plan_text(jobs.training_shifts(spark, source_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp_outfordelivery,2024-03-04T15:00)" in text
    assert "LessThan(timestamp_outfordelivery,2024-06-03T15:00)" in text


def test_backlog_window_reaches_the_timetable_scan(spark):
    text = plan_text(jobs.open_backlog(spark, source_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp_created,2024-05-31T03:10)" in text
    assert "IsNull(timestamp_delivery_complete)" in text


def test_only_used_item_columns_are_read(spark):
    text = plan_text(jobs.training_shifts(spark, source_dir("sf0.01")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "designated_sector_id" in line]
    assert schemas and all("address_id" not in s and "pickup_batch_id" not in s and "uuid" not in s for s in schemas)


def test_sector_lookup_is_broadcast(spark):
    text = plan_text(jobs.training_shifts(spark, source_dir("sf0.01")))
    assert "BroadcastHashJoin" in text


def test_summary_reads_saved_datasets(spark):
    from parcelcap.plans.run import run_summary

    run = jobs.daily(spark, source_dir("sf0.01"))
    text = plan_text(run_summary(run, run.training_shifts))
    assert "Scan ExistingRDD" in text and "shipping_item" not in text and "item_timetable" not in text


def test_ingest_checks_deal_whole_rows_once(spark):
    from parcelcap.sources.tables import load_tables
    from parcelcap.sources.validation import failing_rows

    text = plan_text(failing_rows(load_tables(spark, source_dir("sf0.01")), "item_timetable"))
    assert text.count("Arguments: hashpartitioning") == 1
