"""Report sink round trips, ingest checks, incremental history, backfill
and the streaming jobs, each against a batch or brute-force version."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import availability, history, shifts
from parcelcap.schemas import PUBLISHED_REPORT, REPORT, SOURCE_SCHEMAS, SOURCE_TABLES
from parcelcap.sources import validation
from parcelcap.sources.report import format_report, read_report, write_report
from parcelcap.sources.tables import SourceSchemaError, check_schema, load_tables, read_source, safely_cast
from parcelcap.streaming import timetable as streaming

from conftest import assert_same_rows, source_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-test-")


def test_report_round_trip_and_empty_header(spark):
    rows = [("A", "monday", 10, 245.123456789, 20013.5, 81), ("B", "monday", 3, 100.0, -0.5, -1)]
    report = spark.createDataFrame(rows, REPORT)
    path = os.path.join(scratch(), "report")
    back = write_report(report, path).toPandas()
    assert list(back.columns) == [f.name for f in PUBLISHED_REPORT.fields]
    got = {r.Area: (r.predicted_time_per_delivery, r.available_delivery_time, r.MAX_shipping) for r in back.itertuples()}
    assert got == {"A": (245.12345679, 20014, 81), "B": (100.0, -1, -1)}
    again = write_report(report, path).toPandas()
    assert len(again) == 2
    empty = write_report(report.limit(0), path)
    assert empty.count() == 0 and empty.columns == back.columns.tolist()
    assert read_report(spark, path).columns == back.columns.tolist()
    csv_path = os.path.join(scratch(), "report_csv")
    assert write_report(report, csv_path, fmt="csv").count() == 2
    assert format_report(report).schema.fieldNames() == back.columns.tolist()


def test_read_fails_on_a_type_mismatch(spark):
    folder = scratch()
    spark.createDataFrame([("1", "A1", 1)], "id STRING, code STRING, allowed INT").write.parquet(
        os.path.join(folder, "location_sector.parquet"))
    with pytest.raises(SourceSchemaError):
        read_source(spark, "location_sector", folder)


def test_ingest_checks_match_brute_force(spark):
    path = source_dir("odd")
    tables = load_tables(spark, path)
    got = validation.source_ingest_validation(spark, tables, os.path.join(scratch(), "q")).toPandas()
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    for t in SOURCE_TABLES:
        key = tables[t].columns[0]
        n = con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
        nulls = con.execute(f"SELECT count(*) FROM {t} WHERE {key} IS NULL").fetchone()[0]
        rep = con.execute(
            f"SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM {t} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)").fetchone()[0]
        exact = n - con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})").fetchone()[0]
        rows = got[got.table_name == t].set_index("check_name")
        assert (rows.rows_read == n).all()
        assert rows.loc["null_key", "failing_rows"] == nulls
        assert rows.loc["repeated_key", "failing_rows"] == rep
        assert rows.loc["exact_repeat", "failing_rows"] == exact
    bad = con.execute("SELECT count(*) FROM shop_order WHERE metadata IS NOT NULL AND NOT json_valid(metadata)").fetchone()[0]
    assert got[(got.table_name == "shop_order") & (got.check_name == "bad_json:shop_order.metadata")].failing_rows.iloc[0] == bad
    dangling = con.execute(
        "SELECT count(*) FROM shipping_item WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_order)"
    ).fetchone()[0]
    sel = (got.table_name == "shipping_item") & (got.check_name == "dangling_ref:shipping_item.order_id")
    assert got[sel].failing_rows.iloc[0] == dangling


def test_timetable_quarantine_keeps_extra_copies(spark):
    path = source_dir("odd")
    tt = load_tables(spark, path)["item_timetable"]
    q = os.path.join(scratch(), "quarantine")
    clean = validation.timetable_dedup_quarantine(tt, q)
    assert clean.count() == tt.select("shipping_item_id").distinct().count()
    extra = spark.read.parquet(q).agg(F.sum("extra_copies")).first()[0] or 0
    assert extra == tt.count() - clean.count()


def test_history_upsert_in_steps_equals_one_pass_and_reruns_are_idempotent(spark):
    path = source_dir("sf0.01")
    tables = load_tables(spark, path)
    table = os.path.join(scratch(), "history")
    through = dt.date(2024, 6, 2)
    first = history.shift_history_upsert(spark, tables, table, dt.date(2024, 5, 15), CFG).toPandas()
    assert (first["date"] <= dt.date(2024, 5, 15)).all()
    stepped = history.shift_history_upsert(spark, tables, table, through, CFG).toPandas()
    again = history.shift_history_upsert(spark, tables, table, through, CFG).toPandas()
    rerun = history.shift_history_upsert(spark, tables, table, through, CFG, rerun_from=dt.date(2024, 5, 20)).toPandas()
    start = min(history.departure_digests(tables, CFG))
    one_pass = shifts.training_shifts(tables, CFG.for_departure_dates(start, through)).toPandas()
    for df in (stepped, again, rerun):
        assert_same_rows(df, one_pass)


def test_backfill_run_equals_the_run_itself(spark):
    path = source_dir("sf0.01")
    tables = load_tables(spark, path)
    table = os.path.join(scratch(), "backfill")
    out = history.availability_profile_backfill(spark, tables, table, dt.date(2024, 5, 20), dt.date(2024, 5, 22), CFG).toPandas()
    for day in (dt.date(2024, 5, 20), dt.date(2024, 5, 22)):
        cfg = CFG.with_as_of(dt.datetime.combine(day, dt.time(3, 10)))
        alone = availability.availability_profile(shifts.availability_shifts(tables, cfg), cfg).toPandas()
        part = out[out.run_date == day].drop(columns=["run_date"])
        assert_same_rows(part.reset_index(drop=True), alone)


def test_rerun_with_an_empty_result_clears_its_date(spark):
    from builders import shift_items, tables

    items, rows = shift_items(100, 20, 1, 10, "2024-05-01 17:30:00", "2024-05-01 19:00:00")
    later, later_rows = shift_items(200, 20, 1, 10, "2024-05-03 17:30:00", "2024-05-03 19:00:00")
    fixed = {"location_sector": [(1, "A1", 1)], "shipping_container": [(10, 1, "W")], "shipping_item": items + later}
    path, day = os.path.join(scratch(), "history"), dt.date(2024, 5, 3)
    before = tables(spark, item_timetable=rows + later_rows, **fixed)
    assert [r.date.day for r in history.shift_history_upsert(spark, before, path, day, CFG).orderBy("date").collect()] == [1, 3]
    after = tables(spark, item_timetable=later_rows, **fixed)
    got = history.shift_history_upsert(spark, after, path, day, CFG, rerun_from=dt.date(2024, 5, 1))
    assert [r.date.day for r in got.collect()] == [3]


def test_history_resumes_at_the_first_unfinished_date(spark):
    days = [dt.date(2024, 5, d) for d in range(1, 6)]
    existing = spark.createDataFrame([(days[0], True), (days[1], False), (days[2], True)], "date date, finished boolean")
    assert history.first_unfinished(existing, "date", days[0], days[4]) == days[1]
    assert history.first_unfinished(None, "date", days[0], days[4]) == days[0]
    assert history.first_unfinished(existing, "date", days[2], days[2]) == days[3]


STREAM_TABLES = ("shipping_item", "shop_order", "shop", "location_sector", "shipping_container")


def _folder_source(spark, files: int) -> tuple[str, pd.DataFrame]:
    """A copy of the source whose timetable is still an empty folder, and its rows in random order."""
    source, target = source_dir("sf0.01"), scratch()
    for name in STREAM_TABLES:
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target, spark.read.parquet(f"{source}/item_timetable.parquet").orderBy(F.rand(3)).toPandas()


@pytest.mark.parametrize("job, batch_job", [("open_backlog_stream", "backlog_volume"), ("shift_durations_stream", "shift_durations")])
def test_streams_equal_batch_however_rows_arrive(spark, job, batch_job):
    stream, batch = getattr(jobs, job), getattr(jobs, batch_job)
    single = source_dir("sf0.01")
    assert_same_rows(stream(spark, single).toPandas(), batch(spark, single).toPandas())
    target, rows = _folder_source(spark, 4)
    for part in range(4):
        # Rows arrive out of order, some of them again, in files of Spark's own naming.
        arriving = pd.concat([rows.iloc[part::4], rows.iloc[:50]])
        spark.createDataFrame(arriving, SOURCE_SCHEMAS["item_timetable"]).coalesce(1).write.mode("append").parquet(f"{target}/item_timetable.parquet")
        if part in (0, 3):
            assert_same_rows(stream(spark, target).toPandas(), batch(spark, target).toPandas())
    # A restart with nothing new, and the next night over the same kept table.
    assert_same_rows(stream(spark, target).toPandas(), batch(spark, target).toPandas())
    next_night = CFG.with_as_of(CFG.as_of + dt.timedelta(days=1))
    assert_same_rows(stream(spark, target, next_night).toPandas(), batch(spark, target, next_night).toPandas())


def test_one_file_for_each_batch(spark):
    target, rows = _folder_source(spark, 3)
    path = f"{target}/item_timetable.parquet"
    spark.createDataFrame(rows, SOURCE_SCHEMAS["item_timetable"]).repartition(6).write.parquet(path)
    arriving = streaming.timetable_stream(spark, path, max_files=1)
    tables = load_tables(spark, target)
    got = streaming.shift_durations_stream(arriving, tables, CFG, os.path.join(scratch(), "kept"), scratch())
    assert_same_rows(got.toPandas(), shifts.shift_durations(tables, CFG).toPandas())


def test_relational_types_are_cast_when_safe(spark):
    declared = SOURCE_SCHEMAS["location_sector"]
    near = spark.createDataFrame([(1, "A1", True)], "id int, code string, allowed boolean")
    assert safely_cast(near, declared).schema.simpleString() == declared.simpleString()
    far = spark.createDataFrame([("1", "A1", 1.5)], "id string, code string, allowed double")
    with pytest.raises(SourceSchemaError):
        check_schema("location_sector", safely_cast(far, declared).schema, declared)


def test_jobs_accept_ready_tables(spark):
    path = source_dir("sf0.001")
    assert_same_rows(jobs.daily_roster(spark, load_tables(spark, path)).toPandas(), jobs.daily_roster(spark, path).toPandas())
