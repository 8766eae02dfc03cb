"""Tables that are kept between runs: the shift history with late changes,
tables that are replaced as a whole, and the compacted timetable."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG as CFG
from parcelcap.plans import facts as FX
from parcelcap.plans import history, shifts
from parcelcap.schemas import SOURCE_SCHEMAS
from parcelcap.sources.published import current_folder, publish
from parcelcap.sources.tables import load_tables
from parcelcap.streaming import timetable as streaming

from conftest import assert_same_rows, source_dir

THROUGH = dt.date(2024, 6, 2)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-test-")


def in_one_pass(tables, config=CFG):
    dates = history.departure_digests(tables, config)
    return shifts.training_shifts(tables, config.for_departure_dates(min(dates), THROUGH)).toPandas()


def test_late_completions_and_corrections_enter_the_history(spark):
    now = load_tables(spark, source_dir("sf0.01"))
    timetable = now["item_timetable"]
    late = F.xxhash64("shipping_item_id") % 2 == 0
    before = now.replacing("item_timetable", timetable.withColumn(FX.COMPLETION, F.when(~late, F.col(FX.COMPLETION))))
    path = f"{scratch()}/history"
    first = history.shift_history_upsert(spark, before, path, THROUGH, CFG).toPandas()
    assert_same_rows(first, in_one_pass(before))
    second = history.shift_history_upsert(spark, now, path, THROUGH, CFG).toPandas()
    assert len(second) != len(first)
    assert_same_rows(second, in_one_pass(now))
    # A date whose rows have gone loses its shifts, and a changed sector applies to all dates.
    gone = second["date"].max()
    fewer = now.replacing("item_timetable", timetable.where(~F.coalesce(F.to_date(F.col(FX.DEPARTURE) + F.expr("interval 9 hours")) == F.lit(gone), F.lit(False))))
    fewer = fewer.replacing("location_sector", now["location_sector"].withColumn("allowed", F.when(F.col("id") != 7, F.col("allowed"))))
    third = history.shift_history_upsert(spark, fewer, path, THROUGH, CFG).toPandas()
    assert gone not in set(third["date"]) and len(third) < len(second)
    assert_same_rows(third, in_one_pass(fewer))


def test_only_changed_dates_are_computed():
    day = [dt.date(2024, 5, n) for n in range(1, 7)]
    now = {day[1]: "a", day[2]: "b", day[4]: "c", day[5]: "later"}
    kept = {day[0]: "gone", day[1]: "a", day[2]: "old", day[3]: None}
    assert history.changed_dates(now, kept, day[4]) == {day[0]: None, day[2]: "b", day[4]: "c"}
    assert history.changed_dates({}, {}, day[4]) == {}


def test_rows_of_other_rules_are_never_returned(spark):
    source = source_dir("sf0.01")
    stricter = dataclasses.replace(CFG, min_items=40)
    assert stricter.rules_key != CFG.rules_key == CFG.with_as_of(dt.datetime(2024, 6, 4, 3, 10)).rules_key
    plain, strict = (jobs.shift_history_upsert(spark, source, config).toPandas() for config in (CFG, stricter))
    assert strict["deliveries"].min() >= 40 > plain["deliveries"].min()
    assert_same_rows(strict, in_one_pass(load_tables(spark, source), stricter))
    reports = [jobs.report_history(spark, source, config) for config in (CFG, dataclasses.replace(CFG, internal_shops=(1, 2, 3)))]
    volumes = [report.agg(F.sum("deliveries")).first()[0] for report in reports]
    assert volumes[1] < volumes[0]


def test_a_stopped_publication_leaves_the_old_table(spark, monkeypatch):
    path = f"{scratch()}/table"
    with pytest.raises(FileNotFoundError):
        current_folder(spark, path)
    read = lambda: sorted(r[0] for r in spark.read.parquet(current_folder(spark, path)).collect())
    for version in range(4):
        publish(spark.range(version, version + 3), path)
        assert read() == [version, version + 1, version + 2]
    # Stopped while computing, with some files written, and before the note.
    broken = spark.range(9).repartition(3).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish(broken, path)
    assert read() == [3, 4, 5]
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish(spark.range(2), path)
    assert read() == [3, 4, 5]
    # The next version may be made of the present one.
    publish(spark.read.parquet(current_folder(spark, path)).where("id > 3"), path)
    assert read() == [4, 5]


def test_one_join_serves_both_shift_datasets(spark):
    tables = load_tables(spark, source_dir("sf0.01"))
    bags = shifts.bag_days(tables, CFG, "training", "availability")
    plan = bags._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("tracking_number") and plan.count("Relation") == 3
    for build in (shifts.training_shifts, shifts.availability_shifts, shifts.shift_durations, shifts.shift_availability):
        assert_same_rows(build(tables, CFG, bags).toPandas(), build(tables, CFG).toPandas())


def _landed(spark, rows, folder, files):
    rows.repartition(files, F.rand(3)).write.mode("append").parquet(f"{folder}/arriving")
    stream = streaming.timetable_stream(spark, f"{folder}/arriving", max_files=2)
    return streaming.land(stream, f"{folder}/kept", f"{folder}/progress")


def test_compacted_timetable_keeps_every_item_and_goes_on(spark, monkeypatch):
    tables = load_tables(spark, source_dir("sf0.001"))
    rows, folder = tables["item_timetable"], scratch()
    kept = f"{folder}/kept"
    early = F.xxhash64("shipping_item_id") % 3 > 0
    _landed(spark, rows.where(early), folder, 8)
    shown = streaming.compaction_report(spark, kept).toPandas()
    assert (shown["files"] == 1).all() and (shown["files_before"] >= 8).all()
    unique = lambda df: FX.unique_timetable(df).toPandas()
    assert_same_rows(streaming.arrived(spark, kept).toPandas(), unique(rows.where(early)))
    # Later rows are added, some of them copies of compacted ones.
    later = _landed(spark, rows.where(~early).unionByName(rows.limit(40)), folder, 6)
    assert_same_rows(unique(later), unique(rows))
    # A stop before the index is replaced changes nothing for readers.
    with monkeypatch.context() as patch:
        patch.setattr(streaming, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            streaming.compact(spark, kept)
    assert_same_rows(unique(streaming.arrived(spark, kept)), unique(rows))
    streaming.compact(spark, kept)
    before = sorted(streaming.files_per_date(spark, kept).collect())
    assert_same_rows(streaming.arrived(spark, kept).toPandas(), unique(rows))
    assert streaming.remove_superseded(spark, kept) > 0
    streaming.compact(spark, kept)
    assert sorted(streaming.files_per_date(spark, kept).collect()) == before
    assert_same_rows(streaming.arrived(spark, kept).toPandas(), unique(rows))
    assert not [name for name in os.listdir(f"{kept}/arrived") if name.startswith("batch=")]
    assert unique(_landed(spark, rows.limit(1), folder, 1)).shape[0] == unique(rows).shape[0]


def test_large_dates_get_several_files(spark, monkeypatch):
    monkeypatch.setattr(streaming, "ROWS_PER_FILE", 25)
    tables, folder = load_tables(spark, source_dir("sf0.001")), scratch()
    _landed(spark, tables["item_timetable"], folder, 3)
    # Adaptive execution would put rows this few into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shown = streaming.compaction_report(spark, f"{folder}/kept").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert shown["files"].max() > 1 and (shown["files"] <= (shown["items"] * 1.2 // 25).clip(lower=1)).all()


def test_empty_stream_has_nothing_to_compact(spark):
    folder = scratch()
    _landed(spark, spark.createDataFrame([], SOURCE_SCHEMAS["item_timetable"]), folder, 1)
    assert streaming.compaction_report(spark, f"{folder}/kept").count() == 0
