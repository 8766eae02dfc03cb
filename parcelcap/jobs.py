"""Runnable jobs: each takes a session and the folder holding the source
tables and returns the job's result as a DataFrame, for the run at the
default instant (2024-06-03 03:10 UTC) unless a configuration is passed.

These are the library's entry points for schedulers and notebooks; the
composable operators they call live in :mod:`parcelcap.plans`,
:mod:`parcelcap.ml`, :mod:`parcelcap.sources` and :mod:`parcelcap.streaming`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import DEFAULT_CONFIG, RunConfig
from parcelcap.ml import courier_pace
from parcelcap.ml import duration_model as DM
from parcelcap.plans import assignment, availability, capacity, demand, facts, monitoring, planning, replay, shifts, timetable_versions, training
from parcelcap.plans.run import DailyRun, dataset_preview as _dataset_preview, run_summary as _run_summary
from parcelcap.operators.ranking import positioned
from parcelcap.plans import history
from parcelcap.session import checkpointed, job_folder
from parcelcap.sources import validation
from parcelcap.sources.published import publish
from parcelcap.sources.report import write_report
from parcelcap.sources.tables import Tables, load_tables, table_path
from parcelcap.streaming import alerts
from parcelcap.streaming import timetable as streaming

Config = RunConfig


def _source_version(source: str | Tables) -> tuple | None:
    """Modification times and sizes of the source files under a local
    folder; None where the folder cannot be listed locally."""
    if isinstance(source, Tables) or "://" in source and not source.startswith("file:"):
        return None
    folder = source.removeprefix("file:")
    try:
        names = sorted(os.listdir(folder))
    except OSError:
        return None
    version = []
    for name in names:
        st = os.stat(os.path.join(folder, name))
        version.append((name, st.st_mtime_ns, st.st_size))
    return tuple(version)


def daily(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DailyRun:
    """All datasets of one nightly run over the tables under ``source``."""
    version = _source_version(source)
    key = None if version is None else (spark.sparkContext.applicationId, os.path.abspath(source), config, version)
    return DailyRun(load_tables(spark, source), config, key)


# Shift datasets -------------------------------------------------------------

def training_shifts(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Training shifts of the 91-date look-back: parcels, seconds, seconds per parcel."""
    return shifts.training_shifts(load_tables(spark, source), config)


def availability_shifts(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Availability shifts: seconds left after the first completion until local midnight."""
    return shifts.availability_shifts(load_tables(spark, source), config)


def shift_durations(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shift groups before the single-area and size rules."""
    return shifts.shift_durations(load_tables(spark, source), config)


def shift_availability(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Availability groups before the single-area, null and size rules."""
    return shifts.shift_availability(load_tables(spark, source), config)


def single_area_courier_days(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shift groups of courier days spent in exactly one area."""
    return shifts.single_area_shifts(shift_durations(spark, source, config))


def plausible_shift_sizes(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shift groups passing the training or the size-only rules, with both flags."""
    return monitoring.plausible_shift_sizes(shift_durations(spark, source, config), config)


def unrepeated_courier_days(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Training shifts whose courier day occurs once."""
    return training.unrepeated_courier_days(training_shifts(spark, source, config))


def shift_duration_text(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Training shifts with durations as clock text."""
    return monitoring.shift_duration_text(training_shifts(spark, source, config))


def shift_rejection_reasons(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Why each shift group was or was not used for training."""
    return monitoring.shift_rejection_reasons(shift_durations(spark, source, config), config)


def ordered_availability_export(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Availability shifts with their 1-based position in export order."""
    df = availability_shifts(spark, source, config)
    ranked = positioned(df, ("date", "available_delivery_time", "area", "day", "user_id"))
    return ranked.select("position", *df.columns)


# Item-level views -----------------------------------------------------------

def delivery_facts(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each item with its sector, container and lifecycle times."""
    return facts.delivery_facts(load_tables(spark, source))


def completed_items(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items that left for delivery and were delivered without a failure mark."""
    return monitoring.completed_items(load_tables(spark, source)["item_timetable"])


def serviceable_sectors(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Sectors that may receive deliveries."""
    return facts.serviceable_sectors(load_tables(spark, source)["location_sector"], config).select("id", "code")


def evening_departures(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items departing inside the training or availability clock window."""
    return monitoring.evening_departures(load_tables(spark, source)["item_timetable"], config)


def evening_completions(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items completed inside the training or availability completion window."""
    return monitoring.evening_completions(load_tables(spark, source)["item_timetable"], config)


def trailing_window_items(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items whose local departure date lies in the look-back."""
    return monitoring.trailing_window_items(load_tables(spark, source)["item_timetable"], config)


def local_item_times(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Local dates, weekdays and clock seconds of each item's lifecycle."""
    return monitoring.local_item_times(load_tables(spark, source)["item_timetable"], config)


def sector_areas(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Area of every sector code under the common and the roster rule."""
    return monitoring.sector_areas(load_tables(spark, source)["location_sector"]).select(
        "id", "code", "area", "roster_area"
    )


def area_daily_volume(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Delivered and failed parcels per area and local date over all history."""
    return monitoring.area_daily_volume(load_tables(spark, source), config)


def training_funnel_counts(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Row counts at each stage from raw facts to the training set."""
    return monitoring.training_funnel_counts(load_tables(spark, source), config)


def approx_area_rate_quartiles(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Approximate quartiles of seconds per parcel per area."""
    return monitoring.approx_area_rate_quartiles(training_shifts(spark, source, config))


def approx_distinct_couriers(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct couriers per area and local date."""
    return monitoring.approx_distinct_couriers(load_tables(spark, source), config)


# Roster and backlog ---------------------------------------------------------

def daily_roster(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Today's active dispatches with class, first sector, rider name and area."""
    return demand.daily_roster(load_tables(spark, source), config)


def active_dispatches(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Today's dispatches with an active status and a counted courier class."""
    return demand.active_dispatches(load_tables(spark, source), config)


def dispatch_riders(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Dispatches with schedule class and rider name."""
    return demand.dispatch_riders(load_tables(spark, source))


def dispatch_first_sector(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each dispatch with the sector named first in its list."""
    return demand.dispatch_first_sector(load_tables(spark, source))


def dispatch_first_sector_ids(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """First sector id of each dispatch's JSON sector list."""
    return demand.dispatch_first_sector_ids(load_tables(spark, source)["dispatch"])


def blue_covered_areas(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Roster areas with at least one covering-class courier today."""
    return demand.covered_areas(daily_roster(spark, source, config), config)


def roster_area_summary(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Today's roster dispatches per area and courier class."""
    return demand.roster_area_summary(daily_roster(spark, source, config))


def open_backlog(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels still to deliver, with area and the run's weekday."""
    return demand.open_backlog(load_tables(spark, source), config)


def open_item_context(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items with order metadata, shop, sector code and lifecycle times."""
    return demand.open_item_context(load_tables(spark, source))


def recent_open_items(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Items created in the backlog window, not completed, from external shops."""
    return demand.recent_open_items(load_tables(spark, source), config)


def non_deferred_orders(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Orders not asked to be delivered tomorrow."""
    return demand.non_deferred_orders(load_tables(spark, source)["shop_order"], config)


def order_delivery_dates(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Requested delivery day of each order as text."""
    return demand.order_delivery_dates(load_tables(spark, source)["shop_order"])


def backlog_volume(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Open parcels per area and weekday."""
    return demand.backlog_volume(demand.open_backlog(load_tables(spark, source), config))


def scorable_backlog_volume(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Backlog volumes whose area and weekday the model knows."""
    return daily(spark, source, config).scorable_backlog_volume


def uncovered_backlog_areas(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Backlog volumes of areas no covering-class courier covers today."""
    run = daily(spark, source, config)
    return capacity.uncovered(run.backlog_volume, run.daily_roster, config).select("area", "day", "deliveries")


def availability_attached_backlog(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Backlog volumes with the typical available seconds of their area and weekday."""
    run = daily(spark, source, config)
    return capacity.attach_availability(run.backlog_volume, run.availability_profile).select(
        "area", "day", "deliveries", "available_delivery_time"
    )


# Training set ---------------------------------------------------------------

def area_day_totals(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels and shift seconds per local date and area."""
    return daily(spark, source, config).area_day_totals


def busy_area_days(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Area-days above the volume floor."""
    return training.busy_area_days(area_day_totals(spark, source, config), config)


def area_day_rate_fences(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Interquartile fences of seconds per parcel over busy area-days."""
    return training.rate_fences(busy_area_days(spark, source, config), config)


def training_outlier_cascade(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Busy area-days with the number of outlier passes they survive."""
    return training.outlier_cascade(busy_area_days(spark, source, config), config)


def training_set(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Area-day totals the duration model learns from."""
    return daily(spark, source, config).training_set


def area_vocabulary(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Codes of the areas the model knows."""
    return daily(spark, source, config).area_vocabulary


def weekday_vocabulary(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Codes of the weekdays the model knows."""
    return daily(spark, source, config).weekday_vocabulary


def encoded_training_rows(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows of the duration model."""
    run = daily(spark, source, config)
    return DM.encoded_training_rows(run.training_set, run.area_vocabulary, run.weekday_vocabulary)


def holdout_assignment(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Seeded 80/20 split of the training set."""
    return DM.split_training_rows(training_set(spark, source, config), config).select("date", "area", "holdout")


# Availability profile -------------------------------------------------------

def availability_outlier_filter(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Unrepeated availability shifts inside their area's fences."""
    return availability.availability_outlier_filter(availability_shifts(spark, source, config), config)


def median_available_time(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Exact median available seconds per area and weekday, with counts."""
    return availability.median_available_time(availability_outlier_filter(spark, source, config))


def availability_profile(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Typical available seconds per area and weekday."""
    return daily(spark, source, config).availability_profile


# Model ----------------------------------------------------------------------

def duration_model_training(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Training rows with holdout flag and the boosted model's prediction."""
    return daily(spark, source, config).fitted[1]


def duration_forest_training(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Training rows with holdout flag and a random forest's prediction."""
    run = daily(spark, source, config)
    return DM.fit_duration_model(
        run.training_set, run.area_vocabulary, run.weekday_vocabulary, config, kind="forest"
    )[1]


def holdout_metrics(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Validation RMSE and R squared of the boosted model."""
    return DM.holdout_metrics(duration_model_training(spark, source, config))


def boosting_validation_curve(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Holdout RMSE after each boosting round, with the kept round flagged."""
    return DM.validation_curve(spark, daily(spark, source, config).model)


def backlog_duration_forecast(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Predicted total and per-parcel seconds of today's backlog."""
    return daily(spark, source, config).backlog_forecast


def volume_response_grid(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Predicted seconds per parcel of every known area and weekday at volumes 10..120."""
    run = daily(spark, source, config)
    return DM.volume_response_grid(run.model, run.area_vocabulary, run.weekday_vocabulary)


# Capacity report ------------------------------------------------------------

def capacity_from_rates(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Capacity of every profile row from its area's historical rate."""
    run = daily(spark, source, config)
    return capacity.capacity_from_rates(run.availability_profile, run.area_rates)


def capacity_report_ratio_model(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The capacity report with historical rates as the predictor."""
    return daily(spark, source, config).ratio_report


def conformed_report(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The boosted model's backlog forecast conformed to the six report columns."""
    return capacity.conform_report(backlog_duration_forecast(spark, source, config))


def run_summary(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Row counts of the run's datasets and report."""
    return _run_summary(daily(spark, source, config))


def dataset_preview(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Row count, columns and first rows of each run dataset."""
    return _dataset_preview(daily(spark, source, config))


def couriers_needed(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Couriers each area needs for today's backlog beyond the BLUE-covered areas."""
    return capacity.couriers_needed(daily(spark, source, config).ratio_report)


def capacity_risk(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """How many past shifts would have finished the published capacity in time, and the load that nine in ten would."""
    run = daily(spark, source, config)
    return planning.capacity_risk(checkpointed(run.ratio_report), training.unrepeated_courier_days(run.training_shifts))


def courier_capacity(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Parcels that each courier on today's roster can deliver, at their own pace in their area."""
    run = daily(spark, source, config)
    shifts_of_days = checkpointed(training.unrepeated_courier_days(run.training_shifts))
    dispatches = demand.roster_dispatches(run.tables, demand.active_dispatch_rule(config), config).select(
        "dispatch_id", F.col("rider_id").alias("user_id"), X.area_of("code").alias("area")
    )
    return courier_pace.courier_capacity(dispatches, shifts_of_days, run.availability_profile, config.calendar.run_day)


def week_ahead_couriers(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Expected parcels and couriers of each area for the next seven days, tested on the last seven."""
    # At most one row per area and date.
    volume = checkpointed(area_daily_volume(spark, source, config))
    return planning.week_ahead_couriers(volume, capacity_from_rates(spark, source, config), config)


def parcel_assignment(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Today's backlog dealt to the couriers on today's roster, within capacity."""
    return assignment.parcel_assignment(load_tables(spark, source), checkpointed(daily(spark, source, config).ratio_report), config)


def backlog_exclusion_audit(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Why each undelivered parcel does or doesn't count in the capacity report."""
    run = daily(spark, source, config)
    covered = demand.covered_areas(run.daily_roster, config)
    return assignment.backlog_exclusion_audit(run.tables, run.area_rates, run.weekday_vocabulary, covered, config)


# Were the reports right? -----------------------------------------------------

def _kept_reports(spark: SparkSession, tables: Tables, source: str, config: Config) -> DataFrame:
    # A run also sees what its clock time lets it see.
    rules = f"{config.rules_key}-{config.as_of:%H%M%S}"
    return replay.kept_reports(spark, tables, job_folder(spark, "report_history", source, rules), config)


def report_history(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every nightly report by run date, beside what couriers then delivered."""
    tables = load_tables(spark, source)
    return replay.report_history(_kept_reports(spark, tables, source, config), tables, config)


def capacity_backtest(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Predicted against needed seconds per parcel, by past run and area."""
    return replay.capacity_backtest(load_tables(spark, source), config)


def overload_lateness(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Same-day delivery rate of couriers loaded above and within their capacity."""
    tables = load_tables(spark, source)
    return replay.overload_lateness(_kept_reports(spark, tables, source, config), tables, config)


def predictor_future_test(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The duration model and plain area rates on days later than any they learned from."""
    return DM.future_test(busy_area_days(spark, source, config), config)


# Sinks, incremental runs and streams --------------------------------------

def publish_capacity_report(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Publish the rate-based capacity report as a table and read it back."""
    path = job_folder(spark, "capacity_report", source)
    return write_report(daily(spark, source, config).ratio_report, path)


def daily_capacity_run(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """The nightly job end to end: fit the model, score the backlog, publish
    the report and record the run summary. Returns the report."""
    run = daily(spark, source, config)
    report = checkpointed(run.report)
    write_report(report, job_folder(spark, "daily_capacity_report", source))
    publish(_run_summary(run, report).coalesce(1), job_folder(spark, "daily_capacity_summary", source))
    return report


def source_ingest_validation(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Failing rows of each key and format check per source table."""
    tables = load_tables(spark, source)
    return validation.source_ingest_validation(spark, tables, job_folder(spark, "ingest_quarantine", source))


def timetable_dedup_quarantine(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """One timetable row per item; extra copies go to quarantine."""
    tables = load_tables(spark, source)
    return validation.timetable_dedup_quarantine(
        tables["item_timetable"], job_folder(spark, "timetable_quarantine", source)
    )


def shift_history_upsert(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Dated training-shift history merged up to the day before the run."""
    through = config.calendar.local_today - dt.timedelta(days=1)
    return history.shift_history_upsert(
        spark, load_tables(spark, source), job_folder(spark, "shift_history", source, config.rules_key), through, config
    )


def timetable_history(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every version of an item's timetable row that a nightly run saw, kept by the run that first saw it."""
    path = job_folder(spark, "timetable_history", source, f"{config.as_of:%H%M%S}")
    return timetable_versions.timetable_history(spark, load_tables(spark, source), path, config)


def availability_profile_backfill(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Availability profiles replayed for the last 28 nightly runs."""
    last = config.as_of.date()
    first = last - dt.timedelta(days=27)
    return history.availability_profile_backfill(
        spark, load_tables(spark, source), job_folder(spark, "availability_backfill", source, config.rules_key), first, last, config
    )


def _arriving(spark: SparkSession, source: str) -> tuple[DataFrame, str, str]:
    """The timetable as a stream, and the folders of its kept table and progress.

    Both stream jobs and every night share them: what has arrived is landed once.
    """
    base = job_folder(spark, "arrived_timetable", source)
    return streaming.timetable_stream(spark, table_path(source, "item_timetable")), f"{base}/table", f"{base}/checkpoint"


def open_backlog_stream(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Open parcel counts per area kept current from the arriving timetable."""
    stream, kept, checkpoint = _arriving(spark, source)
    return streaming.open_backlog_stream(stream, load_tables(spark, source), config, kept, checkpoint)


def shift_durations_stream(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Shift group totals kept current from the arriving timetable."""
    stream, kept, checkpoint = _arriving(spark, source)
    return streaming.shift_durations_stream(stream, load_tables(spark, source), config, kept, checkpoint)


def late_finish_alerts(spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG) -> DataFrame:
    """Couriers who won't finish by midnight at their area's pace, from the arriving timetable."""
    stream, kept, checkpoint = _arriving(spark, source)
    rates = checkpointed(daily(spark, source, config).area_rates)
    return alerts.late_finish_alerts(stream, load_tables(spark, source), rates, config, kept, checkpoint)
