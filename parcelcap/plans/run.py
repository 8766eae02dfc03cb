"""The nightly capacity run, step by step.

:class:`DailyRun` names every dataset of one run as a lazily built
DataFrame, so callers (the jobs, the report writer, summaries and previews)
share one definition of each step. Nothing is computed until a dataset is
first used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap.config import RunConfig
from parcelcap.ml import duration_model as DM
from parcelcap.plans import availability, capacity, demand, shifts, training
from parcelcap.session import checkpointed, counted
from parcelcap.sources.tables import Tables

RUN_DATASETS = ("training_shifts", "daily_roster", "availability_shifts", "open_backlog", "report")


# Fitted models of this process, by run identity (see ``DailyRun.fit_key``).
_FITTED: dict[tuple, tuple[DM.DurationModel, DataFrame]] = {}


class DailyRun:
    """All datasets of the run at ``config.as_of`` over ``tables``.

    ``fit_key`` identifies the run's inputs (session, source and their
    versions, configuration). Runs with the same key share one model fit,
    so the jobs that report on one nightly model (forecast, metrics, curve,
    grid, report) do not each repeat the boosting rounds.
    """

    def __init__(self, tables: Tables, config: RunConfig, fit_key: tuple | None = None):
        self.tables = tables
        self.config = config
        self.fit_key = fit_key
        #: Rows of each saved dataset, by name.
        self.row_counts: dict[str, int] = {}

    @property
    def spark(self):
        return self.tables["shipping_item"].sparkSession

    def _saved(self, name: str, df: DataFrame) -> DataFrame:
        saved, self.row_counts[name] = counted(df)
        return saved

    # Items are joined with their timetable once, for both shift datasets.
    @cached_property
    def bag_days(self) -> DataFrame:
        return checkpointed(shifts.bag_days(self.tables, self.config, "training", "availability"))

    # The four datasets read from the source tables. Each is computed, saved and
    # counted once; the report and the previews read the saved rows.
    @cached_property
    def training_shifts(self) -> DataFrame:
        return self._saved("training_shifts", shifts.training_shifts(self.tables, self.config, self.bag_days))

    @cached_property
    def availability_shifts(self) -> DataFrame:
        return self._saved("availability_shifts", shifts.availability_shifts(self.tables, self.config, self.bag_days))

    @cached_property
    def daily_roster(self) -> DataFrame:
        return self._saved("daily_roster", demand.daily_roster(self.tables, self.config))

    @cached_property
    def open_backlog(self) -> DataFrame:
        return self._saved("open_backlog", demand.open_backlog(self.tables, self.config))

    # Training side.
    @cached_property
    def area_day_totals(self) -> DataFrame:
        """Saved once: the training set, both vocabularies and the rates all
        read it, and it has at most one row per area and local date."""
        return checkpointed(training.area_day_totals(self.training_shifts))

    @cached_property
    def training_set(self) -> DataFrame:
        return training.training_set_from_totals(self.area_day_totals, self.config)

    @cached_property
    def area_vocabulary(self) -> DataFrame:
        return training.area_vocabulary(self.area_day_totals)

    @cached_property
    def weekday_vocabulary(self) -> DataFrame:
        return training.weekday_vocabulary(self.area_day_totals)

    @cached_property
    def area_rates(self) -> DataFrame:
        return training.area_rates(self.training_set)

    @cached_property
    def fitted(self) -> tuple[DM.DurationModel, DataFrame]:
        if self.fit_key is not None and self.fit_key in _FITTED:
            return _FITTED[self.fit_key]
        result = DM.fit_duration_model(
            self.training_set, self.area_vocabulary, self.weekday_vocabulary, self.config, "boosted"
        )
        if self.fit_key is not None:
            _FITTED[self.fit_key] = result
        return result

    @property
    def model(self) -> DM.DurationModel:
        return self.fitted[0]

    # Availability side.
    @cached_property
    def availability_profile(self) -> DataFrame:
        return availability.availability_profile(self.availability_shifts, self.config)

    # Scoring side.
    @cached_property
    def backlog_volume(self) -> DataFrame:
        return demand.backlog_volume(self.open_backlog)

    @cached_property
    def scorable_backlog_volume(self) -> DataFrame:
        return capacity.scorable_backlog_volume(self.backlog_volume, self.area_vocabulary, self.weekday_vocabulary)

    @cached_property
    def backlog_forecast(self) -> DataFrame:
        return DM.predict_backlog(self.model, self.scorable_backlog_volume)

    @cached_property
    def report(self) -> DataFrame:
        """The capacity report with the duration model's predictions."""
        return capacity.capacity_report(
            self.backlog_forecast, self.daily_roster, self.availability_profile, self.config
        )

    @cached_property
    def ratio_report(self) -> DataFrame:
        """The capacity report with each area's historical seconds per parcel
        as the prediction: deterministic, and needs no model fit."""
        preds = capacity.ratio_predictions(self.backlog_volume, self.area_rates, self.weekday_vocabulary)
        return capacity.capacity_report(preds, self.daily_roster, self.availability_profile, self.config)

    def dataset(self, name: str) -> DataFrame:
        return getattr(self, name)


def run_summary(run: DailyRun, report: DataFrame | None = None) -> DataFrame:
    """Row count of each run dataset and of the report, with the run's local
    date and weekday. The datasets were counted while they were saved."""
    for name in RUN_DATASETS[:-1]:
        run.dataset(name)
    counts = run.row_counts | {"report": (run.ratio_report if report is None else report).count()}
    cal = run.config.calendar
    rows = [(name, counts[name], cal.local_today, cal.run_day) for name in RUN_DATASETS]
    return run.spark.createDataFrame(rows, "dataset string, rows long, run_date date, run_day string")


# Output order of each dataset's preview; others are sampled in any order.
PREVIEW_ORDER = {
    "training_shifts": ("area", "date"),
    "availability_shifts": ("date", "available_delivery_time", "area"),
    "daily_roster": ("dispatch_status",),
}
# Columns never shown in a preview.
PREVIEW_HIDDEN = {"daily_roster": ("fullname",)}


def dataset_preview(run: DailyRun, report: DataFrame | None = None, n: int = 20) -> DataFrame:
    """Per run dataset: row count, column names and the first ``n`` rows as
    JSON text in the dataset's output order, without rider names.

    The sample is a top-``n`` per dataset (``orderBy().limit()``), so only
    ``n`` rows per dataset reach the final task.
    """
    frames = {name: run.dataset(name) for name in RUN_DATASETS if name != "report"}
    frames["report"] = report if report is not None else run.ratio_report
    parts = []
    for name, df in frames.items():
        visible = [c for c in df.columns if c not in PREVIEW_HIDDEN.get(name, ())]
        shown = df.select(*visible)
        order = PREVIEW_ORDER.get(name)
        top = (shown.orderBy(*order) if order else shown).limit(n)
        # The top rows sit in one partition in order; their position keeps it.
        positioned = top.select(
            F.monotonically_increasing_id().alias("_pos"), F.to_json(F.struct(*visible), {"ignoreNullFields": "false"}).alias("_js")
        )
        sample = positioned.agg(F.collect_list(F.struct("_pos", "_js")).alias("_s")).select(F.lit(name).alias("dataset"), F.transform(F.array_sort("_s"), lambda s: s["_js"]).alias("sample"))
        count = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        part = count.join(sample, "dataset").select(
            "dataset",
            F.col("row_count").cast("long").alias("row_count"),
            F.array(*[F.lit(c) for c in visible]).alias("columns"),
            F.size("sample").cast("long").alias("sample_rows"),
            "sample",
        )
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
