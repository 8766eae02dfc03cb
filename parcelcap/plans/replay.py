"""Past nightly runs, replayed together on the tables as each run saw them.

A run sees a timetable row once it was created, and each of its times once that
time has passed. So an item counts for a range of runs: from the first one that
saw it completed to the last one before it left the look-back or was marked as
failed. Items are summed per bag and range first. A courier day is then split
at the few runs where any of its bags changed, and each of these versions is
judged by the same rules as a single run's shifts. Only area-sized totals and
the short shift rows are repeated for every run they count in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.cleaning import drop_repeated_keys, iqr_filter, single_area_groups
from parcelcap.plans import demand, shifts, training
from parcelcap.plans import facts as FX
from parcelcap.plans.history import dates_between, first_unfinished, read_existing, write_dates
from parcelcap.schemas import REPORT
from parcelcap.session import checkpointed
from parcelcap.sources.tables import Tables

#: A version of a courier day: the first and last run that saw it so.
SEEN = ("seen_from", "seen_to")
COURIER_DAY_VERSION = ("date", "user_id", "seen_from")
_NEVER = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Runs:
    """The nightly runs dated ``first`` to ``last``, each at the clock time of ``config.as_of``."""

    tables: Tables
    config: RunConfig
    first: dt.date
    last: dt.date

    @property
    def clock(self) -> dt.timedelta:
        return self.config.as_of - dt.datetime.combine(self.config.as_of.date(), dt.time())

    @property
    def marked_tables(self) -> Tables:
        """The tables with marks in place of the items' texts: only whether a text is set counts,
        and the joins needn't move it."""
        marks = {name: F.when(F.col(name).isNotNull(), True) for name in ("uuid", "tracking_number")}
        return self.tables.replacing("shipping_item", self.tables["shipping_item"].withColumns(marks))

    def seeing(self, time: str) -> Column:
        """Date of the first run at or after a stored time."""
        return F.date_add(F.to_date(F.col(time) - F.lit(self.clock + dt.timedelta(microseconds=1))), 1)

    def each(self, df: DataFrame) -> DataFrame:
        """Every row once for each run that saw it, as ``run_date``."""
        return df.withColumn("run_date", F.explode(F.sequence(*SEEN))).drop(*SEEN)

    def _items(self, departures: tuple[int, int], completion: Column) -> DataFrame:
        """Items with a serviceable sector that some run saw completed, with their range of runs."""
        config = self.config
        dates = config.for_departure_dates(self.first - dt.timedelta(days=config.lookback_days), self.last)
        rule = FX.departure_in_lookback(dates) & FX.departure_in(departures, config) & completion
        date = X.local_date(FX.DEPARTURE, config.utc_offset_hours)
        # greatest and least leave nulls out, such as the time of a failure that never was.
        start = F.greatest(date, F.lit(self.first), *map(self.seeing, (FX.CREATED, FX.DEPARTURE, FX.COMPLETION)))
        end = F.least(F.date_add(date, config.lookback_days), F.lit(self.last), F.date_sub(self.seeing(FX.INCOMPLETE), 1))
        # Dated before the join, so that it moves no times that are only needed for the range.
        dated = self.tables["item_timetable"].select("*", date.alias("date"), start.alias("seen_from"), end.alias("seen_to"))
        return FX.sectored_items(self.marked_tables.replacing("item_timetable", dated), config, rule & F.expr("seen_from <= seen_to"))

    def _versions(self, bags: DataFrame) -> DataFrame:
        """``bags`` with their courier, each split where its courier day changed."""
        containers = self.tables["shipping_container"].where("user_id is not null").select(
            F.col("id").alias("shipping_container_id"), "user_id", F.col("container_class").alias("color")
        )
        day = Window.partitionBy("date", "user_id")
        changes = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array("seen_from", F.date_add("seen_to", 1))).over(day))))
        split = bags.join(containers, "shipping_container_id").withColumn("changes", changes)
        spans = F.transform(
            F.sequence(F.lit(0), F.size("changes") - 2),
            lambda i: F.struct(F.get("changes", i).alias("seen_from"), F.date_sub(F.get("changes", i + 1), 1).alias("seen_to")),
        )
        own = F.filter(spans, lambda s: s["seen_from"].between(F.col("seen_from"), F.col("seen_to")))
        return split.withColumn("span", F.explode(own)).drop(*SEEN, "changes").select("*", "span.*").drop("span")

    def area_day_totals(self) -> DataFrame:
        """(run_date, date, area, day) totals that each run learned from."""
        config = self.config
        bags = self._items(config.training_departure_window, FX.completion_training(config)).groupBy(
            "date", "area", "shipping_container_id", *SEEN
        ).agg(
            F.count("tracking_number").alias("deliveries"), F.count(F.lit(1)).alias("group_rows"),
            F.min(FX.DEPARTURE).alias("first_out"), F.max(FX.COMPLETION).alias("last_done"),
        )
        groups = self._versions(bags).groupBy("date", "area", "user_id", "color", *SEEN).agg(
            F.sum("deliveries").alias("deliveries"), F.sum("group_rows").alias("group_rows"),
            X.seconds_between(F.min("first_out"), F.max("last_done")).alias("deliveries_time"),
        )
        kept = single_area_groups(groups, COURIER_DAY_VERSION).filter(shifts.training_rule(config))
        kept = drop_repeated_keys(kept, COURIER_DAY_VERSION)
        sums = [F.sum(name).cast("long").alias(name) for name in ("deliveries", "deliveries_time")]
        ranges = kept.groupBy("date", "area", *SEEN).agg(*sums)
        totals = self.each(ranges).groupBy("run_date", "date", "area").agg(*sums)
        return totals.withColumn("day", X.weekday_name("date"))

    def availability_profiles(self) -> DataFrame:
        """(run_date, area, day, available_delivery_time) as each run computed it."""
        config = self.config
        items = self._items(config.availability_departure_window, FX.completion_in_evening(config))
        # Until a run sees the box assignment, the item's weekday is unknown.
        known = F.coalesce(self.seeing(FX.BOX_ASSIGNED), F.lit(_NEVER))
        weekday = X.weekday_name(X.to_local(FX.BOX_ASSIGNED, config.utc_offset_hours))
        ranges = F.array(
            F.struct(weekday.alias("day"), F.greatest("seen_from", known).alias("seen_from"), F.col("seen_to")),
            F.struct(F.lit(None).cast("string").alias("day"), F.col("seen_from"), F.least("seen_to", F.date_sub(known, 1)).alias("seen_to")),
        )
        dated = items.withColumn("range", F.explode(ranges)).drop(*SEEN).select("*", "range.*").where("seen_from <= seen_to")
        bags = dated.groupBy("date", "area", "day", "shipping_container_id", *SEEN).agg(
            F.max(FX.DEPARTURE).alias("last_out"), F.min(FX.COMPLETION).alias("first_done"), F.count(F.lit(1)).alias("deliveries")
        )
        local = [X.to_local(x, config.utc_offset_hours) for x in (F.max("last_out"), F.min("first_done"))]
        groups = self._versions(bags).groupBy("date", "area", "day", "user_id", *SEEN).agg(
            X.available_seconds(*local).alias("available_delivery_time"), F.sum("deliveries").alias("deliveries")
        )
        kept = single_area_groups(groups, COURIER_DAY_VERSION).filter(F.col("day").isNotNull() & shifts.size_rule(config))
        per_run = self.each(drop_repeated_keys(kept, COURIER_DAY_VERSION))
        inside = iqr_filter(per_run, "available_delivery_time", ("run_date", "area"), config.iqr_k)
        return inside.groupBy("run_date", "area", "day").agg(
            F.median(F.col("available_delivery_time").cast("double")).alias("available_delivery_time")
        )

    def backlog_volumes(self) -> DataFrame:
        """(run_date, area, deliveries): parcels that were open at each run."""
        config = self.config
        window = dt.timedelta(hours=config.backlog_hours)
        begin, end = (dt.datetime.combine(day, dt.time()) + self.clock for day in (self.first, self.last))
        created = F.col(FX.CREATED)
        last_run = F.least(
            F.to_date(created + F.lit(window - self.clock)), F.date_sub(self.seeing(FX.COMPLETION), 1), F.lit(self.last)
        )
        open_rows = self.tables["item_timetable"].filter((created >= FX.ntz(begin - window)) & (created <= FX.ntz(end)))
        # Most items are delivered before a run sees them open; these are left out before the shuffle.
        seen = open_rows.select(
            "shipping_item_id", F.greatest(self.seeing(FX.CREATED), F.lit(self.first)).alias("seen_from"), last_run.alias("seen_to")
        ).where("seen_from <= seen_to")
        timetable = FX.unique_timetable(seen).withColumnRenamed("shipping_item_id", "id")
        orders = self.tables["shop_order"].select("id", "shop_id", X.json_text("metadata", "delivery_date").alias("delivery_date"))
        items = self.each(demand.external_items(self.marked_tables, timetable, orders, config))
        deferred = F.col("delivery_date").eqNullSafe(X.date_key(F.date_add("run_date", 1)))
        return (
            items.where(~deferred).withColumn("area", X.area_of("code")).where("area is not null")
            .groupBy("run_date", "area").agg(F.count("uuid").alias("deliveries"))
        )

    def covered_areas(self) -> DataFrame:
        """(run_date, area) with a courier of the covering class. Past dispatches have since been completed."""
        config = self.config
        status = F.col("dispatch_status")
        past = (status == "COMPLETED") & (F.col("requested_date") < F.lit(config.calendar.local_today))
        rule = (
            F.col("schedule_id").isNotNull() & F.col("requested_date").between(F.lit(self.first), F.lit(self.last))
            & (status.isin(*config.active_statuses) | past)
        )
        covering = demand.roster_dispatches(self.tables, rule, config).where(F.col("bunny_color") == config.covering_type)
        area = X.area_of("code", strip_underscore=True)
        return covering.select(F.col("requested_date").alias("run_date"), area.alias("area")).where("area is not null").distinct()

    def reports(self) -> DataFrame:
        """The capacity report of every run, from historical rates, with its ``run_date``."""
        totals = checkpointed(self.area_day_totals())
        rates = training.area_rates(training.training_set_from_totals(totals, self.config, ("run_date",)), ("run_date",))
        rows = (
            self.backlog_volumes().withColumn("day", X.weekday_name("run_date"))
            .join(totals.select("run_date", "day"), ["run_date", "day"], "left_semi")
            .join(rates.withColumnRenamed("rate", "predicted_time_per_delivery"), ["run_date", "area"])
            .join(self.covered_areas(), ["run_date", "area"], "left_anti")
            .join(self.availability_profiles(), ["run_date", "area", "day"], "left")
            .withColumn("available_delivery_time", F.coalesce("available_delivery_time", F.lit(0.0)))
        )
        capacity = X.max_capacity("available_delivery_time", "predicted_time_per_delivery")
        return rows.withColumn("max_shipping", capacity).select("run_date", *REPORT.fieldNames())


def earliest_run(tables: Tables) -> dt.date | None:
    """The date on which the first timetable row was created."""
    return tables["item_timetable"].agg(F.to_date(F.min(FX.CREATED))).first()[0]


def delivered_parcels(tables: Tables, config: RunConfig, first: dt.date, last: dt.date) -> DataFrame:
    """(run_date, area, delivered, couriers): what was delivered on each date's evening shift."""
    items = FX.training_items(tables, config.for_departure_dates(first, last))
    bags = items.groupBy(X.local_date(FX.DEPARTURE, config.utc_offset_hours).alias("run_date"), "area", "shipping_container_id").count()
    couriers = tables["shipping_container"].where("user_id is not null").select(F.col("id").alias("shipping_container_id"), "user_id")
    return bags.join(couriers, "shipping_container_id").groupBy("run_date", "area").agg(
        F.sum("count").alias("delivered"), F.count_distinct("user_id").alias("couriers")
    )


def kept_reports(
    spark: SparkSession, tables: Tables, path: str, config: RunConfig, rerun_from: dt.date | None = None
) -> DataFrame:
    """The reports kept by run date at ``path``, brought up to the run at ``config.as_of``.

    Only runs that are not finished yet, or those from ``rerun_from`` on, are
    computed; each replaces its own date, even with an empty report.
    """
    last = config.as_of.date()
    start = rerun_from or earliest_run(tables) or last
    if rerun_from is None:
        start = first_unfinished(read_existing(spark, path), "run_date", start, last)
    if start <= last:
        write_dates(Runs(tables, config, start, last).reports(), path, "run_date", dict.fromkeys(dates_between(start, last)))
    kept = spark.read.parquet(path).where("not finished").where(F.col("run_date") <= F.lit(last))
    return kept.select(F.col("run_date").cast("date"), *(F.col(f.name).cast(f.dataType) for f in REPORT.fields))


def report_history(reports: DataFrame, tables: Tables, config: RunConfig) -> DataFrame:
    """Kept reports beside what couriers then delivered, by today's tables."""
    last = config.as_of.date()
    done = delivered_parcels(tables, config, earliest_run(tables) or last, last)
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("delivered", "couriers")]
    return reports.join(done, ["run_date", "area"], "left").select("run_date", *REPORT.fieldNames(), *counts)


def capacity_backtest(tables: Tables, config: RunConfig) -> DataFrame:
    """Seconds per parcel that each past run predicted for an area, against what its couriers then needed."""
    last = config.as_of.date() - dt.timedelta(days=1)
    first = min(earliest_run(tables) or last, last)
    totals = checkpointed(Runs(tables, config, first, last).area_day_totals())
    by: Sequence[str] = ("run_date",)
    predicted = training.area_rates(training.training_set_from_totals(totals, config, by), by)
    realised = shifts.training_shifts(tables, config.for_departure_dates(first, last)).groupBy(F.col("date").alias("run_date"), "area").agg(
        F.count(F.lit(1)).alias("shifts"), F.sum("deliveries").cast("long").alias("deliveries"),
        X.per_item(F.sum("deliveries_time"), F.sum("deliveries")).alias("realised"),
    )
    return predicted.join(realised, ["run_date", "area"]).where("rate is not null and realised is not null").select(
        "run_date", "area", "shifts", "deliveries", F.col("rate").alias("predicted"), "realised", (F.col("rate") - F.col("realised")).alias("error")
    )


def overload_lateness(reports: DataFrame, tables: Tables, config: RunConfig) -> DataFrame:
    """Same-day delivery rate per area of couriers above and within the capacity published for their day."""
    off = config.utc_offset_hours
    date = X.local_date(FX.DEPARTURE, off)
    in_time = F.col(FX.INCOMPLETE).isNull() & (X.local_date(FX.COMPLETION, off) <= date)
    bags = FX.sectored_items(tables, config, F.col(FX.DEPARTURE).isNotNull()).groupBy(
        date.alias("run_date"), "area", "shipping_container_id"
    ).agg(F.count(F.lit(1)).alias("parcels"), F.count_if(in_time).alias("on_time"))
    couriers = tables["shipping_container"].where("user_id is not null").select(F.col("id").alias("shipping_container_id"), "user_id")
    loads = bags.join(couriers, "shipping_container_id").groupBy("run_date", "area", "user_id").agg(
        F.sum("parcels").alias("parcels"), F.sum("on_time").alias("on_time")
    )
    published = reports.where("max_shipping > 0").select("run_date", "area", "max_shipping")
    return loads.join(published, ["run_date", "area"]).groupBy("area", (F.col("parcels") > F.col("max_shipping")).alias("over_max")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("parcels").alias("parcels"), F.sum("on_time").alias("on_time"),
        X.per_item(F.sum("on_time"), F.sum("parcels")).alias("on_time_rate"),
    )
