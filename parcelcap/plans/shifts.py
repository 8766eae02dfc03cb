"""Courier shifts: the training shifts of the duration model and the
availability shifts of the available-time profile.

Both aggregate item facts per local departure date, area and courier. The items
are first summed up per bag and day, with one set of sums for each dataset that
is asked for, so one join of items and timetable can serve both. The bag (which
carries the courier and class) is joined to these sums. That is exact because
counts, minima and maxima compose, and it means that the join and the following
shuffle move one row per bag and day instead of one per parcel. The final
aggregation is clustered on ``(date, user_id)`` so the courier-day window that
follows needs no further shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.cleaning import single_area_groups
from parcelcap.plans import facts as FX
from parcelcap.sources.tables import Tables

#: Item rules of the two datasets.
ITEM_RULES = {"training": FX.training_item_rule, "availability": FX.availability_item_rule}


def _containers(tables: Tables) -> DataFrame:
    return tables["shipping_container"].select(
        F.col("id").alias("shipping_container_id"), "user_id", F.col("container_class").alias("color")
    )


def bag_sums(kind: str, counted: Column) -> list[Column]:
    """Sums of the items that count for one dataset, named after it."""
    times = [("first_out", F.min, FX.DEPARTURE), ("last_out", F.max, FX.DEPARTURE), ("first_done", F.min, FX.COMPLETION), ("last_done", F.max, FX.COMPLETION)]
    return [
        F.count_if(counted).alias(f"{kind}_rows"),
        F.count(F.when(counted, F.col("tracking_number"))).alias(f"{kind}_tracked"),
        *(pick(F.when(counted, F.col(time))).alias(f"{kind}_{name}") for name, pick, time in times),
    ]


def bag_days(tables: Tables, config: RunConfig, *kinds: str) -> DataFrame:
    """Items summed up per local departure date, area, bag and weekday of box
    assignment, for the ``kinds`` of shifts that are to be made of them."""
    off = config.utc_offset_hours
    rules = {kind: ITEM_RULES[kind](config) for kind in kinds}
    items = FX.sectored_items(tables, config, reduce(or_, rules.values()))
    # Training shifts take their weekday from the departure.
    box_day = [X.weekday_name(X.to_local(FX.BOX_ASSIGNED, off)).alias("box_day")] if "availability" in kinds else []
    sums = [column for kind, rule in rules.items() for column in bag_sums(kind, rule)]
    return items.groupBy(X.local_date(FX.DEPARTURE, off).alias("date"), "area", "shipping_container_id", *box_day).agg(*sums)


def shift_durations(tables: Tables, config: RunConfig, bags: DataFrame | None = None) -> DataFrame:
    """Per (date, area, user_id, color, day) group of facts passing the
    training item rules: parcels with a tracking number, rows, whole seconds
    from the earliest departure to the latest completion (truncated, may be
    negative) and seconds per row. Null keys form groups.

    ``bags`` are ready :func:`bag_days`."""
    bags = bag_days(tables, config, "training") if bags is None else bags.where("training_rows > 0")
    groups = (
        bags.join(_containers(tables), "shipping_container_id")
        .repartition("date", "user_id")
        .groupBy("date", "area", "user_id", "color")
        .agg(
            F.sum("training_tracked").alias("deliveries"),
            F.sum("training_rows").alias("group_rows"),
            F.min("training_first_out").alias("first_out"),
            F.max("training_last_done").alias("last_done"),
        )
    )
    seconds = X.seconds_between("first_out", "last_done")
    return groups.select(
        "date",
        "area",
        "user_id",
        "color",
        X.weekday_name("date").alias("day"),
        F.col("deliveries").cast("long").alias("deliveries"),
        F.col("group_rows").cast("long").alias("group_rows"),
        seconds.alias("deliveries_time"),
        X.per_item(seconds, "group_rows").alias("time_per_delivery"),
    )


def size_rule(config: RunConfig, count_col: str = "deliveries") -> Column:
    return (F.col(count_col) >= config.min_items) & (F.col(count_col) < config.max_items)


def training_rule(config: RunConfig) -> Column:
    """Plausible training shift: size limits, at most the maximum seconds per
    row (compared in integers) and not an excluded courier (null fails)."""
    return (
        size_rule(config)
        & (F.col("deliveries_time") <= F.lit(config.max_seconds_per_item) * F.col("group_rows"))
        & F.col("user_id").isNotNull()
        & ~F.col("user_id").isin(*config.excluded_couriers)
    )


def single_area_shifts(groups: DataFrame) -> DataFrame:
    """Shift groups of courier days spent in exactly one area."""
    return single_area_groups(groups, ("date", "user_id"), "area")


def training_shifts(tables: Tables, config: RunConfig, bags: DataFrame | None = None) -> DataFrame:
    """Training shifts: single-area courier days, then the size, pace and
    courier rules. One row per kept (date, area, user_id, color)."""
    kept = single_area_shifts(shift_durations(tables, config, bags)).filter(training_rule(config))
    return kept.select(
        "date", "area", "user_id", "color", "day", "deliveries", "deliveries_time", "time_per_delivery"
    )


def shift_availability(tables: Tables, config: RunConfig, bags: DataFrame | None = None) -> DataFrame:
    """Per (date, area, day, user_id) group of facts passing the availability
    item rules, where day is the weekday of the local box assignment: latest
    local departure, earliest local completion, rows and available seconds
    until local midnight. ``bags`` are ready :func:`bag_days`."""
    off = config.utc_offset_hours
    bags = bag_days(tables, config, "availability") if bags is None else bags.where("availability_rows > 0")
    containers = _containers(tables).select("shipping_container_id", "user_id")
    groups = (
        bags.withColumnRenamed("box_day", "day")
        .join(containers, "shipping_container_id")
        .repartition("date", "user_id")
        .groupBy("date", "area", "day", "user_id")
        .agg(
            X.to_local(F.max("availability_last_out"), off).alias("last_out"),
            X.to_local(F.min("availability_first_done"), off).alias("first_done"),
            F.sum("availability_rows").cast("long").alias("deliveries"),
        )
    )
    return groups.select(
        "date",
        "area",
        "day",
        "user_id",
        "last_out",
        "first_done",
        "deliveries",
        X.available_seconds("last_out", "first_done").alias("available_delivery_time"),
    )


def availability_shifts(tables: Tables, config: RunConfig, bags: DataFrame | None = None) -> DataFrame:
    """Availability shifts: single-area courier days (judged over all groups),
    then set area and weekday and the size limits."""
    kept = single_area_shifts(shift_availability(tables, config, bags)).filter(
        F.col("area").isNotNull() & F.col("day").isNotNull() & size_rule(config)
    )
    return kept.select("date", "available_delivery_time", "area", "day", "user_id", "deliveries")
