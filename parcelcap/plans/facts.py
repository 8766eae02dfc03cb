"""The item fact tables shared by the shift and backlog jobs, and the
item-level rules applied to them.

Item rules that only look at timetable columns are applied to the timetable
before it is joined, so the departure-date bounds reach the Parquet scan as
plain range predicates on the stored UTC column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.joins import checked_broadcast
from parcelcap.schemas import TIMETABLE_TIMES
from parcelcap.sources.tables import Tables

DEPARTURE = "timestamp_outfordelivery"
COMPLETION = "timestamp_delivery_complete"
INCOMPLETE = "timestamp_delivery_incomplete"
BOX_ASSIGNED = "timestamp_boxassigned"
CREATED = "timestamp_created"


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def unique_timetable(timetable: DataFrame) -> DataFrame:
    """One timetable row per item. Rows sharing an item id are copies, so
    any copy serves; the aggregation is partial per task before the shuffle."""
    return timetable.dropDuplicates(["shipping_item_id"])


def serviceable(config: RunConfig) -> Column:
    """``allowed = 1`` and a code that is set and not the cancelled marker (compared as stored)."""
    return (F.col("allowed") == 1) & F.col("code").isNotNull() & (F.col("code") != F.lit(config.cancelled_code))


def serviceable_sectors(sectors: DataFrame, config: RunConfig) -> DataFrame:
    return sectors.filter(serviceable(config))


def completed() -> Column:
    """Left for delivery, completed, no failure mark."""
    return F.col(DEPARTURE).isNotNull() & F.col(COMPLETION).isNotNull() & F.col(INCOMPLETE).isNull()


def local_clock(column: str, config: RunConfig) -> Column:
    return X.clock_micros(X.to_local(column, config.utc_offset_hours))


def departure_in(window: tuple[int, int], config: RunConfig) -> Column:
    """Local departure clock time within ``window`` (inclusive, microseconds)."""
    return local_clock(DEPARTURE, config).between(window[0], window[1])


def completion_in_evening(config: RunConfig) -> Column:
    lo, hi = config.completion_window
    return local_clock(COMPLETION, config).between(lo, hi)


def completion_training(config: RunConfig) -> Column:
    """Evening completion, or strictly before the overnight limit."""
    return completion_in_evening(config) | (local_clock(COMPLETION, config) < config.overnight_until)


def departure_in_lookback(config: RunConfig) -> Column:
    """Local departure date within the look-back, as a UTC range on the
    stored column so Parquet row groups outside it are skipped."""
    start, end = config.calendar.lookback_bounds_utc
    return (F.col(DEPARTURE) >= ntz(start)) & (F.col(DEPARTURE) < ntz(end))


def training_item_rule(config: RunConfig) -> Column:
    return (
        completed()
        & departure_in_lookback(config)
        & departure_in(config.training_departure_window, config)
        & completion_training(config)
    )


def availability_item_rule(config: RunConfig) -> Column:
    return (
        F.col(COMPLETION).isNotNull()
        & F.col(INCOMPLETE).isNull()
        & departure_in_lookback(config)
        & departure_in(config.availability_departure_window, config)
        & completion_in_evening(config)
    )


def sector_lookup(tables: Tables, config: RunConfig) -> DataFrame:
    """Serviceable sectors with their area, size-checked for broadcast."""
    sectors = serviceable_sectors(tables["location_sector"], config).select(
        F.col("id").alias("designated_sector_id"), "code", X.area_of("code").alias("area")
    )
    return checked_broadcast(sectors)


def sectored_items(tables: Tables, config: RunConfig, timetable_rule: Column | None) -> DataFrame:
    """Items with a serviceable sector joined to their (deduplicated)
    timetable row, optionally restricted by a timetable-only rule.

    The timetable is filtered before deduplication (copies are identical,
    so the two commute), and the deduplication's hash partitioning on the
    item id is reused by the sort-merge join with the items.
    """
    tt = tables["item_timetable"]
    if timetable_rule is not None:
        tt = tt.filter(timetable_rule)
    tt = unique_timetable(tt).withColumnRenamed("shipping_item_id", "id")
    items = tables["shipping_item"].select(
        "id", "uuid", "tracking_number", "designated_sector_id", "shipping_container_id"
    )
    return items.join(sector_lookup(tables, config), "designated_sector_id").join(tt, "id")


def training_items(tables: Tables, config: RunConfig) -> DataFrame:
    """Facts passing every item rule of the training shifts (the item must
    also have an existing container)."""
    containers = tables["shipping_container"].select(F.col("id").alias("shipping_container_id"))
    return sectored_items(tables, config, training_item_rule(config)).join(
        containers, "shipping_container_id", "left_semi"
    )


def delivery_facts(tables: Tables, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each item inner-joined to its sector, container and timetable row.

    No sector rule is applied: this is the shared fact table as stored.
    ``keep`` names columns of the items to show besides.
    """
    tt = unique_timetable(tables["item_timetable"]).withColumnRenamed("shipping_item_id", "id")
    sectors = checked_broadcast(
        tables["location_sector"].select(F.col("id").alias("designated_sector_id"), "code", "allowed")
    )
    containers = tables["shipping_container"].select(
        F.col("id").alias("shipping_container_id"), "user_id", "container_class"
    )
    items = tables["shipping_item"].select(
        "id", "uuid", "tracking_number", "designated_sector_id", "shipping_container_id"
    )
    facts = items.join(sectors, "designated_sector_id").join(containers, "shipping_container_id").join(tt, "id")
    return facts.select(
        "id", "uuid", "tracking_number", "code", "allowed", "user_id", "container_class", *TIMETABLE_TIMES, *keep
    )
