"""Today's parcels: which courier takes them, and why others aren't reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.ranking import placed_within
from parcelcap.plans import demand
from parcelcap.plans import facts as FX
from parcelcap.session import checkpointed
from parcelcap.sources.tables import Tables

#: Statuses of dispatches that will drive today.
DRIVING = ("SUBMITTED", "CONFIRMED", "PENDING")


def parcel_assignment(tables: Tables, report: DataFrame, config: RunConfig) -> DataFrame:
    """Every reported backlog parcel with the dispatch that carries it, or null.

    A dispatch serves the area of its first sector and takes at most that area's
    ``max_shipping`` parcels. Parcels are dealt in turn, so the loads of an area
    differ by at most one.
    """
    driving = demand.active_dispatch_rule(config) & F.col("dispatch_status").isin(*DRIVING)
    couriers = demand.roster_dispatches(tables, driving, config).groupBy(X.area_of("code").alias("area")).agg(
        F.array_sort(F.collect_set("dispatch_id")).alias("dispatches")
    )
    areas = report.select("area", F.greatest("max_shipping", F.lit(0)).alias("most")).join(couriers, "area", "left")
    open_items = demand.open_items(tables, config).select("id", "uuid", X.area_of("code").alias("area"))
    parcels = checkpointed(open_items.join(report.select("area"), "area", "left_semi"))
    count = F.coalesce(F.size("dispatches"), F.lit(0))
    carried = F.col("place") < count * F.col("most")
    turn = F.pmod(F.col("place"), F.greatest(count, F.lit(1))).cast("int")
    return placed_within(parcels, "area", "id").join(areas, "area").select(
        "id", "uuid", "area", F.when(carried, F.get("dispatches", turn)).alias("dispatch_id")
    )


def backlog_exclusion_audit(
    tables: Tables, rates: DataFrame, weekdays: DataFrame, covered: DataFrame, config: RunConfig
) -> DataFrame:
    """Every undelivered parcel with its area and the first reason that keeps it
    out of the capacity report, or ``reported``."""
    timetable = FX.unique_timetable(tables["item_timetable"]).select(
        F.col("shipping_item_id").alias("id"), FX.CREATED, FX.COMPLETION, F.lit(True).alias("timed")
    )
    shops = tables["shop"].select(F.col("id").alias("shop_id"), F.lit(True).alias("has_shop"))
    orders = tables["shop_order"].select(
        F.col("id").alias("order_id"), "shop_id", (~demand.not_deferred_rule(config)).alias("deferred")
    )
    sectors = tables["location_sector"].select(F.col("id").alias("designated_sector_id"), X.area_of("code").alias("area"))
    today = weekdays.where(F.col("day") == config.calendar.run_day).select(F.count(F.lit(1)).alias("known_today"))
    items = (
        tables["shipping_item"].select("id", "order_id", "designated_sector_id")
        .join(timetable, "id", "left").where(F.col(FX.COMPLETION).isNull())
        .join(orders, "order_id", "left").join(shops, "shop_id", "left")
        .join(sectors, "designated_sector_id", "left")
        .join(rates.where("rate is not null").select("area", F.lit(True).alias("rated")), "area", "left")
        .join(covered.select("area", F.lit(True).alias("covered")), "area", "left")
        .crossJoin(F.broadcast(today))  # one row
    )
    reason = (
        F.when(F.col("timed").isNull(), "no_times")
        .when(F.col("has_shop").isNull(), "no_shop")
        .when(F.col("shop_id").isin(*config.internal_shops), "internal_shop")
        .when(F.col(FX.CREATED) < FX.ntz(config.calendar.backlog_created_from), "too_old")
        .when(F.col("deferred"), "deferred")
        .when(F.col("area").isNull(), "no_area")
        .when(F.col("rated").isNull() | (F.col("known_today") == 0), "not_scored")
        .when(F.col("covered"), "blue_area")
        .otherwise("reported")
    )
    return items.select("id", "area", reason.alias("reason"))
