"""Today's demand and supply: the dispatch roster and the open backlog.

The roster lists today's active dispatches with courier class, first sector
and area; the backlog lists the parcels still to deliver with their area and
the run's weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.operators.joins import checked_broadcast
from parcelcap.plans import facts as FX
from parcelcap.plans.facts import ntz
from parcelcap.sources.tables import Tables


def dispatch_first_sector_ids(dispatch: DataFrame) -> DataFrame:
    return dispatch.select("id", X.first_sector_id("sector_list").alias("first_sector_id"))


def dispatch_riders(tables: Tables) -> DataFrame:
    """Dispatches through schedule, account and profile; a missing link
    drops the dispatch. Every side but the dispatches has about one row per
    courier; the planner chooses the join strategy from their sizes."""
    schedules = tables["dispatch_schedule"].select(F.col("id").alias("schedule_id"), "rider_id", "bunny_color")
    accounts = tables["rider_account"].select(F.col("id").alias("rider_id"))
    profiles = tables["rider_profile"].select(F.col("user_id").alias("rider_id"), "fullname")
    d = tables["dispatch"].select("id", "schedule_id", "requested_date", "dispatch_status", "sector_list")
    return (
        d.join(schedules, "schedule_id")
        .join(accounts, "rider_id")
        .join(profiles, "rider_id")
        .select("id", "requested_date", "dispatch_status", "sector_list", "bunny_color", "rider_id", "fullname")
    )


def active_dispatch_rule(config: RunConfig) -> F.Column:
    return (
        F.col("schedule_id").isNotNull()
        & (F.col("requested_date") == F.lit(config.calendar.local_today))
        & F.col("dispatch_status").isin(*config.active_statuses)
    )


def active_type_rule(config: RunConfig) -> F.Column:
    return F.col("bunny_color").isNotNull() & ~F.col("bunny_color").isin(*config.excluded_types)


def active_dispatches(tables: Tables, config: RunConfig) -> DataFrame:
    """Today's dispatches with an active status whose schedule has a courier
    class other than the excluded ones (compared as stored)."""
    schedules = tables["dispatch_schedule"].select(F.col("id").alias("schedule_id"), "bunny_color")
    d = tables["dispatch"].filter(active_dispatch_rule(config)).select("id", "schedule_id", "dispatch_status")
    return d.join(schedules, "schedule_id").filter(active_type_rule(config)).select(
        "id", "schedule_id", "dispatch_status", "bunny_color"
    )


def _sector_codes(tables: Tables) -> DataFrame:
    return checked_broadcast(
        tables["location_sector"].select(F.col("id").alias("sector_id"), "code")
    )


def dispatch_first_sector(tables: Tables) -> DataFrame:
    """Each dispatch joined to the sector named first in its list."""
    d = dispatch_first_sector_ids(tables["dispatch"]).withColumnRenamed("first_sector_id", "sector_id")
    return d.join(_sector_codes(tables), "sector_id").select(
        "id", "sector_id", "code", X.area_of("code", strip_underscore=True).alias("area")
    )


def roster_dispatches(tables: Tables, rule: F.Column, config: RunConfig) -> DataFrame:
    """Dispatches passing ``rule`` with their id, date, status, courier class,
    rider name and first sector's code. A missing link drops the dispatch."""
    d = tables["dispatch"].filter(rule)
    schedules = tables["dispatch_schedule"].select(F.col("id").alias("schedule_id"), "rider_id", "bunny_color")
    accounts = tables["rider_account"].select(F.col("id").alias("rider_id"))
    profiles = tables["rider_profile"].select(F.col("user_id").alias("rider_id"), "fullname")
    return (
        d.select(
            F.col("id").alias("dispatch_id"), "schedule_id", "requested_date", "dispatch_status",
            X.first_sector_id("sector_list").alias("sector_id"),
        )
        .join(schedules, "schedule_id")
        .filter(active_type_rule(config))
        .join(accounts, "rider_id")
        .join(profiles, "rider_id")
        .join(_sector_codes(tables), "sector_id")
    )


def daily_roster(tables: Tables, config: RunConfig) -> DataFrame:
    """Today's active dispatches with class, first sector, rider name and
    roster area (digits and underscores removed). Identical rows stay."""
    return roster_dispatches(tables, active_dispatch_rule(config), config).select(
        F.col("requested_date").alias("date"),
        F.col("bunny_color").alias("type"),
        "code",
        "dispatch_status",
        "fullname",
        X.area_of("code", strip_underscore=True).alias("area"),
    )


def order_delivery_dates(orders: DataFrame) -> DataFrame:
    return orders.select("id", X.json_text("metadata", "delivery_date").alias("delivery_date"))


def not_deferred_rule(config: RunConfig) -> F.Column:
    """The order is not asked for delivery on local tomorrow; a missing
    date counts as today's work."""
    return ~X.json_text("metadata", "delivery_date").eqNullSafe(F.lit(config.calendar.tomorrow_key))


def non_deferred_orders(orders: DataFrame, config: RunConfig) -> DataFrame:
    return orders.filter(not_deferred_rule(config)).select("id")


def open_item_context(tables: Tables) -> DataFrame:
    """Items with order metadata, an existing shop, sector code (left join)
    and their timetable row; the fact table of the backlog job."""
    orders = tables["shop_order"].select(F.col("id").alias("order_id"), "shop_id", "metadata")
    shops = checked_broadcast(tables["shop"].select(F.col("id").alias("shop_id")))
    tt = FX.unique_timetable(tables["item_timetable"]).select(
        F.col("shipping_item_id").alias("id"), FX.CREATED, FX.COMPLETION
    )
    items = tables["shipping_item"].select("id", "uuid", "order_id", "designated_sector_id")
    sectors = checked_broadcast(
        tables["location_sector"].select(F.col("id").alias("designated_sector_id"), "code")
    )
    return (
        items.join(orders, "order_id")
        .join(shops, "shop_id")
        .join(tt, "id")
        .join(sectors, "designated_sector_id", "left")
        .select("id", "uuid", "shop_id", "metadata", "code", FX.CREATED, FX.COMPLETION)
    )


def open_timetable_rule(config: RunConfig) -> F.Column:
    """Created within the backlog window (no upper bound) and not completed."""
    return (F.col(FX.CREATED) >= ntz(config.calendar.backlog_created_from)) & F.col(FX.COMPLETION).isNull()


def recent_open_items(tables: Tables, config: RunConfig) -> DataFrame:
    """Open items (see :func:`open_items`) with only their id."""
    return open_items(tables, config, apply_deferral=False).select("id")


def open_items(tables: Tables, config: RunConfig, apply_deferral: bool = True) -> DataFrame:
    """Items created in the backlog window, not completed, from non-internal
    shops, optionally without orders deferred to tomorrow.

    The timetable rule is applied before deduplication and the join, so the
    creation bound reaches the scan; orders and shops join as inner joins
    (an item must have an existing shop), the sector as a left join.
    """
    tt = tables["item_timetable"].filter(open_timetable_rule(config))
    tt = FX.unique_timetable(tt).select(F.col("shipping_item_id").alias("id"))
    orders = tables["shop_order"]
    if apply_deferral:
        orders = orders.filter(not_deferred_rule(config))
    return external_items(tables, tt, orders, config)


def external_items(tables: Tables, timetable: DataFrame, orders: DataFrame, config: RunConfig) -> DataFrame:
    """Items in ``timetable`` (one row per item ``id``) whose order is in
    ``orders`` and comes from an existing, non-internal shop, with the code of
    their sector. Columns of both inputs stay."""
    orders = orders.filter(
        F.col("shop_id").isNotNull() & ~F.col("shop_id").isin(*config.internal_shops)
    ).withColumnRenamed("id", "order_id")
    shops = checked_broadcast(
        tables["shop"].filter(~F.col("id").isin(*config.internal_shops)).select(F.col("id").alias("shop_id"))
    )
    sectors = checked_broadcast(
        tables["location_sector"].select(F.col("id").alias("designated_sector_id"), "code")
    )
    items = tables["shipping_item"].select("id", "uuid", "order_id", "designated_sector_id")
    return (
        items.join(timetable, "id")
        .join(orders, "order_id")
        .join(shops, "shop_id")
        .join(sectors, "designated_sector_id", "left")
    )


def open_backlog(tables: Tables, config: RunConfig) -> DataFrame:
    """Parcels still to deliver with their area (digits removed, null
    without a sector) and the run's local weekday."""
    return open_items(tables, config).select(
        "uuid", X.area_of("code").alias("area"), F.lit(config.calendar.run_day).alias("day")
    )


def backlog_volume(backlog: DataFrame) -> DataFrame:
    """Open parcels per (area, day); rows with a null key are dropped."""
    return (
        backlog.filter(F.col("area").isNotNull() & F.col("day").isNotNull())
        .groupBy("area", "day")
        .agg(F.count("uuid").alias("deliveries"))
    )


def covered_areas(roster: DataFrame, config: RunConfig) -> DataFrame:
    """Distinct non-null roster areas with a courier of the covering class
    (compared as stored)."""
    return (
        roster.filter((F.col("type") == F.lit(config.covering_type)) & F.col("area").isNotNull())
        .select("area")
        .distinct()
    )


def roster_area_summary(roster: DataFrame) -> DataFrame:
    return roster.groupBy("area", "type").agg(
        F.count(F.lit(1)).alias("dispatches"),
        F.count(F.when(F.col("dispatch_status") == "CONFIRMED", 1)).alias("confirmed"),
    )
