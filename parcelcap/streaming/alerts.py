"""Warnings during the evening: couriers who won't finish by midnight at their area's pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.plans import facts as FX
from parcelcap.sources.tables import Tables
from parcelcap.streaming.timetable import TIMETABLE, land

LOAD = ("date", "area", "user_id")


def late_finishes(tables: Tables, rates: DataFrame, config: RunConfig) -> DataFrame:
    """The first moment at which each courier's open parcels needed more time than was left.

    A load is what a courier took out in one area on one local date. Its moments are
    the times at which one of its parcels leaves, is delivered or fails. They are
    summed up per bag before they meet the couriers, so a load's task gets its
    changes, not its parcels. ``rates`` has seconds per parcel of each area.
    """
    off = config.utc_offset_hours
    midnight = lambda date: F.date_add(date, 1).cast("timestamp_ntz")
    left, done, failed = (X.to_local(name, off) for name in (FX.DEPARTURE, FX.COMPLETION, FX.INCOMPLETE))
    items = FX.sectored_items(tables, config, F.col(FX.DEPARTURE).isNotNull()).select(
        F.to_date(left).alias("date"), "area", "shipping_container_id", left.alias("left"), done.alias("done"), failed.alias("failed")
    )
    # A parcel is open from its departure to its first end; an end before that closes it at once.
    ended = F.greatest("left", F.least("done", "failed"))
    ended = F.when(F.col("done").isNotNull() | F.col("failed").isNotNull(), ended)
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("opened"))
    late = (F.col("done").isNull() | (F.col("done") >= midnight("date"))).cast("int")
    moments = F.array(change(F.col("left"), 1), change(ended, -1), change(F.col("done"), 0), change(F.col("failed"), 0))
    bags = items.select("date", "area", "shipping_container_id", late.alias("late"), F.posexplode(moments).alias("place", "moment"))
    # Each parcel counts once among the late ones, with its departure.
    changes = bags.where("moment.at is not null").groupBy("date", "area", "shipping_container_id", F.col("moment.at").alias("at")).agg(
        F.sum("moment.opened").alias("opened"), F.sum(F.when(F.col("place") == 0, F.col("late")).otherwise(0)).alias("late")
    )
    couriers = tables["shipping_container"].where("user_id is not null").select(F.col("id").alias("shipping_container_id"), "user_id")
    loads = changes.join(couriers, "shipping_container_id").groupBy(*LOAD, "at").agg(F.sum("opened").alias("opened"), F.sum("late").alias("late"))
    load = Window.partitionBy(*LOAD)
    known = loads.select(*LOAD, "at", F.sum("opened").over(load.orderBy("at")).alias("open"), F.sum("late").over(load).alias("late_parcels"))
    seconds_left = (midnight("date") - F.col("at")).cast("interval second").cast("decimal(18,6)").cast("double")
    missed = known.join(rates.where("rate is not null"), "area").where((F.col("at") < midnight("date")) & (F.col("open") * F.col("rate") > seconds_left))
    return missed.groupBy(*LOAD, "late_parcels").agg(F.min("at").alias("alerted_at"), F.min_by("open", "at").alias("open_parcels")).select(
        *LOAD, "alerted_at", "open_parcels", "late_parcels"
    )


def late_finish_alerts(stream: DataFrame, tables: Tables, rates: DataFrame, config: RunConfig, kept: str, checkpoint: str) -> DataFrame:
    """All alerts from the timetable rows that have arrived. They follow from the kept rows, so a restart neither loses nor repeats one."""
    return late_finishes(tables.replacing(TIMETABLE, land(stream, kept, checkpoint)), rates, config)
