"""Planning on top of the capacity report: how safe its figures are, and how many
couriers the coming days need."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig

#: Share of an area's past shifts that a safe load has to suit.
SAFE_SHARE = Decimal("0.9")
#: Days of history behind a forecast: whole weeks, so that each weekday counts alike.
FORECAST_HISTORY_DAYS = 28


def capacity_risk(report: DataFrame, shifts: DataFrame, share: Decimal = SAFE_SHARE) -> DataFrame:
    """For each report row, how many of the area's past ``shifts`` would have finished
    its capacity in time at their own pace, and the greatest load that ``share`` of
    them would have.

    Each shift has a greatest load of its own. Shifts are counted by that whole
    number before they are ranked, so a busy area ranks its loads, not its shifts.
    """
    rows = report.select("area", "day", "available_delivery_time", "max_shipping")
    past = shifts.where("deliveries_time > 0").select("area", "deliveries", "deliveries_time")
    budget = F.col("available_delivery_time") * F.col("deliveries")
    guess = F.floor(budget / F.col("deliveries_time"))
    # The quotient may be rounded across a whole number; the products are exact.
    load = guess + F.when((guess + 1) * F.col("deliveries_time") <= budget, 1).when(guess * F.col("deliveries_time") > budget, -1).otherwise(0)
    loads = rows.join(past, "area").withColumn("load", load).groupBy("area", "day", "load").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("load") >= F.col("max_shipping")).alias("in_time")
    )
    row = Window.partitionBy("area", "day")
    at_least = F.sum("n").over(row.orderBy(F.desc("load")))
    enough = at_least.cast("decimal(20,0)") >= F.sum("n").over(row).cast("decimal(20,0)") * F.lit(share)
    counted = loads.withColumn("enough", enough).groupBy("area", "day").agg(
        F.sum("n").alias("shifts"), F.sum("in_time").alias("in_time"), F.max(F.when(F.col("enough"), F.col("load"))).alias("safe_shipping")
    )
    none = F.lit(0).cast("long")
    return rows.join(counted, ["area", "day"], "left").select(
        *rows.columns, F.coalesce("shifts", none).alias("shifts"), F.coalesce("in_time", none).alias("in_time"), "safe_shipping"
    )


def expected_volume(volume: DataFrame, before: dt.date, dates: list[dt.date]) -> DataFrame:
    """(date, area, expected_items): an area's mean daily parcels of the last four weeks
    ``before`` a date, times how busy the weekday was over all areas.

    One area's weekdays are few and noisy, so their pattern is taken from all areas.
    Days without parcels count as zero.
    """
    first = before - dt.timedelta(days=FORECAST_HISTORY_DAYS)
    known = volume.where(F.col("date") < F.lit(before))
    recent = known.where(F.col("date") >= F.lit(first))
    # Less history than four weeks: count the days there are.
    start = known.agg(F.min("date").alias("start")).select(F.greatest("start", F.lit(first)).alias("start"))
    days = start.select(F.explode(F.when(F.col("start") < F.lit(before), F.sequence("start", F.lit(before - dt.timedelta(days=1))))).alias("date"))
    by_date = days.join(recent.groupBy("date").agg(F.sum("items").alias("items")), "date", "left").na.fill(0)
    by_weekday = by_date.groupBy(F.weekday("date").alias("weekday")).agg(F.avg("items").alias("mean"))
    overall = by_date.agg(F.avg("items").alias("overall"), F.count(F.lit(1)).alias("days"))
    areas = volume.select("area").distinct().join(recent.groupBy("area").agg(F.sum("items").alias("total")), "area", "left")
    wanted = volume.sparkSession.createDataFrame([(day, day.weekday()) for day in dates], "date date, weekday int")
    busy = F.coalesce(F.try_divide("mean", "overall"), F.lit(1.0))
    level = F.coalesce(F.try_divide("total", "days"), F.lit(0.0))
    # One row of totals and at most two weeks of dates, next to each area.
    calendar = F.broadcast(wanted.join(by_weekday, "weekday", "left").join(overall))
    return areas.join(calendar).select("date", "area", (level * busy).alias("expected_items"))


def week_ahead_couriers(volume: DataFrame, capacities: DataFrame, config: RunConfig) -> DataFrame:
    """Expected parcels and couriers per area for the next seven days, and for the last
    seven, which are forecast from the days before them to test the method.

    ``volume`` has the items per (date, area), ``capacities`` the parcels that a
    courier delivers per (area, day).
    """
    today = config.calendar.local_today
    week = [dt.timedelta(days=n) for n in range(7)]
    past = volume.where(F.col("date") < F.lit(today)).select("date", "area", "items")
    tested = today - dt.timedelta(days=7)
    forecast = expected_volume(past, tested, [tested + n for n in week]).unionByName(expected_volume(past, today, [today + n for n in week]))
    items = F.when(F.col("date") < F.lit(today), F.coalesce("items", F.lit(0).cast("long")))
    rows = forecast.join(past, ["date", "area"], "left").withColumn("day", X.weekday_name("date"))
    couriers = F.when(F.col("max_shipping") > 0, F.ceil(F.col("expected_items") / F.col("max_shipping")).cast("long"))
    return rows.join(capacities.select("area", "day", "max_shipping"), ["area", "day"], "left").select(
        "date", "area", items.alias("items"), "expected_items", "max_shipping", couriers.alias("couriers")
    )
