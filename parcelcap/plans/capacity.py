"""The capacity report: parcels one courier can deliver in each area today.

Predicted seconds per parcel come from a predictor (the duration model, or
the deterministic historical rate of each area); available seconds come
from the availability profile. Areas already covered by a courier of the
covering class are left out.

Every table joined here is keyed by area or (area, weekday), hence
area-sized, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.plans.demand import covered_areas
from parcelcap.schemas import REPORT


def scorable_backlog_volume(volume: DataFrame, area_vocab: DataFrame, day_vocab: DataFrame) -> DataFrame:
    """Backlog volumes whose area and weekday the model knows."""
    return volume.join(area_vocab.select("area"), "area", "left_semi").join(
        day_vocab.select("day"), "day", "left_semi"
    ).select("area", "day", "deliveries")


def uncovered(df: DataFrame, roster: DataFrame, config: RunConfig) -> DataFrame:
    """Rows of ``df`` whose area no covering-class courier has today. An
    empty roster removes nothing."""
    return df.join(covered_areas(roster, config), "area", "left_anti")


def attach_availability(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join of the profile on (area, day); no match means 0 seconds."""
    p = profile.select("area", "day", F.col("available_delivery_time").alias("_avail"))
    return df.join(p, ["area", "day"], "left").withColumn(
        "available_delivery_time", F.coalesce(F.col("_avail").cast("double"), F.lit(0.0))
    ).drop("_avail")


def conform_report(df: DataFrame) -> DataFrame:
    """The six report columns in fixed order and type.

    Accepts the spreadsheet spelling (``Area``, ``MAX_shipping``) or ours,
    lower-cases weekdays, fills a missing capacity with 0 and any other
    missing column with null. An empty input keeps the schema.
    """
    present = {c.lower(): c for c in df.columns}

    def pick(name: str, fill):
        src = present.get(name.lower())
        return F.col(src) if src is not None else fill

    cols = []
    for field in REPORT.fields:
        fill = F.lit(0) if field.name == "max_shipping" else F.lit(None)
        c = pick(field.name, fill)
        if field.name == "day":
            c = F.lower(c)
        if field.dataType.simpleString() == "double":
            c = X.to_number(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def capacity_report(
    predictions: DataFrame, roster: DataFrame, profile: DataFrame, config: RunConfig
) -> DataFrame:
    """Report rows from per-parcel predictions of (area, day) volumes.

    ``predictions`` carries area, day, deliveries and
    predicted_time_per_delivery.
    """
    rows = attach_availability(uncovered(predictions, roster, config), profile)
    rows = rows.withColumn(
        "max_shipping", X.max_capacity("available_delivery_time", "predicted_time_per_delivery")
    )
    return conform_report(rows)


def ratio_predictions(volume: DataFrame, rates: DataFrame, day_vocab: DataFrame) -> DataFrame:
    """Deterministic predictor: an area's seconds per parcel is its
    historical rate. Areas without a rate and unknown weekdays get no row."""
    known = volume.join(day_vocab.select("day"), "day", "left_semi")
    return known.join(rates, "area").select(
        "area", "day", "deliveries", F.col("rate").alias("predicted_time_per_delivery")
    )


def capacity_from_rates(profile: DataFrame, rates: DataFrame) -> DataFrame:
    """Capacity of every profile row whose area has a rate."""
    return profile.join(rates, "area").select(
        "area",
        "day",
        F.col("available_delivery_time").cast("double").alias("available_delivery_time"),
        "rate",
        X.max_capacity("available_delivery_time", "rate").alias("max_shipping"),
    )


def couriers_needed(report: DataFrame) -> DataFrame:
    """Couriers that each report row's parcels need at its capacity per courier,
    rounded up; null where a courier has no capacity, so that none would suffice."""
    needed = F.ceil(F.col("deliveries") / F.col("max_shipping")).cast("long")
    return report.select("area", "day", "deliveries", "max_shipping", F.when(F.col("max_shipping") > 0, needed).alias("couriers"))
