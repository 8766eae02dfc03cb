"""Audit and monitoring views of the shift and training steps: item-level
rule flags, the training funnel, per-group rejection reasons, and fast
approximate statistics for dashboards at scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import RunConfig
from parcelcap.plans import facts as FX
from parcelcap.plans import shifts, training
from parcelcap.session import checkpointed
from parcelcap.sources.tables import Tables


def completed_items(timetable: DataFrame) -> DataFrame:
    """Items that left for delivery and were completed without a failure mark."""
    return FX.unique_timetable(timetable.filter(FX.completed())).select("shipping_item_id")


def evening_departures(timetable: DataFrame, config: RunConfig) -> DataFrame:
    """Items whose local departure clock is in the training or availability window."""
    tt = FX.unique_timetable(timetable.filter(F.col(FX.DEPARTURE).isNotNull()))
    flagged = tt.select(
        "shipping_item_id",
        FX.departure_in(config.training_departure_window, config).alias("training"),
        FX.departure_in(config.availability_departure_window, config).alias("availability"),
    )
    return flagged.filter(F.col("training") | F.col("availability"))


def evening_completions(timetable: DataFrame, config: RunConfig) -> DataFrame:
    """Items whose local completion clock passes the training or availability window."""
    tt = FX.unique_timetable(timetable.filter(F.col(FX.COMPLETION).isNotNull()))
    flagged = tt.select(
        "shipping_item_id",
        FX.completion_training(config).alias("training"),
        FX.completion_in_evening(config).alias("availability"),
    )
    return flagged.filter(F.col("training") | F.col("availability"))


def trailing_window_items(timetable: DataFrame, config: RunConfig) -> DataFrame:
    """Items departing on a local date of the look-back, with that date."""
    tt = FX.unique_timetable(timetable.filter(FX.departure_in_lookback(config)))
    return tt.select("shipping_item_id", X.local_date(FX.DEPARTURE, config.utc_offset_hours).alias("local_date"))


def local_item_times(timetable: DataFrame, config: RunConfig) -> DataFrame:
    """Local dates, weekdays and clock seconds of each item's lifecycle."""
    off = config.utc_offset_hours
    tt = FX.unique_timetable(timetable)
    dep = X.to_local(FX.DEPARTURE, off)
    return tt.select(
        "shipping_item_id",
        dep.alias("local_departure"),
        F.to_date(dep).alias("departure_date"),
        X.weekday_name(dep).alias("departure_day"),
        X.clock_seconds(dep).alias("departure_clock"),
        X.weekday_name(X.to_local(FX.BOX_ASSIGNED, off)).alias("box_day"),
        X.clock_seconds(X.to_local(FX.COMPLETION, off)).alias("completion_clock"),
        X.seconds_between(FX.DEPARTURE, FX.COMPLETION).alias("delivery_seconds"),
    )


def sector_areas(sectors: DataFrame) -> DataFrame:
    """Area of every sector code under the common and the roster rule."""
    return sectors.select(
        "id", "code", X.area_of("code").alias("area"), X.area_of("code", strip_underscore=True).alias("roster_area")
    )


def plausible_shift_sizes(groups: DataFrame, config: RunConfig) -> DataFrame:
    """Shift groups passing the training rules or the size limits, with both flags."""
    flagged = groups.select(
        "date",
        "area",
        "user_id",
        "color",
        F.coalesce(shifts.training_rule(config), F.lit(False)).alias("training"),
        F.coalesce(shifts.size_rule(config), F.lit(False)).alias("sizes_only"),
    )
    return flagged.filter(F.col("training") | F.col("sizes_only"))


def shift_duration_text(training_shifts: DataFrame) -> DataFrame:
    """Shift and per-parcel durations as ``HH:MM:SS`` text."""
    return training_shifts.select(
        "date",
        "area",
        "user_id",
        "color",
        X.clock_text("deliveries_time").alias("deliveries_time_text"),
        X.clock_text(F.col("time_per_delivery").cast("long")).alias("per_delivery_text"),
    )


def shift_rejection_reasons(groups: DataFrame, config: RunConfig) -> DataFrame:
    """First failing rule of every shift group, or ``kept``.

    Two windows over (date, user_id) groups: the number of distinct areas
    (via min and max) and the number of groups still kept after the size
    and courier rules.
    """
    w = Window.partitionBy("date", "user_id")
    lo, hi = F.min("area").over(w), F.max("area").over(w)
    multi_area = ~(lo.isNotNull() & (lo == hi))
    reason = (
        F.when(F.col("user_id").isNull(), "no_courier")
        .when(multi_area, "multi_area")
        .when(F.col("deliveries") < config.min_items, "too_few")
        .when(F.col("deliveries") >= config.max_items, "too_many")
        .when(F.col("deliveries_time") > F.lit(config.max_seconds_per_item) * F.col("group_rows"), "too_slow")
        .when(F.col("user_id").isin(*config.excluded_couriers), "excluded_courier")
    )
    staged = groups.withColumn("_reason", reason)
    kept_in_day = F.count(F.when(F.col("_reason").isNull(), 1)).over(w)
    final = F.when(F.col("_reason").isNotNull(), F.col("_reason")).when(kept_in_day > 1, "repeated_day").otherwise("kept")
    return staged.select("date", "area", "user_id", "color", final.alias("reason"))


def training_funnel_counts(tables: Tables, config: RunConfig) -> DataFrame:
    """Row counts of each stage from raw facts to the training set.

    The items are joined once and summed up per bag and day, with those that pass
    the item rules beside all of them. All later stages work on saved sums.
    """
    facts = FX.delivery_facts(tables, keep=("shipping_container_id",))
    counted = FX.serviceable(config) & FX.training_item_rule(config)
    bags = checkpointed(
        facts.groupBy(X.local_date(FX.DEPARTURE, config.utc_offset_hours).alias("date"), X.area_of("code").alias("area"), "shipping_container_id")
        .agg(F.count(F.lit(1)).alias("facts"), *shifts.bag_sums("training", counted))
    )
    groups = checkpointed(shifts.shift_durations(tables, config, bags))
    single = shifts.single_area_shifts(groups)
    kept = checkpointed(single.filter(shifts.training_rule(config)))
    totals = checkpointed(training.area_day_totals(kept))
    cascade = training.outlier_cascade(training.busy_area_days(totals, config), config)
    rows = F.count(F.lit(1))
    parts = [
        bags.agg(F.sum("facts").alias("facts"), F.sum("training_rows").alias("item_filters")),
        groups.agg(rows.alias("shift_groups")),
        single.agg(rows.alias("single_area")),
        kept.agg(rows.alias("training_shifts")),
        training.unrepeated_courier_days(kept).agg(rows.alias("unrepeated")),
        totals.agg(rows.alias("area_days")),
        training.busy_area_days(totals, config).agg(rows.alias("volume_floor")),
        cascade.agg(rows.alias("rate_iqr"), F.count_if(F.col("passes_kept") == 2).alias("training_set")),
    ]
    counts = [
        part.select(F.explode(F.create_map(*(x for name in part.columns for x in (F.lit(name), F.coalesce(name, F.lit(0)).cast("long"))))).alias("stage", "row_count"))
        for part in parts
    ]
    return reduce(DataFrame.unionByName, counts)


def approx_area_rate_quartiles(training_shifts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of seconds per parcel per area (Greenwald-Khanna
    sketches merged across tasks; rank error about n / ``accuracy``)."""
    q = F.percentile_approx("time_per_delivery", [0.25, 0.5, 0.75], accuracy)
    return training_shifts.groupBy("area").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "area", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_distinct_couriers(tables: Tables, config: RunConfig) -> DataFrame:
    """Distinct couriers per (date, area) of facts passing the training item rules.

    Counted exactly: facts are first reduced to distinct bags, which is cheap,
    and in a small group a sketch that misses by one is far off.
    """
    facts = FX.training_items(tables, config)
    containers = tables["shipping_container"].select(F.col("id").alias("shipping_container_id"), "user_id")
    per_container = facts.select(
        X.local_date(FX.DEPARTURE, config.utc_offset_hours).alias("date"), "area", "shipping_container_id"
    ).distinct()
    return (
        per_container.join(containers, "shipping_container_id")
        .groupBy("date", "area")
        .agg(F.count_distinct("user_id").alias("couriers"))
    )


def area_daily_volume(tables: Tables, config: RunConfig) -> DataFrame:
    """Delivered parcels, failed attempts and items per area and local
    departure date over the whole history."""
    tt = tables["item_timetable"].filter(F.col(FX.DEPARTURE).isNotNull())
    tt = FX.unique_timetable(tt).withColumnRenamed("shipping_item_id", "id")
    items = tables["shipping_item"].select("id", "designated_sector_id")
    facts = items.join(FX.sector_lookup(tables, config), "designated_sector_id").join(tt, "id")
    delivered = F.col(FX.COMPLETION).isNotNull() & F.col(FX.INCOMPLETE).isNull()
    return (
        facts.withColumn("date", X.local_date(FX.DEPARTURE, config.utc_offset_hours))
        .groupBy("date", "area")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count(F.when(delivered, 1)).alias("delivered"),
            F.count(F.when(F.col(FX.INCOMPLETE).isNotNull(), 1)).alias("failed"),
        )
    )

