"""How fast each courier delivers, apart from how difficult their area is.

The logarithm of a shift's seconds per parcel is taken as a common level, plus one
term for its area, plus one for its courier. Squared terms count against the fit, so
a courier with few shifts stays near the common pace, and areas and couriers can be
told apart even where one courier nearly always works in one area.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap import functions as X

TERMS = ("area", "courier")


def _terms(df: DataFrame) -> DataFrame:
    return df.withColumn("courier", F.col("user_id").cast("string"))


def fit_pace(shifts: DataFrame) -> PipelineModel | None:
    """Fitted terms of all areas and couriers; None without shifts of positive duration.

    The model has one number for each of them, whatever the number of shifts.
    """
    rows = _terms(shifts.where("deliveries_time > 0 and deliveries > 0")).withColumn("pace", F.log(F.col("deliveries_time") / F.col("deliveries")))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("pace").alias("spread")).first()
    if not size["n"]:
        return None
    # A courier or area that was never seen gets an index of its own, which has no term.
    numbers, flags = [f"{term}_number" for term in TERMS], [f"{term}_flags" for term in TERMS]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(TERMS), outputCols=numbers, handleInvalid="keep"),
        OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=True),
        VectorAssembler(inputCols=flags, outputCol="features"),
        # Spark averages the squared errors and divides the penalty by the label's spread,
        # so this weighs each squared term like one squared error.
        LinearRegression(labelCol="pace", regParam=size["spread"] / size["n"], elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000),
    ]).fit(rows)


def courier_capacity(dispatches: DataFrame, shifts: DataFrame, profile: DataFrame, day: str) -> DataFrame:
    """Parcels that each dispatched courier can deliver at their own pace in their area.

    ``dispatches`` has dispatch_id, user_id and area. Dispatches to areas without
    shifts are left out; a courier without shifts has the common pace.
    """
    model = fit_pace(shifts)
    columns = ["dispatch_id", "user_id", "area", "time_per_delivery", "available_delivery_time", "max_shipping"]
    known = dispatches.join(shifts.where("deliveries_time > 0 and deliveries > 0").select("area").distinct(), "area", "left_semi")
    paced = _terms(known).withColumn("prediction", F.lit(0.0)) if model is None else model.transform(_terms(known))
    available = profile.where(F.col("day") == day).select("area", "available_delivery_time")
    return (
        paced.withColumn("time_per_delivery", F.exp("prediction"))
        .join(available, "area", "left")
        .withColumn("available_delivery_time", F.coalesce(F.col("available_delivery_time").cast("double"), F.lit(0.0)))
        .withColumn("max_shipping", X.max_capacity("available_delivery_time", "time_per_delivery"))
        .select(*columns)
    )
