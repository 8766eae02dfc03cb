"""The duration model: total delivery seconds of an area-day from its area
code, weekday code and parcel volume.

Boosted regression trees (Spark ML ``GBTRegressor``, squared loss) are fitted
on a seeded 80/20 split of the training set. The holdout drives early
stopping: boosting stops once ``patience`` rounds pass without a lower
holdout RMSE, and the kept model is the one of the best round. Spark's own
validation stop has no patience, so the fit is run for a block of rounds,
the holdout error of every round is read from the fitted model in one
distributed pass, and further trees are added until the patience runs out.
Each tree is fitted once: boosting goes on from the trees at hand, and the
first ``r`` trees of a longer fit are the ``r``-round model.

The training set has at most one row per area and local date, so it stays
small while the item tables grow; it is checkpointed once and every round
reads the saved copy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcap import functions as X
from parcelcap.config import BoostingParams, RunConfig
from parcelcap.operators.ranking import holdout_assignment
from parcelcap.plans.training import area_rates, area_vocabulary, encode, training_set_from_totals, weekday_vocabulary
from parcelcap.session import checkpointed

FEATURES = ("area_code", "day_code", "deliveries")
ROW_KEYS = ("date", "area")


class EmptyTrainingSetError(ValueError):
    """No training rows are left after cleaning, so no model can be fitted."""


@dataclass
class DurationModel:
    """A fitted model with the two vocabularies it was fitted with."""

    model: object
    area_vocabulary: DataFrame
    weekday_vocabulary: DataFrame
    kind: str = "boosted"
    rounds_run: int = 0
    best_round: int = 0
    holdout_rmse: list[float] = field(default_factory=list)

    def encode(self, df: DataFrame) -> DataFrame:
        """Attach area and weekday codes; rows with unseen values are dropped."""
        return encode(encode(df, self.area_vocabulary, "area", "area_code"), self.weekday_vocabulary, "day", "day_code")

    def predict_totals(self, df: DataFrame, output: str = "predicted_deliveries_time") -> DataFrame:
        """Predicted total seconds for rows with area, day and deliveries."""
        assembled = assemble(self.encode(df))
        scored = self.model.transform(assembled)
        return scored.drop("features", "area_code", "day_code").withColumnRenamed("prediction", output)


def assemble(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector of area code, weekday code and volume."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def encoded_training_rows(training_set: DataFrame, area_vocab: DataFrame, day_vocab: DataFrame) -> DataFrame:
    """Feature rows: area and weekday codes, volume, and total seconds as label."""
    enc = encode(encode(training_set, area_vocab, "area", "area_code"), day_vocab, "day", "day_code")
    return enc.select(
        "date", "area", "area_code", "day_code", "deliveries",
        F.col("deliveries_time").cast("double").alias("label"),
    )


def split_training_rows(training_set: DataFrame, config: RunConfig) -> DataFrame:
    return holdout_assignment(training_set, ROW_KEYS, config.holdout_fraction, config.holdout_seed)


def _tree_params(params: BoostingParams) -> dict:
    return dict(
        featuresCol="features",
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances_per_node,
        minInfoGain=params.min_info_gain,
        maxBins=params.max_bins,
        seed=params.seed,
    )


def _boosting(params: BoostingParams, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        labelCol="label",
        lossType="squared",
        maxIter=rounds,
        stepSize=params.step_size,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        **_tree_params(params),
    )


def boosted_model(trees: list[DecisionTreeRegressionModel], weights: list[float]) -> GBTRegressionModel:
    """The boosted model that consists of ``trees``, each with its weight."""
    jvm = SparkSession.active().sparkContext._jvm
    tree_array = JavaWrapper._new_java_array([t._java_obj for t in trees], jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    weight_array = JavaWrapper._new_java_array(weights, jvm.double)
    name = "org.apache.spark.ml.regression.GBTRegressionModel"
    return GBTRegressionModel(JavaWrapper._new_java_obj(name, GBTRegressor().uid, tree_array, weight_array))


# Rounds after which the predictions so far are saved, so that a round evaluates few trees.
SAVED_EVERY = 20


def more_trees(
    train: DataFrame, trees: list[DecisionTreeRegressionModel], weights: list[float], params: BoostingParams, rounds: int
) -> list[DecisionTreeRegressionModel]:
    """The trees of the next ``rounds`` boosting rounds after ``trees``.

    A round fits one tree to the gradient of the squared loss, twice what the
    trees before it leave of the label.
    """
    learner = DecisionTreeRegressor(labelCol="_gradient", predictionCol="_step", **_tree_params(params))
    so_far = boosted_model(trees, weights).transform(train.select("features", "label"))
    new: list[DecisionTreeRegressionModel] = []
    while len(new) < rounds:
        left = checkpointed(so_far.select("features", (F.col("label") - F.col("prediction")).alias("label")))
        recent: list[DecisionTreeRegressionModel] = []
        so_far = left.withColumn("prediction", F.lit(0.0))
        while len(recent) < min(SAVED_EVERY, rounds - len(new)):
            recent.append(learner.fit(so_far.withColumn("_gradient", 2 * (F.col("label") - F.col("prediction")))))
            so_far = boosted_model(recent, [params.step_size] * len(recent)).transform(left)
        new += recent
    return new


def patience_stop(rmse: list[float], patience: int) -> tuple[int, int | None]:
    """Best round (1-based, earliest on ties) and the round at which
    ``patience`` rounds have passed without improvement, or None."""
    best, best_err = 0, math.inf
    for i, err in enumerate(rmse, start=1):
        if err < best_err:
            best, best_err = i, err
        elif i - best >= patience:
            return best, i
    return best, None


def fit_boosted(train: DataFrame, holdout: DataFrame, params: BoostingParams):
    """Fit with patience-based early stopping. Returns the model of the best
    round, the holdout RMSE of every round run, and the best round."""
    model = _boosting(params, min(params.chunk_rounds, params.max_rounds)).fit(train)
    trees, weights = list(model.trees), list(model.treeWeights)
    while True:
        errors = boosted_model(trees, weights).evaluateEachIteration(holdout, "squared")
        rmse = [math.sqrt(max(e, 0.0)) for e in errors]
        best, stop = patience_stop(rmse, params.patience)
        if stop is not None or len(trees) >= params.max_rounds:
            break
        # No earlier round can be the one at which the patience runs out.
        rounds = min(params.max_rounds, best + params.patience) - len(trees)
        trees += more_trees(train, trees, weights, params, rounds)
        weights += [params.step_size] * rounds
    return boosted_model(trees[:best], weights[:best]), rmse[:stop], best


def prepare(training_set: DataFrame, area_vocab: DataFrame, day_vocab: DataFrame, config: RunConfig) -> DataFrame:
    """Encoded, assembled and split training rows, checkpointed."""
    rows = split_training_rows(training_set, config)
    enc = encode(encode(rows, area_vocab, "area", "area_code"), day_vocab, "day", "day_code")
    enc = enc.withColumn("label", F.col("deliveries_time").cast("double"))
    saved = checkpointed(assemble(enc))
    # Area-day rows are few; one partition per ~20,000 rows keeps every
    # boosting round to a handful of small tasks.
    parts = max(1, min(enc.sparkSession.sparkContext.defaultParallelism, saved.count() // 20_000 + 1))
    return saved.coalesce(parts)


def fit_duration_model(
    training_set: DataFrame,
    area_vocab: DataFrame,
    day_vocab: DataFrame,
    config: RunConfig,
    kind: str = "boosted",
) -> tuple[DurationModel, DataFrame]:
    """Fit the model and score every training row.

    Returns the model bundle and the training rows with ``holdout`` and
    ``predicted_deliveries_time``. Raises :class:`EmptyTrainingSetError`
    when no training row is left.
    """
    area_vocab = checkpointed(area_vocab)
    day_vocab = checkpointed(day_vocab)
    rows = prepare(training_set, area_vocab, day_vocab, config)
    if rows.isEmpty():
        raise EmptyTrainingSetError("no training rows remain after cleaning; the duration model cannot be fitted")
    train = rows.filter(~F.col("holdout"))
    holdout = rows.filter(F.col("holdout"))
    if kind == "boosted":
        if holdout.isEmpty() or train.isEmpty():
            raise EmptyTrainingSetError("the training set is too small to hold out validation rows")
        model, curve, best = fit_boosted(train, holdout, config.boosting)
        bundle = DurationModel(model, area_vocab, day_vocab, "boosted", len(curve), best, curve)
    elif kind == "forest":
        forest = RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            numTrees=config.forest_trees,
            maxDepth=config.boosting.max_depth + 4,
            maxBins=config.boosting.max_bins,
            featureSubsetStrategy="all",
            seed=config.boosting.seed,
        )
        bundle = DurationModel(forest.fit(train), area_vocab, day_vocab, "forest")
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    scored = bundle.model.transform(rows).select(
        "date", "area", "day", "deliveries", "deliveries_time", "holdout",
        F.col("prediction").alias("predicted_deliveries_time"),
    )
    return bundle, scored


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Validation RMSE and R squared on the holdout rows, and the RMSE of
    predicting the mean label of the fitting rows. One row, from one
    aggregation with conditional sums."""
    y = F.col("deliveries_time").cast("double")
    err = F.col("predicted_deliveries_time") - y
    hold = F.col("holdout")
    stats = scored.agg(
        F.count(F.when(hold, 1)).alias("holdout_rows"),
        F.sum(F.when(hold, err * err)).alias("_sse"),
        F.sum(F.when(hold, y)).alias("_sy"),
        F.sum(F.when(hold, y * y)).alias("_syy"),
        F.avg(F.when(~hold, y)).alias("_train_mean"),
    )
    n = F.col("holdout_rows").cast("double")
    sst = F.col("_syy") - F.col("_sy") * F.col("_sy") / n
    # Mean predictor: sum (y - m)^2 = syy - 2 m sy + n m^2.
    m = F.col("_train_mean")
    mean_sse = F.col("_syy") - F.lit(2.0) * m * F.col("_sy") + n * m * m
    return stats.select(
        F.col("holdout_rows").cast("long").alias("holdout_rows"),
        F.sqrt(X.per_item("_sse", n)).alias("rmse"),
        (F.lit(1.0) - X.per_item("_sse", sst)).alias("r2"),
        F.sqrt(X.per_item(mean_sse, n)).alias("mean_rmse"),
    )


def validation_curve(spark: SparkSession, model: DurationModel) -> DataFrame:
    """Holdout RMSE after each round, with the best round flagged."""
    rows = [(i, float(e), i == model.best_round) for i, e in enumerate(model.holdout_rmse, start=1)]
    return spark.createDataFrame(rows, "round INT, holdout_rmse DOUBLE, best BOOLEAN")


def predict_backlog(model: DurationModel, volume: DataFrame) -> DataFrame:
    """Predicted total and per-parcel seconds for (area, day) volumes that
    the model knows; unseen areas or weekdays get no row."""
    scored = model.predict_totals(volume.select("area", "day", "deliveries"))
    return scored.select(
        "area",
        "day",
        "deliveries",
        "predicted_deliveries_time",
        X.per_item("predicted_deliveries_time", "deliveries").alias("predicted_time_per_delivery"),
    )


def future_test(busy: DataFrame, config: RunConfig) -> DataFrame:
    """The latest busy area-days, predicted by the duration model and by plain
    area rates that both learned from earlier dates only.

    The latest fifth of the dates (``config.holdout_fraction``, rounded up) is
    predicted, outliers included, where area and weekday occur in the cleaned
    earlier rows. Raises :class:`EmptyTrainingSetError` if none of those is left.
    """
    busy = checkpointed(busy)
    dates = busy.select("date").distinct()
    later = math.ceil(dates.count() * Fraction(config.holdout_fraction).limit_denominator(10_000))
    since = dates.orderBy(F.desc("date")).limit(later).agg(F.min("date")).first()[0]
    earlier = checkpointed(training_set_from_totals(busy.where(F.col("date") < F.lit(since)), config))
    model, _ = fit_duration_model(earlier, area_vocabulary(earlier), weekday_vocabulary(earlier), config)
    scored = model.predict_totals(busy.where(F.col("date") >= F.lit(since)), "model_seconds")
    return scored.join(area_rates(earlier), "area").select(
        "date", "area", "day", "deliveries", "deliveries_time",
        (F.col("deliveries") * F.col("rate")).alias("rate_seconds"), "model_seconds",
    )


GRID_VOLUMES = tuple(range(10, 121, 10))


def volume_response_grid(
    model: DurationModel, area_vocab: DataFrame, day_vocab: DataFrame, volumes=GRID_VOLUMES
) -> DataFrame:
    """Predicted seconds per parcel of every known area and weekday at each
    of ``volumes``.

    Weekday names are at most seven, so they are read to the driver and
    expanded next to each area with the volumes; no join is needed to build
    the grid.
    """
    days = sorted(r[0] for r in day_vocab.select("day").collect())
    grid = area_vocab.select(
        "area",
        F.explode(F.array(*[F.lit(d) for d in days])).alias("day"),
    ).select("area", "day", F.explode(F.array(*[F.lit(v).cast("long") for v in volumes])).alias("deliveries"))
    scored = model.predict_totals(grid)
    return scored.select(
        "area",
        "day",
        F.col("deliveries").alias("volume"),
        "predicted_deliveries_time",
        X.per_item("predicted_deliveries_time", "deliveries").alias("predicted_time_per_delivery"),
    )
