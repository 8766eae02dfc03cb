"""Duration model laws: there is no fixed expected output, so the tests
check the model's laws on the regular tables and the early-stopping
logic on hand-made error curves."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from parcelcap import jobs
from parcelcap.config import DEFAULT_CONFIG, BoostingParams
from parcelcap.ml import duration_model as DM
from parcelcap.ml.duration_model import EmptyTrainingSetError, patience_stop

from builders import tables
from conftest import source_dir


def test_patience_stop():
    curve = [5.0, 4.0, 3.0] + [3.5] * 100
    assert patience_stop(curve, 100) == (3, 103)
    assert patience_stop([5.0, 4.0, 4.0, 4.0], 2) == (2, 4)
    assert patience_stop([3.0, 2.0, 1.0], 5) == (3, None)


@pytest.fixture(scope="module")
def fitted(spark):
    run = jobs.daily(spark, source_dir("sf0.01"))
    model, scored = run.fitted
    return run, model, scored.toPandas()


def test_predictions_are_finite_and_beat_the_mean(spark, fitted):
    run, model, scored = fitted
    assert len(scored) == run.training_set.count()
    assert scored["predicted_deliveries_time"].map(math.isfinite).all()
    n = len(scored)
    assert scored["holdout"].sum() == math.ceil(n / 5)
    m = DM.holdout_metrics(spark.createDataFrame(scored)).first()
    assert m.rmse < m.mean_rmse
    hold = scored[scored["holdout"]]
    std = hold["deliveries_time"].astype(float).std(ddof=0)
    assert abs(m.rmse - math.sqrt(max(0.0, 1 - m.r2)) * std) < 1e-6 * max(1.0, m.rmse)


def test_validation_curve_follows_the_stopping_rule(spark, fitted):
    _, model, _ = fitted
    curve = DM.validation_curve(spark, model).toPandas()
    rounds = len(curve)
    best = int(curve[curve["best"]]["round"].iloc[0])
    assert curve["best"].sum() == 1
    assert curve["holdout_rmse"].min() == curve.loc[curve["best"], "holdout_rmse"].iloc[0]
    assert rounds <= DEFAULT_CONFIG.boosting.max_rounds
    assert rounds == DEFAULT_CONFIG.boosting.max_rounds or rounds - best == DEFAULT_CONFIG.boosting.patience


def test_forecast_ratio_and_grid(spark, fitted):
    run, model, _ = fitted
    fc = DM.predict_backlog(model, run.scorable_backlog_volume).toPandas()
    vol = run.scorable_backlog_volume.toPandas()
    assert len(fc) == len(vol)
    ratio = fc["predicted_deliveries_time"] / fc["deliveries"]
    assert ((ratio - fc["predicted_time_per_delivery"]).abs() <= 1e-9 * ratio.abs().clip(lower=1)).all()
    grid = DM.volume_response_grid(model, run.area_vocabulary, run.weekday_vocabulary).toPandas()
    assert len(grid) == run.area_vocabulary.count() * run.weekday_vocabulary.count() * 12
    assert grid["predicted_deliveries_time"].map(math.isfinite).all()


def test_forest_predictions_lie_within_the_labels(spark, fitted):
    run, _, _ = fitted
    _, scored = DM.fit_duration_model(run.training_set, run.area_vocabulary, run.weekday_vocabulary,
                                      DEFAULT_CONFIG, kind="forest")
    df = scored.toPandas()
    train = df[~df["holdout"]]
    lo, hi = train["deliveries_time"].min(), train["deliveries_time"].max()
    assert df["predicted_deliveries_time"].between(lo, hi).all()
    m = DM.holdout_metrics(scored).first()
    assert m.rmse < m.mean_rmse


def test_empty_training_set_fails_clearly(spark):
    t = tables(spark, location_sector=[(1, "A1", 1)])
    run = jobs.DailyRun(t, DEFAULT_CONFIG)
    with pytest.raises(EmptyTrainingSetError):
        run.fitted


def test_boosting_goes_on_from_the_trees_at_hand(spark, monkeypatch):
    rows = spark.range(300).selectExpr(
        "id % 5 = 0 as holdout", "double(id % 11) as area_code", "double(id % 7) as day_code", "double(50 + id * 37 % 101) as deliveries"
    ).withColumn("label", F.expr("deliveries * (60 + 9 * area_code) + 500 * day_code"))
    rows = DM.assemble(rows).cache()
    train, holdout = rows.where("not holdout"), rows.where("holdout")
    params = BoostingParams(step_size=0.3, chunk_rounds=3, max_rounds=25, patience=4)
    whole = DM._boosting(params, 25).fit(train)
    fitted, start = [], DM._boosting
    monkeypatch.setattr(DM, "_boosting", lambda p, rounds: fitted.append(rounds) or start(p, rounds))

    model, rmse, best = DM.fit_boosted(train, holdout, params)

    assert fitted == [3]
    assert len(rmse) == min(25, best + 4) > 3
    errors = whole.evaluateEachIteration(holdout, "squared")
    assert rmse == pytest.approx([e**0.5 for e in errors[: len(rmse)]], rel=1e-9)
    assert model.getNumTrees == best
    last = model.transform(holdout).selectExpr("sqrt(avg(pow(label - prediction, 2)))").first()[0]
    assert last == pytest.approx(min(rmse), rel=1e-9)
