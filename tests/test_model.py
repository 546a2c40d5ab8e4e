"""The redemption model: laws of the full-width jobs and exact checks of the evaluation steps."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponlens.operators import features, model
from couponlens.operators.model import ModelSettings
from couponlens.plans import inputs, model_jobs, offline_jobs

SMALL = ModelSettings(hash_slots=1 << 12)


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return features.training_samples(inputs.offline(spark, sf001)).cache()


def test_exact_auc_against_all_pairs(spark):
    # Made-up scores with ties, compared with counting every positive-negative pair.
    rows = [(0.1, 1.0), (0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.8, 1.0), (0.2, 0.0), (0.8, 0.0), (0.5, 0.0)]
    df = spark.createDataFrame(rows, "score double, label double")
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert model.roc_auc(df, score_col="score") == pytest.approx(wins / (len(pos) * len(neg)))
    assert model.roc_auc(df.where("label = 1.0"), score_col="score") is None


def test_validation_auc_laws(spark, sf001):
    row = model_jobs.redemption_validation_auc(spark, sf001).first()
    n = offline_jobs.redemption_training_samples(spark, sf001).count()
    assert row["n_train"] + row["n_valid"] == n
    assert abs(row["n_valid"] / n - 0.2) <= (0.02 if n >= 10_000 else 0.05)
    assert row["auc"] >= 0.58


def test_prediction_laws(spark, sf001, tmp_dir):
    preds = model_jobs.redemption_predictions(spark, sf001, out_dir=tmp_dir)
    kept = offline_jobs.scoring_features(spark, sf001).count()
    assert preds.count() == kept
    stats = preds.agg(F.min("Probability"), F.max("Probability"), F.avg("Probability")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0
    share = offline_jobs.redemption_training_samples(spark, sf001).agg(F.avg("label")).first()[0]
    assert abs(stats[2] - share) <= 0.05
    csv = spark.read.option("header", True).csv(f"{tmp_dir}/predictions_csv")
    assert csv.columns == ["User_id", "Coupon_id", "Date_received", "Probability"] and csv.count() == kept


def test_objective_report_matches_fit_and_optimum(spark, samples):
    fitted = model.fit(samples, SMALL)
    report = model.objective_report(fitted, samples, SMALL.reg_param)
    history = fitted.stages[-1].summary.objectiveHistory
    assert report.n_train == samples.count()
    assert report.objective == pytest.approx(history[-1], rel=1e-6)
    tight = model.fit(samples, ModelSettings(hash_slots=1 << 12, max_iter=300, tol=1e-12))
    best = model.objective_report(tight, samples, SMALL.reg_param).objective
    assert report.objective <= best * 1.001


def test_calibration_and_confusion_laws(spark, samples):
    run = model.validation_run(samples, SMALL)
    n_valid = run["n_valid"]
    bins = model.calibration(run["scored"]).collect()
    assert sum(b["rows"] for b in bins) == n_valid
    for b in bins:
        assert 0.1 * (b["bin"] - 1) - 1e-12 <= b["mean_pred"] <= 0.1 * b["bin"] + 1e-12
    weighted = sum(b["rows"] * b["mean_pred"] for b in bins) / n_valid
    positives = run["scored"].where("label = 1.0").count()
    assert abs(weighted - positives / n_valid) <= (0.03 if n_valid >= 2000 else 0.08)
    c = model.confusion_counts(run["scored"]).first()
    assert c["tp"] + c["fp"] + c["tn"] + c["fn"] == n_valid
    assert c["tp"] + c["fn"] == positives
    run["sided"].unpersist()


def test_numeric_weights_cover_seven_features(spark, samples):
    fitted = model.fit(samples, SMALL)
    rows = model.numeric_weights(fitted, samples)
    assert [r[0] for r in rows] == features.NUMERIC_FEATURES
    coef = fitted.stages[-1].coefficients.toArray()[model.hashed_width(fitted):]
    assert [r[1] for r in rows] == pytest.approx(list(coef))


def test_equal_inputs_get_equal_probabilities(spark, sf001, samples):
    receipts = offline_jobs.scoring_features(spark, sf001)
    scored = model.fit(samples, SMALL).transform(receipts.union(receipts))
    chance = F.round(model.probability_of_use(scored), 12)
    groups = scored.select(*receipts.columns, chance.alias("p")).groupBy(*receipts.columns)
    assert groups.agg(F.countDistinct("p").alias("k"), F.count("p").alias("n")).where("k != 1 or n < 2").isEmpty()


def test_slot_deviations_by_hand(spark):
    from pyspark.ml.linalg import Vectors

    vectors = [Vectors.sparse(4, {1: 2.0}), Vectors.dense([1.0, 0.0, 5.0, 0.0]), Vectors.sparse(4, {1: 1.0, 2: 3.0})]
    df = spark.createDataFrame([(v,) for v in vectors], ["features"])
    assert model.feature_std(df) == pytest.approx(np.std([v.toArray() for v in vectors], axis=0, ddof=1))


def test_many_slots_are_fitted_at_full_width(spark, samples, monkeypatch):
    picked = model.fit(samples, SMALL)
    monkeypatch.setattr(model, "MOST_PICKED_SLOTS", 10)
    full = model.fit(samples, SMALL)
    assert model.hashed_width(full) == SMALL.hash_slots >= model.hashed_width(picked)
    assert full.stages[-1].intercept == pytest.approx(picked.stages[-1].intercept, rel=1e-6)


def test_fit_on_used_slots_equals_full_width_model(spark, sf001):
    """Solving on the hashed slots in use gives the full 2^18-slot model: same objective and predictions."""
    samples = features.training_samples(inputs.offline(spark, sf001)).cache()
    scored = features.scoring_features(inputs.scoring(spark, sf001))
    sliced = model.fit(samples)
    full = model.redemption_pipeline().fit(samples)
    assert model.hashed_width(sliced) < model.HASH_SLOTS
    a, b = sliced.stages[-1], full.stages[-1]
    assert a.summary.totalIterations == b.summary.totalIterations
    assert a.summary.objectiveHistory[-1] == pytest.approx(b.summary.objectiveHistory[-1], rel=1e-9)
    assert a.intercept == pytest.approx(b.intercept, rel=1e-9)
    pa = sorted(map(tuple, model.predictions(sliced, scored).collect()), key=str)
    pb = sorted(map(tuple, model.predictions(full, scored).collect()), key=str)
    assert pa == pb
    samples.unpersist()


def test_sweeps_and_folds(spark, sf0001):
    n = offline_jobs.redemption_training_samples(spark, sf0001).count()
    widths = model_jobs.hash_width_sweep(spark, sf0001, slots=[64, 4096]).collect()
    assert [(r.slots, r.n_features) for r in widths] == [(64, 71), (4096, 4103)]
    penalties = model_jobs.regularization_sweep(spark, sf0001, regs=[0.001, 1.0]).collect()
    assert [r.reg for r in penalties] == [0.001, 1.0] and penalties[0].coef_norm > penalties[1].coef_norm
    folds = model_jobs.cross_validated_auc(spark, sf0001, folds=3).collect()
    assert [r.fold for r in folds] == [1, 2, 3] and sum(r.n_valid for r in folds) == n
    assert all(0 <= r.auc <= 1 for r in [*widths, *penalties, *folds])


def test_history_predicts_june(spark, sf001):
    found = {r["model"]: r for r in model_jobs.redemption_history_model(spark, sf001).collect()}
    assert set(found) == {"ids", "history"}
    assert found["ids"][1:3] == found["history"][1:3] and found["ids"]["n_test"] >= 1000
    assert found["ids"]["auc"] >= 0.58 and found["history"]["auc"] >= 0.65


def test_training_vectors_carry_no_description_of_slots(samples):
    prepare = model.PipelineModel(model.redemption_pipeline(SMALL).getStages()[:2])
    prepared = prepare.transform(samples)
    vectors = model.training_vectors(prepared)
    assert len(str(prepared.schema["features"].metadata)) > SMALL.hash_slots
    assert vectors.columns == ["label", "features"] and vectors.schema["features"].metadata == {}
    assert vectors.exceptAll(prepared.select("label", "features")).isEmpty()


def test_penalties_share_their_vectors_and_rows_score_as_in_the_model(samples, monkeypatch):
    saved = []
    monkeypatch.setattr(model, "training_vectors", lambda df, make=model.training_vectors: saved.append(1) or make(df))
    for fitted in model.fit_penalties(samples, [0.01, 1.0], SMALL):
        want = fitted.transform(samples).select(*samples.columns, model.probability_of_use(samples).alias("p"))
        got = model.score(fitted, samples).select(*samples.columns, model.probability_of_use(samples).alias("p"))
        gaps = got.groupBy(*samples.columns).agg(F.max("p").alias("p")).collect()
        known = {tuple(r)[:-1]: r["p"] for r in want.collect()}
        assert len(gaps) == len(known) and all(r["p"] == pytest.approx(known[tuple(r)[:-1]], abs=1e-12) for r in gaps)
    assert len(saved) == 1


def test_scoring_leaves_out_the_assembled_vector(samples):
    scored = model.score(model.fit(samples, SMALL), samples).select(model.probability_of_use(samples).alias("p"))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "hashed" in plan and "features" not in plan
