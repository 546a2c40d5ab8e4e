"""Model jobs: splitting, feature vectors, fitting, validation, sweeps and predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from couponlens.functions.rules import compact_date
from couponlens.operators import features, history, model, recommendations, store_coupons, stores
from couponlens.operators.model import ModelSettings
from couponlens.plans.inputs import offline, scoring
from couponlens.sources import sinks
from couponlens.sources.workspace import new_output_dir, passing_dir

SWEEP_SLOTS = [1 << 12, 1 << 14, 1 << 16, 1 << 18]
SWEEP_REGS = [0.0001, 0.001, 0.01, 0.1, 1.0]
#: The month that tests the models, and the last receipt day whose 15 days to use a coupon end before it.
TEST_MONTH = (dt.date(2016, 6, 1), dt.date(2016, 6, 30))
LAST_TRAINING_DAY = dt.date(2016, 5, 16)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_samples(offline(spark, data_dir))


def _frame(spark: SparkSession, rows: list[tuple], fields: list[tuple[str, object]]) -> DataFrame:
    schema = StructType([StructField(n, t, True) for n, t in fields])
    return spark.createDataFrame(rows, schema)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training sample on the train (80%) or valid (20%) side, repeatably with seed 42."""
    return model.assign_side(_samples(spark, data_dir)).select("User_id", "Coupon_id", "Date_received", "side")


def feature_vectors(spark: SparkSession, data_dir: str, hash_slots: int = model.HASH_SLOTS) -> DataFrame:
    """Each training sample's feature vector, summarized: size, hashed slot sum and non-zeros, numeric slots."""
    fitted_stages = model.redemption_pipeline(ModelSettings(hash_slots=hash_slots)).getStages()[:2]
    assembled = PipelineModel(fitted_stages).transform(_samples(spark, data_dir))
    return model.vector_stats(assembled, hash_slots)


def roc_auc_fixed_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the discount size (1 - fraction paid, 6 decimals) against the label."""
    scored = _samples(spark, data_dir).select(
        F.round(F.lit(1.0) - F.col("discount_rate_f"), 6).alias("score"), "label"
    )
    counts = scored.agg(
        F.count_if(F.col("label") == 1.0).alias("n_pos"), F.count_if(F.col("label") != 1.0).alias("n_neg")
    ).first()
    auc = model.roc_auc(scored, score_col="score")
    return _frame(
        spark, [(counts["n_pos"], counts["n_neg"], auc)],
        [("n_pos", LongType()), ("n_neg", LongType()), ("auc", DoubleType())],
    )


def redemption_validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on 80% of the samples and report the ROC AUC on the other 20%."""
    run = model.validation_run(_samples(spark, data_dir))
    print(f"Validation AUC: {run['auc']:.6f}" if run["auc"] is not None else "Validation AUC: undefined")
    run["sided"].unpersist()
    run["scored"].unpersist()
    return _frame(
        spark, [(run["n_train"], run["n_valid"], run["auc"])],
        [("n_train", LongType()), ("n_valid", LongType()), ("auc", DoubleType())],
    )


def redemption_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit on all training samples and predict each July receipt's chance of use; exported as CSV."""
    out = out_dir or new_output_dir(spark, "redemption_predictions")
    samples = model.persisted(_samples(spark, data_dir))
    fitted = model.fit(samples)
    preds = model.predictions(fitted, features.scoring_features(scoring(spark, data_dir)))
    sinks.write_parquet(preds, f"{out}/predictions")
    saved = spark.read.parquet(f"{out}/predictions")
    sinks.write_csv(saved, f"{out}/predictions_csv")
    samples.unpersist()
    return saved


def validate_and_predict(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[float | None, DataFrame]:
    """The model step of the batch run: validation AUC and predictions, with the two fits run concurrently.

    The 80/20 validation fit and the refit on all samples do not depend on
    each other, so they run as two concurrent sets of Spark jobs; predictions are
    written only when both succeeded. Prints the validation AUC; returns it with the predictions written under ``out_dir``.
    """
    samples = model.persisted(_samples(spark, data_dir))

    def validate(_: int):
        run = model.validation_run(samples)
        run["sided"].unpersist()
        run["scored"].unpersist()
        return run["auc"]

    def refit(_: int):
        return model.fit(samples)

    auc, fitted = model.fit_many([0, 1], lambda i: validate(i) if i == 0 else refit(i), parallelism=2)
    preds = model.predictions(fitted, features.scoring_features(scoring(spark, data_dir)))
    sinks.write_parquet(preds, f"{out_dir}/predictions")
    saved = spark.read.parquet(f"{out_dir}/predictions")
    sinks.write_csv(saved, f"{out_dir}/predictions_csv")
    print(f"Validation AUC: {auc:.6f}" if auc is not None else "Validation AUC: undefined")
    samples.unpersist()
    return auc, saved


def redemption_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all samples and report the objective reached, intercept and standardized weight norm."""
    samples = model.persisted(_samples(spark, data_dir))
    settings = ModelSettings()
    fitted = model.fit(samples, settings)
    report = model.objective_report(fitted, samples, settings.reg_param)
    samples.unpersist()
    return _frame(
        spark, [(report.n_train, report.objective, report.intercept, report.coef_norm)],
        [("n_train", LongType()), ("objective", DoubleType()), ("intercept", DoubleType()), ("coef_norm", DoubleType())],
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows in ten probability bins: rows, mean prediction and observed rate."""
    run = model.validation_run(_samples(spark, data_dir))
    result = model.calibration(run["scored"]).collect()
    run["sided"].unpersist()
    run["scored"].unpersist()
    return _frame(
        spark, [tuple(r) for r in result],
        [("bin", IntegerType()), ("rows", LongType()), ("mean_pred", DoubleType()), ("pos_rate", DoubleType())],
    )


def validation_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives on the validation side at probability 0.5."""
    run = model.validation_run(_samples(spark, data_dir))
    result = model.confusion_counts(run["scored"]).collect()
    run["sided"].unpersist()
    run["scored"].unpersist()
    return _frame(
        spark, [tuple(r) for r in result],
        [("tp", LongType()), ("fp", LongType()), ("tn", LongType()), ("fn", LongType())],
    )


def hash_width_sweep(spark: SparkSession, data_dir: str, slots: list[int] | None = None) -> DataFrame:
    """Validation AUC for several hash widths of the id features, all on one split."""
    sided = model.persisted(model.assign_side(_samples(spark, data_dir)))
    train = sided.where(F.col("side") == "train")
    valid = sided.where(F.col("side") == "valid")

    def run(width: int) -> tuple:
        fitted = model.fit(train, ModelSettings(hash_slots=width))
        return (width, width + len(features.NUMERIC_FEATURES), model.roc_auc(model.score(fitted, valid)))

    rows = model.fit_many(slots or SWEEP_SLOTS, run)
    sided.unpersist()
    return _frame(spark, rows, [("slots", IntegerType()), ("n_features", IntegerType()), ("auc", DoubleType())])


def regularization_sweep(spark: SparkSession, data_dir: str, regs: list[float] | None = None) -> DataFrame:
    """Validation AUC and standardized weight norm for several L2 penalties, all on one split."""
    sided = model.persisted(model.assign_side(_samples(spark, data_dir)))
    train = model.persisted(sided.where(F.col("side") == "train"))
    valid = sided.where(F.col("side") == "valid")

    regs = regs or SWEEP_REGS
    fits = model.fit_penalties(train, regs)
    std = model.feature_std(PipelineModel(fits[0].stages[:-1]).transform(train))

    def run(job: tuple) -> tuple:
        reg, fitted = job
        report = model.objective_report(fitted, train, reg, std)
        return (float(reg), model.roc_auc(model.score(fitted, valid)), report.coef_norm)

    rows = model.fit_many([*zip(regs, fits)], run)
    train.unpersist()
    sided.unpersist()
    return _frame(spark, rows, [("reg", DoubleType()), ("auc", DoubleType()), ("coef_norm", DoubleType())])


def cross_validated_auc(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated AUC: fit on four folds, score the fifth, for each fold."""
    assigned = model.persisted(model.assign_fold(_samples(spark, data_dir), folds))

    def run(k: int) -> tuple:
        held = assigned.where(F.col("fold") == k)
        fitted = model.fit(assigned.where(F.col("fold") != k))
        return (k, held.count(), model.roc_auc(model.score(fitted, held)))

    rows = model.fit_many(list(range(1, folds + 1)), run)
    assigned.unpersist()
    return _frame(spark, rows, [("fold", IntegerType()), ("n_valid", LongType()), ("auc", DoubleType())])


def redemption_history_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether past behaviour predicts the redemptions of June better than hashed ids: AUC of both models.

    Both train on receipts whose outcome was known before June. Without rows on
    either side the AUC is NULL. The receipts with their history are saved once,
    since both fits and both tests read them.
    """
    past = offline(spark, data_dir)
    samples = history.add_use_rates(history.add_history(features.training_samples(past), past))
    received = compact_date("Date_received")
    in_training, in_test = received <= F.lit(LAST_TRAINING_DAY), received.between(*map(F.lit, TEST_MONTH))
    known = [*features.NUMERIC_FEATURES, *history.HISTORY_COUNTS, *history.HISTORY_RATES]
    with passing_dir(spark, "history-samples") as path:
        samples.where(in_training | in_test).write.parquet(path)
        saved = spark.read.schema(samples.schema).parquet(path)
        train, test = saved.where(in_training), saved.where(in_test)
        fits = {"ids": lambda: model.fit(train), "history": lambda: model.fit_numeric(train, known)}
        n_train, n_test = train.count(), test.count()

        def run(name: str) -> tuple:
            auc = model.roc_auc(model.score(fits[name](), test)) if n_train and n_test else None
            return (name, n_train, n_test, auc)

        rows = model.fit_many(list(fits), run)
    return _frame(
        spark, rows, [("model", StringType()), ("n_train", LongType()), ("n_test", LongType()), ("auc", DoubleType())]
    )


def store_coupon_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, what coupons have saved its customers and what the July receipts are expected to add."""
    past = offline(spark, data_dir)
    samples = model.persisted(features.training_samples(past))
    fitted = model.fit(samples)
    samples.unpersist()
    july = features.scoring_features(scoring(spark, data_dir))
    expected = model.predictions(fitted, july, columns=("Merchant_id", "manjian_reduction"))
    return store_coupons.coupon_budget(past, expected)


def store_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten stores new to each customer, learned from all purchases before June, so that June can test them."""
    bought = stores.purchases(offline(spark, data_dir))
    return recommendations.recommend_stores(bought.where(F.col("day") < F.lit(TEST_MONTH[0])))


def numeric_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weights of the seven numeric features, raw and scaled by each feature's deviation.

    ``scaled_weight`` (weight times standard deviation) is the change in the
    log-odds of redemption for a one-deviation change of the feature, which
    makes the features comparable; ``importance`` ranks them by its size.
    """
    samples = model.persisted(_samples(spark, data_dir))
    fitted = model.fit(samples)
    rows = model.numeric_weights(fitted, samples)
    samples.unpersist()
    ranked = sorted(rows, key=lambda r: -abs(r[3]))
    order = {r[0]: i + 1 for i, r in enumerate(ranked)}
    return _frame(
        spark, [(*r, order[r[0]]) for r in rows],
        [("feature", StringType()), ("weight", DoubleType()), ("feature_std", DoubleType()),
         ("scaled_weight", DoubleType()), ("importance", IntegerType())],
    )


def _fixed_score_auc_sql() -> str:
    from couponlens.operators.features import REDEMPTION_TRAINING_SAMPLES_SQL

    return f"""WITH s AS (
  SELECT round((1.0 - discount_rate_f)::DECIMAL(38, 12), 6)::DOUBLE AS score, label
  FROM ({REDEMPTION_TRAINING_SAMPLES_SQL}) t),
g AS (SELECT score, count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label <> 1.0) AS n
      FROM s GROUP BY score),
c AS (SELECT *, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_below
      FROM g)
SELECT sum(p)::BIGINT AS n_pos, sum(n)::BIGINT AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN (sum(p * n_below) + 0.5 * sum(p * n)) / (sum(p)::DOUBLE * sum(n)::DOUBLE) END AS auc
FROM c"""


# Exact AUC of the fixed discount score by the rank formula, ties counted one half, as DuckDB SQL.
ROC_AUC_FIXED_SCORE_SQL = _fixed_score_auc_sql()
