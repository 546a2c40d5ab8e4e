"""How far the values a model is asked about differ from those it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.operators.features import NUMERIC_FEATURES, REDEMPTION_TRAINING_SAMPLES_SQL, SCORING_FEATURES_SQL


def _values(rows: DataFrame, train: int, score: int) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in NUMERIC_FEATURES]
    return rows.select(F.inline(F.array(*cells)), F.lit(train).alias("train"), F.lit(score).alias("score"))


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Per numeric feature: the means on both sides and the largest gap between their distributions.

    The gap is the largest difference, over all values, between the shares of
    rows with at most that value. Rows are counted per distinct value first;
    running sums over the values of a feature then give both shares exactly.
    Every feature has a row; a mean over no rows is NULL, and so is the gap when a side has none.
    """
    values = _values(training, 1, 0).unionByName(_values(scoring, 0, 1))
    counts = values.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("score").alias("score"))
    totals = counts.groupBy("feature").agg(
        F.sum("train").alias("n_train"),
        F.sum("score").alias("n_score"),
        # A side without a value adds nothing to its sum, also where the value is not finite.
        F.sum(F.when(F.col("train") > 0, F.col("value") * F.col("train"))).alias("train_sum"),
        F.sum(F.when(F.col("score") > 0, F.col("value") * F.col("score"))).alias("score_sum"),
    )
    up_to = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.select("feature", F.sum("train").over(up_to).alias("below"), F.sum("score").over(up_to).alias("score_below"))
    gap = F.abs(F.try_divide("below", "n_train") - F.try_divide("score_below", "n_score"))
    gaps = running.join(totals.select("feature", "n_train", "n_score"), "feature").groupBy("feature").agg(F.max(gap).alias("max_gap"))
    names = training.sparkSession.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(gaps, "feature", "left").select(
        "feature",
        F.try_divide("train_sum", "n_train").alias("train_mean"),
        F.try_divide("score_sum", "n_score").alias("score_mean"),
        "max_gap",
    )


def _drift_sql() -> str:
    def one(c: str) -> str:
        share = "(SELECT count(*) FILTER (WHERE {c} <= v) / nullif(count(*), 0) FROM {t})"
        train, score = share.format(c=c, t="train"), share.format(c=c, t="score")
        return f"""SELECT '{c}' AS feature, (SELECT avg({c}) FROM train) AS train_mean, (SELECT avg({c}) FROM score) AS score_mean,
       (SELECT max(abs({train} - {score})) FROM (SELECT {c} AS v FROM train UNION SELECT {c} FROM score) vs) AS max_gap"""

    return f"WITH train AS ({REDEMPTION_TRAINING_SAMPLES_SQL}),\nscore AS ({SCORING_FEATURES_SQL})\n" + "\nUNION ALL\n".join(
        one(c) for c in NUMERIC_FEATURES
    )


# Means and largest gap per feature, the shares counted anew for every value, as DuckDB SQL.
SCORING_FEATURE_DRIFT_SQL = _drift_sql()
