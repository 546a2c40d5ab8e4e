"""The redemption model: hashed ids plus seven numeric features into a logistic regression.

User, merchant and coupon ids are categorical strings hashed together into a
fixed number of slots (``FeatureHasher``), followed by the numeric features
(``VectorAssembler``) and an L2-regularized ``LogisticRegression``. All of it
is Spark ML, so fitting is a sequence of distributed gradient aggregations
and scoring is a per-row projection that also runs on a stream. The fit is
solved on the hashed slots that training rows actually hit (see ``fit``),
which gives the same model as the full width at a fraction of the cost.

Splits and folds come from a seeded 64-bit hash of each sample's fields, not
from ``randomSplit``: the side of a sample then depends only on its values
and the seed, never on how the input is divided into files or partitions,
and a recomputed task puts every row on the same side again.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.operators.features import ID_COLUMNS, NUMERIC_FEATURES
from couponlens.sources.workspace import passing_dir

HASH_SLOTS = 1 << 18
REG_PARAM = 0.01
MAX_ITER = 50
SEED = 42
TRAIN_SHARE = 0.8
_HASH_BUCKETS = 1_000_000
#: Slots in use up to which the fit leaves out the others: picking slots costs each row a search over all picked ones.
MOST_PICKED_SLOTS = 1 << 15


@dataclass(frozen=True)
class ModelSettings:
    """Settings of one redemption model."""

    hash_slots: int = HASH_SLOTS
    reg_param: float = REG_PARAM
    max_iter: int = MAX_ITER
    tol: float = 1e-6


def _hasher(settings: ModelSettings) -> FeatureHasher:
    return FeatureHasher(inputCols=ID_COLUMNS, outputCol="hashed", numFeatures=settings.hash_slots)


def _regression(settings: ModelSettings) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        tol=settings.tol,
    )


def redemption_pipeline(settings: ModelSettings = ModelSettings()) -> Pipeline:
    """The model over all ``hash_slots`` hashed slots plus the numeric features, as specified."""
    assembler = VectorAssembler(inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features")
    return Pipeline(stages=[_hasher(settings), assembler, _regression(settings)])


def used_slots(hashed: DataFrame, col: str = "hashed") -> list[int]:
    """Sorted slot indices that at least one row's hashed vector hits.

    Read from the sparse layout of the vectors (never expanded); the list has
    at most ``hash_slots`` entries, whatever the number of rows.
    """
    slots = hashed.select(F.explode(F.unwrap_udt(col)["indices"]).alias("slot")).distinct()
    return sorted(r["slot"] for r in slots.collect())


def training_vectors(prepared: DataFrame) -> DataFrame:
    """Label and feature vector of every row, without the description that assembling adds for each slot.

    The description has an entry for every hashed slot. Left in the plan, it
    would be sent to every task of every step of the fit.
    """
    return prepared.select("label", F.col("features").alias("features", metadata={}))


def _fit_stages(prepare: list, regressions: list[LogisticRegression], samples: DataFrame) -> list[PipelineModel]:
    """Fit each regression on the vectors that the ``prepare`` stages make.

    The vectors are saved once and read again for the fits, so their many short
    steps carry neither the plan that made them nor the description of the slots.
    """
    spark = samples.sparkSession
    vectors = training_vectors(PipelineModel(prepare).transform(samples))
    with passing_dir(spark, "training-vectors") as path:
        vectors.write.parquet(path)
        saved = spark.read.schema(vectors.schema).parquet(path)
        return fit_many(regressions, lambda regression: PipelineModel([*prepare, regression.fit(saved)]))


def fit(samples: DataFrame, settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit the redemption model; the same model as ``redemption_pipeline``, solved on the slots in use.

    A hashed slot that no training sample hits is zero in every row, so its
    standard deviation is 0: the regression fixes its weight at 0 and leaves
    it out of the penalty. Dropping such slots (``VectorSlicer`` over the used
    ones) therefore leaves the objective, its optimum and every prediction
    unchanged; at scoring time an id landing on an unused slot contributes 0,
    as its zero weight would. The solver then works on as many dimensions as
    there are distinct hashed ids, not ``hash_slots``. Large data use most
    slots; then nothing is left out, and the full width is fitted as it is.
    """
    return fit_penalties(samples, [settings.reg_param], settings)[0]


def fit_penalties(
    samples: DataFrame, penalties: list[float], settings: ModelSettings = ModelSettings()
) -> list[PipelineModel]:
    """The model of ``fit`` for each penalty; all are solved on the same vectors, which are made once."""
    regressions = [_regression(replace(settings, reg_param=penalty)) for penalty in penalties]
    hasher = _hasher(settings)
    slots = used_slots(hasher.transform(samples))
    if len(slots) > MOST_PICKED_SLOTS:
        return _fit_stages(redemption_pipeline(settings).getStages()[:-1], regressions, samples)
    stages = [hasher]
    if slots:
        stages.append(VectorSlicer(inputCol="hashed", outputCol="hashed_used", indices=slots))
        stages.append(VectorAssembler(inputCols=["hashed_used", *NUMERIC_FEATURES], outputCol="features"))
    else:
        stages.append(VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features"))
    return _fit_stages(stages, regressions, samples)


def fit_numeric(samples: DataFrame, columns: list[str], settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """The same regression over numeric ``columns`` alone, without hashed ids."""
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    return _fit_stages([assembler], [_regression(settings)], samples)[0]


def hashed_width(model: PipelineModel) -> int:
    """Number of hashed slots in front of the numeric features in the model's vectors."""
    for stage in model.stages:
        if isinstance(stage, VectorSlicer):
            return len(stage.getIndices())
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][0]
    return model.stages[0].getNumFeatures() if "hashed" in assembler.getInputCols() else 0


def _sample_hash(seed: int, salt: str) -> Column:
    cols = [F.col(c) for c in ["User_id", "Merchant_id", "Coupon_id", "Date_received", "label"]]
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def assign_side(samples: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``side``: ``train`` with chance ``train_share``, else ``valid``, repeatably."""
    u = F.pmod(_sample_hash(seed, "side"), F.lit(_HASH_BUCKETS))
    return samples.withColumn(
        "side", F.when(u < F.lit(int(train_share * _HASH_BUCKETS)), F.lit("train")).otherwise(F.lit("valid"))
    )


def random_side(samples: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``side`` with ``randomSplit``: the sampling of the original job, which depends on partitioning."""
    train, valid = samples.randomSplit([train_share, 1.0 - train_share], seed)
    return train.withColumn("side", F.lit("train")).unionByName(valid.withColumn("side", F.lit("valid")))


def assign_fold(samples: DataFrame, folds: int = 5, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 1..``folds``, each sample at random and repeatably."""
    return samples.withColumn("fold", (F.pmod(_sample_hash(seed, "fold"), F.lit(folds)) + 1).cast("int"))


def stored_slots(vector: Column) -> Column:
    """The slots of a vector's stored values; ``vector`` is read by its fields."""
    return F.when(vector["type"] == 0, vector["indices"]).otherwise(F.sequence(F.lit(0), F.size(vector["values"]) - 1))


def assembled_values(model: PipelineModel) -> tuple[Column, Column]:
    """Slots and values of a row's feature vector, read from the columns that the vector is assembled from."""
    width, inputs = hashed_width(model), model.stages[-2].getInputCols()
    numeric = inputs[1:] if width else inputs
    slots = F.array(*[F.lit(width + i) for i in range(len(numeric))])
    values = F.array(*[F.col(c).cast("double") for c in numeric])
    if not width:
        return slots, values
    hashed = F.unwrap_udt(inputs[0])
    return F.concat(stored_slots(hashed), slots), F.concat(hashed["values"], values)


def score(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """``model.transform`` with the margins looked up slot by slot: adds ``rawPrediction`` and ``probability``.

    A fit that leaves many slots unused keeps its weights sparse, and the
    regression's own ``transform`` then passes over all weights for every row.
    Here a row costs only as much as the values it stores. The assembled vector
    is not needed for it: unless the caller reads ``features``, no task gets the
    description of every slot that assembling adds.
    """
    *prepare, regression = model.stages
    weights, intercept = regression.coefficients.toArray(), float(regression.intercept)

    @F.pandas_udf("double")
    def margin(slots: pd.Series, values: pd.Series) -> pd.Series:
        if slots.empty:
            return pd.Series(dtype="float64")
        rows = np.repeat(np.arange(len(slots)), slots.map(len))
        products = weights[np.concatenate(slots.to_list())] * np.concatenate(values.to_list())
        return pd.Series(np.bincount(rows, products, len(slots)) + intercept)

    scored = PipelineModel(prepare).transform(samples).withColumn("_margin", margin(*assembled_values(model)))
    m = F.col("_margin")
    chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return scored.withColumns(
        {"rawPrediction": array_to_vector(F.array(-m, m)), "probability": array_to_vector(F.array(F.lit(1.0) - chance, chance))}
    ).drop("_margin")


def probability_of_use(scored: DataFrame) -> Column:
    """The predicted chance of label 1, from the model's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def roc_auc(
    scored: DataFrame, score_col: str = "rawPrediction", label_col: str = "label", num_bins: int = 0
) -> float | None:
    """Exact area under the ROC curve, tied scores counted one half.

    ``num_bins=0`` keeps every distinct score: Spark sorts the (score, counts)
    pairs with a range shuffle and sums per partition, so no bins are merged
    and no rows meet in one task. A positive ``num_bins`` down-samples the
    curve to about that many points (faster, approximate). ``score_col`` may
    be a vector (rawPrediction) or a plain double. The scores are read several
    times, so they are kept until the area is known.
    """
    pairs = persisted(scored.select(score_col, label_col))
    try:
        counts = pairs.agg(
            F.count_if(F.col(label_col) == 1.0).alias("pos"), F.count_if(F.col(label_col) != 1.0).alias("neg")
        ).first()
        if not counts or counts["pos"] == 0 or counts["neg"] == 0:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=num_bins
        )
        return float(evaluator.evaluate(pairs))
    finally:
        pairs.unpersist()


def persisted(df: DataFrame) -> DataFrame:
    """Keep rows that several fits read; recomputed from lineage if an executor is lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def validation_run(
    samples: DataFrame, settings: ModelSettings = ModelSettings(), seed: int = SEED, split: str = "hash"
) -> dict:
    """Fit on the train side, score the valid side: counts, AUC, model and scored rows.

    ``split="hash"`` (the default) assigns sides from a seeded hash of each
    sample; ``split="random"`` uses ``randomSplit``.
    """
    sided = persisted(assign_side(samples, seed) if split == "hash" else random_side(samples, seed))
    train = sided.where(F.col("side") == "train")
    valid = sided.where(F.col("side") == "valid")
    model = fit(train, settings)
    scored = persisted(score(model, valid).select("label", "rawPrediction", "probability"))
    n = sided.groupBy("side").count().collect()
    sizes = {r["side"]: r["count"] for r in n}
    return {
        "n_train": sizes.get("train", 0),
        "n_valid": sizes.get("valid", 0),
        "auc": roc_auc(scored),
        "model": model,
        "scored": scored,
        "sided": sided,
    }


def fit_many(jobs: list, run, parallelism: int = 8) -> list:
    """Run independent fits concurrently; each fit is its own set of Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        return list(pool.map(run, jobs))


def feature_std(features: DataFrame, col: str = "features") -> np.ndarray:
    """Sample standard deviation (divisor n - 1) of every slot.

    Stored values are summed by slot, so no task holds a whole dense vector; the
    zeros that sparse vectors leave out are added from the number of rows.
    """
    v = F.unwrap_udt(col)
    width = F.when(v["type"] == 0, v["size"]).otherwise(F.size(v["values"]))
    rows, size = features.agg(F.count(F.lit(1)), F.max(width)).first()
    cells = features.select(F.explode(F.arrays_zip(stored_slots(v).alias("slot"), v["values"].alias("value"))).alias("cell"))
    found = (
        cells.groupBy(F.col("cell.slot").alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("cell.value").alias("mean"), F.var_pop("cell.value").alias("var"))
        .toPandas()
    )
    squares = found["n"] * found["var"] + found["n"] * (rows - found["n"]) / max(rows, 1) * found["mean"] ** 2
    std = np.zeros(size or 0)
    std[found["slot"].to_numpy()] = np.sqrt(squares / max(rows - 1, 1))
    return std


@dataclass
class FitReport:
    n_train: int
    objective: float
    intercept: float
    coef_norm: float


def objective_report(
    model: PipelineModel, samples: DataFrame, reg_param: float, std: np.ndarray | None = None
) -> FitReport:
    """The value the fit reached on its own objective, recomputed over the samples.

    Objective: mean log loss plus ``reg_param / 2`` times the sum of squared
    standardized weights ``(w_j * s_j)^2``; the intercept is not penalized.
    The loss is a distributed mean of a numerically stable log loss from the
    margin; the penalty needs only the weights and slot deviations, both the
    size of the model. ``std`` gives the deviations if they are known, as they
    are the same for every model on the same vectors.
    """
    lr = model.stages[-1]
    assembled = score(model, samples)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    y = F.col("label")
    # log(1 + exp(-m)) for label 1 and log(1 + exp(m)) for label 0, without overflow.
    signed = F.when(y == 1.0, margin).otherwise(-margin)
    loss = F.greatest(-signed, F.lit(0.0)) + F.log1p(F.exp(-F.abs(signed)))
    agg = assembled.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss")).first()
    std = feature_std(assembled) if std is None else std
    w = lr.coefficients.toArray()
    scaled = w * std
    penalty_sq = float(np.dot(scaled, scaled))
    return FitReport(
        n_train=int(agg["n"]),
        objective=float(agg["loss"]) + 0.5 * reg_param * penalty_sq,
        intercept=float(lr.intercept),
        coef_norm=math.sqrt(penalty_sq),
    )


def numeric_weights(model: PipelineModel, samples: DataFrame) -> list[tuple]:
    """Weights of the seven numeric features: raw, slot deviation and standardized."""
    lr = model.stages[-1]
    hashed_slots = hashed_width(model)
    numeric = samples.select(F.array(*[F.col(c) for c in NUMERIC_FEATURES]).alias("x"))
    stds = numeric.select(
        *[F.stddev_samp(F.col("x")[i]).alias(c) for i, c in enumerate(NUMERIC_FEATURES)]
    ).first()
    w = lr.coefficients.toArray()[hashed_slots:]
    rows = []
    for i, name in enumerate(NUMERIC_FEATURES):
        s = float(stds[name] or 0.0)
        rows.append((name, float(w[i]), s, float(w[i]) * s))
    return rows


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Validation rows in equal-width probability bins: rows, mean prediction, share of label 1."""
    p = probability_of_use(scored)
    b = F.least(F.floor(p * bins).cast("int") + 1, F.lit(bins))
    return (
        scored.select(b.alias("bin"), p.alias("p"), F.col("label"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_pred"), F.avg("label").alias("pos_rate"))
    )


def confusion_counts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    p = probability_of_use(scored)
    pred = p > threshold
    pos = F.col("label") == 1.0
    return scored.agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    )


def predictions(
    model: PipelineModel,
    features: DataFrame,
    digits: int = 6,
    columns: tuple[str, ...] = ("User_id", "Coupon_id", "Date_received"),
) -> DataFrame:
    """One prediction per receipt: ``columns`` of the receipt and the rounded chance of use."""
    scored = score(model, features)
    return scored.select(*columns, F.round(probability_of_use(scored), digits).alias("Probability"))


def vector_stats(assembled: DataFrame, hashed_slots: int) -> DataFrame:
    """Per sample: vector size, sum and non-zero count of the hashed slots, and the numeric slots.

    The vectors are read by their fields (``type, size, indices, values``),
    which keeps the sparse layout: a hashed vector with 2^18 slots is never
    expanded to a dense array.
    """
    hashed_values = F.filter(F.unwrap_udt("hashed")["values"], lambda v: v != 0.0)
    f = F.unwrap_udt("features")
    size = F.when(f["type"] == 0, f["size"]).otherwise(F.size(f["values"]))
    slot_values = F.map_from_arrays(f["indices"], f["values"])

    def slot(i: int) -> Column:
        dense = F.get(f["values"], F.lit(hashed_slots + i))
        sparse = F.coalesce(F.element_at(slot_values, F.lit(hashed_slots + i)), F.lit(0.0))
        return F.when(f["type"] == 0, sparse).otherwise(dense)

    return assembled.select(
        "User_id",
        "Coupon_id",
        "Date_received",
        size.cast("int").alias("n_slots"),
        F.aggregate(hashed_values, F.lit(0.0), lambda acc, v: acc + v).alias("hashed_total"),
        F.size(hashed_values).cast("int").alias("hashed_nonzero"),
        *[slot(i).alias(name) for i, name in enumerate(NUMERIC_FEATURES)],
    )
