"""A quality classifier: perplexity under an n-gram model of trusted text.

The model has interpolated modified Kneser-Ney estimates of byte n-grams. Its
tables are built by joins that Spark deals by n-gram: counts, the discounts of
each order, and the probabilities of an order from those of the order below. A
document is rejected when its perplexity lies outside what trusted documents
of its language have, with some tolerance. Every task has the whole model while
it is small. A larger one stays dealt by context, and gives the same perplexities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.llm.byte_contexts import CODED_BYTES, codes_of, count_codes, distinct_codes, find, largest_part
from couponlens.llm.dealt_model import DealtModel, add_total, ending
from couponlens.llm.key_filter import rows_maybe_in
from couponlens.llm.storage import stored
from couponlens.llm.words import slices

LENGTH = 5
#: N-grams of a model that every task has; of a larger one, every task has the scores of so many frequent n-grams.
MOST_NGRAMS = 2_000_000
SYMBOLS = 256

#: Perplexities between these quantiles of the trusted documents are usual; the tolerance widens the range by a factor.
QUANTILES = (0.005, 0.995)
TOLERANCE = 1.2
#: Documents from which a language has a range of its own.
LEAST_TRUSTED = 100
#: A text of n bytes may deviate by this over the root of n more, as a power of e: chance weighs more in short texts.
SHORT_TEXT_SPREAD = 3.0


def _last(code: Column, length: int) -> Column:
    """The code of the last ``length`` bytes."""
    return code.bitwiseAND(F.lit((1 << 8 * length) - 1))


def _discounts(counted: DataFrame) -> list[float]:
    """What to take from n-grams seen once, twice, and more often, from how many there are of each."""
    seen = counted.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    if not seen[0] or not seen[1]:
        return [0.5, 0.5, 0.5]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(k - (k + 1) * y * seen[k] / seen[k - 1] if seen[k - 1] else 0.5, 0.1), k) for k in (1, 2, 3)]


def estimate(counted: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """Probabilities and interpolation weights from the counts of the longest n-grams (code, n).

    Returns n-grams (length, code, p) and contexts (length of the n-gram below
    which it stands, code, weight).
    """
    levels = {length: counted}
    for k in range(length - 1, 0, -1):
        # Shorter n-grams count the different bytes before them, not how often they occur.
        longer = levels[k + 1].select(_last(F.col("code"), k).alias("code"))
        levels[k] = stored(longer.groupBy("code").agg(F.count(F.lit(1)).alias("n")), "ngram-counts")
    ngrams = contexts = below = None
    for k in range(1, length + 1):
        taken = _discounts(levels[k])
        n = F.col("n")
        discount = F.when(n == 1, taken[0]).when(n == 2, taken[1]).otherwise(taken[2])
        rows = levels[k].select("code", "n", discount.alias("d"), F.shiftright("code", 8).alias("context"))
        weights = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("weight"))
        own = rows.join(weights, "context")
        if below is None:
            own = own.withColumn("lower", F.lit(1 / SYMBOLS))
        else:
            lower = below.select(F.col("code").alias("ending"), F.col("p").alias("lower"))
            own = own.withColumn("ending", _last(F.col("code"), k - 1)).join(lower, "ending")
        p = (n - F.col("d")) / F.col("total") + F.col("weight") * F.col("lower")
        below = stored(own.select(F.lit(k).alias("length"), "code", p.alias("p")), "ngrams")
        weighed = weights.select(F.lit(k).alias("length"), F.col("context").alias("code"), "weight")
        ngrams = below if ngrams is None else ngrams.unionByName(below)
        contexts = weighed if contexts is None else contexts.unionByName(weighed)
    return ngrams, contexts


class LanguageModel:
    """The model's tables as sorted arrays, for look-ups on tasks."""

    def __init__(self, ngrams: pa.Table, contexts: pa.Table, length: int):
        self.length = length
        self.ngrams = [self._level(ngrams, k, "p") for k in range(1, length + 1)]
        self.contexts = [self._level(contexts, k, "weight") for k in range(1, length + 1)]

    @staticmethod
    def _level(table: pa.Table, k: int, value: str) -> tuple[np.ndarray, np.ndarray]:
        rows = table.filter(pa.compute.equal(table["length"], k)).sort_by("code")
        return rows["code"].to_numpy().astype(np.uint64), np.log(rows[value].to_numpy())

    def log(self, codes: np.ndarray) -> np.ndarray:
        """The log probability of each code's last byte after the bytes before it."""
        score, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for k in range(self.length, 0, -1):
            code = codes[open_] & np.uint64((1 << 8 * k) - 1)
            known, values = self.ngrams[k - 1]
            place, seen = find(known, code)
            if seen.any():
                score[open_[seen]] += values[place[seen]]
            open_, code = open_[~seen], code[~seen]
            known, values = self.contexts[k - 1]
            place, seen = find(known, code >> np.uint64(8))
            if seen.any():
                score[open_[seen]] += values[place[seen]]
        score[open_] -= np.log(SYMBOLS)
        return score


def train(trusted: DataFrame, length: int = LENGTH, most_ngrams: int = MOST_NGRAMS) -> LanguageModel | DealtModel:
    """A model of all of the column ``text``."""
    counted = stored(count_codes(trusted, length), "ngram-counts")
    ngrams, contexts = estimate(counted, length)
    if length < 3 or counted.count() <= most_ngrams:
        return LanguageModel(ngrams.toArrow(), contexts.toArrow(), length)
    short = F.col("length") < 3
    short_ngrams, short_contexts = ngrams.where(short).toArrow(), contexts.where(short).toArrow()

    def score(known: pa.Table, codes: np.ndarray) -> np.ndarray:
        own = [
            known.filter(pa.compute.is_valid(known[value])).select(short_rows.schema.names).cast(short_rows.schema)
            for value, short_rows in (("p", short_ngrams), ("weight", short_contexts))
        ]
        return LanguageModel(pa.concat_tables([short_ngrams, own[0]]), pa.concat_tables([short_contexts, own[1]]), length).log(codes)

    tables = ngrams.where(~short).withColumn("ending", ending(F.shiftright("code", 8)))
    tables = tables.unionByName(contexts.where(~short).withColumn("ending", ending(F.col("code"))), allowMissingColumns=True)
    return DealtModel(stored(tables, "model"), largest_part(counted, most_ngrams), score, length)


def add_perplexity(docs: DataFrame, model: LanguageModel | DealtModel) -> DataFrame:
    """Replace the column ``text`` by ``perplexity`` per byte, the text's end included."""
    if isinstance(model, DealtModel):
        sized = docs.withColumn("n_codes", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
        total = add_total(sized, model, "text", "total", keep_text=False)
        return total.withColumn("perplexity", F.exp(-F.col("total") / F.col("n_codes"))).drop("total", "n_codes")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]
    schema = docs.withColumn("perplexity", F.lit(0.0)).drop("text").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=CODED_BYTES):
                codes, first = codes_of(part["text"], shared.value.length)
                values, places = distinct_codes(codes)
                total = np.add.reduceat(shared.value.log(values)[places], first[:-1])
                perplexity = pa.array(np.exp(-total / np.diff(first)))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), perplexity], [*kept, "perplexity"])

    return docs.mapInArrow(score, schema)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    quantiles: tuple[float, float] = QUANTILES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """The perplexity of each document, the usual range of its language, and the verdict.

    ``labels`` has doc_id and a boolean ``trusted``. Of the documents with a
    true one, half train the model, and the other half, which it has not seen,
    set the ranges. Returns doc_id, lang, perplexity,
    least, most and kept, one row per input row. A language with few trusted
    documents, or null, has the range of all of them; without any trusted
    document everything is kept. Null texts count as empty, which no model can
    tell from others: texts without any byte are rejected.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ids = labels.where("trusted").select(F.col("doc_id").cast(rows.schema["doc_id"].dataType))
    good = stored(ids.distinct(), "trusted-ids")
    trains = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    # Few texts are trusted, so the others are left out before the join moves texts.
    training = rows_maybe_in(rows.select("doc_id", "text").where(trains), "doc_id", good.where(trains))
    model = train(training.join(good, "doc_id", "left_semi"))
    scored = stored(add_perplexity(rows.withColumn("n_bytes", F.octet_length("text")), model), "perplexities")
    usual = scored.where("n_bytes > 0").join(good.where(~trains), "doc_id", "left_semi")
    ends = F.percentile_approx("perplexity", [float(q) for q in quantiles], 10_000)
    everywhere = usual.agg(ends.alias("overall"))
    by_language = usual.groupBy(F.col("lang").alias("of")).agg(ends.alias("own"), F.count(F.lit(1)).alias("n"))
    by_language = by_language.where(F.col("n") >= LEAST_TRUSTED)
    ranges = scored.join(F.broadcast(everywhere)).join(by_language, F.col("lang") == F.col("of"), "left")
    ends = F.coalesce("own", "overall")
    spread = tolerance * F.exp(SHORT_TEXT_SPREAD / F.sqrt(F.greatest("n_bytes", F.lit(1))))
    least, most = ends[0] / spread, ends[1] * spread
    fits = F.coalesce(F.col("perplexity").between(least, most), F.lit(True))
    return ranges.select(
        "doc_id", "lang", "perplexity", least.alias("least"), most.alias("most"), ((F.col("n_bytes") > 0) & fits).alias("kept")
    )
