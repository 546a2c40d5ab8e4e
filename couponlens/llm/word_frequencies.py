"""A unigram score of documents from word counts over a corpus.

Most words of a text are among the most frequent ones, whose counts every task
has; the others are looked up by an exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from couponlens.llm.byte_contexts import CODED_BYTES, count_values, find, largest_part
from couponlens.llm.storage import stored, unused
from couponlens.llm.words import hash_spans, lower_ascii, slices, split_words

#: Words whose counts are sent to every task: 16 bytes each.
MOST_SHARED = 1 << 19
END = np.uint64(0)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, A-Z as a-z, and of one end; and where each text's begin."""
    words = split_words(texts)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(words.starts)) + words.owner()] = hash_spans(lower_ascii(words.data), words.starts, words.ends)
    return tokens, first


def add_word_score(
    docs: DataFrame,
    training: DataFrame,
    text: str = "text",
    also: dict[str, Callable[[pa.Array], np.ndarray]] | None = None,
) -> DataFrame:
    """Replace the text by its unigram measures under the counts of ``training``'s column ``text``.

    ``also`` names more measures of texts, which the same step takes. Columns
    that are named like a measure are replaced. Adds n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, and base_score, the sum over tokens of
    ``log10((c + 1) / (N + V + 1))`` with the token's count c, all N training
    tokens and V distinct ones. Null texts have only the end.
    """
    counted = stored(count_values(training, lambda texts: tokens_of(texts)[0]), "word-counts")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    top = largest_part(counted, MOST_SHARED).toArrow()
    order = np.argsort(top["code"].to_numpy().view(np.uint64))
    known = top["code"].to_numpy().view(np.uint64)[order], top["n"].to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast(known)
    also = also or {}
    results = {text, "n_tokens", "n_known", "train_tokens", "base_score", *also}
    kept = [c for c in docs.columns if c not in results]
    # Helper columns are prefixed, so that none of the input's has their names.
    helper = {c: unused(c, docs) for c in ("row_number", "shared_known", "shared_score", "rest", "rest_known", "rest_score")}
    measures = "{row_number} long, n_tokens long, {shared_known} long, {shared_score} double, {rest} array<long>".format(**helper)
    more = [StructField(name, DoubleType()) for name in also]
    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL(measures), *more])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = shared.value
        logs, row = np.log10(counts + 1.0), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, text, CODED_BYTES):
                tokens, first = tokens_of(part[text])
                place, seen = find(codes, tokens)
                score = np.add.reduceat(np.where(seen, logs[place] if len(logs) else 0.0, 0.0), first[:-1])
                missing = np.concatenate([[0], np.cumsum(~seen)])[first].astype(np.int32)
                columns = {
                    helper["row_number"]: pa.array(np.arange(row, row + len(part))),
                    "n_tokens": pa.array(np.diff(first)),
                    helper["shared_known"]: pa.array(np.add.reduceat(seen.astype(np.int64), first[:-1])),
                    helper["shared_score"]: pa.array(score),
                    helper["rest"]: pa.ListArray.from_arrays(pa.array(missing), pa.array(tokens[~seen].view(np.int64))),
                }
                row += len(part)
                columns |= {name: pa.array(measure(part[text])) for name, measure in also.items()}
                yield pa.RecordBatch.from_pydict({c: part[c] for c in kept} | columns)

    looked_up = stored(docs.mapInArrow(look_up, schema), "word-scores")
    row_number = helper["row_number"]
    rest = (
        looked_up.select(row_number, F.explode(helper["rest"]).alias("code"))
        .join(counted, "code")
        .groupBy(row_number)
        .agg(F.count(F.lit(1)).alias(helper["rest_known"]), F.sum(F.log10(F.col("n") + 1)).alias(helper["rest_score"]))
    )
    each = F.log10(F.lit(float(totals["n"] + totals["v"] + 1)))
    known = F.col(helper["shared_known"]) + F.coalesce(helper["rest_known"], F.lit(0))
    score = F.col(helper["shared_score"]) + F.coalesce(helper["rest_score"], F.lit(0.0)) - F.col("n_tokens") * each
    return looked_up.join(rest, row_number, "left").select(
        *kept,
        "n_tokens",
        known.alias("n_known"),
        F.lit(totals["n"]).cast("long").alias("train_tokens"),
        score.alias("base_score"),
        *also,
    )
