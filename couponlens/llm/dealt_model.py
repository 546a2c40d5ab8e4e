"""Scores of texts under a model of byte contexts that is too large for one task.

The two bytes before the one that is predicted decide the part of the model in
which a code is scored. A part has all longer contexts that end in these bytes.
Shorter ones are at most 65,536, so every part has them. Most bytes of a text
have frequent codes, whose scores every task has; the others are looked up by
an exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from couponlens.llm.byte_contexts import CODED_BYTES, codes_of, distinct_codes, find
from couponlens.llm.storage import stored, unused
from couponlens.llm.words import slices

#: Codes in a part of a model on average, known and asked for.
PART_CODES = 500_000


def ending(context: Column) -> Column:
    """The last two bytes of a context."""
    return context.bitwiseAND(F.lit(0xFFFF))


@dataclass
class DealtModel:
    """``score`` gives the scores of codes from those rows of ``tables`` that have their ``ending``."""

    tables: DataFrame
    frequent: DataFrame
    score: Callable[[pa.Table, np.ndarray], np.ndarray]
    length: int

    def scores(self, codes: DataFrame) -> DataFrame:
        """The score of each of the distinct codes: code, value."""
        score = self.score
        parts = (self.tables.count() + codes.count()) // PART_CODES + 1

        def score_part(wanted: pa.Table, known: pa.Table) -> pa.Table:
            values = score(known, wanted["code"].to_numpy().view(np.uint64)) if len(wanted) else np.zeros(0)
            return pa.table({"code": wanted["code"], "value": values})

        part = F.pmod(F.xxhash64("ending"), F.lit(parts))
        wanted = codes.withColumn("ending", ending(F.shiftright("code", 8))).groupBy(part.alias("part"))
        return wanted.cogroup(self.tables.groupBy(part.alias("part"))).applyInArrow(score_part, "code long, value double")


def add_total(docs: DataFrame, model: DealtModel, text: str, name: str, keep_text: bool = True) -> DataFrame:
    """Add the sum of the scores of each text's bytes and its end."""
    top = model.scores(model.frequent.select("code")).toArrow().sort_by("code")
    shared = docs.sparkSession.sparkContext.broadcast((top["code"].to_numpy().view(np.uint64), top["value"].to_numpy()))
    length, kept = model.length, [c for c in docs.columns if keep_text or c != text]
    row_number, sum_shared, left, others = (unused(c, docs) for c in ("row_number", "shared", "rest", "others"))
    helpers = StructType.fromDDL(f"{row_number} long, {sum_shared} double, {left} array<long>")
    schema = StructType([*docs.select(*kept).schema, *helpers])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, text, CODED_BYTES):
                codes, first = codes_of(part[text], length)
                values, places = distinct_codes(codes)
                place, seen = find(known, values)
                score = np.where(seen, scores[place] if len(scores) else 0.0, 0.0)
                missing = ~seen[places]
                begins = np.concatenate([[0], np.cumsum(missing)])[first].astype(np.int32)
                columns = {
                    row_number: pa.array(np.arange(row, row + len(part))),
                    sum_shared: pa.array(np.add.reduceat(score[places], first[:-1])),
                    left: pa.ListArray.from_arrays(pa.array(begins), pa.array(codes[missing].view(np.int64))),
                }
                row += len(part)
                yield pa.RecordBatch.from_pydict({c: part[c] for c in kept} | columns)

    looked_up = stored(docs.mapInArrow(look_up, schema), "shared-scores")
    rest = looked_up.select(F.col(row_number).alias("row"), F.explode(left).alias("code")).groupBy("row", "code").count()
    rest = stored(rest, "rare-codes")
    scores = model.scores(stored(rest.select("code").distinct(), "distinct-codes"))
    totals = rest.join(scores, "code").groupBy(F.col("row").alias(row_number)).agg(F.sum(F.col("count") * F.col("value")).alias(others))
    total = F.col(sum_shared) + F.coalesce(others, F.lit(0.0))
    return looked_up.drop(left).join(totals, row_number, "left").select(*kept, total.alias(name))
