"""Nearest neighbours by a forest of hash prefixes.

Each tree cuts space with random planes through the origin; the sides a vector
lies on are its hash string, and near vectors share long prefixes. A tree is
the sorted array of its strings, where the vectors below any prefix are one
range. A query first takes the longest prefix with enough vectors in each tree.
From how near these are follows how long a prefix every vector as near would
share in some tree, up to a small chance; all trees then go up to that length.
So close neighbours cost few comparisons, and far ones are still found.

The vectors are dealt in shards with a forest each, and the queries in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlens.operators.ranking import top_k_per_group

TREES = 16
BITS = 32
#: Chance that a neighbour as near as the last one returned shares too short a prefix in every tree.
MOST_MISSED = 0.02
#: Numbers in the vectors of a shard or of a block of queries, on average.
SHARD_VALUES = 1 << 20


class PrefixForest:
    """Sorted hash strings of some vectors, all of one length, for searches by inner product."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 1):
        self.vectors, self.trees, self.bits = vectors, trees, bits
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = math.sqrt(norms.max())
        # One more number gives all vectors the same norm, so that the largest inner product is the smallest angle.
        filled = np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - norms, 0))])
        self.planes = np.random.default_rng(seed).standard_normal((filled.shape[1], trees * bits))
        codes = self.hash_strings(filled)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, 1)

    def hash_strings(self, filled: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as a number whose highest bit comes first."""
        sides = (filled @ self.planes > 0).reshape(len(filled), self.trees, self.bits)
        packed = np.packbits(sides, axis=2).astype(np.int64)
        return (packed << np.arange(self.bits - 8, -1, -8)).sum(2).T

    def below(self, tree: int, strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of the tree's array that shares so long a prefix with each string."""
        free = self.bits - lengths
        start = strings >> free << free
        return np.searchsorted(self.codes[tree], start), np.searchsorted(self.codes[tree], start + (1 << free))

    def longest_matches(self, tree: int, strings: np.ndarray, least: int) -> np.ndarray:
        """The length of the longest prefix that each string shares with ``least`` vectors."""
        low, high = np.zeros(len(strings), np.int64), np.full(len(strings), self.bits)
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            start, end = self.below(tree, strings, middle)
            enough = end - start >= least
            low, high = np.where(open_ & enough, middle, low), np.where(open_ & ~enough, middle - 1, high)
        return low

    def best_below(self, queries: np.ndarray, strings: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the largest inner product among all that share the prefixes: scores and rows, best first."""
        scores = np.full((len(queries), self.trees, k), -np.inf)
        rows = np.full((len(queries), self.trees, k), -1)
        for tree in range(self.trees):
            start, end = self.below(tree, strings[tree], lengths[tree])
            ranges, group = np.unique(start << 32 | end, return_inverse=True)
            members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
            for asking, span in zip(members, ranges.tolist(), strict=True):
                found = self.order[tree, span >> 32 : span & 0xFFFFFFFF]
                near = queries[asking] @ self.vectors[found].T
                if len(found) > k:
                    best = np.argpartition(near, -k, axis=1)[:, -k:]
                    near, found = np.take_along_axis(near, best, 1), found[best]
                scores[asking, tree, : near.shape[1]], rows[asking, tree, : near.shape[1]] = near, found
        scores, rows = scores.reshape(len(queries), -1), rows.reshape(len(queries), -1)
        order = np.argsort(rows, axis=1)
        scores, rows = np.take_along_axis(scores, order, 1), np.take_along_axis(rows, order, 1)
        scores[:, 1:][rows[:, 1:] == rows[:, :-1]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(scores, best, 1), np.take_along_axis(rows, best, 1)

    def search(self, queries: np.ndarray, k: int, most_missed: float = MOST_MISSED) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` near vectors of each query: inner products (minus infinity for none) and rows, best first."""
        strings = self.hash_strings(np.column_stack([queries, np.zeros(len(queries))]))
        lengths = np.stack([self.longest_matches(t, strings[t], k) for t in range(self.trees)])
        last = self.best_below(queries, strings, lengths, k)[0][:, -1]
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries)) * self.longest
        angle = np.arccos(np.clip(np.where(np.isfinite(last), last, -norms) / norms, -1, 1))
        # Two vectors lie on the same side of a plane with a chance of one minus their angle by pi.
        same_side = np.clip(1 - angle / math.pi, 1e-9, 1 - 1e-9)
        needed = np.floor(math.log(1 - most_missed ** (1 / self.trees)) / np.log(same_side)).astype(np.int64)
        return self.best_below(queries, strings, np.minimum(lengths, needed), k)


def distinct_vectors(vectors: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct vectors, their ids from the smallest on (no more than ``most`` can be among so many nearest), and where these begin."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order] + 0.0, ids[order]
    first, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)[1:]
    by_group = np.argsort(group, kind="stable")
    counts = np.bincount(group)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
    return vectors[first], ids[by_group[place < most]], np.concatenate([[0], np.cumsum(np.minimum(counts, most))])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def _search_shard(k: int):
    def search(wanted: pa.Table, known: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(wanted) or not len(known):
            return empty
        queries, query_ids = _matrix(wanted["vector"]), wanted["id"].to_numpy()
        vectors, ids, begins = distinct_vectors(_matrix(known["vector"]), known["id"].to_numpy(), k + 1)
        # One more than asked for, as a query may find itself.
        rows = PrefixForest(vectors).search(queries, k + 1)[1]
        asking, place = np.nonzero(rows >= 0)
        found = rows[asking, place]
        copies = np.diff(begins)[found]
        asking, found = np.repeat(asking, copies), np.repeat(found, copies)
        found_ids = ids[np.repeat(begins[rows[rows >= 0]] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
        # Equal vectors get equal scores here, which a product of matrices does not promise.
        scores = (queries[asking] * vectors[found]).sum(1)
        order = np.lexsort([found_ids, -scores, asking])
        order = order[found_ids[order] != query_ids[asking[order]]]
        counts = np.bincount(asking[order], minlength=len(queries))
        order = order[np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) < k]
        return pa.table({"query_id": query_ids[asking[order]], "vec_id": found_ids[order], "score": scores[order]})

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all numbers finite, one of them not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", shard_values: int = SHARD_VALUES
) -> DataFrame:
    """For each row that is a query, the ``k`` other rows with the largest inner product that the forests find.

    Returns query_id, rank (from 1), vec_id and score, ties by id; all other rows
    where there are no more than ``k``. Rows without an id, and vectors that are
    null, zero or hold null or infinite numbers, take no part. Only vectors of equal
    length are compared. Rows with the query's own id are left out; of queries that
    repeat an id, one is answered. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))
    sizes = rows.agg(F.sum("width"), F.sum(F.when(F.col("asks"), F.col("width")))).first()
    shards, blocks = (int(n or 0) // shard_values + 1 for n in sizes)
    queries = rows.where("asks").dropDuplicates(["id"])

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    wanted = queries.select("id", "vector", "width", every(shards).alias("shard"), dealt(blocks).alias("block"))
    known = rows.select("id", "vector", "width", dealt(shards).alias("shard"), every(blocks).alias("block"))
    key = ["width", "shard", "block"]
    found = wanted.groupBy(*key).cogroup(known.groupBy(*key)).applyInArrow(_search_shard(k), "query_id long, vec_id long, score double")
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return ranked.select("query_id", "rank", "vec_id", "score")
