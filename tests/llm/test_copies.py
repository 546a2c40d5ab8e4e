"""Exact copies, near copies and repeated passages against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import couponlens.llm.exact_copies as exact_copies_module
import couponlens.llm.near_copies as near_copies_module
from couponlens.llm.exact_copies import exact_copies, without_copies
from couponlens.llm.near_copies import near_copies
from couponlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute import components, odd_texts, passages_and_copies, without_passages

SCHEMA = "doc_id long, text string, key string, name long, bucket int"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda text: F.length(text).cast("long") % 3])
@pytest.mark.parametrize("most_folded", [1, 10_000])
def test_exact_copies(spark, monkeypatch, hashed, most_folded):
    """Also with hashes that collide, and with copies that first meet in their bucket."""
    monkeypatch.setattr(exact_copies_module, "MOST_FOLDED", most_folded)
    texts = odd_texts()
    rows = [(i, t) for i, t in enumerate(texts + texts[::-1] + ["a\n\nb", " a b"])]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = {r.doc_id: r for r in exact_copies(frame(spark, rows), hashed=hashed, capacity=2).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            want = (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i]) == want


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, "c")]
    docs = frame(spark, rows)
    assert sorted(map(str, (r.doc_id for r in exact_copies(docs).where("kept").collect()))) == ["1", "2", "None"]
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in left.collect()) == [("1", "a"), ("2", "c"), ("None", "b")]


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 2000), (5, 80, 4), (1, 60, 3)])
def test_near_copies(spark, size, percent, block):
    rows = passages_and_copies(size)
    found = near_copies(frame(spark, rows), size=size, percent=percent, block_sets=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, size, percent)


@pytest.mark.parametrize("n", [280, 840])
def test_large_group_of_different_sets_is_dealt(spark, monkeypatch, n):
    """Sets that share a template but are not similar take rows in proportion to them, and similar ones are still found."""
    rng, blocks, join = random.Random(4), [], near_copies_module._join_groups

    def watched(rows, percent):
        blocks.extend(r["count"] for r in rows.groupBy("pivot", "block").count().collect())
        return join(rows, percent)

    monkeypatch.setattr(near_copies_module, "_join_groups", watched)
    sets = [np.array([*range(12), *sorted(rng.sample(range(20, 10**9), 20))], np.uint64) for _ in range(n)]
    sets += [np.append(x[:-1], np.uint64(10**9 + k)) for k, x in enumerate(sets[:20])]
    rows = spark.createDataFrame([(k, 0, x.tobytes()) for k, x in enumerate(sets)], "name long, part int, members binary")
    groups = rows.select(F.lit(0).cast("long").alias("pivot"), "name", "part")
    links = near_copies_module._links(rows, groups, 80, 30).collect()
    assert {tuple(sorted(link)) for link in links} == {(k, n + k) for k in range(20)}
    assert max(blocks) <= 90
    assert sum(blocks) <= 2 * len(sets)


@pytest.mark.parametrize("size", [10, 50])
def test_repeated_passages(spark, size):
    rows = passages_and_copies(size)
    found = remove_repeated_passages(frame(spark, rows), size=size).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == without_passages(rows, size)


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    for result in (exact_copies(docs), near_copies(docs), remove_repeated_passages(docs)):
        assert result.count() == 0
