"""Language models against plain versions and their laws."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from couponlens.llm import dealt_model, word_frequencies
from couponlens.llm.byte_contexts import codes_of
from couponlens.llm.key_filter import key_filter, maybe_in, rows_maybe_in
from couponlens.llm.partial_matching import add_score, train
from couponlens.llm.trusted_language import add_perplexity, classify
from couponlens.llm.trusted_language import train as train_trusted
from tests.llm.brute import words


def plain_matching(training: list[str | None], text: str | None, order: int) -> float:
    seen = defaultdict(Counter)
    framed = lambda t: [255] * order + [*(t or "").encode(), 255]
    for t in training:
        data = framed(t)
        for i in range(order, len(data)):
            for k in range(order + 1):
                seen[tuple(data[i - k : i])][data[i]] += 1
    data, total = framed(text), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in seen.get(tuple(data[i - k : i]), {}).items() if s not in excluded}
            weight = sum(left.values()) + len(left)
            if data[i] in left:
                total += math.log10(left[data[i]] / weight)
                break
            total += math.log10(len(left) / weight) if left else 0
            excluded |= set(left)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_partial_matching(spark):
    rng = random.Random(1)
    training = ["".join(rng.choices("abcé ", k=rng.randint(0, 40))) for _ in range(30)] + [None]
    texts = [*training[:4], "abc", "zz a", "中ab\x00", None, ""]
    model = train(spark.createDataFrame([(t,) for t in training], "text string"), order=3)
    scored = add_score(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model).collect()
    for row in scored:
        assert row.score == pytest.approx(plain_matching(training, texts[row.doc_id], 3))


@pytest.mark.parametrize("most_leaves", [0, 60])
def test_partial_matching_keeps_rare_contexts(spark, monkeypatch, most_leaves):
    """A model too large for every task scores as the whole one does, rare scripts too."""
    monkeypatch.setattr(dealt_model, "PART_CODES", 100)
    rng = random.Random(2)
    training = ["".join(rng.choices("abcé ", k=rng.randint(0, 40))) for _ in range(30)] + [None, "жук"]
    texts = [*training[:4], "жук", "кжу", "zz a", "中ab\x00", None, ""]
    model = train(spark.createDataFrame([(t,) for t in training], "text string"), order=3, most_leaves=most_leaves)
    scored = add_score(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model).collect()
    assert sorted(row.doc_id for row in scored) == [*range(len(texts))]
    for row in scored:
        assert row.text == texts[row.doc_id]
        assert row.score == pytest.approx(plain_matching(training, texts[row.doc_id], 3))


def test_word_score(spark, monkeypatch):
    monkeypatch.setattr(word_frequencies, "MOST_SHARED", 3)
    texts = ["a b A c", "b b", "", None, "q r s t a", "zz", "a b A c"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    tokens = [[w.lower() for w in words(t)] + [None] for t in texts]
    counts = Counter(w for found in tokens[:4] for w in found)
    n, v = sum(counts.values()), len(counts)
    for row in word_frequencies.add_word_score(docs, docs.where("doc_id < 4")).collect():
        found = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in found))


def test_trusted_model_sums_to_one(spark):
    model = train_trusted(spark.createDataFrame([("abcab abc",), ("aab bca",), ("cab",)], "text string"), 3)
    for context in (b"ab", b"zz", b" a"):
        codes = np.array([context[0] << 16 | context[1] << 8 | b for b in range(256)], np.uint64)
        assert np.exp(model.log(codes)).sum() == pytest.approx(1)


def plain_perplexity(training: list[str | None], text: str | None, length: int) -> float:
    """Perplexity per byte under interpolated modified Kneser-Ney estimates, straight from their definition."""

    def grams(t):
        data = [255] * (length - 1) + [*(t or "").encode(), 255]
        return [tuple(data[i : i + length]) for i in range(len(data) - length + 1)]

    counts = {length: Counter(g for t in training for g in grams(t))}
    for k in range(length - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])

    def discount(k, n):
        seen = Counter(counts[k].values())
        if not seen[1] or not seen[2]:
            return 0.5
        n = min(n, 3)
        y = seen[1] / (seen[1] + 2 * seen[2])
        return min(max(n - (n + 1) * y * seen[n + 1] / seen[n], 0.1), n) if seen[n] else 0.5

    def p(gram):
        if not gram:
            return 1 / 256
        after = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        taken = {g: discount(len(gram), n) for g, n in after.items()}
        own = after[gram] - taken[gram] if gram in after else 0
        return (own + sum(taken.values()) * p(gram[1:])) / sum(after.values())

    return math.exp(-sum(math.log(p(g)) for g in grams(text)) / len(grams(text)))


def test_trusted_model(spark):
    rng = random.Random(4)
    training = ["".join(rng.choices("abcdé ", [9, 5, 3, 2, 1, 6], k=rng.randint(0, 30))) for _ in range(25)] + [None]
    texts = [*training[:4], "abc", "zz a", "жук", "", None]
    model = train_trusted(spark.createDataFrame([(t,) for t in training], "text string"), 3)
    scored = add_perplexity(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert row.perplexity == pytest.approx(plain_perplexity(training, texts[row.doc_id], 3))


def test_large_trusted_model_is_whole(spark, monkeypatch):
    """A model too large for every task gives the perplexities of the whole one."""
    monkeypatch.setattr(dealt_model, "PART_CODES", 100)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdeé ", [9, 5, 3, 2, 1, 1, 6], k=rng.randint(0, 60))) for _ in range(40)] + ["жук", "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    whole, *dealt = (
        {r.doc_id: r.perplexity for r in add_perplexity(docs, train_trusted(docs.where("doc_id % 3 > 0"), 4, most)).collect()}
        for most in (10**6, 50, 0)
    )
    assert len(whole) == len(texts)
    for perplexities in dealt:
        assert perplexities == pytest.approx(whole)


def test_classifier_holds_out(spark, sf001):
    """Of labelled documents that the model did not see, it keeps the good ones and finds most of the bad."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.selectExpr("doc_id", "quality = 1 and toxic = 0 and doc_id % 2 = 0 as trusted")
    unseen = labels.where("doc_id % 2 = 1 and toxic = 0").join(classify(docs, seen), "doc_id").collect()
    good, bad = ([r.kept for r in unseen if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.5 * len(bad)
    assert all(r.kept for r in classify(docs, seen.limit(0)).where("perplexity > 0").limit(20).collect())


def test_codes_frame_each_text():
    codes, first = codes_of(pa.array(["ab", None, "c"], pa.string()), 2)
    assert [hex(c) for c in codes] == ["0xff61", "0x6162", "0x62ff", "0xffff", "0xff63", "0x63ff"]
    assert first.tolist() == [0, 3, 4, 6]


@pytest.mark.parametrize("keys", [1, 1000, 300_000])
def test_filter_grows_with_the_keys(spark, keys):
    known = key_filter(spark.range(keys).select(F.xxhash64("id").alias("key")), "key").value
    others = spark.range(10_000_000, 10_050_000).select(F.xxhash64("id").alias("key")).toPandas()["key"].to_numpy()
    assert maybe_in(known, others.view(np.uint64)).mean() < 0.1
    assert len(known) <= max(1, keys // 4)


def test_filter_loses_no_row_of_the_table(spark):
    rows = spark.range(5000).selectExpr("nullif(id, 7) as id", "repeat('x', 3) as text")
    table = spark.range(0, 5000, 10)
    left = {r.id for r in rows_maybe_in(rows, "id", table).collect()}
    assert {*range(0, 5000, 10)} <= left and len(left) < 1000
    assert rows_maybe_in(rows, "id", table.limit(0)).isEmpty()
