"""Importance resampling against a plain version, and its odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa

from couponlens.llm.importance import RunTable, resample
from tests.llm.brute import odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text: str | None, longest: int) -> list[bytes]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(found[k : k + n]).encode() for n in range(1, longest + 1) for k in range(len(found) - n + 1)]


def plain_resample(docs: list, target: list, percent: int, least: int, longest: int, buckets: int) -> list[tuple]:
    def counts(texts: list) -> list[int]:
        total = [0] * buckets
        for text in texts:
            for run in plain_runs(text, longest):
                total[zlib.crc32(run) % buckets] += 1
        return total

    s, t = counts([text for _, text in docs]), counts(target)
    gains = [math.floor(1000 * math.log((y + 1) * (sum(s) + buckets) / ((x + 1) * (sum(t) + buckets)))) for x, y in zip(s, t)]
    rows = []
    for i, text in docs:
        runs = plain_runs(text, longest)
        weight = sum(gains[zlib.crc32(run) % buckets] for run in runs) // max(len(runs), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in rows]


def test_same_sample_as_the_plain_version(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma-delta", "x1", "é", "中文", "end."]
    docs = [*enumerate([*odd_texts(), *(" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(150))])]
    target = ["alpha beta x1", None, "", "Gamma gamma"]
    # Other columns, also those named like a result, are not read.
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in docs], "doc_id long, text string, score int, rank int")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    for longest, buckets in ((1, 50), (3, 1000)):
        got = resample(table, wanted, percent=30, least_features=5, longest=longest, buckets=buckets)
        assert sorted(map(tuple, got.collect())) == plain_resample(docs, target, 30, 5, longest, buckets)


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, ("wanted words here " if i % 4 == 0 else "other things said ") * 10) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    target = spark.createDataFrame([("wanted words here " * 20_000,)], "text string")
    drawn = resample(table, target).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == [*range(1, 41)] and sum(r["doc_id"] % 4 == 0 for r in drawn) >= 38


def test_empty_tables_null_and_repeated_ids(spark):
    table = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (8, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "text string")
    assert resample(table.limit(0), nothing).count() == 0
    rows = {(r["doc_id"], r["rank"], r["score"] is None) for r in resample(table, nothing, percent=100, least_features=1).collect()}
    assert rows == {(None, None, True), (7, 1, False), (7, 2, False), (8, None, False)}


def test_strings_of_one_hash_keep_slots_apart(monkeypatch):
    monkeypatch.setattr("couponlens.llm.importance.xxh64_intdigest", lambda run: len(run))
    runs = pa.array([b"aa", b"bb", b"aa", b"c", b"cc", b"bb", b"aa"], pa.large_binary()).to_numpy(zero_copy_only=False)
    table = RunTable(runs, 1000)
    assert table.count[table.slots].tolist() == [3, 2, 3, 1, 1, 2, 3]
    assert len(np.unique(table.slots)) == 4
    assert table.bucket[table.slots].tolist() == [zlib.crc32(run) % 1000 for run in runs]
