"""The whole pipeline on documents built here, with extra columns named like helpers."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from tests.llm.brute import odd_texts

EXTRA = ["_id", "_text", "_copies", "_copy", "_sha", "shared", "rest", "kept_id", "taken_id", "times", "name", "label", "key"]


def made_up_documents() -> list[tuple]:
    """Made-up prose in two sources, with exact copies, near copies and texts that the rules reject."""
    rng = random.Random(4)
    words = (
        "the river town people market winter letter garden morning road bridge water story quiet small green with from under "
        "after before between light paper number window music travel simple answer village doctor teacher summer corner"
    ).split()
    texts = odd_texts()[:-1]
    for _ in range(40):
        base = rng.choices(words, k=rng.randrange(60, 90))
        texts += [" ".join(base)] * rng.choice([1, 3]) + [" ".join([*base, "end"])]
    return [(i, text, "en", rng.choice(["a", "b", None]), *(f"{c} {i}" for c in EXTRA)) for i, text in enumerate(texts)]


def test_stages_keep_all_columns(spark):
    columns = ["doc_id", "text", "lang", "source", *EXTRA]
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{c} string" for c in columns[1:]))
    known, sizes = set(rows), [len(rows)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == columns
        found = [tuple(r) for r in docs.collect()]
        assert set(found) <= known
        sizes.append(len(set(found)))
    # Rejected texts, exact copies and near copies go: one document of each base text is left.
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == 40 >= sizes[4] > 0
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(encoded) == docs.count() and all(r["n_tokens"] == len(r["ids"]) > 0 for r in encoded)
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in encoded)


def test_no_documents(spark, tmp_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
