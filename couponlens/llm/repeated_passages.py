"""Removing passages that an earlier document has too.

A window is a run of consecutive words of one document. A word goes when it
lies in a window that also starts in a document with a smaller id. Windows are
compared by 64-bit hashes, in three steps that each leave fewer to compare:

1. Every window is marked by the smallest hash among the short runs of words in
   it. Neighbouring windows mostly have the same mark, so there are few marks,
   and equal windows have equal ones. Marks are counted over all documents.
2. Windows whose mark two documents have are counted, each with the first
   document that has it.
3. Windows that two documents have are looked up for each document.

Counts fold on each task before they are shuffled, so a passage that very many
documents share costs one row per task there, and no task gathers a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.key_filter import key_filter, maybe_in
from couponlens.llm.storage import stored
from couponlens.llm.words import Words, hash_spans, hash_windows, slices, split_words

#: Words in the short runs that mark a window, as a share of the window.
MARK_SHARE = 4


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_marks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's first word, hash and mark."""
    hashes = hash_spans(words.data, words.starts, words.ends)
    starts = np.arange(max(0, len(hashes) - size + 1))
    inside = starts + size <= np.repeat(words.first[1:], words.counts)[: len(starts)]
    if not inside.any():
        return starts[:0], hashes[:0], hashes[:0]
    short = max(1, size // MARK_SHARE)
    runs = np.arange(len(hashes) - short + 1)
    marks = sliding_minimum(hash_windows(hashes, runs, runs + short), size - short + 1)
    starts = starts[inside]
    return starts, hash_windows(hashes, starts, starts + size), marks[inside]


def _per_document(rows: DataFrame, size: int, name: str, marks: Broadcast | None, windows: Broadcast | None) -> DataFrame:
    """Distinct marks, or with ``marks`` given distinct windows, of each document: name, doc_id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"])
                starts, keys, mark = window_marks(words, size)
                if marks is None:
                    keys = mark
                else:
                    chosen = maybe_in(marks.value, mark)
                    if windows is not None:
                        chosen &= maybe_in(windows.value, keys)
                    starts, keys = starts[chosen], keys[chosen]
                own = np.searchsorted(words.first, starts, "right") - 1
                changes = np.ones(len(keys), bool)
                changes[1:] = (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])
                ids = part["doc_id"].take(pa.array(own[changes]))
                yield pa.RecordBatch.from_pydict({name: keys[changes].view(np.int64), "doc_id": ids})

    return rows.select("doc_id", "text").mapInArrow(find, f"{name} long, doc_id {_kind(rows)}")


def _kind(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def _in_several(found: DataFrame, key: str) -> DataFrame:
    """Keys that two documents have, with the smallest id: key, first."""
    ends = found.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return stored(ends.where("first != last").drop("last"), f"shared-{key}")


def keep_words(texts: pa.Array, size: int, windows: list[np.ndarray | None]) -> dict[str, pa.Array]:
    """Word counts and the kept words joined by single spaces, without words in the given windows of each text."""
    words = split_words(texts)
    gone = np.zeros(len(words.starts) + 1, np.int64)
    if any(w is not None for w in windows):
        starts, keys, _ = window_marks(words, size)
        bounds = np.searchsorted(starts, words.first)
        for k, known in enumerate(windows):
            if known is not None:
                mine = slice(bounds[k], bounds[k + 1])
                hit = starts[mine][np.isin(keys[mine], known)]
                gone[hit] += 1
                np.add.at(gone, hit + size, -1)
    removed = np.cumsum(gone)[:-1] > 0
    # A byte stays if it is in a kept word or is the first space after one that another follows.
    first_kept = ~removed
    stay = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(stay, words.starts[first_kept], 1)
    np.add.at(stay, words.ends[first_kept], -1)
    inside = np.cumsum(stay[:-1], dtype=np.int8) > 0
    data = np.where(inside, words.data, np.uint8(0x20))
    own = words.owner()[first_kept]
    ends = words.ends[first_kept][:-1][own[1:] == own[:-1]]
    inside[ends] = True
    total = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
    kept = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(total), pa.py_buffer(data[inside])])
    counts = np.concatenate([[0], np.cumsum(removed)])
    return {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(np.diff(counts[words.first])),
        "kept_text": kept,
    }


def _output(parts: dict[str, pa.Array], digest: bool) -> dict[str, pa.Array]:
    kept = parts["kept_text"]
    if digest:
        kept = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in kept], pa.string())
    return parts | {"kept_text": kept.cast(pa.string())}


def remove_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50, digest: bool = False
) -> DataFrame:
    """Each document without the passages that a document with a smaller id has too.

    Returns doc_id, n_words, n_removed and kept_text (the words that stay, joined
    by single spaces), one row per input row; with ``digest`` the lowercase hex
    SHA-256 of that text in its place, which saves moving it. Passages are
    judged on the input, not on what is left of other documents. Null texts
    count as empty; texts shorter than ``size`` words stay whole. Rows that
    repeat an id count as one document and do not clean each other; a null id
    is no smaller than any other, and its text stays whole.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marks = key_filter(stored(_in_several(_per_document(rows, size, "mark", None, None), "mark"), "shared-marks"), "mark")
    shared = stored(_in_several(_per_document(rows, size, "window", marks, None), "window"), "shared-windows")
    found = _per_document(rows, size, "window", marks, key_filter(shared, "window"))
    repeated = stored(
        found.join(shared, "window")
        .where(F.col("doc_id") > F.col("first"))
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("windows")),
        "repeated-windows",
    )
    touched = key_filter(repeated.select(F.xxhash64("doc_id").alias("key")), "key")
    counts = "n_words long, n_removed long, kept_text string"

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish documents that surely keep all words, and pass on the text of the others."""
        for batch in batches:
            for part in slices(batch):
                open_ = maybe_in(touched.value, part["key"].to_numpy().view(np.uint64))
                done = _output(keep_words(part["text"], size, [None] * len(part)), digest)
                places = np.arange(len(part))
                texts = part["text"].fill_null("").take(pa.array(places, mask=~open_))
                done["kept_text"] = done["kept_text"].take(pa.array(places, mask=open_))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **done, "text": texts})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                known = [None if w is None else np.array(w, np.int64).view(np.uint64) for w in part["windows"].to_pylist()]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part["doc_id"], **_output(keep_words(part["text"], size, known), digest)}
                )

    first = stored(
        rows.withColumn("key", F.xxhash64("doc_id")).mapInArrow(untouched, f"doc_id {_kind(rows)}, {counts}, text string"),
        "passages-checked",
    )
    open_ = first.where("text is not null").select("doc_id", "text").join(repeated, "doc_id", "left")
    cleaned = open_.mapInArrow(clean, f"doc_id {_kind(rows)}, {counts}")
    return first.where("text is null").drop("text").unionByName(cleaned)
