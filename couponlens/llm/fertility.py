"""Quality rules on how well a public vocabulary fits a text (tokeniser fertility).

Prose in a language that the vocabulary knows takes few tokens, spells few
characters as bytes, and spreads over many tokens. Strings of random
characters take many tokens; wrongly decoded text needs bytes; word lists,
loops and shouted filler use few different tokens. A document is rejected when
a measure leaves the band of its language or script.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.words import (
    Memo,
    Words,
    hash_spans,
    hash_windows,
    held,
    mix,
    per_text,
    placed_values,
    slices,
    span_array,
    split_words,
    window_starts,
)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEAST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED = 0.2


@dataclass(frozen=True)
class Band:
    """What a document may measure: characters per token, share of byte tokens, bits of token entropy."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: Languages that the vocabulary was mostly made from.
BANDS = dict.fromkeys(("en", "de", "fr", "es", "it", "pt", "nl"), Band(1.25, 12.0, 0.1, 5.2))
#: For texts of other languages, bands by the script that most letters are of. The vocabulary has words
#: of the first two, single letters of the next ones, and only some characters of the last, the others as bytes.
SCRIPT_BANDS = {
    "latin": Band(1.1, 12.0, 0.1, 5.2),
    "cyrillic": Band(1.2, 12.0, 0.1, 5.2),
    "greek": Band(0.7, 12.0, 0.15, 3.8),
    "hebrew": Band(0.7, 12.0, 0.15, 3.6),
    "arabic": Band(0.8, 12.0, 0.15, 3.8),
    "other": Band(0.55, 12.0, 0.35, 3.3),
    "hangul": Band(0.45, 12.0, 0.6, 4.4),
    "han": Band(0.5, 12.0, 0.7, 5.0),
}
# The first UTF-8 bytes of each script's letters.
SCRIPT_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD4),
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "other": [0xD4, 0xD5, 0xD6, *range(0xDC, 0xE2)],
    "han": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}
SCRIPTS = [*SCRIPT_BANDS]
SCRIPT_OF = np.full(256, len(SCRIPTS))
for _script, _bytes in SCRIPT_BYTES.items():
    SCRIPT_OF[list(_bytes)] = SCRIPTS.index(_script)

#: Tokens from which the entropy counts; with fewer, plain prose may have few different ones.
ENTROPY_TOKENS = 200


class Vocabulary:
    """Tokens of single words by a sentencepiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.known = Memo(self._learn)

    def _learn(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        for word, ids in zip(words, self.model.encode([w.decode() for w in words], num_threads=1), strict=True):
            yield word, array("i", ids).tobytes()

    def tokens(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, and where each text's begin."""
        distinct = span_array(words.data, words.starts, words.ends).dictionary_encode()
        known = self.known(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, first = placed_values(known, distinct.indices, np.int32)
        return ids, first[words.first]


def token_entropy(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bits of entropy of each text's tokens."""
    sizes = np.diff(first)
    keys = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids)
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(begins, append=len(keys))
    own = keys[begins] >> 32
    share = counts / sizes[own]
    return np.bincount(own, -share * np.log2(share), len(sizes)).astype(float)


def repeated_words(words: Words, hashes: np.ndarray, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each text in runs of ``size`` words that the text has twice or more."""
    starts = window_starts(words, size)
    own = words.owner()[starts]
    keys = hash_windows(hashes, starts, starts + size) ^ mix(own.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.counts), np.int64)
    found = starts[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    edges = np.bincount(found, minlength=len(hashes) + 1) - np.bincount(found + size, minlength=len(hashes) + 1)
    return per_text(np.cumsum(edges)[:-1] > 0, words.first)


def repeated_lines(words: Words) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.minimum(breaks_after(breaks, starts, len(words.data)), breaks_after(words.offsets, starts + 1, len(words.data)))
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    own = np.searchsorted(words.offsets, starts, "right") - 1
    keys = hash_spans(words.data, starts, ends) ^ mix(own.astype(np.uint64) + np.uint64(1))
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(own, minlength=len(words.counts)) - np.bincount(own[first], minlength=len(words.counts))


def breaks_after(breaks: np.ndarray, at: np.ndarray, end: int) -> np.ndarray:
    """The first of ``breaks`` at or after each position, or ``end``."""
    return np.append(breaks, end)[np.searchsorted(breaks, at)]


def band_of(language: str | None, text: np.ndarray) -> Band:
    """The band of a listed language, else that of the script most of the text's letters are of."""
    if language in BANDS:
        return BANDS[language]
    letters = np.bincount(SCRIPT_OF[text], minlength=len(SCRIPTS) + 1)[: len(SCRIPTS)]
    return SCRIPT_BANDS[SCRIPTS[int(letters.argmax())]]


def judge(texts: pa.Array, languages: pa.Array, vocabulary: str) -> dict[str, np.ndarray]:
    """The measures and verdicts of one slice of documents."""
    words = split_words(texts)
    n_words, bounds = words.counts, words.offsets
    characters = (words.data & 0xC0) != 0x80
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    word_chars = per_text(characters & (np.cumsum(inside[:-1], dtype=np.int8) > 0), bounds)
    repeats = repeated_words(words, hash_spans(words.data, words.starts, words.ends))
    tokenizer = held(Vocabulary, vocabulary)
    ids, first = tokenizer.tokens(words)
    n_tokens = np.diff(first)
    chars_per_token = word_chars / np.maximum(n_tokens, 1)
    byte_share = per_text(tokenizer.is_byte[ids], first) / np.maximum(n_tokens, 1)
    entropy = token_entropy(ids, first)
    spans = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    bands = [band_of(x, words.data[a:b]) for x, (a, b) in zip(languages.to_pylist(), spans, strict=True)]
    limit = {k: np.array([getattr(b, k) for b in bands]) for k in Band.__dataclass_fields__}
    base_failed = (n_words < LEAST_WORDS) | (repeats > MOST_REPEATED * n_words)
    fits = (
        (chars_per_token >= limit["least_chars"])
        & (chars_per_token <= limit["most_chars"])
        & (byte_share <= limit["most_bytes"])
        & ((n_tokens < ENTROPY_TOKENS) | (entropy >= limit["least_entropy"]))
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": per_text(SYMBOLS[words.data], bounds),
        "n_dup_lines": repeated_lines(words),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "chars_per_token": chars_per_token,
        "byte_share": byte_share,
        "token_entropy": entropy,
        "kept": ~base_failed & fits,
    }


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "chars_per_token double, byte_share double, token_entropy double, kept boolean"
)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def measure_quality(
    docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Counts, tokeniser measures and the verdict for each document.

    Returns doc_id and the columns of ``MEASURES``, one row per input row.
    ``base_failed`` is true with fewer than 10 words, or when over a fifth of
    the words lie in runs of five words that the text repeats. ``kept`` needs
    that to be false and the measures within the band of the language; for an
    unlisted or null language, of the script. Null texts count as empty and
    fail. Repeated rows are judged each by itself, and an empty table gives an
    empty result. Other columns of ``docs`` are not read.
    """
    path = vocabulary or default_vocabulary()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **judge(part["text"], part["lang"], path)})
        held(Vocabulary, path).known.clear()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def good_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``measure_quality`` keeps, with all their columns."""
    path = vocabulary or default_vocabulary()

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(judge(part[text], part[lang], path)["kept"]))
        held(Vocabulary, path).known.clear()

    return docs.mapInArrow(good, docs.schema)
