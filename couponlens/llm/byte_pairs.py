"""Byte-level BPE: encoding texts to token ids and decoding them, over Arrow batches.

The ``tokenizers`` library works on characters, so each byte stands for one
printable character; ids are those of a rank file, where each line has a
token's bytes in base64 and its rank. Any two tokens whose bytes together form
a token may merge, and the lowest rank merges first.

A text is cut where white space follows something else or a stop follows a
letter, which the split pattern never crosses, and a piece that occurs again is
encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlens.llm.words import IS_SPACE, Memo, held, placed_values, slices, span_array, text_buffer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces joined for one call of the encoder.
RUN_PIECES = 64

# Last bytes of the white-space characters outside ASCII, by the bytes before them.
WIDE_SPACES = [
    (b"\xc2", (0x85, 0xA0)),
    (b"\xe1\x9a", (0x80,)),
    (b"\xe2\x80", (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)),
    (b"\xe2\x81", (0x9F,)),
    (b"\xe3\x80", (0x80,)),
]


IS_LETTER, IS_STOP = np.zeros(256, bool), np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
IS_STOP[list(b"!),.:;?")] = True


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token, by id."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in pairs]


class BytePairs:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        tokens = read_ranks(path)
        characters = byte_characters()
        names = ["".join(characters[b] for b in token) for token in tokens]
        ids = {name: i for i, name in enumerate(names)}
        merges = [
            (name[:at], name[at:])
            for name in names
            for at in range(1, len(name))
            if name[:at] in ids and name[at:] in ids
        ]
        self.tokenizer = Tokenizer(models.BPE(ids, merges))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.known = Memo(self._learn)

    def _learn(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each piece with its packed ids. Those that begin, and do not end, with a space go in runs, as no token spans two."""
        spaced = [p for p in pieces if p[0] == 0x20 and not p.decode()[-1].isspace()]
        alone = list(set(pieces).difference(spaced))
        runs = [b"".join(spaced[i : i + RUN_PIECES]).decode() for i in range(0, len(spaced), RUN_PIECES)]
        found = self.tokenizer.encode_batch_fast(runs + [p.decode() for p in alone], add_special_tokens=False)
        ids = np.fromiter((i for e in found for i in e.ids), np.uint32)
        ordered = spaced + alone
        ends = np.cumsum(np.fromiter(map(len, ordered), np.int64, len(ordered)))
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends) * 4 + 4
        packed = ids.tobytes()
        return zip(ordered, map(lambda a, b: packed[a:b], [0, *cuts[:-1].tolist()], cuts.tolist()), strict=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, where each text's begin, and each token's first byte in its text."""
        data, offsets = text_buffer(texts)
        starts = piece_starts(data, offsets)
        pieces = span_array(data, starts, np.append(starts[1:], len(data))).dictionary_encode()
        encoded = self.known(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, ends = placed_values(encoded, pieces.indices, np.uint32)
        first = ends[np.searchsorted(starts, offsets)]
        lengths = self.lengths[ids]
        return ids, first, np.cumsum(lengths) - lengths - np.repeat(offsets[:-1], np.diff(first))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The bytes of each run of ids ``first[i]`` to ``first[i + 1]``.

        A character whose bytes are split over tokens comes out whole, as bytes
        are joined before anything reads them as text.
        """
        parts = self.tokens.take(pa.array(ids))
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        data = parts.buffers()[2] if len(parts) else pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends[first].astype(np.int64)), data])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, ASCII white space follows a character that is none, or punctuation follows a letter."""
    space = IS_SPACE[data]
    begin = space.copy()
    begin[1:] &= ~space[:-1]
    begin[1:] |= IS_LETTER[data[:-1]] & IS_STOP[data[1:]]
    found = np.flatnonzero(begin)
    found = found[found > 0]
    wide = found[data[found - 1] >= 0x80]
    for lead, last in WIDE_SPACES:
        at = wide[wide > len(lead)]
        match = np.isin(data[at - 1], last)
        for k, byte in enumerate(reversed(lead)):
            match &= data[at - 2 - k] == byte
        begin[at[match]] = False
    begin[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(begin)


def character_starts(texts: pa.Array, first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Byte positions in each text as character positions; a byte within a character counts as that character."""
    data, offsets = text_buffer(texts)
    characters = np.cumsum((data & 0xC0) != 0x80)
    base = np.repeat(offsets[:-1], np.diff(first))
    before = np.where(base > 0, characters[np.maximum(base, 1) - 1], 0)
    return characters[base + at] - 1 - before


def encode_texts(
    docs: DataFrame,
    ranks: str,
    doc_id: str = "doc_id",
    text: str = "text",
    offsets: bool = False,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Token ids of whole texts, without special tokens: doc_id, ids, one row per input row.

    With ``offsets``, ``starts`` has the character of the text in which each
    token begins. With ``packed``, ids are one binary value of little-endian
    unsigned 32-bit integers instead of an array. With ``decoded``, a column of
    that name has the bytes that the ids stand for, as ``decode_ids`` gives them.
    Null and empty texts have no ids, and an empty table gives an empty result.
    Other columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                pairs = held(BytePairs, ranks)
                ids, first, at = pairs.encode(part["text"])
                columns = {"doc_id": part["doc_id"], "ids": runs(ids, first, packed)}
                if offsets:
                    columns["starts"] = runs(character_starts(part["text"], first, at), first, False)
                if decoded:
                    columns["decoded"] = pairs.decode(ids, first).cast(pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
        held(BytePairs, ranks).known.clear()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids {'binary' if packed else 'array<int>'}"
    return rows.mapInArrow(encode, schema + ", starts array<int>" * offsets + ", decoded binary" * decoded)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each row's ids stand for; null ids give null.

    ``ids`` is an array or a packed binary column, as ``encode_texts`` returns.
    An id that the rank file lacks raises an error.
    """
    schema = encoded.withColumn("decoded", F.lit(None).cast("binary")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                column = column.cast(pa.large_binary())
                ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
                data = column.buffers()[2] or pa.py_buffer(b"")
                values, first = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(np.uint32), (ends - ends[0]) // 4
            else:
                values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                first = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(column).fill_null(0).to_numpy())])
            decoded = held(BytePairs, ranks).decode(values, first)
            if column.null_count:
                decoded = pa.compute.if_else(column.is_valid(), decoded, pa.scalar(None, decoded.type))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, schema)


def runs(values: np.ndarray, first: np.ndarray, packed: bool) -> pa.Array:
    """Values ``first[i]`` to ``first[i + 1]`` as row ``i``."""
    if packed:
        data = pa.py_buffer(np.ascontiguousarray(values, np.uint32))
        return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 4).astype(np.int32)), data])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))
