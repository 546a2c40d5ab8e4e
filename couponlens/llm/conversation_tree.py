"""The tree of shared conversation beginnings, and what storing each beginning once would save.

A node is a distinct sequence of first turns. Its name is a digest chained over
the turns, so equal beginnings get equal names wherever they lie, and texts
are not moved. Conversations are dealt in shards. A shard numbers the distinct
digests it has by a minimal perfect hash and keeps counts, parents and totals
in flat arrays by that number. Counts of a node add up over the shards. What a
subtree sums over is entered once, in the shard of the node's smallest
conversation, carried from parent to parent there, deepest first, and added up too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.storage import stored
from couponlens.llm.words import mix

#: Turns in a shard, on average.
SHARD_TURNS = 500_000
#: Ids that differ only in so many lowest bits are joined together.
RUN_BITS = 12
ROOT = bytes(16)
NO_ENDS = sha256(b"").hexdigest()


class SlotTable:
    """A minimal perfect hash: every one of n distinct digests has a slot of its own below n.

    On each level a digest hashes to a place; those alone at theirs stay, and the
    others go on to the next level. Slots keep their digest, which every look-up compares.
    """

    def __init__(self, digests: np.ndarray):
        """``digests`` has two 64-bit numbers a row; equal rows count once."""
        self.levels, placed, left = [], [], np.unique(digests, axis=0)
        while len(left):
            size = 2 * len(left)
            at = self._place(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            stay = alone[at]
            before = sum(map(len, placed))
            placed.append(left[stay][np.argsort(at[stay])])
            self.levels.append(np.where(alone, before + np.cumsum(alone) - 1, -1))
            left = left[~stay]
        self.digests = np.concatenate(placed) if placed else digests[:0]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salted = mix(digests[:, 0] ^ np.uint64(level)) ^ digests[:, 1]
        return (mix(salted) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table does not have."""
        slots, rest = np.full(len(digests), -1), np.arange(len(digests))
        for level, slot_at in enumerate(self.levels):
            slots[rest] = slot_at[self._place(digests[rest], level, len(slot_at))]
            rest = rest[slots[rest] < 0]
        known = slots >= 0
        slots[known] = np.where((self.digests[slots[known]] == digests[known]).all(1), slots[known], -1)
        return slots


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and number of first turns: conv_id, depth, node, parent, size, last.

    ``size`` is the bytes of the last of these turns, ``last`` whether no turn follows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", turn.alias("said"), F.octet_length(text).cast("long").alias("size"))
    # A row without a turn starts each conversation.
    start = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()
    start = start.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("said"), F.lit(0).cast("long").alias("size"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("said").isNotNull(), "turn", "said")
    placed = said.unionByName(start).select(
        "conv_id",
        (F.row_number().over(in_order) - 1).alias("depth"),
        "said",
        "size",
        F.lead("size").over(in_order).isNull().alias("last"),
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ROOT
        for batch in batches:
            nodes, parents = [], []
            for said in batch["said"].to_pylist():
                parents.append(None if said is None else node)
                node = ROOT if said is None else blake2b(node + said, digest_size=16).digest()
                nodes.append(node)
            columns = {c: batch[c] for c in ("conv_id", "depth", "size", "last")}
            yield pa.RecordBatch.from_pydict(columns | {"node": pa.array(nodes, pa.binary()), "parent": pa.array(parents, pa.binary())})

    # The window leaves each conversation's rows together and in order.
    return placed.mapInArrow(chain, "conv_id long, depth int, size long, last boolean, node binary, parent binary")


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def sum_subtrees(rows: pa.Table) -> pa.Table:
    """One shard's share of each node's totals: node, n_children, n_leaves, saved_tokens.

    ``rows`` has whole conversations; ``leaf`` and ``saved`` are set where the
    conversation is the smallest one of the node.
    """
    rows = rows.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
    digests = _digests(rows["node"])
    table = SlotTable(digests)
    slots, depth = table.find(digests), rows["depth"].to_numpy()
    parent_slot, level = np.full(len(table.digests), -1), np.zeros(len(table.digests), np.int64)
    below = np.flatnonzero(depth > 0)
    parent_slot[slots[below]] = slots[below - 1]
    level[slots] = depth
    children, leaves, saved = (np.zeros(len(table.digests), np.int64) for _ in range(3))
    own = np.flatnonzero(rows["leaf"].is_valid().to_numpy())
    leaves[slots[own]] = rows["leaf"].to_numpy()[own].astype(np.int64)
    saved[slots[own]] = rows["saved"].to_numpy()[own].astype(np.int64)
    np.add.at(children, parent_slot[slots[own[depth[own] > 0]]], 1)
    by_level = np.argsort(level, kind="stable")
    for nodes in np.split(by_level, np.cumsum(np.bincount(level))[:-1])[:0:-1]:
        for total in (leaves, saved):
            np.add.at(total, parent_slot[nodes], total[nodes])
    names = pa.array([d.tobytes() for d in table.digests], pa.binary())
    return pa.table({"node": names, "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by commas: node, ends_sha256.

    Ids are first joined in runs of close ones, in parallel. The runs then pass
    through in order, so a node where very many end takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for ending, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if ending == node:
                    state.update(f",{ids}".encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = ending, sha256(ids.encode())
            yield _named(done)
        if node is not None:
            yield _named([(node, state.hexdigest())])

    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    joined = ends.groupBy("node", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(ids.alias("ids"))
    ordered = joined.repartition("node").sortWithinPartitions("node", "run")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"node": pa.array([r[0] for r in rows], pa.binary()), "ends_sha256": pa.array([r[1] for r in rows], pa.string())}
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn (its order, null first), role and text; a null
    role or text counts as empty, and turns of equal order follow by content.
    ``conversations`` may name conversations without turns too. Rows without a
    conv_id are left out; other columns are not read. Without conversations the
    result is empty. Returns

    * conv_id: the smallest conversation that starts with these turns; depth: their number
    * parent_conv_id: conv_id of the sequence without the last turn (null at depth 0)
    * n_convs: conversations that start so; n_children: sequences of one more turn
    * n_leaves: sequences below, or this one, that no conversation continues
    * saved_tokens: bytes of text that all turns from here on take up beyond their first copy
    * ends_sha256: digest of the ids of the conversations that end here

    A task holds the digests of one shard, or of one conversation if that is longer.
    """
    rows = stored(beginnings(turns, turns if conversations is None else conversations), "conversation-beginnings")
    nodes = stored(
        rows.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if("last").alias("n_ends"),
            F.first("size").alias("size"),
        ),
        "conversation-nodes",
    )
    entered = nodes.select(
        "node", "conv_id", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    )
    shards = rows.count() // shard_turns + 1
    dealt = rows.select("node", "conv_id", "depth").join(entered, ["node", "conv_id"], "left")
    shares = dealt.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")).applyInArrow(
        sum_subtrees, "node binary, n_children long, n_leaves long, saved_tokens long"
    )
    totals = shares.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(digest_ends(rows.where("last")), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
