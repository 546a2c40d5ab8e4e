"""The tree of conversation beginnings against a plain version over made-up chats."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from couponlens.llm.conversation_tree import SlotTable, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_tree(turns: list[tuple], conversations: set[int]) -> list[tuple]:
    chats = {c: [] for c in conversations}
    for c, turn, role, text, *_ in turns:
        chats[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(chat)) for c, chat in chats.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            members[paths[c][:depth]].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    return [
        (own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path],
         sha256(",".join(str(c) for c in own if paths[c] == path).encode()).hexdigest())
        for path, own in members.items()
    ]


def made_up_chats(seed: int) -> tuple[list[tuple], set[int]]:
    """Made-up turns with few different texts, so that many conversations begin alike."""
    rng = random.Random(seed)
    turns = []
    for c in range(60):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            turns.append((c, turn or None, rng.choice(["user", None]), rng.choice(["hi", "é", None, ""]), "x", 1))
    turns += [(200 + c, turn, "user", f"same {turn}", None, 2) for c in range(100) for turn in range(4)]
    turns += [(400, turn, "user", "again", None, 2) for turn in range(700)]
    rng.shuffle(turns)
    return turns, {t[0] for t in turns} | {500, 501}


def test_same_tree_as_the_plain_version(spark):
    turns, conversations = made_up_chats(1)
    table = spark.createDataFrame(turns, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in sorted(conversations) * 2], "conv_id long")
    want = sorted(plain_tree(turns, conversations), key=str)
    for shard_turns in (100, 1_000_000):
        got = prefix_tree(table, ids, shard_turns)
        assert sorted(map(tuple, got.collect()), key=str) == want


def test_empty_and_null_conversations(spark):
    nobody = spark.createDataFrame([(None, 1, "user", "hi", None, 1)], SCHEMA)
    assert prefix_tree(nobody).count() == 0 and prefix_tree(nobody.limit(0)).count() == 0
    silent = prefix_tree(nobody, spark.createDataFrame([(3,), (None,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(3, 0, None, 1, 0, 1, 0, sha256(b"3").hexdigest())]


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(np.concatenate([digests, digests[:100]]))
    assert sorted(table.find(digests)) == [*range(5000)]
    near = digests.copy()
    near[:, 1] ^= np.uint64(1)
    assert (table.find(near) == -1).all() and len(SlotTable(digests[:0]).find(digests)) == 5000
