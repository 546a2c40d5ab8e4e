"""Documents with nearly the same n-grams, by a prefix-tree join of their sets.

Two documents link when the n-grams they share are at least a given percentage
of those either has. Sets hold 64-bit hashes, whose order is the global order.

1. Similar sets must share some of their first members in that order, so these
   are counted over all documents. A set of which too few are shared can have
   no partner, and most documents end here.
2. The others meet in groups, one for each smallest set with which a member is
   shared: similar sets share a member, so they meet. A group is joined by a
   prefix tree of its sets.
3. A group larger than a block is dealt over several, each with a few common
   bridge sets. What the blocks leave unconnected meets again in finer groups, by
   the members that are rarest in the large groups: sets that only have a template
   in common do not meet there. A finer group with more than a block of sets is
   dealt over blocks too, and its unconnected sets are compared with every block,
   so the result is whole while no task holds more than about two blocks.

Documents with equal sets count as one until the end, and links only connect:
a group of copies never gives all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlens.llm.components import connected_components
from couponlens.llm.key_filter import key_filter, maybe_in
from couponlens.llm.set_trie import link_sets
from couponlens.llm.storage import stored
from couponlens.llm.words import hash_spans, hash_windows, lower_ascii, mix, slices, split_words

#: Sets in a block, and the sets that all blocks of a group have in common.
BLOCK_SETS = 2000
BRIDGES = 16
#: Rows of a few numbers each that a join may send to every executor.
MOST_BROADCAST = 500_000
#: Members that similar sets must share among their first, as percent of a set; more costs rows and drops more sets.
EXTRA_PERCENT = 5
#: Members that more sets than this share are the first that a set does without.
COMMON_MEMBER = 50


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A-Z as a-z; a shorter text is one run."""
    words = split_words(texts)
    hashes = hash_spans(lower_ascii(words.data), words.starts, words.ends)
    counts = words.counts
    n_runs = np.where(counts >= size, counts - size + 1, counts > 0)
    first = np.cumsum(n_runs) - n_runs
    starts = np.repeat(words.first[:-1] - first, n_runs) + np.arange(n_runs.sum())
    runs = hash_windows(hashes, starts, np.minimum(starts + size, np.repeat(words.first[1:], n_runs)))
    return [distinct(run) for run in np.split(runs, first[1:])] if len(counts) else []


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def set_name(members: np.ndarray) -> int:
    """One 64-bit value for a set, as a signed integer."""
    return int(mix(np.array([np.sum(mix(members), dtype=np.uint64) + np.uint64(len(members))])).view(np.int64)[0])


def extra(size: int) -> int:
    return size * EXTRA_PERCENT // 100 + 1


def leading(size: int, percent: int) -> int:
    """How many first members of a set to compare.

    A similar set shares all but ``size - least`` members. Two similar sets
    then share at least the smaller ``extra`` of both among these.
    """
    least = -(-percent * size // 100)
    return min(size, size - least + extra(size))


def needed(size: int, percent: int) -> int:
    """How many of its first members a set shares at least with any similar one."""
    return extra(-(-percent * size // 100))


def _first_members(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The first members of every set: member, name. A task gives each distinct set once."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                found, names = [], []
                for values in ngram_sets(part["text"], size):
                    if len(values) and (name := set_name(values)) not in seen:
                        seen.add(name)
                        found.append(values[: leading(len(values), percent)])
                        names.append(name)
                if names:
                    owners = np.repeat(np.array(names, np.int64), [len(f) for f in found])
                    yield pa.RecordBatch.from_pydict({"member": np.concatenate(found).view(np.int64), "name": owners})

    return rows.mapInArrow(members, "member long, name long")


def _documents(rows: DataFrame, size: int, percent: int, shared: DataFrame, kind: str) -> DataFrame:
    """Each document with its set's size and name; where it may have a partner, also its shared first members and the set.

    A task gives each distinct set once, so ``name`` and ``part``, the task's number, tell where a set is.
    """
    known = key_filter(shared, "member")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                sizes, names, firsts, packed = [], [], [], []
                for values in ngram_sets(part["text"], size):
                    n, first, whole = len(values), None, None
                    name = set_name(values) if n else None
                    if n and name not in seen:
                        seen.add(name)
                        head = values[: leading(n, percent)]
                        head = head[maybe_in(known.value, head)]
                        if len(head) >= needed(n, percent):
                            first, whole = head.view(np.int64), values.tobytes()
                    sizes.append(n)
                    names.append(name)
                    firsts.append(first)
                    packed.append(whole)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_id"],
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "name": pa.array(names, pa.int64()),
                        "first": pa.array(firsts, pa.list_(pa.int64())),
                        "members": pa.array(packed, pa.binary()),
                        "part": pa.array([TaskContext.get().partitionId()] * len(part), pa.int32()),
                    }
                )

    schema = f"doc_id {kind}, n_shingles long, name long, first array<long>, members binary, part int"
    return rows.mapInArrow(describe, schema)


def _groups(candidates: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Which sets meet: pivot, name, part. Sets that share a first member meet at its smallest set.

    Two similar sets share at least ``needed`` first members, so each can do
    without one fewer than that. In one order for all sets, these are members
    that very many sets have, and then those whose pivot few other members
    have, which mostly are chance meetings; the best common member stays in both.
    """
    popular = shared.groupBy("pivot").agg(F.count(F.lit(1)).alias("members"))
    rank = F.struct(F.col("sets") <= COMMON_MEMBER, "members", "pivot", "member")
    ranked = shared.join(popular, "pivot").select("member", rank.alias("rank"))
    firsts = candidates.select("name", "part", F.col("n_shingles").alias("n"), F.explode("first").alias("member"))
    met = firsts.join(ranked, "member")
    least = (F.floor(F.ceil(F.col("n") * percent / 100) * EXTRA_PERCENT / 100) + 1).cast("int")
    hits = met.groupBy("name", "part", "n").agg(F.sort_array(F.collect_list("rank"), asc=False).alias("hits"))
    kept = F.slice("hits", 1, F.greatest(F.size("hits") - least + 1, F.lit(0)))
    pivots = F.array_distinct(F.transform(kept, lambda hit: hit["pivot"]))
    return hits.where(F.size("hits") >= least).select(F.explode(pivots).alias("pivot"), "name", "part")


def _join_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links within each group of ``rows`` (pivot, block, name, label, query, members): a, b."""

    def join(group: pa.Table) -> pa.Table:
        names = group["name"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["members"].to_pylist()]
        links = link_sets(sets, group["label"].to_numpy(), group["query"].to_numpy(), percent)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": names[ends[:, 0]], "b": names[ends[:, 1]]})

    return rows.groupBy("pivot", "block").applyInArrow(join, "a long, b long")


def _with_members(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Join narrow rows with the members of their sets, which are only moved where the rows are too many to send around."""
    return sets.join(F.broadcast(rows) if rows.count() <= MOST_BROADCAST else rows, ["name", "part"])


def _finer_groups(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Which sets of large groups meet by their rarest members: pivot, name, part, label.

    In one order for all sets, the rarest first, two similar sets share one of
    those members that remain of a set when as many as any partner must share are
    taken off its end, but for one. Members that no other set has come first and
    can't be shared, so a set with enough of them meets no other.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 64):
                part = batch.slice(k, 64)
                found = [np.frombuffer(x, np.int64) for x in part["members"].to_pylist()]
                owner = np.repeat(np.arange(len(part)), [len(x) for x in found])
                rows = part.select(["name", "part", "label", "n"]).take(pa.array(owner))
                yield rows.append_column("member", pa.array(np.concatenate(found)))

    chosen = _with_members(large.select("name", "part", "label").distinct(), sets)
    sized = chosen.select("name", "part", "label", (F.length("members") / 8).cast("long").alias("n"), "members")
    each = stored(sized.mapInArrow(members, "name long, part int, label long, n long, member long"), "large-members")
    known = each.groupBy("member").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = each.join(known, "member").groupBy("name", "part", "label", "n")
    ranked = shared.agg(F.sort_array(F.collect_list(F.struct("sets", "member"))).alias("shared"))
    # Of the n - least + 1 first members, n - size(shared) are the set's own.
    first = F.size("shared") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    kept = ranked.where(first > 0).select("name", "part", "label", F.explode(F.slice("shared", 1, first)).alias("hit"))
    firsts = stored(kept.select("name", "part", "label", F.col("hit.member").alias("member")), "rarest-members")
    pivots = firsts.groupBy("member").agg(F.min("name").alias("pivot"), F.max("name").alias("other")).where("pivot != other")
    return firsts.join(pivots, "member").select("pivot", "name", "part", "label").distinct()


def _links(sets: DataFrame, groups: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links that connect all similar sets: a, b. ``sets`` has name, part and members."""
    sizes = groups.groupBy("pivot").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block_sets).cast("int")
    dealt = stored(groups.join(sizes, "pivot").withColumn("blocks", blocks).drop("size"), "groups")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    order = Window.partitionBy("pivot").orderBy("name")
    bridges = dealt.where("blocks > 1").withColumn("place", F.row_number().over(order)).where(F.col("place") <= BRIDGES)
    first = dealt.select("pivot", "name", "part", F.explode(own).alias("block")).union(
        bridges.select("pivot", "name", "part", F.explode(F.array_except(everywhere, own)).alias("block"))
    )
    ready = _with_members(first, sets).withColumns({"label": F.col("name"), "query": F.lit(True)})
    links = stored(_join_groups(ready, percent), "links")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    labels = connected_components(links).withColumnsRenamed({"node": "name", "component": "label"})
    labelled = stored(large.join(labels, "name", "left").withColumn("label", F.coalesce("label", "name")), "labelled")
    unconnected = labelled.groupBy("pivot").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b")
    labelled = labelled.join(unconnected, "pivot", "left_semi")
    finer = stored(_finer_groups(labelled, sets, percent), "finer-groups")
    sizes = finer.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("blocks"))
    labelled = finer.join(sizes, "pivot")
    # What is not connected with most of its group yet is compared with every block, about a block of it in each turn.
    main = (
        labelled.groupBy("pivot", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("pivot")
        .agg(
            F.max_by("label", F.struct("n", "label")).alias("main"),
            F.ceil((F.sum("n") - F.max("n")) / block_sets).cast("int").alias("turns"),
        )
        .where("turns > 0")
    )
    query = F.col("label") != F.col("main")
    turn = F.when(query, F.pmod(F.hash("name"), F.col("turns"))).otherwise(F.col("turns"))
    again = labelled.join(main, "pivot").withColumn("turn", turn)

    def task(turn: Column, block: Column, asks: bool) -> Column:
        number = turn.cast("long") * F.col("blocks") + block
        return F.struct(number.alias("block"), F.lit(asks).alias("query"))

    # A set asks every block in its own turn, and is asked in its own block in the turns before.
    asking = F.when(query, F.transform(everywhere, lambda block: task(F.col("turn"), block, True))).otherwise(F.array())
    before = F.filter(F.sequence(F.lit(0), F.col("turns") - 1), lambda k: k < F.col("turn"))
    asked = F.transform(before, lambda k: task(k, own[0], False))
    again = again.withColumn("task", F.explode(F.concat(asking, asked)))
    again = again.select("pivot", "name", "part", "label", "task.*")
    return links.union(_join_groups(_with_members(again, sets), percent))


def near_copies(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns doc_id, n_shingles (distinct n-grams of ``size`` words) and
    component_id, the smallest id reachable over links, one row per input row.
    Two documents link when ``100 * shared n-grams >= percent * n-grams of
    either``. A text with fewer words is one n-gram; one without words, or null,
    has none and stays alone. Rows that repeat an id and text are in one group.
    An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    members = _first_members(rows, size, percent).groupBy("member").agg(
        F.min("name").alias("pivot"), F.max("name").alias("other"), F.count(F.lit(1)).alias("sets")
    )
    shared = stored(members.where("pivot != other").drop("other"), "shared-members")
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = stored(_documents(rows, size, percent, shared, kind), "document-sets")
    sets = described.where("first is not null")
    # Of equal sets one is compared; it is chosen without moving the sets themselves.
    chosen = F.min(F.struct("part", "n_shingles", "first")).alias("chosen")
    candidates = sets.groupBy("name").agg(chosen).select("name", "chosen.*")
    groups = stored(_groups(candidates, shared, percent), "meetings")
    links = _links(sets.select("name", "part", "members"), groups, percent, block_sets)
    labels = connected_components(links).withColumnsRenamed({"node": "name", "component": "label"})
    placed = described.select("doc_id", "n_shingles", "name").join(labels, "name", "left")
    placed = placed.withColumn("label", F.coalesce("label", "name"))
    least = placed.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
