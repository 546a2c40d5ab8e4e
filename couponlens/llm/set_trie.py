"""Finding all sets similar to a given one with a prefix tree.

Sets are sequences in one global order of their members, the most common
first, so that similar sets share long paths. A node stands for a run of
members, and what a query has in common with a path is counted once for all
sets below it. A subtree is left as soon as the members missed on the way rule
out every set in it, or when all its sets are linked with the query already.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """The nodes at one distance from the root, as arrays; ``members`` holds their runs end to end."""

    members: np.ndarray
    begins: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    end: np.ndarray
    least: np.ndarray
    most: np.ndarray
    is_set: np.ndarray


class SetTrie:
    """Prefix tree over sequences of the numbers 0 to ``n_members - 1``.

    ``order`` has the sequences' places in sorted order; a node covers the
    sorted sequences ``first`` to ``end``, whose sizes run from ``least`` to
    ``most``.
    """

    def __init__(self, sequences: list[np.ndarray], n_members: int):
        packed = [s.astype(">u4").tobytes() for s in sequences]
        self.order = sorted(range(len(sequences)), key=packed.__getitem__)
        self.sequences = [sequences[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sequences])
        self.none = np.array([n_members])
        shared = [self._common(a, b) for a, b in zip(self.sequences, self.sequences[1:], strict=False)]
        self.levels = self._flatten(self._grow(shared))

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differs = np.flatnonzero(a[:n] != b[:n])
        return int(differs[0]) if len(differs) else n

    def _grow(self, shared: list[int]) -> list:
        """Nodes as [first, end, depth, children], from the lengths that neighbours share.

        A leaf is one deeper than its sequence is long, so that a sequence that
        another one continues has a leaf of its own.
        """
        stack: list[list] = []
        for k in range(len(self.sequences)):
            depth, last = (shared[k - 1] if k else -1), None
            while stack and stack[-1][2] > depth:
                last = self._close(stack.pop(), last)
            if last and stack and stack[-1][2] == depth:
                self._close(stack[-1], last)
            elif last:
                stack.append([last[0], last[1], depth, [last]])
            stack.append([k, k + 1, len(self.sequences[k]) + 1, []])
        last = None
        while stack:
            last = self._close(stack.pop(), last)
        return last

    @staticmethod
    def _close(node: list, child: list | None) -> list:
        if child:
            node[1] = child[1]
            node[3].append(child)
        return node

    def _flatten(self, root: list) -> list[Level]:
        levels, nodes = [], [(root, 0, 0)]
        while nodes:
            runs, rows, below = [], [], []
            for k, ((first, end, depth, children), start, parent) in enumerate(nodes):
                depth -= not children
                runs += [self.sequences[first][start:depth], self.none]
                sizes = self.sizes[first:end]
                rows.append((depth - start + 1, parent, depth, first, end, sizes.min(), sizes.max(), not children))
                below += [(child, depth, k) for child in children]
            lengths, *columns = np.array(rows).T
            levels.append(Level(np.concatenate(runs), np.cumsum(lengths) - lengths, *columns[:-1], columns[-1] > 0))
            nodes = below
        return levels

    def similar(self, members: np.ndarray, size: int, open_: np.ndarray, percent: int) -> np.ndarray:
        """Sorted places of the open sets with ``100 * shared >= percent * union``.

        ``members`` marks the query's members by number, ``size`` counts them.
        """
        left, whole = np.concatenate([[0], np.cumsum(open_)]), 100 + percent
        common, alive, found = np.zeros(1, np.int64), np.ones(1, bool), []
        for level in self.levels:
            common = common[level.parent] + np.add.reduceat(members[level.members], level.begins, dtype=np.int64)
            # A set of n members may miss at most n - percent * (size + n) / (100 + percent) of them.
            alive = (
                alive[level.parent]
                & (left[level.end] > left[level.first])
                & (100 * level.most >= percent * size)
                & (100 * size >= percent * level.least)
                & (whole * (level.depth - common) <= 100 * level.most - percent * size)
            )
            if not alive.any():
                break
            hit = alive & level.is_set & (whole * common >= percent * (size + level.most))
            found.append(level.first[hit])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def link_sets(sets: list[np.ndarray], labels: np.ndarray, queries: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, with those of one label connected from the start.

    Every pair with a member in ``queries`` is decided; a pair that other links
    connect already needs no link of its own.
    """
    alive = np.arange(len(sets))
    while True:
        if len(alive) < 2:
            return []
        lengths = np.array([len(sets[i]) for i in alive])
        own = np.repeat(np.arange(len(alive)), lengths)
        _, code, counts = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)
        # A set similar to any other has most of its members in common with the rest of the group.
        fits = 100 * np.bincount(own, counts[code] > 1, len(alive)) >= percent * lengths
        if fits.all():
            break
        alive = alive[fits]
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    trie = SetTrie([np.sort(x) for x in np.split(rank[code], np.cumsum(lengths)[:-1])], len(counts))
    alive = alive[trie.order]
    component = np.unique(labels[alive], return_inverse=True)[1]
    links, members = [], np.zeros(len(counts) + 1, bool)
    for k in np.flatnonzero(queries[alive]):
        open_ = component != component[k]
        if not open_.any():
            continue
        members[trie.sequences[k]] = True
        for other in trie.similar(members, len(trie.sequences[k]), open_, percent):
            if component[other] != component[k]:
                links.append((int(alive[k]), int(alive[other])))
                component[component == component[other]] = component[k]
        members[trie.sequences[k]] = False
    return links
