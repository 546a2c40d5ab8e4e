"""Plain, slow versions of the corpus operators, and small made-up texts to compare them on."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, white space only, very short, looping, non-ASCII, very long."""
    return [None, "", " \n\t", "a", "a b", "A  b", "x " * 120, "é中 𝕏 ß <#>\n\n", "\na\na\n a\na", "word " * 30_000]


def passages_and_copies(seed: int, n: int = 120) -> list[tuple[int, str | None]]:
    """Made-up documents: random words with shared passages, edited copies, exact copies and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(1500)] + ["é", "中"]
    shared = [rng.choices(vocabulary, k=k) for k in (8, 9, 10, 11, 30, 60, 90)]
    texts = odd_texts()[:-1]
    while len(texts) < n:
        base = rng.choices(vocabulary, k=rng.choice([3, 12, 40, 150, 300]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.4:
                copy += rng.choice(shared)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return [*enumerate(texts)]


def components(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)}
        sets[i] = runs or ({tuple(found)} if found else set())
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def without_passages(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    texts, first, out = {i: words(t) for i, t in rows}, {}, {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - size + 1):
            first.setdefault(tuple(texts[i][k : k + size]), i)
    for i, found in texts.items():
        gone = set()
        for k in range(len(found) - size + 1):
            if first[tuple(found[k : k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)
    return out
