"""Page text, URL verdicts, mixing, quality measures and byte pairs on small rows built here."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter
from html import escape

import pytest

from couponlens.llm.byte_pairs import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from couponlens.llm.fertility import good_documents, measure_quality
from couponlens.llm.mixing import mix_sources
from couponlens.llm.page_text import extract_text, main_text
from couponlens.llm.url_rules import judge_urls
from tests.llm.brute import odd_texts, passages_and_copies, words

# A made-up page with everything that is not the article.
PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, sorry.</div>
<div class=content><h1>Title &amp; more</h1><p>First&nbsp;part,\n with <a href="x>y">a link</a>.<p>Second <b>bold</b><br>line.
<ul><li>one<li>two</ul><form><label>Name</label></form>
<section id="comments"><p>A long comment, with commas, and more words than the article has, really.</p></section></div>
<aside><p>Related.</p></aside><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    want = "Title & more\nFirst part, with a link.\nSecond bold line.\none\ntwo"
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "u", want, len(want)), (2, None, "", 0), (3, "v", "", 0)]


def test_page_text_is_whole():
    """Titles, leads and short sections beside the longest part stay, whatever stands around the page."""
    long = "".join(f"<p>Sentence {k} of a made-up page, which is long, and has commas.</p>" for k in range(20))
    inner = f"<h1>Title</h1><p>Lead.</p><div class=entry>{long}</div><section><div><p>Short end.</p></div></section>"
    comments = f"<div id=comments><ol><li>{long.replace('Sentence', 'Comment') * 3}</ol></div>"
    lines = ["Title", "Lead.", *(f"Sentence {k} of a made-up page, which is long, and has commas." for k in range(20)), "Short end."]
    for page in (
        f"<article>{inner}</article>",
        f"<div>{inner}</div>",
        f"<div class='content has-sidebar'>{inner}</div>",
        f"<form action=/>{inner}</form>",
        f"<form><div class=with-sidebar><div>{inner}</div>{comments}</div></form>",
    ):
        assert main_text(f"<body><nav>Menu</nav><div><a href=/>Home</a></div>{page}</body>").split("\n") == lines
    assert main_text(f"<body><form>{long}</form></body>").split("\n") == lines[2:-1]
    assert main_text(f"<article><p>A short text, but whole.</p></article>{comments}") == "A short text, but whole."


def test_quotes_count_only_as_values():
    """An apostrophe in a value without quotes opens nothing; quoted values may hold angle brackets."""
    assert main_text("<p title=it's>First, we see.</p><p>Second, don't go.</p>") == "First, we see.\nSecond, don't go."
    assert main_text("""<p title = "a>b" data-x='<p>'>One "here", two.</p><p class="x>Three, four.</p>""") == 'One "here", two.\nThree, four.'
    assert main_text("<p>Whole, yes.</p><p>Cut <a href=") == "Whole, yes.\nCut"


@pytest.mark.parametrize("part", ["<a ", '<a x=">', "<div>", "<div>a, b.", "<ul><li>x", "<form>x, y.", "<", "<!--", "</div>", "<p a='", "<a ="])
def test_damaged_pages_take_seconds(part):
    page = f"<p>Before, it was.</p>{part * (1_000_000 // len(part))}"
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 20


def test_articles_of_many_layouts(spark):
    """Made-up pages whose article is known: random sentences in random elements, with noise around."""
    rng, pages = random.Random(6), []

    def sentence(least: int) -> str:
        return " ".join(rng.choices("stone river it's & happy <3 café market winter".split(), k=rng.randint(least, 25))) + ", and so on."

    for _ in range(60):
        lines = [sentence(8) for _ in range(rng.randint(3, 12))]
        tags = [rng.choice(["p", "p", "p", "blockquote", "h2"]) for _ in lines]
        inner = "".join(f"<{t} id=it's{k}>{escape(x, quote=False)}</{t}>\n" for k, (t, x) in enumerate(zip(tags, lines)))
        opening, closing = rng.choice([("<article>", "</article>"), ("<main><div>", "</div></main>"), ("<div class=content>", "</div>")])
        links = "".join(f"<li><a href='/{k}'>Link {k}</a>" for k in range(rng.randint(2, 9)))
        noise = [f"<nav><ul>{links}</ul></nav>", f"<div class='sidebar box'>{sentence(3)}</div>", f"<!-- {inner} -->", f"<script>x = '{sentence(2)}'</script>"]
        rng.shuffle(noise)
        pages.append((len(pages), f"u{len(pages)}", f"<html><body>{noise[0]}{noise[1]}{opening}{inner}{closing}{noise[2]}{noise[3]}</body>", "\n".join(lines), 1))
    # Columns that are named like results are not read.
    table = spark.createDataFrame(pages * 2, "page_id long, url string, html string, text string, n_chars int")
    got = extract_text(table).collect()
    assert Counter(map(tuple, got)) == Counter([(i, u, text, len(text)) for i, u, _, text, _ in pages] * 2)
    assert extract_text(table.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")],
        "host string, path string, verdict string",
    )
    urls = {
        None: ("", "", None, "allow"),
        "x": ("", "", None, "allow"),
        "HTTP://A.Example.COM/en/?q#f": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://a.example.com/EN/": ("a.example.com", "/EN/", "com/", "allow"),
        "http://b.www.example.com/en/x?http://": ("b.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls)] * 2, "page_id long, url string")
    got = judge_urls(pages, rules).collect()
    assert Counter(map(tuple, got)) == Counter([(i, *want) for i, want in enumerate(urls.values())] * 2)
    assert {r.rule for r in judge_urls(pages, rules.limit(0)).collect()} == {None}


def test_verdicts_equal_a_plain_version(spark):
    """Made-up URLs judged by trying every rule."""
    rng = random.Random(7)
    hosts, paths = ["a", "b.a", "c.b.a", "ba", ""], ["/", "/x", "/x/", "/x/y", "/X", ""]
    rules = sorted({(rng.choice(hosts[:4]), rng.choice(paths[:4])) for _ in range(9)})
    rules = [(host, path, "block" if k % 2 else "allow") for k, (host, path) in enumerate(rules)]

    def plain(url: str | None) -> tuple:
        before, found, rest = (url or "").partition("://")
        rest = re.split(r"[?#]", rest)[0] if found else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        return host, path, rule, verdict

    urls = [f"{s}{h.upper() if k % 3 else h}{p}{q}" for s in ("http://", "") for h in hosts for k, p in enumerate(paths) for q in ("", "?/x", "#z")]
    pages = spark.createDataFrame([*enumerate([*urls, None])], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(map(tuple, got)) == [(i, *plain(url)) for i, url in enumerate([*urls, None])]
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17), ["a", "b", None][i % 7 % 3]) for i in range(3000)] + [(3000, None, "tiny"), (3001, "x y", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mix_sources(docs).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert target["tiny"] == 6
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= 17 for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def plain_mix(rows: list[tuple], places: dict[int, int]) -> dict[int, tuple]:
    """The mix by sharing out words until no source is above its limit, and sorting documents by their place."""
    sizes = {i: len(words(text)) for i, text, _ in rows}
    total = Counter()
    for i, _, source in rows:
        total[source] += sizes[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free = {}, set(order)
    while True:
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        above = {s for s in free if share[s] > 3 * total[s]}
        target |= {s: 3 * total[s] for s in above}
        free -= above
        if not above or not free:
            break
    target |= {s: share[s] for s in free}
    found = {}
    for source in order:
        times, left = divmod(target[source], total[source])
        for i in sorted((i for i, _, s in rows if s == source), key=places.get):
            once = 0 < sizes[i] <= 2 * left
            left = left - sizes[i] if sizes[i] <= left else 0
            found[i] = (sizes[i], total[source], pytest.approx(target[source]), int(times + once) * sizes[i])
    return found


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("w" * rng.randint(0, 30)), rng.choice("aaaaaaabbcde")) for i in range(600)] + [(600, "x y", None), (601, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = {r.doc_id: r.place % 2**64 for r in docs.selectExpr("doc_id", "xxhash64(doc_id, text) as place").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in mix_sources(docs).collect()} == plain_mix(rows, places)


def test_quality_counts(spark):
    rows = [(i, t, "en", 1) for i, t in passages_and_copies(3)] + [(500 + i, t, None, 1) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    got = {r.doc_id: r for r in measure_quality(docs).collect()}
    for i, text, _, _ in rows:
        found = words(text)
        runs = Counter(tuple(found[k : k + 5]) for k in range(len(found) - 4))
        covered = {k + j for k in range(len(found) - 4) if runs[tuple(found[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want = (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (len(found) < 10 or 100 * len(covered) > 20 * len(found))
    assert {r.doc_id for r in good_documents(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_byte_pairs_equal_a_second_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in enumerate(read_ranks(path))}
    other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts() + ["　 x   y", "a" * 40 + "  " + "-" * 31, "😀 👨‍👩‍👧 don't we'll, ok?", "\x1c a\x85 b \r\n\r\n", " " * 50 + "x"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for packed in (False, True):
        for r in decode_ids(encode_texts(docs, path, packed=packed), path).collect():
            assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
            if not packed:
                assert r.ids == other.encode_ordinary(texts[r.doc_id] or "")
    starts = {r.doc_id: r.starts for r in encode_texts(docs, path, offsets=True).collect()}
    assert all(s == sorted(s) and (not s or s[0] == 0) for s in starts.values())
