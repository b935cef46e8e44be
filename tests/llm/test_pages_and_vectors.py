"""Web pages, URL lists, archive replicas and embeddings, on small rows built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from socialstream.llm.html_text import extract_main_text, main_text, measure, parse
from socialstream.llm.url_lists import check_urls
from socialstream.llm.vector_dedup import near_duplicate_vectors
from socialstream.llm.warc_fixity import compare_replicas, lay_out, warc_record

ARTICLE = "A first paragraph with enough words to be an article."
# Invented pages around the same article.
PAGES = {
    f"<body><nav><a href=a>Home</a></nav><article><h1>Title</h1><p>{ARTICLE}<p>Second&nbsp;part &amp; end.</article><footer>&copy; x</footer>": f"Title {ARTICLE} Second part & end.",
    f"<div id=menu><a>One</a> <a>Two</a></div><div class='main'><h2>Title</h2><p>{ARTICLE}</p><p>More <b>bold</b>\n text here.</p></div>"
    f"<div class='comments'><p>{ARTICLE} I loved it.</p></div><script>var x = '<p>no</p>';</script>": f"Title {ARTICLE} More bold text here.",
    f"<p>{ARTICLE}</p>": ARTICLE,
    "": "",
    "<nav>only</nav>": "",
    "<p>broken <a href='": "broken",
}


def test_main_text_of_pages(spark):
    for page, text in PAGES.items():
        assert main_text(page) == text
    rows = spark.createDataFrame([(1, None, "old"), (2, "<p>x</p>", "old")], "page_id int, html string, text string")
    assert [tuple(r) for r in extract_main_text(rows).sort("page_id").collect()] == [(1, None, ""), (2, "<p>x</p>", "x")]


def test_marked_elements_around_the_article_stay():
    menu, body = "<div class=menu><a href=a>Home</a> <a href=b>News</a></div>", f"<h1>Title</h1><p>{ARTICLE}</p><p>{ARTICLE}</p>"
    text = f"Title {ARTICLE} {ARTICLE}"
    for wrapper in ("div class='elementor-widget-container'", "div class='content has-sidebar'", "div class='post no-comments'", "div class=widget", "form id=page"):
        assert main_text(f"{menu}<{wrapper}>{body}</{wrapper.split()[0]}>") == text
        assert main_text(f"{menu}<article><{wrapper}>{body}</{wrapper.split()[0]}></article>") == text
        assert main_text(f"<{wrapper}>{menu}<div>{body}</div><div class=ad>Buy this.</div></{wrapper.split()[0]}>") == text
    parts = "".join(f"<div class=widget><p>{ARTICLE}</p></div>" for _ in range(3))
    assert main_text(f"{menu}<article>{parts}</article>") == " ".join([ARTICLE] * 3)
    assert main_text(f"<div>{body}</div><div class=comments>{f'<p>{ARTICLE} Yes!</p>' * 20}</div>") == text


SIDE_BLOCKS = (
    "sidebar-right main-sidebar ad-slot ad-banner adSlot google-ads user-comments reader-comments comment-section comments-wrapper cookie-bar cookie-popup "
    "site-notice alert newsletter-box promo-box related-content footer-widgets responses sidebar ad comments"
).split()


def test_side_blocks_by_name_and_place():
    side = "<p>Two sentences of prose stand here, long enough to look like text. They are not a part of the article.</p>"
    for tag in ("article", "div"):
        inner = f"<h1>Title</h1><p>{ARTICLE}</p><p>{ARTICLE}</p>"
        for name in SIDE_BLOCKS:
            for block in (f"<div class='{name}'>{side}</div>", f"<div id={name}>{side}</div>"):
                assert main_text(f"<{tag}>{inner}</{tag}>{block}") == f"Title {ARTICLE} {ARTICLE}", name
                assert main_text(f"<{tag}>{inner}{block}<p>{ARTICLE}</p></{tag}>") == f"Title {ARTICLE} {ARTICLE} {ARTICLE}", name
    assert main_text(f"<div class=box>{side}</div><main><p>{ARTICLE}</p><p>{ARTICLE}</p></main>") == f"{ARTICLE} {ARTICLE}"
    blocks = "".join(f"<div class=builder-widget-text><p>{ARTICLE}</p></div>" for _ in range(3))
    assert main_text(f"<article><h1>Title</h1>{blocks}<div class=ad-slot>{side}</div></article>") == f"Title {ARTICLE} {ARTICLE} {ARTICLE}"


def plain_density_sum(root):
    """The block with the largest sum of its children's densities, each computed from scratch."""

    def texts(e):
        return sum(len(p.strip()) if isinstance(p, str) else texts(p) for p in e.parts)

    def tags(e, name=None):
        return sum((name in (None, c.name)) + tags(c, name) for c in e.children())

    def linked(e):
        return texts(e) if e.name == "a" else sum(linked(c) for c in e.children())

    def density(e):
        chars, links = texts(e), linked(e)
        if not chars:
            return 0
        base = math.log(chars / max(chars - links, 1) * links + linked(root) / max(texts(root), 1) * chars + math.e)
        return chars / max(tags(e), 1) * math.log(max(chars / max(links, 1) * max(tags(e), 1) / max(tags(e, "a"), 1), 1)) / max(math.log(base), 1)

    def every(e):
        return [e, *(x for c in e.children() for x in every(c))]

    return {id(e): (density(e), sum(density(c) for c in e.children()) or density(e)) for e in every(root)}


def test_densities_equal_plain_version():
    rng = random.Random(2)

    def block(depth):
        if depth == 0 or rng.random() < 0.3:
            return "<p>" + "word " * rng.randrange(1, 40) + ("<a href=x>link text</a>" if rng.random() < 0.4 else "") + "</p>"
        return "<div>" + "".join(block(depth - 1) for _ in range(rng.randrange(1, 5))) + "</div>"

    for _ in range(30):
        root = parse(block(4))
        measure(root)
        want = plain_density_sum(root)
        todo = [root]
        while todo:
            element = todo.pop()
            todo += element.children()
            if element.name != "a" and all(c.name != "a" for c in element.children()):
                assert (element.density, element.total) == pytest.approx(want[id(element)])


def test_very_deep_and_long_pages():
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert len(main_text("<p>" + "word " * 100_000)) == 499_999


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_urls_match_entries_active_at_fetch_time(spark):
    changes = [("h", "Bad.example", "add", 10), ("h", "bad.example", "add", 12), ("h", "bad.example", "remove", 20), ("h", "bad.example", "add", 30),
               ("p", "ok.example/a/b", "add", 0), ("p", None, "add", 0), ("p", "never.example", "remove", 0)]
    changes = spark.createDataFrame([(a, b, c, day(d)) for a, b, c, d in changes], "list string, entry string, action string, changed_at timestamp")
    captures = {1: ("http://www.bad.example/x", 9), 2: ("http://www.bad.example/x", 10), 3: ("https://u@bad.example:80", 19), 4: ("http://bad.example", 20),
                5: ("http://bad.example?q", 31), 6: ("http://ok.example/a/b/c#f", 5), 7: ("http://ok.example/a/bc", 5), 8: (None, 5), 9: ("http://notbad.example", 15), 10: ("http://bad.example", None)}
    rows = spark.createDataFrame([(i, u, None if d is None else day(d), "x") for i, (u, d) in captures.items()], "page_id int, url string, fetched_at timestamp, entry string")
    got = {r.page_id: [tuple(m) for m in r.matches] for r in check_urls(rows, changes).collect()}
    bad, path = [("h", "bad.example")], [("p", "ok.example/a/b")]
    assert got == {1: [], 2: bad, 3: bad, 4: [], 5: bad, 6: path, 7: [], 8: [], 9: [], 10: []}
    long = spark.createDataFrame([(1, "http://ok.example/a/b" + "/x" * 20_000, day(5))], "page_id int, url string, fetched_at timestamp")
    assert [tuple(m) for m in check_urls(long, changes).first().matches] == path
    assert not check_urls(rows, changes.limit(0)).where("blocked").count() and not check_urls(rows.limit(0), changes).count()


def test_fixity_finds_exactly_the_damage(spark):
    pages = spark.range(300).select("id", F.format_string("f%d", F.col("id") % 3).alias("file"), F.repeat(F.lit("x"), (F.col("id") * 37 % 900).cast("int")).alias("html"))
    archive = lay_out(pages.withColumn("record", warc_record(F.col("id"), F.lit("u"), F.lit(None).cast("timestamp"), F.col("html"))), "id")
    ours = archive.where("id != 50").withColumn("record", F.when(F.col("id") == 7, F.lit(b"damaged")).when(F.col("id") == 8, F.lit(None)).otherwise(F.col("record")))
    extra = archive.where("id = 299").withColumn("offset", F.lit(10**9))
    where = {r.id: (r.file, r.offset) for r in archive.collect()}
    for span, levels in ((1 << 16, 4), (256, 2)):
        got = {(r.file, r.offset): r.state for r in compare_replicas(ours.unionByName(extra), archive, span=span, levels=levels).collect()}
        assert got == {where[7]: "changed", where[8]: "changed", where[50]: "missing", ("f2", 10**9): "extra"}
    assert compare_replicas(archive, archive).count() == compare_replicas(archive.limit(0), archive.limit(0)).count() == 0


def test_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 16))
    vectors = [(c + rng.standard_normal(16) * 0.1).tolist() for c in centres for _ in range(25)] + rng.standard_normal((100, 16)).tolist()
    vectors += [vectors[0]] * 5
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    random.Random(1).shuffle(rows)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(vectors))
    for _ in range(50):
        label = np.where(linked, label[None, :], 10**6).min(axis=1)
    want = {i: (int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(vectors))}
    want |= {i: (0, i, True) for i in range(len(vectors), len(rows))}
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("links", F.lit(1))
    for block in (512, 8):
        assert {r[0]: tuple(r[1:]) for r in near_duplicate_vectors(frame, block_vectors=block).collect()} == want
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
