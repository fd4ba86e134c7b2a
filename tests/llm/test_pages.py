"""Page operators: URL rules against a plain search, main text on small pages."""

from __future__ import annotations

import random
import time

import pytest

from gameledger.llm import main_text, url_rules


def test_longest_rule_wins(spark):
    rng = random.Random(1)
    host = lambda: ".".join(rng.choices(["com", "net", "a", "www"], k=rng.randint(1, 4)))
    rules = [("allow" if k % 2 else "block", *r) for k, r in enumerate(sorted({(host(), rng.choice(["/", "/en/", ""])) for _ in range(40)}))]
    urls = [None, "", "x", "http://"] + [f"http://{host().upper()}{rng.choice(['', '/', '/en/x?y', '/es/#z'])}" for _ in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert len(found) == len(urls)
    for r in found:
        fits = [(len(h + p), len(h), v, h + p) for v, h, p in rules if r.host and f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert (r.rule, r.verdict) == ((max(fits)[3], max(fits)[2]) if fits else (None, "allow"))


def test_main_text(spark):
    article = "<nav>Menu</nav><article><h1>A &amp; b</h1><p>One<br>two <i>three</i><p>Four<div class='comments'>No</div></article><footer>End</footer>"
    plain = "<div>Site</div><p>{}</p><div>Imprint</div>"
    pages = [(1, "http://a.b/1", article), (2, "http://c.d/1", plain.format("x y")), (3, "http://c.d/2", plain.format("z")), (4, None, None)]
    found = main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "A & b\nOne two three\nFour", 2: "x y", 3: "z", 4: ""}
    assert main_text.shared_lines(list("abcab"), list("xabab")) == {0, 1, 3, 4}


def text_of(html):
    lines = main_text.page_lines(html)
    return main_text.main_lines("\n".join(t for t, _ in lines), "".join(p for _, p in lines), None) if lines else ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div class='has-sidebar'><article>Text</article><div class='sidebar'>Side</div></div>", "Text"),
        ("<div class='has-sidebar'><div>Text</div><div class='sidebar'>Side</div></div>", "Text"),
        ("<div class='sidebar-left'><article>Text</article><div>Side</div></div>", "Text"),
        ("<article>Text</article><div class='sidebar'><article>Teaser</article></div>", "Text"),
        ("<p>Text</p><div class='comments'><article>Comment</article></div>", "Text"),
        ("<p>Text</p><aside><article>Teaser</article></aside>", "Text"),
        ("<article>One <a href='x''>two</a> three</article>", "One two three"),
        ('<article>One <a href="x>two</a> three</article>', "One two three"),
        ('<p title="a > b">One <svg width=1 /> two</p><p>3 < 4 <3</p><p', "One two\n3 < 4 <3"),
    ],
)
def test_layout_names_and_broken_tags(html, text):
    assert text_of(html) == text


def test_neighbours_tell_articles_from_template(spark):
    # Made-up site: every page repeats an article element, and its own text stands outside.
    notice = "<article><p>Read our daily letter</p></article>"
    own = ["First story, told at length", "Second story, told at length"]
    pages = [(k, f"http://a.b/{k}", f"<div>Menu</div>{notice}<div>{text}</div>") for k, text in enumerate(own)]
    # Two copies of an article that differ only in a counter outside it.
    pages += [(k, f"http://c.d/{k}", f"<article><p>Third story</p><p>Its end</p></article><div>{k}</div>") for k in (2, 3)]
    # Articles of which some lines are the same.
    pages += [(k, f"http://e.f/{k}", f"<article><p>Story {k}</p><p>Same line</p></article>") for k in (4, 5)]
    found = main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    expected = [*own, *["Third story\nIts end"] * 2, "Story 4\nSame line", "Story 5\nSame line"]
    assert {r.page_id: r.text for r in found.collect()} == dict(enumerate(expected))


@pytest.mark.parametrize("part", ['<a href="x"">', '<a title="', "<a ", "<! ", "<a =", "<script", "<div><i>", "</b>"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    main_text.page_lines(part * 50_000)
    assert time.process_time() - start < 5


def test_pages_with_repeated_rows_and_own_columns(spark):
    # Invented pages with columns named like those that the comparison works with.
    pages = spark.createDataFrame([(1, "http://a.b/x", "<p>Text</p>", "own", "own", 3)] * 2, "page_id long, url string, html string, host string, text string, part int")
    found = main_text.main_text(pages)
    assert [tuple(r) for r in found.collect()] == [(1, "http://a.b/x", "Text")] * 2
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        own, other = (rng.choices("abcde", k=rng.randint(0, 30)) for _ in range(2))
        best = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, a in enumerate(own):
            for j, b in enumerate(other):
                best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
        found = main_text.shared_lines(own, other)
        rest = iter(other)
        assert len(found) == best[-1][-1] and all(own[k] in rest for k in sorted(found))


def test_copies_of_a_page_are_not_its_template(spark):
    rng = random.Random(4)
    pages = []
    for host in ("a.b", "c.d", "e.f"):
        texts = [f"text {host} {k}" for k in range(8) for _ in range(rng.choice([1, 2, 30]))]
        pages += [(len(pages) + k, f"http://{host}/x", f"<div>Menu</div><p>{t}</p><div>Imprint</div>") for k, t in enumerate(texts)]
    pages += [(1000 + k, "http://g.h/x", "<p>Only page</p>") for k in range(20)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")  # spreads the few pages of a host over several tasks
    try:
        found = main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.unset(name)
    assert {r.page_id: r.text for r in found} == {k: html.split("<p>")[1].split("</p>")[0] for k, _, html in pages}
    assert len(found) == len(pages)


def test_url_rules_leave_other_columns_alone(spark):
    # Invented pages with columns named like those that the rules work with.
    pages = spark.createDataFrame([(1, "http://a.com/x", "own", "own2", 3), (1, "http://a.com/x", "own", "own2", 3)], "page_id long, url string, top string, found string, depth int")
    rules = spark.createDataFrame([("block", "a.com", "/")], "verdict string, host string, path string")
    rows = url_rules.judge(pages, rules).collect()
    assert [(r.top, r.found, r.depth, r.verdict) for r in rows] == [("own", "own2", 3, "block")] * 2
    assert url_rules.judge(pages.limit(0), rules).count() == 0
