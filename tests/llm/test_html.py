"""Main text of pages made up for the test."""

from __future__ import annotations

import time

from rows import prose

from wearline.llm.html_text import extract, extract_main_text, page_subtrees

SCHEMA = "page_id long, url string, html string, text int"


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_of_a_page():
    html = page("""<nav><ul><li><a href="/a">Menu</a></ul></nav><!-- ad > --><div class="ad">Buy</div>
<article><h1>Title &amp; more</h1><p><b>First
 &nbsp; part<br>goes on<p>Second &lt;b&gt; 1 < 2<script>var t="</p>";</script></p>
<aside>Side</aside><div class="share-bar">Share</div><ul><li>one<li>two</ul>
<section id="comments"><article>Nice!</article></section></article><footer>&copy; 2020</footer>""")
    assert extract(html, set()) == "Title & more\nFirst part goes on\nSecond <b> 1 < 2\none\ntwo"
    assert extract(page("<div class='cookie notice'>Ok?</div><div>Only <i>text</i>s</div> tail"), set()) == "Only texts\ntail"
    for odd in ("", "<", "<p", "</p></div>", "<article>", "<!-- x", "<script>x"):
        assert extract(odd, set()) in ("", "<", "<p")
    assert extract("<div>" * 5000 + "deep" + "</div>" * 5000, set()) == "deep"
    assert extract("<p>" + "word " * 50_000, set()) == ("word " * 50_000).strip()


def test_stray_quotes_lose_no_text():
    assert extract("<p title='it's here'>Hello world, one.</p><p>Second, don't stop.</p><p>Third</p>", set()) == (
        "Hello world, one.\nSecond, don't stop.\nThird")
    assert extract('<p class=x">One</p><p class = "a>b">Two</p><p data-x="never closed>Three</p>', set()) == "One\nTwo\nThree"


def test_broken_pages_take_time_in_proportion():
    """Pages of a megabyte whose tags, quotes or elements are never closed."""
    for part in ("<a ", "<a href='", '<a x="1', "<b>", "<!", "</p>", "<li><b>", "<div>x</p>"):
        started = time.process_time()
        extract("<p>Text</p>" + part * (1_000_000 // len(part)), set())
        assert time.process_time() - started < 60, part


def test_menus_are_found_at_any_depth():
    deep = "<div>" * 5000 + "<nav>Menu</nav><p>Text</p>" + "</div>" * 5000
    assert extract(page(deep), set()) == "Text"
    assert page_subtrees(page(deep))[2]


def test_wrapped_articles_stay():
    article = "<article><h1>Title</h1><p>A text of some length.</p></article>"
    side = "<div class='sidebar'>Side</div><div class='comments'><article>Nice, and a long comment at that!</article></div>"
    for start, end in (("<form id=f>", "</form>"), ("<div class='has-sidebar'>", "</div>"),
                       ("<div class='content no-sidebar'>", "</div>"), ("<main class='with-sidebar'>", "</main>"),
                       ("<main class='sidebar-left'><form>", "</form></main>"), ("<div class='page has-comments'>", "</div>"),
                       ("<article class='teaser'>Read on</article><div class='sidebar-left'>", "</div>")):
        want = "Read on\n" * ("Read on" in start) + "Title\nA text of some length."
        assert extract(page(f"{start}<nav>Menu</nav>{article}{side}{end}"), set()) == want, start
    assert extract(page("<main class='with-sidebar'><p>Text</p></main>"), set()) == "Text"
    assert extract(page(f"<p>Text</p>{side}"), set()) == "Text"
    assert extract(page(f"{article}<div class='promo'><article>Buy</article></div>"), set()) == "Title\nA text of some length."


def test_site_templates_go_and_articles_stay(spark):
    rows = []
    for i in range(60):
        body = f"<p>Own text number {i}.</p>" if i < 40 else "<p>One text on many pages.</p>"
        rows.append((i, f"https://site.example/{i}", page(
            f"<div><p>Welcome to our site</p></div><div>{body}<div><span>Rate this page</span></div></div>"), 1))
    rows += [(100, "https://other.example/", page("<div><p>Welcome to our site</p></div>"), 1),
             (101, None, None, None), (102, "no url", "", 1), (102, "no url", "", 1)]
    out = extract_main_text(spark.createDataFrame(rows, SCHEMA))
    got = out.collect()
    assert len(got) == len(rows) and sorted(out.columns) == ["html", "page_id", "text", "url"]
    for r in got:
        i = r["page_id"]
        want = {100: "Welcome to our site"}.get(i, "") if i >= 60 else (
            f"Own text number {i}." if i < 40 else "One text on many pages.")
        assert r["text"] == want, i
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_what_near_copies_share_is_content(spark):
    """30 near copies in articles and without one, alone on their host and among other pages."""
    table = "<table><tr><td>Width</td><td>7 cm</td></tr></table><ul><li>Light</li><li>Cheap</li></ul>"
    parts = [" ".join(prose(k, 60).split()) for k in range(4)]
    want = "\n".join([parts[0], "Width", "7 cm", "Light", "Cheap", *parts[1:]])
    rows = []
    for host, tag, others in (("a", "article", 0), ("b", "div", 0), ("c", "article", 40), ("d", "div", 40)):
        for i in range(30 + others):
            text = f"<p>{parts[0]}</p>{table}" + "".join(f"<p>{p}</p>" for p in parts[1:]) + f"<p>Copy {i}</p>"
            if i >= 30:
                text = f"<p>{' '.join(prose(1000 + i, 80).split())}</p><p>Copy {i}</p>"
            rows.append((i, f"https://{host}.example/{i}", page(f"<{tag}>{text}</{tag}><div>Call us</div>"), 1))
    for r in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect():
        i, host = r["page_id"], r["url"][8]
        own = want if i < 30 else " ".join(prose(1000 + i, 80).split())
        assert r["text"] == f"{own}\nCopy {i}" + "\nCall us" * (host == "b"), r["url"]
