"""Main text of small pages that the tests make up."""

from __future__ import annotations

import time

from voltide.llm import maintext


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_parts_that_are_never_main_text():
    source = page("""<header>Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><script>var t="</p>";</script><!-- <p>x</p> -->
        <div class="cookie-notice">We use cookies</div><aside>Side</aside><article><header><h1>Title &amp;
        more</h1></header><p><b>One&nbsp;  two<br>three<p>Four <i>f</i>ive</p><ul><li>Six<li>Seven</ul><form><input>Send</form>
        <div class="ad">Buy</div><a title="a > b">eight</a></article><div id="comments"><p>Nice</p></div><footer>End</footer>""")
    assert maintext.Page(source).main_text(set()) == "Title & more\n\nOne two three\n\nFour five\n\nSix\n\nSeven\n\neight"
    for odd in ("", "<", "plain", "<p", "<script>", "</p></div>", "<!--", "a < b"):
        maintext.Page(odd).main_text(set())
    assert maintext.Page("plain &lt; text").main_text(set()) == "plain < text"


def test_wrappers_that_hold_the_page():
    article, rest = "<article><p>A story of some length</p></article>", '<nav>Menu</nav><div class="ad">Buy</div>'
    for wrapper in ('form method="post"', 'div class="layout no-sidebar"', 'div class="has-sidebar"'):
        end = wrapper.split()[0]
        for body in (article, f"<main>{article}</main>", "<div><p>A story of some length</p></div>"):
            assert maintext.Page(page(f"<{wrapper}>{body}{rest}</{end}>")).main_text(set()) == "A story of some length"
        assert maintext.Page(page(f"<{wrapper}>{article}</{end}><p>{'Other text ' * 9}</p>")).main_text(set()).startswith("A story")
    comments = f'<div id="comments"><article>{"Long comment " * 9}</article></div>'
    assert maintext.Page(page(article + comments)).main_text(set()) == "A story of some length"


def test_site_tree_cuts_what_pages_repeat(spark):
    rows = [(k, f"http://Site.example/{k}", page(f'<div class="top">Welcome to the site</div><div class="x"><p>Story {k} begins.</p>'
                                                 f'{"<p>And goes on.</p>" * (k % 4)}</div><div class="y"><span>All rights</span></div>')) for k in range(12)]
    rows += [(50, "http://one.example/", page("<p>Only page</p>")), (51, None, None), (52, "not a url", ""), (None, "http://[bad", "<p>x</p>"), (52, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {}
    for r in maintext.extract(pages).collect():
        found.setdefault(r.page_id, []).append(r.text)
        assert r.n_chars == len(r.text)
    assert all(found[k] == ["\n\n".join([f"Story {k} begins."] + ["And goes on."] * (k % 4))] for k in range(12))
    assert found[50] == ["Only page"] and found[51] == [""] and found[52] == ["", ""] and found[None] == ["x"]
    assert maintext.extract(pages.limit(0)).count() == 0


def test_copies_of_pages_keep_their_text(spark):
    def story(k: int) -> str:
        return page(f'<div class="top">Welcome</div><div class="x"><p>Story {k} begins.</p></div>')

    rows = [(k, "http://two.example/", page("<div><p>The same page</p></div>")) for k in range(2)]
    rows += [(k, "http://many.example/", story(max(k, 210))) for k in range(10, 220)]
    found = {r.page_id: r.text for r in maintext.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: "The same page" if k < 2 else f"Story {max(k, 210)} begins." for k in found} and len(found) == 212


def test_site_tree_cuts_inside_articles(spark):
    rows = [(k, f"http://site.example/{k}", page(f'<main><div class="x"><p>All stories are free to read</p></div><article><p>Story {k} begins.</p></article>'
                                                 '<div class="y"><ul><li>First link<li>Second link</ul></div></main>')) for k in range(12)]
    rows += [(k, "http://same.example/", page(f"<article><p>One story</p></article><!-- {k} -->")) for k in range(20, 32)]
    found = {r.page_id: r.text for r in maintext.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Story {k} begins." for k in range(12)} | dict.fromkeys(range(20, 32), "One story")


def test_names_say_what_is_no_main_text():
    story, comments = "<div><p>A short story</p></div>", f'<div class="comment-list"><p>{"A long comment " * 20}</p></div>'
    assert maintext.Page(page(story + comments)).main_text(set()) == "A short story"
    assert maintext.Page(page(f'<form>{story}<div id="div-ads-12">{"Buy " * 50}</div></form>')).main_text(set()) == "A short story"
    parts = '<p class="share-price">It rose</p><div class="job-search">Jobs</div><div class="share-buttons">Share</div><div class="Related_Posts">More</div>'
    assert maintext.Page(page(f"<article>{parts}</article>")).main_text(set()) == "It rose\n\nJobs"


def test_headings_that_articles_share_stay(spark):
    rows = [(k, "http://site.example/", page(f'<article><h2>Summary</h2><p>Story {k} begins.</p><p>Read on.</p><div class="z">Free for all</div></article>'))
            for k in range(12)]
    found = {r.page_id: r.text for r in maintext.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Summary\n\nStory {k} begins.\n\nRead on." for k in range(12)}


def test_broken_pages_take_time_in_proportion_to_their_length():
    start = time.perf_counter()
    for broken in ("<a ", "<b>", "<div>", '<a title="', "<!", "</p ", "<p>x", "<div><b class=y>z", "<x '"):
        maintext.Page(broken * (1_000_000 // len(broken))).main_text(set())
    assert time.perf_counter() - start < 60
