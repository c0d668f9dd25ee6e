"""Main text of pages. All pages are made up for the test."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

import pytest

from starmart.llm import page_text
from starmart.llm.page_text import Part, aligned, folded, main_text

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body><header>Site</header><nav><ul><li><a href=/>Home</a></li><li>Shop</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>
<article><header><h1>Head&amp;line</h1></header><p><b>Bold</b> and
 <i>thin</i>&nbsp;text.<br>Next<p>Second &lt;p&gt; a < b<form>Your name</form><ul><li>one<li>two</ul>
<section id=comments><p>First!</p></section></article><aside>More</aside><footer>&copy; me</footer>"""


def test_article_only():
    assert main_text(ARTICLE) == "Head&line\n\nBold and thin text. Next\n\nSecond <p> a < b\n\none\n\ntwo"


def test_odd_html():
    assert [main_text(x) for x in (None, "", "<p>", "plain", "<p>a<script>never ended", "</div>x</p>y")] == ["", "", "", "plain", "a", "x\n\ny"]
    assert main_text("<article>" + "<p>word</p>" * 20_000 + "</article>").count("word") == 20_000


def test_folding_and_alignment():
    parts, members = folded([Part(x) for x in "a b b b c d c d e".split()])
    assert [x.place for x in parts] == ["a", "(b)+", "(c d)+", "e"] and members == [[0], [1, 2, 3], [4, 5, 6, 7], [8]]
    left, right = [Part("h", constant=1), Part("(p)+"), Part("f", constant=2)], [Part("h", constant=9), Part("p"), Part("x"), Part("f", constant=2)]
    assert aligned(left, right) == [Part("h"), Part("(p)+"), Part("x", optional=True), Part("f", constant=2)]


def test_wrappers_tell_the_template_from_the_text(spark, scratch):
    page = "<body><div>Welcome to our shop</div><div><h2>{0}</h2><p>About {0}<p>More {0}</div>{1}</body>"
    rows = [(i, f"http://a.example/{i}", page.format(x, "<section>extra</section>" if i == 2 else ""), "kept") for i, x in enumerate("abcd")]
    rows += [(8, None, None, None), (9, "no url", "", "x"), (10, "http://b.example/", page.format("z", ""), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(3)
    found = {r.row.page_id: r for r in page_text.extracted(pages).collect()}
    assert found[0].text == "a\n\nAbout a\n\nMore a" and found[0].row.text == "kept"
    assert found[2].text == "c\n\nAbout c\n\nMore c\n\nextra"
    assert found[8].text == found[9].text == ""
    assert found[10].text.startswith("Welcome"), "one page can't tell what its template says"
    assert page_text.extracted(pages.limit(0)).collect() == []


def test_text_that_few_different_pages_have_stays(spark, scratch):
    page = "<body><div>Welcome</div><h2>{0}</h2>{1}<p>About {0}</p></body>"
    quote = "<blockquote>Only here</blockquote>"
    # Page d has copies that differ in their menu only.
    html = [page.format(x, "") for x in "abc"] + [f"<nav>{i}</nav>" + page.format("d", quote) for i in range(4)]
    pages = spark.createDataFrame([(i, "http://a.example/", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    found = {r.row.page_id: r.text for r in page_text.extracted(pages.repartition(3)).collect()}
    assert found == {i: f"{x}\n\nAbout {x}" for i, x in enumerate("abc")} | {i: "d\n\nOnly here\n\nAbout d" for i in range(3, 7)}


def extracted_texts(spark, html):
    pages = spark.createDataFrame([(i, "http://a.example/", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    found = {r.row.page_id: r.text for r in page_text.extracted(pages.repartition(3)).collect()}
    return [found[i] for i in range(len(html))]


def test_slots_decide_on_pages_with_an_article(spark, scratch):
    beside = "<div>Our shop<p>The body {0}<p>And more {0}</div><article>Read our guide</article><article>Teaser beside {0}</article>"
    assert extracted_texts(spark, [beside.format(x) for x in "abc"]) == [f"The body {x}\n\nAnd more {x}\n\nTeaser beside {x}" for x in "abc"]
    inside = "<main><div>Sign up now</div><h1>{0}</h1><p>By our staff<p>Body {0}<p>More {0}<p>Write to us</main>"
    assert extracted_texts(spark, [inside.format(x) for x in "abc"]) == [
        f"{x}\n\nBy our staff\n\nBody {x}\n\nMore {x}" for x in "abc"]


def test_versions_of_one_page_keep_their_article(spark, scratch):
    html = [f"<div>{i} visitors</div><article><h1>Head</h1><p>Body</article>" for i in range(4)]
    assert extracted_texts(spark, html) == [f"{i} visitors\n\nHead\n\nBody" for i in range(4)]


def test_few_pages_take_an_article_that_holds_most_of_the_text():
    assert main_text("<div>Our shop</div><article>The long body</article>") == "The long body"
    assert main_text("<div>The long body</div><article>Teaser</article>") == "The long body\n\nTeaser"


def test_no_task_merges_many_wrappers_of_a_host(spark, scratch, monkeypatch):
    monkeypatch.setattr(page_text, "MERGED_WRAPPERS", 4)
    merge, folder = page_text._merged, tempfile.mkdtemp(dir=scratch)

    def counted(rows):
        with open(f"{folder}/{uuid.uuid4()}", "w") as file:
            file.write(str(rows.num_rows))
        return merge(rows)

    monkeypatch.setattr(page_text, "_merged", counted)
    tags = ["section", "h2", "blockquote", "pre", "h3", "h4", "table"]
    html = ["<div>Our shop</div>" + "".join(f"<{t}>{i} {t}</{t}>" for j, t in enumerate(tags) if i >> j & 1) for i in range(1, 128)]
    assert extracted_texts(spark, html) == ["\n\n".join(f"{i} {t}" for j, t in enumerate(tags) if i >> j & 1) for i in range(1, 128)]
    sizes = [int(open(f"{folder}/{name}").read()) for name in os.listdir(folder)]
    assert sum(sizes) >= 127 and max(sizes) <= 16


@pytest.mark.parametrize("page", [
    '<div class="page has-sidebar"><article><h1>Head</h1><p>Body</article></div>',
    '<body class="comments-open"><div id="comments-open"><h1>Head</h1><p>Body</div>',
    '<div class="share-prices"><h1>Head</h1><p>Body</div><div class="share-buttons">Tell all your friends</div>',
    '<article><h1>Head</h1><div class="form-factor">Body</div></article>',
    '<div class="sidebar"><article><h1>Head</h1><p>Body</article></div>',
    '<form action=/><div>x</div><main><h1>Head</h1><p>Body</main></form>',
    '<div class=content><h1>Head</h1><p>Body<section id=comments>' + "<p>A reader's long comment" * 20 + '</section></div>',
    '<div class="sidebar-left"><article>A teaser</article></div><article><h1>Head</h1><p>Body text</article>',
    '<article><h1>Head</h1><p>Body<ol class="comment-list"><li><article class="comment-body">' + "First! " * 50 + '</article></ol></article>'])
def test_labels_do_not_drop_the_article(page):
    assert main_text(page).replace("Body text", "Body") == "Head\n\nBody"


def test_subheadings_of_all_pages_stay(spark, scratch):
    page = "<nav>Home</nav><article><h1>{0}</h1><h2>Ingredients</h2><ul><li>{0} flour<li>water</ul><h2>Method</h2><p>Bake {0}.</article>"
    assert extracted_texts(spark, [page.format(x) for x in "abcd"]) == [
        f"{x}\n\nIngredients\n\n{x} flour\n\nwater\n\nMethod\n\nBake {x}." for x in "abcd"]


def test_unclosed_quotes_and_tags():
    assert main_text('<p>See <a href="x>link</a> and <a href="y">other</a> text') == "See link and other text"
    assert main_text("<p>See <a href='x>link</a>") == "See link"
    assert main_text('<p title="a > b">one<p title="<b>x</b>">two<p data-x=5">three') == "one\n\ntwo\n\nthree"
    began = time.monotonic()
    for piece in ('<a href="x>y</a> ', "<a b='", "<p ", "</ ", "<!- ", "<script", "<a b=\"'"):
        main_text(piece * 100_000)
    assert time.monotonic() - began < 30


def test_long_groups_are_folded():
    unit = [f"t{i}" for i in range(40)]
    parts, members = folded([Part(x) for x in ["a", *unit * 5, "b"]])
    assert [x.place for x in parts] == ["a", f"({' '.join(unit)})+", "b"] and members[1] == list(range(1, 201))
