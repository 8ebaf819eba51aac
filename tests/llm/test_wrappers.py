"""Main texts against the articles the pages were made with."""

import html
import re

import pytest

from tripflow.llm.queries import extract_pages
from tripflow.llm.wrappers import align, fold, main_texts, page_wrapper

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/a">Menu {n}</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><div id=main><h1>Title {n}</h1><p>First &amp; <b>bo</b>ld{n}.<br>Next<p>Last &eacute;</p>{more}
<div class="ad">Buy</div><form>Name</form><script>var x = "<p>no</p>";</script></div><div class="comments"><p>{talk}</p></div><footer>&copy; us</footer>"""


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = {r.page_id: r for r in extract_pages(spark, folder).collect()}
    assert set(rows) == set(pages)
    for i, page in pages.items():
        article = re.search(r"<article>(.*?)</article>", page.html or "", re.DOTALL)
        blocks = re.sub(r"</?(?:p|h1|br)>", "\n", article[1]) if article else ""
        want = " ".join(html.unescape(re.sub(r"</?b>", "", blocks)).split())
        assert (rows[i].url, rows[i].text, rows[i].n_chars) == (page.url, want, len(want))


def test_other_layouts_and_odd_rows(spark):
    # Pages made up for the test, with long comments on some.
    pages = [(n, f"http://Example.com/{n}", PAGE.format(n=n, more="<ul><li>x<li>y</ul>" * (n % 2), talk="I agree. " * 40 * (n % 3)), "h")
             for n in range(9)]
    pages += [(20, None, None, "h"), (21, None, "", "h"), (22, "nonsense", "just text", "h"), (22, "nonsense", "just text", "h"),
              (None, "http://x.y", "<p>a <<b>b</p", "h"), (23, "//z", "<p>" + "word " * 100_000, "h")]
    rows = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string, host string")).collect()
    text = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages)
    for n in range(9):
        assert text[n] == f"Title {n} First & bold{n}. Next Last é" + " x y" * (n % 2)
    assert (text[20], text[21], text[22], len(text[23])) == ("", "", "just text", 499_999)
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("opening", ['<body class="right-sidebar">', '<body><div class="with-sidebar">', '<body><form action="/">',
                                     '<body class="search"><form>', '<body><article class="post tag-search category-social">'])
def test_marks_around_whole_articles(spark, opening):
    # Pages made up for the test.
    pages = [(n, f"http://example.com/{n}", f'{opening}<nav>Menu</nav><div class="text"><p>Story {n} {"goes on " * 30}</p></div>'
              '<div class="social-share">Share this</div>') for n in range(4)]
    pages.append((4, "http://menu.example.com", "<body><nav>Nothing but a menu</nav>"))
    rows = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {n: f"Story {n} {'goes on ' * 30}".strip() for n in range(4)} | {4: ""}


def test_mismatches_become_optional_or_repeated():
    def slots(text):
        return [[c, False, False, 1, 1, [c]] for c in text]

    found = align(fold(slots("abbbc")), fold(slots("abdc")))
    assert [(s[0], s[1], s[2]) for s in found] == [("a", False, False), ("b", False, True), ("d", True, False), ("c", False, False)]
    assert [s[0] for s in fold(slots("xababab"))] == ["x", "a", "b"]


def test_fixed_text_is_template_and_articles_stay_whole(spark):
    # Pages made up for the test: a notice without a telling name stands on every other page.
    notice = '<div class="x9">Our office is closed today.</div>'
    pages = [(n, f"http://example.com/{n}", f'''<body><div class="sidebar-left">Links {n}</div><main id="post-{n}"><h1>Title {n}</h1>
        <div class="lead">Lead {n}</div><div class="body"><p data-a="1 > 2" class="x">Story {n} {"goes on " * 200}</p></div></main>
        {notice * (n % 2)}<div>All rights reserved</div>''') for n in range(20)]
    rows = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {n: f"Title {n} Lead {n} Story {n} {'goes on ' * 200}".strip() for n in range(20)}


def test_wrapper_does_not_grow_with_pages():
    wrapper = []
    for n in range(300):
        page = page_wrapper(f'<div id="a{n}" class="post-{n} post"><h1>Title {n}</h1>{"<p>Text</p>" * (n % 7)}</div><div>Fixed</div>')
        wrapper = align(wrapper, page) if n else page
    assert len(wrapper) == 3
