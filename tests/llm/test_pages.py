"""Main text of hand-written pages, and the minimum cut against all labellings."""

import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import html_text

LONG = "This is a full sentence of the story, with a clause and an end. Another one follows it, and then a third."
WEIGHTS = html_text.START_WEIGHTS


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("<nav><a href='/'>Home</a></nav>", ""),
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><ul class='menu'><li><a href='x'>Home</a></ul>"
     f"<article><h1>Title</h1><p><b>Fish &amp; chips\n cost  &pound;5.<br><p>{LONG}</p><form><input>Search</form>"
     "<div class='comments'><article><p>Great story, I liked it very much, thanks.</p></article></div></article>"
     "<aside>See also</aside><footer>&copy; us</footer></body></html>", f"Title Fish & chips cost £5. {LONG}"),
    (f"<div id=header>Site</div><div role='navigation'>Menu</div><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
     "<div class='cookie-notice'>We use cookies.</div>", f"{LONG} Short. {LONG}"),
    ("<script>var t='</p><article>no</article>';</script><main>1 < 2<span>3</span> <!-- <p>no --></main>", "1 < 23"),
    (f"<article title='a>b'><p>{LONG}</article", LONG),
    # A class name is outvoted by the article around it and by its own text.
    (f"<article><p>{LONG}</p><section class='share-prices'><p>{LONG}</p></section></article>", f"{LONG} {LONG}"),
    (f"<article><p>{LONG} <math><mi>x</mi><mo>=</mo><mn>1</mn></math></p></article>", f"{LONG} x=1"),
    # Parts without a telling tag or name are told by their text.
    (f"<div class='meny'><a href='/'>Hjem</a> <a href='/om'>Om oss</a></div><div><h1>A title</h1><p>{LONG}</p><p>{LONG}</p></div>"
     "<div class='bunn'>&copy; 2024 Avisen</div>", f"A title {LONG} {LONG}"),
    (f"<article><p>{LONG}</p><aside><p>{LONG}</p></aside><div id='comments'><p>{LONG}</p></div></article>", LONG),
    (f"<div class='page-header'><main><p>{LONG}</p></main></div><p hidden>{LONG}</p>", LONG),
])
def test_main_text(page, text):
    assert html_text.main_text(page, WEIGHTS) == text


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-6, 6), min_size=1, max_size=7), st.data())
def test_cut_is_the_cheapest_labelling(pull, data):
    n = len(pull)
    node = st.integers(0, n - 1)
    edges = data.draw(st.lists(st.tuples(node, node, st.integers(1, 5)).filter(lambda e: e[0] != e[1]), max_size=12)) if n > 1 else []

    def gain(labels):
        return sum(p for p, x in zip(pull, labels) if x) - sum(w for a, b, w in edges if labels[a] != labels[b])

    labels = html_text.cheapest_labels([float(p) for p in pull], edges)
    assert gain(labels) == max(map(gain, product([False, True], repeat=n)))


def test_columns(spark):
    page = f"<body><nav>Home page</nav><article><p>{LONG}</p></article></body>"
    df = spark.createDataFrame([(1, page, "a"), (2, None, "b"), (2, "", "c"), (3, "just text", None)], "page_id long, html string, text string")
    weights = html_text.fit_text_model(df)
    got = df.select("page_id", html_text.extract("html", weights).alias("main")).orderBy("page_id").collect()
    assert [r.main for r in got][:3] == [LONG, "", ""]
    assert (html_text.fit_text_model(df.limit(0)) == html_text.START_WEIGHTS).all()


def test_neighbours_mend_a_label():
    # The short line alone counts as boilerplate; cutting it out of its container costs more.
    page = f"<div><p>{LONG}</p><p>Oslo</p><p>{LONG}</p></div><div>Oslo</div>"
    found = html_text.blocks(page)
    pull = html_text.pulls(found, np.array([-1.5, -3.0, 2.0, 0.5, 0.5, 0.8, -2.0]))
    assert pull[0] > 0 > pull[1] and pull[3] < 0 < pull[2]
    assert html_text.main_text(page, np.array([-1.5, -3.0, 2.0, 0.5, 0.5, 0.8, -2.0])) == f"{LONG} Oslo {LONG}"


def test_long_undecided_pages_take_linear_time():
    n = 40_000
    pull = [0.4 if i % 3 else -0.7 for i in range(n)]
    edges = [(i - 1, i, 0.5) for i in range(1, n)] + [(i - 2, i, 1.0) for i in range(2, n)]
    start = time.process_time()
    html_text.cheapest_labels(pull, edges)
    assert time.process_time() - start < 10


def test_pages_without_telling_tags(spark, data_root):
    """Tags that name a page's parts turned into plain ones change few results."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    weights = html_text.fit_text_model(pages)
    plain = F.regexp_replace("html", r"<(/?)(article|nav|footer|aside|header|main|section)\b", "<$1div")
    got = pages.select(html_text.extract("html", weights).alias("a"), html_text.extract(plain, weights).alias("b")).collect()
    assert sum(r.a == r.b for r in got) > 0.95 * len(got)
