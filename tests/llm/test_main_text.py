"""Main text of web pages: pages made up for the tests, in the layout of the training pages and in others."""

import random

import numpy as np
import pytest

from kosha.llm.main_text import extract_main_text, fit_main_text
from kosha.llm.page_nodes import PageNodes

SCHEMA = "page_id long, html string, text int"
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(6)) + "</ul>"


def story(start, count):
    """Paragraphs of one to eighty invented words."""
    draw, found = random.Random(start), []
    for _ in range(count):
        words = [draw.choice("aeiou") + "".join(draw.choices("bdgklmnrst", k=draw.randrange(6))) + draw.choice(["", "", "", ",", "."]) for _ in range(draw.randint(1, 80))]
        found.append(" ".join(words).capitalize() + ".")
    return found


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, f"<body><nav>{LINKS}</nav><div class='ad'>Buy {i} now.</div><article><h1>Story {i}</h1>" + "<p>".join(["", *story(10 * i, 1 + i % 7)]) + f"</article><footer>Since {i}</footer>", 1)
        for i in range(200)
    ]
    return fit_main_text(spark.createDataFrame(rows, SCHEMA).repartition(2))


def extracted(spark, model, *pages):
    rows = spark.createDataFrame([(i, page, 1) for i, page in enumerate(pages)], SCHEMA)
    return [row.text for row in extract_main_text(rows, model).orderBy("page_id").collect()]


def test_keeps_the_article_in_any_layout(spark, model):
    parts = story(7000, 5)
    body = f"<h1>A headline of some length</h1><p>{'</p><p>'.join(parts)}</p>"
    wanted = " ".join(["A headline of some length", *parts])
    aside = f"<p>{'</p><p>'.join(story(9000, 2))}</p>"
    pages = [
        f"<nav>{LINKS}</nav><article>{body}<div class='comments'>{aside}</div></article><footer>Since 1990</footer>",
        f"<header>{LINKS}</header><div id='cookie-notice'>{aside}</div><main>{body}</main><aside>{aside}</aside>",
        f"<div id=header>{LINKS}</div><div class=content>{body}</div><div class=sidebar>{aside}</div><form><label>Name</label></form>",
        f"<script>var a = '<p>no</p>';</script><style>p {{}}</style><!-- <p>no</p> --><article>{body}</article>",
    ]
    assert extracted(spark, model, *pages) == [wanted] * len(pages)


def test_decodes_and_joins(spark, model):
    page = "<article><p>a &amp; b&#33;\n  c<b>d</b>e<br>f <p>Last&nbsp;one, &lt;p&gt;, of the page. <p> </article>"
    assert extracted(spark, model, page) == ["a & b! cde f Last one, <p>, of the page."]


def test_odd_pages(spark, model):
    long = " ".join(story(0, 20_000))
    deep = "<div>" * 20_000 + "x" + "</b></p>" * 9
    found = extracted(spark, model, None, "", "<", f"<article><p>{long}</article>", deep, "<nav><a href=x>Home</a></nav>")
    assert found[:3] in (["", "", ""], ["", "", "<"]) and found[3] == long and found[5] == ""
    empty = spark.createDataFrame([], SCHEMA)
    assert extract_main_text(empty, model).collect() == []
    unmarked = fit_main_text(empty)
    assert extracted(spark, unmarked, "<nav>Menu</nav><div>Text</div>") == ["Text"]


def test_best_choice_of_nodes_equals_brute_force():
    nodes = PageNodes(["<div>a<div>b<p>c</p></div><div>d</div></div>", "<p>e"])
    draw = np.random.default_rng(0)
    for _ in range(50):
        worth, best = draw.normal(size=len(nodes.parent)), (-1.0, ())
        for choice in range(1 << len(worth)):
            held = [i for i in range(len(worth)) if choice >> i & 1]
            if all(nodes.parent[i] < 0 or choice >> int(nodes.parent[i]) & 1 for i in held):
                best = max(best, (worth[held].sum(), tuple(held)))
        assert nodes.kept_leaves(worth).tolist() == [i for i in best[1] if nodes.texts[i] is not None]
