import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from onblocks.llm import queries
from onblocks.llm.html_text import extract_text, extract_main_text
from onblocks.workspace import create_local_df
from tests.llm.made_up import (
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

# These pages, including their adverts and reader comments, are synthetic test data.
FIRST, SECOND, THIRD, OTHER = (generate_text(seed, 60) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<h2>Part two</h2><p>{SECOND}</p><ul><li>one<li>two</ul><p>{THIRD}</p><p>End"
ARTICLE_TEXT = f"Title {FIRST} Part two {SECOND} one two {THIRD} End"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 9)}</a>" for n in range(40))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader</b><p>{generate_text(n, 70)}</p></div>" for n in range(10, 30)
)

LAYOUTS = {
    "tags": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{OTHER}</aside><footer>{OTHER}",
    "names": f"<div class=cookieBar>{OTHER}</div><div id=story>{ARTICLE_HTML}</div><div id='comments'>{COMMENTS_HTML}</div>",
    "no hints": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{OTHER}</div><div>{COMMENTS_HTML}</div><div>(c) Us, 1999.",
    "table": f"<table><tr><td class=l>{LINKS_HTML}<td class=m>{ARTICLE_HTML}<td class=r>Buy now, pay later!</table>",
    "inside": f"<article><div class=ad>{OTHER}</div>{ARTICLE_HTML}<form>Mail:</form><section class=comments>{COMMENTS_HTML}",
    "unnamed remarks": f"<article>{ARTICLE_HTML}<div>{COMMENTS_HTML}</div></article>",
    "remarks as articles": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML.replace('div>', 'article>')}</div>",
    "site name": f"<div><header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><div><p>{OTHER} {OTHER}</div></div>",
    "parts": "<div>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div class=a>").replace(
        "</ul>", "</ul></div><div class=b>"
    ),
    "wrapped": f"<form><div class='page sidebar-left'><div>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}</div></div></form>",
    "unseen": f"<script>a='</p><p>{OTHER}'</script><!-- <p>{OTHER} --><p hidden>{OTHER}</p>{ARTICLE_HTML}<button>Go</button>",
    "sections": "<main><article><section class=a>"
    + ARTICLE_HTML.replace("<h2>", "</section><section class=b><h2>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_selects_content_by_text_density_without_headline_or_class_hints():
    body = f"<div class=a>{LINKS_HTML}</div><div class=b><p>{FIRST}<p>{SECOND}<p>{THIRD}</div><div class=c>Visit us, today."
    assert extract_main_text(body) == f"{FIRST} {SECOND} {THIRD}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>Fi<b>sh</b> &amp;amp;\n\t chips&#33; &lt;b&gt;<br>1 < 2</P>",
            "Fish &amp; chips! <b> 1 < 2",
        ),
        ("<p title='a > b'>One <a href=x>link</a> here.<p>Two.", "One link here. Two."),
        (
            "<article><header><h1>Head</h1><p>Menu</header><p>Body.</article>",
            "Head Body.",
        ),
        ("plain text", "plain text"),
        ("<nav>Only a menu</nav><footer>and a footer.</footer>", ""),
        ("<p>Cut off.<a href='never closed", "Cut off."),
        (
            "<p>Odd &#" + "9" * 5000 + "; <![if x]>marks.<script>never closed",
            "Odd \ufffd marks.",
        ),
        ("<div>" * 20_000 + "Deep.", "Deep."),
    ],
    ids=lambda value: value[:20],
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_main_text(page) == text


def test_handles_edge_case_rows(spark):
    schema = "page_id long, url string, html string"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", f"<p>{FIRST}" * 3000),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, schema)
    ).withColumn("text", lit(1))
    long_text = " ".join([FIRST] * 3000)
    assert collect_sorted_rows(extract_text(pages_df)) == [
        (1, None, ""),
        (2, "u", ""),
        (2, "u", ""),
        (None, "v", long_text),
    ]
    assert extract_text(create_local_df(spark, [], schema)).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )
