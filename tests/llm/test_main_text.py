"""Tests for main-text extraction on hand-written pages, held-out examples and the pages table."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmark.llm import queries
from reelmark.llm.decision_tree import fit_tree
from reelmark.llm.example_pages import LABELLED_PAGES_SCHEMA, generate_example_pages
from reelmark.llm.html_blocks import FEATURES, describe_blocks
from reelmark.llm.main_text import main_text, train_block_classifier
from reelmark.runtime.session import local_frame
from tests.llm.support import generate_text
from tests.support import rows_of

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
OTHER = generate_text(3, 45)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "Sport")
)
ARTICLE_HTML = f'<h1>Big day</h1><p>{FIRST}</p><h2>Then</h2><p>So <a href="/x">it</a> went on.<p>{SECOND}'
ARTICLE_TEXT = f"Big day\n{FIRST}\nThen\nSo it went on.\n{SECOND}"
LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1><p>{OTHER}</p></header><nav><ul>{MENU_HTML}</ul></nav>
        <main><article>{ARTICLE_HTML}<aside>{OTHER}</aside><footer>Filed under news</footer></article>
        <section id=comments><article><p>{OTHER}</p></article></section></main>
        <form><label>Your mail</label><button>Go</button></form><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookieBanner">{OTHER}</div><div class="page has-sidebar">
        <div id='nav'><ul>{MENU_HTML}</ul></div><div class="entry-content">{ARTICLE_HTML}
        <div class="ad-slot">{OTHER}</div><div style="display: none">{OTHER}</div></div></div>""",
    "bare": f"""<div class=k1><ul>{MENU_HTML}</ul></div><div class=k2>{OTHER}</div>
        <div class=k3>{ARTICLE_HTML}</div><div class=k4><div><b>Sam</b><p>{OTHER}</p></div>
        <div><b>Kim</b><p>{OTHER}</p></div></div><div class=k5>All rights reserved.</div>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td>{OTHER}</tr>
        <tr><td>All rights reserved.</table>""",
    "divs as paragraphs": f"""<div><ul>{MENU_HTML}</ul></div><div><h1>Big day</h1><div><div>{FIRST}</div>
        <h2>Then</h2><div>So it went on.</div><div>{SECOND}</div></div></div><div>{OTHER}</div>""",
    "interrupted": f"""<div><a href=/><h1>The Paper</h1></a><p>{OTHER}</div><div><h1>Big day</h1>
        <div class=x1><p>{FIRST}<h2>Then</h2></div><div class=x2><ul>{MENU_HTML}</ul></div>
        <div class=x1><p>So it went on.<p>{SECOND}</div></div><div><p>{OTHER}<p>{OTHER}</div>""",
    "flat": f"<ul>{MENU_HTML}</ul>{ARTICLE_HTML}<ul>{MENU_HTML}</ul><p>All rights reserved.<ul>{MENU_HTML}</ul>",
    "sections": f"""<div>{OTHER}</div><article><header><h1>Big day</h1><p>By Sam</header>
        <section><p>{FIRST}<h2>Then</h2></section>
        <section><p>So it went on.<p>{SECOND}</section></article>""",
    "no box": f"<header>{OTHER}</header>{ARTICLE_HTML}<aside><h3>More</h3>{OTHER}</aside><footer>{OTHER}",
    "form around all": f"<form><ul>{MENU_HTML}</ul><div>{ARTICLE_HTML}</div><div>Contact us</div></form>",
}


@pytest.fixture(scope="module")
def extract(spark):
    classifier = train_block_classifier(
        local_frame(spark, generate_example_pages(), LABELLED_PAGES_SCHEMA)
    )

    def extract_texts(pages: list[str | None]) -> list[str]:
        df = local_frame(
            spark, [(page, "taken") for page in pages], "html string, text string"
        )
        return (
            df.withColumn("text", main_text("html", classifier))
            .toArrow()["text"]
            .to_pylist()
        )

    return extract_texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extract, layout):
    assert extract([LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_precision_and_recall_on_held_out_pages(extract):
    pages, expected = zip(*generate_example_pages(150, seed=99))
    extracted = [set(text.splitlines()) for text in extract(pages)]
    true_positives = sum(
        len(lines & set(text.splitlines())) for lines, text in zip(extracted, expected)
    )
    assert true_positives > 0.98 * sum(map(len, extracted))
    assert true_positives > 0.98 * sum(len(text.splitlines()) for text in expected)


def test_block_features_include_adjacent_word_counts_and_link_densities():
    texts, features = describe_blocks(
        '<li><a href=/>one</a> two<p>a b c</p><a href="/">z</a>'
    )
    assert texts == ["one two", "a b c", "z"]
    assert features[1][: FEATURES.index("is_heading")] == (3, 0, 2, 0.5, 1, 1)


def test_strips_markup_and_decodes_html_entities_once():
    page = """<title>No</title><script>if (a<b) x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->
        <p title="a>b">Fish&nbsp;&amp;\n\tch<b>ip</b>s &lt;p&gt; &amp;lt; 1 < 2<br>&#x1F600;&eacute;
        <br> <br>next<svg/> &#%s;<script>never closed""" % (
        "9" * 5000
    )
    assert describe_blocks(page)[0] == ["Fish & chips <p> &lt; 1 < 2 😀é", "next �"]


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(extract):
    long_text = generate_text(5, 200_000)
    nested_html = "<div>" * 50_000 + f"<p>{FIRST}"
    pages = [
        None,
        "",
        "<p",
        f"<ul>{MENU_HTML}",
        ARTICLE_HTML,
        ARTICLE_HTML,
        nested_html,
        f"<p>{long_text}",
        '<a x="' * 50_000,
    ]
    assert extract(pages) == [
        "",
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        FIRST,
        long_text,
        "",
    ]
    assert extract([]) == []


def test_training_labels_determine_extracted_blocks(frame):
    page = f"<p>{FIRST}</p><p>Short one.</p>"
    training_rows = [(page, "Short one.")] * 20
    for labels, expected in (training_rows, "Short one."), ([], f"{FIRST}\nShort one."):
        classifier = train_block_classifier(
            frame([*labels, (None, None)], LABELLED_PAGES_SCHEMA)
        )
        extracted_df = frame([(page,)], "html string").select(
            main_text("html", classifier)
        )
        assert rows_of(extracted_df) == [(expected,)]


def test_decision_tree_learns_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (600, 3)).astype(float)
    labels = (features[:, 0] > 6) | ((features[:, 1] <= 2) & (features[:, 2] > 4))
    tree = fit_tree(features[:400], labels[:400], depth=4, min_leaf=1)
    assert tree.predict(features[400:]).tolist() == labels[400:].tolist()


def test_query_returns_article_text_for_each_page(spark, table_folder):
    data_dir = table_folder("sf0.01")
    expected = []
    for page_id, url, page in rows_of(pq.read_table(f"{data_dir}/pages.parquet")):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_texts(spark, data_dir)) == expected
