"""Tests for main text extraction on synthetic sites with known article text."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.llm.page_outline import Outline
from feedmill.llm.plans import main_texts
from feedmill.llm.style_tree import extract_main_text, build_site_style_trees
from feedmill.llm.tables import CORPUS_TABLES
from tests.llm.corpus import prose
from tests.support import make_df, collect_sorted_rows, read_table_rows

# In these layouts the markup identifies the boilerplate, whose text varies from page to page.
SEMANTIC_LAYOUTS = [
    """<!DOCTYPE html><head><title>{noise}</title><script>let a = "</p><p>no";</script></head><header><h1>{noise}</h1>
    </header><nav><a href=/>{noise}</a></nav><main><article><header>{title}</header>{body}<div class="ad-slot">{noise}
    </div></article><section id=comments><article><p>{noise} {noise}</article></section></main><aside>{noise}</aside>
    <footer>{noise}</footer>""",
    """<body class="has-sidebar"><form><div class="page with-sidebar"><div id="cookieNotice">{noise}</div>
    <div class="post post-17"><div class="entry-header">{title}</div><div class=text>{body}<p hidden>{noise}</div></div>
    <div class="sidebar"><p>{noise}</div><form><p>{noise}<button>Go</button></form></div></form>""",
    """<table><tr><td><a href="a>b">{noise}</a> | <a href=b>More</a><td>{title}{body}<!-- <p>{noise} -->
    <tr><td role=contentinfo>{noise}</table>""",
]
# In this layout the boilerplate can only be identified by its repetition across pages.
NON_SEMANTIC_LAYOUT = "<div><p>{fixed}</p><p>Welcome.</p></div><div>{body}</div><div><div>{rotating}</div></div>"
MARKUP_FRAGMENTS = [
    " ",
    *"< > </ / = \" ' & # ; <!-- --> p li td ul div a h1 main nav script svg class".split(),
]


def pages(spark, rows):
    return make_df(
        spark,
        CORPUS_TABLES["pages"],
        [(page_id, *row) for page_id, row in enumerate(rows)],
    )


def extract_texts(spark, rows):
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages(spark, rows)), "page_id", "text"
        )
    ]


def test_removes_marked_up_boilerplate_on_sites_of_any_size(spark):
    rng, rows, expected = random.Random(15), [], []
    for index, layout in enumerate(SEMANTIC_LAYOUTS):
        for host in ["alone"] + ["pair"] * 2 + ["large"] * 15:
            title, blocks = prose(rng, 5), [
                prose(rng, 25) for _ in range(rng.randint(1, 5))
            ]
            body = "".join(f"<p>{block}" for block in blocks)
            page = layout.format(
                title=f"<h1>{title}</h1>", body=body, noise=prose(rng, 12)
            )
            rows.append((f"https://{host}{index}.example/", page))
            expected.append("\n".join([title, *blocks]))
    assert extract_texts(spark, rows) == expected


def test_removes_unmarked_comments_and_keeps_article_lists_and_tables(spark):
    rng, rows, expected = random.Random(18), [], []
    for _ in range(8):
        title, text = prose(rng, 5), prose(rng, 30)
        comments = "".join(
            f"<div class=x3><b>{prose(rng, 1)}</b><p>{prose(rng, 10)}</div>"
            for _ in range(12)
        )
        article = f"<h1>{title}</h1><p>{text}<h2 id=related-work>Work</h2><ul><li>Same</ul><table><tr><td>Cell</table>"
        banner = rng.choice(["", "<div>Sale</div>"])
        boilerplate = "<ul><li><a>Next</a></ul><span class=ad>Buy</span>"
        rows.append(
            (
                "http://site.example/",
                f"{banner}<div>{article}{boilerplate}</div><div>{comments}",
            )
        )
        expected.append(f"{title}\n{text}\nWork\nSame\nCell")
    assert extract_texts(spark, rows) == expected


def test_style_tree_removes_template_without_semantic_markup(spark):
    rng = random.Random(16)
    static_text = prose(rng, 30)
    adverts = [prose(rng, 15) for _ in range(3)]
    shared_paragraph = prose(rng, 20)
    articles = [
        [prose(rng, 20), *[shared_paragraph] * (index % 3 == 0)] for index in range(30)
    ]
    articles += [articles[1]] * 60
    sources = [
        NON_SEMANTIC_LAYOUT.format(
            fixed=static_text,
            rotating=adverts[index % 3],
            body="<p>".join(["", *blocks]),
        )
        for index, blocks in enumerate(articles)
    ]
    rows = [("http://site.example/", source) for source in sources] + [
        ("http://other.example/", sources[1])
    ]
    *texts, single_page_site_text = extract_texts(spark, rows)
    assert texts == ["\n".join(blocks) for blocks in articles]
    assert static_text in single_page_site_text


def test_importance_is_weighted_sum_of_entropy_scores(spark):
    bodies = ["<p>aaaa<p>cc", "<p>bbbb<p>cc", "<p>dddd", "<h2>eeee"]
    tree_df = build_site_style_trees(
        pages(
            spark, [("http://site.example/", f"<div>{body}</div>") for body in bodies]
        )
    )
    root, article = sorted(tree_df.collect(), key=lambda node: node.parent is not None)
    assert (root.pages, root.presentation, root.content, article.parent) == (
        4,
        0,
        None,
        root.node,
    )
    assert article.presentation == pytest.approx(
        -sum(prob * math.log(prob, 4) for prob in (0.5, 0.25, 0.25))
    )
    assert article.content == pytest.approx(1 - 4 * math.log(2, 4) / 20)
    assert article.importance == pytest.approx(
        0.1 * article.presentation + 0.9 * article.content
    )


def test_handles_edge_case_rows_and_malformed_html(spark):
    long_text = "\n".join(f"Paragraph {index}" for index in range(30_000))
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain &amp;lt; &#233;&#x1F600; 1 < 2": "plain &lt; é😀 1 < 2",
        "<P>a\n  <B>b</B>c&nbsp; d<BR>e</div></p><ul><li>f<li>g</ul><a href='cut": "a bc d\ne\nf\ng",
        "<div>" * 20_000 + "deep": "deep",
        "<article><p>" + long_text.replace("\n", "<p>"): long_text,
    }
    rows = [
        (f"http://host{index}.example/", source) for index, source in enumerate(cases)
    ] + [(None, "<p>copy")] * 2
    pages_df = pages(spark, rows).withColumns({"text": F.lit(1), "host": F.lit("mine")})
    result = collect_sorted_rows(extract_main_text(pages_df), "page_id", "text", "host")
    assert result == [
        (page_id, text, "mine")
        for page_id, text in enumerate([*cases.values(), "copy", "copy"])
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_parses_into_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in Outline("", "".join(fragments)).blocks
    )


def test_extracts_articles_from_stored_pages(spark, data_root):
    def build_expected_row(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    data_dir = data_root / "sf0.1"
    assert collect_sorted_rows(main_texts(spark, str(data_dir))) == sorted(
        map(build_expected_row, read_table_rows(data_dir, "pages"))
    )
