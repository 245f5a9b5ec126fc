"""Main text extraction from web pages using a site style tree.

Following Yi, Liu and Li ("Eliminating Noisy Information in Web Pages for Data Mining", 2003), the pages of a host are
merged into one tree, in which boxes with the same path become one node. Boilerplate has similar structure and text on
every page, while articles do not. Over the ``m`` distinct pages that contain a node, using base-``m`` logarithms:

- its ``presentation`` importance is the entropy of its styles (its sequences of children);
- its ``content`` importance is one minus the mean entropy of its text blocks' distribution across pages.

A node seen once scores 1 for both. Their weighted average is scaled by the fraction of non-link text and by a prior
derived from the markup. These are the only signals for single-page hosts and for ads that change on every page.

The tree is built using only aggregations, so it tolerates skew in the number of pages per host.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from feedmill.functions.evaluation import let
from feedmill.llm.columns import temp_column_name, to_valid_text
from feedmill.llm.page_outline import Outline
from feedmill.llm.tasks import map_values
from feedmill.llm.urls import url_host
from feedmill.scratch import materialize_lookup, materialize, release

# Weight of the content score; the presentation score gets the remainder.
CONTENT_WEIGHT = 0.9
# A layout's main node is the most important one among those with at least this fraction of the largest node's text.
_SUBSTANTIAL_THRESHOLD = 0.1

_NODES_TYPE = """array<struct<
    node: long, parent: long, style: long, prior: float, prose: long, blocks: array<struct<hash: int, chars: int>>>>"""


def extract_main_text(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Add a ``text`` column with the main text of each page ``(url, html)``, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed. A node's text is removed if its
    importance is below ``min_importance`` times that of the page's main node, so a subtree with no important nodes is
    pruned entirely. A node's paragraphs are kept or removed together, even if some recur on other pages.

    Null or empty markup yields an empty string, and malformed markup of any length is parsed in full. Pages without a
    host are treated as one site. Duplicate pages count once in the tree, but each gets its text. All rows and other
    columns are preserved; an existing ``text`` column is replaced. Empty input yields an empty result.
    """
    unique_pages = _deduplicate_pages(pages)
    layout_col, important_col, page_col = (
        temp_column_name(stem) for stem in ("layout", "important", "page")
    )
    important_nodes = _select_important_nodes(
        unique_pages, _merge_page_trees(unique_pages), min_importance
    ).toDF(layout_col, important_col)
    important_nodes = materialize_lookup(important_nodes, F.size(important_col))
    release(unique_pages)

    blocks = map_values(
        _page_struct(),
        _extract_blocks,
        "struct<layout: long, blocks: array<struct<node: long, text: string>>>",
    )
    joined = pages.withColumn(page_col, blocks).join(
        important_nodes, F.col(page_col)["layout"] == F.col(layout_col), "left"
    )
    main_blocks = F.filter(
        F.col(page_col)["blocks"],
        lambda block: F.array_contains(important_col, block["node"]),
    )
    return joined.withColumn("text", F.array_join(main_blocks["text"], "\n")).drop(
        layout_col, important_col, page_col
    )


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return ``parent``, ``pages``, ``presentation``, ``content`` and ``importance`` per ``host`` and ``node``."""
    return _merge_page_trees(_deduplicate_pages(pages)).drop("prose")


def _page_struct() -> Column:
    return F.struct(url_host("url").alias("host"), to_valid_text("html").alias("html"))


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the nodes of one page per host, layout and article. A layout is a set of nodes."""
    page = map_values(
        _page_struct(),
        _extract_nodes,
        f"struct<layout: long, article: long, nodes: {_NODES_TYPE}>",
    )
    parsed_pages = pages.select(
        url_host("url").alias("host"), page.alias("page")
    ).select("host", "page.*")
    return materialize(
        parsed_pages.groupBy("host", "layout", "article").agg(
            F.min("nodes").alias("nodes")
        )
    )


def _merge_page_trees(unique_pages: DataFrame) -> DataFrame:
    nodes = unique_pages.select("host", F.inline("nodes"))
    count = F.col("count")
    styles = nodes.groupBy("host", "node", "parent", "style").agg(
        F.count("*").alias("count"),
        F.sum("prior").alias("prior"),
        F.sum("prose").alias("prose"),
    )
    presentation_stats = styles.groupBy("host", "node", "parent").agg(
        F.sum(count).alias("pages"),
        (F.sum(count * F.log(count)) / F.sum(count)).alias("style_repetition"),
        F.sum("prior").alias("prior"),
        F.sum("prose").alias("prose"),
    )
    blocks = (
        nodes.select("node", F.inline("blocks"))
        .groupBy("node", "hash", "chars")
        .count()
    )
    chars = count * F.col("chars")
    content_stats = blocks.groupBy("node").agg(
        F.sum(chars).alias("chars"),
        (F.sum(chars * F.log(count)) / F.sum(chars)).alias("text_repetition"),
    )

    def diversity_score(repetition_col: str) -> Column:
        # Round so that a node that never changes scores exactly 0.
        return F.round(
            1 - F.coalesce(F.try_divide(repetition_col, F.log("pages")), F.lit(0.0)), 9
        )

    presentation = diversity_score("style_repetition")
    content = F.when(F.col("chars").isNotNull(), diversity_score("text_repetition"))
    weighted_score = (1 - CONTENT_WEIGHT) * presentation + CONTENT_WEIGHT * content
    importance = (
        F.col("prior")
        / F.col("pages")
        * F.coalesce(weighted_score * F.col("prose") / F.col("chars"), presentation)
    )
    return presentation_stats.join(content_stats, "node", "left").select(
        *("host", "node", "parent", "pages"),
        presentation.alias("presentation"),
        content.alias("content"),
        importance.alias("importance"),
        (F.col("prose") * F.col("prior") / F.col("pages") ** 2).alias("prose"),
    )


def _select_important_nodes(
    unique_pages: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return the nodes whose text is kept for each layout. Each list is bounded by the node count of one page."""
    layout_nodes = unique_pages.select(
        "layout", F.explode("nodes.node").alias("node")
    ).distinct()
    text_nodes = layout_nodes.join(
        materialize_lookup(
            tree.filter("prose > 0").select("node", "importance", "prose")
        ),
        "node",
    )
    nodes = F.col("nodes")
    layouts = text_nodes.groupBy("layout").agg(
        F.collect_list(F.struct("node", "importance", "prose")).alias("nodes"),
        F.max("prose").alias("fullest"),
    )
    substantial_nodes = F.filter(
        nodes, lambda node: node["prose"] >= _SUBSTANTIAL_THRESHOLD * F.col("fullest")
    )
    threshold = min_importance * F.array_max(substantial_nodes["importance"])
    return layouts.select(
        "layout",
        let(
            threshold,
            lambda cutoff: F.filter(nodes, lambda node: node["importance"] >= cutoff),
        )["node"],
    )


def _hash_layout(outline: Outline) -> int:
    return sum({box.node for box in outline.boxes}) % 2**63


def _extract_nodes(page: dict[str, str]) -> tuple:
    outline = Outline(page["host"], page["html"])
    boxes_by_node = defaultdict(list)
    blocks_by_node = defaultdict(dict)
    for box in outline.boxes:
        boxes_by_node[box.node].append(box)
    for block in outline.blocks:
        blocks_by_node[block.box.node][block.text] = block.linked_chars
    nodes = [
        (
            node,
            boxes[0].parent and boxes[0].parent.node,
            xxh3_64_intdigest(str([box.style for box in boxes])) >> 1,
            max(box.prior for box in boxes),
            sum(
                len(text) - linked_chars
                for text, linked_chars in blocks_by_node[node].items()
            ),
            [(xxh32_intdigest(text) >> 1, len(text)) for text in blocks_by_node[node]],
        )
        for node, boxes in boxes_by_node.items()
    ]
    article = "\n".join(block.text for block in outline.blocks if block.box.prior == 1)
    return _hash_layout(outline), xxh3_64_intdigest(article) >> 1, nodes


def _extract_blocks(page: dict[str, str]) -> tuple:
    outline = Outline(page["host"], page["html"])
    return _hash_layout(outline), [
        (block.box.node, block.text) for block in outline.blocks
    ]
