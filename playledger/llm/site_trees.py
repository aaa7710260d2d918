"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

A host's distinct pages are merged into one tree, whose nodes are the paths of layout elements. An
inner node is important if the arrangement of its children varies between pages, and a leaf if its
text does; both are measured by entropy. Subtrees with no important nodes are the site's template
and are pruned from each page. Adverts and comments vary as much as articles, so they are removed
only if the markup identifies them, or if a sibling panel holds most of the important text site-wide.

The tree is a DataFrame built by aggregation, so a host's pages are never collected in one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter
from statistics import fmean

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    ifnull,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
)

from playledger.llm.batches import map_rows
from playledger.llm.columns import text_or_empty
from playledger.llm.outlines import Outline
from playledger.operators.joins import lookup_join
from playledger.runtime import release_staged, staged

_HOST = r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# Node attributes derived from the markup.
_NODE_FLAGS = ("furniture", "panel", "titled", "sizable", "leading")


@dataclass(frozen=True)
class SiteStyleConfig:
    """Thresholds for classifying a subtree as part of the site template.

    A template subtree has a peak importance below `threshold` times its parent's. It appears on at
    least `min_pages` pages, and on at least `min_share` of the pages containing its parent. Pages
    are deduplicated, ignoring digits and boilerplate identified by markup, so that duplicates are
    not mistaken for the template. `attenuation`, raised to a node's number of styles, is the share
    of its importance inherited from its children.

    A panel with over `main_share` of its parent's important text suppresses sibling panels of other
    types, unless they contain the main heading or a sizable marked-up article. An article with most
    of its page's text suppresses siblings in the same way, and its importance is compared only with
    that of marked-up articles. If `trust_markup` is false, only the style tree is used.
    """

    threshold: float = 0.5
    min_pages: int = 4
    min_share: float = 0.4
    attenuation: float = 0.9
    main_share: float = 0.6
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: SiteStyleConfig = SiteStyleConfig()
) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` extracted from its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null HTML, or a page without main text, yields an empty string. Pages without a
    host belong to no site and are filtered by markup only. Duplicate rows are preserved, and the
    text is retained if all of a host's pages are duplicates.
    """
    host = lower(regexp_extract(text_or_empty("url"), _HOST, 1)).alias("host")
    html = text_or_empty("html").alias("html")
    outlines = staged(_parse_outlines(pages.select(host, html), config))
    tree = staged(_build_style_tree(_deduplicate_pages(outlines.where("hosted"))))
    keep_masks = staged(_classify_layout_nodes(outlines, tree, config))
    release_staged(outlines, tree)

    def parse_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, *page in rows:
            outline = Outline(*page)
            yield page_id, url, _layout_digest(outline), outline.blocks

    # Reading the pages again is cheaper than storing and shuffling their text.
    parsed = map_rows(
        pages.select("page_id", col("url").cast("string").cast("binary"), host, html),
        parse_blocks,
        "page_id bigint, url binary, layout binary, blocks array<struct<leaf: int, text: string>>",
    )
    main_blocks = F.filter("blocks", lambda block: col("kept")[block["leaf"]])
    return lookup_join(parsed, keep_masks, ["layout"], "left").select(
        "page_id",
        col("url").cast("string"),
        array_join(main_blocks["text"], "\n\n").alias("text"),
    )


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def _node_structure(outline: Outline) -> list[tuple]:
    get_flags = attrgetter(*_NODE_FLAGS)
    return [
        (node.path, node.parent, node.chars > 0, *get_flags(node))
        for node in outline.nodes
    ]


def _layout_digest(outline: Outline) -> bytes:
    """Hash a page's node structure. Pages with the same digest share a keep mask."""
    return xxhash.xxh3_128_digest(repr(_node_structure(outline)).encode())


def _parse_outlines(pages: DataFrame, config: SiteStyleConfig) -> DataFrame:
    """Parse each page into nodes, styles and leaf features (hashed text with digits removed).

    Duplicate pages share a `digest` of their features. Paths are rooted at the host, so pages from
    different hosts are never treated as duplicates.
    """

    def parse_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for host, html in rows:
            outline = Outline(host, html)
            texts = (
                (outline.nodes[leaf].path, text.encode().translate(None, b"0123456789"))
                for leaf, text in outline.blocks
            )
            features = sorted({(path, _hash(text), len(text)) for path, text in texts})
            ignored_paths = {
                n.path for n in outline.nodes if n.furniture and config.trust_markup
            }
            content_features = [
                feature for feature in features if feature[0] not in ignored_paths
            ]
            yield (
                bool(host),
                xxhash.xxh3_128_digest(repr(content_features).encode()),
                _layout_digest(outline),
                _node_structure(outline),
                [
                    (node.path, _hash("/".join(node.style).encode()))
                    for node in outline.nodes
                ],
                features,
            )

    schema = """hosted boolean, digest binary, layout binary,
        nodes array<struct<path: bigint, parent: int, leaf: boolean, furniture: boolean,
            panel: string, titled: boolean, sizable: boolean, leading: boolean>>,
        styles array<struct<path: bigint, style: bigint>>,
        features array<struct<path: bigint, feature: bigint, length: int>>"""
    return map_rows(pages, parse_rows, schema)


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return the `styles` and `features` of one deterministically chosen page per `digest`."""
    page = F.min(struct("styles", "features")).alias("page")
    return outlines.groupBy("digest").agg(page).select("page.*")


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Aggregate `pages`, `styles`, distinct `text` length per page and importance by `path`.

    Presentation and content importance are both the mean of 1 - log(n) / log(pages), where n pages
    share a style or a feature. These equal the entropy of the styles, and one minus the entropy of
    a feature's distribution over pages, respectively.
    """

    def weighted_mean_log(count: Column, weight_col: str) -> Column:
        return try_divide(F.sum(col(weight_col) * log(count)), F.sum(weight_col))

    def importance(mean_col: str, page_count: Column) -> Column:
        return 1 - ifnull(try_divide(mean_col, log(page_count)), lit(0.0))

    style_stats = (
        outlines.select(inline("styles"))
        .groupBy("path", "style")
        .count()
        .groupBy("path")
        .agg(
            F.sum("count").alias("pages"),
            F.count("*").alias("styles"),
            weighted_mean_log(col("count"), "count").alias("of_styles"),
        )
    )
    feature_stats = (
        outlines.select(inline("features"))
        .groupBy("path", "feature", "length")
        .count()
        .groupBy("path")
        .agg(
            weighted_mean_log(col("count"), "length").alias("of_features"),
            F.sum("length").alias("length"),
        )
    )
    return style_stats.join(feature_stats, "path", "left").select(
        "path",
        "pages",
        "styles",
        (col("length") / col("pages")).alias("text"),
        importance("of_styles", col("pages")).alias("presentation"),
        importance("of_features", col("pages")).alias("content"),
    )


def _classify_layout_nodes(
    outlines: DataFrame, tree: DataFrame, config: SiteStyleConfig
) -> DataFrame:
    """Return a boolean mask, `kept`, over the nodes of each distinct `layout`."""
    nodes = (
        outlines.select("layout", posexplode("nodes").alias("index", "node"))
        .select("layout", "index", "node.*")
        .distinct()
    )
    default_stats = {
        "pages": 1,
        "styles": 1,
        "text": 0.0,
        "presentation": 1.0,
        "content": 1.0,
    }
    node_struct = struct("index", "parent", "leaf", *_NODE_FLAGS, *default_stats)
    layouts = (
        lookup_join(nodes, tree, ["path"], "left")
        .fillna(default_stats)
        .groupBy("layout")
        .agg(sort_array(collect_list(node_struct)).alias("nodes"))
    )
    return map_rows(
        layouts,
        lambda rows: (
            (layout, _compute_keep_mask(nodes, config)) for layout, nodes in rows
        ),
        "layout binary, kept array<boolean>",
    )


def _compute_keep_mask(nodes: list[dict], config: SiteStyleConfig) -> list[bool]:
    """Aggregate importance bottom-up, then prune subtrees top-down."""
    children: list[list[dict]] = [[] for _ in nodes]
    for node in reversed(nodes):
        node["kept"] = not (config.trust_markup and node["furniture"])
        node["sizable"] &= config.trust_markup
        node["leading"] &= config.trust_markup
        node |= _aggregate_importance(node, children[node["index"]], config)
        if node["index"]:
            children[node["parent"]].append(node)
    for parent, siblings in zip(nodes, children):
        min_pages = max(config.min_pages, config.min_share * parent["pages"])
        main_panel = _find_main_panel(parent, siblings, config)
        for node in siblings:
            peak = parent["article_peak" if node["leading"] else "peak"]
            is_template = (
                node["pages"] >= min_pages and node["peak"] < config.threshold * peak
            )
            is_protected = node["titled"] or node["sizable"]
            is_suppressed = (
                main_panel
                and node["panel"] not in ("", main_panel)
                and not is_protected
            )
            node["kept"] &= parent["kept"] and not is_template and not is_suppressed
    return [node["kept"] for node in nodes]


def _aggregate_importance(
    node: dict, children: list[dict], config: SiteStyleConfig
) -> dict:
    """Compute a subtree's composite `importance`, `peak` importance and weighted `text` length.

    `article_peak` is the highest importance among the leaves of a `leading` article.
    """
    if not node["kept"] or not children:
        importance = round(node["content"], 9) if node["kept"] and node["leaf"] else 0.0
        return {
            "importance": importance,
            "peak": importance,
            "article_peak": importance * node["leading"],
            "text": importance * node["text"],
            "titled": False,
        }
    child_weight = config.attenuation ** node["styles"]
    child_mean = fmean(child["importance"] for child in children)
    importance = round(
        (1 - child_weight) * node["presentation"] + child_weight * child_mean, 9
    )
    return {
        "importance": importance,
        "peak": max(importance, *(child["peak"] for child in children)),
        "article_peak": max(child["article_peak"] for child in children),
        "text": sum(child["text"] for child in children),
        "titled": node["titled"] or any(child["titled"] for child in children),
        "sizable": any(child["sizable"] for child in children),
        "leading": any(child["leading"] for child in children),
    }


def _find_main_panel(
    parent: dict, children: list[dict], config: SiteStyleConfig
) -> str:
    """Return the panel type holding most of a node's important text, if seen on enough pages."""
    for child in children:
        is_dominant = child["text"] > config.main_share * parent["text"]
        if is_dominant and child["pages"] >= config.min_pages:
            return child["panel"] or ("article" if child["leading"] else "")
    return ""
