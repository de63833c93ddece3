"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged, with each node keyed by its element's path from the
body. Template boilerplate is the same on every page, so it has low entropy in both presentation
(its sequence of children) and content (its text blocks).

The merge aggregates by node, so no task has to hold an entire host. Subtrees are then classified
once per layout. A layout is a distinct set of nodes, so it is never larger than a page.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    first,
    greatest,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sign,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from newsloom.llm.batches import as_strings, batched_text_udf
from newsloom.llm.documents import text_or_empty, join_document_results
from newsloom.llm.dom import Page, parse
from newsloom.operators.groups import first_per_key, find_skewed_keys, salted_lookup
from newsloom.schemas import make_unique_column_name
from newsloom.scratch import materialize

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]+)"

# Weight of content in a subtree's importance; the remaining weight goes to presentation.
_ATTENUATION = 0.9

# Extend the article to an ancestor whose similar nodes add at least this fraction of information.
_CONTINUATION = 0.2

_OUTLINE_SCHEMA = """struct<
    layout: bigint,
    reading: bigint,
    shape: array<struct<id: bigint, parent: int, kind: string, marked: boolean,
                        has_headline: boolean, has_text: boolean>>,
    nodes: array<struct<id: bigint, style: bigint, chars: int, link_chars: int,
                        blocks: array<struct<block: bigint, length: int>>>>>"""


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.4, use_markup: bool = True
) -> DataFrame:
    """Add the extracted article ``text`` to pages with ``page_id``, ``url`` and ``html`` columns.

    The article is the subtree around the node with the most information, defined as its non-link
    text length times its content importance. Subtrees outside the article are removed, as are
    those inside it whose importance relative to that node is below ``min_importance``. Entropy
    can't distinguish reader comments or rotating ads from an article, and gives no signal for a
    single-page site. With ``use_markup``, a subtree therefore also loses its importance if its
    tag, role or name marks it as boilerplate.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Null or empty HTML and template-only pages produce an
    empty string. A page without a host is treated as its own site. Duplicate pages count once in
    the tree but each keeps its output row; ids may be null or duplicated. Empty input returns no
    rows. An existing ``text`` column is overwritten.
    """
    html = text_or_empty("html")
    host = regexp_extract(lower(text_or_empty("url")), _HOST, 1)
    site_key = xxhash64(when(host == "", html).otherwise(host))

    outline_udf = batched_text_udf(
        partial(_extract_outlines, use_markup), _OUTLINE_SCHEMA
    )
    outlines = materialize(
        pages.select(outline_udf(html, site_key).alias("page")).select("page.*")
    )
    node_masks = materialize(
        _classify_layout_nodes(outlines, build_style_tree(outlines), min_importance)
    )

    blocks_udf = batched_text_udf(
        partial(_extract_blocks, use_markup),
        "struct<layout: bigint, blocks: array<struct<node: int, text: string>>>",
    )
    parsed_col = make_unique_column_name("_parsed", pages)

    def build_result_columns(mask: Column) -> dict[str, Column]:
        article_blocks = F.filter(
            F.col(parsed_col)["blocks"], lambda block: mask["kept"][block["node"]]
        )
        return {"text": array_join(article_blocks["text"], "\n\n")}

    return join_document_results(
        pages.withColumn(parsed_col, blocks_udf(html, site_key)),
        F.col(parsed_col)["layout"],
        node_masks.drop("pages"),
        build_result_columns,
        find_skewed_keys(node_masks.select("layout", "pages")),
        spread_by=["page_id", "url"],
    ).drop(parsed_col)


def build_style_tree(outlines: DataFrame) -> DataFrame:
    """Return the nodes of all sites with their page count, mean sizes and two importance scores.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the mean entropy
    of each block's distribution across pages. Both use the page count as the logarithm base, so
    they range from 0 (identical on every page) to 1 (different on every page).
    """
    deduplicated = first_per_key(
        outlines.select("layout", "reading", "nodes", xxhash64("nodes").alias("lot")),
        ["layout", "reading"],
        ["lot"],
    )
    nodes = deduplicated.select(inline("nodes"))
    sum_cols = {"filled": sign("chars"), "chars": "chars", "link_chars": "link_chars"}
    style_stats = (
        nodes.groupBy("id", "style")
        .agg(
            count("*").alias("pages"),
            *[F.sum(col).alias(name) for name, col in sum_cols.items()],
        )
        .groupBy("id")
        .agg(
            (F.sum(F.col("pages") * log("pages")) / F.sum("pages")).alias("same_style"),
            *[F.sum(name).alias(name) for name in ["pages", *sum_cols]],
        )
    )
    block_stats = (
        nodes.select("id", inline("blocks"))
        .groupBy("id", "block")
        .agg(count("*").alias("pages"), F.sum("length").alias("length"))
        .groupBy("id")
        .agg(
            (F.sum(F.col("length") * log("pages")) / F.sum("length")).alias("same_text")
        )
    )

    def compute_importance(repetition_col: str, count_col: str) -> Column:
        return F.round(
            1 - coalesce(try_divide(repetition_col, log(count_col)), lit(0.0)), 6
        )

    pages_with_text = greatest("filled", lit(1.0))
    return style_stats.join(block_stats, "id", "left").select(
        "id",
        "pages",
        (F.col("chars") / pages_with_text).alias("chars"),
        ((F.col("chars") - F.col("link_chars")) / pages_with_text).alias("prose"),
        compute_importance("same_style", "pages").alias("presentation"),
        compute_importance("same_text", "filled").alias("content"),
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % (1 << 64)) - (1 << 63)


def _page_layout(page: Page, site_key: int) -> tuple[int, list[tuple]]:
    """Return the page's layout hash and the node structure shared by all pages with that layout."""
    ids, shape = [], []
    for node in page.nodes:
        ids.append(
            _hash(f"{node.kind} {node.ordinal}", ids[node.parent] if ids else site_key)
        )
        flags = node.marked, node.has_headline, node.chars > 0
        shape.append((ids[-1], node.parent, node.kind, *flags))
    return _hash(repr(shape)), shape


def _extract_outlines(
    use_markup: bool, sources: pa.Array, sites: pa.Array
) -> list[tuple]:
    outlines = []
    for html, site_key in zip(as_strings(sources), sites.to_pylist()):
        page = parse(html, use_markup)
        layout_hash, shape = _page_layout(page, site_key)
        node_blocks = [{} for _ in page.nodes]
        for idx, text in page.blocks:
            node_blocks[idx][_hash(text)] = len(text)
        nodes = [
            (
                node_shape[0],
                _hash("/".join(node.style)),
                node.chars,
                node.link_chars,
                [*blocks.items()],
            )
            for node, node_shape, blocks in zip(page.nodes, shape, node_blocks)
        ]
        content_hash = _hash(
            repr(
                [
                    blocks
                    for node, blocks in zip(page.nodes, node_blocks)
                    if not node.marked
                ]
            )
        )
        outlines.append((layout_hash, content_hash, shape, nodes))
    return outlines


def _extract_blocks(
    use_markup: bool, sources: pa.Array, sites: pa.Array
) -> list[tuple]:
    pages = (parse(html, use_markup) for html in as_strings(sources))
    return [
        (_page_layout(page, site_key)[0], page.blocks)
        for page, site_key in zip(pages, sites.to_pylist())
    ]


class _ScoredNode(NamedTuple):
    """A layout node with its statistics from the site style tree."""

    number: int
    parent: int
    kind: str
    marked: bool
    has_headline: bool
    has_text: bool
    pages: int
    chars: float
    prose: float
    presentation: float
    content: float


def _classify_layout_nodes(
    outlines: DataFrame, style_tree: DataFrame, min_importance: float
) -> DataFrame:
    """Return each ``layout`` with its page count (``pages``) and article node mask (``kept``)."""
    layouts = outlines.groupBy("layout").agg(
        count("*").alias("uses"), first("shape").alias("shape")
    )
    nodes = layouts.select(
        "layout", "uses", posexplode("shape").alias("number", "node")
    )
    scored_nodes = salted_lookup(
        nodes.select("*", "node.*").drop("node"), style_tree, "id", ["layout"]
    )
    scored_layouts = scored_nodes.groupBy("layout", "uses").agg(
        sort_array(collect_list(struct(*_ScoredNode._fields))).alias("nodes")
    )

    @arrow_udf("array<boolean>")
    def classify_nodes(layouts: pa.Array) -> pa.Array:
        trees = ([_ScoredNode(**node) for node in layout.as_py()] for layout in layouts)
        return pa.array(
            [_article_node_mask(nodes, min_importance) for nodes in trees],
            pa.list_(pa.bool_()),
        )

    return scored_layouts.select(
        "layout", F.col("uses").alias("pages"), classify_nodes("nodes").alias("kept")
    )


def _article_node_mask(
    nodes: Sequence[_ScoredNode], min_importance: float
) -> list[bool]:
    """Return one flag per node indicating whether its direct text belongs to the article."""
    # On a larger site, content shared by only two pages may be a coincidence.
    min_pages = min(3, nodes[0].pages)
    content = [node.content if node.pages >= min_pages else 1.0 for node in nodes]
    chars = [node.chars if node.has_text and not node.marked else 0.0 for node in nodes]
    info_scores = [
        node.prose * content[node.number] if chars[node.number] else 0.0
        for node in nodes
    ]

    subtree_chars = chars[:]
    weighted_sums = info_scores[:]
    importance = [0.0] * len(nodes)
    for node in reversed(nodes[1:]):
        if subtree_chars[node.number]:
            subtree_mean = weighted_sums[node.number] / subtree_chars[node.number]
            importance[node.number] = (
                _ATTENUATION * subtree_mean + (1 - _ATTENUATION) * node.presentation
            )
            subtree_chars[node.parent] += subtree_chars[node.number]
            weighted_sums[node.parent] += (
                importance[node.number] * subtree_chars[node.number]
            )

    main_idx = max(
        nodes,
        key=lambda node: info_scores[node.number] * (2 if node.has_headline else 1),
    ).number
    if not info_scores[main_idx]:
        return [False] * len(nodes)
    threshold = min_importance * info_scores[main_idx] / chars[main_idx]
    headlines = [
        i
        for i in range(main_idx + 1)
        if nodes[i].has_headline and chars[i] and content[i] > threshold
    ]
    core_nodes = {main_idx, *headlines[-1:]}
    path_nodes = {idx for start in core_nodes for idx in _path_to_root(nodes, start)}

    in_article = [False] * len(nodes)
    in_article[_find_article_root(nodes, main_idx, min(core_nodes), info_scores)] = True
    for node in nodes[1:]:
        should_keep = node.number in path_nodes or importance[node.number] >= threshold
        in_article[node.number] |= in_article[node.parent] and should_keep
    return [
        i in core_nodes
        or (in_article[i] and info_scores[i] >= threshold * chars[i] > 0)
        for i in range(len(nodes))
    ]


def _path_to_root(nodes: Sequence[_ScoredNode], node_idx: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [node_idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_article_root(
    nodes: Sequence[_ScoredNode],
    main_idx: int,
    headline_idx: int,
    info_scores: list[float],
) -> int:
    """Return the root of the subtree containing the main node, its headline and any continuations.

    A continuation is an ancestor's direct text, or a node with the same tag path (sequence of
    element kinds) as the main node.
    """
    main_path = _path_to_root(nodes, main_idx)
    headline_path = set(_path_to_root(nodes, headline_idx))
    for idx in main_path:
        if nodes[idx].kind.split()[0] == "article":
            return idx

    tag_paths, path_ids = {}, [0]
    for node in nodes[1:]:
        path_ids.append(
            tag_paths.setdefault((path_ids[node.parent], node.kind), node.number)
        )
    similar_info = [
        score if path_id == path_ids[main_idx] else 0.0
        for score, path_id in zip(info_scores, path_ids)
    ]
    for node in reversed(nodes[1:]):
        similar_info[node.parent] += similar_info[node.number]

    root = next(idx for idx in main_path if idx in headline_path)
    for ancestor in main_path[main_path.index(root) + 1 :]:
        if (
            info_scores[ancestor] + similar_info[ancestor] - similar_info[root]
            >= _CONTINUATION * similar_info[root]
        ):
            root = ancestor
    return root
