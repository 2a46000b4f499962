"""Extract the main text of web pages using per-host wrapper induction.

A host's most common tree shapes are merged into a template by simple tree matching, and unmatched shapes are merged
into additional templates. Each page is aligned with the first template and with its best-matching one. Text that
appears in the same slot on nearly all pages is boilerplate. Slots whose text varies are content, and the article is
the subtree where they are concentrated. Markup that declares its role, such as <nav> or class="advert", is trusted,
because the text of such elements often varies too.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.lines import extract_host
from tallylake.llm.page_trees import (
    HEADING_TAGS,
    Block,
    Node,
    Shape,
    align,
    merge,
    parse,
    iter_paths,
    read_shape,
)
from tallylake.llm.runtime import (
    broadcast_if_small,
    discard,
    map_batches,
    prepare_for_skew_join,
    materialize,
)

_BLOCKS_SCHEMA = "array<struct<slot string, text long, chars int, linked int>>"
_FILLED_SLOTS_EXPR = "array_sort(array_distinct(blocks.slot)) AS filled"
_ARROW_BLOCK_TYPE = pa.struct(
    {"slot": pa.string(), "text": pa.int64(), "chars": pa.int32(), "linked": pa.int32()}
)
# Thresholds: the fraction of a page's variable text a child needs for the article search to descend into it, the
# fraction an <article> needs to be accepted without a headline, and the link density that marks a slot as a menu.
_DOMINANT = 2 / 3
_CREDIBLE = 1 / 4
_MOSTLY_LINKS = 0.7
_WRAPPING_TAGS = ("div", "form", "section", "article")
_LANDMARK_TAGS = ("main", "article", "h1")


class Slot(NamedTuple):
    """Text statistics for one template node across a host's pages.

    `weight` is the number of non-link characters per page, counting duplicate texts once. `constants` holds the hashes
    of boilerplate texts. `unvaried` is true if the slot appears on multiple pages and its text is identical on all of
    them, even if the sample is too small to be reliable. `settled` is true if the sample is large enough.
    """

    weight: float
    link_share: float
    constants: frozenset[int] = frozenset()
    unvaried: bool = False
    settled: bool = False


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def _sum_subtree_weights(weights: Mapping[Node, float]) -> Counter[Node]:
    subtree_weights: Counter[Node] = Counter()
    for node, weight in weights.items():
        for ancestor in node.lineage():
            subtree_weights[ancestor] += weight
    return subtree_weights


def _is_content_node(node: Node, layout: set[Node]) -> bool:
    return not any(
        ancestor.furniture and ancestor not in layout for ancestor in node.lineage()
    )


def _find_layout_nodes(root: Node, char_counts: Counter[Node]) -> set[Node]:
    """Find elements that only wrap the article, even if their names (e.g. "sidebar-left") suggest boilerplate.

    These enclose the node with the most text along with the headline, <main> or the rest of the page. If that exposes
    no landmark, one inside boilerplate is accepted, provided it has more text than everything outside boilerplate.
    """
    h1_ancestors = {
        ancestor
        for node in char_counts
        if node.tag == "h1"
        for ancestor in node.lineage()
    }
    body_path = [
        ancestor
        for node, _ in char_counts.most_common(1)
        if node.tag != "h1"
        for ancestor in node.lineage()
    ]
    layout = {
        node
        for node in body_path
        if node in h1_ancestors and node.tag in _WRAPPING_TAGS
    }
    main_nodes = [
        node
        for node in body_path
        if node.tag == "main"
        and (not node.furniture or _is_content_node(node.parent, layout))
    ]
    layout.update(ancestor for node in main_nodes for ancestor in node.lineage())
    if any(
        node.tag in _LANDMARK_TAGS and _is_content_node(node, layout)
        for node, _ in iter_paths(root)
    ):
        return layout

    subtree_chars = _sum_subtree_weights(char_counts)
    enclosing = [
        node
        for node in body_path
        if subtree_chars[node] == subtree_chars[root]
        and node is not body_path[0].container()
    ]
    content_chars = sum(
        size for node, size in char_counts.items() if _is_content_node(node, layout)
    )
    landmarks = (
        node
        for node in subtree_chars
        if node.tag in _LANDMARK_TAGS
        and not node.furniture
        and subtree_chars[node] > content_chars
    )
    if candidates := [
        node
        for node in landmarks
        if node.tag == "main" or node.tag == "article" and node in h1_ancestors
    ]:
        enclosing += max(candidates, key=subtree_chars.__getitem__).lineage()
    elif not content_chars:
        enclosing += (
            ancestor
            for node in body_path
            if node.tag == "article" and not node.furniture
            for ancestor in node.lineage()
        )
    return layout.union(node for node in enclosing if node.tag in _WRAPPING_TAGS)


def _filter_content_blocks(root: Node, blocks: list[Block]) -> list[Block]:
    """Return the blocks that are outside boilerplate elements."""
    char_counts: Counter[Node] = Counter()
    for block in blocks:
        char_counts[block.node] += len(block.text) - block.linked
    layout = _find_layout_nodes(root, char_counts)
    content_nodes = {node for node in char_counts if _is_content_node(node, layout)}
    return [block for block in blocks if block.node in content_nodes]


def _find_article_node(root: Node, weights: dict[Node, float]) -> Node:
    """Return the node that contains the article."""
    subtree_weights = _sum_subtree_weights(weights)
    h1_ancestors = {
        ancestor for node in weights if node.tag == "h1" for ancestor in node.lineage()
    }
    articles = [node for node in subtree_weights if node.tag == "article"]
    if candidates := [
        node
        for node in articles
        if node in h1_ancestors
        or subtree_weights[node] >= _CREDIBLE * subtree_weights[root]
    ]:
        return max(
            candidates, key=lambda node: (node in h1_ancestors, subtree_weights[node])
        )
    current = root
    while current.containers:
        child = max(current.containers, key=subtree_weights.__getitem__)
        is_repeated = (
            child.kind
            and sum(sibling.kind == child.kind for sibling in current.containers) > 1
        )
        has_headline = (
            any(run in h1_ancestors for run in current.runs.values())
            and current is not root
        )
        if (
            subtree_weights[child] < _DOMINANT * subtree_weights[current]
            or not subtree_weights[child]
            or is_repeated
            or has_headline
        ):
            break
        current = child
    return current


@lru_cache(maxsize=1024)
def _align_to_templates(
    shape: Shape, filled: frozenset[str], template: str
) -> tuple[dict[str, str], ...]:
    """Map a shape's paths to slots in the first template and, if different, the one matching most `filled` paths."""
    primary, *alternatives = template.split("\n")
    primary_alignment = best_alignment = align(shape, read_shape(primary))
    for index, alternative in enumerate(alternatives, 1):
        if filled <= best_alignment.keys():
            break
        alignment = align(shape, read_shape(alternative))
        if len(filled & alignment.keys()) > len(filled & best_alignment.keys()):
            best_alignment = {
                path: f"{index}{slot}" for path, slot in alignment.items()
            }
    return (
        (primary_alignment,)
        if best_alignment is primary_alignment
        else (primary_alignment, best_alignment)
    )


def _combine_slots(slots: list[Slot]) -> Slot:
    """Return the best template's slot (or the first template's if it has too few pages) with the constants of both."""
    preferred = slots[-1] if slots[-1].settled else slots[0]
    return preferred._replace(constants=slots[0].constants | slots[-1].constants)


def extract_main_text(markup: str, template: str | None, slots: dict[str, Slot]) -> str:
    """Extract a page's article text. Nodes missing from the wrapper are classified using this page alone."""
    root, blocks = parse(markup)
    path_by_node, blocks = dict(iter_paths(root)), _filter_content_blocks(root, blocks)
    node_by_path = {path_by_node[block.node]: block.node for block in blocks}
    alignments = (
        _align_to_templates(root.shape(), frozenset(node_by_path), template)
        if template
        else ()
    )
    matched_slots = {
        node: [
            slots[alignment[path]]
            for alignment in alignments
            if alignment.get(path) in slots
        ]
        for path, node in node_by_path.items()
    }
    known_slots = {
        node: _combine_slots(matches)
        for node, matches in matched_slots.items()
        if matches
    }
    constants = {
        node: slot.constants for node, slot in known_slots.items() if slot.constants
    }
    blocks = [
        b
        for b in blocks
        if b.node not in constants or _hash_text(b.text) not in constants[b.node]
    ]

    char_counts, link_chars = Counter(), Counter()
    for block in blocks:
        char_counts[block.node] += len(block.text)
        link_chars[block.node] += block.linked
    slot_by_node = {
        node: known_slots.get(node)
        or Slot(size - link_chars[node], link_chars[node] / size)
        for node, size in char_counts.items()
    }
    article_root = _find_article_node(
        root, {node: slot.weight for node, slot in slot_by_node.items()}
    )
    article_nodes = [node for node in slot_by_node if article_root in node.lineage()]
    if not article_nodes:
        return ""
    body = max(article_nodes, key=lambda node: slot_by_node[node].weight).container()

    def is_content(node: Node) -> bool:
        in_body = node.container() is body
        is_menu = (
            slot_by_node[node].link_share >= _MOSTLY_LINKS
            and node.tag not in HEADING_TAGS
        )
        is_boilerplate = (
            is_menu
            and not (in_body and body is not root)
            or slot_by_node[node].unvaried
            and not in_body
        )
        return node.tag == "h1" or not is_boilerplate

    content_nodes = set(filter(is_content, article_nodes))
    if not any(node.tag == "h1" for node in content_nodes):
        preceding = list(slot_by_node)[: list(slot_by_node).index(article_nodes[0])]
        content_nodes.update(
            [
                node
                for node in preceding
                if node.tag == "h1" and not slot_by_node[node].unvaried
            ][-1:]
        )
    return "\n".join(block.text for block in blocks if block.node in content_nodes)


def _decode_html(batch: pa.RecordBatch) -> list[str]:
    return [
        (content or b"").decode(errors="replace")
        for content in batch["html"].to_pylist()
    ]


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, outlines = [], []
        for root, blocks in map(parse, _decode_html(batch)):
            path_by_node, content_blocks = dict(
                iter_paths(root)
            ), _filter_content_blocks(root, blocks)
            shapes.append(json.dumps(root.shape(), separators=(",", ":")))
            outlines.append(
                [
                    (path_by_node[b.node], _hash_text(b.text), len(b.text), b.linked)
                    for b in content_blocks
                ]
            )
        blocks_array = pa.array(outlines, pa.list_(_ARROW_BLOCK_TYPE))
        yield pa.record_batch(
            {"host": batch["host"], "shape": shapes, "blocks": blocks_array}
        )


def _merge_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = (
            reduce(merge, map(read_shape, shapes))
            for shapes in batch["shapes"].to_pylist()
        )
        templates = [json.dumps(template, separators=(",", ":")) for template in merged]
        yield pa.record_batch(
            {"host": batch["host"], "number": batch["number"], "template": templates}
        )


def _iter_alignments(batch: pa.RecordBatch) -> Iterator[tuple[dict[str, str], ...]]:
    for shape, filled, template in zip(
        *(batch[name].to_pylist() for name in ("shape", "filled", "template"))
    ):
        yield _align_to_templates(read_shape(shape), frozenset(filled), template)


def _align_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [
            [list(alignment.items()) for alignment in alignments]
            for alignments in _iter_alignments(batch)
        ]
        slots_array = pa.array(slots, pa.list_(pa.map_(pa.string(), pa.string())))
        yield batch.select(["host", "blocks"]).append_column("slots", slots_array)


def _filter_unmatched_shapes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["filled"].to_pylist(), _iter_alignments(batch))
        is_unmatched = [
            not alignments[-1].keys() >= set(filled) for filled, alignments in pairs
        ]
        yield batch.drop_columns("template").filter(pa.array(is_unmatched, pa.bool_()))


def _hash_label_paths(shape: Shape, filled: Iterable[str]) -> Iterator[tuple[str, int]]:
    """Yield each path with a hash of the labels along it. Only nodes with the same label path can share a slot."""
    for path in filled:
        node, labels = shape, []
        for child_index in path.split("/")[1:]:
            node = node[1][int(child_index)]
            labels.append(node[0])
        yield path, _hash_text(" ".join(labels))


def _with_label_path_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["shape"].to_pylist(), batch["filled"].to_pylist())
        path_hashes = [
            list(_hash_label_paths(read_shape(shape), filled))
            for shape, filled in pairs
        ]
        hashes_array = pa.array(path_hashes, pa.map_(pa.string(), pa.int64()))
        yield batch.select(["host", "digest", "count"]).append_column(
            "trails", hashes_array
        )


def _broadcast_templates_if_small(templates: DataFrame) -> DataFrame:
    return broadcast_if_small(
        templates, 32 + F.octet_length(F.concat("host", "template"))
    )


def _build_next_templates(
    shapes: DataFrame, max_shapes: int, num_templates: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize `num_templates` templates per host, each from `max_shapes` top shapes, and the unmatched shapes."""
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("count"), "shape")
    )
    top_shapes = shapes.withColumn("rank", rank).filter(
        F.col("rank") <= max_shapes * num_templates
    )
    by_template = top_shapes.groupBy(
        "host", F.expr(f"(rank - 1) DIV {max_shapes} + {num_templates} AS number")
    )
    shape_lists = by_template.agg(
        F.expr("array_sort(collect_list(struct(rank, shape))).shape AS shapes")
    )
    templates = materialize(
        _concat_host_templates(
            map_batches(
                shape_lists, _merge_shapes, "host string, number long, template string"
            )
        )
    )
    return templates, materialize(
        map_batches(
            shapes.join(_broadcast_templates_if_small(templates), "host"),
            _filter_unmatched_shapes,
            shapes.schema,
        )
    )


def _concat_host_templates(templates: DataFrame) -> DataFrame:
    lines = F.array_join(
        F.expr("array_sort(collect_list(struct(number, template))).template"), "\n"
    )
    return templates.groupBy("host").agg(
        F.min("number").alias("number"), lines.alias("template")
    )


def _keep_recurring_paths(shapes: DataFrame) -> DataFrame:
    """Keep only the `filled` paths whose label path occurs on multiple pages, since the rest cannot be compared."""
    path_hashes = map_batches(
        shapes,
        _with_label_path_hashes,
        "host string, digest long, count long, trails map<string, long>",
    )
    paths = path_hashes.selectExpr(
        "host", "digest", "count", "explode(trails) AS (path, trail)"
    )
    recurring = (
        paths.groupBy("host", "trail")
        .agg(F.sum("count").alias("pages"))
        .filter("pages > 1")
    )
    by_shape = paths.join(prepare_for_skew_join(recurring), ["host", "trail"]).groupBy(
        "host", "digest"
    )
    return shapes.drop("filled").join(
        by_shape.agg(F.collect_list("path").alias("filled")), ["host", "digest"]
    )


def _induce_templates(outlines: DataFrame, max_shapes: int) -> DataFrame:
    """Materialize each host's newline-delimited templates, doubling their number until no unmatched shapes remain."""
    by_shape = (
        outlines.groupBy("host", "shape", F.expr(_FILLED_SLOTS_EXPR))
        .count()
        .groupBy("host", "shape")
    )
    shapes = by_shape.agg(
        F.expr("sum(count) AS count"),
        F.expr("array_distinct(flatten(collect_list(filled))) filled"),
    )
    shapes = materialize(shapes.withColumn("digest", F.xxhash64("shape")))
    primary, unmatched = _build_next_templates(shapes, max_shapes, 1)
    if unmatched.isEmpty():
        discard(shapes, unmatched)
        return primary
    template_dfs = [primary]
    intermediate_dfs = (shapes, unmatched)
    unmatched = materialize(_keep_recurring_paths(unmatched))
    while not unmatched.isEmpty():
        templates, remaining = _build_next_templates(
            unmatched, max_shapes, 2 ** (len(template_dfs) - 1)
        )
        discard(unmatched)
        template_dfs = [*template_dfs, templates]
        unmatched = remaining
    templates = materialize(
        _concat_host_templates(
            reduce(
                DataFrame.union,
                template_dfs[1:],
                primary.withColumn("number", F.lit(0)),
            )
        )
    )
    discard(*template_dfs, *intermediate_dfs, unmatched)
    return templates


def _prepare_pages(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    return pages.select(
        "page_id", url, extract_host(url).alias("host"), F.col("html").cast("binary")
    )


def induce_wrappers(
    pages: DataFrame,
    shapes_per_host: int = 16,
    constant_share: float = 0.9,
    min_pages: int = 5,
) -> DataFrame:
    """Build and materialize a wrapper (host, template, slots) for each host in `pages` (page_id, url, html).

    Each template merges `shapes_per_host` shapes, most common first, which bounds its size. A host gets as many
    templates as its layouts need, one per line of `template`. All pages are aligned with them and counted using partial
    aggregation, so hosts can be of any size. A text is constant if it appears in its slot on at least `constant_share`
    of the pages that have the slot, and on at least `min_pages`. Pages are deduplicated by text.
    """
    pages_with_host = (
        _prepare_pages(pages).filter("host IS NOT NULL").select("host", "html")
    )
    outlines = map_batches(
        pages_with_host,
        _build_outlines,
        f"host string, shape string, blocks {_BLOCKS_SCHEMA}",
    )
    by_text = outlines.groupBy("host", F.xxhash64("blocks.text").alias("page"))
    outlines = materialize(
        by_text.agg(F.min(F.struct("shape", "blocks")).alias("first")).select(
            "host", "first.*"
        )
    )

    templates = _induce_templates(outlines, shapes_per_host)
    with_templates = outlines.selectExpr("*", _FILLED_SLOTS_EXPR).join(
        _broadcast_templates_if_small(templates), "host"
    )
    aligned = map_batches(
        with_templates,
        _align_outlines,
        f"host string, blocks {_BLOCKS_SCHEMA}, slots array<map<string, string>>",
    )
    aligned = aligned.withColumn("slots", F.explode("slots"))
    slot_blocks_expr = """transform(array_distinct(blocks), block ->
        struct(try_element_at(slots, block.slot) slot, block.text text, block.chars chars, block.linked linked))"""
    # Add a null-text sentinel row per slot to count the pages that have the slot.
    sentinels_expr = "transform(array_distinct(blocks.slot), path -> struct(path slot, null text, 0 chars, 0 linked))"
    slot_blocks = aligned.selectExpr("host", f"{slot_blocks_expr} blocks").selectExpr(
        "host", f"inline(concat(blocks, {sentinels_expr}))"
    )
    text_counts = materialize(
        slot_blocks.filter("slot IS NOT NULL")
        .groupBy("host", "slot", "text")
        .agg(
            F.count("*").alias("holders"),
            F.max("chars").alias("chars"),
            F.max("linked").alias("linked"),
        )
    )
    slot_stats = text_counts.groupBy("host", "slot").agg(
        F.expr("max(holders) AS pages"),
        F.expr("sum(chars - linked) / max(holders) AS weight"),
        F.expr("sum(linked * holders) / sum(chars * holders) AS link_share"),
        F.expr("min(holders) = max(holders) AND max(holders) > 1 AS unvaried"),
        (F.max("holders") >= min_pages).alias("settled"),
    )
    constants = (
        text_counts.filter(F.col("text").isNotNull() & (F.col("holders") >= min_pages))
        .join(prepare_for_skew_join(slot_stats), ["host", "slot"])
        .filter(F.col("holders") >= constant_share * F.col("pages"))
        .groupBy("host", "slot")
        .agg(F.collect_list("text").alias("constants"))
    )
    slot_entry = F.struct(
        "slot", F.struct("weight", "link_share", "constants", "unvaried", "settled")
    )
    slots_by_host = slot_stats.join(constants, ["host", "slot"], "left").groupBy("host")
    serialized_slots = slots_by_host.agg(
        F.to_json(F.map_from_entries(F.collect_list(slot_entry))).alias("slots")
    )
    wrappers = materialize(templates.drop("number").join(serialized_slots, "host"))
    discard(outlines, templates, text_counts)
    return wrappers


@lru_cache(maxsize=1024)
def _parse_slots(text: str | None) -> dict[str, Slot]:
    entries = json.loads(text or "{}").items()
    return {
        path: Slot(**slot | {"constants": frozenset(slot.get("constants", ()))})
        for path, slot in entries
    }


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(
            _decode_html(batch),
            batch["template"].to_pylist(),
            map(_parse_slots, batch["slots"].to_pylist()),
        )
        texts = pa.array([extract_main_text(*page) for page in pages], pa.string())
        yield batch.select(["page_id", "url"]).append_column("text", texts)


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for each row of `pages`, which may include pages not seen during wrapper induction.

    The text is the article's blocks in document order, one per line, with character references decoded and whitespace
    collapsed; <br> ends a block. It is empty if the html is null or has no article. Pages with a null URL or no host
    wrapper are extracted from their markup alone. Duplicate rows are preserved. Other columns are ignored.
    """
    hinted_wrappers = broadcast_if_small(
        wrappers, 48 + F.octet_length(F.concat("host", "template", "slots"))
    )
    joined = _prepare_pages(pages).join(hinted_wrappers, "host", "left")
    return map_batches(
        joined,
        _extract_article_batches,
        joined.select("page_id", "url", F.col("template").alias("text")).schema,
    )
