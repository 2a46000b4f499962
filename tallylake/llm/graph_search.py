"""Approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of its highest-scoring nodes so far. Each hop fetches the links of the best unexpanded nodes
and sends these candidates to the shards that store their vectors. Shards return only candidates that qualify for the
beam. Indexed vectors are never copied to the queries, and neither the graph nor the queries need to fit on one machine.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tallylake.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    distinct,
    descending_sort_keys,
    from_blobs,
    from_lists,
    stable_argsort,
    counts_to_run_ids,
    concat_ranges,
    run_sums,
    to_blobs,
    to_lists,
)
from tallylake.llm.neighbour_graph import (
    NeighbourGraph,
    as_matrices,
    max_abs_component,
    node_dtype,
    filter_valid_vectors,
    vector_hash,
    with_consecutive_nodes,
)
from tallylake.llm.runtime import (
    discard,
    choose_group_count,
    map_batches,
    map_cogroups,
    map_groups,
    materialize,
    total,
)
from tallylake.llm.shards import (
    MAX_SHARD_SIZE,
    MESSAGES,
    SHARDS,
    repartition_by_block,
    concat_replies,
    build_messages,
    serialize_arrays,
    query_shards,
    build_requests,
)
from tallylake.sizing import MIB

_log = logging.getLogger(__name__)
# `own` is the hash of the query vector. `bar` is the score threshold a candidate must exceed to enter the beam.
_QUERY = ["query_id", "own", "query"]
_BEAM_LISTS = ["nodes", "scores", "waiting", "frontier"]
_QUERY_SCHEMA = "query_id long, own long, query array<double>"
_BEAM_SCHEMA = ", ".join(
    [_QUERY_SCHEMA, *(f"{name} binary" for name in _BEAM_LISTS), "bar double"]
)
_QUERY_SORT_KEYS = [("query_id", "ascending"), ("own", "ascending")]
_EXPANSIONS_PER_BLOCK = 50_000
_NODES_PER_TASK = 2**15
_ENTRY_NODES = 8
_SHARD_BYTES = 8 * MIB
_TILE = 16
_COMPONENTS_PER_PRODUCT = 2**16
_VECTORS_PER_BLOCK = 8192
_QUERIES_PER_PRODUCT = 256
# The search stops when the total frontier size is at most this fraction of the total beam size.
_CONVERGENCE_THRESHOLD = 0.02
# The frontier grows by this factor per hop, so the score threshold is high before many candidates are scored.
_BEAM_GROWTH_FACTOR = 4
# Above this ratio of total to sampled queries, it is cheaper to tune the beam width on the sample alone.
_QUERIES_PER_TRIAL = 16


@dataclass(frozen=True)
class SearchConfig:
    """Parameters that trade off search cost against recall.

    Each query keeps `beam` nodes and expands up to `expansions` of them per hop. Recall is measured against brute
    force on a sample of `checked_queries` queries. While it is below `recall`, the beam is doubled, up to `max_beam`.
    If the widest beam still misses the target, the search falls back to brute force for all queries.
    """

    beam: int = 320
    expansions: int = 128
    recall: float = 0.93
    checked_queries: int = 200
    max_beam: int = 10_000


@dataclass(frozen=True)
class _ShardLayout:
    """Shard layout of an index. Beams are scored at the vectors' precision, with rounding error below `slack`."""

    count: int
    width: int
    shard_size: int
    score: np.dtype
    slack: float

    @property
    def node(self) -> np.dtype:
        return node_dtype(self.count)

    @property
    def shards(self) -> int:
        return max(math.ceil(self.count / self.shard_size), 1)


@dataclass(frozen=True)
class _ShardedIndex:
    """A graph with its links and vectors materialized as shards."""

    graph: NeighbourGraph
    layout: _ShardLayout
    links: DataFrame
    vectors: DataFrame


def _build_link_shard(links: pa.Table, layout: _ShardLayout) -> pa.Table:
    neighbours, degrees = from_lists(links.sort_by("node")["neighbours"])
    data = serialize_arrays(
        neighbours.astype(layout.node), counts_to_offsets(degrees), degrees
    )
    return pa.table({"shard": links["shard"][:1], "data": [data]})


def _build_vector_shard(nodes: pa.Table, layout: _ShardLayout) -> pa.Table:
    nodes = nodes.sort_by("node")
    (vectors,) = as_matrices(nodes["vector"], width=layout.width)
    data = serialize_arrays(
        nodes["node"].to_numpy().astype(layout.node), vectors.astype(layout.score)
    )
    return pa.table({"shard": nodes["shard"][:1], "data": [data]})


def _build_sharded_index(graph: NeighbourGraph) -> _ShardedIndex:
    width, max_abs = (
        graph.nodes.agg(F.max(F.size("vector")), F.max(max_abs_component("vector")))
        .fillna(1)
        .first()
    )
    score_dtype = np.dtype(
        np.float32
        if graph.nodes.schema["vector"].dataType.elementType == FloatType()
        else np.float64
    )
    max_rows = min(
        math.ceil(_SHARD_BYTES / (width * score_dtype.itemsize)), MAX_SHARD_SIZE
    )
    shard_size = max(
        math.ceil(
            graph.count
            / choose_group_count(graph.nodes.sparkSession, graph.count, max_rows)
        ),
        1,
    )
    tolerance = (width + 1) * (
        float(np.finfo(score_dtype).eps) * max_abs
        + float(np.finfo(score_dtype).smallest_subnormal)
    )
    layout = _ShardLayout(graph.count, width, shard_size, score_dtype, tolerance)
    shard = F.expr(f"node DIV {shard_size}")
    links, vectors = (
        materialize(
            map_groups(
                df.withColumn("shard", shard),
                ["shard"],
                partial(build_shard, layout=layout),
                SHARDS,
            )
        )
        for df, build_shard in (
            (graph.links, _build_link_shard),
            (graph.nodes, _build_vector_shard),
        )
    )
    return _ShardedIndex(graph, layout, links, vectors)


def _decode_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> list[np.ndarray]:
    return [np.frombuffer(blob, dtype) for blob in blobs.to_pylist()]


def _init_beams(
    batches: Iterator[pa.RecordBatch], layout: _ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Create empty beams, seeding each frontier with the entry nodes and the query's own node if it is indexed."""
    entry_nodes = np.arange(min(_ENTRY_NODES, layout.count))
    for batch in batches:
        nodes = np.column_stack(
            (
                np.maximum(batch["start"].to_numpy(), 0),
                np.tile(entry_nodes, (len(batch), 1)),
            )
        )
        frontier = to_blobs(
            nodes.astype(layout.node).ravel(), np.full(len(batch), nodes.shape[1])
        )
        empty = pa.repeat(b"", len(batch))
        thresholds = pa.repeat(-math.inf, len(batch))
        columns = [
            *batch.select(_QUERY).columns,
            empty,
            empty,
            empty,
            frontier,
            thresholds,
        ]
        yield pa.record_batch(columns, [*_QUERY, *_BEAM_LISTS, "bar"])


def _request_links(beams: pa.Table, layout: _ShardLayout) -> pa.Table:
    frontiers, _ = from_blobs(beams["frontier"], layout.node)
    return build_requests(
        beams["block"][0].as_py(), distinct(frontiers), layout.shard_size
    )


def _lookup_links(
    targets: np.ndarray, starts: np.ndarray, degrees: np.ndarray, places: np.ndarray
) -> list[np.ndarray]:
    return [
        targets.take(concat_ranges(starts[places], degrees[places])),
        degrees[places],
    ]


def _request_candidate_scores(
    beams: pa.Table, links: pa.Table, layout: _ShardLayout
) -> pa.Table:
    """Build per-shard requests to score the neighbours of each query's frontier."""
    block = beams["block"][0].as_py()
    shard_size = layout.shard_size
    if not len(links):
        return build_messages(block, [])
    beams, (targets, degrees) = beams.sort_by(_QUERY_SORT_KEYS), concat_replies(links)
    frontiers, lengths = from_blobs(beams["frontier"], layout.node)
    link_rows = np.unique(frontiers, return_inverse=True)[1]
    # Pack each candidate's (shard, query, offset) into one integer key so a single sort groups and deduplicates them.
    shard_stride = len(beams) * shard_size
    num_shards = layout.shards
    key_dtype = node_dtype(num_shards * shard_stride)
    query_offsets = np.arange(len(beams) + 1, dtype=key_dtype) * shard_size
    keys = targets.take(
        concat_ranges(counts_to_offsets(degrees)[link_rows], degrees[link_rows])
    ).astype(key_dtype, copy=False)
    keys += keys // shard_size * (shard_stride - shard_size)
    keys += np.repeat(query_offsets[:-1], run_sums(degrees[link_rows], lengths))
    keys = distinct(keys)

    # Scaling a query preserves its ranking. With an L1 norm of at most 1, no score can overflow.
    (queries,), thresholds = as_matrices(beams["query"], width=layout.width), beams[
        "bar"
    ].to_numpy().astype(layout.score)
    exponents = (
        np.frexp(np.abs(queries[:, : layout.width]).max(axis=1))[1]
        + layout.width.bit_length()
    )
    queries = np.ldexp(queries[:, : layout.width], -exponents[:, None]).astype(
        layout.score
    )
    bounds = np.searchsorted(
        keys, np.arange(num_shards + 1, dtype=key_dtype) * shard_stride
    )
    requests = []
    for shard in np.flatnonzero(np.diff(bounds)).tolist():
        local_keys = keys[bounds[shard] : bounds[shard + 1]] - shard * shard_stride
        counts = np.diff(np.searchsorted(local_keys, query_offsets))
        query_indices = np.flatnonzero(counts)
        node_offsets = (local_keys - local_keys // shard_size * shard_size).astype(
            np.uint16
        )
        requests.append(
            (
                shard,
                (
                    query_indices,
                    queries[query_indices],
                    thresholds[query_indices],
                    counts[query_indices],
                    node_offsets,
                ),
            )
        )
    return build_messages(block, requests)


def _score_candidates(
    nodes: np.ndarray, vectors: np.ndarray, *request: np.ndarray
) -> list[np.ndarray]:
    """Return the query indices, per-query counts, nodes and scores of candidates above their query's threshold."""
    query_indices, queries, thresholds, counts, node_offsets = request
    tile_counts = -(-counts // _TILE)
    tile_queries = counts_to_run_ids(tile_counts)
    starts = counts_to_offsets(tile_counts) * _TILE
    valid_mask = np.ones(starts[-1], bool)
    valid_mask[concat_ranges(starts[:-1] + counts, tile_counts * _TILE - counts)] = (
        False
    )
    tiled_offsets = np.zeros((len(tile_queries), _TILE), node_offsets.dtype)
    scores = np.empty((len(tile_queries), _TILE, 1), vectors.dtype)
    tiled_offsets.ravel()[valid_mask] = node_offsets
    chunk_size = math.ceil(_COMPONENTS_PER_PRODUCT / (_TILE * vectors.shape[1]))
    for chunk_start in range(0, len(tile_queries), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size)
        np.matmul(
            vectors.take(tiled_offsets[chunk], axis=0),
            queries.take(tile_queries[chunk], axis=0)[:, :, None],
            out=scores[chunk],
        )
    accepted = np.flatnonzero(
        (scores[:, :, 0] > thresholds[tile_queries, None]).ravel() & valid_mask
    )
    return [
        query_indices,
        np.diff(np.searchsorted(accepted, starts)),
        nodes.take(tiled_offsets.take(accepted)),
        scores.take(accepted),
    ]


def _advance_beams(
    beams: pa.Table, scored: pa.Table, layout: _ShardLayout, beam: int, expansions: int
) -> pa.Table:
    """Merge newly scored nodes into each query's beam, keep the top `beam` nodes and select the next frontier."""
    beams, dtypes = beams.sort_by(_QUERY_SORT_KEYS), (
        layout.node,
        layout.score,
        np.dtype(bool),
    )
    query_indices, counts, candidate_nodes, candidate_scores = concat_replies(
        scored
    ) or [np.zeros(0, dtype) for dtype in (int, int, *dtypes[:2])]
    order = stable_argsort(query_indices)
    rows = concat_ranges(counts_to_offsets(counts)[order], counts[order])
    rows_by_query = np.split(
        rows,
        counts_to_offsets(counts[order])[
            np.searchsorted(query_indices[order], np.arange(1, len(beams)))
        ],
    )

    beam_state = (
        _decode_blobs(beams[name], dtype) for name, dtype in zip(_BEAM_LISTS, dtypes)
    )
    updated_beams = []
    thresholds = []
    for new_rows, nodes, scores, unexpanded in zip(rows_by_query, *beam_state):
        nodes = np.concatenate((nodes, candidate_nodes.take(new_rows)))
        scores = np.concatenate((scores, candidate_scores.take(new_rows)))
        unexpanded = np.concatenate((unexpanded, np.ones(len(new_rows), bool)))
        if len(new_rows):
            indices = stable_argsort(nodes)
            indices = indices[is_run_start(nodes[indices])]
            indices = indices[
                stable_argsort(descending_sort_keys(scores[indices]))[:beam]
            ]
            nodes = nodes[indices]
            scores = scores[indices]
            unexpanded = unexpanded[indices]
        frontier_indices = np.flatnonzero(unexpanded)[:expansions]
        unexpanded[frontier_indices] = False
        updated_beams.append((nodes, scores, unexpanded, nodes[frontier_indices]))
        thresholds.append(float(scores[-1]) if len(scores) == beam else -math.inf)
    columns = (
        to_blobs(np.concatenate(arrays), list(map(len, arrays)))
        for arrays in zip(*updated_beams)
    )
    return pa.table(
        [*beams.select(_QUERY).columns, *columns, pa.array(thresholds)],
        [*_QUERY, *_BEAM_LISTS, "bar"],
    )


def _run_beam_search(
    index: _ShardedIndex, beams: DataFrame, config: SearchConfig, expansions: int
) -> DataFrame:
    """Advance the beams until the frontiers, initially about `expansions` nodes each, are nearly empty.

    Takes and returns a materialized DataFrame, and discards the input.
    """
    num_blocks = choose_group_count(
        beams.sparkSession, beams.count() * config.expansions, _EXPANSIONS_PER_BLOCK
    )
    layout = index.layout
    num_tasks = choose_group_count(
        beams.sparkSession, index.graph.count, _NODES_PER_TASK
    )
    while True:
        expansions = min(_BEAM_GROWTH_FACTOR * expansions, config.expansions)
        blocks = beams.withColumn(
            "block",
            F.pmod(F.xxhash64("own", "query_id"), F.lit(num_blocks)).cast("int"),
        )
        frontiers = repartition_by_block(
            blocks.select("block", *_QUERY, "bar", "frontier"), num_blocks
        )
        link_requests = map_groups(
            frontiers, ["block"], partial(_request_links, layout=layout), MESSAGES
        )
        links = repartition_by_block(
            query_shards(index.links, link_requests, _lookup_links, num_tasks),
            num_blocks,
        )
        score_requests = map_cogroups(
            frontiers,
            links,
            "block",
            partial(_request_candidate_scores, layout=layout),
            MESSAGES,
        )
        scored = repartition_by_block(
            query_shards(index.vectors, score_requests, _score_candidates, num_tasks),
            num_blocks,
        )
        advance = partial(
            _advance_beams, layout=layout, beam=config.beam, expansions=expansions
        )
        updated_beams = materialize(
            map_cogroups(
                repartition_by_block(blocks, num_blocks),
                scored,
                "block",
                advance,
                _BEAM_SCHEMA,
            )
        )
        discard(beams)
        beams = updated_beams
        stop_ratio = _CONVERGENCE_THRESHOLD * expansions / config.expansions
        if (
            total(
                beams,
                F.length("frontier") / layout.node.itemsize
                - stop_ratio * F.length("waiting"),
            )
            <= 0
        ):
            return beams


def _select_top_beam_nodes(
    batches: Iterator[pa.RecordBatch], layout: _ShardLayout, k: int
) -> Iterator[pa.RecordBatch]:
    """Select the top 2k + 1 nodes of each beam, plus any within rounding error of its top k + 1."""
    for batch in batches:
        nodes, lengths = from_blobs(batch["nodes"], layout.node)
        scores = from_blobs(batch["scores"], layout.score)[0].astype(np.float64)
        starts = counts_to_offsets(lengths)[:-1]
        cutoffs = scores[starts + np.minimum(k, lengths - 1)] - 2 * layout.slack
        eligible_counts = run_sums(
            (scores >= np.repeat(cutoffs, lengths)).astype(np.int64), lengths
        )
        counts = np.maximum(eligible_counts, np.minimum(2 * k + 1, lengths))
        top_nodes = to_lists(
            nodes[concat_ranges(starts, counts)].astype(np.int64), counts
        )
        yield batch.select(_QUERY).append_column("best", top_nodes)


def _build_shortlists(index: _ShardedIndex, beams: DataFrame, k: int) -> DataFrame:
    """Return (query_id, own, query, node) for the top nodes of each beam."""
    select_top = partial(_select_top_beam_nodes, layout=index.layout, k=k)
    schema = f"{_QUERY_SCHEMA}, best array<long>"
    top_nodes = map_batches(
        beams.select(*_QUERY, "nodes", "scores"), select_top, schema
    )
    return top_nodes.select(*_QUERY, F.explode("best").alias("node"))


def _rescore_shortlists(graph: NeighbourGraph, shortlists: DataFrame) -> DataFrame:
    """Return (query_id, own, node, score) with exact inner products in double precision."""
    score_expr = "aggregate(zip_with(query, vector, (a, b) -> nvl(a * double(b), 0D)), 0D, (sum, term) -> sum + term)"
    return shortlists.join(graph.nodes, "node").selectExpr(
        "query_id", "own", "node", f"{score_expr} AS score"
    )


def _top_k_per_batch(
    batches: Iterator[pa.RecordBatch], sample: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries, vectors = as_matrices(sample["query"], batch["vector"])
        scores = queries @ vectors.T
        top_indices = np.argpartition(-scores, min(k, len(vectors) - 1), axis=1)[
            :, : k + 1
        ]
        rows = np.repeat(np.arange(len(queries)), top_indices.shape[1])
        top_indices = top_indices.ravel()
        top_scores = pa.record_batch({"row": rows, "score": scores[rows, top_indices]})
        yield top_scores.filter(
            batch["node"].to_numpy()[top_indices] != sample["start"].to_numpy()[rows]
        )


def _measure_recall(
    graph: NeighbourGraph, sampled_queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Measure recall@k on the sampled queries by comparing scores with brute force, excluding self-matches."""
    sample = sampled_queries.join(results, ["query_id", "own"]).groupBy(
        *_QUERY, "start"
    )
    neighbour_scores = F.collect_list(
        F.when(F.col("node") != F.col("start"), F.col("score"))
    )
    sample = sample.agg(neighbour_scores.alias("scores")).toArrow()
    scored = map_batches(
        graph.nodes,
        partial(_top_k_per_batch, sample=sample, k=k),
        "row long, score double",
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score")))
    ground_truth = (
        scored.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy("row")
        .agg(F.min("score"), F.count("*"))
    )
    scores = sample["scores"].to_numpy()
    num_matched = 0
    num_expected = 0
    for row, min_score, count in ground_truth.collect():
        num_matched += min(
            np.count_nonzero(scores[row] >= min_score - 1e-12 * abs(min_score)), count
        )
        num_expected += count
    return num_matched / num_expected if num_expected else 1.0


def _search_to_target_recall(
    index: _ShardedIndex,
    asked: DataFrame,
    sampled_queries: DataFrame,
    k: int,
    config: SearchConfig,
) -> tuple[DataFrame | None, SearchConfig]:
    """Run beam search, doubling the beam width until the sampled queries reach the target recall.

    Returns the materialized exact scores of the top nodes (None if the target is never reached) and the final config.
    """
    graph, layout = index.graph, index.layout
    beams = materialize(
        map_batches(asked, partial(_init_beams, layout=layout), _BEAM_SCHEMA)
    )
    expansions = _ENTRY_NODES
    while True:
        beams = _run_beam_search(index, beams, config, expansions)
        results = materialize(
            _rescore_shortlists(graph, _build_shortlists(index, beams, k))
        )
        recall = _measure_recall(graph, sampled_queries, results, k)
        _log.info("recall is %.3f with a beam of %d", recall, config.beam)
        if recall >= config.recall:
            discard(beams)
            return results, config
        if config.beam >= min(config.max_beam, graph.count):
            _log.warning(
                "recall is only %.3f; comparing every query with all %d vectors instead",
                recall,
                graph.count,
            )
            discard(beams, results)
            return None, config
        config = replace(config, beam=2 * config.beam, expansions=2 * config.expansions)
        expansions = math.ceil(config.expansions / _BEAM_GROWTH_FACTOR)
        reset_columns = {
            "frontier": F.substring("nodes", 1, expansions * layout.node.itemsize),
            "waiting": F.expr(
                f"rpad(unhex(repeat('00', {expansions})), length(waiting), X'01')"
            ),
            "bar": F.lit(-math.inf),
        }
        beams, previous_beams = materialize(beams.withColumns(reset_columns)), beams
        discard(previous_beams, results)


def _top_k_per_block(asked: pa.Table, held: pa.Table, keep: int) -> pa.Table:
    """Return each query's top `keep` nodes within a block, including ties."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(asked) and len(held):
        (queries, vectors), keep = as_matrices(asked["query"], held["vector"]), min(
            keep, len(held)
        )
        for chunk_start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            scores = (
                queries[chunk_start : chunk_start + _QUERIES_PER_PRODUCT] @ vectors.T
            )
            rows, top_indices = np.nonzero(
                scores >= np.partition(scores, -keep, axis=1)[:, [-keep]]
            )
            results.append((chunk_start + rows, top_indices, scores[rows, top_indices]))
    rows, top_indices, scores = map(np.concatenate, zip(*results))
    query_keys = {name: asked[name].take(rows) for name in ("query_id", "own")}
    return pa.table(
        {**query_keys, "node": held["node"].take(top_indices), "score": scores}
    )


def _build_exact_shortlists(
    graph: NeighbourGraph, asked: DataFrame, keep: int
) -> DataFrame:
    """Return (query_id, own, query, node) for the exact top nodes by cross joining query blocks with vector blocks."""
    num_query_blocks, num_node_blocks = (
        choose_group_count(asked.sparkSession, size, _VECTORS_PER_BLOCK)
        for size in (asked.count(), graph.count)
    )
    row_offset = (
        f"pmod(xxhash64(query_id, own), {num_query_blocks}) * {num_node_blocks}"
    )
    col_offset = f"pmod(node, {num_node_blocks})"
    queries = asked.selectExpr(
        "*",
        f"explode(sequence({row_offset}, {row_offset} + {num_node_blocks - 1})) AS block",
    )
    nodes = graph.nodes.selectExpr(
        "*",
        f"explode(sequence({col_offset}, {num_query_blocks * num_node_blocks - 1}, {num_node_blocks})) AS block",
    )
    schema = "query_id long, own long, node long, score double"
    scored = map_cogroups(
        queries, nodes, "block", partial(_top_k_per_block, keep=keep), schema
    )
    rank = F.rank().over(Window.partitionBy("query_id", "own").orderBy(F.desc("score")))
    top_nodes = scored.withColumn("rank", rank).filter(F.col("rank") <= keep)
    return asked.join(top_nodes.drop("rank", "score"), ["query_id", "own"])


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top k rows by inner product for each of `queries` (vec_id, embedding), excluding its own id.

    Returns query_id, rank (1-based), vec_id and score, the exact inner product in double precision. Ties are broken by
    ascending vec_id. Queries that are not valid for indexing return no rows. Rows are deduplicated by id and vector,
    and an id with multiple vectors gets one ranking per vector. The measured recall is logged. Falls back to exact
    search if no beam width reaches the target recall.
    """
    graph = with_consecutive_nodes(graph)
    config = replace(config, beam=max(config.beam, 2 * k + 1))
    valid_queries = filter_valid_vectors(queries)
    prepared_queries = valid_queries.selectExpr(
        "vec_id AS query_id", "node AS own", "cast(vector AS array<double>) AS query"
    )
    start_nodes = graph.nodes.select(
        vector_hash("vector").alias("own"), F.col("node").alias("start")
    )
    prepared_queries = materialize(
        prepared_queries.filter(F.lit(graph.count > 0))
        .distinct()
        .join(start_nodes, "own", "left")
        .fillna({"start": -1})
    )
    sampled_queries = materialize(
        prepared_queries.orderBy(F.xxhash64("query_id", "own")).limit(
            config.checked_queries
        )
    )
    index = _build_sharded_index(graph)
    tune_on_sample = (
        prepared_queries.count() > _QUERIES_PER_TRIAL * config.checked_queries
    )
    results, config = _search_to_target_recall(
        index,
        sampled_queries if tune_on_sample else prepared_queries,
        sampled_queries,
        k,
        config,
    )
    if tune_on_sample and results is not None:
        discard(results)
        results, config = _search_to_target_recall(
            index, prepared_queries, sampled_queries, k, config
        )
    discard(sampled_queries, index.links, index.vectors)
    if results is None:
        results = _rescore_shortlists(
            graph,
            _build_exact_shortlists(graph, prepared_queries.select(*_QUERY), 2 * k + 1),
        )
    else:
        discard(prepared_queries)

    member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id", "own").orderBy(F.desc("score"), "vec_id")
    )
    return (
        results.join(
            graph.members.withColumn("place", member_rank).filter(
                F.col("place") <= k + 1
            ),
            "node",
        )
        .filter("vec_id <> query_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .orderBy("query_id", "rank")
    )
