"""Build an approximate nearest neighbour graph with NN-descent, which searches the neighbours of each neighbour.

Each iteration joins every node's candidate pool (its neighbours and nearest reverse neighbours) with their vectors.
Pairs within a pool become candidate edges, and every node keeps its top-scoring edges. Pools are processed in blocks,
so each vector is shuffled once per block, and pool size is bounded even for hub nodes. For the shuffle, vectors are
quantized to one byte per component and edges are serialized into one binary value per source shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    distinct,
    descending_sort_keys,
    from_blobs,
    from_lists,
    stable_argsort,
    concat_ranges,
    run_lengths,
    to_lists,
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
    MESSAGES,
    SHARDS,
    repartition_by_block,
    concat_replies,
    serialize_arrays,
    query_shards,
    build_requests,
    deserialize_arrays,
)
from tallylake.session import create_small_dataframe
from tallylake.sizing import MIB

_EDGE_SCHEMA = "shard long, edges binary"
_GRAPH_SCHEMA = f"{_EDGE_SCHEMA}, bars binary, fresh long"
_NODES_PER_SHARD = 1024
_NODES_PER_NUMBERING = 2**18
_POOLS_PER_PRODUCT = 32
_MAX_WAITING_EDGES = 2**19
_VECTOR_BYTES_PER_BLOCK = 128 * MIB
_PAIRS_PER_BLOCK = 2**27
_NUM_SHORTCUTS = 4
# A node is a hub if its edge count in a single batch exceeds this multiple of the maximum degree.
_HUB_DEGREE_FACTOR = 4
# Each node is in eight random pools. The first two set a score threshold that prunes most candidates from the rest.
_RANDOM_DRAWS = range(2), range(2, 8)
# Most pairs in a random pool become candidate edges, so their block size is reduced by this factor.
_RANDOM_BLOCK_DIVISOR = 32
# Clipping relative magnitudes to this factor keeps all inner products within the float32 range.
_LENGTH_RANGE = 1e15


@dataclass(frozen=True)
class NeighbourGraph:
    """A vector index backed by materialized DataFrames.

    `nodes` holds the `count` distinct vectors as (node, vector), `members` maps nodes to input rows as (node, vec_id),
    and `links` holds the adjacency lists used for search as (node, neighbours). If `consecutive` is true, node IDs are
    contiguous and start at 0.
    """

    nodes: DataFrame
    members: DataFrame
    links: DataFrame
    count: int
    consecutive: bool = False


@dataclass(frozen=True)
class _DescentLayout:
    """Size parameters shared by all NN-descent tasks. `unit` is the magnitude of a typical vector."""

    count: int
    width: int
    unit: float
    degree: int
    shard_size: int

    @property
    def edge(self) -> np.dtype:
        """The edge dtype. `place` is the source's index in its shard; `fresh` means not yet used in an iteration."""
        return np.dtype(
            [
                ("place", "u2"),
                ("target", node_dtype(self.count)),
                ("score", "f4"),
                ("fresh", "?"),
            ]
        )

    def nodes_of(self, shard: int) -> np.ndarray:
        return np.arange(
            shard * self.shard_size, min((shard + 1) * self.shard_size, self.count)
        )


def node_dtype(count: int) -> np.dtype:
    """Return an integer dtype wide enough for node IDs up to `count`."""
    return np.dtype(np.int32 if count < 2**31 else np.int64)


def vector_hash(column: str) -> Column:
    """Hash a vector column, casting to double so that equal vectors have the same hash."""
    return F.xxhash64(F.col(column).cast("array<double>"))


def max_abs_component(column: str) -> Column:
    """Return the largest absolute component of a vector."""
    return F.greatest(
        F.array_max(column).cast("double"), -F.array_min(column).cast("double")
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, vector, node) for rows with a non-null ID and a finite, non-zero embedding."""
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    node = vector_hash("embedding")
    return valid.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        node.alias("node"),
    )


def as_matrices(
    *columns: pa.Array | pa.ChunkedArray, width: int = 0
) -> list[np.ndarray]:
    """Convert vector columns to float64 matrices, zero-padded to a common width of at least `width`."""
    flattened = [from_lists(column) for column in columns]
    positions = np.arange(max(counts.max(initial=width) for _, counts in flattened))
    matrices = [np.zeros((len(counts), len(positions))) for _, counts in flattened]
    for matrix, (values, counts) in zip(matrices, flattened):
        matrix[positions < counts[:, None]] = values
    return matrices


def _assign_node_numbers(nodes: DataFrame, count: int) -> DataFrame:
    """Return a materialized (node, number) mapping of distinct nodes to consecutive IDs from 0, in random order."""
    num_groups = choose_group_count(nodes.sparkSession, count, _NODES_PER_NUMBERING)
    grouped = nodes.select(
        "node", F.pmod(F.xxhash64("node"), F.lit(num_groups)).alias("part")
    )
    sizes = dict(grouped.groupBy("part").count().orderBy("part").collect())
    offsets = create_small_dataframe(
        nodes.sparkSession,
        zip(sizes, accumulate(sizes.values(), initial=0)),
        "part long, first long",
    )
    node_id = (
        F.col("first")
        + F.row_number().over(Window.partitionBy("part").orderBy("node"))
        - 1
    )
    return materialize(
        grouped.join(offsets, "part").select("node", node_id.alias("number"))
    )


def _renumber_nodes(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    other_columns = [name for name in df.columns if name != "node"]
    return materialize(
        df.join(id_mapping, "node").select(
            F.col("number").alias("node"), *other_columns
        )
    )


def with_consecutive_nodes(graph: NeighbourGraph) -> NeighbourGraph:
    """Return the graph with consecutive node IDs, assigned the same way as in `build_graph`."""
    if graph.consecutive:
        return graph
    id_mapping = _assign_node_numbers(graph.nodes, graph.count)
    edges = graph.links.select("node", F.explode("neighbours").alias("to")).join(
        id_mapping.toDF("to", "target"), "to"
    )
    with_self_loops = edges.select("node", "target").union(id_mapping)
    links = with_self_loops.groupBy("node").agg(
        F.collect_set("target").alias("neighbours")
    )
    tables = [
        _renumber_nodes(df, id_mapping) for df in (graph.nodes, graph.members, links)
    ]
    discard(id_mapping)
    return NeighbourGraph(*tables, graph.count, consecutive=True)


def _quantize_vectors(nodes: pa.Table, layout: _DescentLayout) -> pa.Table:
    """Quantize a shard's vectors to int8, each with a scale that preserves its inner product with the original."""
    (vectors,) = as_matrices(nodes.sort_by("node")["vector"], width=layout.width)
    max_abs = np.abs(vectors).max(axis=1)
    vectors /= max_abs[:, None]
    codes = np.rint(127 * vectors)
    scales = (vectors * vectors).sum(axis=1) / (vectors * codes).sum(axis=1)
    scales *= np.clip(max_abs / layout.unit, 1 / _LENGTH_RANGE, _LENGTH_RANGE)
    return pa.table(
        {
            "shard": nodes["shard"][:1],
            "data": [
                serialize_arrays(codes.astype(np.int8), scales.astype(np.float32))
            ],
        }
    )


def _deduplicate_edges(edges: np.ndarray, layout: _DescentLayout) -> np.ndarray:
    """Deduplicate a shard's edges and sort them by source. An edge stays fresh only if all its duplicates are fresh."""
    edge_keys = edges["place"].astype(np.int64) * layout.count + edges["target"]
    order = stable_argsort(2 * edge_keys + edges["fresh"])
    return edges.take(order[is_run_start(edge_keys[order])])


def _top_edges_per_source(edges: np.ndarray, degree: int) -> np.ndarray:
    """Return the top `degree` edges for each source, by descending score."""
    order = stable_argsort(
        edges["place"].astype(np.int64) << 32
        | descending_sort_keys(edges["score"].copy())
    )
    counts = np.bincount(edges["place"])
    return edges.take(
        order[concat_ranges(counts_to_offsets(counts)[:-1], np.minimum(counts, degree))]
    )


def _partition_edges(
    layout: _DescentLayout, sources: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Serialize edges into one row per source shard. Shards containing a hub keep only the top edges per source."""
    order = stable_argsort(sources)
    edges = np.empty(len(sources), layout.edge)
    sources = sources[order]
    hub_degree = _HUB_DEGREE_FACTOR * layout.degree
    shards = sources // layout.shard_size
    edges["place"] = sources - shards * layout.shard_size
    for name, values in columns.items():
        edges[name] = values[order]
    hub_shards = set(
        distinct(
            shards[hub_degree:][sources[hub_degree:] == sources[:-hub_degree]]
        ).tolist()
    )
    starts = np.flatnonzero(is_run_start(shards))
    blobs = [
        (
            _top_edges_per_source(_deduplicate_edges(part, layout), layout.degree)
            if shard in hub_shards
            else part
        ).tobytes()
        for shard, part in zip(shards[starts].tolist(), np.split(edges, starts[1:]))
    ]
    return pa.table(
        {
            "shard": shards[starts].astype(np.int64),
            "edges": pa.array(blobs, pa.binary()),
        }
    )


def _merge_edges(lists: pa.Table, layout: _DescentLayout) -> pa.Table:
    """Merge a shard's edge lists into its top edges and the score thresholds (`bars`) new neighbours must exceed."""
    edges, counts = from_blobs(lists["edges"], layout.edge)
    edges = edges.view(np.uint8).copy().view(layout.edge)
    edges["fresh"] &= ~np.repeat(lists["used"].to_numpy(), counts)
    top_edges = _top_edges_per_source(_deduplicate_edges(edges, layout), layout.degree)
    shard = lists["shard"][0].as_py()
    counts = np.bincount(top_edges["place"], minlength=layout.shard_size)
    thresholds = np.full(len(counts), -np.inf, np.float32)
    is_full = counts == layout.degree
    thresholds[is_full] = top_edges["score"][np.cumsum(counts)[is_full] - 1]
    return pa.table(
        {
            "shard": [shard],
            "edges": [top_edges.tobytes()],
            "bars": [serialize_arrays(thresholds)],
            "fresh": [top_edges["fresh"].sum()],
        }
    )


def _reverse_edges(
    batches: Iterator[pa.RecordBatch], layout: _DescentLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges, counts = from_blobs(batch["edges"], layout.edge)
        sources = (
            np.repeat(batch["shard"].to_numpy() * layout.shard_size, counts)
            + edges["place"]
        )
        reversed_edges = _partition_edges(
            layout,
            edges["target"],
            target=sources,
            score=edges["score"],
            fresh=edges["fresh"],
        )
        yield from reversed_edges.to_batches()


def _with_reverse_edges(graph: DataFrame, layout: _DescentLayout) -> DataFrame:
    """Return (shard, edges, kind) with each shard's outgoing edges and reversed incoming edges."""
    forward = graph.select("shard", "edges")
    backward = map_batches(
        forward, partial(_reverse_edges, layout=layout), _EDGE_SCHEMA
    )
    return forward.withColumn("kind", F.lit("out")).union(
        backward.withColumn("kind", F.lit("in"))
    )


def _decode_edges(lists: pa.Table, kind: str, layout: _DescentLayout) -> np.ndarray:
    return from_blobs(
        lists["edges"].filter(lists["kind"].to_numpy() == kind), layout.edge
    )[0]


def _select_pool_edges(lists: pa.Table, layout: _DescentLayout) -> list[np.ndarray]:
    """Return the edges from a shard's nodes to their neighbours and to their nearest reverse neighbours."""
    return [
        _decode_edges(lists, "out", layout),
        _top_edges_per_source(
            _deduplicate_edges(_decode_edges(lists, "in", layout), layout),
            layout.degree,
        ),
    ]


def _build_neighbour_pools(lists: pa.Table, layout: _DescentLayout) -> pa.Table:
    """Build a shard's candidate pools, serialized as pool sizes, member IDs and fresh flags."""
    edges = _deduplicate_edges(
        np.concatenate(_select_pool_edges(lists, layout)), layout
    )
    pools = serialize_arrays(
        run_lengths(is_run_start(edges["place"])),
        edges["target"].copy(),
        edges["fresh"].copy(),
    )
    return pa.table({"shard": lists["shard"][:1], "data": [pools]})


def _build_sampled_pools(seats: pa.Table, layout: _DescentLayout) -> pa.Table:
    """Build a shard's candidate pools from the (pool, node) assignments in `seats`."""
    pools = seats["pool"].to_numpy()
    members = seats["node"].to_numpy().astype(node_dtype(layout.count))
    order = stable_argsort((pools - pools.min()) * layout.count + members)
    data = serialize_arrays(
        run_lengths(is_run_start(pools[order])),
        members[order],
        np.ones(len(order), bool),
    )
    return pa.table({"shard": seats["shard"][:1], "data": [data]})


def _request_pool_members(pools: pa.Table, layout: _DescentLayout) -> pa.Table:
    return build_requests(
        pools["block"][0].as_py(), distinct(concat_replies(pools)[1]), layout.shard_size
    )


def _lookup_pool_members(
    codes: np.ndarray, scales: np.ndarray, bars: np.ndarray, places: np.ndarray
) -> list[np.ndarray]:
    return [array.take(places, axis=0) for array in (codes, scales, bars)]


def _propose_edges(pools: pa.Table, held: pa.Table, layout: _DescentLayout) -> pa.Table:
    """Emit candidate edges for pairs in a pool that include a fresh member and score above the source's threshold."""
    sizes, members, fresh = concat_replies(pools)
    if not len(members):
        return _partition_edges(layout, members)
    codes, scales, thresholds = concat_replies(held)
    order = stable_argsort(members)
    member_indices = np.empty(len(members), np.int32)
    is_first = is_run_start(members[order])
    nodes, member_indices[order] = members[order[is_first]], np.cumsum(is_first) - 1
    valid_mask = np.arange(sizes.max()) < sizes[:, None]
    padded_indices = np.zeros(valid_mask.shape, np.int32)
    fresh_mask = np.zeros(valid_mask.shape, bool)
    padded_indices[valid_mask], fresh_mask[valid_mask] = member_indices, fresh

    size_order = stable_argsort(sizes)
    candidates = []
    buffer = []
    num_buffered = 0
    for start in range(0, len(sizes), _POOLS_PER_PRODUCT):
        pool_batch = size_order[start : start + _POOLS_PER_PRODUCT]
        size = int(sizes[pool_batch[-1]])
        indices, is_valid, is_fresh = (
            array[pool_batch, :size]
            for array in (padded_indices, valid_mask, fresh_mask)
        )
        vectors = codes.take(indices, axis=0).astype(np.float32)
        # Padding scores NaN, so it never exceeds a threshold.
        vectors *= np.where(is_valid, scales[indices], np.nan)[:, :, None]
        scores = vectors @ vectors.copy().transpose(0, 2, 1)
        scores[:, np.arange(size), np.arange(size)] = np.nan
        pairs = np.flatnonzero(scores > thresholds[indices][:, :, None])
        src = pairs // size
        dst = pairs - src * size + src // size * size
        selected = np.flatnonzero(is_fresh.take(src) | is_fresh.take(dst))
        node_ids = nodes[indices]
        buffer.append(
            (
                node_ids.take(src[selected]),
                node_ids.take(dst[selected]),
                scores.take(pairs[selected]),
            )
        )
        num_buffered += len(selected)
        if num_buffered >= _MAX_WAITING_EDGES or start + _POOLS_PER_PRODUCT >= len(
            sizes
        ):
            sources, targets, edge_scores = map(np.concatenate, zip(*buffer))
            candidates.append(
                _partition_edges(
                    layout,
                    sources,
                    target=targets,
                    score=edge_scores,
                    fresh=np.ones(num_buffered, bool),
                )
            )
            buffer, num_buffered = [], 0
    return pa.concat_tables(candidates)


def _refine_graph(
    graph: DataFrame,
    pools: DataFrame,
    codes: DataFrame,
    layout: _DescentLayout,
    num_blocks: int,
    used: bool,
) -> DataFrame:
    """Merge candidate edges from all pools into the graph.

    Set `used` if the pools were built from the graph's edges, to mark those edges as no longer fresh.
    """
    pools = repartition_by_block(
        pools.withColumn("block", (F.col("shard") % num_blocks).cast("int")), num_blocks
    )
    requests = map_groups(
        pools, ["block"], partial(_request_pool_members, layout=layout), MESSAGES
    )
    shards = codes.join(graph.select("shard", "bars"), "shard").select(
        "shard", F.concat("data", "bars").alias("data")
    )
    replies = repartition_by_block(
        query_shards(shards, requests, _lookup_pool_members, num_blocks), num_blocks
    )
    candidates = map_cogroups(
        pools, replies, "block", partial(_propose_edges, layout=layout), _EDGE_SCHEMA
    )
    edge_lists = graph.select("shard", "edges", F.lit(used).alias("used")).union(
        candidates.withColumn("used", F.lit(False))
    )
    return materialize(
        map_groups(
            edge_lists, ["shard"], partial(_merge_edges, layout=layout), _GRAPH_SCHEMA
        )
    )


def _build_links(lists: pa.Table, layout: _DescentLayout) -> pa.Table:
    """Link each node to itself and its pool, keeping a few near-random edges so that a search can leave a cluster."""
    nodes = layout.nodes_of(lists["shard"][0].as_py())
    initial_edges = _decode_edges(lists, "first", layout).copy()
    self_loops = np.zeros(len(nodes), layout.edge)
    self_loops["place"], self_loops["target"], initial_edges["score"] = (
        np.arange(len(nodes)),
        nodes,
        -initial_edges["score"],
    )
    edges = _deduplicate_edges(
        np.concatenate(
            [
                *_select_pool_edges(lists, layout),
                _top_edges_per_source(initial_edges, _NUM_SHORTCUTS),
                self_loops,
            ]
        ),
        layout,
    )
    neighbours = to_lists(edges["target"].astype(np.int64), np.bincount(edges["place"]))
    return pa.table({"node": nodes, "neighbours": neighbours})


def _run_nn_descent(
    nodes: DataFrame,
    layout: _DescentLayout,
    max_iterations: int,
    convergence_ratio: float,
) -> DataFrame:
    """Run NN-descent on consecutively numbered nodes and return the materialized adjacency lists."""
    spark = nodes.sparkSession
    count = layout.count
    pool_size = 2 * layout.degree
    sharded = nodes.withColumn("shard", F.expr(f"node DIV {layout.shard_size}"))
    codes = materialize(
        map_groups(
            sharded, ["shard"], partial(_quantize_vectors, layout=layout), SHARDS
        )
    )
    pools_per_block = max(
        min(
            _VECTOR_BYTES_PER_BLOCK // (pool_size * layout.width),
            _PAIRS_PER_BLOCK // pool_size**2,
        ),
        1,
    )

    initial_thresholds = serialize_arrays(
        np.full(layout.shard_size, -np.inf, np.float32)
    )
    graph = codes.select(
        "shard", F.lit(b"").alias("edges"), F.lit(initial_thresholds).alias("bars")
    )
    seed_graphs = []
    num_pools = max(math.ceil(count / pool_size), 1)
    for draws in _RANDOM_DRAWS:
        num_blocks = choose_group_count(
            spark, _RANDOM_BLOCK_DIVISOR * len(draws) * num_pools, pools_per_block
        )
        pool_ids = [
            F.pmod(F.xxhash64("node", F.lit(draw)), num_pools) + draw * num_pools
            for draw in draws
        ]
        assignments = nodes.select(F.explode(F.array(pool_ids)).alias("pool"), "node")
        assignments = assignments.withColumn(
            "shard",
            F.expr(f"pool DIV {math.ceil(len(draws) * num_pools / num_blocks)}"),
        )
        pools = map_groups(
            assignments, ["shard"], partial(_build_sampled_pools, layout=layout), SHARDS
        )
        seed_graphs.append(
            graph := _refine_graph(graph, pools, codes, layout, num_blocks, used=False)
        )

    initial_graph = graph
    num_blocks = choose_group_count(spark, count, pools_per_block)
    for _ in range(max_iterations):
        if total(graph, "fresh") <= (1 - convergence_ratio) * count * min(
            layout.degree, count
        ):
            break
        pools = map_groups(
            _with_reverse_edges(graph, layout),
            ["shard"],
            partial(_build_neighbour_pools, layout=layout),
            SHARDS,
        )
        graph, previous_graph = (
            _refine_graph(graph, pools, codes, layout, num_blocks, used=True),
            graph,
        )
        if previous_graph is not initial_graph:
            discard(previous_graph)

    edge_lists = _with_reverse_edges(graph, layout).union(
        initial_graph.select("shard", "edges", F.lit("first"))
    )
    links = materialize(
        map_groups(
            edge_lists,
            ["shard"],
            partial(_build_links, layout=layout),
            "node long, neighbours array<long>",
        )
    )
    discard(codes, *{*seed_graphs, graph})
    return links


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_iterations: int = 12,
    convergence_ratio: float = 0.9,
) -> NeighbourGraph:
    """Build an inner-product nearest neighbour index over `vectors` (vec_id, embedding).

    Stops early once the fraction of edges unchanged by an iteration reaches `convergence_ratio`. Identical vectors are
    deduplicated into one node so that they do not displace other neighbours. Rows are skipped if the ID is null, or if
    the vector is null, all zeros or contains a null or non-finite value. Shorter vectors are zero-padded. Other
    columns are ignored.
    """
    valid = materialize(filter_valid_vectors(vectors))
    aggregates = (
        F.count_distinct("node"),
        F.max(F.size("vector")),
        F.avg(F.floor(F.log2(max_abs_component("vector")))),
    )
    count, width, exponent = valid.agg(*aggregates).first()
    id_mapping = _assign_node_numbers(valid.select("node").distinct(), count)
    members = _renumber_nodes(valid.select("node", "vec_id").distinct(), id_mapping)
    nodes = _renumber_nodes(
        valid.select("node", "vector").dropDuplicates(["node"]), id_mapping
    )
    discard(valid, id_mapping)
    layout = _DescentLayout(
        count,
        width or 1,
        2.0 ** min(round(exponent or 0), 1023),
        degree,
        _NODES_PER_SHARD,
    )
    return NeighbourGraph(
        nodes,
        members,
        _run_nn_descent(nodes, layout, max_iterations, convergence_ratio),
        count,
        consecutive=True,
    )
