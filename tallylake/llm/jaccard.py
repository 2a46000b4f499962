"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending frequency. Two sets that must overlap in o shingles share at least m of their first
size - o + m. Each set uses the m that minimizes the combined cost of probing prefixes and verifying candidates.

Candidate pairs are never materialized as rows. Sets that share prefix shingles are grouped into bounded blocks. Each
task compares a pair of blocks and returns only link counts and enough edges to preserve the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    search_sorted,
    mix64,
    counts_to_run_ids,
    concat_ranges,
    run_lengths,
    run_sums,
    to_blobs,
    to_lists,
)
from tallylake.llm.components import connected_components
from tallylake.llm.postings import HOT_KEY_THRESHOLD, Postings, find_shared_postings
from tallylake.llm.runtime import (
    broadcast_if_small,
    discard,
    choose_group_count,
    map_batches,
    map_groups,
    prepare_for_skew_join,
    materialize,
    total,
    wrap_row,
)
from tallylake.llm.words import Words, ngrams, text_bytes, text_slices

_MAX_MATCHES = 8
_SHINGLES_PER_GROUP = 2**20
_SHINGLES_PER_BLOCK = 2**19
_COLUMNS_PER_PRODUCT = 2048
# Up to this many blocks, an all-pairs comparison costs no more than finding a connected core first.
_BLOCKS_WITHOUT_CORE = 4


def _build_shingle_sets(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their count, and a hash that identifies the set."""
    words = Words.of(texts)
    padding = np.where(words.counts > 0, np.maximum(n - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0)
    shingles, counts = ngrams(hashes, words.counts + padding, n)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct = is_run_start(shingles, counts_to_run_ids(counts))
    shingles = shingles[distinct]
    sizes = run_sums(distinct.astype(np.int64), counts)
    return (
        shingles.view(np.int64),
        sizes,
        mix64(run_sums(shingles, sizes)).view(np.int64),
    )


def _assign_set_ids(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        _, sizes, set_ids = _build_shingle_sets(rows["text"], n)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "version": rows["version"],
                "set_id": set_ids,
                "size": sizes,
            }
        )


def _build_postings(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[Postings]:
    """Yield the shingle postings of each set, deduplicating identical sets within the task."""
    seen: set[int] = set()
    for rows in text_slices(batches):
        shingles, sizes, set_ids = _build_shingle_sets(rows["text"], n)
        unseen = np.zeros(len(sizes), bool)
        for row, set_id in enumerate(set_ids.tolist()):
            unseen[row] = set_id not in seen
            seen.add(set_id)
        yield {
            "key": shingles[np.repeat(unseen, sizes)],
            "owner": np.repeat(set_ids[unseen], sizes[unseen]),
        }


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def choose_matches(
    holders: np.ndarray, counts: np.ndarray, min_overlaps: np.ndarray
) -> np.ndarray:
    """Choose, for each set, the number of prefix shingles a candidate must share with it.

    `holders` contains the frequencies of each set's `counts` shingles in ascending order. The probe cost is the number
    of postings from other sets for the prefix shingles. Requiring m matches yields at most one candidate per m
    postings, and verifying a candidate costs a scan of the full set.
    """
    matches = np.arange(1, _MAX_MATCHES + 1)
    prefix_lengths = np.minimum(
        (counts - min_overlaps)[:, None] + matches, counts[:, None]
    )
    starts = counts_to_offsets(counts)[:-1, None]
    cumulative_postings = counts_to_offsets(holders - 1)
    probe_costs = (
        cumulative_postings[starts + prefix_lengths] - cumulative_postings[starts]
    )
    costs = probe_costs + probe_costs // matches * counts[:, None]
    return matches[
        np.argmin(np.where(matches <= min_overlaps[:, None], costs, np.inf), axis=1)
    ]


def _order_shingles_by_frequency(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each set's distinct shingles in frequency order, and the count per set.

    Sorting indices avoids making a sorted copy of the table.
    """
    order = pc.sort_indices(
        postings, [(name, "ascending") for name in ("set_id", "holders", "key")]
    ).to_numpy()
    new_set, new_key = (
        is_run_start(postings[name].to_numpy()[order]) for name in ("set_id", "key")
    )
    distinct = new_set | new_key
    return order[distinct], run_lengths(new_set[distinct])


def _order_sets(postings: pa.Table, percent: int) -> pa.Table:
    """Return one row per set with enough shared shingles to match, listing those shingles by ascending frequency.

    Shingles unique to a set sort first and cannot match, so only their count is kept.
    """
    rows, counts = _order_shingles_by_frequency(postings)
    first_rows = rows[counts_to_offsets(counts)[:-1]]
    overlaps = _min_overlap(postings["size"].to_numpy()[first_rows], percent)
    mask = counts >= overlaps
    rows, first_rows, counts, overlaps = (
        rows[np.repeat(mask, counts)],
        first_rows[mask],
        counts[mask],
        overlaps[mask],
    )
    matches = choose_matches(postings["holders"].to_numpy()[rows], counts, overlaps)
    keys = postings["key"].to_numpy()[rows]
    prefix_lengths = counts - overlaps + 1
    return pa.table(
        {
            **{
                name: postings[name].take(first_rows)
                for name in ("set_id", "size", "copies")
            },
            "shared": counts,
            "matches": matches,
            "prefix": to_lists(
                keys[concat_ranges(counts_to_offsets(counts)[:-1], prefix_lengths)],
                prefix_lengths,
            ),
            "shingles": to_blobs(keys, counts),
        }
    )


def _count_overlaps(
    shingles: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of every (left, right) pair, using the first `lengths` shingles of each set."""
    prefixes = [
        shingles[concat_ranges(starts[sets], lengths[sets])] for sets in (left, right)
    ]
    sorted_shingles = np.sort(np.concatenate(prefixes))
    duplicates = sorted_shingles[~is_run_start(sorted_shingles)]
    vocabulary = duplicates[is_run_start(duplicates)]
    coords = []
    for sets, values in zip((left, right), prefixes):
        columns, found = search_sorted(vocabulary, values)
        coords.append(
            (
                len(sets),
                counts_to_run_ids(lengths[sets])[found],
                *np.divmod(columns[found], _COLUMNS_PER_PRODUCT),
            )
        )
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for chunk in range(-(-len(vocabulary) // _COLUMNS_PER_PRODUCT)):
        indicators = []
        for num_rows, rows, chunks, columns in coords:
            indicators.append(
                np.zeros(
                    (num_rows, min(len(vocabulary), _COLUMNS_PER_PRODUCT)), np.float32
                )
            )
            indicators[-1][rows[chunks == chunk], columns[chunks == chunk]] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given `count` nodes and the edges (a, b)."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _join_blocks(sets: pa.Table, percent: int) -> pa.Table:
    """Join two blocks, or self-join one. Return the component root and neighbor count of each linked set."""
    set_ids, sizes, copies, matches = (
        sets[name].to_numpy() for name in ("set_id", "size", "copies", "matches")
    )
    left, right = (
        np.flatnonzero(sets["block"].to_numpy() == sets[side].to_numpy())
        for side in ("low", "high")
    )
    data, offsets = text_bytes(sets["shingles"])
    counts = np.diff(offsets) // 8
    count_overlaps = partial(_count_overlaps, data.view(np.int64), offsets[:-1] // 8)
    max_misses = counts - _min_overlap(sizes, percent)

    candidates = np.zeros((len(left), len(right)), bool)
    for required in np.unique(matches[left]):
        mask = matches[left] == required
        candidates[mask] = (
            count_overlaps(np.minimum(max_misses + required, counts), left[mask], right)
            >= required
        )
    if np.array_equal(left, right):
        candidates = np.triu(candidates, 1)

    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left = left[rows]
    right = right[columns]
    candidates = candidates[rows][:, columns]
    overlaps = count_overlaps(counts, left, right)
    a, b = np.nonzero(
        candidates
        & (100 * overlaps >= percent * (sizes[left, None] + sizes[right] - overlaps))
    )
    a, b = left[a], right[b]
    degrees = (
        np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
    ).astype(np.int64)
    links = pa.table(
        {
            "set_id": set_ids,
            "root": set_ids[_find_component_roots(len(sets), a, b)],
            "partners": degrees,
        }
    )
    return links.filter(degrees > 0)


def _build_ordered_sets(
    texts: DataFrame, sets: DataFrame, n: int, percent: int
) -> DataFrame:
    """Materialize the candidate sets in the format returned by `_order_sets`."""
    dtypes = {"key": np.int64, "owner": np.int64}
    raw_postings = materialize(
        find_shared_postings(
            texts, partial(_build_postings, n=n), dtypes, total(sets, "size")
        )
    )
    shared = raw_postings.withColumnRenamed("owner", "set_id")
    hot_keys = materialize(
        shared.filter(F.col("holders") == HOT_KEY_THRESHOLD)
        .groupBy("key")
        .agg(F.count("*").alias("crowd"))
    )
    candidates = materialize(
        shared.groupBy("set_id")
        .count()
        .join(sets, "set_id")
        .filter(f"100 * count >= {percent} * size")
    )
    group = F.pmod(
        "set_id",
        F.lit(
            choose_group_count(
                texts.sparkSession, total(candidates, "count"), _SHINGLES_PER_GROUP
            )
        ),
    )
    postings = (
        shared.join(
            broadcast_if_small(candidates.select("set_id", "size", "copies"), 32),
            "set_id",
        )
        .join(broadcast_if_small(hot_keys, 24), "key", "left")
        .select(
            group.alias("group"),
            "set_id",
            "size",
            "copies",
            "key",
            F.expr("coalesce(crowd, holders) AS holders"),
        )
    )
    schema = "set_id long, size long, copies long, shared long, matches long, prefix array<long>, shingles binary"
    ordered = materialize(
        map_groups(postings, ["group"], partial(_order_sets, percent=percent), schema)
    )
    discard(raw_postings, hot_keys, candidates)
    return ordered


def _assign_leaders(ordered: DataFrame) -> DataFrame:
    """Return (set_id, size, leader), where the leader is the smallest set_id with a prefix shingle in common.

    A set can be its own leader. Sets that share no prefix shingle with another set are omitted.
    """
    prefixes = ordered.select("set_id", "size", F.explode("prefix").alias("key"))
    min_ids = (
        prefixes.groupBy("key")
        .agg(F.min("set_id").alias("first"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    return (
        prefixes.join(prepare_for_skew_join(min_ids), "key")
        .groupBy("set_id", "size")
        .agg(F.min("first").alias("leader"))
    )


def _with_block_counts(
    clusters: DataFrame, keys: list[str], sets_per_block: int
) -> DataFrame:
    """Add a `parts` column with the number of blocks needed for each group of sets with the same `keys`."""
    num_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("size") / _SHINGLES_PER_BLOCK)
    )
    block_counts = materialize(
        clusters.groupBy(keys).agg(num_blocks.alias("parts")).filter("parts > 1")
    )
    return clusters.join(broadcast_if_small(block_counts, 32), keys, "left").fillna(
        1, "parts"
    )


def _compared(meetings: DataFrame, percent: int) -> DataFrame:
    """Compare the sets in each block pair and materialize the result as (set_id, root, partners).

    Each row of `meetings` holds a set, its own `block`, and the `other` block to compare it against.
    """
    block_pairs = meetings.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    join_fn = partial(_join_blocks, percent=percent)
    schema = "set_id long, root long, partners long"
    return materialize(
        map_groups(
            block_pairs.drop("prefix", "other"), ["low", "high"], join_fn, schema
        )
    )


def _find_connected_cores(
    ordered: DataFrame, clusters: DataFrame, percent: int, sets_per_block: int
) -> DataFrame:
    """Return (set_id, core) for connected groups found in linear time within large candidate clusters.

    Each large cluster is partitioned into blocks by two independent hashes, and each block is only self-joined.
    """
    large = _with_block_counts(clusters, ["leader"], sets_per_block).filter(
        F.col("parts") > _BLOCKS_WITHOUT_CORE
    )
    if large.isEmpty():
        return clusters.selectExpr("set_id", "leader AS core").limit(0)
    block_ids = (
        F.xxhash64(
            "leader", F.lit(salt), F.pmod(F.xxhash64("set_id", F.lit(salt)), "parts")
        )
        for salt in (1, 2)
    )
    blocks = large.select(
        "set_id", F.explode(F.array(*block_ids)).alias("block")
    ).withColumn("other", F.col("block"))
    components = connected_components(
        _compared(ordered.join(blocks, "set_id"), percent).select("set_id", "root")
    )
    cores = materialize(
        components.groupBy("component")
        .count()
        .filter(F.col("count") >= sets_per_block)
        .select("component")
    )
    members = components.join(broadcast_if_small(cores, 16), "component").select(
        "node", "component"
    )
    return members.union(cores.select("component", "component")).toDF("set_id", "core")


def _find_links(
    ordered: DataFrame, clusters: DataFrame, percent: int, sets_per_block: int
) -> DataFrame:
    """Return all links in the format of `_compared`, except those between sets with the same nonzero `core`.

    Positional filtering compares a set only against blocks that contain one of its prefix shingles early enough to
    reach the overlap required by the set sizes.
    """
    sized = _with_block_counts(clusters, ["leader", "core"], sets_per_block)
    blocks = materialize(
        sized.selectExpr(
            "set_id", "core", "xxhash64(leader, core, pmod(set_id, parts)) AS block"
        )
    )
    sets = ordered.join(broadcast_if_small(blocks, 32), "set_id")
    prefixes = sets.selectExpr(
        "set_id",
        "size",
        "shared",
        "core",
        "block",
        "posexplode(prefix) AS (place, key)",
    )
    prefix_index = prefixes.groupBy(
        "key", F.col("core").alias("other_core"), F.col("block").alias("other")
    )
    prefix_index = materialize(prefix_index.agg(F.min("size").alias("least")))
    candidates = (
        prefixes.join(
            prepare_for_skew_join(prefix_index.select("key", "other_core").distinct()),
            "key",
        )
        .filter("core = 0 OR core <> other_core")
        .join(prefix_index, ["key", "other_core"])
        .filter(f"{100 + percent} * (shared - place) >= {percent} * (size + least)")
    )
    links = _compared(
        sets.drop("core").join(
            candidates.select("set_id", "other").distinct(), "set_id"
        ),
        percent,
    )
    discard(blocks, prefix_index)
    return links


def _text_version() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def _label_components(
    docs: DataFrame, n: int, percent: int, sets_per_block: int, count_links: bool
) -> DataFrame:
    """Return doc_id, version (a hash of the text), size, component and n_links for each row.

    If `count_links` is false, n_links only indicates whether the row has any links.
    """
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive and percent from 1 to 100")
    texts = docs.select(
        F.col("doc_id").cast("long"), _text_version(), F.col("text").cast("string")
    )
    doc_sets = materialize(
        map_batches(
            texts,
            partial(_assign_set_ids, n=n),
            "doc_id long, version long, set_id long, size long",
        )
    )
    sets = materialize(
        doc_sets.filter("size > 0")
        .groupBy("set_id", "size")
        .agg(F.count("*").alias("copies"))
    )
    ordered = _build_ordered_sets(texts.select("text"), sets, n, percent)
    clusters = materialize(_assign_leaders(ordered))
    if count_links:
        links = matches = _find_links(
            ordered, clusters.withColumn("core", F.lit(0)), percent, sets_per_block
        )
    else:
        cores = _find_connected_cores(ordered, clusters, percent, sets_per_block)
        matches = _find_links(
            ordered,
            clusters.join(cores, "set_id", "left").fillna(0, "core"),
            percent,
            sets_per_block,
        )
        links = matches.union(cores.withColumn("partners", F.lit(1)))
    components = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    degrees = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    labels = sets.join(components, "set_id", "left").join(degrees, "set_id", "left")
    labels = labels.selectExpr(
        "set_id",
        "nvl(component, set_id) component",
        "copies - 1 + nvl(partners, 0) n_links",
    )
    # Spark applies skew join optimization only if both sides are shuffled solely for that join.
    labels = materialize(labels)
    labelled = materialize(
        doc_sets.join(labels, "set_id", "left").drop("set_id").fillna(0, "n_links")
    )
    discard(doc_sets, sets, ordered, clusters, matches, labels)
    return labelled


def jaccard_groups(
    docs: DataFrame,
    n: int = 5,
    percent: int = 80,
    sets_per_block: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Group documents (doc_id, text) whose n-word shingle sets have a Jaccard similarity of at least `percent`%.

    Two rows are linked if they meet the threshold. Returns for each input row: doc_id; n_shingles; component_id, the
    smallest doc_id in its connected component; and n_links, the number of other rows linked to it. There are no false
    negatives. Shingles and sets are compared by 64-bit hashes. `sets_per_block` limits task size and does not affect
    the result.

    Exact duplicates cost the same as a single text. Counting the links among g distinct near-duplicates requires
    comparing (g / sets_per_block)^2 block pairs. If `count_links` is false, n_links is omitted and comparisons between
    already connected sets are skipped.

    ASCII letters are lowercased. A text with fewer than n words forms one shingle. A null text, or one without words,
    has no shingles and no links. Duplicate rows link to each other. A row with a null id is linked normally but never
    supplies the component_id. Other columns are ignored.
    """
    labelled = _label_components(docs, n, percent, sets_per_block, count_links)
    min_ids = materialize(
        labelled.filter("n_links > 0")
        .groupBy("component")
        .agg(F.min("doc_id").alias("first_id"))
    )
    joined = labelled.join(broadcast_if_small(min_ids, 24), "component", "left")
    groups = joined.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "nvl(first_id, doc_id) AS component_id",
        "n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_jaccard_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, sets_per_block: int = 1024
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per `jaccard_groups` group: the one with the smallest doc_id.

    All columns are preserved. Null ids sort last, and ties are broken arbitrarily but deterministically. Texts without
    words belong to no group and are always kept.
    """
    linked = _label_components(
        docs, n, percent, sets_per_block, count_links=False
    ).filter("n_links > 0")
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "version")
    representatives = materialize(
        linked.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    duplicate_keys = materialize(
        linked.join(broadcast_if_small(representatives, 56), "component")
        .groupBy(F.xxhash64("version", "doc_id").alias("identity"))
        .agg(
            F.bool_or(sort_key == F.col("first")).alias("chosen"),
            F.count("*").alias("rows"),
        )
        .filter("NOT chosen OR rows > 1")
    )
    join_key = F.xxhash64(_text_version(), F.col("doc_id").cast("long"))
    rows = docs.select(wrap_row(), join_key.alias("identity"))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys.select("identity"), 16),
        "identity",
        "left_anti",
    )
    if not (tied_keys := duplicate_keys.filter("chosen").select("identity")).isEmpty():
        rank = F.row_number().over(
            Window.partitionBy("identity").orderBy(F.to_json("row"))
        )
        tied_rows = rows.join(
            broadcast_if_small(tied_keys, 16), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.withColumn("rank", rank).filter("rank = 1").drop("rank")
        )
    return deduplicated.select("row.*")
