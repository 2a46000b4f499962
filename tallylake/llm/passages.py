"""Find and remove passages that are exact or near duplicates of text in an earlier document.

For a given hash function, the Cartesian tree of a text's shingle hashes has one node per shingle, spanning the range
in which that hash is the minimum. Every subsequence of the range that contains the shingle has the same MinHash, so
one compact window represents them all, and only about 1 in 23 windows is wide enough for a passage. Windows are joined
on their signatures, and a passage is verified when enough hash functions agree on the same earlier document.

Each window is first joined to the earliest document with its signature, which resolves most duplicates. Unresolved
excerpts are compared with the other documents in rounds, until they are matched or no viable candidate remains.
Similar excerpts are grouped into blocks and each source is shuffled to a block once, which avoids a row per pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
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
)
from tallylake.llm.postings import HOT_KEY_THRESHOLD, Postings, find_shared_postings
from tallylake.llm.runtime import (
    broadcast_if_small,
    discard,
    choose_group_count,
    map_batches,
    map_cogroups,
    map_groups,
    prepare_for_skew_join,
    materialize,
    total,
)
from tallylake.llm.words import Words, combine, ngrams, text_bytes, text_slices

# A window's passages start between `before` and `before - starts + 1` shingles before its centre.
_WINDOW_DTYPES = {
    "key": np.int64,
    "owner": np.int64,
    "centre": np.int32,
    "before": np.int16,
    "starts": np.int16,
}
_SHINGLE_POSTING_DTYPES = {
    "key": np.int64,
    "owner": np.int64,
    "start": np.int32,
    "end": np.int32,
}
_MATCH_COLUMNS = [
    "doc_id",
    "version",
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "similarity",
]
_VERIFIED_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _MATCH_COLUMNS[:-1]),
        "similarity double",
        "exact boolean",
    ]
)
# Flags that a span or verified match sets on the minimum-length passages it contains.
_SPAN_PREDICATES = {
    "common": "kind = 'common'",
    "echo": "kind = 'echo'",
    "verified": "exact IS NOT NULL",
    "exact": "exact",
}
_WINDOWS_PER_GROUP = 2**19
_SHINGLES_PER_BLOCK = 2**19
_SHINGLES_PER_SHARE = 2**20
_SHINGLES_PER_SCREENING = 2**16
# The number of postings searched per shingle grows by this factor each round.
_GROWTH_FACTOR = 32
_INITIAL_TRIES = 8
# Multiplying by this odd number modulo 2^32 scrambles positions, and multiplying by its inverse restores them.
_HASH_MULTIPLIER = 0x9E3779B1
_UNSCRAMBLE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW = 2**32 - 1


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: a duplicate has at least `min_words` words and `percent`% similarity over `n`-word shingles.

    A passage is a near-duplicate candidate if at least `agreeing` of its `hashes` MinHashes match earlier documents.
    """

    min_words: int = 50
    n: int = 5
    percent: int = 80
    hashes: int = 8
    agreeing: int = 4

    def __post_init__(self):
        if not (
            1 <= self.n <= self.min_words < 2**15 and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "n must be from 1 to min_words, which is below 32768, and agreeing from 1 to hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.n + 1


def compact_windows(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return (text, left, centre, right) for the nodes spanning at least `width` in each text's Cartesian tree.

    `counts` gives the number of consecutive hashes per text. Only their upper 32 bits are compared, and a node spans
    [left, right) of its text. Trees are built top-down, one level at a time. Ties are broken by a scrambled position,
    which keeps the tree of a repetitive text shallow.
    """
    offsets = counts_to_offsets(counts)
    sort_keys = np.append(
        hashes.view(np.int64) & ~_LOW
        | concat_ranges(0, counts) * _HASH_MULTIPLIER & _LOW,
        0,
    )
    text_ids = np.arange(len(counts))
    spans = np.column_stack((np.zeros_like(counts), counts))
    levels = [np.zeros((4, 0), np.int64)]
    while (wide_enough := spans[:, 1] - spans[:, 0] >= width).any():
        text_ids = text_ids[wide_enough]
        spans = spans[wide_enough]
        centres = (
            np.minimum.reduceat(sort_keys, (spans + offsets[text_ids, None]).ravel())[
                ::2
            ]
            * _UNSCRAMBLE
            & _LOW
        )
        levels.append(np.stack((text_ids, spans[:, 0], centres, spans[:, 1])))
        text_ids = np.repeat(text_ids, 2)
        spans = np.column_stack(
            (spans[:, 0], centres, centres + 1, spans[:, 1])
        ).reshape(-1, 2)
    return tuple(np.concatenate(levels, axis=1))


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return ngrams(words.hashes(), words.counts, n)


def _windows(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[Postings]:
    multipliers = mix64(np.arange(matching.hashes)) | np.uint64(1)
    for batch in text_slices(batches):
        shingles, counts = _hash_shingles(batch["text"], matching.n)
        windows_per_hash = []
        for hashes in (shingles * multiplier for multiplier in multipliers):
            text_ids, lefts, centres, rights = compact_windows(
                hashes, counts, matching.width
            )
            signatures = mix64(
                hashes[counts_to_offsets(counts)[text_ids] + centres]
            ).view(np.int64)
            windows_per_hash.append((signatures, text_ids, lefts, centres, rights))
        windows = np.concatenate(windows_per_hash, axis=1)
        keys, text_ids, lefts, centres, rights = windows[:, np.argsort(windows[1])]
        min_starts = np.maximum(lefts, centres - matching.width + 1)
        max_starts = np.minimum(centres, rights - matching.width)
        columns = (
            keys,
            batch["doc_id"].to_numpy()[text_ids],
            centres,
            centres - min_starts,
            max_starts - min_starts + 1,
        )
        yield {
            name: column.astype(dtype)
            for (name, dtype), column in zip(_WINDOW_DTYPES.items(), columns)
        }


def _find_covered_spans(
    starts: np.ndarray, ends: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal spans covered by at least `min_coverage` of the intervals [start, end)."""
    points, inverse = np.unique(np.concatenate((starts, ends)), return_inverse=True)
    is_covered = (
        np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(starts)))) >= min_coverage
    )
    edges = points[np.diff(is_covered, prepend=False)]
    return edges[::2], edges[1::2]


def _find_agreeing_spans(
    windows: pa.Table, keys: list[str], min_coverage: int, width: int
) -> pa.Table:
    """Return the shingle spans [start, end) whose passages lie in at least `min_coverage` windows with the same keys.

    Each row includes its keys and the span [source_start, source_end) that those windows point to.
    """
    windows = windows.sort_by([(name, "ascending") for name in (*keys, "centre")])
    centres, before, lengths, shifts = (
        windows[name].to_numpy() for name in ("centre", "before", "starts", "shift")
    )
    positions = (
        np.cumsum(is_run_start(*(windows[name].to_numpy() for name in keys))) << 32
        | centres
    )
    starts, ends = _find_covered_spans(
        positions - before, positions - before + lengths, min_coverage
    )
    bounds = np.column_stack((starts, ends + width - 1))
    window_bounds, shifts, (starts, ends) = (
        np.searchsorted(positions, bounds.ravel()),
        np.append(shifts, 0),
        (bounds & _LOW).T,
    )
    return pa.table(
        {
            **{name: windows[name].take(window_bounds[::2]) for name in keys},
            "start": starts,
            "end": ends,
            "source_start": np.maximum(
                starts + np.minimum.reduceat(shifts, window_bounds)[::2], 0
            ),
            "source_end": ends + np.maximum.reduceat(shifts, window_bounds)[::2],
        }
    )


def _merge_overlapping_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping spans within each document."""
    doc_ids, doc_indices = np.unique(spans["doc_id"].to_numpy(), return_inverse=True)
    starts, ends = _find_covered_spans(
        *(doc_indices << 32 | spans[name].to_numpy() for name in ("start", "end")), 1
    )
    return pa.table(
        {"doc_id": doc_ids[starts >> 32], "start": starts & _LOW, "end": ends & _LOW}
    )


def _join_intervals(windows: pa.Table, matching: MatchConfig) -> pa.Table:
    """Combine matched windows into spans labelled with one of four kinds.

    In a 'candidate' span, enough hashes match the same earlier document. Every exact duplicate lies in an 'echo' span,
    where all hashes match some earlier document. Its first occurrence lies in a 'common' span, where all hashes match
    some other document. Both sides of a near duplicate lie in 'shared' spans, where enough hashes match any other
    documents.
    """
    later_windows = windows.filter(pc.field("doc_id") > pc.field("source_id"))
    spans_by_kind = {
        "candidate": _find_agreeing_spans(
            later_windows, ["doc_id", "source_id"], matching.agreeing, matching.width
        ),
        "echo": _find_agreeing_spans(
            later_windows, ["doc_id"], matching.hashes, matching.width
        ),
        "common": _find_agreeing_spans(
            windows, ["doc_id"], matching.hashes, matching.width
        ),
        "shared": _merge_overlapping_spans(
            _find_agreeing_spans(windows, ["doc_id"], matching.agreeing, matching.width)
        ),
    }
    labelled = [
        spans.append_column("kind", pa.repeat(kind, len(spans)))
        for kind, spans in spans_by_kind.items()
    ]
    return pa.concat_tables(labelled, promote_options="default")


def _find_similar_segments(
    query: np.ndarray, source: np.ndarray, matching: MatchConfig
) -> Iterator[tuple]:
    """Yield (start, end, source start, source end, Jaccard similarity) for similar segments of two shingle sequences.

    A segment begins and ends with a shared shingle. Segments below the threshold are split at their widest gap.
    """
    distinct, first_positions, source_codes = np.unique(
        source, return_index=True, return_inverse=True
    )
    codes, found = search_sorted(distinct, query)
    segments = [np.flatnonzero(found)]
    while segments:
        query_pos = segments.pop()
        if not len(query_pos) or query_pos[-1] + 1 - query_pos[0] < matching.width:
            continue
        source_pos = first_positions[codes[query_pos]]
        start, end, source_start, source_end = (
            query_pos[0],
            query_pos[-1] + 1,
            source_pos.min(),
            source_pos.max() + 1,
        )
        n_common, n_query, n_source = (
            np.count_nonzero(is_run_start(np.sort(values)))
            for values in (
                source_pos,
                query[start:end],
                source_codes[source_start:source_end],
            )
        )
        long_enough = (
            100 * (source_end - source_start) >= matching.percent * matching.width
        )
        if long_enough and 100 * n_common >= matching.percent * (
            n_query + n_source - n_common
        ):
            yield start, end, source_start, source_end, n_common / (
                n_query + n_source - n_common
            )
        elif len(query_pos) > 1:
            gaps = np.diff(query_pos) + np.abs(np.diff(source_pos))
            widest = np.flatnonzero(gaps == gaps.max())
            segments += np.split(query_pos, [widest[len(widest) // 2] + 1])


def _verify_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "version", "start", "source_id", "source_start", "own", "source"]
    trailing_words = matching.n - 1
    for batch in batches:
        matches = []
        for doc_id, version, offset, source_id, source_offset, *blobs in zip(
            *(batch[name].to_pylist() for name in names)
        ):
            query, source = (np.frombuffer(blob, np.int64) for blob in blobs)
            for a, b, c, d, similarity in _find_similar_segments(
                query, source, matching
            ):
                location = (
                    offset + a,
                    offset + b + trailing_words,
                    source_id,
                    source_offset + c,
                    source_offset + d + trailing_words,
                )
                matches.append(
                    (
                        doc_id,
                        version,
                        *location,
                        similarity,
                        np.array_equal(query[a:b], source[c:d]),
                    )
                )
        if matches:
            yield pa.record_batch(
                list(map(pa.array, zip(*matches))), [*_MATCH_COLUMNS, "exact"]
            )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        yield batch.drop_columns("text").append_column(
            "shingles", to_blobs(*_hash_shingles(batch["text"], n))
        )


def _spans_to_mask(spans: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return a flat mask of the positions covered by each row's spans [start, end), with `counts` positions per row."""
    rows = counts_to_run_ids(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    offsets = counts_to_offsets(counts)
    starts, ends = (
        offsets[rows] + np.minimum(flat_spans.field(name).to_numpy(), counts[rows])
        for name in ("start", "end")
    )
    return (
        np.cumsum(
            np.bincount(starts, None, offsets[-1] + 1)
            - np.bincount(ends, None, offsets[-1] + 1)
        )[:-1]
        > 0
    )


def _hash_passage_batches(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Hash each minimum-length passage in a 'common' span, skipping known exact duplicates.

    `open` flags the unverified passages in an 'echo' span.
    """
    width = matching.width
    for batch in batches:
        data, bounds = text_bytes(batch["shingles"])
        offsets = bounds[:-1] // 8
        counts = np.diff(bounds) // 8
        passage_counts = np.maximum(counts - width + 1, 0)
        positions, row_indices = concat_ranges(
            offsets, passage_counts
        ), counts_to_run_ids(passage_counts)
        common, echo, verified, exact = (
            _spans_to_mask(batch[kind], passage_counts) for kind in _SPAN_PREDICATES
        )
        columns = {
            **{name: batch[name].take(row_indices) for name in ("doc_id", "version")},
            "start": positions - offsets[row_indices],
            "passage": combine(
                data.view("u8"), [*range(0, width - 1, matching.n), width - 1]
            )[positions].view(np.int64),
            "open": echo & ~verified,
        }
        yield pa.record_batch(columns).filter(common & ~exact)


def _build_shingle_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
    for batch in batches:
        data, bounds = text_bytes(batch["shingles"])
        keys, row_indices = data.view(np.int64), counts_to_run_ids(np.diff(bounds) // 8)
        order = np.lexsort((keys, row_indices))
        order = order[is_run_start(keys[order], row_indices[order])]
        columns = keys[order], *(
            batch[name].to_numpy()[row_indices[order]]
            for name in ("doc_id", "start", "end")
        )
        yield {
            name: column.astype(dtype)
            for (name, dtype), column in zip(_SHINGLE_POSTING_DTYPES.items(), columns)
        }


def _previous(shingles: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1 if there is none."""
    order = np.argsort(shingles, kind="stable")
    previous = np.full(len(shingles), -1)
    repeats = np.flatnonzero(~is_run_start(shingles[order]))
    previous[order[repeats]] = order[repeats - 1]
    return previous


def _carried(previous: np.ndarray, repeat_mask: np.ndarray) -> np.ndarray:
    """For each position, count the masked repeats that are first occurrences in a segment starting there."""
    return counts_to_offsets(
        np.bincount(previous[repeat_mask], None, len(previous)) - repeat_mask
    )[:-1]


def _matchable_shingle_mask(
    held: np.ndarray,
    previous: np.ndarray,
    left: np.ndarray,
    matching: MatchConfig,
    extents: np.ndarray | None = None,
) -> np.ndarray:
    """Flag the shingles in segments that contain an uncovered word (`left`) and could match a source.

    `held` marks the shingles that the source contains. A missing shingle is penalised only at its first occurrence in
    the excerpt, and a shared one is counted unless it occurred shortly before in the segment, so similarity is never
    underestimated. `extents` gives the minimum and maximum position of each shingle across all sources, which yields a
    lower bound on the number of source shingles between the ends of a segment.
    """
    size = len(held)
    starts = np.flatnonzero(held)
    percent = matching.percent
    is_recent_repeat = (previous >= 0) & (np.arange(size) - previous < matching.width)
    cum_common = counts_to_offsets(held & ~is_recent_repeat)
    cum_missing = counts_to_offsets(~held & (previous < 0))
    carried = _carried(previous, is_recent_repeat & held)

    def find_max_ends(
        weight: int,
        start_adjustment: np.ndarray | int,
        end_adjustment: np.ndarray | int,
    ) -> np.ndarray:
        score = weight * cum_common - percent * cum_missing
        suffix_max = np.maximum.accumulate(
            np.where(held, score[1:] - end_adjustment, -(2**62))[::-1]
        )
        return size - np.searchsorted(
            suffix_max, (score[:-1] - weight * carried - start_adjustment)[starts]
        )

    ends = find_max_ends(100 - percent, 0, 0)
    if extents is not None:
        ends = np.minimum(
            ends, find_max_ends(100, percent * extents[1], percent * (extents[0] + 1))
        )
    next_uncovered = np.append(left, size + matching.n)[np.searchsorted(left, starts)]
    is_viable = (ends - starts >= matching.width) & (
        next_uncovered < ends + matching.n - 1
    )
    return (
        np.cumsum(
            np.bincount(starts[is_viable], None, size + 1)
            - np.bincount(ends[is_viable], None, size + 1)
        )[:-1]
        > 0
    )


def _select_probe_shingles(
    shingles: np.ndarray,
    holders: np.ndarray,
    left: np.ndarray,
    matching: MatchConfig,
    extents: np.ndarray | None = None,
) -> np.ndarray:
    """Select probe shingles by prefix filtering and return their positions.

    Takes the shortest rarest-first prefix such that any source matching an uncovered word (`left`) must contain a probe.
    `holders` gives shingle frequencies, with 0 for shingles absent from earlier documents. Shrinking `left` never
    selects new positions.
    """
    get_matchable = partial(
        _matchable_shingle_mask,
        previous=_previous(shingles),
        left=left,
        matching=matching,
        extents=extents,
    )
    positions = np.flatnonzero(get_matchable(holders > 0) & (holders > 0))
    positions = positions[np.lexsort((shingles[positions], holders[positions]))]

    def is_sufficient_prefix(length: int) -> bool:
        available = holders > 0
        available[positions[:length]] = False
        return not get_matchable(available).any()

    return positions[
        : bisect_left(range(len(positions)), True, key=is_sufficient_prefix)
    ]


def _with_probes(
    batches: Iterator[pa.RecordBatch], tried: int, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield unresolved excerpts with their uncovered words (`left`) and the `probes` that have unsearched postings.

    `crowd` is the highest frequency of any probe. `family` is a MinHash of the shingles at least half that frequent,
    so excerpts that need the same sources usually get the same value.
    """
    for batch in batches:
        data, bounds = text_bytes(batch["shingles"])
        word_counts = np.diff(bounds) // 8 + matching.n - 1
        is_covered = _spans_to_mask(batch["spans"], word_counts)
        offsets = counts_to_offsets(word_counts)
        row_indices, list_columns, scalar_columns = (
            [],
            {"left": [], "probes": []},
            {"crowd": [], "family": []},
        )
        for row in np.flatnonzero(
            run_sums(is_covered.astype(np.int64), word_counts) < word_counts
        ):
            shingles = data[bounds[row] : bounds[row + 1]].view(np.int64)
            shingle_stats = batch["seen"][row].values
            positions, found = search_sorted(
                shingle_stats.field("key").to_numpy(), shingles
            )
            frequencies = shingle_stats.field("holders").to_numpy()[positions] * found
            uncovered = np.flatnonzero(~is_covered[offsets[row] : offsets[row + 1]])
            probe_positions = _select_probe_shingles(
                shingles, frequencies, uncovered, matching
            )
            if len(untried := probe_positions[frequencies[probe_positions] > tried]):
                row_indices.append(row)
                list_columns["left"].append(uncovered + batch["start"][row].as_py())
                list_columns["probes"].append(np.unique(shingles[untried]))
                scalar_columns["crowd"].append(
                    max_frequency := frequencies[untried].max()
                )
                scalar_columns["family"].append(
                    shingles[2 * frequencies >= max_frequency].min()
                )
        if row_indices:
            columns = {
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "spans"
            }
            columns |= {
                name: pa.array(values, pa.list_(pa.int64()))
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                columns
                | {
                    name: pa.array(values, pa.int64())
                    for name, values in scalar_columns.items()
                }
            )


class _SourceIndex:
    """Inverted index of the shingles in a block of excerpts, sorted by document id.

    Positions are offsets into the concatenated excerpts. Only a shingle's first occurrence in each excerpt is indexed.
    """

    def __init__(self, excerpts: pa.Table):
        excerpts = excerpts.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "version")]
        )
        self.ids = excerpts["doc_id"].to_numpy()
        self.starts = excerpts["start"].to_numpy()
        data, bounds = text_bytes(excerpts["shingles"])
        self.shingles = data.view(np.int64)
        self.bounds = bounds // 8
        order = np.argsort(self.shingles, kind="stable")
        excerpt_indices = counts_to_run_ids(np.diff(self.bounds))[order]
        is_new_key = is_run_start(self.shingles[order])
        is_first = is_new_key | is_run_start(excerpt_indices)
        self.keys = self.shingles[order[is_new_key]]
        self.holders = excerpt_indices[is_first]
        self.holder_bounds = counts_to_offsets(run_lengths(is_new_key[is_first]))
        # len(self.keys) is the sentinel code for positions that are not indexed.
        self.codes = np.full(len(order), len(self.keys), np.int32)
        self.codes[order[is_first]] = np.cumsum(is_new_key[is_first]) - 1
        self.distinct = counts_to_offsets(self.codes < len(self.keys))
        self._columns = np.full(len(self.keys) + 1, -1, np.int32)

    @cached_property
    def extents(self) -> np.ndarray:
        """The minimum and maximum position of each key among the distinct shingles of any excerpt.

        Only distances matter, so each excerpt is aligned with the first excerpt containing its most frequent shingle.
        """
        codes = self.codes[self.codes < len(self.keys)]
        offsets = self.distinct[self.bounds]
        ranks = np.arange(len(codes))
        first_positions = np.full(len(self.keys), len(codes))
        np.minimum.at(first_positions, codes, ranks)
        anchors = (
            np.maximum.reduceat(self.counts(codes) << 32 | ranks, offsets[:-1]) & _LOW
        )
        shifts = first_positions[codes[anchors]] - anchors
        parents = self.holders[self.holder_bounds[codes[anchors]]]
        for i, parent in enumerate(parents):
            shifts[i] += shifts[parent]
        ranks += np.repeat(shifts, np.diff(offsets))
        extents = np.stack((ranks[first_positions], ranks[first_positions]))
        np.minimum.at(extents[0], codes, ranks)
        np.maximum.at(extents[1], codes, ranks)
        return extents

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of excerpts containing each of the given keys."""
        return self.holder_bounds[codes + 1] - self.holder_bounds[codes]

    def holding(self, codes: np.ndarray) -> np.ndarray:
        """Return a mask of the excerpts containing any of the given keys."""
        mask = np.zeros(len(self.ids), bool)
        mask[
            self.holders[concat_ranges(self.holder_bounds[codes], self.counts(codes))]
        ] = True
        return mask

    def places(self, excerpt_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the first position of each key (columns) in each given excerpt (rows), or -1 if absent."""
        lengths = self.bounds[excerpt_indices + 1] - self.bounds[excerpt_indices]
        positions = concat_ranges(self.bounds[excerpt_indices], lengths)
        result = np.full((len(excerpt_indices), len(codes) + 1), -1)
        self._columns[codes] = np.arange(len(codes))
        result[counts_to_run_ids(lengths), self._columns[self.codes[positions]]] = (
            positions
        )
        result = result.take(self._columns[codes], axis=1)
        self._columns[codes] = -1
        return result


def _split_segments(
    query_pos: np.ndarray, source_pos: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Split each run of shared shingles where `_find_similar_segments` would, and return the new run lengths."""
    bounds = counts_to_offsets(counts)
    gaps = np.append(np.diff(query_pos) + np.abs(np.diff(source_pos)), 0)
    gaps[bounds[1:] - 1] = 0
    widest = np.flatnonzero(
        gaps == np.repeat(np.maximum.reduceat(gaps, bounds[:-1]), counts)
    )
    widest_bounds = np.searchsorted(widest, bounds)
    return np.diff(
        np.sort(
            np.append(
                bounds, widest[widest_bounds[:-1] + np.diff(widest_bounds) // 2] + 1
            )
        )
    )


def _promising(
    places: np.ndarray,
    held: np.ndarray,
    previous: np.ndarray,
    distinct: np.ndarray,
    left: np.ndarray,
    rule: MatchConfig,
) -> np.ndarray:
    """Return a mask of the sources in which `_find_similar_segments` could match an uncovered word (`left`).

    `places` gives each source's positions of the excerpt's shingles at `held`, and `distinct` is the cumulative count of
    first occurrences in the sources. Segments are split the same way, but scored with an upper bound on similarity that
    is exact unless shingles repeat within a text.
    """
    is_candidate = np.zeros(len(places), bool)
    matches = places >= 0
    query_pos = np.broadcast_to(held, places.shape)[matches]
    source_pos = places[matches]
    rows = np.flatnonzero(matches.any(1))
    counts = matches.sum(axis=1)[rows]
    is_first = previous < 0
    query_distinct = counts_to_offsets(is_first)
    carried = _carried(previous, ~is_first)
    while len(rows):
        offsets = counts_to_offsets(counts)[:-1]
        start = query_pos[offsets]
        end = query_pos[offsets + counts - 1] + 1
        source_start = np.minimum.reduceat(source_pos, offsets)
        source_end = np.maximum.reduceat(source_pos, offsets) + 1
        n_source = distinct[source_end] - distinct[source_start]
        n_matched = np.add.reduceat(is_first[query_pos], offsets, dtype=int)
        n_common = np.minimum(np.minimum(counts, n_source), n_matched + carried[start])
        is_viable = (end - start >= rule.width) & (
            np.searchsorted(left, start) < np.searchsorted(left, end + rule.n - 1)
        )
        long_enough = 100 * (source_end - source_start) >= rule.percent * rule.width
        is_similar = 100 * n_common >= rule.percent * (
            query_distinct[end] - query_distinct[start] - n_matched + n_source
        )
        is_candidate[rows[is_viable & long_enough & is_similar]] = True
        if not (needs_split := is_viable & ~is_candidate[rows] & (counts > 1)).any():
            break
        keep_mask = np.repeat(needs_split, counts)
        query_pos = query_pos[keep_mask]
        source_pos = source_pos[keep_mask]
        rows = np.repeat(rows[needs_split], 2)
        counts = _split_segments(query_pos, source_pos, counts[needs_split])
    return is_candidate


def _find_cheapest_prefix_suffix(
    costs: np.ndarray, left: np.ndarray, n: int
) -> np.ndarray:
    """Flag the lowest-cost prefix and suffix such that any segment with a word in `left` starts or ends in them."""
    size = len(costs)
    cum_costs = counts_to_offsets(costs)
    prefix_ends = np.append(0, np.minimum(left + 1, size))
    suffix_starts = np.append(np.maximum(left - n + 1, 0), size)
    best = np.argmin(cum_costs[prefix_ends] - cum_costs[suffix_starts])
    positions = np.arange(size)
    return (positions < prefix_ends[best]) | (positions >= suffix_starts[best])


def _find_uncovered_matches(
    excerpt: dict, sources: _SourceIndex, matching: MatchConfig
) -> Iterator[tuple]:
    """Yield an earlier source's index and a `_find_similar_segments` result for each match with uncovered words.

    For high-frequency passages nearly every source matches the same words, so a match is yielded only if it covers
    new ones.
    """
    query = np.frombuffer(excerpt["shingles"], np.int64)
    uncovered = np.array(excerpt["left"]) - excerpt["start"]
    probes, present = search_sorted(sources.keys, np.array(excerpt["probes"]))
    pending = np.flatnonzero(
        sources.holding(probes[present]) & (sources.ids < excerpt["doc_id"])
    )
    if not len(pending):
        return
    (codes, in_index), previous = search_sorted(sources.keys, query), _previous(query)
    frequencies = sources.counts(codes) * in_index
    failures = 0
    while len(pending) and len(uncovered):
        # Prune sources that cannot match an uncovered word. Use the costlier filter only if the first batch fails.
        if failures == 0:
            pending = pending[
                sources.holding(
                    np.unique(
                        codes[
                            in_index
                            & _find_cheapest_prefix_suffix(
                                frequencies, uncovered, matching.n
                            )
                        ]
                    )
                )[pending]
            ]
        elif failures == 1 and len(pending) > _GROWTH_FACTOR:
            probe_positions = _select_probe_shingles(
                query, frequencies, uncovered, matching, sources.extents[:, codes]
            )
            pending = pending[
                sources.holding(np.unique(codes[probe_positions]))[pending]
            ]
        if not len(pending):
            return
        batch_size = (
            _SHINGLES_PER_SCREENING // len(query) + 1 if failures else _INITIAL_TRIES
        )
        candidates = pending[:batch_size]
        pending = pending[batch_size:]
        failures = failures + 1
        positions = sources.places(candidates, codes[in_index])
        candidates = candidates[
            _promising(
                positions,
                np.flatnonzero(in_index),
                previous,
                sources.distinct,
                uncovered,
                matching,
            )
        ]
        for n_checked, source_idx in enumerate(candidates, 1):
            source = sources.shingles[
                sources.bounds[source_idx] : sources.bounds[source_idx + 1]
            ]
            for segment in _find_similar_segments(query, source, matching):
                if (
                    newly_covered := (uncovered >= segment[0])
                    & (uncovered < segment[1] + matching.n - 1)
                ).any():
                    yield source_idx, *segment
                    if excerpt["crowd"] > _GROWTH_FACTOR:
                        uncovered, failures = uncovered[~newly_covered], 0
            if failures == 0:
                pending = np.append(candidates[n_checked:], pending)
                break


def _match_excerpt_block(
    unsettled: pa.Table, excerpts: pa.Table, matching: MatchConfig
) -> pa.Table:
    """Match a block of unresolved excerpts against a block of earlier excerpts and return the new matches."""
    matches, trailing_words = [], matching.n - 1
    if len(excerpts):
        sources = _SourceIndex(excerpts)
        for excerpt in (
            row for batch in unsettled.to_batches(64) for row in batch.to_pylist()
        ):
            for source_idx, a, b, c, d, similarity in _find_uncovered_matches(
                excerpt, sources, matching
            ):
                offset = excerpt["start"]
                source_offset = sources.starts[source_idx]
                location = (
                    offset + a,
                    offset + b + trailing_words,
                    sources.ids[source_idx],
                    source_offset + c,
                    source_offset + d + trailing_words,
                )
                matches.append(
                    dict(
                        zip(
                            _MATCH_COLUMNS,
                            (
                                excerpt["doc_id"],
                                excerpt["version"],
                                *location,
                                similarity,
                            ),
                        )
                    )
                )
    return pa.Table.from_pylist(
        matches,
        pa.schema(
            dict.fromkeys(_MATCH_COLUMNS, pa.int64()) | {"similarity": pa.float64()}
        ),
    )


def _aggregate_hot_keys(shared: DataFrame, *order_by: str) -> DataFrame:
    """Materialize the global count and the first posting (by `order_by`) of each hot key."""
    grouped = shared.filter(F.col("holders") >= HOT_KEY_THRESHOLD).groupBy("key")
    stats = grouped.agg(
        F.min(F.struct(*order_by)).alias("first"), F.count("*").alias("holders")
    )
    return materialize(
        stats.selectExpr(
            "key", "holders", *(f"first.{name} AS first_{name}" for name in order_by)
        )
    )


def _with_hot_key_stats(shared: DataFrame, hot_key_stats: DataFrame) -> DataFrame:
    """Update shared postings with the global statistics of hot keys. Other keys need no join."""
    hot_postings = shared.filter(F.col("holders") >= HOT_KEY_THRESHOLD).drop(
        *hot_key_stats.columns[1:]
    )
    return shared.filter(F.col("holders") < HOT_KEY_THRESHOLD).unionByName(
        hot_postings.join(broadcast_if_small(hot_key_stats, 40), "key")
    )


def _find_candidate_spans(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """Join each window to the earliest one with its signature and materialize the spans from `_join_intervals`."""
    spark = texts.sparkSession
    order_by = ("owner", "centre")
    estimated_windows = (
        total(texts, F.octet_length("text"))
        // 6
        * 2
        * matching.hashes
        // (matching.width + 1)
    )
    shared = materialize(
        find_shared_postings(
            texts,
            partial(_windows, matching=matching),
            _WINDOW_DTYPES,
            estimated_windows,
            order_by,
        )
    )
    hot_key_stats = _aggregate_hot_keys(shared, *order_by)
    matched_windows = (
        _with_hot_key_stats(shared, hot_key_stats)
        .selectExpr(
            "owner doc_id",
            "first_owner source_id",
            "first_centre - centre shift",
            *list(_WINDOW_DTYPES)[2:],
        )
        .withColumn(
            "group",
            F.pmod(
                F.xxhash64("doc_id"),
                choose_group_count(spark, shared.count(), _WINDOWS_PER_GROUP),
            ),
        )
    )
    schema = "doc_id long, start long, end long, source_id long, source_start long, source_end long, kind string"
    spans = materialize(
        map_groups(
            matched_windows,
            ["group"],
            partial(_join_intervals, matching=matching),
            schema,
        )
    )
    discard(shared, hot_key_stats)
    return spans


def _verify_candidates(
    candidates: DataFrame, shingled: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the similar segments of each candidate pair. Only excerpts are joined to each other, never full texts."""

    def extract_excerpts(
        output_col: str, id_col: str, start_col: str, end_col: str
    ) -> DataFrame:
        joined = shingled.withColumnRenamed("doc_id", id_col).join(
            candidate_spans, id_col
        )
        excerpt = F.expr(
            f"substring(shingles, 8 * {start_col} + 1, 8 * ({end_col} - {start_col}))"
        )
        return joined.withColumn(output_col, excerpt).drop("shingles")

    candidate_spans = broadcast_if_small(candidates, 56)
    query = extract_excerpts("own", "doc_id", "start", "end")
    source = extract_excerpts("source", "source_id", "source_start", "source_end")
    pairs = query.join(source.drop("version"), candidates.columns)
    return map_batches(
        pairs, partial(_verify_batches, matching=matching), _VERIFIED_SCHEMA
    ).distinct()


def _hash_unresolved_passages(
    spans: DataFrame, verified: DataFrame, shingled: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Annotate each text with its spans and verified matches, then apply `_hash_passage_batches`."""
    known_spans = spans.filter("kind IN ('common', 'echo')").unionByName(
        verified, allowMissingColumns=True
    )
    start_ranges = known_spans.withColumn(
        "end",
        F.expr(f"end + 1 - if(kind IS NULL, {matching.min_words}, {matching.width})"),
    )
    spans_by_doc = start_ranges.groupBy("doc_id").agg(
        F.expr("collect_list(struct(start, end, kind, exact, version)) AS spans")
    )
    span_exprs = (
        f"filter(spans, span -> span.{predicate} AND nvl(span.version = version, true)) AS {name}"
        for name, predicate in _SPAN_PREDICATES.items()
    )
    annotated = shingled.join(spans_by_doc, "doc_id").selectExpr(
        "doc_id", "version", "shingles", *span_exprs
    )
    schema = "doc_id long, version long, start long, passage long, open boolean"
    return map_batches(
        annotated, partial(_hash_passage_batches, matching=matching), schema
    )


def _find_exact_repeats(passages: DataFrame, matching: MatchConfig) -> DataFrame:
    """Find exact duplicates that verification missed because their signatures first occur in other documents.

    Start positions are bucketed by passage length. The first and last duplicate in a bucket cover all the others.
    """
    first_occurrences = passages.groupBy("passage").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    duplicates = (
        passages.filter("open")
        .join(prepare_for_skew_join(first_occurrences), "passage")
        .filter("doc_id > first.doc_id")
    )
    buckets = duplicates.groupBy(
        "doc_id", "version", F.expr(f"start DIV {matching.min_words}")
    )
    bucket_ends = buckets.agg(
        F.expr(
            "array_distinct(array(min(struct(start, first)), max(struct(start, first)))) AS ends"
        )
    )
    end_expr, source_end_expr = (
        f"{start} + {matching.min_words}" for start in ("start", "first.start")
    )
    exploded = bucket_ends.select("doc_id", "version", F.inline("ends"))
    return exploded.selectExpr(
        *_MATCH_COLUMNS[:3],
        end_expr,
        "first.doc_id",
        "first.start",
        source_end_expr,
        "1D",
    ).toDF(*_MATCH_COLUMNS)


def _distinct_excerpts(
    spans: DataFrame, shingled: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Materialize the 'shared' spans with their shingles, dropping exact duplicates of an earlier document's span."""
    shared = broadcast_if_small(
        spans.filter("kind = 'shared'").select("doc_id", "start", "end"), 32
    )
    all_excerpts = materialize(
        shingled.join(shared, "doc_id")
        .withColumn(
            "shingles", F.expr("substring(shingles, 8 * start + 1, 8 * (end - start))")
        )
        .withColumns(
            {
                "end": F.expr("start + length(shingles) DIV 8"),
                "digest": F.xxhash64("shingles"),
            }
        )
        .filter(F.col("end") - F.col("start") >= matching.width)
    )
    first_occurrences = materialize(
        all_excerpts.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    excerpts = materialize(
        all_excerpts.join(
            broadcast_if_small(first_occurrences, 24), ["digest", "doc_id"], "left_semi"
        ).drop("digest")
    )
    discard(all_excerpts, first_occurrences)
    return excerpts


def _index_shingle_owners(shared: DataFrame, hot_key_stats: DataFrame) -> DataFrame:
    """Return the excerpts containing each shared shingle, with their count and a rank (`place`) below that count."""
    # A document has the same relative rank in all its posting lists, so it is usually searched in only one round.
    rank_expr = f"if(owner = first_owner, 0, pmod(xxhash64(owner), {2**30}) * holders DIV {2**30}) AS place"
    postings = _with_hot_key_stats(shared, hot_key_stats)
    return postings.selectExpr(
        "key",
        "owner doc_id",
        "start",
        "end",
        "holders",
        "owner > first_owner later",
        rank_expr,
    )


def _collect_spans(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id", "version").agg(
        F.expr("collect_set(struct(start, end)) AS spans")
    )


def _find_uncovered_excerpts(
    excerpts: DataFrame, found: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Materialize (doc_id, start, end) for the excerpts not fully contained in any single match."""
    contained_expr = f"exists(spans, cut -> cut.start <= start AND cut.end >= end + {matching.n - 1})"
    annotated = excerpts.join(_collect_spans(found), ["doc_id", "version"], "left")
    return materialize(
        annotated.filter(f"spans IS NULL OR NOT {contained_expr}").select(
            "doc_id", "start", "end"
        )
    )


def _find_unresolved_excerpts(
    excerpts: DataFrame, found: DataFrame, tried: int, matching: MatchConfig
) -> DataFrame:
    """Materialize the excerpts that `_with_probes` reports as unresolved, given the matches found so far."""
    relative_spans = "transform(spans, cut -> struct(greatest(cut.start - start, 0) start, greatest(cut.end - start, 0) end))"
    annotated = excerpts.join(
        _collect_spans(found), ["doc_id", "version"], "left"
    ).withColumn("spans", F.expr(relative_spans))
    new_columns = dict.fromkeys(("left", "probes"), F.lit(None).cast("array<long>"))
    new_columns |= dict.fromkeys(("crowd", "family"), F.lit(None).cast("long"))
    schema = annotated.drop("spans").withColumns(new_columns).schema
    return materialize(
        map_batches(
            annotated, partial(_with_probes, tried=tried, matching=matching), schema
        )
    )


def _assign_blocks(unsettled: DataFrame) -> DataFrame:
    """Materialize unresolved excerpts, each assigned to a `block` of bounded size.

    `family` is the blocking key. Only large families are salted across several blocks.
    """
    n_blocks = (
        total(unsettled, F.col("end") - F.col("start")) // _SHINGLES_PER_BLOCK + 1
    )
    salt_counts = unsettled.groupBy("family").agg(
        F.expr(f"sum(end - start) DIV {_SHINGLES_PER_BLOCK} + 1 AS pieces")
    )
    block_expr = f"pmod(xxhash64(family) % {n_blocks} + pmod(xxhash64(doc_id, start), nvl(pieces, 1)), {n_blocks}) AS block"
    joined = unsettled.join(
        prepare_for_skew_join(salt_counts.filter("pieces > 1")), "family", "left"
    )
    return materialize(
        joined.selectExpr(
            block_expr,
            "doc_id",
            "version",
            "start",
            "end",
            "shingles",
            "left",
            "probes",
            "crowd",
        )
    )


def _find_required_excerpts(blocks: DataFrame, postings: DataFrame) -> DataFrame:
    """Materialize the source excerpts that each block needs, deduplicated per block."""
    exploded = blocks.select("block", "doc_id", F.explode("probes").alias("key"))
    probes = materialize(
        exploded.groupBy("block", "key").agg(F.max("doc_id").alias("last"))
    )
    matched_postings = postings.join(broadcast_if_small(probes, 32), "key").filter(
        "doc_id < last"
    )
    required = materialize(
        matched_postings.select("block", "doc_id", "start", "end").distinct()
    )
    discard(probes)
    return required


def _compared(
    blocks: DataFrame, required: DataFrame, excerpts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Cogroup each block with bounded-size shards of its required sources and apply `_match_excerpt_block`.

    If there are too few blocks to use every core, they are split into sub-blocks that each receive all of their
    block's shards.
    """
    n_shingles = total(blocks, F.col("end") - F.col("start"))
    n_subblocks = max(
        choose_group_count(blocks.sparkSession, n_shingles, _SHINGLES_PER_BLOCK)
        // (n_shingles // _SHINGLES_PER_BLOCK + 1),
        1,
    )
    shard_counts = required.groupBy("block").agg(
        F.expr(f"sum(end - start) DIV {_SHINGLES_PER_SHARE} + 1 AS shares")
    )
    subblock_key = (
        f"shiftleft(block, 32) + pmod(xxhash64(start, doc_id), {n_subblocks})"
    )
    shard_key = (
        f"shiftleft(block, 32) + pmod(xxhash64(doc_id, start), shares) * {n_subblocks}"
    )
    query_keys = f"sequence({subblock_key}, {subblock_key} + (shares - 1) * {n_subblocks}, {n_subblocks})"
    subblock_ids = f"sequence(0, {n_subblocks - 1})"
    queries = blocks.join(shard_counts, "block").selectExpr(
        "*", f"explode({query_keys}) AS meeting"
    )
    sources = excerpts.join(
        broadcast_if_small(required, 40), ["doc_id", "start", "end"]
    ).join(prepare_for_skew_join(shard_counts), "block")
    sources = sources.selectExpr(
        "*",
        f"explode(transform({subblock_ids}, lane -> {shard_key} + lane)) AS meeting",
    )
    schema = _VERIFIED_SCHEMA.removesuffix(", exact boolean")
    return map_cogroups(
        queries,
        sources,
        "meeting",
        partial(_match_excerpt_block, matching=matching),
        schema,
    )


def _add_remaining_matches(
    found: DataFrame, excerpts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add near duplicates whose source is not the earliest document with their signature.

    Takes and returns a materialized DataFrame. The input `found` is discarded when it is replaced.
    """
    join_keys = ["doc_id", "start", "end"]
    estimated_postings = total(excerpts, F.col("end") - F.col("start"))
    shared = materialize(
        find_shared_postings(
            excerpts,
            _build_shingle_postings,
            _SHINGLE_POSTING_DTYPES,
            estimated_postings,
            ["owner"],
        )
    )
    hot_key_stats = _aggregate_hot_keys(shared, "owner")
    uncovered = _find_uncovered_excerpts(excerpts, found, matching)
    postings = _index_shingle_owners(shared, hot_key_stats)
    uncovered_keys = broadcast_if_small(uncovered, 32)
    later_postings = postings.filter("later").join(
        uncovered_keys, join_keys, "left_semi"
    )
    shingle_stats = later_postings.groupBy(*join_keys).agg(
        F.expr("sort_array(collect_list(struct(key, holders))) AS seen")
    )
    min_rank, rank_limit = 0, _GROWTH_FACTOR
    unresolved = _find_unresolved_excerpts(
        excerpts.join(uncovered_keys, join_keys, "left_semi").join(
            shingle_stats, join_keys
        ),
        found,
        min_rank,
        matching,
    )
    while not unresolved.isEmpty():
        blocks = _assign_blocks(unresolved)
        required = _find_required_excerpts(
            blocks, postings.filter(F.col("place").between(min_rank, rank_limit - 1))
        )
        new_matches = _compared(blocks, required, excerpts, matching).groupBy(
            *_MATCH_COLUMNS[:4]
        )
        earliest = new_matches.agg(
            F.min(F.struct(*_MATCH_COLUMNS[4:])).alias("first")
        ).select(*_MATCH_COLUMNS[:4], "first.*")
        to_discard = (found, unresolved, blocks, required)
        min_rank = rank_limit
        rank_limit = rank_limit * _GROWTH_FACTOR
        found = materialize(found.union(earliest))
        unresolved = _find_unresolved_excerpts(
            unresolved.drop("left", "probes", "crowd", "family"),
            found,
            min_rank,
            matching,
        )
        discard(*to_discard)
    discard(shared, hot_key_stats, uncovered, unresolved)
    return found


def _prepare_texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text
    )


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the passages in `docs` (doc_id, text) that duplicate a passage in a document with a smaller id.

    Returns doc_id; version, a hash of its text; the word range [start, end); source_id and its word range
    [source_start, source_end); and the exact similarity of the pair. Passages may overlap. Every exact duplicate of at
    least `min_words` words is covered. Near duplicates are found with high probability, whichever earlier document
    contains them. The search for a passage stops once it is verified, so cost is linear rather than quadratic in the
    number of copies. When dozens of documents share a passage, only matches that cover new words are reported.

    Matching ignores ASCII case. Null, empty and short texts have no passages, and rows with a null id are skipped. Rows
    with the same id are one document, and duplicates within a document are not reported. Other columns are ignored.
    """
    texts = _prepare_texts(docs).filter("doc_id IS NOT NULL")
    spans = _find_candidate_spans(texts.drop("version"), matching)
    candidate_ids = spans.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids, 16), "doc_id", "left_semi"
    ).distinct()
    with_shingles = partial(_with_shingles, n=matching.n)
    shingled = materialize(
        map_batches(
            candidate_texts, with_shingles, "doc_id long, version long, shingles binary"
        )
    )
    verified = materialize(
        _verify_candidates(
            spans.filter("kind = 'candidate'").drop("kind"), shingled, matching
        )
    )
    hashed_passages = materialize(
        _hash_unresolved_passages(spans, verified, shingled, matching)
    )
    excerpts = _distinct_excerpts(spans, shingled, matching)
    discard(spans, shingled)
    unresolved_hashes = materialize(
        hashed_passages.filter("open").select("passage").distinct()
    )
    occurrences = materialize(
        hashed_passages.join(unresolved_hashes, "passage", "left_semi")
    )
    matches = materialize(
        verified.drop("exact").union(_find_exact_repeats(occurrences, matching))
    )
    discard(verified, hashed_passages, unresolved_hashes, occurrences)
    matches = _add_remaining_matches(matches, excerpts, matching)
    discard(excerpts)
    return matches


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = Words.of(batch["text"], lower=False)
        is_removed = _spans_to_mask(batch["passages"], words.counts)
        next_starts = np.append(words.starts[1:], len(words.data))[: len(is_removed)]
        ends = np.minimum(next_starts, np.repeat(words.origins[1:], words.counts))
        lengths = (ends - words.starts) * is_removed
        remaining_bytes = np.delete(
            words.data, concat_ranges(words.starts[is_removed], lengths[is_removed])
        )
        texts = to_blobs(
            remaining_bytes, np.diff(words.origins) - run_sums(lengths, words.counts)
        ).view(pa.string())
        columns = {
            "doc_id": batch["doc_id"],
            "text": pc.if_else(batch["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_words_removed": run_sums(is_removed.astype(np.int64), words.counts),
            "passages": batch["passages"],
        }
        yield pa.record_batch(columns)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from their texts, along with their trailing whitespace.

    Returns, for every row of `docs`: doc_id, the remaining text, n_words before removal, n_words_removed, and passages
    as a list of (start, end, source_id, similarity). All other characters are preserved, and a null text stays null.
    """
    span = F.struct("start", "end", "source_id", "similarity")
    passages_by_doc = passages.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set(span)).alias("passages")
    )
    annotated = _prepare_texts(docs).join(
        broadcast_if_small(passages_by_doc, 48 + 48 * F.size("passages")),
        ["doc_id", "version"],
        "left",
    )
    annotated = annotated.select(
        "doc_id", "text", F.coalesce("passages", F.array()).alias("passages")
    )
    passages_type = annotated.schema["passages"].dataType.simpleString()
    return map_batches(
        annotated,
        _remove_passages_from_batches,
        f"doc_id long, text string, n_words long, n_words_removed long, passages {passages_type}",
    )
