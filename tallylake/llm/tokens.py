"""Token ids of a batch of texts, from a `tokenizers` file, with the ids of words already seen remembered."""

from __future__ import annotations

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallylake.llm.arrays import (
    counts_to_offsets,
    search_sorted,
    concat_ranges,
    run_sums,
)
from tallylake.llm.words import hash_spans, is_space, text_bytes
from tallylake.llm.workers import step_cache

_REMEMBERED_WORDS, _REMEMBERED_IDS = 2**21, 2**23
_WORDS_PER_CALL = 256
# The first bytes, in UTF-8, of the white space characters beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def _word_starts(description: dict) -> np.ndarray:
    """For each byte, whether no token can reach back across a white space character that stands before it.

    That is known only of the plain byte-level splitter. With any other tokenizer, texts are encoded in one piece.
    """
    splitter = description["pre_tokenizer"] or {}
    added = description["added_tokens"]
    plain = (
        description["normalizer"] is None
        and not any(
            description["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and [splitter.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and not any(
            each["lstrip"]
            or each["rstrip"]
            or each["content"].split() != [each["content"]]
            for each in added
        )
    )
    safe = (np.arange(256) > 32) & plain
    safe[
        _UNICODE_SPACE_LEAD_BYTES + [each["content"].encode()[0] for each in added]
    ] = False
    return safe


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster on natural text."""

    def __init__(self, description: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parsed = json.loads(description)
        self._word_starts = _word_starts(parsed)
        # The bytes of text in each token. A byte-level vocabulary spells every byte as one character.
        widths = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        widths |= {
            each["id"]: len(each["content"].encode()) for each in parsed["added_tokens"]
        }
        self._widths = np.array(
            [widths.get(number, 0) for number in range(max(widths) + 1)], np.int32
        )
        self._keys = np.zeros(_REMEMBERED_WORDS, np.uint64)
        self._places = np.zeros((_REMEMBERED_WORDS, 2), np.int32)
        self._ids = np.zeros(_REMEMBERED_IDS, "<u4")
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number per text. A null text is empty."""
        data, origins = text_bytes(texts)
        cuts = np.zeros(len(data) + 1, bool)
        cuts[: max(len(data) - 1, 0)] = is_space(data[:-1]) & self._word_starts.take(
            data[1:]
        )
        cuts[origins - 1] = False
        cuts[origins] = True
        bounds = np.flatnonzero(cuts)
        # Growing would copy all remembered ids, so they are forgotten while there is still room for one per byte.
        if self._used + len(data) > _REMEMBERED_IDS:
            self._keys[:], self._used = 0, 0

        keys = hash_spans(data, bounds[:-1], bounds[1:])
        slots = keys.view(np.int64) & (_REMEMBERED_WORDS - 1)
        places = self._places.take(slots, axis=0)
        missed = np.flatnonzero(self._keys[slots] != keys)
        _, firsts, back = np.unique(
            keys[missed], return_index=True, return_inverse=True
        )
        new = missed[firsts]
        found = self._add(
            data, bounds[new], bounds[new + 1], ~search_sorted(origins, bounds[new])[1]
        )
        places[missed] = found[back]
        free, chosen = np.unique(slots[new], return_index=True)
        self._keys[free], self._places[free] = keys[new[chosen]], found[chosen]

        starts, counts = places.T.astype(np.int64)
        return self._ids[concat_ranges(starts, counts)], run_sums(
            counts, np.diff(np.searchsorted(bounds, origins))
        )

    def _add(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        joinable: np.ndarray,
    ) -> np.ndarray:
        """Encode some words and keep their ids. Returns where each word's ids begin and how many they are.

        A word that begins at a cut may follow any other, so many are encoded as one text and parted by their bytes.
        """
        bounds = counts_to_offsets(ends - starts)
        content = data[concat_ranges(starts, ends - starts)].tobytes()
        calls = bounds[
            np.append(~joinable | (np.arange(len(starts)) % _WORDS_PER_CALL == 0), True)
        ].tolist()
        texts = (content[start:end].decode() for start, end in pairwise(calls))
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        counts = list(map(len, encoded))
        if joinable.any():
            counts = np.diff(
                np.searchsorted(counts_to_offsets(self._widths[ids]), bounds)
            )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids[:start], (0, len(ids)))
        self._ids[start : self._used] = ids
        return np.column_stack((start + counts_to_offsets(counts)[:-1], counts))


@step_cache
def encoder_for(description: str) -> Encoder:
    """The worker's encoder for the content of a tokenizer file. Its memory, of fixed size, serves a step's tasks."""
    return Encoder(description)
