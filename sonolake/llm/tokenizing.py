"""Encode texts as token ids using a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from sonolake.llm.words import (
    RaggedArray,
    Words,
    sizes_to_bounds,
    concat_ranges,
    tokenize_whitespace,
)

# Number of slots in each worker's word cache, and the maximum token ids per cached word.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 12
# Used to detect tokenizers that are sensitive to whitespace or to neighbouring words.
_PROBE_TEXT = " It's  New York,\tisn't it?\n\n1 2 34 . , Émile's é\r\n- a_b (c) 'll "

_encoder_cache: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


class Encoder:
    """Produces the same ids as the tokenizer, without special tokens, padding or truncation.

    If the tokenizer drops whitespace and encodes words independently, a text's ids are the
    concatenation of its words' ids. In that case only words missing from a fixed-size cache are
    encoded.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.max_id = max(self._tokenizer.get_vocab().values())
        self.by_word = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        self.by_word &= np.array_equal(
            self._ask([_PROBE_TEXT]).values, self._ask(_PROBE_TEXT.split()).values
        )
        n_slots = CACHE_SLOTS if self.by_word else 0
        self._hashes, self._stems = np.zeros((2, n_slots), np.uint64)
        self._sizes = np.zeros(n_slots, np.int8)
        self._ids = np.zeros((n_slots, CACHE_IDS), np.min_scalar_type(self.max_id))

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self.by_word:
            return self._ask(texts.to_pylist())
        words = tokenize_whitespace(texts, keep_case=True)
        hashes, word_indices, inverse = words.hashes().kinds()
        ids, starts, sizes = self._look_up(words, word_indices, hashes)
        bounds = sizes_to_bounds(sizes[inverse])[words.bounds]
        return RaggedArray(ids[concat_ranges(starts[inverse], sizes[inverse])], bounds)

    def _look_up(
        self, words: Words, word_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of distinct words, with each word's start offset and token count.

        The cache key is a word's hash and its first eight bytes. A miss overwrites the slot.
        """
        slots = hashes.view(np.int64) & (CACHE_SLOTS - 1)
        prefix_hashes = words.stems(8).values[word_indices]
        sizes = self._sizes[slots].astype(np.int64)
        is_miss = (self._hashes[slots] != hashes) | (
            self._stems[slots] != prefix_hashes
        )
        misses = np.flatnonzero(is_miss)
        cached_ids = self._ids.take(slots, axis=0).ravel()
        encoded = self._ask(words.strings(word_indices[misses]).to_pylist())
        ids = np.concatenate(
            (cached_ids, encoded.values, np.zeros(CACHE_IDS, np.uint32))
        )
        starts = np.arange(len(slots)) * CACHE_IDS
        starts[misses], sizes[misses] = (
            len(cached_ids) + encoded.bounds[:-1],
            encoded.sizes,
        )
        cacheable = misses[encoded.sizes <= CACHE_IDS]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._hashes[target_slots], self._stems[target_slots] = (
            hashes[to_cache],
            prefix_hashes[to_cache],
        )
        self._sizes[target_slots] = sizes[to_cache]
        self._ids[target_slots] = ids[starts[to_cache, None] + np.arange(CACHE_IDS)]
        return ids, starts, sizes

    def _ask(self, texts: list[str]) -> RaggedArray:
        ids = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        bounds = sizes_to_bounds(np.fromiter(map(len, ids), np.int64, len(ids)))
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), np.uint32, bounds[-1]), bounds
        )


def get_encoder(tokenizer_broadcast: Broadcast) -> Encoder:
    """Return the encoder for a broadcast tokenizer JSON, cached on the worker across tasks.

    The entry is evicted with the broadcast, which Spark removes when the worker moves to other work.
    """
    if tokenizer_broadcast not in _encoder_cache:
        _encoder_cache[tokenizer_broadcast] = Encoder(tokenizer_broadcast.value)
    return _encoder_cache[tokenizer_broadcast]
