"""Encode texts word by word, caching the expensive encoding step for each distinct word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmart.llm.batches import SLICE_BYTES, counts_to_offsets, run_indices

# Variable-length rows stored as flat values and row offsets.
RaggedArray = tuple[np.ndarray, np.ndarray]

# Memory limit for each worker's word cache, enough for about a million words.
MAX_CACHE_BYTES = 40 << 20

# Chunk size for word splitting. Only slices that contain a very long text exceed it.
STRETCH_BYTES = 2 * SLICE_BYTES

_SPACE = re.compile(rb"\s")


def to_ragged_array(lists: Sequence[Sequence[int]], dtype: str) -> RaggedArray:
    """Flatten lists of integers into values and offsets."""
    return np.fromiter(chain.from_iterable(lists), dtype), counts_to_offsets(
        list(map(len, lists))
    )


def iter_chunk_bounds(
    data: bytes | pa.Buffer, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Split ``data[start:end]`` at whitespace into one or more spans of about ``STRETCH_BYTES``."""
    while space := _SPACE.search(data, start + STRETCH_BYTES, end):
        yield start, space.end()
        start = space.end()
    yield start, end


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield zero-copy chunks of the concatenated texts, split at word boundaries.

    Each chunk has one row per input text, which is empty if the text is null or outside the chunk.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    for start, end in iter_chunk_bounds(data or b"", offsets[0], offsets[-1]):
        chunk_offsets = pa.py_buffer(offsets.clip(start, end))
        yield pa.Array.from_buffers(texts.type, len(texts), [None, chunk_offsets, data])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words.

    Return the distinct words, the dictionary index of each word occurrence, and the offsets at
    which each text's words begin.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        counts_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


class CachedWordEncoder:
    """Encodes whole texts using ``encode``, which maps each word in a list to a sequence of values.

    Results are cached in flat arrays. When the cache exceeds ``memory_bytes``, the newer half is
    evicted, because frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], RaggedArray],
        memory_bytes: int = MAX_CACHE_BYTES,
    ):
        self._encode = encode
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._values, self._offsets = encode([])

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Encode ``texts`` as a ragged array with one row per text."""
        values, offsets = zip(*map(self._coded, iter_text_chunks(texts)))
        return np.concatenate(values), sum(offsets)

    def _coded(self, texts: pa.Array) -> RaggedArray:
        distinct_words, word_indices, text_offsets = split_words(texts)
        slots = self._slots_of(distinct_words.cast(pa.string()))
        starts = self._offsets[slots]
        counts = (self._offsets[slots + 1] - starts)[word_indices]
        values = self._values[run_indices(starts[word_indices], counts)]
        while (
            self._words.nbytes + self._values.nbytes + self._offsets.nbytes
            > self._memory_bytes
        ):
            self._forget_newer_half()
        # Arrow's memory pool would otherwise retain the memory of every discarded word array.
        pa.default_memory_pool().release_unused()
        return values, counts_to_offsets(counts)[text_offsets]

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache slot, encoding and inserting any cache misses."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words), -1)
        slots[input_indices[hit_slots]] = hit_slots
        new_words = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        values, offsets = self._encode(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._values)])
        self._values = np.concatenate([self._values, values])
        return slots

    def _forget_newer_half(self) -> None:
        self._words = self._words[: len(self._words) // 2]
        self._offsets = self._offsets[: len(self._words) + 1]
        self._values = self._values[: self._offsets[-1]]
