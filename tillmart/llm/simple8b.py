"""Simple-8b word-aligned encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of each 64-bit word select how many values are packed into the other 60. Ids are
encoded in word-aligned blocks, so each block can be decoded independently. An id of ``ESCAPE`` or
more would increase the bit width of adjacent values, so it is stored as ``ESCAPE`` and its overflow
is appended after the block's ids.
"""

from __future__ import annotations

import numpy as np

from tillmart.llm.batches import counts_to_offsets, run_indices

# Values per word and bits per value, indexed by selector. The first two encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
PAYLOAD_BITS = np.uint64(60)

BLOCK_IDS = 1024
ESCAPE = (1 << 15) - 1


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ``ids``, returning the packed words and the blocks' word offsets."""
    id_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    escaped = np.flatnonzero(ids >= ESCAPE)
    block_ends = id_offsets[escaped // BLOCK_IDS + 1]
    values = np.insert(np.minimum(ids, ESCAPE), block_ends, ids[escaped] - ESCAPE)
    block_bounds = id_offsets + np.searchsorted(escaped, id_offsets)
    best_selectors = _densest_selectors(values, block_bounds)
    word_starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, num_slots, width in _iter_selector_layouts(selectors):
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(num_slots):
            packed |= values[starts + slot].astype(np.uint64) << (
                width * np.uint64(slot)
            )
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, block_bounds)


def decode(words: np.ndarray, block_offsets: np.ndarray, count: int) -> np.ndarray:
    """Decode the ``count`` ids in the consecutive blocks of ``words`` at ``block_offsets``."""
    words = words[block_offsets[0] : block_offsets[-1]]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    word_starts = counts_to_offsets(COUNTS[selectors])
    values = np.zeros(word_starts[-1], "<u4")
    for word_indices, num_slots, width in _iter_selector_layouts(selectors):
        starts = word_starts[word_indices]
        packed = words[word_indices]
        mask = np.uint64((1 << int(width)) - 1)
        for slot in range(num_slots):
            values[starts + slot] = (packed >> (width * np.uint64(slot))) & mask
    block_bounds = word_starts[block_offsets - block_offsets[0]]
    id_ends = block_bounds[:-1] + np.minimum(
        BLOCK_IDS, count - np.arange(0, count, BLOCK_IDS)
    )
    overflow_indices = run_indices(id_ends, block_bounds[1:] - id_ends)
    ids = np.delete(values, overflow_indices)
    ids[ids == ESCAPE] += values[overflow_indices]
    return ids


def _iter_selector_layouts(selectors: np.ndarray):
    """Yield (word indices, values per word, bit width) for each used selector with a payload."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if WIDTHS[selector]:
            yield np.flatnonzero(selectors == selector), COUNTS[selector], WIDTHS[
                selector
            ]


def _densest_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most values within the block."""
    best_selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    sentinel = np.iinfo(np.uint32).max
    lookahead = np.concatenate([values, np.full(COUNTS[0], sentinel, np.uint32)])
    lookahead[block_bounds] = sentinel
    window_max = values.copy()
    for selector in reversed(range(len(COUNTS) - 1)):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                window_max, lookahead[offset : offset + len(values)], out=window_max
            )
        fits = window_max < 1 << int(WIDTHS[selector])
        if not fits.any():
            break
        best_selectors -= fits
    return best_selectors


def _find_word_starts(
    best_selectors: np.ndarray, block_bounds: np.ndarray
) -> np.ndarray:
    """Find the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_start)
