"""Tests that processing long texts in chunks does not change results. All text is synthetic."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tillmart.llm import quality, simhash, words

FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", " ", "a", "A ", "b.", "é", "😀"]
)
TEXTS = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5
)
SIZES = st.integers(1, 12)

examples = settings(max_examples=200, deadline=None, database=None)


def patch_chunk_size(chunk_size):
    return patch.object(words, "STRETCH_BYTES", chunk_size)


def make_sliced_array(texts):
    return pa.array(["row before", *texts, "row after"])[1:-1]


@examples
@given(TEXTS, SIZES)
def test_chunking_preserves_text_and_word_boundaries(texts, chunk_size):
    with patch_chunk_size(chunk_size):
        chunks = [
            chunk.to_pylist()
            for chunk in words.iter_text_chunks(make_sliced_array(texts))
        ]
    for text, text_chunks in zip(texts, zip(*chunks), strict=True):
        assert "".join(text_chunks) == (text or "")
        assert " ".join(text_chunks).encode().split() == (text or "").encode().split()


@examples
@given(TEXTS, SIZES, st.integers(1, 4))
def test_chunking_preserves_fingerprints_token_ids_and_features(
    vocabulary, texts, chunk_size, width
):
    def compute_results():
        column = make_sliced_array(texts).fill_null("")
        batch = pa.record_batch({"text": column, "metadata": [[3]] * len(texts)})
        sparse = quality._extract_features(batch, 64)
        arrays = [
            *vocabulary.encode(column, 1),
            sparse.offsets,
            sparse.features,
            sparse.values,
        ]
        fingerprints = [
            simhash.fingerprint(text.encode(), width) for text in column.to_pylist()
        ]
        return fingerprints, [array.tolist() for array in arrays]

    expected = compute_results()
    with patch_chunk_size(chunk_size):
        assert compute_results() == expected


def test_fingerprint_peak_memory_is_below_text_size():
    text = f"{generate_text(2000)} ".encode() * 800
    tracemalloc.start()
    try:
        with patch_chunk_size(1 << 14):
            simhash.fingerprint(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text)
