"""Tests for the helpers shared by the operators."""

import operator
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, greatest, lit, when

from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, generate_text, table
from tests.support import collect_rows
from tillmart.llm import batches
from tillmart.llm.columns import prefix_scan
from tillmart.llm.ranges import materialize_range_partitions, sum_preceding_ranges
from tillmart.llm.tokens import Vocabulary
from tillmart.llm.words import CachedWordEncoder, to_ragged_array

EDGE_CASE_FRAGMENTS = st.sampled_from([*" \n\x01'AΣ́\x85", "'s", "<|endoftext|>"])
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
    min_size=1,
    max_size=4,
)


def as_lists(values, offsets):
    return [values[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert as_lists(*vocabulary.encode(pa.array(texts), 7)) == [
        [*reference_token_ids(t), 7] for t in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    filename = "byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(300)]
    actual = as_lists(*Vocabulary.load(filename).encode(pa.array(texts), 7))
    assert actual == [[*reference_token_ids(text, filename), 7] for text in texts]


def test_cache_eviction_does_not_change_results():
    encoder = CachedWordEncoder(
        lambda words: to_ragged_array([w.encode() for w in words], "u1"),
        memory_bytes=2000,
    )
    for seed in range(20):
        texts = [None, generate_text(200, seed, "abc"), " "]
        expected_bytes = list(texts[1].replace(" ", "").encode())
        assert as_lists(*encoder(pa.array(texts))) == [[], expected_bytes, []]


def test_batch_slicing_preserves_rows_and_order():
    batch = pa.record_batch({"text": ["a" * 25, None, "b" * 4, "", "c" * 7, "d"]})
    slices = list(batches.slice_text_batches([batch.slice(0, 0), batch], limit=10))
    assert [len(part) for part in slices] == [1, 4, 1] and pa.concat_batches(
        slices
    ) == batch


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert collect_rows(malformed_df, batches.sanitize_text()) == [("a\ufffdb",)]


@pytest.mark.parametrize(
    ("merge", "plain"), [(operator.add, operator.add), (greatest, max)]
)
def test_prefix_scan_accumulates_across_chunks(spark, merge, plain):
    arrays = [
        [n * 7 % 1000 for n in range(size)] for size in (0, 1, 255, 256, 257, 1500)
    ]
    df = table(spark, "numbers array<int>", [(numbers,) for numbers in arrays])
    expected = [(list(accumulate(numbers, plain, initial=0)),) for numbers in arrays]
    assert collect_rows(df, prefix_scan(col("numbers"), merge)) == expected


def test_ranks_are_contiguous_and_duplicate_keys_span_partitions(spark, at_scale):
    df = spark.range(0, 3000, 1, 30).select(
        when(col("id") % 3 == 0, col("id")).alias("n")
    )
    ranges_df = materialize_range_partitions(df, ["n"], "numbers")
    ranked = sorted(
        collect_rows(
            ranges_df, sum_preceding_ranges(ranges_df, count("*")) + col("place"), "n"
        )
    )
    assert ranked == list(enumerate([None] * 2000 + list(range(0, 3000, 3))))
    assert (
        max(size for _, size in collect_rows(ranges_df.groupBy("range_no").count()))
        < 700
    )
