"""Tests for sequence packing against a sequential best-fit-decreasing baseline."""

import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import crc32, lit

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_multiset, collect_rows
from tillmart.llm.packing import pack_best_fit, cut_pieces, assemble_sequences

RNG = random.Random(0)
LENGTHS = {
    "documents": [min(2048, 1 + int(RNG.lognormvariate(6.3, 1))) for _ in range(3000)],
    "uniform": [RNG.randint(1, 2048) for _ in range(2000)],
    "mostly empty": [1] * 9000 + [700] * 10 + list(range(2, 90)),
    "just over a third": [683] * 501,
}


def make_pieces_df(spark, lengths):
    return with_conflicting_columns(
        table(spark, "doc_id long, length long", enumerate(lengths))
    )


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(packed_df, capacity):
    """Assert pieces are contiguous and within capacity, and return their lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return sorted(sequences.values())


def test_assigns_each_piece_to_best_fit_sequence(spark):
    packed_df = pack_best_fit(make_pieces_df(spark, [2, 3, 4, 6, 7, 8, 10]), 10)
    assert validate_sequences(packed_df, 10) == [[6, 4], [7, 3], [8, 2], [10]]


@pytest.mark.parametrize("name", LENGTHS)
def test_packing_is_within_half_a_percent_of_sequential_best_fit(spark, at_scale, name):
    packed_df = pack_best_fit(make_pieces_df(spark, LENGTHS[name]))
    assert sorted(collect_rows(packed_df, "doc_id", "length")) == list(
        enumerate(LENGTHS[name])
    )
    assert len(validate_sequences(packed_df, 2048)) <= 1.005 * sequential_best_fit(
        LENGTHS[name], 2048
    )


def test_packing_is_independent_of_input_partitioning(spark, request):
    pieces_df = make_pieces_df(spark, [n % 7 + 3 for n in range(200)])
    single_partition_result = pack_best_fit(pieces_df.coalesce(1), 16).toArrow()
    request.getfixturevalue("at_scale")
    assert_same_rows(
        pack_best_fit(pieces_df.repartition(5), 16), single_partition_result
    )


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    pieces_df = make_pieces_df(spark, [None, 0, -1, 11, 5]).withColumn(
        "offset", lit("old")
    )
    assignments = collect_rows(
        pack_best_fit(pieces_df, 10).orderBy("doc_id"), "sequence_id", "offset"
    )
    assert assignments == [(None, None)] * 4 + [(0, 0)]


def test_edge_case_documents_are_split_packed_and_assembled_losslessly(
    spark, vocabulary
):
    rows = [*make_edge_case_documents(), (100, "a " * 2047), (101, "a " * 2048)]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text), 0], "<u4")
        for piece_index, piece in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected[
                doc_id, piece_index, piece_index * 2048, len(piece), piece.tobytes()
            ] += 1
    pieces_df = cut_pieces(documents(spark, rows), vocabulary, end_id=0)
    assert to_multiset(pieces_df) == expected

    pieces_df = pieces_df.withColumn("digest", crc32("ids"))
    sequences = collect_rows(
        assemble_sequences(pack_best_fit(pieces_df.drop("ids")), pieces_df),
        "ids",
        "lengths",
    )
    unpacked_pieces = [
        token_bytes[4 * (end - length) : 4 * end]
        for token_bytes, lengths in sequences
        for length, end in zip(lengths, accumulate(lengths))
    ]
    assert sorted(unpacked_pieces) == sorted(row[-1] for row in expected.elements())
    assert max(len(token_bytes) for token_bytes, _ in sequences) == 4 * 2048


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_best_fit(
        cut_pieces(documents(spark, []), vocabulary, end_id=0)
    ).isEmpty()
