"""Round-trip tests for Simple-8b encoding and token files."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_rows
from tillmart.llm import simple8b, token_files

ESCAPE = simple8b.ESCAPE
BOUNDARY_IDS = st.sampled_from([0, 1, ESCAPE - 1, ESCAPE, 2 * ESCAPE, 2**32 - 1])
IDS = BOUNDARY_IDS | st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(IDS, st.sampled_from([1, 2, 3, 7, 61, 240, 1023]))))
def test_ids_round_trip_and_blocks_decode_independently(runs):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    words, offsets = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(words, offsets, len(ids)), ids)
    for n, start in enumerate(range(0, len(ids), simple8b.BLOCK_IDS)):
        block = ids[start : start + simple8b.BLOCK_IDS]
        assert np.array_equal(
            simple8b.decode(words, offsets[n : n + 2], len(block)), block
        )


@pytest.mark.parametrize("selector", range(12))
def test_encode_chooses_densest_selector(selector):
    count = simple8b.COUNTS[selector]
    width = int(simple8b.WIDTHS[selector])
    words, _ = simple8b.encode(np.full(count, 2**width - 1, np.uint32))
    assert words.tolist() == [selector << 60 | 2 ** int(count * width) - 1]


def test_large_id_is_escaped_without_increasing_bit_width():
    words, offsets = simple8b.encode(np.array([1, 1_000_000, 2, 3], np.uint32))
    packed = 12 << 60 | 3 << 45 | 2 << 30 | simple8b.ESCAPE << 15 | 1
    assert words.tolist() == [packed, 15 << 60 | 1_000_000 - simple8b.ESCAPE]
    assert offsets.tolist() == [0, 2]


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, vocabulary, tmp_path, at_scale
):
    rows = [
        (-5, generate_text(500_000)),
        (-4, generate_text(500_000, 1)),
        *make_edge_case_documents(),
    ][::-1]
    output_dir = tmp_path / "tokens"
    token_files.write_token_files(
        documents(spark, rows), str(output_dir), vocabulary, 1, 1
    )
    tokens_df = token_files.with_stream_offsets(
        token_files.read_token_files(spark, str(output_dir))
    )
    actual = sorted(collect_rows(tokens_df, "start", "doc_id", "n_tokens", "ids"))

    starts, doc_ids, token_counts, token_ids = zip(*actual)
    assert list(starts) == list(accumulate(token_counts[:-1], initial=0))
    assert list(doc_ids) == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    expected = [
        (doc_id, np.array([*reference_token_ids(text), 1], "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert sorted(zip(doc_ids, token_ids), key=repr) == sorted(expected, key=repr)

    paths = sorted(output_dir.glob("part-*"))
    frames = [
        frame for path in paths for frame in token_files.iter_frames(path.read_bytes())
    ]
    assert len(paths) > 4 and b"".join(
        frame.ids().tobytes() for frame in frames
    ) == b"".join(token_ids)
    assert np.array_equal(frames[0].ids(3000, 5100), frames[0].ids()[3000:5100])


def test_corrupt_file_raises_value_error(spark, vocabulary, tmp_path):
    token_files.write_token_files(
        documents(spark, [(1, "a b")]), f"{tmp_path}/t", vocabulary, 1
    )
    (content,) = [path.read_bytes() for path in tmp_path.glob("t/part-*")]
    # Build deliberately corrupted copies of the file as synthetic test data.
    bit_flipped = content[:-9] + bytes([content[-9] ^ 1]) + content[-8:]
    for corrupted in (content[:-8], content[:-3], b"X" + content[1:], bit_flipped):
        with pytest.raises(ValueError):
            list(token_files.iter_frames(corrupted))


def test_empty_input_writes_no_frames(spark, vocabulary, tmp_path):
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, []), output_dir, vocabulary, 1)
    assert token_files.with_stream_offsets(
        token_files.read_token_files(spark, output_dir)
    ).isEmpty()
