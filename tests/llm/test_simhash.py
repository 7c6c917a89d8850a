"""Test SimHash fingerprinting and grouping against brute-force reference implementations."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import to_multiset, collect_rows
from tillmart.llm import simhash


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(rows, max_distance=3):
    """Find the connected components of (id, unsigned fingerprint) rows by Hamming distance.

    Return a multiset of (id, signed fingerprint, minimum id in the component).
    """
    unvisited, result = {fingerprint for _, fingerprint in rows}, Counter()
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                other
                for other in unvisited
                if (other ^ fingerprint).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        members = [row for row in rows if row[1] in set(component)]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result.update(
            (doc_id, to_signed_int64(fingerprint), min_id)
            for doc_id, fingerprint in members
        )
    return result


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "A b", "a b a b", generate_text(70_000)], ids=len
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) == to_signed_int64(
        reference_fingerprint(text)
    )


@pytest.mark.parametrize(
    ("distance", "longest_list"), [(3, 256), (3, 8), (0, 256), (5, 32)]
)
def test_groups_match_reference_regardless_of_bucket_splitting(
    spark, at_scale, distance, longest_list
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randrange(7))
        fingerprints.append(
            rng.choice(fingerprints[-60:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [
        fingerprints[0] ^ sum(1 << rng.randrange(8) + 8 * n for n in range(3))
        for _ in range(12)
    ]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(24) for _ in range(150)]
    rows = list(zip(rng.sample(range(-50, 1000), len(fingerprints)), fingerprints))
    fingerprints_df = table(
        spark,
        "doc_id long, fingerprint long",
        [(n, to_signed_int64(v)) for n, v in rows],
    )
    result_df = simhash.group_fingerprints(fingerprints_df, distance, longest_list)
    assert to_multiset(result_df) == reference_components(rows, distance)


def test_groups_edge_case_documents_and_near_duplicates(spark):
    original = generate_text(900, 5)
    duplicates = [(200, original.upper()), (201, original + " more")]
    duplicates += [(n, "hot") for n in range(300, 400)]
    rows = [*make_edge_case_documents(), (202, original), *duplicates]
    actual = to_multiset(simhash.near_duplicate_groups(documents(spark, rows)))
    assert actual == reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert {
        group_id for doc_id, _, group_id in actual if doc_id in (1, 2, 201, 202, 399)
    } == {0, 200, 300}


def test_deduplication_keeps_one_document_per_group_with_all_columns(spark, at_scale):
    rows = [
        (3, "a b"),
        *[(2, "A  b")] * 2,
        (5, None),
        (6, ""),
        (7, "y"),
        (7, "x"),
        (None, "x"),
    ]
    docs_df = documents(spark, rows).withColumn("tags", create_map(lit("a"), lit(1)))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [rows[n] for n in (1, 3, 6, 7)]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
