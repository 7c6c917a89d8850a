"""Tests for benchmark overlap detection against brute-force alignment, using synthetic passages."""

import random
from itertools import combinations

from pyspark.sql.functions import lit

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_multiset, collect_rows
from tillmart.llm import decontamination
from tillmart.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
    overlaps,
)

RULE = OverlapRule()
BENCHMARK_ITEM = "Which of these rivers flows north through three countries before it reaches the sea?"


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def reference_overlaps(doc, item):
    window = min(RULE.window, len(item))
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= shift + n < len(doc) and doc[shift + n] == word
            for n, word in enumerate(item)
        ]
        if sum(matches) > 6 and len(item) >= RULE.min_tokens:
            if (
                max(sum(matches[n : n + window]) for n in range(len(item)))
                >= window - window // 5
            ):
                return True
    return False


def test_seed_masks_cover_all_allowed_mismatch_patterns():
    for length in range(RULE.min_tokens, RULE.window + 1):
        seeds = [
            {start + n for n, bit in enumerate(mask) if bit == "1"}
            for mask in RULE.masks
            for start in range(length - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(length), length // RULE.one_in):
            assert any(seed.isdisjoint(mismatch_positions) for seed in seeds)


def test_edited_passage_overlaps_match_brute_force(spark, at_scale):
    rng = random.Random(0)
    items = [
        generate_text(length, length).split()
        for length in (7, 8, 9, 10, 14, 15, 16, 25, 40)
    ]
    docs = []
    for n in range(300):
        passage = rng.choice(items)[rng.randrange(3) :]
        edited = ["swapped" if rng.random() < 0.17 else word for word in passage]
        docs.append(
            generate_text(n % 5, n).split() + edited + generate_text(n % 3, -n).split()
        )
    overlaps_df = overlaps(
        documents(spark, enumerate(map(" ".join, docs))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    pairs = [(d, i) for d in range(len(docs)) for i in range(len(items))]
    expected = [(d, i) for d, i in pairs if reference_overlaps(docs[d], items[i])]
    assert (
        sorted(collect_rows(overlaps_df, "doc_id", "item_id")) == expected
        and 60 < len(expected) < 240
    )


def test_overlap_detection_ignores_case_and_punctuation(spark):
    reworded = "Q: “WHICH of these\nones flows north—through 3 countries before it reaches the sea”"
    partial_rows = [(2, BENCHMARK_ITEM[:42]), (3, BENCHMARK_ITEM[42:])]
    benchmark_df = benchmark(
        spark, [(7, BENCHMARK_ITEM), (8, "哪条河流向北流经三个国家")]
    )
    overlaps_df = overlaps(
        documents(
            spark, [(1, reworded), *partial_rows, (4, "问:哪条河流向南流经三个国家")]
        ),
        benchmark_df,
    )
    assert sorted(collect_rows(overlaps_df)) == [
        (1, 7, 1, 15, 12, 14),
        (4, 8, 1, 13, 11, 12),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    clean_rows = [row for row in make_edge_case_documents() if row[0] is not None]
    contaminated_rows = [
        (500, f"{generate_text(40_000)} {BENCHMARK_ITEM}"),
        (501, BENCHMARK_ITEM),
        (501, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark_df = benchmark(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (2, None),
            (3, ""),
            (4, "twice"),
        ],
    )
    flags = to_multiset(flag_contaminated(docs, benchmark_df))
    assert (
        flags.total() == len(clean_rows + contaminated_rows)
        and flags[90, False, 0, 0] == 3
    )
    flagged = {row: count for row, count in flags.items() if row[1]}
    assert flagged == {
        (500, True, 2, 14): 1,
        (501, True, 2, 14): 2,
        (None, True, 2, 14): 1,
    }
    assert_same_rows(
        drop_contaminated(docs, benchmark_df), documents(spark, clean_rows)
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    docs = documents(spark, [(1, generate_text(500)), (2, BENCHMARK_ITEM)])
    assert collect_rows(overlaps(docs, benchmark(spark, [(7, BENCHMARK_ITEM)]))) == [
        (2, 7, 0, 14, 14, 14)
    ]


def test_empty_tables_produce_no_overlaps(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_duplicate_texts_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(5000).withColumn("text", lit(generate_text(20)))
    docs, benchmark_df = (
        duplicates_df.withColumnRenamed("id", name) for name in ("doc_id", "item_id")
    )
    flagged_df = flag_contaminated(docs, benchmark_df)
    assert collect_rows(flagged_df.groupBy("contaminated", "n_items").count()) == [
        (True, 5000, 5000)
    ]
