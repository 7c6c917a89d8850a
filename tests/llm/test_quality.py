"""Tests for the factorisation machine and the quality classifier built on it."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tests.llm.support import documents, make_edge_case_documents, generate_text, table
from tests.support import assert_same_rows, collect_rows
from tillmart.llm import queries
from tillmart.llm.factorisation import FactorisationMachine, SparseRows
from tillmart.llm.quality import QualitySettings, fit_quality_model
from tillmart.llm.tables import held_out, read_table


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def test_linear_time_scores_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=30), rng.normal(size=(4, 30)) / 3)
    rows = SparseRows(
        np.array([0, 1, 6, 15]), rng.permutation(30)[:15], rng.normal(size=15)
    )
    expected = []
    for n in range(3):
        row = rows.take(np.array([n]))
        terms = (model.factors[:, row.features] * row.values).T
        pairwise_sum = sum(left @ right for left, right in combinations(terms, 2))
        expected.append(
            1 / (1 + np.exp(-model.weights[row.features] @ row.values - pairwise_sum))
        )
    assert model.probabilities(rows) == pytest.approx(expected)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    rows = [(n, ["aaa", "bbb"][n % 2], ["news", None][n // 2 % 2]) for n in range(40)]
    docs = table(spark, "doc_id long, text string, site string", rows)
    ground_truth = [(n, int(n % 4 in (0, 3))) for n in range(40)]
    model = fit_quality_model(
        docs, labels(spark, ground_truth[4:]), QualitySettings(metadata=("site",))
    )
    assert (
        sorted(collect_rows(model.score(docs), "doc_id", F.round("score")))
        == ground_truth
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_history):
    scores_df = queries.quality_scores(spark, medium_history).filter("held_out")
    eval_df = scores_df.join(read_table(spark, medium_history, "labels"), "doc_id")
    accuracy_expr = avg((col("predicted") == col("quality")).cast("int"))
    accuracy_by_label = dict(
        collect_rows(eval_df.groupBy("quality").agg(accuracy_expr))
    )
    assert accuracy_by_label[0] >= 0.9 and accuracy_by_label[1] >= 0.98


def test_scores_are_independent_of_held_out_labels_lang_source_and_partitioning(
    spark, small_history
):
    docs, labels_df = (
        read_table(spark, small_history, name) for name in ("documents", "labels")
    )
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    modified_docs = docs.withColumns(
        {"lang": lit("xx"), "source": lit(None)}
    ).repartition(3)
    assert_same_rows(
        queries.train_quality_model(
            modified_docs, labels_df.withColumn("quality", flipped_label)
        ).score(modified_docs),
        queries.train_quality_model(docs, labels_df).score(docs),
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    spam_rows = [
        (200 + n, f"BUY!!! {word} " * 40)
        for n, word in enumerate(generate_text(10).split())
    ]
    rows = make_edge_case_documents() + spam_rows
    edge_case_labels = [(None, 1), (1, None), (90, 0), (90, 1), (999, 0)]
    labels_df = labels(
        spark,
        [(doc_id, int((doc_id or 0) < 200)) for doc_id, _ in rows] + edge_case_labels,
    )
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, labels_df, QualitySettings(sample_rows=25, sample_entries=20_000)
    )
    scored_df = model.score(docs, keep=docs.columns)
    assert sorted(scored_df.columns) == sorted(docs.columns)
    scores = collect_rows(scored_df, "text", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    score_by_text = dict(scores)
    assert (
        set(scores) == set(score_by_text.items())
        and score_by_text[None] == score_by_text[""]
    )
    assert max(score_by_text[text] for _, text in spam_rows) < 0.3


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "text")])
    model = fit_quality_model(docs, labels(spark, []))
    assert collect_rows(model.score(docs)) == [(1, 0.5)]
    assert model.score(documents(spark, [])).isEmpty()
