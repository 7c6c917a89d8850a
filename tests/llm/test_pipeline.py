"""Tests for the corpus pipeline and predefined queries on the sample corpus plus synthetic rows."""

import shutil
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_documents,
    reference_token_ids,
    table,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_fingerprint
from tests.support import to_multiset, collect_rows, run_queries_concurrently
from tillmart.llm import queries
from tillmart.llm.tables import DOCUMENT_COLUMNS, read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK, ORIGINAL, COPY, NEAR_COPY, LEAK, PERSONAL = range(9000, 9006)


@pytest.fixture(scope="module")
def corpus(spark, small_history, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = read_table(spark, small_history, "documents")
    high_quality_df = docs.join(
        read_table(spark, small_history, "labels").filter("quality = 1"), "doc_id"
    )
    candidates_df = high_quality_df.filter(
        "n_chars > 3000 AND text NOT RLIKE '[0-9]'"
    ).orderBy("doc_id")
    original_text, leak_base, pii_base = (
        " ".join(row.text.split(" ")[::-1]) for row in candidates_df.take(3)
    )
    synthetic_texts = {
        JUNK: "CHEAP!! " * 200,
        ORIGINAL: original_text,
        COPY: original_text,
        NEAR_COPY: original_text + " more",
        LEAK: f"{leak_base} {read_table(spark, small_history, 'benchmark').first().text}",
        PERSONAL: f"kim@example.org 10.1.2.3 password=made0up0 {pii_base}",
    }
    synthetic_rows = [
        (doc_id, text, "en", "test", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    docs.union(table(spark, SCHEMA, synthetic_rows)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        shutil.copy(Path(small_history, f"{name}.parquet"), corpus_dir)
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path):
    packed_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    outputs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == DOCUMENT_COLUMNS for df in outputs[:-1])

    ids_by_stage = [
        {doc_id for (doc_id,) in collect_rows(df, "doc_id")} for df in outputs
    ]
    assert (
        ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
    )
    assert [
        sorted(doc_id for doc_id in ids if doc_id >= JUNK) for ids in ids_by_stage[:3]
    ] == [
        [ORIGINAL, COPY, NEAR_COPY, LEAK, PERSONAL],
        [ORIGINAL, LEAK, PERSONAL],
        [ORIGINAL, PERSONAL],
    ]
    high_quality_df = read_table(spark, corpus, "labels").filter("quality = 1")
    assert {
        doc_id for (doc_id,) in collect_rows(high_quality_df, "doc_id")
    } <= ids_by_stage[0]

    texts = dict(collect_rows(outputs[3], "doc_id", "text"))
    assert texts[PERSONAL].startswith("[EMAIL] [IP] password=[SECRET] ")
    assert outputs[3].filter("n_chars != length(text)").isEmpty()
    token_counts = dict(collect_rows(packed_df.groupBy("doc_id").agg(F.sum("length"))))
    assert token_counts == {
        doc_id: len(reference_token_ids(text)) + 1 for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_and_empty_input(spark, corpus, rows):
    unlabelled_rows = [
        (doc_id if doc_id is None else -1 - doc_id, text) for doc_id, text in rows
    ]
    docs = with_conflicting_columns(table(spark, SCHEMA, unlabelled_rows))
    jobs = {
        name: lambda spark, corpus_dir, stage=stage: stage(spark, docs, corpus_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    results = [
        job.result() for job in run_queries_concurrently(spark, jobs, corpus).values()
    ]
    filtered, deduplicated, decontaminated, redacted, packed = results

    assert all(result.column_names == DOCUMENT_COLUMNS for result in results[:-1])
    assert (
        to_multiset(filtered)
        == to_multiset(decontaminated)
        == to_multiset(docs.select(DOCUMENT_COLUMNS))
    )
    dropped_ids = [
        row[0] for row in (to_multiset(filtered) - to_multiset(deduplicated)).elements()
    ]
    assert sorted(dropped_ids) == ([-91, -91, -2, -1] if rows else [])
    assert to_multiset(redacted.drop_columns("n_chars")) == to_multiset(
        filtered.drop_columns("n_chars")
    )
    assert packed["piece"].to_pylist().count(0) == len(rows)


def test_queries_return_digests_of_operator_output(spark, corpus):
    jobs = [
        queries.packed_pieces,
        queries.stored_token_digests,
        queries.near_duplicate_components,
        queries.personal_data_spans,
        queries.benchmark_contamination,
    ]
    results = run_queries_concurrently(
        spark, {job: job for job in jobs}, corpus
    ).values()
    pieces, token_digests, components, pii_spans, contamination = (
        to_multiset(job.result()) for job in results
    )

    offset = 0
    for doc_id, text in sorted(
        collect_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    ):
        token_ids = reference_token_ids(text)
        first_piece = np.array([*token_ids, 0][:2048], "<u4")
        assert (doc_id, 0, 0, len(first_piece), zlib.crc32(first_piece)) in {
            row[:5] for row in pieces
        }
        assert (
            doc_id,
            offset,
            len(token_ids) + 1,
            zlib.crc32(np.array([*token_ids, 1], "<u4")),
        ) in token_digests
        assert (doc_id, f"{reference_fingerprint(text):016x}") in {
            row[:2] for row in components
        }
        offset += len(token_ids) + 1
    hashed_spans = "email:0:15,ip:16:24"
    digest = sha256(hashed_spans.encode()).hexdigest()
    assert (PERSONAL, 1, 1, 0, 0, digest, f"{hashed_spans},secret:34:42") in pii_spans
    assert {(LEAK, True), (ORIGINAL, False)} <= {row[:2] for row in contamination}
