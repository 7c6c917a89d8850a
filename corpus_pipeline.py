"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last returns the five columns of
``documents``; extra input columns are dropped. Empty input produces empty output in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillmart.llm import decontamination, pii, quality, queries, simhash
from tillmart.llm.tables import DOCUMENT_COLUMNS, read_table
from tillmart.sources.scratch import new_persistent_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality classifier's threshold.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no valid labels, all documents are kept.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = queries.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored_df = model.score(docs, keep=DOCUMENT_COLUMNS)
    return scored_df.filter(col("score") >= quality.THRESHOLD).drop("score")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Duplicate rows are reduced to one, but all rows
    with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped
    together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), benchmark_df
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` from the redacted text.

    No rows are dropped. Null text remains null and keeps its original ``n_chars``.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    redacted_df = pii.redact_pii(docs, pii.fit_pii(docs))
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most 2048 tokens.

    Every input row is packed. Null or empty text becomes a piece containing only the EOS token.
    """
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet to ``output_dir/<stage>`` and read by the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Existing data is
    never overwritten.
    """
    output_dir = output_dir or new_persistent_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(f"{output_dir}/{name}")
    return df
