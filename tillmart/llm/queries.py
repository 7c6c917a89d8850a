"""Predefined corpus jobs. Each takes a Spark session and the path of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillmart.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    token_files,
)
from tillmart.llm.pii_labelers import ENTITY_TYPES
from tillmart.llm.tables import held_out, read_table
from tillmart.llm.tokens import Vocabulary
from tillmart.sources.scratch import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding itself, of each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % 100 == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries, 10, skip_own_id=True
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents with end token id 0, and return each piece's position and token checksum."""
    pieces = packing.cut_pieces(docs, Vocabulary.load(VOCABULARY_FILE), end_id=0)
    return packing.pack_best_fit(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each one's stream offset and checksum."""
    path = new_scratch_path(spark, "token-files")
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(
        docs, path, Vocabulary.load(VOCABULARY_FILE), end_id=1
    )
    stored = token_files.read_token_files(spark, path)
    digests = stored.withColumn("ids_crc32", crc32("ids")).drop("ids")
    with_offsets = token_files.with_stream_offsets(digests)
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a checksum of ``certain`` PII spans, and all spans as text."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    docs = read_table(spark, folder, "documents")
    return pii.find_pii(docs, pii.fit_pii(docs)).select(
        "doc_id",
        *[
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in ENTITY_TYPES
            if kind.certain
        ],
        sha2(format_spans(F.filter("spans", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scores = train_quality_model(docs, read_table(spark, folder, "labels")).score(docs)
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a quality classifier on text and ``n_chars``, excluding the held-out labels."""
    settings = quality.QualitySettings(metadata=("n_chars",))
    return quality.fit_quality_model(docs, labels.filter(~held_out()), settings)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes fitted without the held-out fold."""
    docs = read_table(spark, folder, "documents")
    predictions = language.fit_language_model(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
