"""Run a training-data operator on Parquet tables and write the result to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tillmart.llm import (
    chat,
    decontamination,
    language,
    neighbours,
    packing,
    pii,
    quality,
    revisits,
    simhash,
    token_files,
)
from tillmart.llm.tokens import Vocabulary
from tillmart.session import get_or_create_session
from tillmart.sources import files
from tillmart.sources.scratch import materialize, scratch_scope

ARGUMENTS = {
    "documents": {"help": "table of doc_id and text"},
    "labels": {"help": "table of doc_id and quality (0 or 1)"},
    "examples": {"help": "table of text and lang to learn from"},
    "benchmark": {"help": "table of item_id and text"},
    "records": {"help": "table of web archive records"},
    "turns": {"help": "table of conv_id, turn, role and text"},
    "embeddings": {"help": "table of vec_id and embedding to search in"},
    "queries": {"help": "table of vec_id and embedding to search for"},
    "output": {"help": "new folder for the result"},
    "--threshold": {
        "type": float,
        "default": quality.THRESHOLD,
        "help": "least score to keep",
    },
    "--max-distance": {"type": int, "default": simhash.MAX_DISTANCE, "help": "in bits"},
    "--vocabulary": {
        "required": True,
        "metavar": "FILE",
        "help": "a tokenizer's JSON file",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    },
    "--capacity": {
        "type": int,
        "default": packing.SEQUENCE_TOKENS,
        "help": "tokens per sequence",
    },
    "--count": {"type": int, "default": 10, "help": "neighbours per query"},
}


def sift(args: argparse.Namespace) -> None:
    """Filter documents with a quality classifier trained on the labels."""
    docs = _read_table(args.documents)
    input_df = docs.select("text", struct("*").alias("row"))
    scored_df = quality.fit_quality_model(docs, _read_table(args.labels)).score(
        input_df, keep=["row"]
    )
    scored_df.filter(col("score") >= args.threshold).select("row.*").write.parquet(
        args.output
    )


def languages(args: argparse.Namespace) -> None:
    """Detect each document's language."""
    model = language.fit_language_model(_read_table(args.examples))
    model.predict(_read_table(args.documents)).write.parquet(args.output)


def deduplicate(args: argparse.Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    deduplicated_df = simhash.drop_near_duplicates(
        _read_table(args.documents), max_distance=args.max_distance
    )
    deduplicated_df.write.parquet(args.output)


def decontaminate(args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark passage."""
    clean_df = decontamination.drop_contaminated(
        _read_table(args.documents), _read_table(args.benchmark)
    )
    clean_df.write.parquet(args.output)


def redact(args: argparse.Namespace) -> None:
    """Replace personal data (PII) with placeholders."""
    docs = _read_table(args.documents)
    pii.redact_pii(docs, pii.fit_pii(docs)).write.parquet(args.output)


def resolve(args: argparse.Namespace) -> None:
    """Resolve each "not modified" web archive record to its source, headers and payload."""
    records_df = _read_table(args.records)
    revisits.attach_payloads(
        revisits.resolve_revisits(records_df), records_df
    ).write.parquet(args.output)


def render(args: argparse.Namespace) -> None:
    """Format conversations in the instruction format, with their loss masks."""
    chat.format_conversations(_read_table(args.turns)).write.parquet(args.output)


def pack(args: argparse.Namespace) -> None:
    """Pack documents into training sequences of token ids."""
    split_df = packing.cut_pieces(
        _read_table(args.documents), _load_vocabulary(args), args.end_id, args.capacity
    )
    pieces_df = materialize(
        split_df.withColumn("digest", xxhash64("ids")), "cut-pieces"
    )
    placements_df = packing.pack_best_fit(pieces_df.drop("ids"), args.capacity)
    packing.assemble_sequences(placements_df, pieces_df).write.parquet(args.output)


def tokenize(args: argparse.Namespace) -> None:
    """Write the documents' token ids as Simple-8b files."""
    docs = _read_table(args.documents)
    token_files.write_token_files(
        docs, args.output, _load_vocabulary(args), args.end_id
    )


def search(args: argparse.Namespace) -> None:
    """Find the nearest neighbours of each query embedding."""
    index = neighbours.build_index(_read_table(args.embeddings))
    neighbours.find_nearest_neighbours(
        index, _read_table(args.queries), args.count
    ).write.parquet(args.output)


COMMANDS: dict[Callable[[argparse.Namespace], None], Sequence[str]] = {
    sift: ["documents", "labels", "--threshold"],
    languages: ["documents", "examples"],
    deduplicate: ["documents", "--max-distance"],
    decontaminate: ["documents", "benchmark"],
    redact: ["documents"],
    resolve: ["records"],
    render: ["turns"],
    pack: ["documents", "--vocabulary", "--end-id", "--capacity"],
    tokenize: ["documents", "--vocabulary", "--end-id"],
    search: ["embeddings", "queries", "--count"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = get_or_create_session()
    if files.exists(spark, args.output):
        raise SystemExit(f"{args.output} exists already")
    with scratch_scope(spark):
        args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in [*arg_names, "output"]:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def _read_table(path: str) -> DataFrame:
    return get_or_create_session().read.parquet(path)


def _load_vocabulary(args: argparse.Namespace) -> Vocabulary:
    return Vocabulary.load(args.vocabulary, ".")
