"""Compute checksums of formatted conversations by parsing the rendered text."""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm import batches
from tillmart.llm.chat import ChatFormat, parse_instruction_turns

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_ROWS = 4096


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests of the turns and loss text of each conversation in the instruction format.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. The loss columns
    cover the unescaped text in the loss spans. Hashing is sequential, so all parts of a
    conversation are streamed through a single task, one at a time.
    """

    def digest_batches(record_batches: batches.Batches) -> batches.Batches:
        rows = (
            row
            for batch in batches.slice_text_batches(record_batches)
            for row in batch.to_pylist()
        )
        digests = (
            _compute_digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while batch := list(islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch, DIGEST_SCHEMA)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return batches.map_batches(
        sorted_df, digest_batches, from_arrow_schema(DIGEST_SCHEMA)
    )


def _compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_instruction_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = ChatFormat.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(DIGEST_SCHEMA.names, values))
