"""Format conversations for fine-tuning with a compiled chat template and compute loss masks."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm import batches
from tillmart.llm.ranges import materialize_range_partitions, sum_preceding_ranges
from tillmart.llm.template_compiler import Template
from tillmart.operators.joins import lookup_join
from tillmart.sources.scratch import materialize

TURNS_PER_PART = 1024

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings that only the template may emit."""

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters, and no backslash"
            )
        self.compile()

    def compile(self) -> Template:
        return Template(self.template, self.constants)

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of every control string.

        Matching is case-insensitive and includes control string prefixes at the end of the text,
        so that a template cannot accidentally complete a control string.
        """
        return self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"\\(\\?)", r"\1", text)

    @cached_property
    def _unsafe(self) -> re.Pattern:
        alternatives = [r"\\"]
        for control in self.control_strings:
            truncated_patterns = [
                re.escape(control[1:end]) + r"\s*\Z" for end in range(1, len(control))
            ]
            lookahead = "|".join([re.escape(control[1:]), *truncated_patterns])
            alternatives.append(f"{re.escape(control[0])}(?={lookahead})")
        return re.compile("|".join(alternatives), re.IGNORECASE)


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%}
                {{ '[INST] ' + message.content + ' [/INST]' }}
            {%- else -%}
                {{ '[ROLE]' + message.role + '[/ROLE]' }}
                {%- if message.role == 'assistant' -%}
                    {% generation %}{{ message.content }}{% endgeneration %}
                {%- else -%}
                    {{ message.content }}
                {%- endif -%}
                {{ eos_token }}
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[ROLE]assistant[/ROLE]{% endif -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)
_INSTRUCTION_TURN_PATTERN = re.compile(
    r"(?s)\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[/ROLE\](.*?)</s>"
)


def parse_instruction_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``INSTRUCTION_FORMAT`` into (role, text) pairs."""
    unescape = ChatFormat.unescape
    return [
        (
            ("user", unescape(turn[1]))
            if turn[2] is None
            else (unescape(turn[2]), unescape(turn[3]))
        )
        for turn in _INSTRUCTION_TURN_PATTERN.finditer(text)
    ]


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of (``conv_id``, ``turn``, ``role``, ``text``) in turn order.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``: the end-exclusive code point ranges
    inside generation markers. Each conversation produces one row (part 0) unless it exceeds
    ``turns_per_part`` turns. Longer ones are split into parts that are rendered in parallel and
    concatenate to the full text.

    A null text or role becomes an empty string. Null turns sort last, and ties are broken by role
    and text. Duplicate rows are kept as repeated turns. Null ids are grouped into one conversation.
    Empty input produces empty output.
    """

    def render_batches(record_batches: batches.Batches) -> batches.Batches:
        template = chat_format.compile()
        escape = chat_format.escape

        def render_row(row: dict) -> dict:
            messages = [
                {"role": escape(turn["role"]), "content": escape(turn["text"])}
                for turn in row["turns"]
            ]
            text, spans = template.render(
                messages, row["part"] * turns_per_part, row["total"]
            )
            return row | {"text": text, "loss_spans": spans}

        for batch in record_batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [render_row(row) for row in rows], FORMATTED_SCHEMA
                )

    sorted_turns = sort_array(collect_list("message")).alias("turns")
    parts_df = (
        _split_into_parts(turns_df, turns_per_part)
        .groupBy("conv_id", "part", "total")
        .agg(sorted_turns)
    )
    return batches.map_batches(
        parts_df, render_batches, from_arrow_schema(FORMATTED_SCHEMA)
    )


def _message_struct() -> Column:
    """Build a message struct that sorts in turn order, with null turns last."""
    is_null_turn = col("turn").isNull().alias("last")
    return struct(
        is_null_turn, "turn", batches.sanitize_text("role"), batches.sanitize_text()
    ).alias("message")


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each ``message`` a ``part``, plus a ``total`` turn count in multi-part conversations."""
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct(col("conv_id").cast("long").alias("id"))
    messages_df = turns_df.select(join_key.alias("key"), _message_struct())
    turn_counts_df = messages_df.groupBy("key").agg(count("*").alias("total"))
    oversized_df = materialize(
        turn_counts_df.where(col("total") > turns_per_part), "long-conversations"
    )
    parts_df = lookup_join(messages_df, oversized_df, ["key"]).withColumn(
        "part", lit(0).cast("long")
    )
    if not oversized_df.isEmpty():
        ranges_df = materialize_range_partitions(
            parts_df.dropna(subset="total"), ["key", "message"], "turns"
        )
        rank = sum_preceding_ranges(ranges_df, count("*")) + col("place")
        ranked_df = ranges_df.withColumn("rank", rank)
        min_ranks_df = ranked_df.groupBy("key").agg(F.min("rank").alias("first"))
        part = floor((col("rank") - col("first")) / turns_per_part)
        split_df = lookup_join(ranked_df, min_ranks_df, ["key"]).withColumn(
            "part", part
        )
        parts_df = parts_df.where(col("total").isNull()).unionByName(
            split_df.select(parts_df.columns)
        )
    return parts_df.select(col("key.id").alias("conv_id"), "part", "total", "message")
