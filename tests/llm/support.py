"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import collect_rows
from tillmart.llm.queries import VOCABULARY_FILE

# Names of columns that the operators create, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    fingerprint component_id score kept row id key kind size item ids piece start span spans votes
    tokens label draw count metadata rank part total shard range_no place _salt _origin
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "...",
    "ÀB İΣ e\u0301 \u0301x 𝒳😀 a\u00a0b c\u2028d \x1c \x00 中文",
    "it's  THEY'RE <|endoftext|>a<|ENDOFTEXT|> 12.5 \ufeff",
]


def generate_text(num_words, seed=0, alphabet="etaoinshrdlu"):
    """Generate text from random words, a few of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def table(spark, schema, rows):
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def with_conflicting_columns(df):
    """Add placeholder columns whose names collide with those the operators create."""
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, lit("?")))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs and add the conflicting columns."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def make_edge_case_documents(long_text_words=30_000):
    """Return rows covering edge-case texts, a very long text, duplicate rows/ids and a null id."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(long_text_words),
        *[generate_text(n * 37, n) for n in range(1, 12)],
    ]
    return [
        *enumerate(texts),
        (90, "twice"),
        (90, "twice"),
        (90, "other"),
        (None, "no id"),
    ]


@cache
def tokenizer(filename=VOCABULARY_FILE):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))


def reference_token_ids(text, filename=VOCABULARY_FILE):
    """Return the token ids from encoding the full text in a single ``tokenizers`` call."""
    return tokenizer(filename).encode(text or "", add_special_tokens=False).ids


def max_partition_fraction(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)
