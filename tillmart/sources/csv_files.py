"""Lossless reading and writing of feeds as CSV files with headers.

A feed is stored at ``<folder>/<object key>``, as a single file or a directory. An empty field
is null, ``""`` is the empty string and ``NULL`` is null except in string columns. A record that
does not match the declared schema fails the read; use ``tillmart.landing`` for lenient ingestion.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    raise_error,
    struct,
    to_csv,
    when,
    xxhash64,
)

from tillmart.functions.uploads import upload_metadata_columns
from tillmart.schema import FEEDS, PLACEHOLDER, STRING, Feed, to_struct
from tillmart.sources import files

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so keep files small. Higher compression levels save very little.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 50_000,
}

_CORRUPT_RECORD_COLUMN = "_malformed"

_READ_OPTIONS = {
    "escape": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "enforceSchema": False,
    "recursiveFileLookup": True,
    # By default Spark also reads "" as null. A sentinel that is never in the data prevents that.
    "nullValue": "\0null\0",
}


class CsvLayout(NamedTuple):
    """Format options shared by all files of a feed. They are never inferred on read.

    ``multiline``: values may contain line breaks. Such files are not splittable, so the feed should
    be delivered as many files. ``upload_columns``: records end in ``uploadno`` and ``uploaddate``.
    """

    multiline: bool = False
    upload_columns: bool = False


def feed_path(folder: str, feed: Feed) -> str:
    """Return the path of a feed within a delivery directory."""
    return f"{folder}/{feed.object_key}"


def require_feeds(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` unless every feed has at least one non-empty file."""
    missing = [
        feed.object_key
        for feed in FEEDS
        if not files.exists(spark, feed_path(folder, feed))
        or _list_files(spark, [feed_path(folder, feed)]).isEmpty()
    ]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")


def fingerprint(spark: SparkSession, folder: str) -> str:
    """Hash the paths, sizes and modification times of all feed files without opening them."""
    files_df = _list_files(spark, [feed_path(folder, feed) for feed in FEEDS])
    return files_df.select(F.hex(bit_xor(xxhash64(*files_df.columns)))).first()[0]


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(paths).select("path", "length", "modificationTime")


def write_feed(
    df: DataFrame, folder: str, feed: Feed, compressed: bool = False
) -> CsvLayout:
    """Write ``df`` as a new delivery of ``feed`` and return the layout needed to read it back.

    ``compressed`` writes ``.csv.gz`` files, which need no extra read options.
    """
    options = WRITE_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    observation = Observation()
    observed_df = df.observe(observation, count_if(has_line_break(df)).alias("breaks"))
    observed_df.write.options(**options).csv(feed_path(folder, feed))
    return CsvLayout(observation.get["breaks"] > 0, "uploadno" in df.columns)


def has_line_break(df: DataFrame) -> Column:
    """Return a predicate matching rows with a line break in any string column."""
    text = concat_ws("", *[name for name, dtype in df.dtypes if dtype == "string"])
    return text.contains("\n") | text.contains("\r")


def read_feed(
    spark: SparkSession, folder: str, feed: Feed, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read a feed as typed rows in a single pass. The default layout allows splitting files."""
    raw_df = read_raw_records(
        spark.read.option("header", True), feed_path(folder, feed), feed, layout
    )
    error_message = concat(
        rejection_reason(raw_df, feed), lit(", in "), "_metadata.file_path"
    )
    valid_or_raise = when(error_message.isNull(), True).otherwise(
        raise_error(error_message)
    )
    return raw_df.filter(valid_or_raise).select(typed_columns(raw_df, feed))


def read_raw_records(reader, path: str, feed: Feed, layout: CsvLayout) -> DataFrame:
    """Read ``path`` with a batch or streaming ``reader``, keeping every field as a string."""
    names = [
        *(feed.columns if layout.upload_columns else feed.file_columns),
        _CORRUPT_RECORD_COLUMN,
    ]
    reader = reader.options(**_READ_OPTIONS, multiLine=layout.multiline)
    return reader.schema(to_struct(dict.fromkeys(names, STRING))).csv(path)


def field_names(raw_df: DataFrame) -> list[str]:
    """Return the expected CSV header names for a ``read_raw_records`` DataFrame."""
    return [name for name in raw_df.columns if name != _CORRUPT_RECORD_COLUMN]


def record_to_csv(raw_df: DataFrame) -> Column:
    """Serialize a ``read_raw_records`` row back to CSV."""
    return coalesce(
        _CORRUPT_RECORD_COLUMN, to_csv(struct(*field_names(raw_df)), WRITE_OPTIONS)
    )


def rejection_reason(raw_df: DataFrame, feed: Feed) -> Column:
    """Return the validation error for a ``read_raw_records`` row, or null if it is valid."""
    malformed_message = "a record has the wrong number of fields (line breaks in values need the multiline option)"
    cast_errors = [
        when(
            (col(name) != PLACEHOLDER) & col(name).try_cast(dtype).isNull(),
            concat(lit(f"{name} is not a {dtype.simpleString()}: "), name),
        )
        for name in field_names(raw_df)
        if (dtype := feed.columns[name]) != STRING
    ]
    return coalesce(
        when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), malformed_message), *cast_errors
    )


def typed_columns(raw_df: DataFrame, feed: Feed) -> list[Column]:
    """Cast raw fields to the feed's schema. Missing upload columns come from file metadata."""
    source_cols = upload_metadata_columns() | {
        name: col(name) for name in field_names(raw_df)
    }
    return [
        source_cols[name].try_cast(dtype).alias(name)
        for name, dtype in feed.columns.items()
    ]
