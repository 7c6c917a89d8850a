"""Read a folder of uploaded files as landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    substring_index,
    xxhash64,
)

from tillmart.functions.uploads import upload_metadata_columns
from tillmart.schema import LANDING_LINES, UPLOAD
from tillmart.sources.scratch import materialize


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as numbered lines, each with its file's ``uploaddate``.

    A file's object key is its last two path segments. Its upload number and date are derived from
    its modification time, so a correction supersedes the original. Large files are read in
    parallel blocks, with line numbers offset by the line counts of the preceding blocks.
    """
    metadata = col("_metadata")
    raw_lines = spark.read.option("recursiveFileLookup", True).text(folder)
    lines = raw_lines.withColumns(upload_metadata_columns()).select(
        *UPLOAD,
        xxhash64(metadata.file_path).alias("file"),
        substring_index(metadata.file_path, "/", -2).alias("objectkey"),
        metadata.file_block_start.alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("linetext"),
    )
    # The generated IDs are consecutive within a block. Materialize them so they stay stable.
    lines = materialize(lines, "uploads")
    block_aggs = [count("*").alias("size"), F.max("serial").alias("last_serial")]
    blocks = materialize(
        lines.groupBy("uploadno", "file", "block").agg(*block_aggs), "blocks"
    )
    if (
        not blocks.groupBy("uploadno", "block")
        .count()
        .filter(col("count") > 1)
        .isEmpty()
    ):
        raise ValueError(
            f"two files below {folder} share an upload number; write them again"
        )
    last_lineno = F.sum("size").over(Window.partitionBy("uploadno").orderBy("block"))
    offsets = blocks.withColumn("shift", last_lineno - col("last_serial"))
    numbered_lines = lines.join(offsets, ["uploadno", "block"])
    numbered_lines = numbered_lines.withColumn("lineno", col("serial") + col("shift"))
    return numbered_lines.select(*LANDING_LINES, "uploaddate")
