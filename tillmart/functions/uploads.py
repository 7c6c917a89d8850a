"""Upload metadata for input files, derived from Spark's ``_metadata`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, pmod, to_date, unix_millis, when, xxhash64

# Epoch milliseconds fit in 42 bits until the year 2109, leaving 21 bits to distinguish files.
_UPLOAD_NUMBERS_PER_MILLISECOND = 1 << 21


def upload_metadata_columns() -> dict[str, Column]:
    """Return ``uploadno`` and ``uploaddate``, which both increase with file modification time.

    The number includes a path hash and is stable across reads. On storage with second-precision
    timestamps, many files can share a timestamp, so the hash uses that whole second's range.
    """
    modified_at = col("_metadata.file_modification_time")
    millis = unix_millis(modified_at)
    hash_range = (
        when(millis % 1000 == 0, 1000).otherwise(1) * _UPLOAD_NUMBERS_PER_MILLISECOND
    )
    upload_no = millis * _UPLOAD_NUMBERS_PER_MILLISECOND + pmod(
        xxhash64("_metadata.file_path"), hash_range
    )
    return {"uploadno": upload_no, "uploaddate": to_date(modified_at)}
