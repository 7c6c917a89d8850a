"""Plain Parquet tables with explicit schemas, supporting overwrite, append, upsert and compaction.

A table supports one writer at a time and can be read by any Parquet-compatible engine.
"""

from __future__ import annotations

import dataclasses
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from tillmart.operators.common_values import DictionaryEncoder
from tillmart.operators.compact_rows import TextColumnPacker
from tillmart.schema import Columns, to_struct
from tillmart.session import clone_session
from tillmart.sources import files
from tillmart.sources.sizes import estimate_size_bytes

# Spark's _SUCCESS marker is not enough: some committers delete it whenever a job starts.
COMMIT_MARKER = ".complete"

# Below this size, adaptive query execution may coalesce a whole shuffle into a single task.
TINY_TABLE_BYTES = 4 * 2**20

# Files below this size are candidates for compaction.
SMALL_FILE_BYTES = 16 * 2**20

# Maximum number of values in an IN filter on the sort column.
MAX_IN_LIST_VALUES = 512

# Used unless the session sets a codec. Spark's default, Snappy, cannot compress hex ids.
DEFAULT_CODEC = "zstd"

# A task reads at most nine staged files and can keep as many writers open, which avoids a sort.
_COPY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet directory, optionally partitioned by a low-cardinality column such as a date.

    ``generated`` columns are computed at write time, so they are not shuffled.
    Files are sorted by ``sort_by``, so filters on it can skip data using Parquet statistics.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: str | None = None
    sort_by: str | None = None
    generated: dict[str, Column] = dataclasses.field(default_factory=dict)

    @classmethod
    def store(cls, df: DataFrame, path: str) -> Table:
        """Create or overwrite the table at ``path`` with ``df``, preserving row order."""
        columns = {field.name: field.dataType for field in df.schema}
        return cls(df.sparkSession, path, columns).replace(df)

    def with_columns(self, **extra_columns: DataType) -> Table:
        """Return this table with extra columns, which are null in files that lack them."""
        return dataclasses.replace(self, columns=self.columns | extra_columns)

    def exists(self) -> bool:
        """Return whether at least one write has been committed. Partial writes do not count."""
        return any(
            files.exists(self.spark, f"{self.path}/{name}")
            for name in (COMMIT_MARKER, "_SUCCESS")
        )

    def is_started(self) -> bool:
        """Return whether any write has started, meaning the table may contain rows."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, raising ``FileNotFoundError`` if no write has been committed."""
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self.read_so_far()

    def read_so_far(self) -> DataFrame:
        """Read a possibly uncommitted table, using the staged rows of any interrupted rewrite."""
        existing_df = self._scan(self.path)
        pending_df = self._pending_rewrite()
        if pending_df is None:
            return existing_df
        return existing_df.filter(~self.touched_by(pending_df)).union(pending_df)

    def touched_by(self, df: DataFrame) -> Column:
        """Return a filter that prunes a scan to the partitions present in ``df``.

        One value per partition is collected to the driver, as a string: a mistyped date in an
        early century does not round-trip through Python's date type.
        """
        if not self.partition_by:
            return lit(True)
        partition_col = col(self.partition_by).cast("string")
        partitions_df = df.select(self.partition_by).distinct()
        return _null_safe_isin(
            partition_col,
            [value for (value,) in partitions_df.select(partition_col).collect()],
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read the table with best-effort pruning by the partition and sort values in ``df``."""
        existing_df = self.read_so_far().filter(self.touched_by(df))
        if not self.sort_by:
            return existing_df
        sort_values = [
            value
            for (value,) in df.select(self.sort_by)
            .distinct()
            .take(MAX_IN_LIST_VALUES + 1)
        ]
        if len(sort_values) > MAX_IN_LIST_VALUES:
            return existing_df
        return existing_df.filter(_null_safe_isin(col(self.sort_by), sort_values))

    def replace(self, df: DataFrame, dictionary_cols: Sequence[str] = ()) -> Table:
        """Overwrite the table with ``df``. Refuse a non-table directory with unrelated files."""
        table_prefixes = (".", "_", "part-", f"{self.partition_by}=")
        names = [] if self.exists() else files.list_entry_names(self.spark, self.path)
        if not all(name.startswith(table_prefixes) for name in names):
            raise FileExistsError(
                f"{self.path} holds files that are not part of a table"
            )
        clustered_df = self.gathered(df, dictionary_cols)
        return self._write(clustered_df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame, dictionary_cols: Sequence[str] = ()) -> Table:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self._finish_rewrite()
        return self._write(self.gathered(df, dictionary_cols), "append")

    def append_new(
        self,
        df: DataFrame,
        exclude_existing: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Table:
        """Append ``exclude_existing(df, existing)``, reading only the partitions in ``df``."""
        if not self.is_started():
            return self.append(df)
        self._finish_rewrite()
        return self.append(exclude_existing(df, self.near(df)))

    def rewrite(
        self, partition_filter: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> Table:
        """Overwrite the matching partitions with their transformed rows, leaving others unchanged.

        ``transform`` must leave at least one row in every partition, and keep each partition's rows
        sorted and in few tasks, as ``gathered`` does: they are not shuffled again. Spark deletes a
        partition just before moving its replacement in, so the new rows are first staged and marked
        as pending. After a failure, readers use the staged rows and the next writer completes the
        swap.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to rewrite")
        self._finish_rewrite()
        transformed_df = transform(self.read().filter(partition_filter))
        with files.working_folder(self.spark, self._rewrites) as staging_dir:
            self._writer(transformed_df).parquet(
                f"{staging_dir}/rows", partitionBy=self.partition_by
            )
            files.write_text(
                self.spark, self._pending_note, staging_dir.rpartition("/")[2]
            )
            self._finish_rewrite()
        return self

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> Table:
        """Insert ``df``, replacing existing rows with the same non-null keys.

        The keys must determine the partition. ``df`` is evaluated several times.
        """
        if not self.exists():
            return self.replace(df)

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return self.gathered(
                existing_df.join(df, list(keys), "left_anti").unionByName(df)
            )

        return self.rewrite(self.touched_by(df), apply_upsert)

    def fragmented(self) -> Column:
        """Return a filter matching partitions that have more than one small file."""
        self._finish_rewrite()
        small_file_rows_df = self.read().filter(
            col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        files_df = small_file_rows_df.select(
            self.partition_by, "_metadata.file_name"
        ).distinct()
        return self.touched_by(
            files_df.groupBy(self.partition_by).count().filter(col("count") > 1)
        )

    def compact(self) -> Table:
        """Merge the small files left by appends in each partition, without changing the data."""
        return self.rewrite(self.fragmented(), self.gathered)

    def gathered(self, df: DataFrame, dictionary_cols: Sequence[str] = ()) -> DataFrame:
        """Cluster and sort rows by partition so that each is written as a few well-sized files.

        Rebalancing splits a skewed partition across tasks. For a tiny table it would leave one task
        writing every partition directory, so such a table is repartitioned over all cores instead.

        ``dictionary_cols`` are encoded with ``DictionaryEncoder`` for the shuffle. This reads the
        first rows a second time, so only pass them when ``df`` is read directly from files.
        """
        if not self.partition_by:
            return self._sorted(df)
        payload_cols = self.columns.keys() - {
            self.partition_by,
            self.sort_by,
            *self.generated,
        }
        encoder = DictionaryEncoder(df, dictionary_cols)
        encoded_df = encoder.number(df)
        packer = TextColumnPacker(encoded_df, keep=set(df.columns) - payload_cols)
        packed_df = packer.join(encoded_df)
        if estimate_size_bytes(df) < TINY_TABLE_BYTES:
            shuffled_df = packed_df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        else:
            shuffled_df = packed_df.hint("rebalance", self.partition_by)
        return packer.split(encoder.spell_out(self._sorted(shuffled_df)))

    def leftovers(self) -> list[str]:
        """List staging directories orphaned by interrupted rewrites. They are safe to delete."""
        self._finish_rewrite()
        names = files.list_entry_names(self.spark, self._rewrites)
        paths = [f"{self._rewrites}/{name}" for name in names]
        return [path for path in paths if path != self._pending_note]

    @property
    def _rewrites(self) -> str:
        return f"{self.path}/_rewrites"

    @property
    def _pending_note(self) -> str:
        return f"{self._rewrites}/pending"

    def _pending_rewrite(self) -> DataFrame | None:
        rewrite_id = files.read_text(self.spark, self._pending_note)
        return self._scan(f"{self._rewrites}/{rewrite_id}/rows") if rewrite_id else None

    def _finish_rewrite(self) -> None:
        if files.read_text(self.spark, self._pending_note):
            target_table = dataclasses.replace(
                self, spark=clone_session(self.spark, _COPY_SETTINGS)
            )
            target_table._write(
                target_table._pending_rewrite(),
                "overwrite",
                partitionOverwriteMode="dynamic",
            )
            files.write_text(self.spark, self._pending_note, "")

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_struct(self.columns))
            .parquet(path)
            .select(*self.columns)
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> Table:
        writer = self._writer(df.withColumns(self.generated)).options(**options)
        # With a shared attempt id, this job would also commit files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self.path, mode=mode, partitionBy=self.partition_by)
        files.write_text(self.spark, f"{self.path}/{COMMIT_MARKER}", "")
        return self

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        return df.select(*self.columns).write.option("compression", codec)

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = [name for name in (self.partition_by, self.sort_by) if name]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df


def _null_safe_isin(column: Column, values: list) -> Column:
    """Return ``column.isin(values)`` with null-safe equality."""
    in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )
