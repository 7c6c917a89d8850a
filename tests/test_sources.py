"""Tests for CSV files, Parquet tables, catalog registration and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tests.support import (
    assert_same_rows,
    list_data_files,
    day,
    frame,
    collect_rows,
    settings,
    targets,
)
from tillmart import history
from tillmart.schema import DATE_TYPE, FEEDS, LONG, TARGETS
from tillmart.session import run_concurrently
from tillmart.sources import csv_files, files
from tillmart.sources.scratch import materialize, new_scratch_path, scratch_scope
from tillmart.sources.tables import Table

COLUMNS = {"date": DATE_TYPE, "key": LONG, "value": LONG}
MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")


def rows(spark, *values):
    return frame(spark, COLUMNS, [dict(zip(COLUMNS, row)) for row in values])


def write_targets_csv(input_dir, text):
    path = Path(csv_files.feed_path(str(input_dir), TARGETS))
    path.parent.mkdir(parents=True)
    path.write_bytes(text.encode())
    return str(input_dir)


@pytest.fixture
def table(spark, warehouse):
    initial_df = rows(
        spark, (MONDAY, 1, 10), (MONDAY, 2, 20), (TUESDAY, 3, 30), (None, 4, 40)
    )
    return warehouse.table("clean", "sample", COLUMNS, "date").replace(initial_df)


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feeds_round_trip_through_csv(spark, odd_history, tmp_path, feed):
    original_df = history.feed(spark, odd_history, feed)
    layout = csv_files.write_feed(original_df, str(tmp_path), feed)
    assert_same_rows(
        csv_files.read_feed(spark, str(tmp_path), feed, layout), original_df
    )


@pytest.mark.parametrize("breaks", [[], ["a\nb", "a\r\nb", "a\rb", "\n", '"\n"']])
def test_edge_case_strings_round_trip_through_csv(spark, tmp_path, breaks):
    texts = [
        None,
        "",
        " ",
        "NULL",
        '"',
        '""',
        "a\\",
        '\\"',
        ",",
        "#",
        "\0",
        "\ufeff",
        *breaks,
    ]
    original_df = targets(spark, *[{"monthyear": text} for text in texts]).coalesce(1)
    layout = csv_files.write_feed(original_df, str(tmp_path), TARGETS)
    assert layout == csv_files.CsvLayout(multiline=bool(breaks), upload_columns=True)
    assert_same_rows(
        csv_files.read_feed(spark, str(tmp_path), TARGETS, layout), original_df
    )


def test_outlet_file_is_assigned_upload_metadata(spark, tmp_path):
    text = f"{TARGETS.header.title()}\r\n8,NULL,NULL,,1,2.5,3\r\n"
    (row,) = csv_files.read_feed(
        spark, write_targets_csv(tmp_path, text), TARGETS
    ).collect()
    assert tuple(row)[:7] == (8, "NULL", None, None, 1, 2.5, 3)
    assert row.uploadno is not None and row.uploaddate is not None


@pytest.mark.parametrize("month", ['"May, 2024"', '12" April'])
def test_large_file_is_split_across_partitions_even_with_unescaped_quote(
    spark, tmp_path, month
):
    input_dir = write_targets_csv(
        tmp_path, TARGETS.header + f"\n8,{month},1,1,1,1,4" * 5000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = csv_files.read_feed(spark, input_dir, TARGETS)
        sizes = [
            size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
        ]
    assert len(sizes) > 4 and sum(sizes) == 5000


# Synthetic, deliberately malformed files.
@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{TARGETS.header}\n8,May 2024,lots,1,1,1,4", "beans is not a decimal"),
        (f"{TARGETS.header}\n8,May 2024,1", "wrong number of fields"),
        (f"{TARGETS.header}\n8,May 2024,1,1,1,1,4,5", "wrong number of fields"),
        (f'{TARGETS.header}\n8,"May\n2024",1,1,1,1,4', "need the multiline option"),
        (
            f"{TARGETS.header},uploadno,uploaddate\n8,,,,,,,1,2024-01-01",
            "FAILED_READ_FILE",
        ),
        (
            TARGETS.header.replace("beans", "tea") + "\n8,May 2024,1,1,1,1,4",
            "FAILED_READ_FILE",
        ),
    ],
)
def test_reading_malformed_file_raises(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        csv_files.read_feed(spark, write_targets_csv(tmp_path, text), TARGETS).collect()


def test_replace_removes_stale_partitions(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(rows(spark, (TUESDAY, 9, 90)))
    assert collect_rows(table.read()) == [(TUESDAY, 9, 90)]


def test_store_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table.store(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_partially_written_table_cannot_be_read(spark, warehouse):
    table = warehouse.table("conform", "numbers", {"id": LONG}).replace(spark.range(3))
    failing_col = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).withColumn("id", failing_col))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_preserves_existing_rows_when_marker_files_are_missing(spark, table):
    for marker in Path(table.path).glob("[._]*"):
        marker.unlink()
    assert table.append(rows(spark, (MONDAY, 5, 50))).read().count() == 5


def test_append_does_not_commit_temporary_files_from_killed_job(spark, table):
    partition = f"date={MONDAY}"
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_0_0001_m_000000", partition
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.path, partition).glob("part-*")),
        stale_task_dir / "part-old.parquet",
    )
    assert table.append(rows(spark, (MONDAY, 5, 50))).read().count() == 5


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    table.upsert(rows(spark, (MONDAY, 2, 21), (None, 5, 50)), ["key"])
    assert dict(collect_rows(table.read(), "key", "value")) == {
        1: 10,
        2: 21,
        3: 30,
        4: 40,
        5: 50,
    }
    files_after = list_data_files(table.path)
    unchanged_partitions = [
        Path(name).parent.name for name, _ in files_before.items() & files_after.items()
    ]
    assert unchanged_partitions == [f"date={TUESDAY}"]
    assert len(files_after) == 3


def test_interrupted_partition_swap_loses_no_data(spark, table, monkeypatch):
    def drop_partition_and_interrupt(self, *_, **__):
        shutil.rmtree(Path(self.path, f"date={MONDAY}"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Table, "_write", drop_partition_and_interrupt)
        table.upsert(rows(spark, (MONDAY, 2, 21)), ["key"])

    expected = [(1, 10), (2, 21), (3, 30), (4, 40)]
    assert sorted(collect_rows(table.read(), "key", "value")) == expected
    table.append(rows(spark, (MONDAY, 6, 60)))
    assert sorted(collect_rows(spark.read.parquet(table.path), "key", "value")) == [
        *expected,
        (6, 60),
    ]


def test_register_refreshes_catalog_without_modifying_data_files(
    spark, warehouse, table
):
    def register_and_query_keys():
        files_before = list_data_files(warehouse.root)
        warehouse.register("clean", {"sample": table})
        assert list_data_files(warehouse.root) == files_before
        return sorted(
            key
            for (key,) in collect_rows(
                spark.sql("SELECT key FROM tillmart_clean.sample")
            )
        )

    assert register_and_query_keys() == [1, 2, 3, 4]
    table.append(rows(spark, (MONDAY, 5, 0), (day("2024-02-01"), 6, 0)))
    assert register_and_query_keys() == register_and_query_keys() == [1, 2, 3, 4, 5, 6]
    table.replace(rows(spark, (TUESDAY, 7, 0)))
    assert register_and_query_keys() == [7]


def test_register_can_change_table_location(spark, warehouse, table):
    other_table = warehouse.table("clean", "it's here", COLUMNS).replace(
        rows(spark, (MONDAY, 8, 0))
    )
    warehouse.register("clean", {"moving": table})
    warehouse.register("clean", {"moving": other_table})
    assert collect_rows(spark.table("tillmart_clean.moving"), "key") == [(8,)]
    assert table.read().count() == 4


def test_register_never_drops_managed_table(spark, warehouse, table):
    warehouse.register("clean", {})
    spark.range(3).write.saveAsTable("tillmart_clean.owned")
    with pytest.raises(ValueError, match="owns its data"):
        warehouse.register("clean", {"owned": table})
    assert spark.table("tillmart_clean.owned").count() == 3


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    fake_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=None
    )
    assert new_scratch_path(fake_spark, "x").startswith("hdfs://shared/tillmart/x-")
    materialized_df = materialize(spark.range(3), "numbers")
    assert all("/tillmart/numbers-" in path for path in materialized_df.inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda size: materialize(spark.range(size), "numbers"), [1, 2]
        )
        scoped_files = [path for df in scoped_dfs.values() for path in df.inputFiles()]
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "x")


@pytest.mark.parametrize("chosen", [None, "SNAPPY"])
def test_tables_default_to_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    with settings(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        table = Table.store(spark.range(3), str(tmp_path / "numbers"))
    assert {name.split(".")[-2].upper() for name in list_data_files(table.path)} == {
        chosen or "ZSTD"
    }
