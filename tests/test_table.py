import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from feedlake.sources import table as table_module
from feedlake.sources.table import Table
from tests.rows import TODAY, collect_sorted_column, make_df

SCHEMA = "id bigint, day date, text string"
DAYS = [TODAY + datetime.timedelta(days=offset) for offset in range(3)]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda prefix, *ids: make_df(
        spark, SCHEMA, [(i, DAYS[i % 3], f"{prefix}{i}") for i in ids]
    )


def test_append_resolves_columns_by_name_and_is_idempotent_per_load_name(
    spark, path, rows
):
    table = Table(spark, path, SCHEMA, partition_by="day")
    assert table.read().isEmpty()
    table.append(
        rows("a", 0, 1).select("text", lit(1).alias("extra"), "day", "id"), "first"
    )
    table.append(rows("never", 2), "first")
    table.append(rows("b", 1))

    reopened = Table.open(spark, path)
    assert collect_sorted_column(reopened.read(), "text") == ["a0", "a1", "b1"]
    assert collect_sorted_column(reopened.read_loads("first"), "text") == ["a0", "a1"]
    assert reopened.read().columns == ["id", "day", "text"]


def test_uncommitted_load_is_ignored_and_can_be_retried(spark, path, rows):
    table = Table(spark, path, SCHEMA)
    table.append(rows("a", 0))
    # Simulate a job killed mid-commit by writing data files without the _SUCCESS marker.
    uncommitted_dir = f"{path}/load=000000002~all~second~"
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    rows("lost", 1).write.option(success_marker_option, "false").parquet(
        uncommitted_dir
    )
    assert collect_sorted_column(table.read(), "text") == ["a0"]
    assert table.unused_folders() == []

    table.append(rows("b", 1), "second")

    assert collect_sorted_column(table.read(), "text") == ["a0", "b1"]
    assert table.unused_folders() == [uncommitted_dir]


def test_replace_preserves_old_files_and_reader_snapshots(spark, path, rows):
    table = Table(spark, path, SCHEMA)
    table.append(rows("a", 0, 1))
    snapshot_df = table.read()
    files_before = set(Path(path).rglob("*"))

    table.replace(table.read().filter("id = 1"))

    assert (
        collect_sorted_column(snapshot_df, "id"),
        collect_sorted_column(table.read(), "id"),
    ) == ([0, 1], [1])
    assert files_before < set(Path(path).rglob("*"))
    assert table.unused_folders() == [f"{path}/{table.loads()[0].folder}"]


def test_replace_days_overwrites_only_partitions_in_range(spark, path, rows):
    table = Table(spark, path, SCHEMA, partition_by="day")
    table.append(rows("a", 0, 1, 2))
    table.replace_days(rows("b", 0, 1), DAYS[1], DAYS[2])
    assert collect_sorted_column(table.read(), "text") == ["a0", "b1"]
    table.append(rows("c", 2))
    assert collect_sorted_column(table.read(), "text") == ["a0", "b1", "c2"]
    assert table.unused_folders() == []


def test_upsert_keeps_latest_record_and_compacts_periodically(
    spark, path, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_MERGED_LOADS", 3)
    table = Table(spark, path, SCHEMA, key=["id"])
    for prefix, ids in {"a": (0, 1, 2), "b": (1, 3), "c": (1, 2)}.items():
        table.upsert(rows(prefix, *ids))
    assert collect_sorted_column(table.read(), "text") == ["a0", "b3", "c1", "c2"]
    assert table.unused_folders() == []

    table.upsert(rows("d", 3))

    assert collect_sorted_column(table.read(), "text") == ["a0", "c1", "c2", "d3"]
    assert len(table.unused_folders()) == 4


def test_rejects_invalid_operations(spark, path, rows, tmp_path):
    Table(spark, path, SCHEMA).create()
    with pytest.raises(ValueError, match="another definition"):
        Table(spark, path, "id bigint").create()
    with pytest.raises(ValueError, match="belong to no table"):
        Table(spark, str(tmp_path), SCHEMA).create()
    with pytest.raises(ValueError, match="only letters"):
        Table(spark, path, SCHEMA).append(rows("a", 0), "../elsewhere")
    with pytest.raises(ValueError, match="with a key"):
        Table(spark, path, SCHEMA).upsert(rows("a", 0))
    assert Table.open(spark, str(tmp_path / "nothing")) is None
