"""Tests for SQL scripts, chunking table functions and the archive's catalog tables."""

import datetime
import random
import re

import pytest
from feedlake.plans.archive import Archive
from feedlake.schemas import LANDING_SCHEMA
from feedlake.sources.scripts import StatementError, run_script, split_statements
from tests.rows import TODAY, article, collect_sorted_column, make_df


def list_table_names(spark):
    return {row.tableName for row in spark.sql("SHOW TABLES").collect()}


def test_failed_script_rolls_back_only_objects_it_created(spark, tmp_path):
    create_database_sql = f"CREATE DATABASE trial LOCATION '{tmp_path}/trial'"
    run_script(
        spark,
        [create_database_sql, "CREATE TABLE trial.old USING parquet AS SELECT 1 AS n"],
    )
    tables_before = list_table_names(spark)
    script = """
        USE trial;
        CREATE TABLE IF NOT EXISTS old (n INT) USING parquet;
        ALTER TABLE old RENAME TO older;
        CREATE TABLE draft USING parquet AS SELECT * FROM given;
        ALTER TABLE draft RENAME TO new;
        CREATE VIEW seen AS SELECT * FROM new;
        CREATE TEMPORARY VIEW glimpsed AS SELECT * FROM seen;
        SELECT 1 / id FROM glimpsed;
        INSERT INTO older VALUES (2)
    """
    with pytest.raises(StatementError, match="statement 8 failed"):
        run_script(spark, split_statements(script), {"given": spark.range(1)})

    assert (
        spark.catalog.currentDatabase() == "default"
        and list_table_names(spark) == tables_before
    )
    assert collect_sorted_column(
        spark.sql("SHOW TABLES IN trial").filter("!isTemporary"), "tableName"
    ) == ["older"]
    assert run_script(spark, ["SELECT * FROM trial.older"]).collect() == [(1,)]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"SELECT 'a;\'', `b;` -- c;" + "\n, 1",
        r"/* ; */ SELECT r'\'",
        'SELECT ";"',
    ]
    assert split_statements(";;\n".join(statements) + "; -- it's over") == statements


def test_archive_supports_reloading_and_partition_pruning(spark, tmp_path):
    archive = Archive(str(tmp_path / "it's here"), "trial_articles", "trial_chunks")
    yesterday = TODAY - datetime.timedelta(days=1)
    rows = [
        article(1),
        article(2, content=None),
        article(3, extraction_date=yesterday),
        article(4),
    ]
    archive.fill(make_df(spark, LANDING_SCHEMA, rows[:3]))
    # Drop one table to simulate a new session, where the tables are not in the catalog.
    spark.sql("DROP TABLE trial_chunks")
    archive.fill(make_df(spark, LANDING_SCHEMA, rows))

    assert collect_sorted_column(spark.table("trial_articles"), "table_id") == [
        1,
        2,
        3,
        4,
    ]
    assert collect_sorted_column(spark.table("trial_chunks"), "table_id") == [
        1,
        1,
        3,
        3,
        4,
        4,
    ]
    # Corrupt today's partition so the query fails unless that partition is pruned.
    for path in tmp_path.rglob(f"extraction_date={TODAY}/*.parquet"):
        path.write_bytes(b"ruined")
    single_day_query = (
        f"SELECT text FROM trial_chunks WHERE extraction_date = DATE '{yesterday}'"
    )
    assert (
        collect_sorted_column(run_script(spark, [single_day_query]), "text")
        == ["Body 3."] * 2
    )
