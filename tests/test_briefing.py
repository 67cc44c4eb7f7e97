"""Tests for the intermediate results that the daily briefing materializes."""

from feedlake.operators import skew
from feedlake.plans import briefing
from feedlake.queries.summaries import daily_briefing
from feedlake.session import checkpoint, write_down
from tests.rows import collect_sorted_column


def test_materializes_content_only_for_selected_stories(spark, tables, monkeypatch):
    materialized_dfs = []

    def spy_write_down(df):
        materialized_dfs.append(write_down(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(briefing, "write_down", spy_write_down)
    n_selected = sum(
        collect_sorted_column(daily_briefing(spark, f"{tables}/sf0.01"), "n_articles")
    )

    assert 0 < n_selected < materialized_dfs[0].count()
    assert [df.count() for df in materialized_dfs if "content" in df.columns] == [
        n_selected
    ]


def test_numbers_paragraphs_without_sorting_text_column(spark, tables, monkeypatch):
    checkpointed_columns = []

    def spy_checkpoint(df):
        checkpointed_columns.extend(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(skew, "checkpoint", spy_checkpoint)
    daily_briefing(spark, f"{tables}/sf0.001")

    assert checkpointed_columns and "text" not in checkpointed_columns


def test_ranking_scans_landing_table_once(spark, tables, monkeypatch):
    scan_counts = []

    def spy_write_down(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        node_names = [leaves.apply(i).nodeName() for i in range(leaves.size())]
        scan_counts.append(node_names.count("LogicalRelation"))
        return write_down(df)

    monkeypatch.setattr(briefing, "write_down", spy_write_down)
    daily_briefing(spark, f"{tables}/sf0.001")

    assert scan_counts[0] == 1
