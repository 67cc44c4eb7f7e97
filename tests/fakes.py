"""Lightweight model fakes, and fault injection that crashes a job after each committed load."""

from collections import Counter
from pathlib import Path

from pyspark.sql.functions import expr

from feedlake.sources.table import Table


class Stop(Exception):
    """Raised to simulate a job being killed."""


def fail_after_each_load(monkeypatch):
    """Patch `Table` to raise `Stop` after each committed load; return a per-table load counter."""
    load_counts = Counter()
    original_write = Table._write

    def write_and_fail(table, *args):
        loads_before = table.loads()
        original_write(table, *args)
        if table.loads() != loads_before:
            load_counts[Path(table.path).name] += 1
            raise Stop

    monkeypatch.setattr(Table, "_write", write_and_fail)
    return load_counts


def annotate(articles):
    """Add stub annotations: the title as the only noun, and a constant keyword and emotion."""
    return articles.selectExpr(
        "*",
        "array(title) AS content_nouns",
        "array(struct('news' AS keyword, 1D AS score)) AS content_keywords",
        "struct('joy' AS label, 1D AS score) AS content_emotions",
    )


def make_sql_summarizer(summary_expr):
    """Return a fake summarizer that applies a SQL expression to each text."""
    return lambda texts, keys: texts.withColumn("summary", expr(summary_expr)).drop(
        "stage", "text"
    )
