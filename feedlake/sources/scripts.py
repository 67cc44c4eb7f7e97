"""Sequential execution of user-supplied SQL statements against the session catalog."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.sql_chunkers import register_chunkers
from feedlake.session import checkpoint

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = (
    r"""\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
)
_STATEMENT_RE = re.compile(rf"(?is)(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])++")
_BLANK_RE = re.compile(rf"(?s)(?:{_COMMENT_PATTERN}|\s)*+")

_CATALOG_CHANGE_RE = re.compile(r"(?i)\b(?:alter|cache|create|drop)\b")
_ALTER_LOCATION_RE = re.compile(r"""(?is)\balter\b.*\blocation\s*r?['"]""")


class StatementError(RuntimeError):
    """Raised when a statement fails. `number` is its 1-based position in the script."""

    def __init__(self, number: int, statement: str) -> None:
        super().__init__(f"statement {number} failed: {statement.strip()}")
        self.number = number


def split_statements(script: str) -> list[str]:
    """Split a script into statements on semicolons outside quotes and comments."""
    return [
        statement.strip()
        for statement in _STATEMENT_RE.findall(script)
        if not _BLANK_RE.fullmatch(statement)
    ]


def run_script(
    spark: SparkSession,
    statements: Sequence[str],
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame | None:
    """Run statements sequentially and return the last result, or None if it has no columns.

    `tables` are registered as temp views for the duration of the run, and the `sql_chunkers` table
    functions are available. If a statement fails, the rest are skipped, tables and views created by
    this run are dropped, and `StatementError` is raised. The rollback does not remove databases or
    the files of tables with an explicit LOCATION, nor does it undo changes to existing objects.
    """
    register_chunkers(spark)
    tracker = _CreatedRelationTracker(spark)
    result_df = None
    with ExitStack() as cleanup:
        cleanup.callback(
            spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
        )
        for view_name, df in (tables or {}).items():
            df.createTempView(view_name)
            cleanup.callback(spark.catalog.dropTempView, view_name)
        for number, statement in enumerate(statements, 1):
            try:
                with tracker.watching(statement):
                    result_df = _execute_statement(
                        spark, statement, keep=number == len(statements)
                    )
            except Exception as error:
                tracker.take_back()
                raise StatementError(number, statement) from error
    return result_df


def _execute_statement(
    spark: SparkSession, statement: str, keep: bool
) -> DataFrame | None:
    """Run a statement to completion and return its checkpointed result, if any, when `keep` is set.

    Spark runs commands eagerly but queries lazily, so queries need an action to force evaluation.
    """
    df = spark.sql(statement)
    if df.columns and keep:
        return checkpoint(df)
    if df.columns:
        df.write.format("noop").mode("append").save()
    return None


class _CreatedRelationTracker:
    """Tracks the tables and views created by one run, in creation order, for rollback.

    A relation is tracked only if it appears during a statement that references it by name, so
    relations that concurrent writers add to a shared catalog are never dropped.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._names: list[str] = []

    @contextmanager
    def watching(self, statement: str) -> Iterator[None]:
        before = self._named_in(statement)
        try:
            yield
        finally:
            after = self._named_in(statement)
            removed = before - after
            # Renaming a pre-existing table does not count as creating one.
            created = after - before if removed.issubset(self._names) else ()
            self._names = [
                name for name in self._names if name not in removed
            ] + sorted(created)
        if _ALTER_LOCATION_RE.match(statement):
            # Dropping a relocated managed table would delete a directory this run did not create.
            relocated = {name for name in after if self._kind(name) == "MANAGED"}
            self._names = [name for name in self._names if name not in relocated]

    def take_back(self) -> None:
        for name in reversed(self._names):
            is_view = self._kind(name) in ("VIEW", "TEMPORARY")
            self._spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {name}")

    def _kind(self, name: str) -> str:
        return self._spark.catalog.getTable(name).tableType

    def _named_in(self, statement: str) -> set[str]:
        """Return the qualified names of existing relations that a statement may create or drop."""
        if not _CATALOG_CHANGE_RE.search(statement):
            return set()

        def is_referenced(name: str) -> bool:
            return bool(re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", statement))

        spark = self._spark
        databases = [
            "global_temp",
            *(row[0] for row in spark.sql("SHOW DATABASES").collect()),
        ]
        return {
            ".".join(f"`{part}`" for part in (row.namespace, row.tableName) if part)
            for database in {
                spark.catalog.currentDatabase(),
                *filter(is_referenced, databases),
            }
            for row in spark.sql(f"SHOW TABLES IN {database}").collect()
            if is_referenced(row.tableName)
        }
