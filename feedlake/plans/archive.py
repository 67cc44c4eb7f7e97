"""SQL archive of articles and their chunks, stored as date-partitioned catalog tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.sql_chunkers import string_literal
from feedlake.schemas import LANDING_SCHEMA
from feedlake.sources import files
from feedlake.sources.scripts import run_script

CHUNK_COLUMNS = (
    "table_id BIGINT, splitter STRING, chunk_no INT, text STRING, n_tokens BIGINT,"
    " extraction_date DATE"
)

# Maps each chunking strategy to its table-valued function.
SPLITTERS = {"separator": "chunk_by_separator", "recursive": "chunk_recursive"}


@dataclass(frozen=True)
class Archive:
    """The `articles` and `chunks` tables, stored as Parquet in `folder` and partitioned by day.

    No metastore is required: a new session registers the tables and recovers their partitions.
    """

    folder: str
    articles: str = "articles"
    chunks: str = "chunks"

    def __post_init__(self) -> None:
        if not (self.articles.isidentifier() and self.chunks.isidentifier()):
            raise ValueError("table names may hold only letters, digits and '_'")

    def fill(self, landing: DataFrame) -> None:
        """Create the tables if they do not exist, and insert any missing articles and chunks."""
        spark = landing.sparkSession
        source_view = f"{self.articles}_source"
        folder = files.ensure_dir(spark, self.folder)
        for table_name in (self.articles, self.chunks):
            files.ensure_dir(spark, f"{folder}/{table_name}")
        # A relative LOCATION would be resolved against the warehouse directory.
        run_script(
            spark,
            replace(self, folder=folder).statements(source_view),
            {source_view: landing},
        )

    def statements(self, source_view: str) -> list[str]:
        """Return the SQL statements that `fill` runs, reading landing rows from `source_view`."""
        columns = ", ".join(LANDING_SCHEMA.names)
        chunk_queries = (
            f"SELECT table_id, '{splitter}', chunk.*, extraction_date"
            f" FROM unchunked, LATERAL {function}(content) AS chunk"
            for splitter, function in SPLITTERS.items()
        )
        return [
            *self._declare(self.articles, LANDING_SCHEMA.toDDL()),
            *self._declare(self.chunks, CHUNK_COLUMNS),
            f"""
            INSERT INTO {self.articles} ({columns})
            SELECT {columns} FROM {source_view} LEFT ANTI JOIN {self.articles} USING (table_id)
            """,
            f"""
            WITH unchunked AS (
                SELECT * FROM {self.articles} LEFT ANTI JOIN {self.chunks} USING (table_id)
            )
            INSERT INTO {self.chunks} {" UNION ALL ".join(chunk_queries)}
            """,
        ]

    def chunk_totals(self, spark: SparkSession) -> DataFrame:
        """Return article, chunk, character and token counts per day and splitter."""
        return spark.sql(f"""
            SELECT extraction_date, splitter,
                   count(DISTINCT table_id) AS n_articles, count(*) AS n_chunks,
                   sum(length(text)) AS n_chars, sum(n_tokens) AS n_tokens,
                   max(n_tokens) AS max_tokens
            FROM {self.chunks}
            GROUP BY extraction_date, splitter
            """)

    def _declare(self, table_name: str, schema_ddl: str) -> list[str]:
        return [
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet"
            f" PARTITIONED BY (extraction_date) LOCATION {string_literal(f'{self.folder}/{table_name}')}",
            f"ALTER TABLE {table_name} RECOVER PARTITIONS",
        ]
