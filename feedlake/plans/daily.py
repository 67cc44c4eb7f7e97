"""End-to-end daily pipeline, from feed documents to stored annotations and summaries."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlake.operators.annotations import Annotator
from feedlake.operators.cleaning import clean_articles, populated
from feedlake.operators.pages import PageSource
from feedlake.operators.partitioning import rebalance_for_write, spread
from feedlake.operators.summaries import SummaryPipeline
from feedlake.plans.enrich import annotation_table
from feedlake.plans.ingest import Ingest, document_quarantine, pull_ledger
from feedlake.session import write_down
from feedlake.settings import BOILERPLATE_PREFIXES, DEFAULT_INGEST_RULES, IngestRules
from feedlake.sources.landing import LandingTable
from feedlake.sources.table import Table


def edition_table(spark: SparkSession, path: str) -> Table:
    """Return the table of annotated and summarized batches, partitioned by day."""
    schema = (
        "table_id bigint, extraction_date date, published_date timestamp, url string,"
        " cleaned_title string, content_nouns array<string>, keywords array<string>,"
        " emotion string, route string, status string, summary string"
    )
    return Table(spark, path, schema, partition_by="extraction_date", key=["table_id"])


@dataclass(frozen=True)
class DailyRun:
    """Ingests new pulls, then cleans, annotates and summarizes the latest batch.

    All tables are stored under `folder`, and each stage commits a single load. A rerun, whether
    after an interruption or for a new pull, never appends a pull twice. It annotates only articles
    without annotations, and summarizes only those whose summary is missing or failed.
    """

    spark: SparkSession
    folder: str
    annotate: Annotator
    summaries: SummaryPipeline
    rules: IngestRules = DEFAULT_INGEST_RULES
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES

    @property
    def landing(self) -> LandingTable:
        """The landing table that each run appends to."""
        return LandingTable(self.spark, f"{self.folder}/landing")

    def run(
        self, feeds: DataFrame, documents: DataFrame, pages: PageSource
    ) -> DataFrame:
        """Process all pending work and return the latest batch as stored."""
        spark, landing = self.spark, self.landing
        landing.create()
        quarantine = document_quarantine(spark, f"{self.folder}/quarantine")
        ingest = Ingest(feeds, pages, landing, quarantine, self.rules)
        ingest.run_new(documents, pull_ledger(spark, f"{self.folder}/pulls"))

        editions = edition_table(spark, f"{self.folder}/editions")
        latest_date = landing.newest_day()
        if latest_date is None:
            return editions.read_loads()
        processed_df = editions.read_partitions(str(latest_date).__eq__).filter(
            "status != 'failed'"
        )
        unprocessed_df = landing.read_latest().join(processed_df, "table_id", "anti")
        pending_df = write_down(
            clean_articles(populated(unprocessed_df, self.prefixes), self.prefixes)
        )
        if not pending_df.isEmpty():
            texts = spread(pending_df.select("table_id", "content"), "table_id")
            annotated_df = pending_df.join(
                self._annotations(pending_df, latest_date), "table_id"
            )
            editions.append(
                rebalance_for_write(
                    annotated_df.join(self.summaries.routed(texts), "table_id")
                )
            )
        return editions.read_partitions(str(latest_date).__eq__)

    def _annotations(self, articles: DataFrame, batch_date: datetime.date) -> DataFrame:
        annotations = annotation_table(
            self.spark, f"{self.folder}/annotations", revisable=False
        )
        date_filter = col("extraction_date") == batch_date
        unannotated_df = articles.join(
            annotations.read().filter(date_filter), "table_id", "anti"
        )
        if not unannotated_df.isEmpty():
            annotations.append(rebalance_for_write(self.annotate(unannotated_df)))
        stored_df = annotations.read().filter(date_filter)
        return stored_df.selectExpr(
            "table_id",
            "content_nouns",
            "content_keywords.keyword AS keywords",
            "content_emotions.label AS emotion",
        )
