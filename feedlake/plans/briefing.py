"""Daily briefing job: rank each day's most widely covered stories and summarize each one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, row_number, struct

from feedlake.functions.dates import local_date
from feedlake.functions.text import clean_title
from feedlake.functions.urls import url_host
from feedlake.operators.annotations import TableAnnotator
from feedlake.operators.cleaning import populated
from feedlake.operators.emotions import emotion_labels, top_label
from feedlake.operators.history import get_current_articles
from feedlake.operators.keywords import extract_seeded_keywords
from feedlake.operators.skew import semi_join, semi_join_materialized
from feedlake.operators.summaries import SummaryPipeline
from feedlake.reports.stories import story_groups
from feedlake.session import write_down
from feedlake.settings import BOILERPLATE_PREFIXES, LOCAL_TIMEZONE
from feedlake.sources.table import Table

STORIES_PER_DAY = 10

_ITEM_KEY = ["local_date", "story_id"]
_ORDER_COLUMNS = ["published_date", "table_id"]


def briefing_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily briefings."""
    schema = (
        "local_date date, rank_no int, story_id bigint, n_articles bigint, n_hosts bigint,"
        " url string, cleaned_title string, emotion string, summary string"
    )
    return Table(spark, path, schema)


def publish_briefing(
    landing: DataFrame,
    annotator: TableAnnotator,
    summary_pipeline: SummaryPipeline,
    target: Table,
    count: int = STORIES_PER_DAY,
    zone: str = LOCAL_TIMEZONE,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
) -> None:
    """Overwrite a `briefing_table` with each day's top `count` stories by distinct host count.

    Each row has the URL and title of the story's first article that day, the most common emotion
    among its articles that day, and one summary of those articles.
    """
    articles = get_current_articles(landing)
    stories = story_groups(
        articles, extract_seeded_keywords(articles, annotator.encoder, annotator.seed)
    )
    # Only current articles belong to a story, so the inner join drops all other landing rows.
    story_articles = write_down(
        populated(landing, prefixes)
        .select(*_ORDER_COLUMNS, "url", url_host("url").alias("host"), "title")
        .join(stories.select("table_id", "story_id"), "table_id")
        .withColumn("local_date", local_date("published_date", zone))
    )
    coverage_window = Window.partitionBy("local_date").orderBy(
        desc("n_hosts"), desc("n_articles"), "story_id"
    )
    top_stories = write_down(
        story_articles.groupBy(*_ITEM_KEY)
        .agg(
            F.count("*").alias("n_articles"),
            count_distinct("host").alias("n_hosts"),
            F.min(struct(*_ORDER_COLUMNS, "url", "title")).alias("lead"),
        )
        .withColumn("rank_no", row_number().over(coverage_window))
        .filter(col("rank_no") <= count)
        .withColumns(
            {"url": col("lead.url"), "cleaned_title": clean_title("lead.title")}
        )
    )
    # Stories are ranked without their content, so only the selected articles' text is shuffled.
    selected_keys = write_down(
        semi_join(story_articles, top_stories, _ITEM_KEY).select(
            *_ITEM_KEY, *_ORDER_COLUMNS
        )
    )
    texts = semi_join_materialized(
        landing.select("table_id", "content"), selected_keys, ["table_id"]
    )
    selected_articles = write_down(texts.join(selected_keys, "table_id", "left"))
    emotions = (
        selected_articles.select(*_ITEM_KEY, "table_id")
        .join(emotion_labels(selected_articles, annotator.emotion_weights), "table_id")
        .groupBy(*_ITEM_KEY, "label")
        .count()
        .groupBy(*_ITEM_KEY)
        .agg(top_label("count").alias("emotion"))
    )
    summaries = summary_pipeline.joined(
        selected_articles.withColumnRenamed("content", "text"),
        _ITEM_KEY,
        _ORDER_COLUMNS,
    )
    target.replace(top_stories.join(emotions, _ITEM_KEY).join(summaries, _ITEM_KEY))
