"""Cluster articles that cover the same ongoing story."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    last,
    sort_array,
    when,
)

from feedlake.functions.dates import is_recent, period_no
from feedlake.operators.components import connected_components
from feedlake.operators.skew import salted_lookup, lookup_with_key_counts
from feedlake.session import checkpoint, write_down
from feedlake.settings import KEYWORDS_PER_ARTICLE


def story_groups(
    articles: DataFrame,
    keywords: DataFrame,
    min_shared_keywords: int = 3,
    max_gap_hours: int = 24,
    keywords_per_article: int = KEYWORDS_PER_ARTICLE,
) -> DataFrame:
    """Return each article with its story's `story_id`, `n_articles`, `n_hosts`, `first_published`.

    Two articles are linked if they have at least `min_shared_keywords` keywords in common and were
    published at most `max_gap_hours` apart. A story is a connected component of that graph,
    identified by its smallest `table_id`.
    """
    keyword_lists = keywords.groupBy("table_id").agg(
        sort_array(collect_list("keyword")).alias("keywords")
    )
    nodes = checkpoint(
        articles.select("table_id", "published_date", "host").join(
            keyword_lists, "table_id", "left"
        )
    )
    edges = _build_spanning_edges(
        nodes, min_shared_keywords, max_gap_hours, keywords_per_article
    )
    components = connected_components(edges).withColumnRenamed("node", "table_id")
    members = checkpoint(
        nodes.drop("keywords")
        .join(components, "table_id", "left")
        .withColumn("component", coalesce("component", "table_id"))
    )
    stories = members.groupBy("component").agg(
        F.min("table_id").alias("story_id"),
        count("*").alias("n_articles"),
        count_distinct("host").alias("n_hosts"),
        F.min("published_date").alias("first_published"),
    )
    article_stories = salted_lookup(
        members.select("table_id", "component"), stories, ["component"], ["table_id"]
    )
    return article_stories.drop("component")


def _build_spanning_edges(
    nodes: DataFrame,
    min_shared_keywords: int,
    max_gap_hours: int,
    keywords_per_article: int,
) -> DataFrame:
    """Build a linear-size edge list with the same connected components as the full link graph.

    Each combination of `min_shared_keywords` of an article's keywords is a topic, and time is
    bucketed into periods of `max_gap_hours`, so all articles in a (topic, period) bucket are
    linked. Buckets are then sessionized per topic: a bucket continues the previous bucket's session
    if its first article is within `max_gap_hours` of that bucket's last. A session is therefore
    connected, and any of its articles can represent it as the `leader`. Each article and the
    leaders of all its sessions get an edge to the smallest of those leaders.
    """
    combinations_sql = ", ".join(
        "array(" + ", ".join(f"get(keywords, {index})" for index in indices) + ")"
        for indices in itertools.combinations(
            range(keywords_per_article), min_shared_keywords
        )
    )
    article_topics = nodes.select(
        "table_id",
        "published_date",
        period_no("published_date", max_gap_hours).alias("period"),
        expr(f"explode(array({combinations_sql}))").alias("topic"),
    ).filter(f"topic[{min_shared_keywords - 1}] IS NOT NULL")
    bucket_key = ["topic", "period"]
    buckets = article_topics.groupBy(*bucket_key).agg(
        F.min("table_id").alias("smallest"),
        count("*").alias("size"),
        F.min("published_date").alias("first"),
        F.max("published_date").alias("last"),
    )
    topic_window = Window.partitionBy("topic").orderBy("period")
    continues_session = is_recent(
        lag("last").over(topic_window), "first", max_gap_hours
    )
    # Most buckets hold a single unlinked article, so filter those out before materializing.
    leaders = write_down(
        buckets.withColumn(
            "opener", when(continues_session, None).otherwise(col("smallest"))
        )
        .withColumn("leader", last("opener", ignorenulls=True).over(topic_window))
        .filter("size > 1 OR leader != smallest")
        .select(*bucket_key, "leader", "size")
    )
    return (
        lookup_with_key_counts(
            article_topics, leaders, bucket_key, "size", ["table_id"]
        )
        .dropna(subset=["leader"])
        .groupBy("table_id")
        .agg(collect_set("leader").alias("leaders"))
        .selectExpr(
            "array_min(leaders) AS a", "explode(array_append(leaders, table_id)) AS b"
        )
    )
