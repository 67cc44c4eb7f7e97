"""Reports on article content: keywords, phrases, emotions and seed terms.

`articles` is the output of `history.get_current_articles`, so it is already deduplicated.
Annotation tables may contain additional rows; they are joined to the articles on `table_id`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_substr,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from feedlake.functions import vectors
from feedlake.functions.binding import evaluate_once
from feedlake.functions.text import (
    clean_content,
    clean_title,
    split_terms,
    normalize_terms,
)
from feedlake.functions.urls import is_valid_url, url_host
from feedlake.operators.cleaning import populated
from feedlake.operators.emotions import top_label
from feedlake.operators.skew import salted_lookup, adaptive_lookup
from feedlake.session import checkpoint
from feedlake.settings import BOILERPLATE_PREFIXES


def _top_n_per_day(
    df: DataFrame, top_n: int, score_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the `top_n` highest-scoring rows per day.

    Spark applies the limit within each task before the shuffle, so busy days do not cause skew.
    """
    rank_window = Window.partitionBy("local_date").orderBy(
        desc(score_col), tiebreak_col
    )
    return df.withColumn("rank_no", row_number().over(rank_window)).filter(
        f"rank_no <= {top_n}"
    )


def daily_top_keywords(
    articles: DataFrame, keywords: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most common keywords per day, with their article and distinct host counts."""
    counts = (
        keywords.join(articles.select("table_id", "local_date", "host"), "table_id")
        .groupBy("local_date", "keyword")
        .agg(count("*").alias("n_articles"), count_distinct("host").alias("n_hosts"))
    )
    return _top_n_per_day(counts, top_n, "n_articles", "keyword").select(
        "local_date", "rank_no", "keyword", "n_articles", "n_hosts"
    )


def trending_phrases(
    articles: DataFrame,
    phrases: DataFrame,
    lookback_days: int = 7,
    min_articles: int = 3,
    min_lift: int = 3,
) -> DataFrame:
    """Return the trending phrases per day.

    A phrase is trending if it appears in at least `min_articles` articles and its smoothed share
    of articles is at least `min_lift` times its share over the previous `lookback_days`.
    """
    article_dates = articles.select("table_id", "local_date")
    lookback_window = (
        Window.partitionBy("phrase")
        .orderBy(unix_date("local_date"))
        .rangeBetween(-lookback_days, -1)
    )
    counts = (
        phrases.join(article_dates, "table_id")
        .select("local_date", explode(array_distinct("phrases")).alias("phrase"))
        .groupBy("phrase", "local_date")
        .agg(count("*").alias("n_articles"))
        .withColumn(
            "n_before", coalesce(F.sum("n_articles").over(lookback_window), lit(0))
        )
        .filter(col("n_articles") >= min_articles)
    )
    totals = (
        article_dates.groupBy("local_date")
        .count()
        .withColumn("ahead", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("local_date", "ahead").alias("local_date"))
        .agg(
            expr("sum(if(ahead = 0, count, 0)) AS all_articles"),
            expr("sum(if(ahead > 0, count, 0)) AS all_before"),
        )
    )
    lift_numerator = expr("CAST(n_articles + 1 AS DECIMAL(19)) * (all_before + 1)")
    lift_denominator = expr("CAST(n_before + 1 AS DECIMAL(19)) * (all_articles + 1)")
    # Safe to broadcast: totals has one row per calendar day, regardless of article volume.
    return (
        counts.join(broadcast(totals), "local_date")
        .filter(lift_numerator >= lift_denominator * min_lift)
        .withColumn(
            "lift", lift_numerator.cast("double") / lift_denominator.cast("double")
        )
        .select("local_date", "phrase", "n_articles", "n_before", "lift")
    )


def emotion_mix(articles: DataFrame, emotions: DataFrame) -> DataFrame:
    """Return the article count, article share and mean score per host, day and emotion."""
    host_day_window = Window.partitionBy("host", "local_date")
    return (
        emotions.join(articles.select("table_id", "host", "local_date"), "table_id")
        .fillna("", "host")
        .groupBy("host", "local_date", "label")
        .agg(count("*").alias("n_articles"), avg("score").alias("mean_score"))
        .withColumn(
            "article_share",
            col("n_articles") / F.sum("n_articles").over(host_day_window),
        )
        .select(
            "host", "local_date", "label", "n_articles", "article_share", "mean_score"
        )
    )


def count_mentions(texts: DataFrame, seed_terms: DataFrame) -> DataFrame:
    """Count the occurrences (`n_mentions`) of each seed `term` per `table_id`.

    A term matches when its words appear consecutively. The join key is the term's first word, so
    the remaining words are only compared at candidate positions.
    """
    seeds = seed_terms.select(
        "term", split_terms(normalize_terms("term")).alias("wanted")
    ).distinct()
    max_term_words = seeds.agg(F.max(array_size("wanted"))).first()[0] or 1
    seeds_by_first_word = seeds.groupBy(get("wanted", 0).alias("word")).agg(
        collect_list(struct("term", "wanted")).alias("seeds")
    )
    words = (
        texts.select(
            "table_id",
            evaluate_once(split_terms(normalize_terms("content"))).alias("words"),
        )
        .select("*", posexplode("words").alias("place", "word"))
        .selectExpr(
            "table_id", "word", f"slice(words, place + 1, {max_term_words}) AS ahead"
        )
    )
    return (
        adaptive_lookup(words, seeds_by_first_word, ["word"], ["table_id"])
        .dropna(subset=["seeds"])
        .select("table_id", "ahead", inline("seeds"))
        .filter("slice(ahead, 1, array_size(wanted)) = wanted")
        .groupBy("table_id", "term")
        .agg(count("*").alias("n_mentions"))
    )


def seed_mentions(
    articles: DataFrame, mention_counts: DataFrame, emotions: DataFrame
) -> DataFrame:
    """Return the mention count, article count and most common emotion per seed term and day."""
    return (
        mention_counts.join(emotions, "table_id")
        .join(articles.select("table_id", "local_date"), "table_id")
        .groupBy("term", "local_date", "label")
        .agg(F.sum("n_mentions").alias("n_mentions"), count("*").alias("n_labelled"))
        .groupBy("term", "local_date")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            F.sum("n_labelled").alias("n_articles"),
            top_label("n_labelled").alias("top_emotion"),
        )
    )


def seed_relevance(
    articles: DataFrame,
    embeddings: DataFrame,
    seed_vector: Sequence[float],
    top_n: int = 20,
) -> DataFrame:
    """Return the `top_n` articles per day, ranked by cosine similarity to `seed_vector`."""
    dim = len(seed_vector)
    norm_product = vectors.norm("vector", dim) * vectors.norm("seed", dim)
    similarity = F.round(
        try_divide(vectors.dot("vector", "seed", dim), norm_product), 4
    )
    scored = (
        embeddings.withColumn("seed", vectors.vector_literal(seed_vector))
        .select("table_id", evaluate_once(similarity).alias("score"))
        .dropna()
        .join(articles.select("table_id", "local_date", "url", "title"), "table_id")
    )
    return _top_n_per_day(scored, top_n, "score", "table_id").select(
        "local_date",
        "rank_no",
        "table_id",
        "url",
        clean_title("title").alias("cleaned_title"),
        "score",
    )


def keyword_pairs(keywords: DataFrame, min_articles: int = 3) -> DataFrame:
    """Return the keyword pairs that co-occur in at least `min_articles` articles, with their lift.

    Pairs are generated within each article's keyword list, so the fan-out stays small: five
    keywords yield ten pairs.
    """
    keyword_lists = checkpoint(
        keywords.groupBy("table_id").agg(
            sort_array(collect_list("keyword")).alias("keywords")
        )
    )
    keyword_counts = (
        keyword_lists.select(explode("keywords").alias("keyword"))
        .groupBy("keyword")
        .count()
    )
    pair_counts = (
        keyword_lists.select(
            "keywords", posexplode("keywords").alias("place", "keyword_a")
        )
        .withColumn(
            "keyword_b", expr("explode(slice(keywords, place + 2, size(keywords)))")
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(count("*").alias("n_articles"))
        .filter(col("n_articles") >= min_articles)
    )
    total_articles = keyword_lists.agg(count("*")).scalar()
    lift = expr("double(n_articles)") * total_articles / expr("double(n_a) * n_b")
    return (
        pair_counts.join(keyword_counts.toDF("keyword_a", "n_a"), "keyword_a")
        .join(keyword_counts.toDF("keyword_b", "n_b"), "keyword_b")
        .select(
            "keyword_a", "keyword_b", "n_articles", "n_a", "n_b", lift.alias("lift")
        )
    )


def emotion_agreement(predictions: DataFrame, human_labels: DataFrame) -> DataFrame:
    """Compute the classifier's precision and recall per label on human-labelled articles."""
    unpivoted = predictions.join(human_labels, "table_id").selectExpr(
        "label = human_label AS agreed",
        "stack(2, human_label, true, label, false) AS (given, by_human)",
    )
    return (
        unpivoted.groupBy(col("given").alias("label"))
        .agg(
            expr("count_if(by_human) AS n_human"),
            expr("count_if(NOT by_human) AS n_predicted"),
            expr("count_if(by_human AND agreed) AS n_agree"),
        )
        .withColumn("precision_rate", try_divide("n_agree", "n_predicted"))
        .withColumn("recall_rate", try_divide("n_agree", "n_human"))
    )


def boilerplate_prefixes(
    landing: DataFrame,
    prefixes: Sequence[str] = BOILERPLATE_PREFIXES,
    min_urls: int = 3,
    share_denominator: int = 5,
) -> DataFrame:
    """Find likely boilerplate: first sentences that repeat across a host's articles.

    A sentence must start at least `min_urls` of the host's distinct URLs, and at least
    1 / `share_denominator` of them.
    """
    first_sentence = regexp_substr(
        clean_content("content", prefixes), lit(r"\A[^.!?]*+[.!?]")
    )
    first_sentences = populated(landing.filter(is_valid_url("url")), prefixes).select(
        url_host("url").alias("host"), "url", first_sentence.alias("opening")
    )
    host_counts = first_sentences.groupBy("host").agg(
        count_distinct("url").alias("host_urls")
    )
    repeated_sentences = checkpoint(
        first_sentences.groupBy("host", "opening")
        .agg(count_distinct(when(isnotnull("opening"), col("url"))).alias("n_urls"))
        .filter(col("n_urls") >= max(min_urls, 1))
    )
    return (
        salted_lookup(repeated_sentences, host_counts, ["host"], ["opening"])
        .filter(col("n_urls") * share_denominator >= col("host_urls"))
        .select("host", "opening", "n_urls", "host_urls")
    )
