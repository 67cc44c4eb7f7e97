"""Reports on summarization: site digests, token usage, progress and summary quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    try_divide,
    when,
)

from feedlake.functions.binding import evaluate_once
from feedlake.functions.dates import local_date
from feedlake.functions.replies import extract_summary, extract_token_usage
from feedlake.functions.text import (
    fingerprint,
    has_min_words,
    split_terms,
    normalize_terms,
)
from feedlake.functions.tokenizers import Tokenizer
from feedlake.functions.urls import is_valid_url, url_host
from feedlake.operators.completions import (
    REQUEST_KEY,
    all_chunks_summarized,
    resolve_completions,
)
from feedlake.operators.partitioning import cluster, spread
from feedlake.operators.skew import (
    OrderedGroups,
    semi_join,
    salted_lookup,
    adaptive_lookup,
    with_aggregates,
)
from feedlake.operators.summaries import SummaryPipeline
from feedlake.session import checkpoint, write_down
from feedlake.settings import DEFAULT_SUMMARY_LIMITS, LOCAL_TIMEZONE

# Minimum and maximum summary length requested from the model, in words.
SUMMARY_WORD_RANGE = (250, 300)

# Articles with more chunks than this are salted, so their summaries are audited in several tasks.
CHUNKS_PER_SALT_BUCKET = 1_000


def site_digests(landing: DataFrame, pipeline: SummaryPipeline) -> DataFrame:
    """Merge article summaries, in publication order, into one `digest` per host and batch.

    Both sorting and packing are distributed across tasks, so a host may have any number of articles.
    """
    digest_key = ["host", "extraction_date"]
    latest_ids = (
        landing.filter(is_valid_url("url"))
        .groupBy("url", "extraction_date")
        .agg(F.max("table_id").alias("table_id"))
    )
    articles = spread(
        landing.join(latest_ids, "table_id", "left_semi"), "table_id"
    ).select(
        "table_id",
        url_host("url").alias("host"),
        "extraction_date",
        "published_date",
        "content",
    )
    summarized = checkpoint(pipeline.stuffed(articles).dropna(subset=["summary"]))
    parts = (
        OrderedGroups.of(summarized, digest_key, ["published_date", "table_id"])
        .with_running_sum("place", lit(1))
        .rows.selectExpr(*digest_key, "place - 1 AS part_no", "summary AS text")
    )
    counts = summarized.groupBy(*digest_key).agg(count("*").alias("n_articles"))
    digests = pipeline.merged(parts, digest_key).join(counts, digest_key)
    return digests.selectExpr(
        *digest_key, "n_articles", "n_rounds", "summary AS digest"
    )


def token_budget(requests: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count the requests, prompt tokens and duplicate-prompt tokens per batch and stage."""
    group_key = ["extraction_date", "stage"]
    prompt_sizes = requests.select(
        *group_key,
        "chunk_no",
        fingerprint("prompt").alias("prompt"),
        tokenizer.count("prompt").alias("size"),
    )
    return (
        prompt_sizes.groupBy(*group_key, "prompt", "size")
        .agg(count("*").alias("copies"), expr("count_if(chunk_no = 0) AS openings"))
        .groupBy(*group_key)
        .agg(
            F.sum("openings").alias("n_articles"),
            F.sum("copies").alias("n_requests"),
            expr("sum(size * copies) AS prompt_tokens"),
            F.max("size").alias("max_prompt_tokens"),
            expr("sum(size * (copies - 1)) AS repeated_tokens"),
        )
    )


def progress(
    articles: DataFrame,
    replies: DataFrame,
    min_words: int = DEFAULT_SUMMARY_LIMITS.min_words,
) -> DataFrame:
    """Classify each article as 'done', 'mapped' (merge pending), 'too_short', 'unsent' or 'retry'."""
    request_stats = (
        resolve_completions(replies)
        .groupBy("table_id")
        .agg(
            count("*").alias("n_requests"),
            count("error").alias("n_failed"),
            expr("bool_or(stage = 'article' AND summary IS NOT NULL) AS done"),
            all_chunks_summarized().alias("mapped"),
        )
    )
    state = (
        when(col("done"), "done")
        .when(col("mapped"), "mapped")
        .when(~col("long_enough"), "too_short")
        .when(col("n_requests") == 0, "unsent")
        .otherwise("retry")
    )
    return (
        articles.select(
            "table_id", has_min_words("content", min_words).alias("long_enough")
        )
        .join(request_stats, "table_id", "left")
        .fillna(0, ["n_requests", "n_failed"])
        .select("table_id", "n_requests", "n_failed", state.alias("progress"))
    )


def model_usage(replies: DataFrame, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Aggregate reply counts and model-reported token usage per day, stage and outcome.

    The first valid reply to a request is 'used', later valid replies are 'surplus', and the rest
    are 'failed'. Replies without valid token counts contribute no tokens; nothing is estimated.
    """
    reply_order = struct("received_at", "reply_id")
    parsed_replies = write_down(
        spread(replies, "reply_id")
        .select(
            *REQUEST_KEY,
            "received_at",
            "reply_id",
            extract_summary(col("status"), "body").isNotNull().alias("valid"),
            extract_token_usage("body").alias("usage"),
        )
        .distinct()
    )
    first_valid_reply = F.min(when(col("valid"), reply_order)).alias("chosen")
    outcome = when(~col("valid"), "failed").when(
        expr("reply_id = chosen.reply_id"), "used"
    )
    tokens = expr("prompt_tokens + completion_tokens")
    daily_tokens = F.sum(tokens).over(Window.partitionBy("local_date"))
    return (
        with_aggregates(parsed_replies, REQUEST_KEY, [first_valid_reply], ["reply_id"])
        .withColumn("local_date", local_date("received_at", zone))
        .groupBy("local_date", "stage", outcome.otherwise("surplus").alias("outcome"))
        .agg(
            count("*").alias("n_replies"),
            count("usage").alias("n_metered"),
            expr("coalesce(sum(usage.prompt_tokens), 0) AS prompt_tokens"),
            expr("coalesce(sum(usage.completion_tokens), 0) AS completion_tokens"),
        )
        .withColumn("token_share", try_divide(tokens, daily_tokens))
    )


def summary_audit(landing: DataFrame, replies: DataFrame) -> DataFrame:
    """Check each logged summary's length and its n-gram overlap with the source article.

    `word_support` and `pair_support` are the fractions of the summary's unigrams and bigrams that
    also appear in the article. Only whole-article summaries get a length `verdict`.
    """
    summaries = write_down(
        resolve_completions(spread(replies, "table_id"))
        .dropna(subset=["table_id", "summary"])
        .withColumn(
            "share", expr(f"coalesce(chunk_no, 0) DIV {CHUNKS_PER_SALT_BUCKET}")
        )
    )
    source_articles = semi_join(
        landing.select("table_id", "content"), summaries, ["table_id"]
    )
    overlap = write_down(_compute_text_overlap(source_articles, summaries))
    min_summary_words, max_summary_words = SUMMARY_WORD_RANGE
    verdict_sql = f"""
        CASE WHEN stage != 'article' THEN NULL
             WHEN article_words < {DEFAULT_SUMMARY_LIMITS.min_words}
                 THEN if(summary_words = 0, 'ok', 'unwanted')
             WHEN summary_words < {min_summary_words} THEN 'short'
             WHEN summary_words > {max_summary_words} THEN 'long'
             ELSE 'ok'
        END AS verdict
    """
    summary_overlap = overlap.filter("NOT is_article").withColumnRenamed(
        "length", "summary_words"
    )
    article_lengths = overlap.filter("is_article AND share = 0").selectExpr(
        "table_id", "length AS article_words"
    )
    return (
        salted_lookup(summary_overlap, article_lengths, ["table_id"], ["chunk_no"])
        .dropna(subset=["article_words"])
        .selectExpr(
            *(*REQUEST_KEY, "article_words", "summary_words", verdict_sql),
            "try_divide(n_words, summary_words) AS word_support",
            "try_divide(n_pairs, greatest(summary_words - 1, 0)) AS pair_support",
        )
    )


def _compute_text_overlap(articles: DataFrame, summaries: DataFrame) -> DataFrame:
    """Compute each text's `length` in words and its n-gram overlap with the source article.

    `n_words` and `n_pairs` count the matching unigrams and bigrams. Texts are shuffled once, as
    whole strings, and only then exploded into n-grams. To co-locate it with its summaries, each
    article is replicated to salt bucket (`share`) 0 and to every other bucket they use.
    """
    partition_key = ["table_id", "share"]
    extra_salts = write_down(
        summaries.filter("share != 0")
        .groupBy("table_id")
        .agg(collect_set("share").alias("more"))
    )
    article_texts = adaptive_lookup(
        articles, extra_salts, ["table_id"], ["table_id"]
    ).selectExpr(
        "table_id",
        "explode(array_append(coalesce(more, array()), 0L)) AS share",
        "true AS is_article",
        "coalesce(content, '') AS text",
    )
    summary_texts = summaries.selectExpr(
        *REQUEST_KEY, "share", "false AS is_article", "summary AS text"
    )
    texts = summary_texts.unionByName(article_texts, allowMissingColumns=True)
    partitioned_texts = cluster(
        texts.withColumn("text", normalize_terms("text")), *partition_key
    )

    terms = col("terms")
    bigrams = transform(
        terms, lambda term, i: concat(term, lit(" "), get(terms, i + 1))
    )
    text_key = [*REQUEST_KEY, "share", "is_article", "text_no", "length"]
    ngrams = (
        partitioned_texts.withColumn("text_no", monotonically_increasing_id())
        .withColumn("terms", evaluate_once(split_terms("text")))
        .withColumn("length", array_size(terms).cast("long"))
        .withColumn("grams", concat(terms, array_compact(bigrams)))
        .selectExpr(
            *text_key,
            "explode_outer(if(is_article, array_distinct(grams), grams)) gram",
        )
    )
    return (
        ngrams.withColumn(
            "found",
            count_if("is_article").over(Window.partitionBy(*partition_key, "gram")),
        )
        .groupBy(*text_key)
        .agg(
            expr("sum(found) FILTER (WHERE NOT contains(gram, ' ')) AS n_words"),
            expr("sum(found) FILTER (WHERE contains(gram, ' ')) AS n_pairs"),
        )
        .drop("text_no")
    )
