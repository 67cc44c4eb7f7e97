"""A count-based emotion classifier trained on human labels.

The model is naive Bayes over word features. Most words carry no signal about emotion and would
only add noise, so a word gets a weight for a label only if a G-test (Dunning, 1993) finds it
over-represented in that label. Training is a single, deterministic pass of aggregations.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    log,
    lower,
    transform,
    when,
)

from feedlake.functions.binding import evaluate_once
from feedlake.functions.text import first_words
from feedlake.operators.emotions import NEUTRAL, get_majority_labels, sum_label_weights
from feedlake.operators.skew import salted_lookup
from feedlake.session import checkpoint, write_down
from feedlake.settings import CLASSIFIER_MAX_TOKENS
from feedlake.sources.table import Table

# Critical value of the G statistic at p = 0.001 with one degree of freedom.
SIGNIFICANCE_THRESHOLD = 10.83
MIN_ARTICLES = 2
SMOOTHING = 0.5


def classifier_table(spark: SparkSession, path: str) -> Table:
    """Return the table of classifier weights. A row with a null term holds a label's log prior."""
    return Table(spark, path, "term string, label string, weight double")


def split_train_test(
    articles: DataFrame, human_labels: DataFrame, test_day: Column
) -> DataFrame:
    """Add `human_label` and `row_use`: 'unlabelled', 'test' on `test_day`, or else 'train'."""
    row_use = (
        when(isnull("human_label"), "unlabelled")
        .when(col("extraction_date") == test_day, "test")
        .otherwise("train")
    )
    return articles.join(human_labels, "table_id", "left").withColumn(
        "row_use", row_use
    )


def extract_word_features(articles: DataFrame, text: str = "content") -> DataFrame:
    """Replace the text column with `cues`: the distinct lowercased words in the input window."""
    features = array_distinct(
        transform(first_words(text, CLASSIFIER_MAX_TOKENS), lower)
    )
    return articles.withColumn("cues", features).drop(text)


def train_and_label(
    articles: DataFrame, votes: DataFrame, test_day: Column, model: Table
) -> DataFrame:
    """Train on labelled articles outside `test_day`, save the model, and classify all articles."""
    features = write_down(
        extract_word_features(articles.select("table_id", "extraction_date", "content"))
    )
    split = split_train_test(features, get_majority_labels(votes), test_day)
    model.replace(train(split.filter("row_use = 'train'")))
    return split.join(classify_emotions(features, model.read()), "table_id").select(
        "table_id", "row_use", "human_label", "label", "score"
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on `cues` and `human_label`, and return the rows of a `classifier_table`."""
    labelled = examples.selectExpr("cues", "human_label AS label")
    label_counts = checkpoint(
        labelled.groupBy("label").agg(F.count("*").alias("n_label"))
    )
    total = label_counts.agg(F.sum("n_label")).first()[0] or 1
    term_counts = checkpoint(
        labelled.select("label", explode("cues").alias("term"))
        .groupBy("term", "label")
        .agg(F.count("*").alias("n_both"))
        .withColumn("n_term", F.sum("n_both").over(Window.partitionBy("term")))
        .filter(col("n_both") >= MIN_ARTICLES)
    )
    observed = col("n_both")
    n_term = col("n_term")
    n_label = col("n_label")
    expected = n_term.cast("double") * n_label / total
    weight = log((observed + SMOOTHING) / (expected + SMOOTHING))
    term_weights = (
        salted_lookup(term_counts, label_counts, ["label"], ["term"])
        .filter(observed > expected)
        .filter(_g_statistic(observed, n_term, n_label, total) > SIGNIFICANCE_THRESHOLD)
        .select("term", "label", weight.alias("weight"))
    )
    priors = label_counts.select("label", log(n_label / total).alias("weight"))
    return term_weights.unionByName(priors, allowMissingColumns=True)


def _g_statistic(joint: Column, row_sum: Column, col_sum: Column, total: int) -> Column:
    """Compute the G statistic of a 2x2 contingency table from one cell and the marginal totals."""

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(coalesce(count * log(count), lit(0.0)) for count in counts)

    cells = sum_x_log_x(
        joint, row_sum - joint, col_sum - joint, total - row_sum - col_sum + joint
    )
    marginals = sum_x_log_x(row_sum, total - row_sum, col_sum, total - col_sum)
    return 2 * (cells - marginals + total * math.log(total))


def classify_emotions(articles: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each `table_id`'s most probable `label` from `cues`, with its probability as `score`.

    An empty model predicts 'neutral' with a score of 0.5.
    """
    label_map_sql = "map_from_entries(collect_list(struct(label, {})) FILTER (WHERE label IS NOT NULL))"
    priors = (
        model.filter("term IS NULL").agg(expr(label_map_sql.format("weight"))).scalar()
    )
    weight_sums = (
        sum_label_weights(articles, col("cues"), model.filter("term IS NOT NULL"))
        .groupBy("table_id")
        .agg(expr(label_map_sql.format("total")).alias("sums"))
        .withColumn("priors", priors)
    )
    costs_sql = """
        sort_array(transform(
            map_entries(priors),
            prior -> struct(-prior.value - coalesce(sums[prior.key], 0) AS cost, prior.key AS label)
        ))
    """
    normalizer_sql = "aggregate(ranked, 0D, (odds, other) -> odds + exp(ranked[0].cost - other.cost))"
    return weight_sums.select(
        "table_id", evaluate_once(expr(costs_sql)).alias("ranked")
    ).selectExpr(
        "table_id",
        f"coalesce(get(ranked, 0).label, '{NEUTRAL}') AS label",
        f"coalesce(try_divide(1, {normalizer_sql}), 0.5D) AS score",
    )
