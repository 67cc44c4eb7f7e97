"""Queries that annotate articles, report on the annotations, and train annotation models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.models import tagger
from feedlake.models.emotions import classifier_table, train_and_label
from feedlake.models.term_vectors import learn_term_vectors
from feedlake.models.themes import centroid_table, cluster_themes
from feedlake.operators import keywords, phrases
from feedlake.operators.cleaning import populated
from feedlake.operators.emotions import emotion_labels, get_majority_labels
from feedlake.operators.history import get_current_articles
from feedlake.operators.inference import score_texts, make_weight_model_loader
from feedlake.operators.partitioning import spread
from feedlake.plans.enrich import enrich_latest_batch, read_annotator, read_encoder
from feedlake.reports import coverage, sketches, stories
from feedlake.session import new_scratch_path
from feedlake.sources.inputs import get_input_path, read_input


def _read_all_articles(spark: SparkSession, data: str) -> DataFrame:
    return spread(read_input(spark, data, "landing"), "table_id")


def _read_current_articles(spark: SparkSession, data: str) -> DataFrame:
    return get_current_articles(read_input(spark, data, "landing"))


def _phrases(articles: DataFrame, data: str) -> DataFrame:
    return phrases.noun_phrases(
        articles, read_input(articles.sparkSession, data, "tag_lexicon")
    )


def _keywords(articles: DataFrame, data: str) -> DataFrame:
    spark = articles.sparkSession
    encoder = read_encoder(spark, data)
    seed_vector = encoder.seed_vector(read_input(spark, data, "focus_terms"))
    return keywords.extract_seeded_keywords(articles, encoder, seed_vector)


def _emotions(articles: DataFrame, data: str) -> DataFrame:
    return emotion_labels(
        articles, read_input(articles.sparkSession, data, "emotion_weights")
    )


def noun_phrases(spark: SparkSession, data: str) -> DataFrame:
    """Extract each article's noun phrases in order of appearance."""
    return _phrases(_read_all_articles(spark, data), data)


def article_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Encode each article as the mean of its term vectors."""
    return read_encoder(spark, data).encode(_read_all_articles(spark, data))


def seeded_keywords(spark: SparkSession, data: str) -> DataFrame:
    """Extract each article's top five keywords, biased towards the regional focus terms."""
    return _keywords(_read_all_articles(spark, data), data)


def emotion_label(spark: SparkSession, data: str) -> DataFrame:
    """Return each article's highest-scoring emotion label and its score."""
    return _emotions(_read_all_articles(spark, data), data)


def batch_inference(spark: SparkSession, data: str) -> DataFrame:
    """Score each article on all labels, using a Python model built from the emotion weights."""
    model_loader = make_weight_model_loader(read_input(spark, data, "emotion_weights"))
    return score_texts(_read_all_articles(spark, data), model_loader)


def enrich_latest(spark: SparkSession, data: str) -> DataFrame:
    """Annotate the latest batch's populated articles with phrases, keywords and an emotion."""
    return enrich_latest_batch(
        spark, get_input_path(data, "landing"), read_annotator(spark, data)
    )


def daily_top_keywords(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten most frequent keywords per day."""
    articles = _read_current_articles(spark, data)
    return coverage.daily_top_keywords(articles, _keywords(articles, data))


def trending_phrases(spark: SparkSession, data: str) -> DataFrame:
    """Find phrases that are much more frequent on a given day than in the preceding week."""
    articles = _read_current_articles(spark, data)
    return coverage.trending_phrases(articles, _phrases(articles, data))


def emotion_mix(spark: SparkSession, data: str) -> DataFrame:
    """Compute the emotion distribution of populated articles per host and day."""
    emotions = _emotions(populated(_read_all_articles(spark, data)), data)
    return coverage.emotion_mix(_read_current_articles(spark, data), emotions)


def seed_mentions(spark: SparkSession, data: str) -> DataFrame:
    """Count daily mentions of each regional place name and report its most common emotion."""
    articles = _read_all_articles(spark, data)
    mentions = coverage.count_mentions(articles, read_input(spark, data, "focus_terms"))
    return coverage.seed_mentions(
        _read_current_articles(spark, data), mentions, _emotions(articles, data)
    )


def seed_relevance(spark: SparkSession, data: str) -> DataFrame:
    """Return each day's top twenty articles by cosine similarity to the regional place names."""
    articles = _read_current_articles(spark, data)
    encoder = read_encoder(spark, data)
    seed_vector = encoder.seed_vector(read_input(spark, data, "focus_terms"))
    return coverage.seed_relevance(articles, article_vectors(spark, data), seed_vector)


def keyword_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Return co-occurring keyword pairs and their lift."""
    return coverage.keyword_pairs(_keywords(_read_current_articles(spark, data), data))


def story_groups(spark: SparkSession, data: str) -> DataFrame:
    """Assign each article to an ongoing news story."""
    articles = _read_current_articles(spark, data)
    return stories.story_groups(articles, _keywords(articles, data))


def boilerplate_prefixes(spark: SparkSession, data: str) -> DataFrame:
    """Find opening sentences repeated within a host, as candidate boilerplate prefixes."""
    return coverage.boilerplate_prefixes(_read_all_articles(spark, data))


def emotion_agreement(spark: SparkSession, data: str) -> DataFrame:
    """Measure per-emotion agreement between the weight table's predictions and human labels."""
    human_labels = get_majority_labels(read_input(spark, data, "emotion_votes"))
    rated_articles = _read_all_articles(spark, data).join(
        human_labels, "table_id", "left_semi"
    )
    return coverage.emotion_agreement(_emotions(rated_articles, data), human_labels)


def approx_length_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the median and tail quantiles of article length per batch."""
    return sketches.length_quantiles(_read_all_articles(spark, data))


def approx_frequent_phrases(spark: SparkSession, data: str) -> DataFrame:
    """Return the most frequent phrases in the archive, with approximate counts."""
    return sketches.frequent_phrases(noun_phrases(spark, data))


def emotion_train(spark: SparkSession, data: str) -> DataFrame:
    """Train an emotion classifier on earlier batches' votes and label every populated article."""
    landing = read_input(spark, data, "landing")
    articles = spread(populated(landing), "table_id")
    latest_date = landing.agg(F.max("extraction_date")).scalar()
    model_table = classifier_table(spark, new_scratch_path(spark, "classifier"))
    return train_and_label(
        articles, read_input(spark, data, "emotion_votes"), latest_date, model_table
    )


def tagger_train(spark: SparkSession, data: str) -> DataFrame:
    """Train a context tagger, tag each article and evaluate on a 10% lexicon holdout."""
    articles = read_input(spark, data, "landing")
    lexicon = tagger.split_lexicon(read_input(spark, data, "tag_lexicon"))
    model_table = tagger.tagger_table(spark, new_scratch_path(spark, "tagger"))
    model_table.replace(tagger.train_tagger(articles, lexicon.remaining))
    tagged = tagger.ContextTagger(lexicon.remaining, model_table.read()).tag(articles)
    return tagger.evaluate_tags(tagged, lexicon.held_out).selectExpr(
        *(
            "table_id",
            "words.tag AS tags",
            "phrases",
            "bigint(size(words.tag)) AS n_words",
        ),
        *("n_test", "n_errors", "n_rule_errors"),
    )


def theme_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster the articles into twelve themes."""
    centroids = centroid_table(spark, new_scratch_path(spark, "centres"))
    return cluster_themes(article_vectors(spark, data), centroids)


def term_vectors_train(spark: SparkSession, data: str) -> DataFrame:
    """Train a vector for every recurring term in the archive, including local names."""
    return learn_term_vectors(
        _read_current_articles(spark, data), read_input(spark, data, "stop_words")
    )
