"""Part-of-speech tagging of out-of-vocabulary (OOV) words with a hidden Markov model.

The archive itself is the training corpus: the tags of adjacent words found in the lexicon provide
the transition counts. Emission weights for an OOV word are estimated from its capitalization and
suffix, following Brants (2000).

The model is one small table of features (the `clue` column), such as 'after:DET' or 'suffix:ish',
each with a weight for every open word class. Spark counts the features and joins the suffix weights
to the OOV words; their neighbours are read from the article's aggregated word array. Each run of
OOV words is then Viterbi-decoded as one sequence. Counts and weights are integers, so results do
not depend on row order or partitioning.
"""

import json
import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from feedlake.functions.binding import evaluate_once
from feedlake.functions.viterbi import viterbi_decode
from feedlake.operators.phrases import (
    TAG_BY_CAPITALIZATION,
    join_lexicon_tags,
    noun_phrases_from_words,
)
from feedlake.operators.skew import OrderedGroups, adaptive_lookup
from feedlake.operators.terms import tokenize_articles
from feedlake.session import write_down
from feedlake.sources.table import Table

# Open word classes, which can be assigned to OOV words. Ties go to the earliest tag.
OPEN_TAGS = ("NOUN", "PROPN", "ADJ", "VERB", "ADV")

MAX_SUFFIX_LENGTH = 4

# Weights are natural logarithms, quantized to multiples of this unit.
_WEIGHT_UNIT = 1e-4
# Pseudocount for additive smoothing, so unseen events have a nonzero probability.
_SMOOTHING_COUNT = 0.1
# Weight, in words, of the next shorter suffix's estimate when smoothing a suffix's estimate.
_BACKOFF_PRIOR_COUNT = 3

# Placeholder for the neighbour's tag at punctuation and at the start or end of a text.
_BOUNDARY_TAG = ""
_BIAS_FEATURE = "any"
_SUFFIX_FEATURE_PREFIX = "suffix:"


class LexiconSplit(NamedTuple):
    """A lexicon split into training terms and held-out test terms."""

    remaining: DataFrame
    held_out: DataFrame


def tagger_table(spark: SparkSession, path: str) -> Table:
    """Return the model table: one row per feature (`clue`), with `weights` for the `OPEN_TAGS`."""
    return Table(spark, path, "clue string, weights array<int>")


def split_lexicon(lexicon: DataFrame, every: int = 10) -> LexiconSplit:
    """Hold out the first of each group of `every` open-class terms, in code point order."""
    flagged = lexicon.select("term", "tag", col("tag").isin(*OPEN_TAGS).alias("open"))
    numbered = OrderedGroups.of(flagged, ["open"], ["term"]).with_running_sum(
        "number", lit(1)
    )
    materialized = write_down(numbered.rows)
    is_test = col("open") & ((col("number") - 1) % every == 0)
    return LexiconSplit(
        *(
            materialized.filter(cond).select("term", "tag")
            for cond in (~is_test, is_test)
        )
    )


def train_tagger(
    articles: DataFrame, lexicon: DataFrame, text: str = "content"
) -> DataFrame:
    """Train on all texts and the lexicon, and return the rows of a `tagger_table`.

    The row count depends only on the lexicon, not on the size of the archive. Words are
    pre-aggregated by context, so features are built for a few hundred rows instead of per word.
    """
    is_open = col("tag").isin(*OPEN_TAGS)
    words = _words_with_context(tokenize_articles(articles, text), lexicon).filter(
        is_open
    )
    context_counts = words.groupBy("tag", "left", "right", "capitalized").count()
    features = _context_features(col("left"), col("right"), col("capitalized"))
    counts = _count_tags_by_feature(
        context_counts, array_append(features, _BIAS_FEATURE)
    )
    required_features = [_BIAS_FEATURE, *(f"after:{tag}" for tag in OPEN_TAGS)]
    counts_by_feature = dict(
        counts.filter(col("clue").isin(required_features)).collect()
    )
    totals, *bigram_counts = (
        counts_by_feature.get(name, [0] * len(OPEN_TAGS)) for name in required_features
    )

    weights = zip_with(
        "counts",
        lit(totals),
        lambda n, total: _quantized_log_weight((n + _SMOOTHING_COUNT) / (total + 1)),
    )
    context_weights = counts.filter(col("clue") != _BIAS_FEATURE).select(
        "clue", weights.alias("weights")
    )
    transitions = articles.sparkSession.createDataFrame(
        _transition_weights(totals, bigram_counts)
    )
    return context_weights.union(transitions).union(
        _suffix_weights(lexicon.filter(is_open))
    )


@dataclass(frozen=True)
class ContextTagger:
    """A tagger that uses a lexicon for known words and a `tagger_table` model for OOV words."""

    lexicon: DataFrame
    model: DataFrame

    @cached_property
    def _tag_weights(self) -> dict[str, list[int]]:
        """The weights of all non-suffix features (a few per tag), collected once and cached."""
        rows = self.model.filter(~col("clue").startswith(_SUFFIX_FEATURE_PREFIX))
        return {row.clue: row.weights for row in rows.collect()}

    @property
    def links(self) -> list[list[int]]:
        """The matrix of transition weights between open tags."""
        features = [f"link:{tag}" for tag in OPEN_TAGS]
        if any(feature not in self._tag_weights for feature in features):
            raise ValueError("the model has not been trained")
        return [self._tag_weights[feature] for feature in features]

    def tag(self, articles: DataFrame, text: str = "content") -> DataFrame:
        """Return the tagged `words` and noun `phrases` per `table_id`, both empty for a null text.

        Each word has its position (`place`), the original `word`, its `tag`, and a `guessed` flag
        that is true if the model predicted the tag.
        """
        return self.tag_lines(tokenize_articles(articles, text))

    def tag_lines(self, lines: DataFrame) -> DataFrame:
        """Like `tag`, but for the output of `tokenize_articles`, which is not shuffled again."""
        transitions = self.links
        emissions = concat("endings", self._context_evidence(col("words")))
        # Spark may fail to plan a Python UDF whose argument contains nested lambdas.
        with_emissions = self._gathered(lines).withColumn(
            "evidence", evaluate_once(emissions)
        )
        decoded = with_emissions.withColumn(
            "choices", viterbi_decode("evidence", transitions)
        )
        known_words = F.filter("words", lambda word: ~word["guessed"])
        oov_words = F.filter("words", lambda word: word["guessed"])
        tags = lit(list(OPEN_TAGS))
        predicted = zip_with(
            oov_words, "choices", lambda w, i: w.withField("tag", get(tags, i))
        )
        words = evaluate_once(sort_array(concat(known_words, predicted))).alias("words")
        tagged = decoded.select("table_id", words)
        return tagged.withColumn("phrases", noun_phrases_from_words(col("words")))

    def _gathered(self, lines: DataFrame) -> DataFrame:
        """Aggregate each article's ordered `words` with lexicon tags, and its OOV suffix weights.

        The suffix weights are in `endings`. This is the only tagging step with a row per word.
        """
        is_word = col("word") != ""
        is_oov = isnull("tag")
        features = posexplode_outer(
            when(is_word & is_oov, _suffixes("term", _SUFFIX_FEATURE_PREFIX))
        )
        rows = join_lexicon_tags(lines, self.lexicon).select(
            "*", features.alias("clue_no", "clue")
        )
        is_first = coalesce("clue_no", lit(0)) == 0
        word = struct("place", "word", "tag", is_oov.alias("guessed"))
        suffix_weights = struct("place", "weights")
        return (
            adaptive_lookup(rows, self.model, ["clue"], ["table_id"])
            .filter(is_first | isnotnull("weights"))
            .withColumn("word", when(is_word & is_first, col("word")))
            .groupBy("table_id")
            .agg(
                collect_list(when(isnotnull("word"), word)).alias("words"),
                collect_list(when(isnotnull("weights"), suffix_weights)).alias(
                    "endings"
                ),
            )
            .withColumn("words", evaluate_once(sort_array("words")))
        )

    def _context_evidence(self, words: Column) -> Column:
        """Return the `place` and `weights` of every context feature of an article's OOV words."""
        weight_map = from_json(
            lit(json.dumps(self._tag_weights)), "map<string,array<int>>"
        )
        zero_weights = lit([0] * len(OPEN_TAGS))

        def score_word(word: Column, i: Column) -> Column:
            def neighbour_tag(offset: int) -> Column:
                neighbour = get(words, i + offset)
                is_adjacent = neighbour["place"] == word["place"] + offset
                return when(is_adjacent, neighbour["tag"]).otherwise(_BOUNDARY_TAG)

            def lookup_weights(feature: Column) -> Column:
                weights = coalesce(try_element_at(weight_map, feature), zero_weights)
                return struct(word["place"].alias("place"), weights.alias("weights"))

            features = _context_features(
                neighbour_tag(-1), neighbour_tag(1), _is_capitalized(word["word"])
            )
            return when(word["guessed"], transform(features, lookup_weights))

        return flatten(array_compact(transform(words, score_word)))


def evaluate_tags(tagged: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add each article's count of held-out words (`n_test`) and of errors on them (`n_errors`).

    `n_rule_errors` is the error count of a baseline that tags capitalized words as proper nouns
    and all others as nouns.
    """
    materialized = write_down(tagged)
    predictions = materialized.select(
        "table_id", inline(F.filter("words", lambda word: word["guessed"]))
    )
    ground_truth = held_out.selectExpr("term", "tag AS truth")
    metrics = {
        "n_test": count("truth"),
        "n_errors": count_if(col("tag") != col("truth")),
        "n_rule_errors": count_if(expr(TAG_BY_CAPITALIZATION) != col("truth")),
    }
    scores = (
        adaptive_lookup(
            predictions.withColumn("term", lower("word")),
            ground_truth,
            ["term"],
            ["table_id"],
        )
        .groupBy("table_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    # Use a shuffle hash join: a sort-merge join would sort the articles with their word arrays.
    return materialized.join(scores.hint("shuffle_hash"), "table_id", "left").fillna(
        0, list(metrics)
    )


def _words_with_context(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return `join_lexicon_tags` rows with a `capitalized` flag and the `left` and `right` tags.

    `left` or `right` is null if that neighbour is an OOV word.
    """
    window = Window.partitionBy("table_id").orderBy("place")
    tag_or_boundary = when(isnull("term"), _BOUNDARY_TAG).otherwise(col("tag"))

    def neighbour_tag(offset: int) -> Column:
        is_adjacent = lead("place", offset).over(window) == col("place") + offset
        return when(is_adjacent, lead(tag_or_boundary, offset).over(window)).otherwise(
            _BOUNDARY_TAG
        )

    capitalized = _is_capitalized(col("word"))
    context = {
        "left": neighbour_tag(-1),
        "right": neighbour_tag(1),
        "capitalized": capitalized,
    }
    return join_lexicon_tags(lines, lexicon).withColumns(context)


def _is_capitalized(word: Column) -> Column:
    return word.rlike(r"\A\p{Lu}")


def _context_features(left: Column, right: Column, capitalized: Column) -> Column:
    """Build the array of a word's context features, with null for each uninformative one."""
    # Capitalization is uninformative where a sentence may begin.
    shape = when(~capitalized, "small").when(left != _BOUNDARY_TAG, "capital")
    values = {"after:": left, "before:": right, "shape:": shape}
    return array(*(concat(lit(prefix), value) for prefix, value in values.items()))


def _suffixes(term: str, prefix: str = "") -> Column:
    """Return a term's suffixes by increasing length, starting with the empty suffix.

    Avoids higher-order functions, because a lambda would disable code generation.
    """
    suffixes = (
        concat(lit(prefix), F.right(term, lit(n))) for n in range(MAX_SUFFIX_LENGTH + 1)
    )
    return F.slice(array(*suffixes), 1, length(term) + 1)


def _count_tags_by_feature(tag_counts: DataFrame, features: Column) -> DataFrame:
    """Sum `count` per feature (`clue`) into a `counts` array with one entry per open tag."""
    counts = (
        F.sum(when(col("tag") == tag, col("count")).otherwise(0)) for tag in OPEN_TAGS
    )
    exploded = tag_counts.withColumn("clue", explode(features)).dropna(subset=["clue"])
    return write_down(exploded.groupBy("clue").agg(array(*counts).alias("counts")))


def _quantized_log_weight(ratio: Column) -> Column:
    return F.round(log(ratio) / _WEIGHT_UNIT).cast("int")


def _transition_weights(totals: list[int], bigram_counts: list[list[int]]) -> pa.Table:
    """Compute the smoothed log ratio of each open-tag bigram count to its unigram counts."""
    weights = [
        [
            round(
                math.log((n + _SMOOTHING_COUNT) / (n_first + 1) / (n_second + 1))
                / _WEIGHT_UNIT
            )
            for n, n_second in zip(next_counts, totals, strict=True)
        ]
        for next_counts, n_first in zip(bigram_counts, totals, strict=True)
    ]
    features = [f"link:{tag}" for tag in OPEN_TAGS]
    return pa.table(
        {"clue": features, "weights": pa.array(weights, pa.list_(pa.int32()))}
    )


def _suffix_weights(terms: DataFrame) -> DataFrame:
    """Compute suffix feature weights. Each term counts once, since OOV words resemble rare words.

    A suffix's weight is its log-probability delta from the next shorter suffix, so a word's suffix
    weights sum to the estimate for its longest known suffix.
    """
    counts = _count_tags_by_feature(
        terms.withColumn("count", lit(1)), _suffixes("term")
    )
    backoff_pairs = counts.select(
        col("clue").alias("ending"), explode(_suffixes("clue")).alias("clue")
    )
    counts_by_length = sort_array(collect_list(struct(length("clue"), "counts")))[
        "counts"
    ]
    with_counts = adaptive_lookup(backoff_pairs, counts, ["clue"], ["ending"])
    backoff_chains = with_counts.groupBy("ending").agg(counts_by_length.alias("chain"))

    def smooth(prior: Column, tag_counts: Column) -> Column:
        total = aggregate(
            tag_counts, lit(float(_BACKOFF_PRIOR_COUNT)), lambda acc, n: acc + n
        )
        return zip_with(
            tag_counts, prior, lambda n, prob: (n + _BACKOFF_PRIOR_COUNT * prob) / total
        )

    def estimate_probs(chain: Column) -> Column:
        return aggregate(chain, lit([1 / len(OPEN_TAGS)] * len(OPEN_TAGS)), smooth)

    probs = estimate_probs(col("chain"))
    backoff_probs = estimate_probs(F.slice("chain", 1, array_size("chain") - 1))
    deltas = zip_with(
        probs,
        backoff_probs,
        lambda prob, backoff: _quantized_log_weight(prob / backoff),
    )
    return backoff_chains.select(concat(lit(_SUFFIX_FEATURE_PREFIX), "ending"), deltas)
