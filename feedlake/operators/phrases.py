"""Noun phrase extraction using lexicon-based part-of-speech (POS) tagging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    ltrim,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedlake.functions.binding import bind_value
from feedlake.functions.text import normalize_words
from feedlake.operators.partitioning import cluster
from feedlake.operators.skew import adaptive_lookup

# Fallback for words missing from the lexicon: proper noun if capitalized, otherwise noun.
TAG_BY_CAPITALIZATION = r"if(word RLIKE r'\A\p{Lu}', 'PROPN', 'NOUN')"

_IS_FIRST_ROW = "coalesce(place, 0) = 0"

# Matches tag-prefixed terms: proper nouns, adjectives followed by nouns, or two or more nouns.
# Adjectives with no following noun are skipped.
_PHRASE_PATTERN = (
    r"((?: P[^ ]+)++|(?: A[^ ]+)++(?: N[^ ]+)++|(?: N[^ ]+){2,}+)|(?: A[^ ]+)++"
)


def noun_phrases(
    articles: DataFrame, lexicon: DataFrame, text_col: str = "content"
) -> DataFrame:
    """Return lowercased `phrases` per `table_id`, in text order and with duplicates; never null.

    A phrase is a sequence of proper nouns, or a sequence of two or more words made up of optional
    adjectives followed by nouns. Its words may be separated only by whitespace.
    """
    # Shuffle the texts rather than their tagged words, which take twice the space.
    texts = cluster(articles.select("table_id", text_col), "table_id")
    return phrases_of_lines(
        texts.withColumn("line", normalize_words(text_col)), lexicon
    )


def phrases_of_lines(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Like `noun_phrases`, but take the output of `tokenize_articles`."""
    tag = coalesce("tag", expr(TAG_BY_CAPITALIZATION))
    tagged_terms = (
        join_lexicon_tags(lines, lexicon)
        .select("table_id", "place", _encode_tagged_term(col("term"), tag))
        .filter(f"marked IS NOT NULL OR {_IS_FIRST_ROW}")
    )
    sorted_terms = sort_array(collect_list(struct("place", "marked")))
    return (
        tagged_terms.groupBy("table_id")
        .agg(sorted_terms.alias("words"))
        .select("table_id", _phrases(col("words")).alias("phrases"))
    )


def join_lexicon_tags(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode tokenized articles into one row per `word`, with `place`, `term` and lexicon `tag`.

    `tag` is null for words missing from the lexicon. Two words are adjacent if and only if their
    `place` values are consecutive. An article that does not begin with a word also gets a
    placeholder row with a null term, so that no article is dropped.
    """
    words = (
        lines.select(
            "table_id", posexplode_outer(split("line", " ")).alias("place", "word")
        )
        .filter(f"word != '' OR {_IS_FIRST_ROW}")
        .withColumn("term", expr("lower(nullif(word, ''))"))
    )
    return adaptive_lookup(words, lexicon.select("term", "tag"), ["term"], ["table_id"])


def noun_phrases_from_words(words: Column) -> Column:
    """Extract noun phrases from any tagger's ordered array of `place`, `word` and `tag` structs."""

    def encode_word(word: Column) -> Column:
        return struct(
            word["place"].alias("place"),
            _encode_tagged_term(lower(word["word"]), word["tag"]),
        )

    return _phrases(
        F.filter(transform(words, encode_word), lambda word: word["marked"].isNotNull())
    )


def _encode_tagged_term(term: Column, tag: Column) -> Column:
    """Prefix the term with its POS tag's initial; return null for tags not used in phrases."""
    prefix = (
        when(tag == "PROPN", " P").when(tag == "NOUN", " N").when(tag == "ADJ", " A")
    )
    return concat(prefix, term).alias("marked")


def _phrases(words: Column) -> Column:
    def concat_words(sorted_words: Column) -> Column:
        def format_word(word: Column, i: Column) -> Column:
            has_gap = get(sorted_words, i - 1)["place"] != word["place"] - 1
            return concat_ws("", when(has_gap, " |"), word["marked"])

        return array_join(transform(sorted_words, format_word), "")

    matches = array_remove(
        regexp_extract_all(bind_value(words, concat_words), lit(_PHRASE_PATTERN), 1), ""
    )
    return transform(matches, lambda phrase: ltrim(regexp_replace(phrase, " .", " ")))
