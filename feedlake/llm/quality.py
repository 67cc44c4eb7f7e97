"""Text quality rules, with results stored in a ledger so policy changes need no rescan of the text.

`ledger` computes metrics once per text and records failed rules in a bitmask. A `QualityPolicy` is
a mask over those bits, so the impact of a rule or policy change can be computed with bitwise
aggregates over the ledger. The rules are modelled on Rae et al. (2021). Everything runs in the JVM.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedlake.functions.binding import bind_value
from feedlake.functions.text import literal_pattern
from feedlake.llm.columns import restore_columns, stash_columns

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
_WORD = r"\S+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# Maps each rule to its SQL failure condition. A rule's position here determines its bit, and stored
# ledgers depend on that. To change a threshold, append a new rule instead of editing one.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "stutter": "100 * n_stutters > 30 * n_words",
    "abuse": "n_insults > 1 AND 200 * n_insults > n_words",
}
_RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a text must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")

    def broken(self) -> Column:
        """Return the bitmask of this policy's rules that a ledger row fails."""
        return col("failures").bitwiseAND(
            sum(_RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return whether a ledger row passes all of this policy's rules."""
        return self.broken() == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    2,
    BASE_POLICY.rules
    + (
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
        "stutter",
    ),
)
# For callers that supply their own `insults`. A word list cannot distinguish abusive from benign usage.
WORD_LIST_POLICY = QualityPolicy(3, CURRENT_POLICY.rules + ("abuse",))


def ledger(
    documents: DataFrame, text: str = "text", insults: Sequence[str] = ()
) -> DataFrame:
    """Add quality metrics for each full text, and `failures`, a bitmask of the rules it fails.

    Words are delimited by ASCII whitespace. There is no limit on text length. Null text is treated
    as empty, so it fails `too_short`. A metric exactly at its threshold passes. Rows are evaluated
    independently, without a shuffle, so duplicate rows get identical results and empty input gives
    empty output. Other columns are passed through, unless they share a name with an added column,
    in which case they are overwritten.
    """
    text_df = stash_columns(documents, text=coalesce(text, lit("")))
    words = regexp_extract_all("text", lit(_WORD), 0)
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD))
    metrics = bind_value(
        words,
        lambda w: bind_value(
            lines, lambda ls: _compute_quality_metrics(col("text"), w, ls, insults)
        ),
    )
    # Use a generator expression so downstream filters read the metrics instead of recomputing them.
    metrics_df = text_df.select("*", inline_outer(array(metrics)))
    failure_bits = (
        expr(f"if({RULES[name]}, {bit}L, 0L)") for name, bit in _RULE_BITS.items()
    )
    ledger_df = metrics_df.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )
    return restore_columns(ledger_df, *ledger_df.columns[len(text_df.columns) :])


def apply_policy(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `policy_version`, `failed_rules` and `kept` columns to ledger rows.

    Existing columns with these names are overwritten, so rows can be re-evaluated under another
    policy.
    """
    return ledger_df.withColumns(
        {
            "policy_version": lit(policy.version),
            "failed_rules": _names(policy.broken()),
            "kept": policy.keeps(),
        }
    )


def filter_by_policy(
    documents: DataFrame,
    text: str = "text",
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = (),
) -> DataFrame:
    """Return the documents that pass the policy, preserving the input schema."""
    ledger_df = ledger(stash_columns(documents, text=col(text)), insults=insults)
    return restore_columns(ledger_df.filter(policy.keeps()))


def compute_rule_ablations(
    ledger_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return ablation statistics for each policy rule that at least one ledger row fails.

    `n_failed` counts the rows that fail the `rule`. `n_regained` and `words_regained` count the
    additional rows and words that would pass if the rule were removed. `always_with` lists the
    other rules that all of its failing rows also fail.
    """
    failure_counts_df = ledger_df.groupBy(policy.broken().alias("broken")).agg(
        count("*").alias("n_rows"), F.sum("n_words").alias("n_words")
    )
    rule_structs = (
        struct(lit(name), lit(bit).cast("long")) for name, bit in _RULE_BITS.items()
    )
    return (
        failure_counts_df.select("*", inline(array(*rule_structs)).alias("rule", "bit"))
        .filter("broken & bit != 0")
        .groupBy("rule")
        .agg(
            F.sum("n_rows").alias("n_failed"),
            expr("sum(if(broken = bit, n_rows, 0)) AS n_regained"),
            expr("sum(if(broken = bit, n_words, 0)) AS words_regained"),
            expr("bit_and(broken ^ bit) AS always_with"),
        )
        .withColumn("always_with", _names(col("always_with")))
    )


def compare_policies(
    ledger_df: DataFrame, before: QualityPolicy, after: QualityPolicy
) -> DataFrame:
    """Count rows and words for each combination of `kept_before` and `kept_after`."""
    group_cols = before.keeps().alias("kept_before"), after.keeps().alias("kept_after")
    return ledger_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), F.sum("n_words").alias("n_words")
    )


def _names(bitmask: Column) -> Column:
    rule_names = (
        when(bitmask.bitwiseAND(bit) != 0, name) for name, bit in _RULE_BITS.items()
    )
    return array_compact(array(*rule_names))


def _compute_quality_metrics(
    text: Column, words: Column, lines: Column, insults: Sequence[str]
) -> Column:
    def count_chars(pattern: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(f"{pattern}+"), 0)))

    word_chars = length(concat_ws("", words))
    metrics = {
        "n_words": array_size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars(_SYMBOL),
        "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": array_size(lines),
        "n_letters": word_chars - count_chars(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stutters": array_size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_insults": (
            regexp_count(text, lit(_word_list_pattern(insults))) if insults else lit(0)
        ),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _word_list_pattern(words: Sequence[str]) -> str:
    """Build a case-insensitive regex for the words and their plurals, grouped by first letter."""
    branches = (
        f"{literal_pattern(initial)}(?:{'|'.join(literal_pattern(word[1:]) for word in group)})"
        for initial, group in itertools.groupby(sorted(words), lambda word: word[:1])
    )
    flags = "i" if all(map(str.isascii, words)) else "iu"
    return rf"(?{flags})(?<!\p{{L}})(?:{'|'.join(branches)})s?(?!\p{{L}})"


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by 5-grams that occur more than once in the text."""
    n_ngrams = array_size(words) - (_WINDOW_WORDS - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + i) for i in range(_WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    # Most texts have no duplicate n-grams, and counting distinct hashes is cheaper than sorting.
    distinct_hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_ngram(start)))
    )
    n_covered = bind_value(
        bind_value(
            sort_array(transform(starts, build_ngram_struct)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return when(
        (n_ngrams > 1) & (array_size(distinct_hashes) < n_ngrams), n_covered
    ).otherwise(0)
