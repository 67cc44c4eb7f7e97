"""Allow or block URLs using host and path rules, without joining the URLs to the rules.

Each URL is expanded into the few candidate keys that a rule could match: a suffix of its host
followed by a prefix of its path. A Bloom filter cascade over all keys in the corpus identifies
which keys are rules, and a second cascade over the rules identifies the block rules.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from feedlake.functions.binding import bind_value, evaluate_once
from feedlake.llm.bloom import BloomCascade
from feedlake.llm.columns import restore_columns, long_array, stash_columns

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, the best matching `rule`, and the `verdict`.

    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule wins, with ties broken by the longer host; a rule
    listed with both verdicts blocks. A rule without a path matches every path, and one without a
    host or verdict is ignored. A URL that is null or lacks '://' has an empty host and path. If no
    rule matches, `rule` is null and the verdict is `default`. `pages` is never shuffled, so
    duplicate rows are all returned with the same verdict, and empty input gives empty output. Other
    columns pass through, except that any with the same name as an added column are overwritten.
    """
    valid_rules = (
        rules.select("verdict", _ascii_lower(col("host")).alias("host"), "path")
        .fillna("", "path")
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter("host != '' AND left(path, 1) IN ('', '/')")
        .withColumn("key", concat("host", "path"))
    )
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    label_counts, path_lengths = valid_rules.select(
        collect_set(array_size(split("host", r"\."))), collect_set(length("path"))
    ).first()

    host, path = (regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    url_parts = struct(_ascii_lower(host).alias("host"), path.alias("path"))
    urls = (
        stash_columns(pages, url=make_valid_utf8(coalesce(url, lit(""))))
        .select("*", inline_outer(array(url_parts)))
        .withColumn(
            "keys", evaluate_once(_candidate_join_keys(label_counts, path_lengths))
        )
    )
    rule_filter = BloomCascade.build(
        valid_rules, urls.select(explode("keys").alias("key"))
    )
    block_filter = BloomCascade.build(
        valid_rules.filter(col("verdict") == BLOCK), valid_rules
    )

    def precedence(key: Column) -> Column:
        return struct(
            length(key), length(substring_index(key, "/", 1)), key.alias("key")
        )

    is_blocked = array_size(block_filter.listed(array("rule"))) > 0
    verdict = when(isnull("rule"), default).when(is_blocked, BLOCK).otherwise(ALLOW)
    with_verdicts = (
        urls.withColumn("fitting", evaluate_once(rule_filter.listed(col("keys"))))
        .withColumn(
            "rule", evaluate_once(array_max(transform("fitting", precedence))["key"])
        )
        .withColumn("verdict", verdict)
    )
    return restore_columns(with_verdicts, "host", "path", "rule", "verdict")


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_join_keys(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Combine a row's host suffixes with its path prefixes, using only sizes found in the rules."""
    counts, lengths = (
        long_array(n).cast("array<int>") for n in (label_counts, path_lengths)
    )
    host_suffixes = transform(
        counts, lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    path_prefixes = transform(
        F.filter(lengths, lambda n: n <= length("path")), lambda n: left("path", n)
    )

    def build_keys(prefixes: Column) -> Column:
        def build_host_keys(host: Column) -> Column:
            return transform(prefixes, lambda prefix: concat(host, prefix))

        return flatten(transform(array_distinct(host_suffixes), build_host_keys))

    return bind_value(path_prefixes, build_keys)
