"""Line-level deduplication of boilerplate such as menus, notices and licence lines.

Lines are exploded, normalized and hashed, and only their hashes and positions are shuffled to count
document frequencies. The positions to drop are then joined back to their documents, and each text
is rebuilt within its own row. Everything runs in the JVM. Texts are read twice, and are shuffled
(once) only if the positions are too large to broadcast.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from feedlake.functions.binding import bind_value, evaluate_once
from feedlake.llm.columns import (
    aside,
    restore_columns,
    stash_columns,
    resolve_column_name,
)
from feedlake.operators.partitioning import fits_broadcast
from feedlake.operators.skew import lookup_with_key_counts, bloom_prefilter
from feedlake.session import write_down

# Use two hashes with different seeds; a single 64-bit hash would collide at a few billion lines.
_HASH_COLUMNS = ["hash_0", "hash_1"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Criteria for repeated lines. Lines are trimmed and ASCII-lowercased before comparison.

    Attributes:
        min_length: lines with fewer code points than this after trimming are always kept.
        min_documents: a line counts as repeated if it occurs in at least this many documents.
        keep_one: keep the occurrences in the document with the largest key, so no line is lost.
    """

    min_length: int = 20
    min_documents: int = 3
    keep_one: bool = True

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("min_documents must be at least 2")


DEFAULT_LINE_DEDUP_CONFIG = LineDedupConfig()


def drop_repeated_lines(
    documents: DataFrame,
    config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_lines`, `dropped_lines` (zero-based positions) and the deduplicated `kept_text`.

    Texts of any length are split on line feeds, and the remaining lines are rejoined unchanged. A
    null or empty text counts as one empty line and is left as is. Rows with the same `key` are all
    returned but count as one document. Rows with a null key do not count toward document frequency,
    but still have repeated lines removed. Empty input yields empty output. Other columns are passed
    through, unless they share a name with an added column, in which case they are overwritten.
    """
    lines_to_drop = _find_lines_to_drop(
        write_down(_hash_lines(documents, config, key, text).drop("line")), config
    )
    keyed_rows = stash_columns(documents, row=_row_key(key, text))
    if fits_broadcast(lines_to_drop):
        joined = keyed_rows.join(broadcast(lines_to_drop), "row", "left")
    else:
        joined = lookup_with_key_counts(
            keyed_rows, lines_to_drop, ["row"], "n_copies", []
        )
    original_text = col(aside(resolve_column_name(documents, text)))
    positions = col("dropped_lines")
    cleaned_text = when(
        array_size(positions) > 0, _remove_lines(original_text, positions)
    )
    result = joined.withColumns(
        {
            "n_lines": array_size(_split_lines(original_text)).cast("long"),
            "kept_text": cleaned_text.otherwise(original_text),
            "dropped_lines": coalesce(positions, array()),
        }
    )
    return restore_columns(result, "n_lines", "dropped_lines", "kept_text")


def repeated_lines(
    documents: DataFrame,
    config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Preview the lines `drop_repeated_lines` would remove, to review a config before applying it.

    Returns one row per normalized `line`, with `n_documents`, `n_lines` (total occurrences) and
    `keeper` (the largest key among the documents containing it).
    """
    lines = _hash_lines(documents, config, key, text).filter("eligible")
    repeated_hashes = _find_repeated_hashes(lines, config)
    line_texts = (
        bloom_prefilter(lines, repeated_hashes, _HASH_COLUMNS)
        .select(*_HASH_COLUMNS, "line")
        .distinct()
    )
    return line_texts.join(repeated_hashes, _HASH_COLUMNS).drop(*_HASH_COLUMNS)


def _row_key(key: str, text: str) -> Column:
    """Build the join key for line positions: the document key plus a hash of the row's text."""
    return struct(col(key).alias("id"), xxhash64(text).alias("version"))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(
    documents: DataFrame, config: LineDedupConfig, key: str, text: str
) -> DataFrame:
    """Hash the lines long enough to be `eligible`, plus every first line (used to count rows)."""
    trimmed = transform(
        _split_lines(col("text")), lambda x: btrim(x, lit(string.whitespace))
    )
    # `lower` is much cheaper than `translate`, but it would also change non-ASCII letters.
    lowercased = when(octet_length("line") == length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        documents.select(_row_key(key, text).alias("row"), col(text).alias("text"))
        .select("row", posexplode(trimmed).alias("position", "line"))
        .withColumn("eligible", length("line") >= config.min_length)
        .filter("eligible OR position = 0")
        .select("row", "position", "eligible", evaluate_once(lowercased).alias("line"))
        .withColumns(
            {
                name: xxhash64(lit(seed), "line")
                for seed, name in enumerate(_HASH_COLUMNS)
            }
        )
    )


def _find_repeated_hashes(
    hashed_lines: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return hashes that reach `min_documents`. Pre-aggregates by document to mitigate skew."""
    per_document = hashed_lines.groupBy(
        *_HASH_COLUMNS, col("row.id").alias("id")
    ).count()
    hash_counts = per_document.groupBy(*_HASH_COLUMNS).agg(
        count("id").alias("n_documents"),
        F.sum("count").alias("n_lines"),
        F.max("id").alias("keeper"),
    )
    return write_down(hash_counts.filter(col("n_documents") >= config.min_documents))


def _find_lines_to_drop(hashed_lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each `row` that has `dropped_lines` or is duplicated, along with its `n_copies`.

    The count lets a join salt duplicated rows without another scan of the texts.
    """
    eligible = hashed_lines.filter("eligible")
    joined = lookup_with_key_counts(
        eligible,
        _find_repeated_hashes(eligible, config),
        _HASH_COLUMNS,
        "n_lines",
        ["row"],
    )
    is_exempt = col("row.id").eqNullSafe(col("keeper")) & lit(config.keep_one)
    dropped_positions = joined.filter(isnotnull("n_documents") & ~is_exempt).select(
        "row", "position"
    )
    row_occurrences = hashed_lines.filter("position = 0").select("row")
    return write_down(
        dropped_positions.unionByName(row_occurrences, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            sort_array(collect_set("position")).alias("dropped_lines"),
            count_if(isnull("position")).alias("n_copies"),
        )
        .filter("array_size(dropped_lines) > 0 OR n_copies > 1")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), array_size(lines) - 1), positions
        )
        return array_join(
            transform(remaining_positions, lambda position: get(lines, position)), "\n"
        )

    return bind_value(_split_lines(text), join_remaining_lines)
