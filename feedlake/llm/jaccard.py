"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

All shingles in the corpus are globally ordered by ascending frequency, and that ordering is split
into *fragments* with equal numbers of postings. Each set therefore has one segment per fragment.
A pair's overlap is computed independently in each fragment from its two segments, and the partial
counts are summed per pair.

Four lossless optimizations avoid comparing all pairs:

- Deduplication: documents with identical sets are processed once.
- Prefilter: a set with too many shingles unique to it cannot match, which a small hash range is
  usually enough to detect. Only the remaining sets have all their shingles counted.
- Prefix filter: matching sets must share a shingle early in the ordering, with enough shingles
  remaining in both.
- Parity filter: the parities of two sets' shingle counts in fine-grained buckets give a lower
  bound on their symmetric difference. This prunes pages built from the same template before the
  pair is stored or shuffled.

Shingles that occur in exactly the same sets are adjacent in the ordering and are collapsed into one
weighted *bundle*, so a passage shared by near-duplicates takes one entry instead of hundreds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from feedlake.llm.columns import restore_columns, stash_columns
from feedlake.llm.shingles import symmetric_difference_lower_bound, shingle_set
from feedlake.operators.components import connected_components
from feedlake.operators.skew import (
    semi_join,
    salted_lookup,
    lookup_with_key_counts,
    with_aggregates,
)
from feedlake.session import session_settings, write_down

N_FRAGMENTS = 8

# Sets that share a bundle are compared in tiles of roughly this many sets per side.
TILE_SETS = 1_000

# The prefilter samples this much more of the hash range than a match may leave unshared.
_PREFILTER_MARGIN = 0.1

# Every step is materialized, so its shuffle files can be removed as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_TEXT_KEY = ["id", "version"]


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join matching documents whose shingle sets are at least `percent` percent similar.

    Attributes:
        members: each document's `id`, `size` and `set_id` (the smallest id with an identical set).
        segments: the bundle `weights` for each set and `fragment`.
        prefixes: the bundles used to generate candidate pairs for each set, with `rest` (the number
            of the set's shared shingles from that bundle onward) and the bundle's `hub`.
        parities: the shingle `parities` of each set that passed the prefilter.
    """

    percent: int
    members: DataFrame
    segments: DataFrame
    prefixes: DataFrame
    parities: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        words: int = 5,
        percent: int = 80,
        key: str = "doc_id",
        text: str = "text",
    ) -> "JaccardJoin":
        """Build the index from each full text's `shingle_set`. Null or empty texts never match.

        Rows with the same `key` count as one document; if their texts differ, the one with the
        smallest hash is used. Rows with a null key and all other columns are ignored. Texts can be
        any length, the `percent` threshold is inclusive, and empty input yields no groups.
        """
        if words < 1 or not 0 < percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")
        texts = (
            _add_text_key(documents, key, text)
            .select(*_TEXT_KEY, "text")
            .dropna(subset=["id"])
        )
        with session_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
            hash_fraction = min(1 - percent / 100 + _PREFILTER_MARGIN, 1)
            sketches = write_down(
                _compute_shingles(texts, words, hash_fraction).drop("parities")
            )
            members = write_down(_group_identical_sets(sketches))
            candidates = semi_join(
                texts, _prefilter_candidates(sketches, members, percent), _TEXT_KEY
            )
            shingle_sets = write_down(
                _compute_shingles(candidates.dropDuplicates(_TEXT_KEY), words, 1)
            )
            entries = write_down(_order_shingle_bundles(shingle_sets))
            segments, prefixes = map(
                write_down,
                (_segments(entries), _select_prefix_entries(entries, percent)),
            )
            return cls(
                percent,
                members,
                segments,
                prefixes,
                shingle_sets.select("id", "parities"),
            )

    def components(self) -> DataFrame:
        """Return each document's `id`, `n_shingles` and `component_id` (the smallest connected id).

        Each set is first compared with the hubs of its bundles, which connects a cluster of
        near-duplicates using a linear number of pairs. The remaining candidate pairs are then
        verified, skipping those already connected because they cannot change the result.
        """
        hub_pairs = self.prefixes.filter(
            expr("id != hub.id")
            & _meets_jaccard_threshold(
                least("rest", "hub.rest"), expr("size + hub.size"), self.percent
            )
        ).selectExpr("id AS a", "hub.id AS b")
        hub_components = connected_components(self._verified(hub_pairs))
        labelled = self.prefixes.join(hub_components, col("id") == col("node"), "left")
        remaining_pairs = self._candidates(
            labelled.withColumn("component", coalesce("component", "id"))
        )
        edges = (
            self._verified(remaining_pairs)
            .select("a", "b")
            .union(hub_components.select("node", "component"))
        )
        set_components = connected_components(edges).withColumnRenamed("node", "set_id")
        return salted_lookup(
            self.members, set_components, ["set_id"], ["id"]
        ).selectExpr(
            "id", "size AS n_shingles", "coalesce(component, set_id) AS component_id"
        )

    def links(self) -> DataFrame:
        """Return matching pairs of distinct sets: `set_id`s `a` < `b`, `overlap` and `similarity`.

        Use `members` to map sets back to documents. A cluster of n near-duplicates produces up to
        n**2 / 2 pairs, so prefer `components` when only the clusters are needed.
        """
        pairs = self._candidates(self.prefixes.withColumn("component", col("id")))
        return self._verified(
            pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        )

    def link_counts(self) -> DataFrame:
        """Return `n_links` per document `id`, including exact duplicates. Computes all `links`."""
        members = self.members
        copy_counts = write_down(
            members.groupBy("set_id").agg(count("*").alias("n_copies"))
        )
        directed_edges = write_down(
            self.links().selectExpr("stack(2, a, b, b, a) AS (own, set_id)")
        )
        totals = (
            salted_lookup(directed_edges, copy_counts, ["set_id"], ["own"])
            .selectExpr("own AS set_id", "n_copies")
            .union(copy_counts)
            .groupBy("set_id")
            .agg((F.sum("n_copies") - 1).alias("n_links"))
        )
        return salted_lookup(members, totals, ["set_id"], ["id"]).select(
            "id", "n_links"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold."""
        distinct_pairs = write_down(pairs.distinct())
        pair_fragments = distinct_pairs.selectExpr(
            "*", f"explode(sequence(0, {N_FRAGMENTS - 1})) AS fragment"
        )
        # A set on either side can be paired with an entire cluster, so salt both joins.
        for side, other_side in ("ab", "ba"):
            segments = self.segments.toDF(
                side, f"size_{side}", "fragment", f"weights_{side}"
            )
            needed_segments = segments.join(distinct_pairs.groupBy(side).count(), side)
            joined = lookup_with_key_counts(
                pair_fragments,
                needed_segments,
                [side, "fragment"],
                "count",
                [other_side],
            )
            pair_fragments = joined.filter("count > 0").drop("count")
        fragment_overlap = expr("""
            aggregate(
                map_values(map_zip_with(weights_a, weights_b, (_, x, y) -> if(x = y, x, 0))),
                0L,
                (total, weight) -> total + weight
            )
            """)
        return (
            pair_fragments.groupBy("a", "b", expr("size_a + size_b AS sizes"))
            .agg(F.sum(fragment_overlap).alias("overlap"))
            .filter(
                _meets_jaccard_threshold(col("overlap"), col("sizes"), self.percent)
            )
            .selectExpr(
                "a", "b", "overlap", "overlap / (sizes - overlap) AS similarity"
            )
        )

    def _candidates(self, labelled_prefixes: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a prefix bundle and could meet the threshold.

        Sets in a bundle's largest component (`home`) are never compared with each other.
        """
        entries = write_down(
            labelled_prefixes.select("bundle", "id", "size", "rest", "component")
        )
        mixed_bundles = (
            entries.groupBy("bundle", "component")
            .count()
            .groupBy("bundle")
            .agg(
                expr("max(struct(count, component)).component AS home"),
                F.sum("count").alias("n_sets"),
                expr("sum(count) - max(count) AS n_strays"),
            )
            .filter("n_strays > 0")
        )
        mixed_entries = write_down(
            lookup_with_key_counts(entries, mixed_bundles, ["bundle"], "n_sets", ["id"])
            .filter("n_strays > 0")
            .join(self.parities, "id")
        )

        def assign_tiles(
            df: DataFrame, side: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            return df.selectExpr(
                "bundle",
                f"pmod(xxhash64(id), ceil({count_col} / {TILE_SETS})) AS {count_col}",
                f"explode(sequence(0L, ceil({other_count_col} / {TILE_SETS}) - 1)) AS {other_count_col}",
                f"struct(id, size, rest, parities, component, component = home at_home) {side}",
            )

        minority_tiles = assign_tiles(
            mixed_entries.filter("component != home"), "a", "n_strays", "n_sets"
        )
        size_sum = expr("a.size + b.size")
        max_overlap = (
            size_sum
            - symmetric_difference_lower_bound(col("a.parities"), col("b.parities"))
        ) / 2
        return (
            minority_tiles.join(
                assign_tiles(mixed_entries, "b", "n_sets", "n_strays"),
                ["bundle", "n_strays", "n_sets"],
            )
            .filter("a.component != b.component AND (b.at_home OR a.id < b.id)")
            .filter(
                _meets_jaccard_threshold(
                    least("a.rest", "b.rest"), size_sum, self.percent
                )
            )
            .filter(_meets_jaccard_threshold(max_overlap, size_sum, self.percent))
            .selectExpr("a.id AS a", "b.id AS b")
        )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key from each cluster of near-duplicate documents.

    Documents with no words and rows with a null key never match and are all kept. Duplicate rows
    are reduced to one. All columns are returned unchanged, regardless of their names.
    """
    jaccard_join = JaccardJoin.of(documents, words, percent, key, text)
    representatives = jaccard_join.members.join(
        jaccard_join.components().filter("id = component_id"), "id", "semi"
    )
    keyed_rows = _add_text_key(documents, key, text).drop("text")
    retained_rows = keyed_rows.join(
        write_down(representatives.select(*_TEXT_KEY)), _TEXT_KEY, "semi"
    )
    return restore_columns(
        retained_rows.dropDuplicates(_TEXT_KEY).unionByName(
            keyed_rows.filter("id IS NULL")
        )
    )


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    """Check whether `overlap` meets the threshold for two sets whose sizes total `size_sum`."""
    return 100 * overlap >= percent * (size_sum - overlap)


def _add_text_key(documents: DataFrame, key: str, text: str) -> DataFrame:
    return stash_columns(documents, id=col(key), version=xxhash64(text), text=col(text))


def _compute_shingles(texts: DataFrame, words: int, hash_fraction: float) -> DataFrame:
    shingled = texts.withColumn("set", shingle_set("text", words, hash_fraction))
    return shingled.select(*_TEXT_KEY, "set.*")


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    documents = (
        sketches.groupBy("id")
        .agg(F.min(struct("version", "size", "digest")).alias("chosen"))
        .select("id", "chosen.*")
    )
    grouped = with_aggregates(
        documents, ["digest"], [F.min("id").alias("first_id")], ["id"]
    )
    return grouped.selectExpr(
        *_TEXT_KEY, "size", "if(size = 0, id, first_id) AS set_id"
    )


def _prefilter_candidates(
    sketches: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return one document per set, excluding sets whose sketch has too many unshared shingles."""
    distinct_sets = members.filter("id = set_id AND size > 0")
    unshared_counts = (
        sketches.join(distinct_sets, _TEXT_KEY, "semi")
        .dropDuplicates(_TEXT_KEY)
        .select("id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("id")
        .count()
    )
    sets_with_counts = distinct_sets.join(unshared_counts, "id", "left")
    return sets_with_counts.filter(
        f"100 * (size - coalesce(count, 0)) >= {percent} * size"
    )


def _order_shingle_bundles(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per set and shared `bundle`, with its `weight` and `rest`.

    `weight` is the bundle's shingle count, and `rest` is the set's total weight from that bundle
    onward, ordered by `n_sets` (the number of sets containing a shingle) and then by bundle.
    """
    postings = shingle_sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = write_down(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_sets"), bit_xor(xxhash64("id")).alias("bundle"))
        .filter("n_sets > 1")
    )
    suffix_window = Window.partitionBy("id").orderBy(desc("n_sets"), desc("bundle"))
    return (
        lookup_with_key_counts(postings, shared_shingles, ["shingle"], "n_sets", ["id"])
        .filter("n_sets > 1")
        .groupBy("id", "size", "n_sets", "bundle")
        .agg(count("*").alias("weight"))
        .withColumn("rest", F.sum("weight").over(suffix_window))
    )


def _segments(entries: DataFrame) -> DataFrame:
    """Split the ordering into fragments by quantile. Boundaries affect load, not overlaps."""
    positioned = entries.withColumn("place", col("n_sets") + col("bundle") / 2.0**65)
    probabilities = [i / N_FRAGMENTS for i in range(1, N_FRAGMENTS)]
    boundaries = positioned.approxQuantile("place", probabilities, 0.1 / N_FRAGMENTS)
    fragment = sum(
        ((col("place") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    weights = map_from_entries(collect_list(struct("bundle", "weight")))
    return positioned.groupBy("id", "size", fragment.alias("fragment")).agg(
        weights.alias("weights")
    )


def _select_prefix_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Return entries that could be a matching pair's first shared bundle, with the bundle's `hub`.

    At that bundle, the smaller set of the pair must have enough shingles remaining to match a set
    of its own size, and every entry must have enough to match the smallest such set. The hub is the
    set with the largest fraction of its shingles remaining; in a cluster of near-duplicates, this
    is the one closest to the original.
    """
    size, remaining = col("size"), col("rest")
    prefixes = entries.filter(100 * remaining >= percent * size).select(
        "bundle", "id", "size", "rest"
    )
    min_size = F.min(
        when(_meets_jaccard_threshold(remaining, 2 * size, percent), size)
    ).alias("smallest")
    hub = F.min(
        struct((-remaining / size).alias("distance"), "id", "size", "rest")
    ).alias("hub")
    with_hubs = with_aggregates(prefixes, ["bundle"], [min_size, hub], ["id"])
    return with_hubs.filter(
        _meets_jaccard_threshold(remaining, size + col("smallest"), percent)
    ).drop("smallest")
