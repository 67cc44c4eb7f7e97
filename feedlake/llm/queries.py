"""Corpus queries with production settings, each taking a SparkSession and a data directory.

The directory contains the `CORPUS_TABLES` as `<name>.parquet`. Each query scans its input tables
in full. The tokenizer model file is loaded from the directory set in TOKENIZER_DIR.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    transform,
    unhex,
)

from feedlake.functions.binding import evaluate_once
from feedlake.llm import (
    audit,
    lines,
    packing,
    pii,
    quality,
    search,
    sharding,
    url_filter,
)
from feedlake.llm.clustering import KMeansConfig, cluster_vectors
from feedlake.llm.jaccard import JaccardJoin
from feedlake.llm.language import LanguageModel
from feedlake.llm.tokens import SentencePieces
from feedlake.operators.skew import adaptive_lookup
from feedlake.session import write_down
from feedlake.sources.inputs import get_input_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096

N_SHARDS = 24
RECORD_HEADER_BYTES = 8

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the `CORPUS_TABLES` from the data directory."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        get_input_path(data, table_name)
    )


def load_tokenizer(model_dir: str | None = None) -> SentencePieces:
    """Load the production tokenizer from `model_dir`, which defaults to TOKENIZER_DIR."""
    return SentencePieces.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def balanced_shards(spark: SparkSession, data: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records_df = write_down(
        read_corpus(spark, data).select(
            "doc_id",
            (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    sharded_df = sharding.assign_shards(
        records_df, N_SHARDS, size=col("size"), group=col("digest"), order=col("doc_id")
    )
    return sharded_df.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and policy decisions.

    If exactly one rule rejects a document, `sole_rule` names that rule and `n_regained` is the
    number of additional documents the current policy would keep without it.
    """
    documents_df = read_corpus(spark, data).select("doc_id", "text")
    metrics_df = write_down(quality.ledger(documents_df).drop("text"))
    # Safe to broadcast: at most one row per rule.
    ablations_df = quality.compute_rule_ablations(metrics_df).selectExpr(
        "rule AS sole_rule", "n_regained"
    )
    verdicts_df = (
        quality.apply_policy(metrics_df)
        .withColumn("base_failed", ~quality.BASE_POLICY.keeps())
        .withColumn(
            "sole_rule", expr("if(array_size(failed_rules) = 1, failed_rules[0], NULL)")
        )
        .withColumn("failed_rules", array_join("failed_rules", ","))
        .join(broadcast(ablations_df), "sole_rule", "left")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return verdicts_df.select(
        *leading_cols, *(c for c in verdicts_df.columns if c not in leading_cols)
    )


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from `URL_RULES`."""
    pages_df = read_corpus(spark, data, "pages").select("page_id", "url")
    rules_df = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.apply_url_rules(pages_df, rules_df).drop("url")


def length_batches(spark: SparkSession, data: str) -> DataFrame:
    """Split documents into sequences of up to 4,096 tokens, each with a bucket, batch and slot."""
    n_tokens = evaluate_once(load_tokenizer().count("text")).alias("n_tokens")
    return packing.pack_sequences(
        read_corpus(spark, data).select("doc_id", n_tokens), "n_tokens"
    )


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by integer inner product."""
    vectors_df = read_corpus(spark, data, "embeddings").select(
        "vec_id", evaluate_once(search.quantize("embedding", 256)).alias("vector")
    )
    matches_df = search.top_matches(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5
    )
    return matches_df.withColumnRenamed("match_id", "vec_id")


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the basic PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    pii_spans = evaluate_once(pii.find_pii("text")).alias("found")
    return (
        read_corpus(spark, data)
        .select("doc_id", pii_spans)
        .select(
            "doc_id",
            *(
                array_size(filter_spans(k)).cast("long").alias(f"n_{k}")
                for k in pii.BASIC_PII_KINDS
            ),
            sha2(format_spans(filter_spans(*pii.BASIC_PII_KINDS)), 256).alias(
                "base_sha256"
            ),
            format_spans(col("found")).alias("spans"),
        )
    )


def piece_encoding(spark: SparkSession, data: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that the text round-trips."""
    encoding = load_tokenizer().encode_checked("text")
    encoded_df = (
        read_corpus(spark, data)
        .withColumn("checked", encoding)
        .select("doc_id", "checked.*")
    )
    return encoded_df.withColumn("n_tokens", array_size("token_ids").cast("long"))


def predicted_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language with a network trained without the 25% `held_out` fold."""
    fold = crc32(col("doc_id").cast("string")) % 4
    documents_df = read_corpus(spark, data).withColumn("held_out", fold.eqNullSafe(2))
    model = LanguageModel.fit(documents_df.filter("NOT held_out"))
    predictions_df = documents_df.withColumn("guess", model.predict("text"))
    return predictions_df.select("doc_id", "held_out", "guess.*")


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging any over the context length."""
    counts_df = read_corpus(spark, data).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        load_tokenizer().count("text").alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Group near-duplicates into connected components at 85% Jaccard similarity on word 4-grams."""
    similarity_join = JaccardJoin.of(read_corpus(spark, data), words=4, percent=85)
    return similarity_join.components().withColumnRenamed("id", "doc_id")


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; return line counts and a text digest."""
    return lines.drop_repeated_lines(read_corpus(spark, data)).select(
        "doc_id",
        "n_lines",
        array_size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data: str) -> DataFrame:
    """Count the documents removed, by source and label, under every ordering of five filters."""
    stats_df = audit.compute_document_stats(
        read_corpus(spark, data).select("doc_id", "source", "text")
    )
    labels_df = (
        read_corpus(spark, data, "labels")
        .groupBy("doc_id")
        .agg(expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic"))
    )
    labeled_df = adaptive_lookup(stats_df, labels_df, ["doc_id"], ["source"])
    label_counters = {"good_lost": "good", "toxic_lost": "toxic"}
    return audit.FilterAudit.of(labeled_df, tallies=label_counters).steps()


def vector_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Assign each embedding to one of eight clusters using ten iterations of exact k-means."""
    vectors_df = read_corpus(spark, data, "embeddings").select(
        "vec_id", evaluate_once(search.quantize("embedding", 1024)).alias("vector")
    )
    result = cluster_vectors(
        vectors_df, KMeansConfig(dimensions=64, n_clusters=8, rounds=10, seed=3)
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    # Safe to broadcast: at most eight rows.
    clusters_df = broadcast(result.clusters.withColumn("centroid_sha256", digest))
    return result.members.join(clusters_df, "cluster").select(
        *("vec_id", "cluster", "distance", "cluster_inertia"),
        lit(result.inertia).cast("long").alias("inertia"),
        "centroid_sha256",
    )
