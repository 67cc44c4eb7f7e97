"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input columns, regardless of their names. Texts are never truncated, and empty
input produces empty output. The first stage drops null and empty texts, but every stage also
handles them when run standalone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedlake.functions.binding import evaluate_once
from feedlake.llm import jaccard, language, packing, pii, quality
from feedlake.llm.queries import load_tokenizer, read_corpus
from feedlake.session import write_down


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts.

    The rules check text structure, not vocabulary. Duplicate rows are all kept or all dropped.
    """
    return quality.filter_by_policy(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the documents' labels and drop texts that clearly match no language.

    Texts that are null or contain no letters are always dropped. If no document is labeled, all
    others are kept. Only the text is classified, so duplicate rows are all kept or all dropped.
    """
    return language.filter_by_language(docs, language.LanguageModel.fit(docs))


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (80% Jaccard on five-word shingles).

    Duplicate rows are reduced to one. Texts with no words and rows with no `doc_id` never match.
    """
    return jaccard.drop_near_duplicates(docs, words=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as '[EMAIL]' and recompute `n_chars`.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    masked_df = docs.withColumn("text", pii.redact("text"))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its `token_ids` and batch position.

    `doc_id` is the only input column retained. A long text yields multiple sequences, and a null
    or empty text yields an empty sequence. Duplicate rows are all packed.
    """
    token_ids = evaluate_once(load_tokenizer().encode("text")).alias("token_ids")
    return packing.pack_sequences(docs.select("doc_id", token_ids), "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_duplicates", drop_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    for _, stage in cleaning_stages:
        docs = write_down(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
