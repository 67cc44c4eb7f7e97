"""Readers that load the input tables with their declared schemas."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    replace,
    try_url_decode,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedlake.operators.feeds import decode_documents
from feedlake.schemas import INPUT_SCHEMAS
from feedlake.sources import files
from feedlake.sources.table import Table


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the `Table` or plain Parquet dataset at `path` and select the columns in `schema`."""
    table = Table.open(spark, path)
    df = table.read() if table else spark.read.schema(schema).parquet(path)
    return df.selectExpr(*schema.names)


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table within a data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables declared in `INPUT_SCHEMAS` from a data directory."""
    return read_dataset(
        spark, get_input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def read_feed_files(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Read saved feeds (one file per download, in any common encoding) as feed documents.

    Each file's parent directory name is its percent-encoded feed URL, and its modification time is
    its fetch time. Documents also include the `raw` bytes and their `encoding`. Empty files have
    no `xml`. Directories are listed once, on the executors if there are more than a few.
    """
    binary_df = spark.read.load(feeds_dir, "binaryFile", recursiveFileLookup=True)
    non_empty_df = binary_df.selectExpr(
        "_metadata.file_path AS path",
        "modificationTime AS fetched_at",
        "content AS raw",
    )
    # The path is a URI, so the directory name in it is percent-encoded a second time.
    dir_name = url_decode(regexp_extract("path", "([^/]*)/[^/]*$", 1))
    raw_feeds_df = non_empty_df.union(_find_empty_files(non_empty_df)).select(
        xxhash64("path", "fetched_at").alias("fetch_id"),
        coalesce(try_url_decode(dir_name), dir_name).alias("feed_url"),
        "fetched_at",
        "raw",
    )
    return decode_documents(raw_feeds_df)


def _find_empty_files(non_empty_df: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, which Spark's readers list but emit no row for."""
    spark = non_empty_df.sparkSession
    listed_df = files.list_input_files(non_empty_df).select(
        replace("path", lit(":///"), lit(":/"))
    )
    paths = [
        row[0] for row in listed_df.subtract(non_empty_df.select("path")).collect()
    ]
    path_mtimes = [
        (path, files.get_modification_time_ms(spark, unquote(path))) for path in paths
    ]
    empty_files_df = spark.createDataFrame(path_mtimes, "path string, at bigint")
    return empty_files_df.selectExpr("path", "timestamp_millis(at)", "binary('')")
