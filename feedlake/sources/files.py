"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern, relative to it."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", base_dir)
    fs, glob_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    # Fetch all paths in one JVM call instead of making several calls per path.
    matches = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob_path)
    )
    paths = _to_scala_seq(spark, matches).mkString("\0").split("\0") if matches else ()
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file via a temp file and rename, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    write(spark, temp_path, content)
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    fs.rename(hadoop_path, resolve_hadoop_path(spark, path)[1])


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of every input file of `df` as `path`, including files the scan skips."""
    spark = df.sparkSession
    paths = _to_scala_seq(spark, df._jdf.inputFiles())
    encoder = _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _to_scala_seq(spark: SparkSession, java_array):
    return _get_jvm_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )
