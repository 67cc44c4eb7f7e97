"""Spark session setup and shared scratch storage for intermediate results."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from feedlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Kept small because a Python worker holds several copies of a document batch while parsing it.
DOCUMENT_BATCH_BYTES = 4 * 2**20

# None of these settings affect job results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Without `master`, spark-submit sets it."""
    builder = SparkSession.builder.appName("feedlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="feedlake-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_down(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read them back.

    Unlike `checkpoint`, this gives the optimizer size statistics and allows column pruning.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(write_scratch(rows))


def write_scratch(rows: DataFrame, *partition_by: str, **options: int | str) -> str:
    """Write `rows` as Parquet to a new scratch directory and return its path.

    The directory is deleted when the enclosing `scratch_scope` exits, or else when the job ends.
    """
    scratch_dir = new_scratch_path(rows.sparkSession, "rows")
    # The write fails if the directory exists, so cleanup only ever deletes what was created here.
    rows.write.options(**options).parquet(
        scratch_dir, partitionBy=list(partition_by) or None
    )
    fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch_dir)
    if scope := _active_scratch_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the directories created by `write_scratch` in a `with` block when the block exits."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        files.write(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `DOCUMENT_BATCH_BYTES`, unless a limit is already set.

    Spark only supports this limit per session and reads it at execution time, so it stays in effect
    for later queries. Rows are never split: an oversized row is sent whole and ends its batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, DOCUMENT_BATCH_BYTES)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
