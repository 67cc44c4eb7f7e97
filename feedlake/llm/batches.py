"""Helpers for processing Arrow batches as flat NumPy arrays, sliced to bound worker memory."""

import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from feedlake.functions.binding import ColumnOrName
from feedlake.session import ship_package, write_scratch
from feedlake.sources import files

# Approximate bytes of text processed at a time. A single longer text is never split.
SLICE_BYTES = 4 * 2**20

Kernel = Callable[[pa.Array], pa.Array]
"""A vectorized function that returns one value per input text."""


def map_texts(
    text: ColumnOrName, kernel_factory: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel to a text column, calling `kernel_factory` once per task to create it.

    Invalid UTF-8 bytes are converted to replacement characters before the kernel runs.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for text_slice in slice_by_size(
                texts, pc.binary_length(texts), SLICE_BYTES
            ):
                yield kernel(text_slice)
                # NumPy cannot reuse memory freed by Arrow until the pool releases it to the OS.
                pa.default_memory_pool().release_unused()

    ship_package(SparkSession.active())
    return arrow_udf(apply_kernel, return_type)(make_valid_utf8(text))


@dataclass(frozen=True)
class SharedRows:
    """Rows in shared scratch storage that any task can read in batches, with no shuffle or broadcast.

    The storage must be accessible to Arrow: a mounted file system, HDFS, S3, GCS or Azure.
    """

    uri: str
    batch_rows: int

    @classmethod
    def of(cls, df: DataFrame, batch_rows: int) -> "SharedRows":
        """Write the DataFrame to scratch storage and return a handle for reading it."""
        fs, path = files.resolve_hadoop_path(df.sparkSession, write_scratch(df))
        uri = fs.makeQualified(path).toUri().toASCIIString()
        return cls(re.sub("^s3[an]:", "s3:", uri), batch_rows)

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(self.uri)
        for file_info in fs.get_file_info(FileSelector(path)):
            if file_info.extension == "parquet":
                with pq.ParquetFile(file_info.path, filesystem=fs) as parquet_file:
                    yield from parquet_file.iter_batches(
                        self.batch_rows, use_threads=False
                    )


def slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> list[pa.Array]:
    """Split into one or more slices, each exceeding `limit` by at most its last value's size."""
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // limit)) + 1
    return [
        values[a:b]
        for a, b in itertools.pairwise([0, *split_points.tolist(), len(values)])
    ]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `lengths[i]` values that begin at `starts[i]` and advance by `step`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into `lists.flatten()`. Null lists are treated as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
