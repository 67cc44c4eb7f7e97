"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives among
the non-members, the third stores the second level's false positives among the members, and so on
until a level has no false positives. A key is a member if it matches an odd number of consecutive
levels, starting from the first. The result is exact for every key in the universe the cascade was
built on, and costs a few bytes per *member* key: doubling the universe adds about 1.5 bits to each.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    explode,
)

from feedlake.llm.batches import list_offsets, to_list_array, lengths_to_offsets
from feedlake.operators.skew import anti_join_aggregated
from feedlake.session import ship_package, write_down

# Maximum broadcast size of one level; enough for on the order of a hundred million member keys.
MAX_LEVEL_BYTES = 256 * 2**20

# False positive rate per level. The first level uses a lower rate if the universe is much larger.
ERROR_RATE = 1 / 16


class _Shape(NamedTuple):
    """Bloom filter parameters that map keys to bit positions. Each level uses its own seed."""

    seed: int
    n_words: int
    n_hashes: int

    @classmethod
    def of(cls, seed: int, n_keys: int, error_rate: float) -> "_Shape":
        n_hashes = math.ceil(-math.log2(error_rate))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > MAX_LEVEL_BYTES:
            raise ValueError(
                f"{n_keys} keys take over {MAX_LEVEL_BYTES} bytes; split the list"
            )
        return cls(seed, n_words, n_hashes)

    def probes(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and bit masks of all keys, once per hash function."""
        digests = b"".join(
            xxhash.xxh3_128_digest(key, self.seed) for key in keys.to_pylist()
        )
        hashes, step = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        for _ in range(self.n_hashes):
            yield (hashes % self.n_words).astype(np.int64), 1 << (hashes >> 58).astype(
                np.int64
            )
            hashes = hashes + step


class _Level(NamedTuple):
    shape: _Shape
    words: Broadcast

    @classmethod
    def holding(cls, keys_df: DataFrame, shape: _Shape) -> "_Level":
        """Build a Bloom filter per partition, merge them with bitwise OR and broadcast the result."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_words = np.zeros(shape.n_words, np.int64)
            for batch in batches:
                for word_indices, bit_masks in shape.probes(
                    batch["key"].cast(pa.binary())
                ):
                    np.bitwise_or.at(local_words, word_indices, bit_masks)
            yield pa.record_batch(
                [np.flatnonzero(local_words), local_words[local_words != 0]],
                ["word", "bits"],
            )

        partial_df = keys_df.mapInArrow(set_bits, "word bigint, bits bigint")
        merged = partial_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(shape.n_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(shape, keys_df.sparkSession.sparkContext.broadcast(words))

    def accepts(self, keys: pa.Array) -> np.ndarray:
        accepted = np.ones(len(keys), bool)
        for word_indices, bit_masks in self.shape.probes(keys):
            accepted &= (self.words.value[word_indices] & bit_masks) != 0
        return accepted


@dataclass(frozen=True)
class BloomCascade:
    """Exact, join-free membership test for strings from a known universe."""

    levels: Sequence[_Level]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build the cascade from the `key` column of both inputs, ignoring nulls and duplicates.

        The universe is scanned twice, and only keys that match the first level are shuffled.
        """
        ship_package(members_df.sparkSession)
        included_df = write_down(members_df.select("key").dropna().distinct())
        n_universe = universe_df.agg(approx_count_distinct("key")).first()[0]
        levels, excluded_df = [], universe_df
        while n_included := included_df.count():
            error_rate = (
                ERROR_RATE if levels else min(ERROR_RATE, n_included / (n_universe + 1))
            )
            level = _Level.holding(
                included_df, _Shape.of(len(levels), n_included, error_rate)
            )
            false_positives_df = excluded_df.select(
                explode(cls([level]).listed(array("key"))).alias("key")
            )
            if not levels:
                false_positives_df = anti_join_aggregated(
                    false_positives_df.distinct(), included_df, ["key"]
                )
            levels.append(level)
            included_df, excluded_df = write_down(false_positives_df), included_df
        return cls(levels)

    def listed(self, keys: Column) -> Column:
        """Filter an array of keys to the set's members. Null input gives an empty array."""

        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            encoded = flat_keys.cast(pa.binary()).dictionary_encode()
            # The extra slot is for null keys, which never match any level.
            is_member = np.zeros(len(encoded.dictionary) + 1, bool)
            candidates = np.arange(len(encoded.dictionary))
            for level in self.levels:
                candidates = candidates[
                    level.accepts(encoded.dictionary.take(candidates))
                ]
                is_member[candidates] ^= True
            mask = is_member[encoded.indices.fill_null(-1).to_numpy()]
            return to_list_array(
                flat_keys.filter(pa.array(mask)),
                lengths_to_offsets(mask)[list_offsets(key_lists)],
            )

        return arrow_udf(filter_members, "array<string>")(keys)
