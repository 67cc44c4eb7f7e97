"""Shingle (word n-gram) sets for measuring text similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_count,
    least,
    lit,
    sequence,
    when,
    zip_with,
)

from feedlake.functions.binding import ColumnOrName
from feedlake.llm.batches import (
    list_offsets,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)

# Fibonacci hashing constant: the odd integer closest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A parity bitmap has at least one bit per shingle, capped at this many 64-bit words.
_PARITY_WORDS = 256

_SHINGLE_SET_SCHEMA = "struct<size: bigint, digest: binary, shingles: array<bigint>, parities: array<bigint>>"


def shingle_set(
    text: ColumnOrName, ngram_size: int, sample_fraction: float = 1.0
) -> Column:
    """Return a text's distinct word n-grams as a struct: `size`, `digest`, `shingles`, `parities`.

    The full text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `ngram_size` words yields a single shingle, and a null or blank text yields none. Each shingle
    is a 64-bit hash, and `digest` is a 128-bit hash of the whole set. `shingles` holds the sorted
    hashes that fall in the lowest `sample_fraction` of the hash range. `parities` is their parity
    bitmap, used by `symmetric_difference_lower_bound`.
    """
    max_hash = round(sample_fraction * 2**64) - 2**63 - 1

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = _compute_shingle_sets(texts, ngram_size)
        samples = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        flat_hashes = np.concatenate([np.empty(0, np.int64), *samples])
        sizes = list(map(len, samples))
        fields = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "shingles": to_list_array(flat_hashes, lengths_to_offsets(sizes)),
            "parities": _compute_parities(flat_hashes, sizes),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(text, lambda: shingle_batch, _SHINGLE_SET_SCHEMA)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference from their `parities`.

    Each bit corresponds to a hash bucket and is set if that bucket has an odd number of shingles.
    Every bit that differs implies at least one shingle in only one set (Sandes et al., 2017).
    """
    n_words = least(array_size(left), array_size(right))

    def fold_bitmap(bitmap: Column) -> Column:
        def xor_chunk(acc: Column, start: Column) -> Column:
            return zip_with(
                acc, F.slice(bitmap, start, n_words), lambda x, y: x.bitwiseXOR(y)
            )

        chunk_starts = sequence(n_words + 1, array_size(bitmap), n_words)
        folded = aggregate(chunk_starts, F.slice(bitmap, 1, n_words), xor_chunk)
        return when(array_size(bitmap) > n_words, folded).otherwise(bitmap)

    bit_counts = zip_with(
        fold_bitmap(left), fold_bitmap(right), lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    return aggregate(bit_counts, lit(0), lambda total, count: total + count)


def _compute_parities(hashes: np.ndarray, sizes: list[int]) -> pa.Array:
    n_words = np.array(
        [min(1 << (size // 64).bit_length(), _PARITY_WORDS) for size in sizes], int
    )
    offsets = lengths_to_offsets(n_words)
    word_indices = offsets[:-1].repeat(sizes) + (
        hashes >> 6 & n_words.repeat(sizes) - 1
    )
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, 1 << (hashes & 63))
    return to_list_array(bitmaps, offsets)


def _compute_shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.binary())
    encoded = tokens.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[list_offsets(token_lists)]
    # Zero-pad each text so that one shorter than `ngram_size` still forms a complete shingle.
    word_hashes = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[is_word]],
        offsets[1:].repeat(ngram_size),
        0,
    )
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size, 0), np.uint64)
    for i in range(ngram_size):
        ngram_hashes = (
            ngram_hashes ^ word_hashes[i : i + len(ngram_hashes)]
        ) * _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> 32
    n_words = np.diff(offsets)
    starts = offsets[:-1] + ngram_size * np.arange(len(texts))
    ends = starts + np.maximum(n_words - ngram_size + 1, n_words > 0)
    signed_hashes = ngram_hashes.view(np.int64)
    return [
        _unique_hashes(signed_hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]
