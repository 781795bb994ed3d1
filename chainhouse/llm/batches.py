"""NumPy and Arrow helpers for operators that process batches of texts inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chainhouse.llm.columns import text_or_empty

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
CACHE_BYTES = 32 * 2**20

Batch = TypeVar("Batch")

# Pickle the operators' code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Processing a batch takes many times its size in memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def iter_and_release_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, then release unused memory to the OS, since the worker is reused by other tasks."""
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def valid_utf8_text() -> Column:
    """Return the full `text` with invalid UTF-8 bytes replaced, since Python cannot decode them."""
    return F.make_valid_utf8(text_or_empty())


class Ragged(NamedTuple):
    """A ragged array: variable-length rows stored as flat values plus row lengths."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(
            self.values[indices], np.diff(np.searchsorted(indices, self.offsets))
        )

    def sorted_sets(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values, offsets = self.values.copy(), self.offsets
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_run_start = run_start_mask(values)
        is_run_start[offsets[:-1][self.lengths > 0]] = True
        return Ragged(values, self.lengths).where(is_run_start)

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_blobs(self) -> pa.Array:
        """Encode the rows as binary values, which the JVM can transfer without per-element processing."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)

    @staticmethod
    def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> "Ragged":
        """Decode binary values, or the bytes of strings, as rows of `dtype`."""
        blobs = blobs.cast(pa.large_binary())
        blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64)[blobs.offset :][: len(blobs) + 1]
        values = np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype)
        return Ragged(values, np.diff(offsets) // values.itemsize)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def find_sorted_low_cardinality(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Like `find_sorted`, but faster when `targets` has few distinct values that repeat often."""
    encoded = pa.array(targets).dictionary_encode()
    return find_sorted(keys, encoded.dictionary.to_numpy())[encoded.indices.to_numpy()]


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of about `n_bytes` of text. Longer texts are never split."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // n_bytes))
    return (texts[start:end] for start, end in pairwise([*starts.tolist(), len(texts)]))


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    joined = Ragged.from_blobs(texts, np.uint8).values.tobytes().decode()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(texts).to_numpy(),
    )


def word_hashes(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    hashed = Ragged(
        hashes[words.indices.to_numpy()], pc.list_value_length(word_lists).to_numpy()
    )
    return hashed.where(pc.binary_length(word_lists.flatten()).to_numpy() > 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` values. Each pass merges two windows, up to doubling the width."""
    hashes = mix64(values.astype(np.uint64) + (seed + 1))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * 0x9E3779B97F4A7C15 + hashes[step:])
        current_width += step
    return hashes


class WordCache:
    """Memoizes an expensive per-word function. The cache is cleared once it exceeds `CACHE_BYTES`."""

    def __init__(self, result_type: pa.DataType, slice_bytes: int):
        self._slice_bytes = slice_bytes
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def apply(self, func: Callable[[pa.Array], pa.Array], words: pa.Array) -> pa.Array:
        """Return the result of `func` for each of the distinct `words`. `func` must be the same in every call."""
        if self._words.nbytes + self._results.nbytes > CACHE_BYTES:
            self._words, self._results = self._words[:0], self._results[:0]
        indices = (
            pc.index_in(words, self._words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._results = pa.concat_arrays(
            [self._results, *map(func, slice_by_bytes(cache_misses, self._slice_bytes))]
        )
        return self._results.take(indices)
