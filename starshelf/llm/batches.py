"""Helpers for processing Arrow batches of text with NumPy inside Spark tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
MEMO_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 1 MiB, unless a batch size is already set.

    Processing a text takes many times its size in memory, and a worker retains its peak allocation.
    The setting is not restored, since Spark reads it only when a query runs.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class WordCache:
    """Size-bounded cache of results for a task's first words, typically the most frequent ones."""

    def __init__(self) -> None:
        self._words: list[pa.Array] = []
        self._results: list[pa.Array] = []

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the results and each word's index in them. `compute` gets each new word once."""
        num_cached = sum(map(len, self._words))
        if not num_cached:
            release_memory()
        encoded = pa.concat_arrays([*self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [*self._results, compute(encoded.dictionary[num_cached:])]
        )
        if encoded.dictionary.nbytes + results.nbytes <= MEMO_BYTES:
            self._words, self._results = [encoded.dictionary], [results]
        return results, encoded.indices[num_cached:].to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a binary array; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's offset in `lists.flatten()`, then the total; nulls count as empty."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)
