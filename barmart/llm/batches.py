"""Batching helpers that keep the memory use of Python tasks bounded."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text converted to Python objects at a time, regardless of Spark's batch size.
SLICE_BYTES = 2**20


class WordCache:
    """Encodes texts word by word, caching the encoding of each word.

    ``is_boundary`` takes two arrays of adjacent bytes and returns a mask of the word boundaries.
    Frequent words tend to appear early, so a full cache does not evict entries and is cleared only
    after many misses.
    """

    MOST_WORDS = 2**19
    _LONGEST_WORD = 64
    _MISSES_PER_WORD = 16
    _WORDS_AT_A_TIME = 2**14

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        is_boundary: Callable[[np.ndarray, np.ndarray], np.ndarray | bool],
    ):
        self._encode_words = encode_words
        self._is_boundary = is_boundary
        self._known: dict[bytes, bytes] = {}
        self._misses = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the concatenated word encodings of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[1:-1] = self._is_boundary(data[:-1], data[1:])
        boundary_mask[text_offsets] = True
        word_offsets = np.flatnonzero(boundary_mask)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        dict_array = words.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = pa.array(self._codes(distinct_words), pa.binary()).take(
            dict_array.indices
        )
        codes_by_text = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), codes
        )
        return pc.binary_join(codes_by_text, b"").to_pylist()

    def _codes(self, words: list[bytes]) -> list[bytes]:
        if self._misses > self._MISSES_PER_WORD * self.MOST_WORDS:
            self._known, self._misses = {}, 0
        codes = list(map(self._known.get, words))
        missing = [i for i, code in enumerate(codes) if code is None]
        for start in range(0, len(missing), self._WORDS_AT_A_TIME):
            chunk = missing[start : start + self._WORDS_AT_A_TIME]
            for i, code in zip(
                chunk, self._encode_words([words[i] for i in chunk]), strict=True
            ):
                codes[i] = code
        for i in missing[: max(0, self.MOST_WORDS - len(self._known))]:
            if len(words[i]) <= self._LONGEST_WORD:
                self._known[words[i]] = codes[i]
        self._misses += len(missing)
        return codes


def spaces_begin(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Mark a boundary where a run of spaces starts, so each word includes its leading spaces."""
    return (after == ord(" ")) & (before != ord(" "))


class WorkerSingleton:
    """An object built lazily from a broadcast model once per Python worker, shared by its tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], model: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"model": model})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["model"])
        return cache["built"]


def map_texts(
    func: Callable[[list[bytes | None]], list | pa.Array],
    text_col: str,
    result_type: str,
) -> Column:
    """Apply ``func`` to size-bounded batches of UTF-8 texts; it must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield pa.array(func(texts[row_slice].to_pylist()), arrow_type)

    # Mark the UDF nondeterministic, or Spark inlines it into later filters and evaluates it twice.
    return map_slices.asNondeterministic()(F.col(text_col).cast("binary"))


def slice_by_size(
    sizes: pa.Array | np.ndarray, max_size: int = SLICE_BYTES
) -> list[slice]:
    """Split items into contiguous slices that fit ``max_size``, not counting each last item."""
    if isinstance(sizes, pa.Array):
        sizes = sizes.fill_null(0).to_numpy()
    return find_key_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // max_size)


def find_key_runs(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if stop > start]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a matrix at least ``min_width`` wide, right-padded with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
