"""Split texts into overlapping segments so that identical windows share a grouping key.

A *window* is a fixed-length byte string, and its *anchor* is the minimum hash of the shorter
substrings it contains (a minimizer; Roberts et al., 2004). A *segment* is the text covered by
consecutive windows with the same anchor. Each window belongs to exactly one segment, and identical
windows have the same anchor regardless of position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from barmart.llm.batches import concat_ranges, slice_by_size

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of windows hashed per chunk, chosen so the working arrays fit in a core's CPU cache.
_CHUNK_WINDOWS = 2**15


def split_into_segments(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Split ``texts``, which has a ``key`` of any type and binary ``content``, into segments.

    Each output row has the source ``key``, the ``start`` offset, the number of ``windows``, the
    ``anchor`` and a ``digest`` of the segment's bytes. Anchor and digest together identify those
    bytes. All windows within a segment are distinct unless it is flagged as ``periodic``.
    """

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(pc.binary_length(batch["content"])):
                yield _segment_batch(batch[row_slice], window, anchor_bytes)

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, windows int, anchor long, digest long, periodic boolean"
    return texts.filter(f"length(content) >= {window}").mapInArrow(
        segment_partition, schema
    )


def _segment_batch(
    batch: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    data = b"".join(batch["content"].to_pylist())
    lengths = pc.binary_length(batch["content"]).to_numpy()
    text_stops = np.cumsum(lengths)
    text_starts = text_stops - lengths
    window_stops = text_stops - window + 1
    change_positions, anchors = _find_anchor_changes(data, window, anchor_bytes)
    boundaries = np.sort(np.concatenate([change_positions, text_starts, window_stops]))
    # One occurrence of an anchor spans at most this many windows; longer runs imply periodic text.
    max_windows = window - anchor_bytes + 1
    segment_counts = -(-np.diff(boundaries) // max_windows)
    starts = np.repeat(boundaries[:-1], segment_counts) + max_windows * concat_ranges(
        segment_counts
    )
    stops = np.minimum(starts + max_windows, np.repeat(boundaries[1:], segment_counts))
    text_indices = np.searchsorted(text_stops, starts, side="right")
    in_bounds = starts < window_stops[text_indices]
    starts, stops, text_indices = (
        starts[in_bounds],
        stops[in_bounds],
        text_indices[in_bounds],
    )

    contents = [
        data[a:b] for a, b in zip(starts.tolist(), (stops + window - 1).tolist())
    ]
    digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64)
    return pa.record_batch(
        {
            "key": batch["key"].take(text_indices),
            "start": (starts - text_starts[text_indices]).astype(np.int32),
            "windows": (stops - starts).astype(np.int32),
            "anchor": anchors[
                np.searchsorted(change_positions, starts, side="right") - 1
            ].view(np.int64),
            "digest": digests.view(np.int64),
            "periodic": [_may_contain_repeat(content, window) for content in contents],
        }
    )


def _may_contain_repeat(segment: bytes, window: int) -> bool:
    """Check if the overlap of all windows occurs twice, which it must if two windows are equal."""
    overlap = segment[len(segment) - window : window]
    return segment.find(overlap) != segment.rfind(overlap)


def _find_anchor_changes(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows whose anchor differs from the previous one."""
    positions = [[0]]
    values = [_compute_anchors(data[:window], window, anchor_bytes)]
    for start in range(0, len(data) - window, _CHUNK_WINDOWS):
        anchors = _compute_anchors(
            data[start : start + _CHUNK_WINDOWS + window], window, anchor_bytes
        )
        changed = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        positions.append(start + changed)
        values.append(anchors[changed])
    return np.concatenate(positions), np.concatenate(values)


def _compute_anchors(data: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the anchor of every window, computing hashes and sliding minima by span doubling."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step in _doubling_steps(anchor_bytes):
        mixed = values[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += values[step:]
        values = np.multiply(mixed, _HASH_MULTIPLIER, out=mixed)
    for step in _doubling_steps(window - anchor_bytes + 1):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to ``length``, at most doubling it each time."""
    span = 1
    while span < length:
        yield min(span, length - span)
        span *= 2
