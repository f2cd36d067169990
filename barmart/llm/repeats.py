"""Exact substring deduplication of a corpus using suffix arrays.

The column-wise construction in :mod:`barmart.llm.bwt` takes one iteration per byte of the longest
string, and a single index cannot span a cluster. Documents are therefore split into short
overlapping segments, partitioned so that identical windows are always co-located
(:mod:`barmart.llm.segments`). Identical segments are deduplicated into one *variant* with a count,
and each task indexes its variants in collections of bounded size. A window is repeated if its
suffix shares a prefix of at least the window length with an adjacent suffix in the suffix array,
or if its variant has more than one copy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barmart.functions.keys import content_hash
from barmart.llm.batches import find_key_runs, slice_by_size, rebatch_by_group
from barmart.llm.bwt import build_suffix_array
from barmart.llm.frames import (
    let,
    mounted_scratch_folder,
    stage_to_disk,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from barmart.llm.segments import split_into_segments
from barmart.runtime import release_materialized

WINDOW_BYTES = 200

# Anchors with more variants than this are split, so index size does not grow with the corpus.
MAX_VARIANTS_PER_ANCHOR = 4096

# Anchors are indexed together up to this many bytes, so each iteration fits in a core's cache.
_COLLECTION_BYTES = 2**17

_VARIANT_KEY_COLUMNS = ["anchor", "digest"]
_REMOVAL_SCHEMA = "removed array<struct<start:int,end:int>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    *,
    whole_characters: bool = False,
    crowd_limit: int = MAX_VARIANTS_PER_ANCHOR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Adds ``removed``, the maximal removed ranges as ``start`` and exclusive ``end`` byte offsets in
    the UTF-8 text, and ``kept``, the remaining bytes. All occurrences are removed, including those
    within a single document, and repeats are detected on the original input only. With
    ``whole_characters``, ranges are expanded to character boundaries so ``kept`` is valid UTF-8.

    Null text is treated as empty, text shorter than the window is kept intact, and long text is
    searched in full. Every row is a separate document regardless of its id, so the text of a
    duplicate row counts as repeated.
    """
    key_column = unique_column_name(documents, "_key")
    spans_column = unique_column_name(documents, "_found")
    row_key = content_hash(id_column, text_column)
    content = to_utf8_bytes(text_column)
    texts = documents.select(row_key.alias("key"), content.alias("content"))
    repeated = _find_repeated_windows(
        texts, window, max(1, min(64, window // 3)), crowd_limit
    )
    byte_range = F.array("start", F.col("start") + F.col("windows") + (window - 1))
    spans = stage_to_disk(
        repeated.groupBy("key")
        .agg(F.collect_set(byte_range))
        .toDF(key_column, spans_column)
    )
    release_materialized(repeated)
    joined = documents.withColumn(key_column, row_key).join(
        spans.hint("shuffle_hash"), key_column, "left"
    )
    return with_struct_fields(
        joined, _remove_spans(content, F.col(spans_column), whole_characters)
    ).drop(key_column, spans_column)


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_bytes: int, crowd_limit: int
) -> DataFrame:
    """Return runs of repeated windows as text ``key``, ``start`` offset and number of ``windows``.

    Aggregates are staged before being joined so that Spark can split skewed join keys.
    """
    segments = _find_candidate_segments(texts, window, anchor_bytes)
    variants = stage_to_disk(
        segments.groupBy(*_VARIANT_KEY_COLUMNS, "windows").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "start")).alias("example"),
        )
    )
    unresolved_anchors = stage_to_disk(_find_unresolved_anchors(variants))
    unresolved_variants = stage_to_disk(
        _with_content(variants.join(unresolved_anchors, "anchor"), texts, window)
    )
    intermediates = [segments, variants, unresolved_anchors, unresolved_variants]

    index_matches = _search_suffix_arrays(
        unresolved_variants.where(F.col("rivals") <= crowd_limit), window
    )
    skewed_variants = unresolved_variants.where(F.col("rivals") > crowd_limit)
    if not skewed_variants.isEmpty():
        # Skew comes from a passage in many contexts. Window-length anchors separate those contexts.
        skewed_texts = skewed_variants.select(
            F.struct(*_VARIANT_KEY_COLUMNS).alias("key"), "content"
        )
        skewed_matches = _find_repeated_windows(
            skewed_texts, window, window, MAX_VARIANTS_PER_ANCHOR
        )
        index_matches = index_matches.union(
            skewed_matches.select("key.*", "start", "windows")
        )
        intermediates.append(skewed_matches)

    exact_duplicates = variants.where("copies > 1").select(
        *_VARIANT_KEY_COLUMNS, F.lit(0), "windows"
    )
    all_matches = stage_to_disk(index_matches.union(exact_duplicates))
    repeated = stage_to_disk(
        segments.drop("windows")
        .join(all_matches, _VARIANT_KEY_COLUMNS)
        .select("key", (F.col("start") + F.col("offset")).alias("start"), "windows")
    )
    release_materialized(all_matches, *intermediates)
    return repeated


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments that are periodic or share an anchor; only these can contain a repeat."""
    segments = stage_to_disk(split_into_segments(texts, window, anchor_bytes))
    weight = F.sum(F.when(F.col("periodic"), 2).otherwise(1))
    shared_anchors = stage_to_disk(
        segments.groupBy("anchor").agg(weight.alias("n")).where("n > 1").drop("n")
    )
    candidates = stage_to_disk(
        segments.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
    )
    release_materialized(segments, shared_anchors)
    return candidates


def _find_unresolved_anchors(variants: DataFrame) -> DataFrame:
    """Return anchors that have a single-copy variant, with their variant count as ``rivals``."""
    anchors = variants.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("fewest_copies")
    )
    return anchors.where("fewest_copies = 1").drop("fewest_copies")


def _with_content(variants: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Look up each variant's ``content`` in its example text, reading each text only once."""
    lookup = F.struct(*_VARIANT_KEY_COLUMNS, "rivals", "example.start", "windows")
    lookups = variants.groupBy("example.key").agg(
        F.collect_list(lookup).alias("requests")
    )

    def extract_content(variant: Column, text: Column) -> Column:
        content = F.substring(
            text, variant["start"] + 1, variant["windows"] + (window - 1)
        )
        fields = (
            variant[name].alias(name) for name in (*_VARIANT_KEY_COLUMNS, "rivals")
        )
        return F.struct(*fields, content.alias("content"))

    extracted = let(
        F.col("content"),
        lambda text: F.transform("requests", lambda v: extract_content(v, text)),
    )
    return (
        texts.join(lookups.hint("shuffle_hash"), "key")
        .select(F.inline(extracted))
        .distinct()
    )


def _search_suffix_arrays(variants: DataFrame, window: int) -> DataFrame:
    """Return runs of repeated windows in each variant as ``offset`` and number of ``windows``."""
    scratch_dir = mounted_scratch_folder(variants.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor"):
            anchor_runs = find_key_runs(batch["anchor"].to_numpy())
            lengths = pc.binary_length(batch["content"]).to_numpy()
            sizes = np.add.reduceat(lengths, [run.start for run in anchor_runs])
            for chunk in slice_by_size(sizes, _COLLECTION_BYTES):
                collection = batch[
                    anchor_runs[chunk.start].start : anchor_runs[chunk.stop - 1].stop
                ]
                yield _find_repeats_in_collection(collection, window, scratch_dir)

    return (
        variants.select(*_VARIANT_KEY_COLUMNS, "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            search_partition, "anchor long, digest long, offset int, windows int"
        )
    )


def _find_repeats_in_collection(
    collection: pa.RecordBatch, window: int, scratch_dir: str | None
) -> pa.RecordBatch:
    suffixes = build_suffix_array(collection["content"].to_pylist(), scratch_dir)
    match_ranks = np.flatnonzero(suffixes.lcp >= window)
    pair_ranks = np.concatenate([match_ranks - 1, match_ranks])
    repeat_mask = np.zeros((len(collection), suffixes.offset.max() + 1), np.int8)
    repeat_mask[suffixes.string[pair_ranks], suffixes.offset[pair_ranks]] = 1
    transitions = np.diff(repeat_mask, prepend=np.int8(0))
    (variant_indices, starts), (_, stops) = np.nonzero(transitions > 0), np.nonzero(
        transitions < 0
    )
    key_columns = {
        name: collection[name].take(variant_indices) for name in _VARIANT_KEY_COLUMNS
    }
    run_columns = {
        "offset": starts.astype(np.int32),
        "windows": (stops - starts).astype(np.int32),
    }
    return pa.record_batch(key_columns | run_columns)


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    """Remove the spans from a text, returning a struct of ``removed`` ranges and ``kept`` bytes."""
    result_type = to_arrow_type(DataType.fromDDL(_REMOVAL_SCHEMA))

    def remove_ranges(
        text: bytes, ranges: list[list[int]] | None
    ) -> tuple[list[tuple[int, int]], bytes]:
        boundaries = [0]
        for start, end in sorted(ranges or ()):
            if whole_characters:
                start = _align_to_char_boundary(text, start, -1)
                end = _align_to_char_boundary(text, end, 1)
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], end)
            else:
                boundaries += [start, end]
        remaining = b"".join(
            text[a:b] for a, b in zip(boundaries[::2], [*boundaries[1::2], len(text)])
        )
        return list(zip(boundaries[1::2], boundaries[2::2])), remaining

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, ranges in batches:
            for chunk in slice_by_size(pc.binary_length(texts)):
                results = map(
                    remove_ranges, texts[chunk].to_pylist(), ranges[chunk].to_pylist()
                )
                yield pa.array(list(results), result_type)

    return remove_spans_udf(content, spans)


def _align_to_char_boundary(text: bytes, position: int, direction: int) -> int:
    """Move ``position`` in the given direction until it is not on a UTF-8 continuation byte."""
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += direction
    return position
