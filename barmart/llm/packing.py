"""Bin packing of document pieces into as few training sequences as possible.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired by
greedy matching. The rest fill the remaining space using best-fit decreasing.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from the length histogram, whose size depends only on the capacity. The plan maps each length and
rank to a position. Spark ranks the pieces within each length and joins them to the plan.
"""

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.frames import stage_to_disk

# Approximate number of equal-sized salt buckets used for ranking, to avoid skew on common lengths.
LANES = 4096


class Placement(NamedTuple):
    """The positions of ``pieces`` pieces of one ``length``, starting at rank ``first_rank``.

    They fill consecutive sequences from ``first_sequence``, with ``per_sequence`` pieces in each,
    laid out contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    num_salts: int = LANES,
    *,
    length_column: str = "length",
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, both zero-based and contiguous.

    Pieces with a null or non-positive length take no space and get nulls. A piece longer than
    ``capacity`` raises ``ValueError``. Duplicate rows each get their own position. Pieces of equal
    length are ordered by row hash, so the result does not depend on input partitioning.
    """
    staged_df = stage_to_disk(
        pieces.select(
            F.struct("*").alias("row"),
            F.col(length_column).cast("long").alias("length"),
            F.xxhash64(F.struct("*").cast("string")).alias("draw"),
        )
    )
    histogram = (
        staged_df.filter("length > 0")
        .groupBy(F.least("length", F.lit(capacity + 1)))
        .count()
    )
    counts = dict(histogram.collect())
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity} tokens"
        )

    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the piece count.
    plan = F.broadcast(
        _create_dataframe(staged_df, Placement._fields, plan_packing(counts, capacity))
    )
    ranked_df = _rank_within_length(staged_df, counts, num_salts)
    index = F.col("rank") - F.col("first_rank")
    join_condition = (
        (ranked_df["length"] == plan["length"])
        & (index >= 0)
        & (index < F.col("pieces"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index % F.col("per_sequence") * plan["length"]
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked_df.join(plan, join_condition, "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for ``counts[length]`` pieces of each length, batching identical sequences."""
    sequences = _SequencePool(capacity)
    unmatched = Counter(
        {length: n for length, n in counts.items() if n and 3 * length > capacity}
    )
    large_lengths = sorted(unmatched)
    while large_lengths:
        # Pair the longest piece with the longest other piece that fits in the same sequence.
        longest = large_lengths[-1]
        num_candidates = len(large_lengths) - (unmatched[longest] == 1)
        num_fitting = bisect.bisect_right(
            large_lengths, capacity - longest, hi=num_candidates
        )
        match = [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
        num_sequences = min(
            unmatched[length] // match.count(length) for length in match
        )
        sequences.open(num_sequences, match)
        for length in match:
            unmatched[length] -= num_sequences
            if not unmatched[length]:
                del large_lengths[bisect.bisect_left(large_lengths, length)]

    for length in sorted(counts, reverse=True):
        if 3 * length <= capacity:
            sequences.best_fit(length, counts[length])
    return sequences.placements


class _SequencePool:
    """Tracks open sequences as runs of consecutive ids with the same remaining capacity."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._opened = 0
        self._placed: Counter[int] = Counter()
        self._runs: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []

    def open(self, count: int, lengths: list[int]) -> None:
        """Open ``count`` new sequences, each holding one piece for each entry in ``lengths``."""
        run = range(self._opened, self._opened + count)
        gap = self._capacity
        self._opened += count
        for length in lengths:
            gap = self._put(run, gap, length, 1)
        self._shelve(run, gap)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the smallest gap that fits it.

        Placing a piece only shrinks that gap, so each sequence takes as many pieces as will fit.
        """
        while count:
            if not self._gaps or self._gaps[-1] < length:
                self.open(-(-count // (self._capacity // length)), [])
            index = bisect.bisect_left(self._gaps, length)
            gap = self._gaps[index]
            run = self._runs[gap].pop()
            if not self._runs[gap]:
                del self._gaps[index]
            per_sequence = min(gap // length, count)
            filled = run[: count // per_sequence]
            self._shelve(run[len(filled) :], gap)
            self._shelve(filled, self._put(filled, gap, length, per_sequence))
            count -= len(filled) * per_sequence

    def _put(self, run: range, gap: int, length: int, per_sequence: int) -> int:
        num_pieces = len(run) * per_sequence
        offset = self._capacity - gap
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_pieces,
                run.start,
                per_sequence,
                offset,
            )
        )
        self._placed[length] += num_pieces
        return gap - length * per_sequence

    def _shelve(self, run: range, gap: int) -> None:
        if run and gap:
            if not self._runs[gap]:
                bisect.insort(self._gaps, gap)
            self._runs[gap].append(run)


def _rank_within_length(
    df: DataFrame, counts: Mapping[int, int], num_salts: int
) -> DataFrame:
    """Add a zero-based ``rank`` per length. Broadcast tables have one row per length or salt."""
    total = sum(counts.values())
    salt_counts = [
        (length, math.ceil(count * num_salts / total))
        for length, count in counts.items()
    ]
    salted_df = df.join(
        F.broadcast(_create_dataframe(df, ("length", "lanes"), salt_counts)),
        "length",
        "left",
    )
    salted_df = salted_df.withColumn(
        "lane", F.pmod("draw", F.coalesce("lanes", F.lit(num_salts)))
    )

    salted_key = ["length", "lane"]
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted_df.filter("length > 0").groupBy(salted_key).count()
    rank_offsets = bucket_sizes.select(
        *salted_key, (running_total - F.col("count")).alias("before")
    )
    row_number = F.row_number().over(Window.partitionBy(salted_key).orderBy("draw"))
    return (
        salted_df.withColumn("number", row_number)
        .join(F.broadcast(rank_offsets), salted_key, "left")
        .select("row", "length", (F.col("before") + F.col("number") - 1).alias("rank"))
    )


def _create_dataframe(
    df: DataFrame, names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(names)
    }
    return df.sparkSession.createDataFrame(pa.table(columns))
