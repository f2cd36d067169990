"""Find symbols with similar return series using random-hyperplane LSH (Charikar, 2002).

Each series is hashed to a signature of sign bits. Symbols that match on a band of those bits share
a bucket, where full signatures are compared. Only candidates are joined back to their series for
exact cosine similarity, once per tile, which avoids copying a series for every band or pair.
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.analytics.series import Points, pieces, build_return_series
from barmart.operators.tiles import TILE_KEY, Tile, map_tiles
from barmart.runtime import materialize

SIMILARITY_THRESHOLD = 0.8
MISS_RATE = 0.03
BUCKET_SIZE = 128

_SIGNATURE_BITS = 1024
_SEED = 20_020_519

_BUCKET_COLUMNS = ("band", "bucket")
_SIGNATURE_SCHEMA = "symbol string, signature binary, buckets array<bigint>"
_CANDIDATE_SCHEMA = (
    "band int, bucket bigint, left_block bigint, right_block bigint, "
    "symbol string, partners array<int>"
)

# Standard deviations by which a true match's Hamming distance may exceed its expected value.
_DISTANCE_SLACK = 4


def similar_symbols(
    bars: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    miss_rate: float = MISS_RATE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return symbol pairs whose returns have a cosine similarity of at least ``threshold``.

    Missing days count as 0. Reported similarities are exact. The false negative rate is about
    ``miss_rate`` at the threshold and much lower for more similar pairs. Band width scales with the
    number of symbols so that buckets average ``bucket_size`` symbols; oversized buckets are split
    into tiles, never truncated.
    """
    series = materialize(build_return_series(bars))
    flip_chance = math.acos(threshold) / math.pi
    bands = choose_bands(series.count() / bucket_size, flip_chance, miss_rate)
    signatures = materialize(
        series.mapInArrow(partial(_compute_signatures, bands=bands), _SIGNATURE_SCHEMA)
    )
    bucketed = signatures.select(
        "symbol", "signature", F.posexplode("buckets").alias(*_BUCKET_COLUMNS)
    )

    expected_flips = _SIGNATURE_BITS * flip_chance
    max_flips = expected_flips + _DISTANCE_SLACK * math.sqrt(
        expected_flips * (1 - flip_chance)
    )
    find_candidates = partial(_find_candidate_pairs, bands=bands, max_flips=max_flips)
    return (
        map_tiles(
            bucketed, _BUCKET_COLUMNS, "symbol", find_candidates, _CANDIDATE_SCHEMA
        )
        .join(series, "symbol")
        .groupBy(*_BUCKET_COLUMNS, *TILE_KEY)
        .applyInArrow(
            _compute_cosine_similarities,
            "symbol_a string, symbol_b string, similarity double",
        )
        .filter(F.col("similarity") >= threshold)
    )


def choose_bands(
    num_buckets: float, flip_chance: float, miss_rate: float
) -> np.ndarray:
    """Return the signature bit positions of each LSH band, one band per row.

    Each band is wide enough for ``num_buckets`` buckets. There are enough bands that a pair whose
    bits each differ with probability ``flip_chance`` is missed at a rate of about ``miss_rate``.
    """
    band_width = math.ceil(math.log2(max(num_buckets, 2)))
    band_miss_prob = 1 - (1 - flip_chance) ** band_width
    num_bands = math.ceil(math.log(miss_rate, band_miss_prob)) if band_miss_prob else 1
    rng = np.random.default_rng(_SEED)
    return np.array(
        [
            rng.choice(_SIGNATURE_BITS, band_width, replace=False)
            for _ in range(num_bands)
        ]
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], bands: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the signature and buckets of each series with at least one nonzero return.

    Projection weights are seeded by day, so they are identical across tasks.
    """

    @cache
    def get_weights(day: int) -> np.ndarray:
        return np.random.default_rng([_SEED, day % 2**32]).standard_normal(
            _SIGNATURE_BITS, "f4"
        )

    for chunk in pieces(batches):
        points = Points.of(chunk["series"])
        days = np.unique(points.days)
        returns = points.by_day(days).astype("f4")
        bits = returns @ np.stack([get_weights(day) for day in days.tolist()]) > 0
        columns = {
            "symbol": chunk["symbol"],
            "signature": [row.tobytes() for row in np.packbits(bits, axis=1)],
            "buckets": list(_assign_buckets(bits, bands)),
        }
        yield pa.record_batch(columns).filter(returns.any(axis=1))


def _assign_buckets(bits: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return the bucket ID of each signature in each band."""
    return bits[:, bands] @ (1 << np.arange(bands.shape[1]))


def _find_candidate_pairs(tile: Tile, bands: np.ndarray, max_flips: float) -> pa.Table:
    """Return the tile's symbols that are within Hamming distance ``max_flips`` of another symbol.

    Pairs that share a bucket in an earlier band are skipped to avoid duplicates. ``partners`` holds
    the output row indices of the later symbols that each symbol is paired with.
    """
    signatures = np.frombuffer(
        b"".join(tile.members["signature"].to_pylist()), np.uint8
    )
    signatures = signatures.reshape(tile.members.num_rows, -1)
    distances = np.zeros((len(tile.left), len(tile.right)), np.uint16)
    for word in signatures.view(np.uint64).T:
        distances += np.bitwise_count(word[tile.left, None] ^ word[tile.right])

    matched_idx, pairs = np.unique(
        tile.positions(*tile.pairs(distances <= max_flips)), return_inverse=True
    )
    earlier_bands = bands[: tile.members["band"][0].as_py()]
    for bucket in _assign_buckets(
        np.unpackbits(signatures[matched_idx], axis=1), earlier_bands
    ).T:
        if not pairs.size:
            break
        pairs = pairs[:, bucket[pairs[0]] != bucket[pairs[1]]]

    candidate_idx, (left_idx, right_idx) = np.unique(
        matched_idx[pairs], return_inverse=True
    )
    order = np.argsort(left_idx)
    offsets = np.searchsorted(left_idx[order], np.arange(len(candidate_idx) + 1))
    partners = pa.ListArray.from_arrays(offsets, right_idx[order].astype(np.int32))
    candidates = tile.members.select([*_BUCKET_COLUMNS, *TILE_KEY, "symbol"]).take(
        candidate_idx
    )
    return candidates.append_column("partners", partners)


def _compute_cosine_similarities(shortlisted: pa.Table) -> pa.Table:
    """Compute the exact cosine similarity of each candidate pair in a tile."""
    shortlisted = shortlisted.sort_by("symbol").combine_chunks()
    symbols = shortlisted["symbol"]
    partners = shortlisted["partners"]
    left_idx = pc.list_parent_indices(partners)
    right_idx = pc.list_flatten(partners)
    points = Points.of(shortlisted["series"])
    returns = points.by_day(np.unique(points.days))
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    return pa.table(
        {
            "symbol_a": symbols.take(left_idx),
            "symbol_b": symbols.take(right_idx),
            "similarity": np.minimum(
                (unit_vectors @ unit_vectors.T)[left_idx, right_idx], 1
            ),
        }
    )
