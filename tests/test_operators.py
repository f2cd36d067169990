"""Tests for the generic operators, using handwritten rows and brute-force reference results."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from barmart.operators import history, merge
from barmart.operators.components import connected_components
from barmart.operators.dedup import (
    get_conflicting_rows,
    daily_bars,
    get_consistent_rows,
)
from barmart.operators.joins import join_as_of
from barmart.operators.lookback import Lookback, LookbackMode
from barmart.operators.ranking import (
    exact_median,
    assign_surrogate_keys,
    with_running_count,
)
from barmart.operators.tiles import map_tiles
from tests.support import make_flat_bars, make_df, collect_sorted_rows, settings

T1, T2, T3 = (datetime(2024, month, 1) for month in (1, 2, 3))
KEY_VALUE_SCHEMA = "k string, v int"


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small inputs span multiple tasks, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_deduplicated_bar_can_combine_values_from_multiple_rows(spark):
    day = date(2024, 1, 11)
    duplicates = [
        ("A", day, 10, 12, 9, None, 100, None),
        ("A", day, 9, 13, 8, -1, 150, None),
    ]
    raw_df = make_df(spark, "stock_history", [*duplicates, (None, day), ("A", None)])
    assert collect_sorted_rows(daily_bars(raw_df)) == [
        ("A", day, 10, 13, 9, -1, 150, None)
    ]


def test_keys_are_split_into_consistent_and_conflicting_rows(spark):
    consistent = [("once", "x", None), ("twice", None, None), ("twice", None, None)]
    conflicting = [
        ("swapped", None, "x"),
        ("swapped", "x", None),
        ("swapped", "x", None),
    ]
    listings_df = make_df(
        spark,
        "symbols",
        [*consistent, *conflicting, (None, "a", "b"), (None, "c", "d")],
    )
    assert collect_sorted_rows(get_consistent_rows(listings_df)) == consistent[:2]
    assert collect_sorted_rows(get_conflicting_rows(listings_df)) == conflicting


def test_upsert_overwrites_with_null_and_keeps_unmatched_target_rows(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [("gone", 1), ("known", 2)])
    source_df = make_df(spark, KEY_VALUE_SCHEMA, [("known", None), ("new", 3)])
    upserted_df = merge.scd1_upsert(target_df, source_df, ["k"])
    assert collect_sorted_rows(upserted_df) == [
        ("gone", 1),
        ("known", None),
        ("new", 3),
    ]
    assert collect_sorted_rows(
        merge.merge_insert_only(target_df, source_df, ["k"])
    ) == [("new", 3)]


def test_merge_changed_updates_load_time_only_on_change_and_preserves_ids(spark):
    target_rows = [(1, "absent", 1, T1), (2, "same", None, T1), (3, "update", 3, T1)]
    target_df = make_df(
        spark, "id int, k string, v int, load_time timestamp_ntz", target_rows
    )
    source_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("same", None), ("update", None), ("insert", None)]
    )
    assert collect_sorted_rows(
        merge.merge_changed(target_df, source_df, ["k"], T2)
    ) == [
        (None, "insert", None, T2, "insert"),
        (1, "absent", 1, T1, "absent"),
        (2, "same", None, T1, "same"),
        (3, "update", None, T2, "update"),
    ]


@pytest.mark.parametrize(
    "operator", [merge.merge_changed, merge.merge_insert_only, merge.scd1_upsert]
)
def test_merges_reject_duplicate_source_keys(spark, operator):
    source_df = make_df(spark, KEY_VALUE_SCHEMA, [("twin", 1), ("twin", 1)])
    with pytest.raises(SparkRuntimeException, match="repeats the key .twin"):
        operator(make_df(spark, KEY_VALUE_SCHEMA, []), source_df, ["k"]).collect()


SNAPSHOTS_BY_RUN = {
    T1: [("A", 1), ("B", None)],
    T2: [("A", None), ("B", None), ("C", 5)],
    T3: [("A", 1), ("C", 5)],
}
EXPECTED_VERSIONS = [
    ("A", None, T2, T3),
    ("A", 1, T1, T2),
    ("A", 1, T3, None),
    ("B", None, T1, None),
    ("C", 5, T2, None),
]


@pytest.mark.parametrize(
    "loads", [[[T1], [T2], [T3]], [[T1, T2, T3]], [[T1], [T2, T3], [T3], [T1, T2]]]
)
def test_scd2_snapshot_history_is_independent_of_batching(spark, loads):
    history_df = make_df(
        spark,
        f"{KEY_VALUE_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [],
    )
    for run_times in loads:
        snapshot_rows = [
            (*row, run_time)
            for run_time in run_times
            for row in SNAPSHOTS_BY_RUN[run_time]
        ]
        snapshots_df = make_df(
            spark, f"{KEY_VALUE_SCHEMA}, valid_from timestamp_ntz", snapshot_rows
        )
        updated_df = history.scd2_snapshot(history_df, snapshots_df, "k", ["v"])
        history_df = make_df(spark, history_df.schema, collect_sorted_rows(updated_df))
    assert collect_sorted_rows(history_df) == EXPECTED_VERSIONS


def test_scd2_close_and_insert_build_history_idempotently(spark):
    history_df = history.build_initial_versions(
        make_df(spark, KEY_VALUE_SCHEMA, []), T1
    )
    for run_time in (T1, T2, T2, T3, T2):
        snapshot_df = make_df(spark, KEY_VALUE_SCHEMA, SNAPSHOTS_BY_RUN[run_time])
        for _ in range(2):
            history_df = history.scd2_close(
                history_df, snapshot_df, "k", ["v"], run_time
            )
        history_df = history.scd2_insert(history_df, snapshot_df, "k", run_time)
        history_df = make_df(spark, history_df.schema, collect_sorted_rows(history_df))
    assert (
        collect_sorted_rows(history_df, "k", "v", "effective_date", "end_date")
        == EXPECTED_VERSIONS
    )
    assert history_df.filter("is_current != (end_date IS NULL)").isEmpty()


def test_as_of_join_matches_entire_latest_row_at_or_before_event_time(spark):
    events_df = make_df(
        spark, "k string, at int", [("a", 1), ("a", 2), ("a", 9), ("b", 9)]
    )
    versions_df = make_df(
        spark, "k string, since int, v int", [("a", 2, 20), ("a", 5, None), ("c", 0, 1)]
    )
    assert collect_sorted_rows(
        join_as_of(events_df, versions_df, "k", F.col("at"), "since")
    ) == [
        ("a", 1, None, None),
        ("a", 2, 2, 20),
        ("a", 9, 5, None),
        ("b", 9, None, None),
    ]


@pytest.mark.parametrize(
    ("mark", "seen_from", "restated_from"),
    [
        (20240315, date(2024, 2, 1), date(2024, 2, 26)),
        (20240831, date(2024, 7, 1), date(2024, 8, 1)),
        (20240115, date(2024, 1, 1), date(2024, 1, 1)),
        (0, date.min, date.min),
    ],
)
def test_date_key_lookback_subtracts_as_integers(mark, seen_from, restated_from):
    lookback = Lookback(LookbackMode.DATE_KEY)
    assert (lookback.seen_from(mark), lookback.restated_from(mark)) == (
        seen_from,
        restated_from,
    )


def test_row_lookback_subtracts_days():
    assert Lookback(days=20).restated_from(20240115) == date(2023, 12, 26)
    with pytest.raises(ValueError, match="not a valid lookback"):
        Lookback("weeks")


def test_running_count_spans_partitions_for_skewed_groups(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["", None]), n, rng.randrange(4)) for n in range(2000)
    ]
    totals, rows_before = Counter(), {}
    for group, position, weight in reversed(rows):
        rows_before[position] = totals[group]
        totals[group] += weight
    input_df = make_df(spark, "g string, position int, w int", rows)
    result_df = with_running_count(input_df, ["g"], [F.desc("position")], F.col("w"))
    assert collect_sorted_rows(result_df, "position", "rows_before", "group_rows") == [
        (position, rows_before[position], totals[group]) for group, position, _ in rows
    ]


def test_surrogate_keys_are_independent_of_partitioning(spark, many_tasks):
    rows = [
        bar
        for symbol in ("b", "B", "😀", "Ａ", "")
        for bar in make_flat_bars(symbol, [1] * 7)
    ]
    expected = [(*key, 41 + n) for n, key in enumerate(sorted(row[:2] for row in rows))]
    for num_partitions in (1, 13):
        result_df = assign_surrogate_keys(
            make_df(spark, "stock_history", rows).repartition(num_partitions), 40
        )
        assert collect_sorted_rows(result_df, "symbol", "date", "fact_id") == expected


def test_exact_median_handles_edge_case_distributions(spark, many_tasks):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "far apart": [-1e30, 1e-30],
        "ties": [0.0] * 500 + [1.0] * 500,
        "one bucket": [1 + rng.random() * 1e-9 for _ in range(1000)],
        None: [rng.gauss(0, 1) for _ in range(1001)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(make_df(spark, "g string, v double", rows), ["g"], "v")
    assert dict(collect_sorted_rows(medians_df)) == {
        name: statistics.median(v) for name, v in groups.items()
    }


@pytest.mark.parametrize("edges_per_batch", [1, 10_000])
def test_connected_components_handles_chain_star_and_isolated_nodes(
    spark, edges_per_batch
):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in rng.sample(range(10_000), 400)]
    chain = nodes[:200]
    star = nodes[200:397]
    isolated = nodes[397:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        components_df = connected_components(
            make_df(spark, "k string", [(node,) for node in nodes]),
            make_df(spark, "source string, target string", edges),
            "k",
        )
    groups = [chain, star, *([node] for node in isolated)]
    expected = [(node, min(group), len(group)) for group in groups for node in group]
    assert collect_sorted_rows(components_df) == sorted(expected)


def test_map_tiles_emits_each_pair_in_a_group_once_with_bounded_tile_size(spark):
    members = defaultdict(list)
    for i in range(130):
        members["hot" if i < 120 else None if i < 129 else "alone"].append(f"m{i}")

    def generate_pairs(tile):
        pairs = tile.pairs(np.ones((len(tile.left), len(tile.right))))
        lower_keys, upper_keys = (
            tile.members["k"].take(indices) for indices in tile.positions(*pairs)
        )
        tile_sizes = pa.array([tile.members.num_rows] * len(lower_keys), pa.int64())
        return pa.table({"a": lower_keys, "b": upper_keys, "size": tile_sizes})

    input_df = make_df(
        spark,
        "g string, k string",
        [(g, k) for g, keys in members.items() for k in keys],
    )
    pair_rows = collect_sorted_rows(
        map_tiles(
            input_df, ["g"], "k", generate_pairs, "a string, b string, size long", 16
        )
    )
    assert [row[:2] for row in pair_rows] == sorted(
        pair for keys in members.values() for pair in combinations(sorted(keys), 2)
    )
    assert max(row[2] for row in pair_rows) <= 3 * 16
