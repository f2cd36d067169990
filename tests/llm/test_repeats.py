"""Tests for suffix arrays and exact substring deduplication against brute-force results."""

import hashlib
import os
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barmart.llm import queries
from barmart.llm.bwt import build_suffix_array
from barmart.llm.repeats import remove_repeats
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(texts, window):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(documents, window, **options):
    rows = collect_and_check_passthrough(remove_repeats(documents, window, **options))
    assert len(rows) == documents.count()
    expected = list(brute_force_dedup([row["text"] for row in rows], window))
    assert [(row["removed"], row["kept"]) for row in rows] == expected
    return rows


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\0ab\xff")).map(bytes), min_size=1, max_size=8)
)
def test_suffix_array_is_sorted_with_correct_lcp(strings):
    index = build_suffix_array(strings)
    positions = list(zip(index.string.tolist(), index.offset.tolist()))
    assert sorted(positions) == [
        (n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    ]
    suffixes = [strings[n][i:] for n, i in positions]
    assert suffixes == sorted(suffixes)
    assert index.lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(p)) for p in pairwise(suffixes)),
    ]


def test_handles_long_common_prefixes_and_cleans_up_spill_files(tmp_path):
    assert build_suffix_array([b"a" * 300, b"a" * 299], str(tmp_path)).lcp.max() == 299
    assert not any(tmp_path.iterdir())


def test_handles_edge_case_rows_and_repeats_at_window_length(spark):
    exact = random_text(1, 99)[:200]
    short = random_text(2, 99)[:199]
    passage = random_text(3, 120, "aéß漢")
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}] {random_text(4, 50)}"),
        (3, f"<{short}>"),
        (4, f"[{short}]"),
        (5, f"{passage} | {random_text(5, 30)} # {passage}"),
        (6, "x" * 200),
        (7, "y" * 201),
        (8, random_text(6, 40) + "abcdefg" * 30 + random_text(7, 40)),
        (9, "z" * 5000),
        (10, random_text(8, 40) + exact[:100]),
        (11, exact[100:] + random_text(9, 40)),
        (
            12,
            f"{random_text(10, 20_000)} {random_text(11, 60)} {random_text(12, 20_000)}",
        ),
        (12, random_text(11, 60)),
        (None, random_text(13, 60)),
        (None, None),
        (13, ""),
        *[(14, random_text(14, 60))] * 3,
    ]
    documents = make_documents_df(spark, rows).withColumn("kept", F.lit("old"))
    removed = {
        row["doc_id"]: row["removed"]
        for row in assert_matches_brute_force(documents, 200)
    }
    assert removed[1] == [{"start": 1, "end": 201}]
    assert [bool(removed[n]) for n in (3, 6, 7, 8, 10, 14)] == [0, 0, 1, 1, 0, 1]


@pytest.mark.parametrize(("window", "crowd_limit"), [(12, 4096), (40, 3)])
def test_passage_shared_by_many_documents_matches_brute_force(
    spark, window, crowd_limit
):
    shared = random_text(1, 6)
    rows = [
        (n, f"{random_text(n, 12, 'ab')} {shared} {random_text(n % 70, 12, 'abc')}")
        for n in range(90)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), window, crowd_limit=crowd_limit
    )


def test_whole_characters_option_respects_utf8_boundaries(spark):
    documents = make_documents_df(spark, [(1, "aé---0123é1"), (2, "bũ---0123è2")])
    result = remove_repeats(documents, 8, whole_characters=True)
    assert collect_sorted_rows(result, "kept") == [(b"a1",), (b"b2",)]


def test_handles_empty_input(spark):
    assert assert_matches_brute_force(make_documents_df(spark, []), 200) == []


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    documents = read_table_rows(data_root / "sf0.001", "documents")
    expected = []
    for row, (spans, remaining) in zip(
        documents, brute_force_dedup([row["text"] for row in documents], 200)
    ):
        size = len(row["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (row["doc_id"], size, size - len(remaining), len(spans), digest)
        )
    assert any(row[2] for row in expected)
    assert collect_sorted_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)
