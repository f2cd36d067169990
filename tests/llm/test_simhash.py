"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from barmart.llm import queries
from barmart.llm.simhash import (
    assign_buckets,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    min_id_per_component,
    random_text,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows

LONG_TEXT = random_text(1, 40_000)

EDGE_CASE_ROWS = [
    (9, None),
    (8, ""),
    (7, " \t\n"),
    (6, "One"),
    (5, "oNE\x0b"),
    (4, "two words Here"),
    (3, "É a b c"),
    (2, "é a b c"),
    (20, LONG_TEXT),
    (21, LONG_TEXT + " and a little more"),
    (None, LONG_TEXT),
    (None, random_text(2, 50)),
    (30, random_text(3, 50)),
    (30, random_text(3, 50)),
    (30, random_text(4, 50)),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(ids, fingerprints, max_distance=3):
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return Counter(zip(ids, fingerprints, min_id_per_component(ids, edges)))


def collect_unsigned_groups(groups):
    return Counter(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in groups.collect()
    )


def test_groups_match_reference_on_edge_cases(spark):
    ids, texts = zip(*EDGE_CASE_ROWS)
    expected = reference_groups(ids, [reference_fingerprint(text) for text in texts])
    assert (
        collect_unsigned_groups(
            find_near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS))
        )
        == expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    documents = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(documents)
    rows = collect_and_check_passthrough(deduplicated)
    actual = Counter((row["doc_id"], row["text"]) for row in rows)
    assert actual == Counter(EDGE_CASE_ROWS[n] for n in (2, 4, 5, 6, 7, 8, 11, 12, 14))
    assert deduplicated.columns == documents.columns


@pytest.mark.parametrize(("max_distance", "block_size"), [(3, 16), (5, 1024)])
def test_groups_match_reference_for_dense_clusters_chains_and_max_distance(
    spark, max_distance, block_size
):
    rng = random.Random(5)

    def flip_random_bits(fp, count):
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), count))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], max_distance))
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 6)) for _ in range(200)
    ]
    for fp in (rng.getrandbits(64) for _ in range(150)):
        fingerprints += [fp, flip_random_bits(fp, max_distance + rng.randint(0, 1))]
    ids = rng.sample(range(10_000), len(fingerprints))
    signed_fingerprints = [fp - (fp >> 63 << 64) for fp in fingerprints]
    df = make_df(spark, "doc_id long, fingerprint long", zip(ids, signed_fingerprints))
    groups = group_fingerprints(df, max_distance, block_size=block_size)
    assert collect_unsigned_groups(groups) == reference_groups(
        ids, fingerprints, max_distance
    )


def test_oversized_buckets_split_without_losing_near_duplicate_pairs(spark):
    rng = random.Random(6)
    varying_bits = [-(2**63), *(1 << bit for bit in rng.sample(range(40, 63), 11))]
    fingerprints = {
        sum(bit for bit in varying_bits if rng.random() < 0.5) for _ in range(400)
    }
    df = make_df(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    assignments = assign_buckets(df, 3, crowd_limit=64).collect()
    assert max(Counter(row.bucket for row in assignments).values()) <= 64

    buckets = defaultdict(set)
    for row in assignments:
        buckets[row.fingerprint].add(row.bucket)
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    assert near_pairs and all(buckets[a] & buckets[b] for a, b in near_pairs)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_groups_match_reference_on_sample_corpus(spark, data_root):
    documents = read_table_rows(data_root / "sf0.001", "documents")
    fingerprints = [reference_fingerprint(row["text"]) for row in documents]
    groups = reference_groups([row["doc_id"] for row in documents], fingerprints)
    expected = sorted(
        (doc_id, f"{fp:016x}", component) for doc_id, fp, component in groups
    )
    assert (
        collect_sorted_rows(queries.simhash_groups(spark, str(data_root / "sf0.001")))
        == expected
    )
