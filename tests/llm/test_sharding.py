"""Test extendible hashing against a reference that splits one bucket at a time."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barmart.llm import queries
from barmart.llm.sharding import ADDRESS_BITS, address, assign_shards, write_shards
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows

SHARD_SIZE_LIMIT = 1000
CORPUS = [(n, random_text(n, 1 + n % 60)) for n in range(300)]


def reference_shard_assignments(rows, prefix="h"):
    """Map each document ID to its shard, given (ID, address bits, size) tuples."""
    if sum(size for _, _, size in rows) <= SHARD_SIZE_LIMIT:
        return {doc_id: prefix for doc_id, _, _ in rows}
    left, right = (
        [row for row in rows if row[1][len(prefix) - 1] == bit] for bit in "01"
    )
    return reference_shard_assignments(
        left, prefix + "0"
    ) | reference_shard_assignments(right, prefix + "1")


def test_only_oversized_buckets_split(spark):
    sharded = assign_shards(make_documents_df(spark, CORPUS), SHARD_SIZE_LIMIT)
    rows = collect_sorted_rows(
        sharded, "doc_id", address(), F.octet_length("text"), "shard"
    )
    expected = reference_shard_assignments(
        [(doc_id, f"{addr:0{ADDRESS_BITS}b}", size) for doc_id, addr, size, _ in rows]
    )
    assert {row[0]: row[3] for row in rows} == expected
    assert len({len(shard) for shard in expected.values()}) > 2


def test_adding_documents_preserves_shard_prefixes(spark):
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(make_documents_df(spark, rows), SHARD_SIZE_LIMIT),
                "doc_id",
                "shard",
            )
        )
        for rows in (CORPUS[:280], CORPUS)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 200 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 280


def test_handles_hot_keys_duplicates_and_oversized_documents(spark):
    rows = [
        *CORPUS[:40],
        *((None, random_text(n, 20)) for n in range(40)),
        *[(7, "é" * 150)] * 20,
        *[(8, "x" * 200_000)] * 2,
        (400, "y" * (SHARD_SIZE_LIMIT + 1)),
        (401, "z" * SHARD_SIZE_LIMIT),
        (402, None),
        (403, ""),
    ]
    documents = make_documents_df(spark, rows).withColumn("shard", F.lit(0))
    shards = defaultdict(list)
    for row in collect_and_check_passthrough(
        assign_shards(documents, SHARD_SIZE_LIMIT)
    ):
        shards[row["shard"]].append((row["doc_id"], row["text"]))
    assert Counter(
        row for shard_rows in shards.values() for row in shard_rows
    ) == Counter(rows)
    for shard_rows in shards.values():
        assert (
            len(shard_rows) == 1
            or sum(len((text or "").encode()) for _, text in shard_rows)
            <= SHARD_SIZE_LIMIT
        )
    assert sum((7, "é" * 150) in shard_rows for shard_rows in shards.values()) == 7


def test_writes_one_file_per_shard(spark, tmp_path):
    sharded = assign_shards(
        make_documents_df(spark, CORPUS).select("doc_id", "text"), 8 * SHARD_SIZE_LIMIT
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "shards")))
    assert written_rows == collect_sorted_rows(sharded)
    assert (
        len(list(tmp_path.rglob("*.parquet")))
        == len({shard for _, _, shard in written_rows})
        > 1
    )


def test_handles_empty_input_and_enforces_max_shards(spark):
    assert assign_shards(make_documents_df(spark, []), SHARD_SIZE_LIMIT).collect() == []
    with pytest.raises(ValueError, match="cannot hold the corpus"):
        assign_shards(make_documents_df(spark, CORPUS), SHARD_SIZE_LIMIT, max_shards=3)


def test_sample_corpus_round_trip(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    sizes = [(row["doc_id"], len(row["text"].encode())) for row in documents]
    assert collect_sorted_rows(
        queries.document_shards(spark, sample_dir), "doc_id", "n_bytes"
    ) == sorted(sizes)
