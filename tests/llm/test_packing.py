"""Tests for tokenization against the tokenizers library and packing against a sequential reference."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barmart.llm import queries
from barmart.llm.packing import assemble_sequences, pack_pieces, plan_packing
from barmart.llm.tokens import ID_TYPE, tokenize_documents, resolve_tokenizer_path
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def reference_pack(lengths, capacity):
    """Pair large pieces, pack the rest by best-fit decreasing, and return sorted sequence lengths."""
    large = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large:
        longest = large.pop()
        paired_length = max(
            (length for length in large if longest + length <= capacity), default=0
        )
        if paired_length:
            large.remove(paired_length)
        loads.append(longest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max((load for load in loads if load + length <= capacity), default=0)
        if best_fit:
            loads.remove(best_fit)
        loads.append(best_fit + length)
    return sorted(loads)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        sequences[sequence].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    return sorted(sum(pieces[-1]) for pieces in sequences.values())


def reference_token_chunks(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_packing_plan_matches_reference(counts):
    plan = plan_packing(counts, 30)
    ranks, placements = [], []
    for (
        length,
        first_rank,
        num_pieces,
        first_sequence,
        per_sequence,
        first_offset,
    ) in plan:
        for n in range(num_pieces):
            ranks.append((length, first_rank + n))
            placements.append(
                (
                    first_sequence + n // per_sequence,
                    first_offset + n % per_sequence * length,
                    length,
                )
            )
    assert sorted(ranks) == sorted(
        (length, n) for length in counts for n in range(counts[length])
    )
    assert get_sequence_lengths(placements) == reference_pack(
        list(Counter(counts).elements()), 30
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    texts = [
        None,
        "",
        " \n ",
        "a " * 15,
        "a " * 16,
        "It's İ ΟΔΟΣ é ́x no break and\x1csuch 漢字 🦜 1234",
        "one<|endoftext|>two <|ENDOFTEXT|> \x01 a\x01 ' s a.'s b,,c d.\u0301 İki",
        random_text(1, 20_000),
        "same",
        "same",
    ]
    rows = [(n // 2 or None, text) for n, text in enumerate(texts)]
    pieces = tokenize_documents(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), 16, end_id=1
    )
    assert Counter(collect_sorted_rows(pieces)) == Counter(
        reference_token_chunks(rows, name, 16)
    )


def test_packing_handles_skew_duplicates_and_invalid_lengths(spark):
    lengths = [7] * 200 + [1 + n * n % 30 for n in range(200)] + [30] * 20
    rows = [(n // 3, length) for n, length in enumerate([*lengths, None, 0, -4])]
    pieces = with_conflicting_columns(make_df(spark, "n int, size int", rows))
    packed = pack_pieces(
        pieces.withColumn("offset", F.lit("old")), 30, 16, length_column="size"
    )
    packed_rows = collect_and_check_passthrough(packed)
    placements = [
        (row["sequence_id"], row["offset"], row["size"]) for row in packed_rows
    ]
    unassigned = {p for p in placements if p[0] is None}
    assert unassigned == {(None, None, n) for n in (None, 0, -4)}
    assert get_sequence_lengths(
        p for p in placements if p[0] is not None
    ) == reference_pack(lengths, 30)


def test_sequence_assembly_is_independent_of_partitioning(spark):
    rows = [(len(word), word.encode()) for word in random_text(1, 60).split()]
    pieces = make_df(spark, "length int, ids binary", rows)
    packed, repacked = (
        pack_pieces(pieces.repartition(num_partitions), 12) for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(repacked)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for length, ids, sequence_id, offset in packed.collect():
        assert sequences[sequence_id].ids[offset : offset + length] == ids
        assert offset in sequences[sequence_id].offsets


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    empty_df = tokenize_documents(
        make_documents_df(spark, []),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        8,
        1,
    )
    assert pack_pieces(empty_df, 8).collect() == []
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(make_df(spark, "length int", [(8,), (9,)]), 8)


def test_query_matches_reference_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.001"
    documents = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    pieces = reference_token_chunks(documents, queries.PACKING_TOKENIZER, 4096)
    rows = collect_sorted_rows(queries.packed_documents(spark, str(data_dir)))
    assert [row[:5] for row in rows] == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    sequence_lengths = get_sequence_lengths(
        (sequence, offset, length) for _, _, _, length, _, sequence, offset in rows
    )
    assert sequence_lengths == reference_pack([row[3] for row in rows], 4096)
