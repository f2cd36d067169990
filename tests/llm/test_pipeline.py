"""Tests for the corpus pipeline on injected cases. The languages and email address are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barmart.llm import queries
from barmart.llm.tokens import ID_TYPE, resolve_tokenizer_path
from barmart.runtime import new_temp_path, materialize
from tests.llm.support import (
    collect_and_check_passthrough,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARIES = {
    "north": random_text(1, 300, "aekrst").split(),
    "south": random_text(2, 300, "ioumñl").split(),
}

# Columns added by the operators. Stages must not let them overwrite input columns of the same name.
OPERATOR_COLUMNS = (
    "score",
    "accepted",
    "lang_pred",
    "kept",
    "removed",
    "redacted",
    "ids",
)


def generate_text(seed, num_words, lang="north"):
    return " ".join(random.Random(seed).choices(VOCABULARIES[lang], k=num_words))


CLEAN_DOCS = {n: generate_text(n, 90, "north" if n % 2 else "south") for n in range(60)}
PASSAGE = generate_text(100, 60)
LONG = generate_text(101, 9000)

# Maps doc_id to (input text, expected text before packing, or None if the document is dropped).
INJECTED_DOCS = {
    70: (LONG, LONG),
    71: (LONG, None),
    72: (f"{LONG} {generate_text(102, 1)}", None),
    73: (f"{generate_text(103, 300)}<{PASSAGE}>", f"{generate_text(103, 300)}<>"),
    74: (f"({PASSAGE}){generate_text(104, 300)}", f"(){generate_text(104, 300)}"),
    75: (
        f"{generate_text(105, 90)} ann@mail.example.org",
        f"{generate_text(105, 90)} [EMAIL]",
    ),
    76: (random_text(3, 300, "bcdfgh"), None),
    77: ("", None),
    78: (None, None),
    None: (generate_text(106, 90), generate_text(106, 90)),
}
EXPECTED_DOCS = CLEAN_DOCS | {
    n: cleaned for n, (_, cleaned) in INJECTED_DOCS.items() if cleaned is not None
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (n, text, "north" if n % 2 else "south", "web", len(text))
        for n, text in CLEAN_DOCS.items()
    ]
    rows += [(n, text, None, None, None) for n, (text, _) in INJECTED_DOCS.items()]
    return make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]])


def test_each_stage_cleans_target_documents_and_preserves_schema(spark, corpus):
    docs = with_conflicting_columns(corpus).withColumns(
        dict.fromkeys(OPERATOR_COLUMNS, F.lit("own"))
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        rows = collect_and_check_passthrough(docs)
        assert docs.dtypes == input_dtypes
        assert all(row[name] == "own" for row in rows for name in OPERATOR_COLUMNS)
        ids_by_stage.append({row["doc_id"] for row in rows})

    assert ids_by_stage == [
        EXPECTED_DOCS.keys() | {71, 72},
        *[EXPECTED_DOCS.keys()] * 3,
    ]
    assert len(rows) == len(EXPECTED_DOCS)
    assert {row["doc_id"]: row["text"] for row in rows} == EXPECTED_DOCS
    assert all(row["n_chars"] == len(row["text"]) and row["lang"] for row in rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert {row.doc_id for row in packed.collect()} == EXPECTED_DOCS.keys()


def test_pipeline_packs_tokens_of_cleaned_texts(spark, corpus, tmp_path):
    pq.write_table(corpus.toArrow(), tmp_path / "documents.parquet")
    temp_dir = Path(new_temp_path(spark)).parent
    existing_markers = set(temp_dir.glob("*/_SUCCESS"))
    tokens_by_doc = {doc_id: [] for doc_id in EXPECTED_DOCS}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        assert row.offset + row.length <= queries.SEQUENCE_TOKENS
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, ID_TYPE).tolist()
    assert len(set(temp_dir.glob("*/_SUCCESS")) - existing_markers) == 1
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    for doc_id, text in EXPECTED_DOCS.items():
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), "").collect() == []
