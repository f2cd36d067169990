"""Tests for language identification on synthetic languages and held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from barmart.llm import queries
from barmart.llm.language import identify_languages, train_dictionaries
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tests.support import get_executed_plan, make_df, collect_sorted_rows

ALPHABETS = {"north": "aekt", "south": "ioum", "east": "жщыя"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (random_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    invalid_rows = [(None, "west"), ("123 !", "west"), (random_text(1, 80), None)]
    return make_df(spark, "text string, lang string", rows + invalid_rows)


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def test_training_respects_limits_and_ignores_order_and_duplicates(
    examples, dictionaries
):
    assert dictionaries.keys() == ALPHABETS.keys()
    assert train_dictionaries(examples.union(examples).repartition(5)) == dictionaries
    assert len(train_dictionaries(examples, excerpts_per_language=4)["north"]) < 5 * 512
    with pytest.raises(ValueError, match="more than 2 values"):
        train_dictionaries(examples, max_languages=2)


def test_training_excludes_mislabelled_text(spark, examples):
    mislabelled_text = random_text(99, 30, ALPHABETS["north"])
    noisy_examples = examples.union(
        make_df(spark, examples.schema, [(mislabelled_text, "south")])
    )
    assert mislabelled_text.encode() not in train_dictionaries(noisy_examples)["south"]


def test_handles_edge_case_rows(spark, dictionaries):
    north = random_text(100, 400, ALPHABETS["north"])
    south = random_text(101, 200_000, ALPHABETS["south"])
    expected = [
        *((text, "und") for text in (None, "", "12 ² — ?! 🦜")),
        *[(north.upper(), "north")] * 2,
        (random_text(102, 8, ALPHABETS["east"]), "east"),
        (f"{north} {south}", "south"),
    ]
    documents = make_documents_df(spark, [(None, text) for text, _ in expected])
    predictions = identify_languages(
        documents.withColumn("score", F.lit("old")), dictionaries
    )
    rows = collect_and_check_passthrough(predictions)
    assert [(row["text"], row["lang_pred"]) for row in rows] == expected
    for row in rows:
        assert row["accepted"] == (0 < row["score"] < 1) == (row["lang_pred"] != "und")


def test_low_margin_predictions_are_returned_but_not_accepted(spark, dictionaries):
    unknown_text = random_text(1, 300, "bcdfghpqrs")
    known_text = random_text(100, 50, ALPHABETS["north"])
    documents = make_documents_df(spark, [(1, unknown_text), (2, known_text)])
    accepted = identify_languages(documents, dictionaries).filter("accepted")
    assert collect_sorted_rows(accepted, "doc_id") == [(2,)]
    identical_dictionaries = dict.fromkeys("ba", dictionaries["north"])
    tied = identify_languages(documents, identical_dictionaries)
    assert set(collect_sorted_rows(tied, "lang_pred", "score", "accepted")) == {
        ("a", 0.0, False)
    }


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    documents = make_documents_df(spark, [(1, random_text(100, 50, ALPHABETS["east"]))])
    single_language_result = identify_languages(
        documents, {"east": dictionaries["east"]}
    )
    assert collect_sorted_rows(single_language_result, "lang_pred", "accepted") == [
        ("east", True)
    ]
    no_dictionaries = train_dictionaries(make_df(spark, "text string, lang string", []))
    no_language_result = identify_languages(documents, no_dictionaries)
    assert collect_sorted_rows(no_language_result, "lang_pred", "accepted") == [
        ("und", False)
    ]
    assert (
        identify_languages(make_documents_df(spark, []), dictionaries).collect() == []
    )


def test_filtered_plan_evaluates_udf_once_without_shuffle(spark, dictionaries):
    accepted = identify_languages(
        make_documents_df(spark, [(1, "a")]), dictionaries
    ).filter("accepted")
    plan = get_executed_plan(accepted)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    correct = [
        row for row in held_out if row.accepted and row.lang_pred == labels[row.doc_id]
    ]
    assert len(correct) >= 0.97 * len(held_out)
