"""Tests for base PII spans against reference regexes, and for the model on held-out sentences.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmart.llm import queries
from barmart.llm.pii.boosting import fit_calibration, fit_trees, margin, sigmoid
from barmart.llm.pii.examples import generate_synthetic_examples
from barmart.llm.pii.model import default_span_model, train_span_model
from barmart.llm.pii.redaction import find_personal_data
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    read_table_rows,
)
from tests.support import get_executed_plan, make_df, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "🦜 é ann.lee+x@mail.example.org.": "🦜 é [EMAIL].",
    "a@b.example+c@d.example": "[EMAIL][EMAIL]",
    "root@10.0.0.1 and 010.0.0.0255, not 10.0.0.256": "[EMAIL] and [IP], not 10.0.0.256",
    "4111 1111 1111 1111": "[CARD]",
    "5500000000000004 4111111111111111": "[CARD] [CARD]",
    "+1 (826) 555-4081 190.137.223.204": "[PHONE] [IP]",
    "You can call (212) 555-0187 today": "You can call [PHONE] today",
    "Telefon 03012345678": "Telefon [PHONE]",
    "my card 4111-1111-1111-1112, mistyped": "my card [CARD], mistyped",
    "SSN: 219-09-9999": "SSN: [SSN]",
    "IBAN DE00 1234 5678 9012 3456 78.": "IBAN [IBAN].",
    "was born on 1984-03-17 in town": "was born on [BIRTHDATE] in town",
    "write to ann [at] example [dot] org": "write to [EMAIL]",
    "from 2001:db8::8a2e:370:7334 today": "from [IP] today",
    f'token = "{"0a1b2c3d4e" * 4}"': 'token = "[SECRET]"',
}

NON_PII_TEXTS = [
    None,
    "",
    f"fixed in commit {'0a1b2c3d4e' * 4}",
    "order 4111111111111112 has shipped",
    "published 1984-03-17 at 10:25:31, ISBN 978-0-306-40615-7",
    "a total of 12 500 000 EUR in 2019 2020 2021",
    "Licensed under the Apache License, Version 2.0.",
    random_text(1, 500),
]


def passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


def reference_base_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 12 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_base_spans_match_reference_on_random_texts(spark, model):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 2,
        *" -..+@a(é🦜\n",
        "255",
        "256",
        ".1",
        "4111 1111 ",
        "+1 555",
        "x.y",
    ]
    texts = [
        *REDACTIONS,
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(400)),
    ]
    rows = find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    actual = [places(span for span in row.pii_spans if span.base) for row in rows]
    assert actual == [reference_base_spans(text) for text in texts]
    assert {
        kind for spans in actual[len(REDACTIONS) :] for kind, _, _ in spans
    } == PATTERNS.keys()


def test_redacts_only_pii_without_python_udfs_or_shuffles(spark, model):
    expected = [*REDACTIONS.items(), *((text, text) for text in NON_PII_TEXTS)] * 2
    documents = make_documents_df(spark, [(None, text) for text, _ in expected])
    result = find_personal_data(documents.withColumn("redacted", F.lit(0)), model)
    rows = collect_and_check_passthrough(result)
    assert [(row["text"], row["redacted"]) for row in rows] == expected
    assert not re.search("Python|Pandas|MapInArrow|Exchange", get_executed_plan(result))


def test_very_long_words_numbers_and_lists_take_linear_time(spark, model):
    pathological_texts = [
        "a" * 300_000 + " @ 1 [at]",
        "1" * 300_000,
        "+1" + "(" * 300_000,
    ]
    expected = [
        *((text, text) for text in pathological_texts),
        ("a@b" + ".c" * 100_000, "[EMAIL]"),
        ("é a@b.example " * 20_000, "é [EMAIL] " * 20_000),
    ]
    result = find_personal_data(
        make_documents_df(spark, [(0, text) for text, _ in expected]), model
    )
    assert collect_sorted_rows(result, "text", "redacted") == sorted(expected)


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out = generate_synthetic_examples(spark, 8000).subtract(
        generate_synthetic_examples(spark)
    )
    num_correct = num_predicted = num_missed = 0
    for row in find_personal_data(held_out, model).collect():
        true_spans = set(places(row.spans))
        detected_spans = set(places(row.pii_spans))
        model_spans = set(places(span for span in row.pii_spans if not span.base))
        num_correct += len(model_spans & true_spans)
        num_predicted += len(model_spans)
        num_missed += len(true_spans - detected_spans)
    assert (
        num_correct > 500
        and num_correct >= 0.95 * num_predicted
        and num_correct >= 0.95 * (num_correct + num_missed)
    )


def test_trees_learn_feature_interaction_and_score_in_sql(spark):
    features = np.array(
        [(a, b, c) for a in range(6) for b in range(6) for c in range(2)]
    )
    labels = (features[:, 0] > 3) != (features[:, 1] > 1)
    trees = fit_trees(features, labels, np.full(len(features), 5), 10)
    df = make_df(
        spark,
        "features array<int>, label boolean",
        zip(features.tolist(), labels.tolist()),
    )
    assert df.where((margin(trees, F.col("features")) > 0) != F.col("label")).isEmpty()


def test_calibration_recovers_slope_and_intercept():
    margins = np.repeat(np.linspace(-4, 4, 17), 2)
    labels = np.tile([True, False], 17)
    probabilities = sigmoid(0.5 * margins - 1)
    coefficients = fit_calibration(
        margins, labels, 10_000 * np.where(labels, probabilities, 1 - probabilities)
    )
    assert coefficients == pytest.approx((0.5, -1), abs=0.001)


def test_handles_empty_input_and_rejects_empty_training_set(spark, model):
    assert find_personal_data(make_documents_df(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="too few candidate spans"):
        train_span_model(generate_synthetic_examples(spark, 0))


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    results = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for document in read_table_rows(sample_dir, "documents"):
        result, base_spans = results[document["doc_id"]], reference_base_spans(
            document["text"]
        )
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert result[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in PATTERNS
        )
        assert [
            span for span in result.spans.split(",") if span in formatted_spans
        ] == formatted_spans
        assert re.search("[0-9@]", document["text"]) or not result.spans
