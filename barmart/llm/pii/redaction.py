"""Detection and redaction of PII spans in documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmart.llm.frames import let
from barmart.llm.pii.arrays import (
    SubstringFn,
    nested_literal,
    prefix_scan,
    with_fast_substring,
)
from barmart.llm.pii.candidates import KINDS, is_valid_base_span, find_candidate_spans
from barmart.llm.pii.model import SpanModel


def find_personal_data(
    documents: DataFrame, model: SpanModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted``, the text with each span replaced by ``[KIND]``.

    Each span has ``kind``, ``start`` and an exclusive ``end`` in code points, a ``base`` flag and a
    ``probability``. Base spans are well-formed email addresses, IPv4 addresses, card numbers and
    international phone numbers; they are always included, with probability 1. Other candidates are
    included if the model's probability meets the threshold for their kind and they are not nested
    in another span. Spans are sorted by start, then by the order of ``KINDS``. Overlapping spans
    are replaced by a single placeholder with the kind of the first span.

    A null or empty text has no spans and is left unchanged. Each row is processed independently.
    """
    text = F.col(text_column)
    with_spans = documents.withColumn("pii_spans", _detect_spans(text, model))
    return with_spans.withColumn("redacted", _redact_spans(text, F.col("pii_spans")))


def _detect_spans(text: Column, model: SpanModel) -> Column:
    thresholds = nested_literal(model.thresholds, "map<string,double>")

    def score_candidate(candidate: Column) -> Column:
        probability = F.when(
            candidate["base"], is_valid_base_span(candidate).cast("double")
        ).otherwise(model.probability(candidate))
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "base")
        )
        return F.struct(*fields, probability.alias("probability"))

    def meets_threshold(span: Column) -> Column:
        return span["probability"] >= F.when(span["base"], 1).otherwise(
            thresholds[span["kind"]]
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
            )

        return let(_running_max_end(spans), filter_spans)

    def get_kind_rank(span: Column) -> Column:
        return F.array_position(F.lit(list(KINDS)), span["kind"])

    selected = F.filter(
        F.transform(find_candidate_spans(text), score_candidate), meets_threshold
    )
    sorted_spans = _sort_array_by(
        selected, lambda s: (s["start"], -s["end"], ~s["base"], -s["probability"])
    )
    return _sort_array_by(
        let(sorted_spans, drop_nested_spans),
        lambda span: (span["start"], get_kind_rank(span)),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted(substring: SubstringFn, max_ends: Column) -> Column:
        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = substring(max_ends[i], span["start"])
            return F.when(span["start"] >= max_ends[i], F.concat(gap, placeholder))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_placeholder), ""), suffix
        )

    redacted = with_fast_substring(
        text,
        lambda substring: let(
            _running_max_end(spans), lambda ends: build_redacted(substring, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans before each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), lambda a, b: F.greatest(a, b))


def _sort_array_by(
    values: Column, key_fn: Callable[[Column], tuple[Column, ...]]
) -> Column:
    def add_sort_keys(value: Column) -> Column:
        key_fields = (key.alias(f"key{i}") for i, key in enumerate(key_fn(value)))
        return F.struct(*key_fields, value.alias("value"))

    return F.sort_array(F.transform(values, add_sort_keys))["value"]
