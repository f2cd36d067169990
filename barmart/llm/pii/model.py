"""Training for the classifier that decides which candidate spans are PII."""

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmart.llm.pii.boosting import Tree, fit_calibration, fit_trees, margin, sigmoid
from barmart.llm.pii.candidates import KINDS, features, find_candidate_spans
from barmart.llm.pii.examples import generate_synthetic_examples
from barmart.runtime import materialized

_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with logistic calibration and a probability threshold for each kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, span: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII of its kind."""
        log_odds = self.slope * margin(self.trees, features(span)) + self.intercept
        return 1 / (1 + F.exp(-log_odds))


@functools.cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Train a model on the synthetic examples, cached per session as they are deterministic."""
    return train_span_model(generate_synthetic_examples(spark))


def train_span_model(
    examples: DataFrame,
    max_training_rows: int = 20_000,
    num_trees: int = 80,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Train a span classifier on examples with ``text`` and ground-truth ``spans``.

    A candidate is labelled positive if its ``kind``, ``start`` and ``end`` match a ground-truth
    span. The trees are fitted on candidates from 75% of the texts, hash-sampled down to at most
    ``max_training_rows`` distinct rows. All candidates from the held-out 25% are used to calibrate
    the probabilities and tune each kind's threshold, with a false negative costing
    ``recall_weight`` times as much as a false positive. Both splits must contain candidates.
    """
    span = F.col("span")

    def is_exact_match(true_span: Column) -> Column:
        same_offsets = (true_span["start"] == span["start"]) & (
            true_span["end"] == span["end"]
        )
        return same_offsets & (true_span["kind"] == span["kind"])

    candidates = (
        examples.select(
            "text",
            "spans",
            F.explode(find_candidate_spans(F.col("text"))).alias("span"),
        )
        .filter(~span["base"])
        .select(
            (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held_out"),
            span["kind"].alias("kind"),
            features(span).alias("features"),
            F.coalesce(F.exists("spans", is_exact_match), F.lit(False)).alias("label"),
        )
    )
    with materialized(candidates) as dataset:
        train_counts = (
            dataset.filter("NOT held_out").groupBy("features", "label").count()
        )
        train_sample = train_counts.orderBy(F.xxhash64("features", "label")).limit(
            max_training_rows
        )
        trees = fit_trees(*_collect_as_arrays(train_sample), num_trees)
        rounded_margin = F.round(margin(trees, F.col("features")), 1).alias("margin")
        scored = dataset.filter("held_out").select("kind", rounded_margin, "label")
        kinds, margins, labels, counts = _collect_as_arrays(
            scored.groupBy(scored.columns).count()
        )

    slope, intercept = fit_calibration(margins, labels, counts)
    predictions = sigmoid(slope * margins + intercept) >= _THRESHOLDS[:, None]
    costs = counts * np.where(labels, recall_weight * ~predictions, predictions)
    thresholds = {
        kind: _select_min_cost_threshold(costs[:, kinds == kind].sum(axis=1))
        for kind in KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _select_min_cost_threshold(costs: np.ndarray) -> float:
    """Return the threshold with the lowest cost, taking the middle one if several are tied."""
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _collect_as_arrays(bounded_df: DataFrame) -> list[np.ndarray]:
    rows = sorted(bounded_df.collect())
    if not rows:
        raise ValueError(
            "the examples have too few candidate spans to fit and to calibrate"
        )
    return [np.array(column) for column in zip(*rows)]
