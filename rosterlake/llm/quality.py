"""A weakly supervised quality classifier that needs no human labels.

Overlapping labelling functions vote on each document. A label model estimates their accuracies on
the full corpus and converts the votes into probabilistic labels. These train a linear scorer on
hashed features, which also generalises to documents where the functions abstain or disagree.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.sql import ddl, aliased_columns
from rosterlake.llm.label_model import fit_label_model, sigmoid
from rosterlake.llm.text_signals import (
    SIGNALS,
    TextBatch,
    feature_lists,
    signal_structs,
)
from rosterlake.llm.workers import map_texts
from rosterlake.sources.scratch import materialize

GOOD, JUNK = 1, -1
# Maps each labelling function to its vote and the SQL predicate on text signals that triggers it.
LABELLING_FUNCTIONS = {
    "few_plain_words": (JUNK, "words >= 10 AND plain < 0.6"),
    "many_non_words": (JUNK, "words >= 10 AND letterless > 0.3"),
    "decorations": (JUNK, "words >= 5 AND decorated > 0.25"),
    "shouting": (JUNK, "words >= 10 AND shouted > 0.5"),
    "no_function_words": (JUNK, "words >= 40 AND function < 0.05"),
    "no_sentences": (JUNK, "words >= 80 AND sentence_end < 0.01"),
    "one_word_dominates": (JUNK, "words >= 20 AND commonest > 0.3"),
    "stutter": (JUNK, "words >= 10 AND echo > 0.3"),
    "tiny_vocabulary": (
        JUNK,
        "words >= 20 AND words * (1 - repeated_word) < pow(words, 0.7)",
    ),
    "repeated_phrases": (JUNK, "repeated_phrase > 0.45"),
    "repeated_lines": (JUNK, "repeated_line > 0.5"),
    "plain_words": (
        GOOD,
        "plain > 0.8 AND shouted < 0.2 AND repeated_phrase + echo < 0.45",
    ),
    "has_grammar": (
        GOOD,
        "function > 0.1 AND decorated < 0.1 AND repeated_phrase + echo < 0.45",
    ),
    "has_sentences": (
        GOOD,
        "sentence_end > 0.02 AND decorated < 0.1 AND repeated_word < 0.6",
    ),
}
SAMPLE_DOCUMENTS = 10_000
SAMPLE_WORDS = 4_000_000
DIMENSIONS = 2**18
THRESHOLD = 0.5

_L2_PENALTY = 1e-4
_STEPS, _STEP_SIZE, _MOMENTUM = 150, 0.5, 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model on hashed features, with the labelling function accuracies used to fit it."""

    weights: np.ndarray
    bias: float
    accuracies: Mapping[str, float]

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is high quality, or 0 if it is null or blank."""
        return map_texts(spark, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_ids, columns, values = TextBatch(texts).features(len(self.weights))
        logits = self.bias + np.bincount(
            text_ids, self.weights[columns] * values, len(texts)
        )
        return pa.array(
            np.where(np.bincount(text_ids, minlength=len(texts)), sigmoid(logits), 0.0)
        )


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, tuple[int, str]] = LABELLING_FUNCTIONS,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_words: int = SAMPLE_WORDS,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the label model on all documents and the scorer on a bounded sample.

    Distinct texts are sampled in ascending hash order until ``sample_documents`` or
    ``sample_words`` is reached, so the sample is deduplicated and independent of row order. If the
    training data contains no words, the model scores every non-blank text 0.5.
    """
    signals = map_texts(
        docs.sparkSession, signal_structs, ddl(dict.fromkeys(SIGNALS, "double"))
    )
    vote_exprs = ", ".join(
        f"if({condition}, {vote}Y, 0Y)" for vote, condition in labellers.values()
    )
    doc_votes = materialize(
        docs.select(
            *aliased_columns(text_hash="xxhash64(text)"), signals.alias("signals")
        )
        .select("text_hash", "signals.*")
        .selectExpr("text_hash", "words", f"array({vote_exprs}) AS votes")
    )
    vote_patterns = doc_votes.groupBy("votes").count().orderBy("votes").toArrow()
    label_model = fit_label_model(
        _build_vote_matrix(vote_patterns, labellers), vote_patterns["count"].to_numpy()
    )

    sample = _sample_training_data(
        docs, doc_votes, sample_documents, sample_words, dimensions
    )
    labels = label_model.posterior(_build_vote_matrix(sample, labellers))
    weights, bias = _fit_scorer(sample, labels, dimensions)
    return QualityModel(
        weights, bias, dict(zip(labellers, label_model.accuracies.tolist()))
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``quality_score`` (0 to 1) and ``keep`` flag.

    If no model is given, one is fitted on ``docs``. The threshold is inclusive. Null or blank texts
    score 0. Duplicate rows are scored separately, empty input produces empty output, and other
    columns are ignored.
    """
    score = (model or fit_quality_model(docs)).score(docs.sparkSession)
    scored = docs.select("doc_id", score.alias("quality_score"))
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows :func:`classify_quality` keeps, with all columns and without a shuffle."""
    return docs.filter(
        (model or fit_quality_model(docs)).score(docs.sparkSession) >= threshold
    )


def _build_vote_matrix(table: pa.Table, labellers: Mapping) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(labellers))
    )


def _sample_training_data(
    docs: DataFrame,
    doc_votes: DataFrame,
    max_documents: int,
    max_words: int,
    dimensions: int,
) -> pa.Table:
    """Sample texts and collect their ``votes`` and sparse feature ``columns`` and ``values``."""
    candidates = (
        doc_votes.filter("words > 0")
        .distinct()
        .orderBy("text_hash")
        .limit(max_documents)
    )
    running_totals = candidates.selectExpr(
        "*", "sum(words) OVER (ORDER BY text_hash) - words AS before"
    )
    texts = (
        docs.selectExpr("xxhash64(text) AS text_hash", "text")
        .join(
            F.broadcast(running_totals.filter(F.col("before") < max_words)), "text_hash"
        )
        .select("text_hash", "votes", "text")
        .distinct()
    )
    features = map_texts(
        docs.sparkSession,
        partial(feature_lists, dimensions=dimensions),
        "columns array<int>, values array<float>",
    )
    examples = texts.select("text_hash", "votes", features.alias("features"))
    return (
        examples.select("text_hash", "votes", "features.*")
        .toArrow()
        .sort_by("text_hash")
    )


def _fit_scorer(
    sample: pa.Table, labels: np.ndarray, dimensions: int
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression on soft labels by gradient descent with momentum."""
    column_lists = sample["columns"].combine_chunks()
    offsets = column_lists.offsets.to_numpy()
    columns = column_lists.flatten().to_numpy().astype(np.intp)
    values = sample["values"].combine_chunks().flatten().to_numpy()
    # The bias is stored as the last weight.
    weights = np.zeros(dimensions + 1)
    velocity = np.zeros(dimensions + 1)
    for _ in range(_STEPS if len(labels) else 0):
        logits = weights[-1] + np.add.reduceat(weights[columns] * values, offsets[:-1])
        errors = (sigmoid(logits) - labels) / len(labels)
        gradient_terms = np.repeat(errors, np.diff(offsets)) * values
        gradient = (
            np.bincount(columns, gradient_terms, len(weights)) + _L2_PENALTY * weights
        )
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return weights[:-1].astype(np.float32), float(weights[-1])
