"""Tests for the label model on simulated votes and the classifier on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm.label_model import fit_label_model
from rosterlake.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from rosterlake.llm.queries import quality_scores, read_table
from rosterlake.llm.text_signals import TextBatch
from tests.builders import count_values
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    prose,
    read_rows,
)

# Synthetic corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = [
    lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    lambda text: " | ".join(word for word in text.split() if len(word) > 4),
    lambda text: " ".join(f"{word}$$$" for word in text.split()),
    lambda text: f"{text.split()[1]} " * 90,
    lambda text: f"{text[:70]}.\n" * 30,
]


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_quality_model(read_table(spark, str(data_root / "sf0.01"), "documents"))


def assert_agrees_with_labels(scored_df, data_dir: str) -> None:
    keep_by_id = dict(scored_df.select("doc_id", "keep").collect())
    labels = read_rows(data_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter((label, keep_by_id[doc_id]) for doc_id, label in labels)
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    y_true = rng.choice([1, -1], (40_000, 1), p=[0.7, 0.3])
    votes = y_true * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    model_pred = label_model.posterior(votes) > 0.5
    majority_pred = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_pred == (y_true.T > 0))
        > np.mean(majority_pred == (y_true.T > 0)) + 0.03
    )


def test_signals_do_not_cross_document_boundaries():
    signals = TextBatch(
        pa.array(["a b c d\na b c d", "", "d d WOW!! | the end."])
    ).signals()
    actual = [{name: v[n] for name, v in signals.items() if v[n]} for n in range(3)]
    first_doc_counts = {"plain": 8, "function": 2, "commonest": 1, "repeated_phrase": 1}
    first_doc_counts |= {"repeated_word": 4, "repeated_line": 4}
    last_doc_counts = {
        "plain": 4,
        "letterless": 1,
        "decorated": 2,
        "shouted": 1,
        "function": 1,
    }
    last_doc_counts |= {
        "sentence_end": 1,
        "commonest": 1,
        "echo": 1,
        "repeated_word": 1,
    }
    assert actual == [
        {"words": 8} | {name: count / 8 for name, count in first_doc_counts.items()},
        {},
        {"words": 6} | {name: count / 6 for name, count in last_doc_counts.items()},
    ]


def test_sample_predictions_match_labels(spark, sample_dir):
    assert_agrees_with_labels(quality_scores(spark, sample_dir), sample_dir)


def test_model_generalizes_to_another_corpus(spark, data_root, model):
    data_dir = str(data_root / "sf0.1")
    scored_df = classify_quality(read_table(spark, data_dir, "documents"), model)
    assert_agrees_with_labels(scored_df, data_dir)


def test_bounded_sample_is_independent_of_row_order(spark):
    corrupted_rows = [(-n, TEXT_CORRUPTIONS[n % 5](prose(n))) for n in range(1, 60)]
    docs_df = make_documents_df(
        spark,
        [
            *((n, prose(n)) for n in range(200)),
            *corrupted_rows,
            *corrupted_rows[:1] * 130,
        ],
    )
    first_model, second_model = (
        fit_quality_model(df, sample_words=15_000)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert (first_model.weights == second_model.weights).all()
    assert count_values(drop_low_quality(docs_df, first_model), "doc_id") == Counter(
        range(200)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, [(n, prose(n, 10 * n)) for n in range(1, 40)])
        ).count()
        == 39
    )


def transliterate(text: str, first_letter: str, punctuation_map: dict[str, str]) -> str:
    """Map synthetic text to another script, including its spacing and punctuation."""
    mapped_text = "".join(
        chr(ord(first_letter) + ord(c) % 26) if c.isalpha() else c for c in text
    )
    return mapped_text.translate(str.maketrans(punctuation_map))


def test_keeps_non_latin_prose_and_drops_corrupted_copies(spark, model):
    scripts = {
        "а": {},
        "ا": {".": "۔"},
        "क": {".": "।"},
        "一": {".": "。", ",": "，", " ": ""},
    }
    texts = [
        transliterate(
            prose(seed, 300).replace(" and", ", and"), first_letter, punctuation_map
        )
        for first_letter, punctuation_map in scripts.items()
        for seed in range(5)
    ]
    corrupted_rows = [(-1, TEXT_CORRUPTIONS[-1](text)) for text in texts]
    filtered_df = drop_low_quality(
        make_documents_df(spark, [*enumerate(texts), *corrupted_rows]), model
    )
    assert count_values(filtered_df, "doc_id") == Counter(range(len(texts)))


def test_handles_edge_case_rows(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_rows = classify_quality(docs_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert Counter(r.doc_id for r in scored_rows if r.quality_score == 0) == Counter(
        [1, 2, 3, None]
    )

    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert count_values(filtered_df, "doc_id") >= Counter([6, 7, 7, 7, None, None])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_corpus(spark, rows):
    assert count_values(classify_quality(make_documents_df(spark, rows))) == {
        (i, 0, False): 1 for i, _ in rows
    }
