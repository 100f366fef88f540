"""Tests for backoff automaton scores against the smoothing formula applied to n-gram counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import queries
from rosterlake.llm.arrays import (
    lengths_to_offsets,
    pack_runs,
    pack_varints,
    unpack_runs,
    unpack_varints,
)
from rosterlake.llm.backoff_automaton import BackoffAutomaton, NGramTrie, Smoothing
from rosterlake.llm.language_model import score_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    prose,
    read_rows,
)


class ReferenceNgramModel:
    """Recursive reference model over n-gram counts. None is both the start and end token."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(ngram[n:] for ngram in ngrams for n in range(len(ngram)))
        self.tokens = len(ngrams)
        self.types = len({ngram[-1] for ngram in ngrams})

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [
            None,
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            None,
        ]
        return [
            tuple(tokens[max(0, n - self.order) : n]) for n in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (self.tokens + 0.1 * (self.types + 1))
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior = 4 * context_count**0.8
        return (
            (self.counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def figures(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.tokens,
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def weights(texts: list[str], train_size: int, order: int) -> list[np.ndarray]:
    """Train on the first ``train_size`` texts and return each text's token log10 probabilities."""
    trie = NGramTrie(pa.array(texts), order)
    counts = trie.counts(np.arange(len(texts)) < train_size)
    unigram_counts = counts[: trie.width]
    automaton = BackoffAutomaton(
        trie,
        counts,
        unigram_counts.sum(),
        np.count_nonzero(unigram_counts),
        Smoothing(),
    )
    return np.split(automaton.traverse(), trie.text_offsets[1:-1])


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abC", max_size=200).map(" ".join), min_size=2), st.integers(1, 5)
)
def test_traversal_matches_recursive_formula(texts, order):
    model = ReferenceNgramModel(texts[:2], order)
    actual = [log_probs.sum() for log_probs in weights(texts, 2, order)]
    assert actual == pytest.approx([model.figures(text)[-1] for text in texts])


@pytest.mark.parametrize("context", ["", "a", "a b", "c c", "unseen a", "b unseen"])
def test_next_token_probabilities_sum_to_one(context):
    train_texts = ["a b c a b", "b a b b", ""]
    continuations = [f"{context} {word}" for word in ("a", "b", "c", "unknown", "")]
    next_log_probs = [
        log_probs[len(context.split())]
        for log_probs in weights(train_texts + continuations, 3, 3)[3:]
    ]
    assert sum(10**log_prob for log_prob in next_log_probs) == pytest.approx(1)


def test_training_word_order_scores_higher_than_shuffled():
    *_, original, shuffled = weights(["a b c d"] * 6 + ["d b a c"], 5, 2)
    assert original.sum() > shuffled.sum() + 1


@pytest.mark.parametrize("order", [1, 3])
def test_edge_case_rows_across_multiple_blocks(spark, order):
    rows = [*EDGE_CASE_ROWS, *((doc_id, prose(doc_id % 9)) for doc_id in range(10, 40))]
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id and doc_id % 4], order
    )
    scores_df = score_documents(
        make_documents_df(spark, rows), "doc_id % 4 <> 0", order, block_bytes=3000
    )
    actual = sorted((str(row.doc_id), row[2:]) for row in scores_df.collect())
    expected = sorted((str(doc_id), model.figures(text)) for doc_id, text in rows)
    assert actual == [
        (doc_id, pytest.approx(metrics, rel=1e-9)) for doc_id, metrics in expected
    ]


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(make_documents_df(spark, [(1, "a b")]), "false").collect()
    assert tuple(row) == (1, False, 3, 0, 0, 0, 0)
    assert score_documents(make_documents_df(spark, [])).collect() == []


def test_sample_data_with_ten_percent_holdout(spark, sample_dir):
    texts = dict(read_rows(sample_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceNgramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], order=2
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert get_physical_plan(scores_df).count("Exchange") == 2
    actual = scores_df.collect()
    assert (
        len(actual) == len(texts)
        and {r.doc_id for r in actual if r.held_out} == held_out_ids
    )
    for row in actual:
        assert row[2:7] == pytest.approx(model.figures(texts[row.doc_id]), rel=1e-9)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1), min_size=1))
def test_integer_packing_round_trips(runs):
    numbers = np.array(sum(runs, []), np.uint64)
    lengths = np.array(list(map(len, runs)))
    assert (
        unpack_runs(pack_runs(numbers, lengths_to_offsets(lengths)), lengths) == numbers
    ).all()
    assert (
        unpack_varints(pack_varints(numbers, lengths_to_offsets(lengths))) == numbers
    ).all()
