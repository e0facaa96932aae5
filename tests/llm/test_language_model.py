"""Tests for the automaton-based n-gram language model against a recursive reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from planwright.llm import census
from planwright.llm.language_model import Smoothing, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import collect_sorted

END_TOKEN = b""


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.size = sum(self.words.values())

    def grams(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.size + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        pseudocount = Smoothing().strength * max(context_count, 1) ** Smoothing().growth
        return (self.counts[ngram] + pseudocount * self.chance(ngram[1:])) / (
            context_count + pseudocount
        )

    def describe(self, text):
        ngrams = self.grams(text)
        unigram_score, score = (
            sum(math.log10(self.chance(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            self.size,
            unigram_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(census, "KEYS_PER_SHARD", 5000)
    rows = [
        (doc_id, generate_text(doc_id % 25, 40 + doc_id)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    train_ids = {doc_id for doc_id, _ in rows if doc_id is not None and doc_id % 4}
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id in train_ids], order
    )
    scored_rows = collect_sorted(
        score_documents(documents(spark, rows), col("doc_id") % 4 != 0, order)
    )
    assert len(scored_rows) == len(rows)
    for doc_id, held_out, *metrics in scored_rows:
        assert held_out == (doc_id not in train_ids)
        assert metrics == pytest.approx(model.describe(dict(rows)[doc_id]))


@pytest.mark.parametrize(
    "history",
    [(END_TOKEN,), (END_TOKEN, b"a"), (b"a", b"b"), (b"c", b"a"), (b"never", b"seen")],
)
def test_reference_model_probabilities_sum_to_one(history):
    model = ReferenceModel(["a b a b c", "a c", ""], order=3)
    assert sum(
        model.chance((*history, word)) for word in [*model.words, b"unknown"]
    ) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(documents(spark, [(1, "a b")]), lit(False), order=2)
    assert collect_sorted(scored_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_empty_input_returns_no_scores(spark):
    assert collect_sorted(score_documents(documents(spark, []), lit(True))) == []
