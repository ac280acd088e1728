"""Test that the Katz backoff model matches a recursive reference, is normalised and predicts held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelcast.llm.katz import fit_katz_model, good_turing_discounts, score_documents
from panelcast.llm.queries import score_fluency
from panelcast.llm.tables import read_corpus_table
from tests.llm.made_up import EDGE_CASE_TEXTS, make_df, collect_sorted_rows, split_words


def _tokenize(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), ""]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        for *context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.after[tuple(context[start:])][word] += 1
        for context_length in range(order):
            counters = [
                word_counts
                for context, word_counts in self.after.items()
                if len(context) == context_length
            ]
            count_of_counts = Counter(
                count for word_counts in counters for count in word_counts.values()
            )
            self.discounts[context_length] = good_turing_discounts(
                np.array([count_of_counts[count] for count in range(1, 7)])
            )

    def grams(self, text: str | None) -> list[tuple]:
        padded = [""] * (self.order - 1) + _tokenize(text)
        return list(zip(*(padded[start:] for start in range(self.order))))

    def probability(self, context: tuple, word: str) -> float:
        if context not in self.after:
            return self.probability(context[1:], word)
        counts = self.after[context]
        discounted = {
            token: count - self.discounts[len(context)].take(count, mode="clip")
            for token, count in counts.items()
        }
        total = counts.total() + (discounted == counts)
        if word in discounted:
            return discounted[word] / total
        backoff_mass = 1 - sum(discounted.values()) / total
        if not context:
            return backoff_mass
        unseen_mass = 1 - sum(
            self.probability(context[1:], token) for token in discounted
        )
        return backoff_mass / unseen_mass * self.probability(context[1:], word)

    def score(self, text: str | None) -> float:
        ngram_counts = Counter(self.grams(text))
        return sum(
            count * math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram, count in ngram_counts.items()
        )


def _generate_zipf_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"Word{rank}" for rank in range(1, 400)]
    return [
        " ".join(rng.choices(words, [rank**-1.5 for rank in range(1, 400)], k=25))
        for _ in range(count)
    ]


def test_discounts_match_hand_computed_values():
    # With 6 * n6 / n1 = 0.24, a count of 1 is discounted to (2 * 0.4 - 0.24) / (1 - 0.24).
    discounts = good_turing_discounts(np.array([100, 40, 20, 11, 6, 4]))
    assert (
        len(discounts) == 7
        and discounts[1] == pytest.approx(1 - 0.56 / 0.76)
        and discounts[-1] == 0
    )
    assert good_turing_discounts(np.array([3, 0, 0, 0, 0, 0])).tolist() == [0, 0.5, 0]


def test_reference_model_is_normalised():
    model = ReferenceKatzModel([*_generate_zipf_texts(60, 0), *["fixed phrase"] * 9], 3)
    for context in [
        ("", ""),
        ("word1", "word1"),
        ("", "fixed"),
        ("new", "word2"),
        ("new", "new"),
    ]:
        total = sum(
            model.probability(context, word) for word in [*model.after[()], "unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    ("order", "options"),
    [(2, {}), (3, {"tokens_per_part": 20, "broadcast_words": 10}), (4, {})],
)
def test_scores_match_reference_model(spark, cluster_routes, order, options):
    train_texts = [
        *_generate_zipf_texts(120, 0),
        *["fixed phrase"] * 9,
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *train_texts[::10],
        *_generate_zipf_texts(8, 1),
        *EDGE_CASE_TEXTS,
        "fixed fixed never seen phrase",
        "word1 word2 " * 400_000,
    ]
    model = fit_katz_model(
        make_df(spark, [*enumerate(train_texts), (0, train_texts[0]), (None, "no id")]),
        order,
        **options,
    )
    scores = (
        score_documents(make_df(spark, [*enumerate(texts), (1, texts[1])]), model)
        .toPandas()
        .sort_values("doc_id")
    )
    reference = ReferenceKatzModel(train_texts, order)
    np.testing.assert_allclose(
        scores.score, [reference.score(text) for text in texts], rtol=1e-9
    )
    assert scores.n_tokens.tolist() == [len(_tokenize(text)) for text in texts]
    assert scores.n_known.tolist() == [
        sum(token in reference.after[()] for token in _tokenize(text)) for text in texts
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_katz_model(make_df(spark, []))
    assert collect_sorted_rows(
        score_documents(make_df(spark, [(1, "two words")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert collect_sorted_rows(score_documents(make_df(spark, []), model)) == []


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    result = (
        score_fluency(spark, medium_dir)
        .join(read_corpus_table(spark, medium_dir, "documents"), "doc_id")
        .toPandas()
    )
    counts = Counter(
        token for text in result.text[~result.held_out] for token in _tokenize(text)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    baseline = [
        sum(math.log10((counts[token] + 0.5) / total) for token in _tokenize(text))
        for text in result.text
    ]
    np.testing.assert_allclose(result.base_score, baseline, rtol=1e-10)
    assert set(result.train_tokens) == {counts.total()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )
