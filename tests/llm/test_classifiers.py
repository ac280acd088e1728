"""Tests for the language and toxicity classifiers: held-out accuracy, edge cases and training math."""

import math
import tracemalloc

import numpy as np
import pytest

from panelcast.llm.language import LanguageModel, fit_language_model, with_language
from panelcast.llm.queries import identify_languages, score_toxicity
from panelcast.llm.sampling import collect_stratified_sample
from panelcast.llm.tables import read_corpus_table
from panelcast.llm.toxicity import FtrlOptimizer, fit_toxicity_model, with_toxicity
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    random_words,
    collect_sorted_rows,
)

LANGUAGES_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    ground_truth = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    result = (
        identify_languages(spark, medium_dir).join(ground_truth, "doc_id").toPandas()
    )
    held_out = result[result.held_out]
    assert len(result) == ground_truth.count() and result.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_language_id_handles_edge_cases_and_uses_full_text(spark):
    examples = [
        (1, "aba abba baab " * 20, "ab"),
        (2, "юя яюя юю " * 20, "yu"),
        (3, None, "zz"),
        (4, "aba", None),
    ]
    model = fit_language_model(make_df(spark, examples, LANGUAGES_SCHEMA), updates=100)
    mixed_language_text = "aba abba " * 500 + "юя яюя " * 200_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, mixed_language_text),
        (None, "abba"),
        (21, "юя"),
        (21, "юя"),
    ]
    result = with_language(make_df(spark, rows), model)
    predictions = {
        doc_id: (lang, score)
        for doc_id, lang, score in collect_sorted_rows(
            result, "doc_id", "lang_pred", "score"
        )
    }
    assert [predictions[doc_id] for doc_id in (0, 1, 2, 4)] == [("und", 0.0)] * 4
    assert [predictions[doc_id][0] for doc_id in (20, None, 21)] == ["yu", "ab", "yu"]
    assert predictions[3][0] in model.languages and predictions[5][0] in model.languages
    assert collect_sorted_rows(result, "count") == [("extra",)] * len(rows)


def test_classifiers_handle_empty_training_set_and_empty_input(spark):
    empty_df = make_df(spark, [], LANGUAGES_SCHEMA)
    single_row_df = make_df(spark, [(1, "some text")])
    language_model = fit_language_model(empty_df)
    toxicity_model = fit_toxicity_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        with_language(single_row_df, language_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_sorted_rows(
        with_toxicity(single_row_df, toxicity_model), "score", "predicted"
    ) == [(0.5, 0)]
    assert (
        collect_sorted_rows(with_language(empty_df, language_model))
        == collect_sorted_rows(with_toxicity(empty_df, toxicity_model))
        == []
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = [rng.normal(size=shape) for shape in ((3, 256, 4), (4, 2), (2,))]
    model = LanguageModel(["a", "b"], 6, *weights)
    windows = rng.integers(97, 110, (model.reach, 5))
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss() -> float:
        logits = model.window_logits(windows)
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(5), labels]
        )

    for weight, gradient in zip(weights, model.gradients(windows, labels)):
        initial_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weight.shape)
        weight += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    rows = [(n, f"text {n}", "common") for n in range(2000)] + [
        (n, "one copy", "common") for n in range(500)
    ]
    examples = make_df(spark, [*rows, (1, "rare text", "rare")], LANGUAGES_SCHEMA)
    sample = collect_stratified_sample(examples, "lang", 100, 10**6)
    assert 20 < len(sample) <= 100 and "rare text" in sample["text"].to_pylist()
    assert sample.equals(
        collect_stratified_sample(examples.repartition(7), "lang", 100, 10**6)
    )
    assert (
        sum(
            map(
                len,
                collect_stratified_sample(examples, "lang", 1000, 200)[
                    "text"
                ].to_pylist()[:-1],
            )
        )
        < 200
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    result = (
        score_toxicity(spark, large_dir)
        .join(read_corpus_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.7)).all()
    )
    positive_rate = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.8 and positive_rate[0] <= 0.01


def test_toxicity_uses_bigrams_skip_grams_and_full_text(spark):
    # Synthetic toxic terms: the unigram "grue", the ordered bigram "zorb nak" and the skip-gram "flim _ flam".
    toxic = ["grue", "zorb nak", "flim {} flam"]
    clean = ["gru", "nak zorb", "flam {} flim"]
    phrases = [(toxic if n % 2 else clean)[n % 3].format(f"x{n}") for n in range(600)]
    examples = [
        (n, " ".join([*random_words(9, n, 300), phrase]))
        for n, phrase in enumerate(phrases)
    ]
    labels = [(n, n % 2) for n in range(600)] + [(None, 1), (7000, 1), (2, None)]
    model = fit_toxicity_model(
        make_df(spark, examples), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert len(model.weights) < 100

    long_text = " ".join(random_words(500_000, 0, 300))
    toxic_texts = ["«GRUE»!", "well,zorb\nnak", "flim new flam", long_text + " grue"]
    clean_texts = ["nak zorb", "flam new flim", long_text, *EDGE_CASE_TEXTS]
    rows = [(1, text) for text in toxic_texts] + [(0, text) for text in clean_texts]
    result = collect_sorted_rows(
        with_toxicity(make_df(spark, [*rows, (None, None)]), model),
        "doc_id",
        "predicted",
        "score",
    )
    assert len(result) == len(rows) + 1
    assert all(
        predicted == (expected or 0) and 0 <= score <= 1
        for expected, predicted, score in result
    )


def test_ftrl_updates_match_hand_computed_values():
    optimizer = FtrlOptimizer(np.array([0.2, 0.2, 0.6]), l2=1.0, alpha=0.5)
    optimizer.learn(np.array([0, 2]), np.ones(2), True)
    # The gradient -0.5 exceeds only the first L1 threshold, giving a weight of 0.3 / ((1 + 0.5) / 0.5 + 1).
    assert optimizer.weights() == pytest.approx([0.075, 0, 0])
    optimizer.learn(np.array([0]), np.ones(1), True)
    gradient = 1 / (1 + math.exp(-0.075)) - 1
    gradient_norm = math.hypot(0.5, gradient)
    z = -0.5 + gradient - (gradient_norm - 0.5) / 0.5 * 0.075
    assert optimizer.weights()[0] == pytest.approx(
        (-z - 0.2) / ((1 + gradient_norm) / 0.5 + 1)
    )


@pytest.mark.parametrize("label", ["lang", "toxic"])
def test_fitting_uses_little_driver_memory(spark, label):
    # The texts are synthetic.
    words = np.random.default_rng(6).integers(2000, size=(200, 400)).astype(str)
    documents = make_df(
        spark,
        [(n, " ".join(text), "ab"[n % 2]) for n, text in enumerate(words)],
        LANGUAGES_SCHEMA,
    )
    labels = make_df(spark, [(n, n % 2) for n in range(len(words))], LABELS_SCHEMA)
    fit, inputs = (
        (fit_language_model, [documents])
        if label == "lang"
        else (fit_toxicity_model, [documents, labels])
    )
    first_model = fit(*inputs, updates=5)
    tracemalloc.start()
    second_model = fit(*inputs, updates=5)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 << 20
    np.testing.assert_equal(vars(second_model), vars(first_model))
