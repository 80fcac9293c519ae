"""Tests for language identification, using three synthetic languages."""

import re

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_shuffles
from tillcast.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    subword_buckets,
)

# Imbalanced classes: one language dominates and one is rare.
LANGUAGES = ["aa"] * 700 + ["bb"] * 100 + ["cc"] * 15


@pytest.fixture(scope="module")
def training(spark):
    rows = [(n, generate_text(80, n, lang), lang) for n, lang in enumerate(LANGUAGES)]
    return with_conflicting_columns(
        corpus(spark, rows + EDGE_CASE_ROWS), "label", "turn", "rate"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, per_language=60)


def test_subwords_do_not_cross_word_boundaries():
    assert len(subword_buckets("ab")) == 3 + 2 + 1
    assert sorted(subword_buckets("One,  two3")) == sorted(
        [*subword_buckets("two"), *subword_buckets("one")]
    )


def test_prediction_matches_softmax_of_mean_subword_embedding(model):
    def hash_to_bucket(subword: str) -> int:
        hash_value = 0
        for character in subword:
            hash_value = hash_value * 0x01000193 + (
                1 if character == " " else ord(character) + 1
            )
        return hash_value * 0x9E3779B1 % 2**32 >> 15

    for text in "Kaö", "Mi-eau 7 Ber", generate_text(5000, 1, "cc"):
        words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        buckets = [
            hash_to_bucket(word[i : i + n])
            for word in words
            for n in (2, 3, 4)
            for i in range(len(word) - n + 1)
        ]
        logits = model.embeddings[buckets].mean(axis=0, dtype=float) @ model.output
        odds = np.exp(
            (logits - logits.max())
            * model.sharpness
            * len(buckets) ** model.length_power
        )
        assert model.judge(text, 0.5)[:2] == (
            model.languages[odds.argmax()],
            pytest.approx(1 / odds.sum(), rel=1e-4),
        )


def test_identifies_unseen_texts_with_calibrated_scores(model):
    def evaluate(num_words: int) -> np.ndarray:
        predictions = [
            (lang, model.judge(generate_text(num_words, 5000 + n, lang), 0.5))
            for n in range(100)
            for lang in SYLLABLES
        ]
        return np.array(
            [
                (lang == lang_pred, score, rejected)
                for lang, (lang_pred, score, rejected) in predictions
            ]
        ).mean(axis=0)

    assert evaluate(30) == pytest.approx([1, 1, 0], abs=0.02)
    accuracy, confidence, _ = evaluate(1)
    assert accuracy > 0.9 and confidence == pytest.approx(accuracy, abs=0.08)


def test_prediction_uses_full_text(model):
    assert (
        model.judge(generate_text(3000, 1, "aa") + generate_text(30_000, 2, "bb"), 0.5)[
            0
        ]
        == "bb"
    )


def test_rejects_unknown_language(model):
    lang_pred, _, rejected = model.judge(
        "Съешь же ещё этих мягких французских булок", 0.0
    )
    assert rejected and lang_pred in SYLLABLES


def test_training_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        fit_language_model(training.repartition(5), per_language=60).embeddings,
        model.embeddings,
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_ROWS), "score", "_verdict"
    )
    identified_df = identify_languages(docs_df, model)
    assert not get_shuffles(identified_df)
    rows = identified_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    undetermined = [
        (row.doc_id, row.score, row.rejected) for row in rows if row.lang_pred == "und"
    ]
    assert_rows_equal(
        undetermined, [(n, 0.0, True) for n in (9001, 9002, 9003, 9004, None)]
    )
    assert_rows_equal(
        drop_unidentified(docs_df, model), docs_df.filter("length(text) > 100")
    )


def test_model_without_labels_predicts_undetermined_without_rejecting(spark):
    model = fit_language_model(corpus(spark, []))
    assert model.judge("kalo", 0.5) == ("und", 0.0, False)
    assert identify_languages(corpus(spark, []), model).collect() == []
