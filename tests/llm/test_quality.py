"""Tests for the quality classifier. Low-quality samples are generated by corrupting synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.plans import get_shuffles
from tillcast.llm.quality import (
    FEATURES,
    PositiveUnlabelledLearner,
    drop_low_quality,
    estimate_prior,
    measure_text,
    score_quality,
    compute_trigram_idf,
)


def corrupt_text(text: str, mode: int) -> str:
    corrupt_word = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} " * 9,
        lambda word: f"{word} |",
    )[mode % 3]
    return " ".join(map(corrupt_word, text.split()))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (
            n,
            (
                generate_text(20 + n % 150, n)
                if n % 4
                else corrupt_text(generate_text(60, n), n)
            ),
        )
        for n in range(600)
    ]
    corrupt_tail_row = (
        600,
        generate_text(500, 1) + corrupt_text(generate_text(5000, 2), 0),
    )
    return with_conflicting_columns(
        corpus(spark, [*rows, corrupt_tail_row, *EDGE_CASE_ROWS]),
        "score",
        "features",
        "_features",
    )


@pytest.fixture(scope="module")
def trusted(spark):
    return spark.createDataFrame(
        [(n,) for n in (None, 1, 77_777, *range(300)) if n is None or n % 4],
        "doc_id bigint",
    )


def test_detects_low_quality_documents_without_negative_labels(documents, trusted):
    rows = score_quality(documents, trusted, ["doc_id"], max_sample=400).collect()
    scores = dict(rows)
    assert len(rows) == documents.count() and all(0 <= score <= 1 for _, score in rows)
    assert [n for n in range(300, 601) if scores[n] < 0.3] == list(range(300, 601, 4))
    assert (
        scores[9001] == scores[9002] == scores[9003] == 0
        and scores[9006] == scores[9007] > 0.5 < scores[9005]
    )
    assert_rows_equal(
        score_quality(documents.repartition(5), trusted, ["doc_id"], max_sample=400),
        rows,
    )


def test_detects_gibberish_and_keyword_spam_when_trained_in_chunks(
    spark, trusted, monkeypatch
):
    monkeypatch.setattr("tillcast.llm.quality.PORTION_ROWS", 300)
    rng = random.Random(0)
    keywords = generate_text(40, 0).lower().replace(".", "").split()
    gibberish = [
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=5)) for _ in range(300))
        for _ in range(40)
    ]
    spam = [" ".join(rng.choices(keywords, k=300)) for _ in range(40)]
    documents = corpus(
        spark,
        enumerate(
            [*(generate_text(50 + n % 300, n) for n in range(800)), *gibberish, *spam]
        ),
    )
    rejected = {
        doc_id
        for doc_id, score in score_quality(documents, trusted, ["doc_id"]).collect()
        if score < 0.3
    }
    assert rejected >= set(range(800, 880)) and len(rejected) <= 80 + 0.005 * 800


def test_trigram_and_repetition_features_match_reference(spark):
    texts = [generate_text(30 + n, n) for n in range(5)] + ["Xq xq Xq"]
    trigrams_by_doc = [
        [f" {text.lower()} "[start : start + 3] for start in range(len(text))]
        for text in texts
    ]
    doc_freq = Counter(
        trigram for trigrams in trigrams_by_doc for trigram in set(trigrams)
    )
    idf = compute_trigram_idf(corpus(spark, [*enumerate(texts), (9, None)]))
    for text, trigrams in zip(texts, trigrams_by_doc):
        features, words = (
            dict(zip(FEATURES, measure_text(text, idf), strict=True)),
            text.split(),
        )
        mean_idf = sum(
            np.log(max(doc_freq.values()) / doc_freq[trigram]) for trigram in trigrams
        ) / (len(text) + 60)
        repeat_count = sum(
            word in words[max(i - 30, 0) : i] for i, word in enumerate(words)
        )
        assert features["rarity_of_character_triples"] == pytest.approx(
            mean_idf, rel=1e-5
        )
        assert features["words_used_shortly_before"] ** 2 == pytest.approx(
            repeat_count / (len(words) + 10)
        )


def test_filter_leaves_retained_rows_unchanged(documents, trusted):
    filtered_df = drop_low_quality(documents, trusted, 0.3).filter(
        "doc_id between 0 and 600"
    )
    assert_rows_equal(
        filtered_df, documents.filter("doc_id between 0 and 600 and doc_id % 4 > 0")
    )


def test_filter_scores_duplicate_ids_independently_without_shuffling_text(
    spark, documents, trusted
):
    good_rows = [(n, generate_text(80, 7)) for n in (4, None)]
    base_df = documents.select("doc_id", "text", "lang", "source")
    filtered_df = drop_low_quality(
        base_df.union(
            corpus(spark, [*good_rows, (None, corrupt_text(generate_text(60, 8), 0))])
        ),
        trusted,
        0.3,
    )
    expected = good_rows + [
        row[:2] for row in EDGE_CASE_ROWS if row[0] is None and row[1]
    ]
    assert not any("text#" in shuffle for shuffle in get_shuffles(filtered_df))
    assert_rows_equal(
        filtered_df.filter("doc_id = 4 or doc_id is null").select("doc_id", "text"),
        expected,
    )


def test_falls_back_to_default_scores_without_training_data(spark, documents, trusted):
    rows = score_quality(documents, trusted.limit(0)).collect()
    assert {(bool((row.text or "").split()), row.score) for row in rows} == {
        (True, 0.5),
        (False, 0.0),
    }
    assert score_quality(corpus(spark, []), trusted).collect() == []
    assert drop_low_quality(corpus(spark, []), trusted, 0.3).collect() == []


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_recovers_prior_and_decision_boundary_of_overlapping_classes(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(8000) < prior
    unlabelled = rng.normal(size=(8000, 2)) + 3 * ~is_positive[:, None]
    positives = rng.normal(size=(3000, 2))
    learner = PositiveUnlabelledLearner(positives, unlabelled)
    ranker = learner.ranker()
    scores = [
        1 / (1 + np.exp(-rows @ ranker.weights - ranker.intercept))
        for rows in (positives, unlabelled)
    ]
    model = learner.classifier(
        estimate_prior(
            *(np.histogram(group_scores, 200, (0, 1))[0] for group_scores in scores)
        )
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean((unlabelled @ model.weights + model.intercept > 0) == is_positive)
        > 0.97
    )
