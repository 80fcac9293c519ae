"""Document quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

The unlabelled corpus is a mixture of good (positive) and low-quality (negative) text. Given the class prior, the loss
on negatives can be estimated as the corpus loss minus the prior times the loss on trusted text. Training minimises
this unbiased risk while constraining the estimate to be non-negative (Kiryo et al., 2017). The prior is estimated
from the fraction of the corpus that scores as high as the trusted documents (Garg et al., 2021).

The unlabelled term covers the whole corpus, which is split into random partitions. Each task runs gradient descent
on its partition against the trusted sample, and Spark averages the resulting weights (Zinkevich et al., 2010).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal
from tillcast.functions.numbers import deterministic_sum
from tillcast.llm.texts import (
    CAPITAL,
    DIGIT,
    CHAR_CLASS_BY_CODE_POINT,
    CHAR_CLASSES,
    SPACE,
    SYMBOL,
    code_points,
    limit_batch_bytes,
    apply_text_udf,
    text_bytes,
)
from tillcast.operators.frames import (
    bounded_sample,
    evaluate_once,
    salted_join,
    bloom_prefilter,
    unique_column_name,
)
from tillcast.runtime import materialize

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "words_ending_in_symbols",
    "words_starting_with_symbols",
    "words_equal_to_the_previous",
    "repeated_word_triples",
    "words_used_shortly_before",
    "repeated_lines",
    "mean_word_length",
    "rarity_of_character_triples",
)
# Smoothing terms added to the ratio denominators, so that very short texts do not produce extreme values.
EXTRA_CHARACTERS = 60
EXTRA_WORDS = 10
EXTRA_LINES = 4
NEARBY_WORD_WINDOW = 30
TRIGRAM_HASH_BITS = 18

MAX_SAMPLE = 20_000
PORTION_ROWS = 20_000
DESCENT_STEPS = 400
LEARNING_RATE = 1.0
WEIGHT_DECAY = 1e-4
SCORE_BINS = 1000
PRIOR_RISK = 0.1


def _hash_char_trigrams(text: str) -> np.ndarray:
    """Return the hash bucket of each character trigram, ignoring case."""
    codes = code_points(f" {text.lower()} ")
    hashes = codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:]
    return ((hashes ^ (hashes >> 15)) * 0xC2B2AE3D) >> (32 - TRIGRAM_HASH_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(2**TRIGRAM_HASH_BITS, np.int64)
    for raw_text in (
        raw_text for batch in batches for raw_text in batch.column(0).to_pylist()
    ):
        doc_freqs[_hash_char_trigrams(raw_text.decode(errors="replace"))] += 1
    yield pa.record_batch(
        [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]], ["bucket", "texts"]
    )


def compute_trigram_idf(documents_df: DataFrame) -> np.ndarray:
    """Compute the IDF of each hashed character trigram as log(max document frequency / document frequency)."""
    limit_batch_bytes(documents_df.sparkSession)
    partial_counts_df = documents_df.select(text_bytes("text")).mapInArrow(
        _count_trigrams, "bucket bigint, texts bigint"
    )
    buckets, doc_counts = partial_counts_df.groupBy("bucket").sum("texts").toArrow()
    doc_freqs = np.ones(2**TRIGRAM_HASH_BITS, np.float32)
    doc_freqs[buckets.to_numpy()] = doc_counts.to_numpy()
    return np.log(doc_freqs.max() / doc_freqs)


def measure_text(text: str, rarities: np.ndarray) -> list[float] | None:
    """Extract ``FEATURES`` from the full text, taking square roots of the ratios. Return None if it has no words."""
    word_hashes = np.fromiter(map(hash, text.split()), np.int64)
    if not len(word_hashes):
        return None
    char_classes = CHAR_CLASS_BY_CODE_POINT[code_points(f" {text} ")]
    class_counts = np.bincount(char_classes, minlength=len(CHAR_CLASSES))
    is_symbol = char_classes == SYMBOL
    is_space = char_classes == SPACE
    word_trigrams = np.sort(
        word_hashes[:-2] * 31 + word_hashes[1:-1] * 1009 + word_hashes[2:]
    )
    sort_order = np.argsort(word_hashes, kind="stable")
    is_nearby_repeat = (np.diff(word_hashes[sort_order]) == 0) & (
        np.diff(sort_order) <= NEARBY_WORD_WINDOW
    )
    lines = list(filter(None, map(str.strip, text.splitlines())))
    word_masks = (
        is_symbol[:-1] & is_space[1:],
        is_space[:-1] & is_symbol[1:],
        word_hashes[1:] == word_hashes[:-1],
        word_trigrams[1:] == word_trigrams[:-1],
    )
    smoothed_length = len(text) + EXTRA_CHARACTERS
    ratios = [
        *(class_counts[[CAPITAL, DIGIT, SYMBOL]] / smoothed_length),
        *(
            np.count_nonzero(mask) / (len(word_hashes) + EXTRA_WORDS)
            for mask in (*word_masks, is_nearby_repeat)
        ),
        (len(lines) - len(set(lines))) / (len(lines) + EXTRA_LINES),
    ]
    mean_idf = float(rarities[_hash_char_trigrams(text)].sum()) / smoothed_length
    return [
        *np.sqrt(ratios),
        math.log(smoothed_length / (len(word_hashes) + EXTRA_WORDS)),
        mean_idf,
    ]


def text_features(text: Column | str, rarities: np.ndarray) -> Column:
    """Return each text's ``FEATURES`` array (null if it has no words), using IDFs from ``compute_trigram_idf``."""
    return apply_text_udf(
        partial(measure_text, rarities=rarities), pa.list_(pa.float32()), text
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``FEATURES``, with the class prior (fraction of good documents) used to train it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0
    prior: float = 0.5

    def score(self, features: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better. Null features score 0."""
        terms = F.zip_with(
            features,
            array_literal(self.weights, "array<double>"),
            lambda value, weight: value * weight,
        )
        margin = F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class PositiveUnlabelledLearner:
    """Fits models on the features of the trusted documents and one partition of the unlabelled documents."""

    def __init__(self, trusted: np.ndarray, unlabelled: np.ndarray):
        self._centre = trusted.mean(axis=0)
        self._scale = np.maximum(unlabelled.std(axis=0), 0.05)
        self._trusted, self._unlabelled = (
            np.column_stack([(rows - self._centre) / self._scale, np.ones(len(rows))])
            for rows in (trusted, unlabelled)
        )

    def _descend(
        self, gradient_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], prior: float
    ) -> QualityModel:
        """Run gradient descent with momentum. ``gradient_fn`` receives the current trusted and unlabelled scores."""
        weights, velocity = np.zeros((2, self._trusted.shape[1]))
        for step in range(DESCENT_STEPS):
            grad = gradient_fn(
                _sigmoid(self._trusted @ weights), _sigmoid(self._unlabelled @ weights)
            )
            velocity = 0.9 * velocity + grad + WEIGHT_DECAY * np.append(weights[:-1], 0)
            weights = weights - LEARNING_RATE * (1 - step / DESCENT_STEPS) * velocity
        unscaled_weights = weights[:-1] / self._scale
        return QualityModel(
            tuple(unscaled_weights.tolist()),
            float(weights[-1] - unscaled_weights @ self._centre),
            prior,
        )

    def ranker(self) -> QualityModel:
        """Fit a logistic regression of trusted vs. unlabelled. It ranks well, but its scores are uncalibrated."""

        def compute_gradient(
            trusted_scores: np.ndarray, unlabelled_scores: np.ndarray
        ) -> np.ndarray:
            return (trusted_scores - 1) @ self._trusted / len(
                trusted_scores
            ) + unlabelled_scores @ self._unlabelled / len(unlabelled_scores)

        return self._descend(compute_gradient, 0.5)

    def classifier(self, prior: float) -> QualityModel:
        """Minimise the non-negative PU risk under the sigmoid loss, given the fraction ``prior`` of good documents."""

        def compute_gradient(
            trusted_scores: np.ndarray, unlabelled_scores: np.ndarray
        ) -> np.ndarray:
            trusted_grad = (
                (trusted_scores * (1 - trusted_scores))
                @ self._trusted
                / len(trusted_scores)
            )
            negative_grad = (
                unlabelled_scores * (1 - unlabelled_scores)
            ) @ self._unlabelled / len(unlabelled_scores) - prior * trusted_grad
            negative_risk = unlabelled_scores.mean() - prior * trusted_scores.mean()
            return -prior * trusted_grad + (negative_grad if negative_risk > 0 else 0)

        return self._descend(compute_gradient, prior)


def estimate_prior(trusted_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the class prior (fraction of good documents) from histograms of a ranker's scores.

    Above a threshold that no negative reaches, the fraction of the corpus equals the prior times the fraction of
    trusted documents. The threshold is chosen to minimise the upper confidence bound on that ratio.
    """
    trusted_tail, unlabelled_tail = (
        counts[::-1].cumsum() / counts.sum()
        for counts in (trusted_counts, unlabelled_counts)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / PRIOR_RISK) / (2 * n.sum()))
        for n in (trusted_counts, unlabelled_counts)
    )
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    best_index = ((unlabelled_tail + error_bound) / trusted_tail).argmin()
    return float(min(unlabelled_tail[best_index] / trusted_tail[best_index], 1.0))


def _feature_matrix(table: pa.Table) -> np.ndarray:
    """Convert the features to a matrix, sorting the rows so that floating-point sums are deterministic."""
    matrix = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, len(FEATURES))
    )
    return matrix[np.lexsort(matrix.T)]


def _fit_averaged_model(
    partitioned_df: DataFrame,
    trusted_features: np.ndarray,
    fit_fn: Callable[[PositiveUnlabelledLearner], QualityModel],
) -> QualityModel:
    def fit_partition(partition: pa.Table) -> pa.Table:
        model = fit_fn(
            PositiveUnlabelledLearner(trusted_features, _feature_matrix(partition))
        )
        return pa.table(
            {
                "place": range(len(FEATURES) + 1),
                "weight": [model.intercept, *model.weights],
            }
        )

    weights_df = partitioned_df.groupBy("portion").applyInArrow(
        fit_partition, "place bigint, weight double"
    )
    mean_weights_df = weights_df.groupBy("place").agg(
        deterministic_sum(F.col("weight")) / F.count("*")
    )
    intercept, *weights = (mean for _, mean in sorted(mean_weights_df.collect()))
    return QualityModel(tuple(weights), intercept)


def _score_histogram(features_df: DataFrame, model: QualityModel) -> np.ndarray:
    counts = np.zeros(SCORE_BINS + 1)
    for score_bin, count in (
        features_df.groupBy(F.floor(model.score(F.col("features")) * SCORE_BINS))
        .count()
        .collect()
    ):
        counts[score_bin] = count
    return counts


def fit_quality_model(
    trusted_df: DataFrame, unlabelled_df: DataFrame, max_sample: int = MAX_SAMPLE
) -> QualityModel:
    """Train a quality model from two materialized DataFrames of ``doc_id`` and ``features``.

    The weights are fitted on all distinct unlabelled rows and at most ``max_sample`` trusted rows. The prior is
    estimated from all rows of both inputs. Rows with null features are ignored. If that leaves either input empty,
    the default model is returned, which scores any feature vector 0.5.
    """
    trusted_df = trusted_df.dropna(subset="features")
    unlabelled_df = unlabelled_df.dropna(subset="features")
    trusted_features = _feature_matrix(
        bounded_sample(trusted_df, max_sample, "doc_id").toArrow()
    )
    num_unlabelled = unlabelled_df.count()
    if not len(trusted_features) or not num_unlabelled:
        return QualityModel()
    partition_key = F.pmod(
        F.xxhash64("doc_id", "features"),
        F.lit(math.ceil(num_unlabelled / PORTION_ROWS)),
    ).alias("portion")
    partitioned_df = materialize(
        unlabelled_df.distinct().select(partition_key, "features")
    )
    ranker = _fit_averaged_model(
        partitioned_df, trusted_features, PositiveUnlabelledLearner.ranker
    )
    prior = estimate_prior(
        _score_histogram(trusted_df, ranker), _score_histogram(unlabelled_df, ranker)
    )
    return replace(
        _fit_averaged_model(
            partitioned_df,
            trusted_features,
            partial(PositiveUnlabelledLearner.classifier, prior=prior),
        ),
        prior=prior,
    )


def _fit_from_trusted_ids(
    unlabelled_df: DataFrame, trusted_ids_df: DataFrame, max_sample: int
) -> QualityModel:
    trusted_df = salted_join(
        unlabelled_df,
        trusted_ids_df.select("doc_id").dropna().distinct(),
        ["doc_id"],
        "left_semi",
    )
    return fit_quality_model(materialize(trusted_df), unlabelled_df, max_sample)


def score_quality(
    documents_df: DataFrame,
    trusted_ids_df: DataFrame,
    columns: Sequence[str] = ("*",),
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Train a quality model on the corpus and its trusted documents, and add a ``score`` column.

    A row's score depends only on its text, so identical texts get the same score. Null texts and texts with no words
    score 0. All rows are kept, including those with null or duplicate IDs. If there are no trusted documents, all
    other rows score 0.5. An empty corpus yields an empty result. Texts are read twice and never shuffled. Features
    are extracted without truncation, using about 30 bytes of memory per character.

    Args:
        documents_df: Documents with ``doc_id`` and ``text``. All rows are used as the unlabelled set.
        trusted_ids_df: The ``doc_id`` of known good documents, which should be representative of all good documents.
        columns: Columns to return alongside the score. Must include ``doc_id``.
        max_sample: See ``fit_quality_model``.
    """
    features_col = unique_column_name("_features", documents_df)
    features_expr = text_features("text", compute_trigram_idf(documents_df))
    features_df = materialize(
        documents_df.select(*columns, features_expr.alias(features_col))
    )
    model = _fit_from_trusted_ids(
        materialize(
            features_df.select("doc_id", F.col(features_col).alias("features"))
        ),
        trusted_ids_df,
        max_sample,
    )
    return features_df.withColumn("score", model.score(F.col(features_col))).drop(
        features_col
    )


def drop_low_quality(
    documents_df: DataFrame,
    trusted_ids_df: DataFrame,
    min_score: float,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``min_score``.

    Texts are neither cached nor shuffled, so ``documents_df`` should already be materialized. A row's features are
    recomputed only if ``bloom_prefilter`` flags its ID as possibly rejected. The row is then scored on its own text,
    even if other rows have the same ID.
    """
    features_expr = text_features("text", compute_trigram_idf(documents_df))
    features_df = materialize(
        documents_df.select("doc_id", features_expr.alias("features"))
    )
    model = _fit_from_trusted_ids(features_df, trusted_ids_df, max_sample)
    rejected_ids_df = materialize(
        features_df.filter(model.score(F.col("features")) < min_score).select("doc_id")
    )
    features_col = unique_column_name("_features", documents_df)
    flagged_df = evaluate_once(
        bloom_prefilter(documents_df, rejected_ids_df, ["doc_id"]),
        **{features_col: features_expr},
    )
    false_positives_df = flagged_df.filter(
        model.score(F.col(features_col)) >= min_score
    ).drop(features_col)
    return bloom_prefilter(
        documents_df, rejected_ids_df, ["doc_id"], "left_anti"
    ).union(false_positives_df)
