"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Subwords are hashed into an embedding table. In each epoch, several tasks run stochastic gradient descent (SGD) on
their partition of a labelled sample, and the resulting models are averaged. Held-out documents are then used to
calibrate the probabilities and to set the minimum subword coverage expected of a text in a known language.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import open_unit_hash
from tillcast.functions.literals import create_literal_df
from tillcast.llm.texts import (
    CAPITAL,
    CHAR_CLASS_BY_CODE_POINT,
    MARK,
    code_points,
    apply_text_udf,
    text_bytes,
)
from tillcast.operators.frames import unique_column_name, with_global_rank
from tillcast.runtime import materialize

UNDETERMINED = "und"
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4
SUBWORD_BATCH_SIZE = 2**16
MAX_LANGUAGES = 1000

# Texts are split into passages within this length range so that the model also learns to classify short inputs.
SHORTEST_PASSAGE, LONGEST_PASSAGE = 16, 2048
EMBEDDING_RATE, OUTPUT_RATE = 30.0, 0.02
CALIBRATION_SHARE = 5
CALIBRATION_PASSAGES = 8

Example = tuple[str, int]


def subword_buckets(text: str) -> np.ndarray:
    """Hash the character n-grams (lengths 2 to 4) of each lowercased word, counting word boundaries as characters.

    Returns an empty array if the text contains no letters.
    """
    char_codes = code_points(f" {text.lower()} ")
    char_classes = CHAR_CLASS_BY_CODE_POINT[char_codes]
    if char_classes.min() > CAPITAL:
        return np.empty(0, np.uint32)
    in_word = char_classes <= MARK
    hashes = char_codes = char_codes * in_word + np.uint32(1)
    buckets = []
    interior_mask = np.ones(len(char_codes) - 1, bool)
    for length in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + char_codes[length - 1 :]
        subwords = hashes[interior_mask if length > 2 else in_word[:-1] | in_word[1:]]
        buckets.append((subwords * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS))
        interior_mask = interior_mask[:-1] & in_word[length - 1 : -1]
    return np.concatenate(buckets)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _split_passages(text: str, random: np.random.Generator) -> Iterator[str]:
    """Split the full text into passages of random length, breaking at a nearby space where possible."""
    start = 0
    while start < len(text):
        end = start + int(
            SHORTEST_PASSAGE * (LONGEST_PASSAGE / SHORTEST_PASSAGE) ** random.random()
        )
        end = max(end, text.find(" ", end, end + SHORTEST_PASSAGE))
        yield text[start:end]
        start = end


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier whose size is independent of the corpus size.

    Attributes:
        languages: Languages the model can predict.
        embeddings: Embedding table with one row per subword bucket.
        output: Output weight matrix with one column per language.
        seen: Mask of the buckets seen during training.
        sharpness: Calibration factor (inverse temperature) by which the logits are multiplied.
        length_power: Calibration exponent. Logits are also multiplied by the subword count raised to this power,
            since longer texts warrant higher confidence.
        min_familiarity: Minimum subword coverage (the fraction of a text's subwords seen during training) for the
            text to be treated as a known language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_familiarity: float = 0.0

    @classmethod
    def untrained(cls, languages: Sequence[str], seed: int) -> "LanguageModel":
        """Initialize a model with zero embeddings and random output weights."""
        output = np.random.default_rng(seed).normal(
            0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
        )
        embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
        return cls(
            tuple(languages),
            embeddings,
            output.astype(np.float32),
            np.zeros(len(embeddings), bool),
        )

    def evidence(self, buckets: np.ndarray) -> tuple[np.ndarray, int, float]:
        """Return the raw logits, subword count and subword coverage for a text's subword buckets."""
        embedding_sum = np.zeros(EMBEDDING_DIM)
        for start in range(0, len(buckets), SUBWORD_BATCH_SIZE):
            batch = self.embeddings.take(
                buckets[start : start + SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(batch), np.float32) @ batch
        seen_count = np.count_nonzero(self.seen.take(buckets))
        return (
            embedding_sum / len(buckets) @ self.output,
            len(buckets),
            seen_count / len(buckets),
        )

    def judge(self, text: str, min_score: float) -> tuple[str, float, bool]:
        """Return the predicted language of the full text, its calibrated probability and a rejection flag."""
        buckets = subword_buckets(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, not len(buckets)
        logits, count, coverage = self.evidence(buckets)
        probs = _softmax(logits * self.sharpness * count**self.length_power)
        score = float(probs.max())
        return (
            self.languages[probs.argmax()],
            score,
            bool(score < min_score or coverage < self.min_familiarity),
        )

    def identify(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Apply ``judge`` to a text column, returning a struct of ``lang_pred``, ``score`` and ``rejected``."""
        return apply_text_udf(
            lambda value: self.judge(value, min_score), PREDICTION_TYPE, text
        )


def _descend(
    model: LanguageModel,
    examples: list[Example],
    random: np.random.Generator,
    rates: tuple,
) -> tuple:
    """Run one SGD epoch with learning rate decay; return the seen-bucket mask, its embeddings and output weights."""
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    seen = np.zeros_like(model.seen)
    passages = [
        (passage, label)
        for text, label in examples
        for passage in _split_passages(text, random)
    ]
    random.shuffle(passages)
    for (passage, label), rate in zip(
        passages, np.linspace(*rates, len(passages), endpoint=False).tolist()
    ):
        buckets, counts = np.unique(subword_buckets(passage), return_counts=True)
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output)
        error[label] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, rate * EMBEDDING_RATE * (output @ error)
        )
        output -= np.outer(hidden, rate * OUTPUT_RATE * error)
        seen[buckets] = True
    return seen, embeddings[seen], output


def _average_models(model: LanguageModel, task_results: list[tuple]) -> LanguageModel:
    """Average the per-task models. Each embedding is averaged only over the tasks that saw its bucket."""
    sums = np.zeros_like(model.embeddings)
    task_counts = np.zeros((len(model.seen), 1), np.float32)
    for seen, vectors, _ in task_results:
        sums[seen] += vectors
        task_counts[seen] += 1
    embeddings = np.where(
        task_counts > 0, sums / np.maximum(task_counts, 1), model.embeddings
    )
    output = np.mean(
        [output for _, _, output in task_results] or [model.output], axis=0
    )
    return replace(
        model,
        embeddings=embeddings,
        output=output,
        seen=model.seen | (task_counts[:, 0] > 0),
    )


def _evaluate_examples(
    model: LanguageModel, examples: list[Example], random: np.random.Generator
) -> list[tuple]:
    """Return (logits, subword count, coverage, label) for each full text and a sample of its passages."""
    evaluations = []
    for text, label in examples:
        passages = list(_split_passages(text, random))
        random.shuffle(passages)
        for buckets in filter(
            len, map(subword_buckets, [text, *passages[:CALIBRATION_PASSAGES]])
        ):
            evaluations.append((*model.evidence(buckets), label))
    return evaluations


def _calibrate(model: LanguageModel, evaluations: list[tuple]) -> LanguageModel:
    """Scale the logits to minimize log loss, and set ``min_familiarity`` to half the 5th percentile of coverage."""
    if not evaluations:
        return model
    logits, counts, coverage, labels = map(np.array, zip(*evaluations))

    def log_loss(params: tuple[float, float]) -> float:
        sharpness, length_power = params
        probs = _softmax(logits * (sharpness * counts**length_power)[:, None])
        # The epsilon stops a few passages whose language differs from their document's from dominating the fit.
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-3).mean()

    sharpness, length_power = min(
        product(np.geomspace(1 / 32, 8, 17).tolist(), (0.0, 0.25, 0.5)), key=log_loss
    )
    min_familiarity = float(np.quantile(coverage, 0.05)) / 2
    return replace(
        model,
        sharpness=sharpness,
        length_power=length_power,
        min_familiarity=min_familiarity,
    )


def _map_sample_partitions(
    sample: DataFrame, num_tasks: int, func: Callable[..., Any], *seeds: int
) -> list[Any]:
    """Apply ``func(examples, random)`` to each task's partition and collect the results in a deterministic order."""

    def process_partition(partition: pa.Table) -> pa.Table:
        rows = partition.sort_by("turn").to_pylist()
        examples = [
            (row["text"].decode(errors="replace"), row["label"]) for row in rows
        ]
        result = func(examples, np.random.default_rng([*seeds, rows[0]["task"]]))
        return pa.table(
            {"task": partition["task"][:1], "result": [pickle.dumps(result)]}
        )

    grouped = (
        sample.withColumn("task", F.col("turn") % num_tasks)
        .repartition(4 * num_tasks, "task")
        .groupBy("task")
    )
    results = grouped.applyInArrow(
        process_partition, "task bigint, result binary"
    ).collect()
    return [pickle.loads(result) for _, result in sorted(results)]


def _sample_per_language(
    documents: DataFrame, per_language: int, seed: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and about ``per_language`` texts of each, with a ``label`` and 1-based rank ``turn``."""
    counts = (
        documents.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    rows = [
        {"lang": lang, "label": label, "texts": count}
        for label, (lang, count) in enumerate(counts)
    ]
    labels = F.broadcast(
        create_literal_df(
            documents.sparkSession, rows, "lang string, label int, texts bigint"
        )
    )
    # Approximate rank of the document within its language under a random ordering.
    approx_rank = (open_unit_hash(seed, "doc_id") * F.col("texts")).alias("place")
    candidates = (
        documents.select("doc_id", "lang", "text")
        .join(labels, "lang")
        .filter(approx_rank < per_language)
    )
    deduplicated = candidates.groupBy("label", approx_rank).agg(
        F.max(text_bytes("text")).alias("text")
    )
    sample = materialize(
        deduplicated.orderBy("place", "label").limit(per_language * len(counts))
    )
    return [lang for lang, _ in counts], with_global_rank(
        sample, [F.col("label"), F.col("place")], "turn"
    )


def fit_language_model(
    documents: DataFrame,
    per_language: int = 500,
    epochs: int = 2,
    num_tasks: int = 4,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` of documents with a non-null ``lang``. If there are none, the model has no languages.

    Args:
        documents: Corpus with ``doc_id``, ``text`` and ``lang``. Rows are deduplicated by id and language.
        per_language: Approximate number of full documents to sample by hash per language. The total is capped at
            this value times the number of languages. Every fifth document is held out for calibration.
        epochs: Number of passes over the sample.
        num_tasks: Number of parallel tasks per epoch.
        seed: Random seed.
    """
    languages, sample = _sample_per_language(documents, per_language, seed)
    model = LanguageModel.untrained(languages, seed)
    is_held_out = F.col("turn") % CALIBRATION_SHARE == 0
    for epoch in range(epochs):
        train_fn = partial(
            _descend, model, rates=(1 - epoch / epochs, 1 - (epoch + 1) / epochs)
        )
        model = _average_models(
            model,
            _map_sample_partitions(
                sample.filter(~is_held_out), num_tasks, train_fn, seed, epoch
            ),
        )
    results = _map_sample_partitions(
        sample.filter(is_held_out),
        num_tasks,
        partial(_evaluate_examples, model),
        seed,
        epochs,
    )
    return _calibrate(
        model, [evaluation for evaluations in results for evaluation in evaluations]
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Classify each full text without a shuffle, adding ``lang_pred``, its probability ``score``, and ``rejected``.

    A text is rejected if its score is below ``min_score`` or its subword coverage is too low for any known
    language. Rejected rows still report the most likely language, with ties broken by language order. Null texts
    and texts without letters are labelled ``und`` with score 0 and rejected. A model with no languages labels all
    other texts ``und`` too, but does not reject them. All rows are preserved, and empty input yields empty output.
    Very long texts need about 50 bytes of memory per character.
    """
    prediction_col = unique_column_name("_verdict", documents)
    scored = documents.withColumn(prediction_col, model.identify("text", min_score))
    return scored.withColumns(
        {name: F.col(prediction_col)[name] for name in PREDICTION_TYPE.names}
    ).drop(prediction_col)


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` would reject, leaving the others unchanged."""
    return documents.filter(~model.identify("text", min_score)["rejected"])
