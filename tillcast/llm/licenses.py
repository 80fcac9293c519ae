"""License detection using a trained paragraph classifier. No Python code runs on the executors.

A multinomial logistic regression over word n-grams assigns each paragraph a license family or ``unknown``.
Positive examples are templates augmented with word dropout and background text from the corpus. Negative examples
are background text alone, plus negated declarations and passing mentions. Probabilities are calibrated on held-out
examples. A prediction is confirmed only if the paragraph is also similar to a template of the predicted family.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import open_unit_hash
from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.functions.numbers import deterministic_sum
from tillcast.llm import license_templates
from tillcast.llm.license_templates import HARD_NEGATIVES, PROPRIETARY, UNKNOWN
from tillcast.operators.frames import bounded_sample, evaluate_once
from tillcast.runtime import materialize

BLANK_LINE_PATTERN = r"\n\s*\n"
# A mid-sentence newline is just line wrapping. Any other newline ends a paragraph, as does one before an SPDX tag.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\s?\n)|(?=\W{0,9}SPDX-))"
# A declaration may list alternative licenses, but "or later" refers to versions of the same license.
DECLARATION_PATTERN = r"(?i)(licen[cs]ed|released|available) under|License-Identifier"
ALTERNATIVE_PATTERN = r"\s(?:or|OR|AND)\s(?!later|any later|\(at your option)"

VARIANTS_PER_TEMPLATE = 6
WORD_DROPOUT_RATE = 0.08
HOLDOUT_FRACTION = 0.2
TRAINING_TASKS = 2
CALIBRATION_GRID = list(
    product((0.5, 0.75, 1.0, 1.25, 1.5, 2.0), (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0))
)
# Approximate number of words a paragraph must share with a long template to count as a partial match.
FRAGMENT_WORDS = 11


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words_col: str) -> Column:
    """Return the unigrams and bigrams of a word array column, followed by a trailing null."""
    bigrams = F.zip_with(
        words_col,
        F.slice(words_col, 2, F.size(words_col)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    return F.concat(words_col, bigrams)


def _with_ngrams(df: DataFrame, words: Column) -> DataFrame:
    ngrams = F.array_distinct(F.array_compact(_ngrams("_words")))
    return evaluate_once(evaluate_once(df, _words=words), ngrams=ngrams).drop("_words")


def _vocabulary_indices(vocabulary: Sequence[str], ngrams: Column | str) -> Column:
    """Return a text's sparse features: the distinct vocabulary indices of its n-grams.

    Spark map lookups are linear scans, so the vocabulary is bucketed by CRC32 into many small maps.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(2 * len(vocabulary))]
    for index, ngram in enumerate(vocabulary):
        buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = index
    lookup_table = array_literal(buckets, "array<map<string, int>>")
    indices = F.transform(
        ngrams,
        lambda ngram: lookup_table[(F.crc32(ngram) % len(buckets)).cast("int")][ngram],
    )
    return F.array_distinct(F.array_compact(indices))


def _similarity(features: Column, template: Column) -> Column:
    """Return the overlap coefficient of paragraph and template features, with a floor on the paragraph's size."""
    return F.size(F.array_intersect(features, template)) / F.least(
        F.size(template), F.greatest(F.size(features), F.lit(2 * FRAGMENT_WORDS - 1))
    )


def _calibrate_logits(
    logits: Column | str, sharpness: Column | float, unknown_bias: Column | float
) -> Column:
    return F.transform(
        logits,
        lambda logit, label: logit * sharpness
        + F.when(label == 0, unknown_bias).otherwise(0.0),
    )


def _softmax_probability(logits_col: str, logit: Column) -> Column:
    return 1 / F.aggregate(
        logits_col, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit)
    )


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier and its templates. Model size depends on the templates, not the corpus.

    Attributes:
        families: Class names, with ``unknown`` first.
        vocabulary: N-grams that occur in the templates.
        weights: Coefficients, indexed by n-gram and then by class.
        intercepts: Per-class intercepts, i.e. the logits of a paragraph with no in-vocabulary n-grams.
        templates: Feature indices of each template, grouped by class.
        sharpness: Calibration factor (inverse temperature) by which the logits are multiplied.
        unknown_bias: Calibration offset added to the ``unknown`` logit after scaling.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    sharpness: float = 1.0
    unknown_bias: float = 0.0

    def logits(self, features: Column | str) -> Column:
        """Return the calibrated logit for each class."""
        weights = array_literal(self.weights, "array<array<double>>")
        raw_logits = F.aggregate(
            features,
            array_literal(self.intercepts, "array<double>"),
            lambda logits, feature: F.zip_with(
                logits, weights[feature], lambda logit, weight: logit + weight
            ),
        )
        return _calibrate_logits(raw_logits, self.sharpness, self.unknown_bias)


def _sample_background_text(
    documents: DataFrame, max_sample: int, separator: str, seed: int
) -> DataFrame:
    """Return the ``words`` of one paragraph per sampled document, with a uniform pseudorandom value ``draw``."""
    sample = bounded_sample(
        documents.select("doc_id", "text"), max_sample, "doc_id", seed
    ).dropna(subset="text")
    paragraphs = F.split("text", separator)
    paragraph = paragraphs[F.pmod(F.hash("doc_id"), F.size(paragraphs))]
    return sample.select(
        _words(paragraph).alias("words"),
        open_unit_hash(seed, "doc_id", F.lit("pair")).alias("draw"),
    )


def _build_training_examples(
    template_df: DataFrame, num_templates: int, background: DataFrame, seed: int
) -> DataFrame:
    """Build labelled n-gram examples from the templates and background text.

    Templates are included intact, with word dropout, as fragments and appended to background text. Background text
    on its own is labelled ``unknown``.
    """
    variants = template_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS_PER_TEMPLATE - 1)))
    )
    is_original = F.col("variant") == 0

    def apply_dropout(word: Column, index: Column) -> Column:
        return F.when(
            is_original
            | (open_unit_hash(seed, "number", "variant", index) >= WORD_DROPOUT_RATE),
            word,
        )

    augmented = variants.select(
        "label",
        F.transform("words", apply_dropout).alias("words"),
        is_original.alias("is_whole"),
    )
    contexts = background.select(
        F.floor(F.col("draw") * num_templates).alias("number"),
        F.col("words").alias("context"),
    )
    with_context = contexts.join(template_df, "number").select(
        "label", F.concat("context", "words"), F.lit(False)
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.size("words") - FRAGMENT_WORDS + 1)
    ).alias("start")
    long_templates = template_df.filter(F.size("words") >= 2 * FRAGMENT_WORDS).select(
        "label", "words", starts
    )
    fragments = long_templates.select(
        "label", F.slice("words", "start", FRAGMENT_WORDS), F.lit(False)
    )
    texts = (
        augmented.union(with_context)
        .union(fragments)
        .union(background.select(F.lit(0), "words", F.lit(False)))
    )
    is_held_out = ~F.col("is_whole") & (
        open_unit_hash(seed, "words") < HOLDOUT_FRACTION
    )
    examples = _with_ngrams(texts, F.col("words")).select(
        "label", "ngrams", is_held_out.alias("held_out")
    )
    return materialize(
        examples.repartition(TRAINING_TASKS, "ngrams").sortWithinPartitions(
            examples.columns
        )
    )


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search ``sharpness`` and ``unknown_bias`` to minimize log loss on the held-out examples."""
    scored = evaluate_once(
        held_out, raw=model.logits(_vocabulary_indices(model.vocabulary, "ngrams"))
    )
    trials = scored.select(
        "label",
        "raw",
        F.explode(array_literal(CALIBRATION_GRID, "array<array<double>>")).alias(
            "trial"
        ),
    )
    trials = evaluate_once(
        trials, logits=_calibrate_logits("raw", F.col("trial")[0], F.col("trial")[1])
    )
    loss = F.avg(
        -F.log(_softmax_probability("logits", F.col("logits")[F.col("label")]))
    )
    best = (
        trials.groupBy("trial")
        .agg(F.round(loss, 9).alias("loss"))
        .orderBy("loss", "trial")
        .first()
    )
    return (
        replace(model, sharpness=best.trial[0], unknown_bias=best.trial[1])
        if best
        else model
    )


def fit_license_model(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_sample: int = 2000,
    separator: str = PARAGRAPH_BREAK_PATTERN,
    seed: int = 0,
) -> LicenseModel:
    """Train the license classifier. If the corpus is empty, training proceeds without background text.

    Args:
        documents: Corpus with ``doc_id`` and ``text``.
        templates: (family, text) pairs. Defaults to those in ``license_templates``.
        max_sample: Maximum number of background paragraphs to sample. Those similar to a template are excluded.
        separator: Regular expression matching paragraph breaks.
        seed: Random seed.
    """
    templates = (
        license_templates.templates() + license_templates.build_mention_examples()
        if templates is None
        else templates
    )
    families = [UNKNOWN, *sorted({family for family, _ in templates} - {UNKNOWN})]
    labelled = [*templates, *((UNKNOWN, text) for text in HARD_NEGATIVES)]
    rows = [
        {"number": n, "label": families.index(family), "text": text}
        for n, (family, text) in enumerate(labelled)
    ]
    template_df = create_literal_df(
        documents.sparkSession, rows, "number bigint, label int, text string"
    )
    template_df = template_df.withColumn("words", _words("text"))

    template_ngrams = (
        _with_ngrams(template_df, F.col("words")).select("label", "ngrams").collect()
    )
    vocabulary = sorted({ngram for _, ngrams in template_ngrams for ngram in ngrams})
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    templates_by_family: list[list[list[int]]] = [[] for _ in families]
    for label, ngrams in template_ngrams:
        if label and ngrams:
            templates_by_family[label].append(
                [ngram_to_index[ngram] for ngram in ngrams]
            )

    background = _with_ngrams(
        _sample_background_text(documents, max_sample, separator, seed), F.col("words")
    )
    background = evaluate_once(
        background, features=_vocabulary_indices(vocabulary, "ngrams")
    )
    all_templates = F.flatten(
        array_literal(templates_by_family, "array<array<array<int>>>")
    )
    is_notice = F.exists(
        all_templates, lambda template: _similarity(F.col("features"), template) >= 0.5
    )
    examples = _build_training_examples(
        template_df,
        len(rows),
        materialize(background.filter(~is_notice).select("words", "draw")),
        seed,
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="ngrams", outputCol="features"
    )
    train_df = vectorizer.transform(examples.filter(~F.col("held_out"))).coalesce(
        TRAINING_TASKS
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=50
    ).fit(train_df)
    weights = lr_model.coefficientMatrix.toArray().T.round(3)
    intercepts = lr_model.interceptVector.toArray().round(3)
    model = LicenseModel(
        families, vocabulary, weights.tolist(), intercepts.tolist(), templates_by_family
    )
    return _calibrate(model, examples.filter("held_out"))


def _split_alternatives(passage: Column) -> Column:
    """Split a multi-license paragraph into one declaration per license; wrap any other in a one-element array."""
    prefix = F.lit("Licensed under ")
    alternatives = F.transform(
        F.split(passage, ALTERNATIVE_PATTERN),
        lambda part, i: F.concat_ws("", F.when(i > 0, prefix), part),
    )
    has_keyword = passage.contains(" under") | passage.contains("-Identifier")
    return F.when(
        has_keyword & passage.rlike(DECLARATION_PATTERN), alternatives
    ).otherwise(F.array(passage))


def find_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.7,
    separator: str = PARAGRAPH_BREAK_PATTERN,
) -> DataFrame:
    """Classify every paragraph without a shuffle and return those not predicted as ``unknown``.

    A paragraph gets one prediction per license alternative it lists. Ties resolve to ``unknown``, then to the first
    family by name. Null and empty texts produce no rows, and duplicate input rows produce duplicate findings. Long
    texts are not truncated; a task holds the full text in memory, plus about 100 bytes per word of one paragraph.

    Returns:
        A DataFrame with ``doc_id``, the 0-based ``paragraph`` index, its text as ``passage``, the predicted
        ``family``, its calibrated ``probability``, and the ``similarity`` to that family's nearest template.
        ``confirmed`` is true if the probability exceeds 0.5 and the similarity is at least ``min_similarity``.
        ``evidence`` is the probability times the fraction of the paragraph matched by a template, so a full notice
        outweighs a license name in a long clause.
    """
    paragraphs = documents.select(
        "doc_id", F.posexplode(F.split("text", separator)).alias("paragraph", "passage")
    )
    alternatives = paragraphs.withColumn(
        "offer", F.explode(_split_alternatives(F.col("passage")))
    )
    paragraphs = evaluate_once(alternatives, words=_words("offer"))
    paragraphs = evaluate_once(
        paragraphs, features=_vocabulary_indices(model.vocabulary, _ngrams("words"))
    )
    paragraphs = evaluate_once(paragraphs, logits=model.logits("features"))
    label = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    candidates = paragraphs.filter(label > 0)

    templates = array_literal(model.templates, "array<array<array<int>>>")[label]
    similarities = F.transform(
        templates, lambda template: _similarity(F.col("features"), template)
    )
    probability = _softmax_probability("logits", F.array_max("logits"))
    max_overlap = F.array_max(
        F.transform(
            templates, lambda template: F.size(F.array_intersect("features", template))
        )
    )
    return evaluate_once(
        candidates, similarity=F.array_max(similarities), probability=probability
    ).select(
        "doc_id",
        "paragraph",
        "passage",
        array_literal(model.families, "array<string>")[label].alias("family"),
        "probability",
        "similarity",
        ((F.col("probability") > 0.5) & (F.col("similarity") >= min_similarity)).alias(
            "confirmed"
        ),
        (
            F.col("probability")
            * max_overlap
            / F.greatest(2 * F.size("words") - 1, F.lit(1))
        ).alias("evidence"),
    )


def summarize_licenses(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_licenses`` to one row per distinct ``doc_id`` in the corpus, including null.

    Many notices state "all rights reserved" before granting a license, so ``proprietary`` is the primary license
    only if no other is confirmed.

    Returns:
        A DataFrame with ``doc_id``, the confirmed ``license`` with the most evidence (or ``unknown``), all
        confirmed ``licenses`` in sorted order, the ``paragraphs`` that declare them, and the number of
        ``unconfirmed`` predictions, which warrant manual review.
    """

    def when_confirmed(col_name: str) -> Column:
        return F.when(F.col("confirmed"), F.col(col_name))

    combined = findings.unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    family_stats = combined.groupBy(
        "doc_id", when_confirmed("family").alias("family")
    ).agg(
        deterministic_sum(when_confirmed("evidence")).alias("evidence"),
        F.collect_set(when_confirmed("paragraph")).alias("paragraphs"),
        F.count_if(~F.col("confirmed")).alias("unconfirmed"),
    )
    top_family = F.max(F.struct(F.col("family") != PROPRIETARY, "evidence", "family"))[
        "family"
    ]
    return family_stats.groupBy("doc_id").agg(
        F.coalesce(top_family, F.lit(UNKNOWN)).alias("license"),
        F.sort_array(F.collect_list("family")).alias("licenses"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("paragraphs")))).alias(
            "paragraphs"
        ),
        F.sum("unconfirmed").alias("unconfirmed"),
    )
