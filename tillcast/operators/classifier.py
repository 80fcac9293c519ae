"""The timing model: boosted trees that predict which of three windows a customer's next purchase falls in.

The number of boosting rounds is selected from a validation curve. A trial model is trained on most customers and
evaluated on the held-out rest after every round. The final model is trained on all customers and truncated to the best
number of rounds. No round depends on a later one, so both models are trained in the same passes over the data.
"""

import logging
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.classes import LATE, MIDDLE, SOON, TIMING_CLASSES, horizon_label
from tillcast.functions.hashing import uniform_hash
from tillcast.functions.literals import create_literal_df
from tillcast.operators.boosting import Boosting, Forest, train_forests, softmax
from tillcast.operators.features import FEATURES
from tillcast.operators.frames import evaluate_once
from tillcast.runtime import materialize

logger = logging.getLogger(__name__)

LOSS_DECIMALS = 9
CURVE_COLUMNS = "rounds int, mean_loss double, is_chosen boolean"
# Column expressions traverse every tree row by row. Models with more rounds than this are scored in Arrow batches.
MAX_ROUNDS_AS_EXPRESSION = 25


def _inputs() -> Column:
    return F.array(*FEATURES).cast("array<double>")


def log_loss(probabilities: list[Column]) -> Column:
    """Return the negative natural log of the probability assigned to the true ``label``."""
    label_prob = F.coalesce(
        *[
            F.when(F.col("label") == label, prob)
            for label, prob in enumerate(probabilities)
        ]
    )
    return F.coalesce(0.0 - F.log(label_prob), F.lit(math.inf))


def is_validation(boosting: Boosting) -> Column:
    """Return whether a customer is held out for validation. Deterministic given the customer ID and seed."""
    return (
        uniform_hash(boosting.seed, F.lit("validation"), "customer_id")
        < boosting.validation_share
    )


def _margins_by_round(trial: Forest, inputs: Column) -> Column:
    use_expression = len(trial.rounds) <= MAX_ROUNDS_AS_EXPRESSION
    return (
        trial.margins_by_round(inputs)
        if use_expression
        else trial.margins_by_round_in_batches(inputs)
    )


def _losses_by_round(trial: Forest, inputs: Column, max_rounds: int) -> Column:
    """Return a customer's loss after each round, padded with the last loss if the trial model stopped early."""
    losses = F.transform(
        _margins_by_round(trial, inputs),
        lambda margins: log_loss(softmax(margins, len(TIMING_CLASSES))),
    )
    pad_length = max_rounds - len(trial.rounds)

    def pad_losses(values: Column) -> Column:
        return F.concat(
            F.slice(values, 2, max_rounds),
            F.array_repeat(F.element_at(values, -1), pad_length),
        )

    return F.transform(F.array(losses), pad_losses)[0]


def _validation_curve(
    trial: Forest, examples: DataFrame, max_rounds: int
) -> list[float]:
    """Return the per-round mean of ``_losses_by_round``. Losses use codegen and are computed for trained rounds only."""
    margins = examples.select(
        "label", F.posexplode(_margins_by_round(trial, F.col("inputs")))
    )
    losses = margins.select(
        "pos", log_loss(softmax(F.col("col"), len(TIMING_CLASSES))).alias("loss")
    )
    means = [
        round(mean, LOSS_DECIMALS)
        for _, mean in sorted(losses.groupBy("pos").avg("loss").collect())
    ]
    return (means + means[-1:] * max_rounds)[1 : max_rounds + 1]


@dataclass(frozen=True)
class TuningResult:
    """The final model and the trial model used to select its number of rounds.

    Attributes:
        model: Final model, trained on all given customers, including the validation set.
        rounds: Smallest number of rounds that minimizes the mean loss, or the maximum if the validation set is empty.
        curve: Mean validation loss of the trial model after each round.
        trial: Trial model, trained without the validation set.
        boosting: Hyperparameters of both models.
    """

    model: Forest
    rounds: int
    curve: list[float]
    trial: Forest
    boosting: Boosting

    def curve_report(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``CURVE_COLUMNS`` per round. Losses are null if the validation set is empty."""
        losses = enumerate(self.curve or [None] * self.boosting.trees, start=1)
        rows = [
            {"rounds": count, "mean_loss": loss, "is_chosen": count == self.rounds}
            for count, loss in losses
        ]
        return create_literal_df(spark, rows, CURVE_COLUMNS)

    def with_trial(self, features: DataFrame) -> DataFrame:
        """Add ``is_validation``, per-round ``trial_losses`` for held-out train customers, and the chosen ``rounds``."""
        is_held_out = (F.col("split") == "train") & is_validation(self.boosting)
        losses = F.when(
            is_held_out,
            _losses_by_round(self.trial, F.col("_inputs"), self.boosting.trees),
        )
        trial_cols = {
            "is_validation": is_held_out,
            "trial_losses": losses,
            "rounds": F.lit(self.rounds),
        }
        return (
            evaluate_once(features, _inputs=F.when(is_held_out, _inputs()))
            .withColumns(trial_cols)
            .drop("_inputs")
        )


def tune_horizon_classifier(
    train: DataFrame, boosting: Boosting = Boosting()
) -> TuningResult:
    """Tune the number of rounds and train a model on all rows to predict ``label`` from ``FEATURES``.

    The result does not depend on row order. The validation curve is computed in a single pass.
    """
    examples = train.select("customer_id", _inputs(), "label", is_validation(boosting))
    examples = materialize(examples.toDF("id", "inputs", "label", "kept_back"))
    trial, full_model = train_forests(
        examples, len(TIMING_CLASSES), [~F.col("kept_back"), F.lit(True)], boosting
    )
    if not full_model.rounds:
        logger.warning(
            "Too few customers to learn from: the timing model will predict one class for everyone."
        )
    curve = _validation_curve(trial, examples.filter("kept_back"), boosting.trees)
    best_rounds = curve.index(min(curve)) + 1 if curve else boosting.trees
    return TuningResult(
        replace(full_model, rounds=full_model.rounds[:best_rounds]),
        best_rounds,
        curve,
        trial,
        boosting,
    )


def fit_horizon_classifier(train: DataFrame, boosting: Boosting = Boosting()) -> Forest:
    """Run ``tune_horizon_classifier`` and return only the final model."""
    return tune_horizon_classifier(train, boosting).model


def tune_on_train_split(
    features: DataFrame, boosting: Boosting = Boosting()
) -> TuningResult:
    """Tune and train on the customers whose ``split`` is ``"train"``."""
    return tune_horizon_classifier(features.filter(F.col("split") == "train"), boosting)


def fit_on_train_split(features: DataFrame, boosting: Boosting = Boosting()) -> Forest:
    """Run ``tune_on_train_split`` and return only the final model."""
    return tune_on_train_split(features, boosting).model


def predict_horizon(model: Forest, features: DataFrame) -> DataFrame:
    """Add the class probabilities ``p0`` to ``p2``, ``predicted_class`` and its display label ``next_purchase``.

    Ties go to the lower class index, which is the later purchase window.
    """
    margins_fn = (
        model.margins
        if len(model.rounds) <= MAX_ROUNDS_AS_EXPRESSION
        else model.margins_in_batches
    )
    with_margins = evaluate_once(
        evaluate_once(features, _inputs=_inputs()),
        _margins=margins_fn(F.col("_inputs")),
    )
    class_probs = enumerate(softmax(F.col("_margins"), len(TIMING_CLASSES)))
    with_probs = with_margins.select(
        *features.columns, *[prob.alias(f"p{label}") for label, prob in class_probs]
    )
    max_prob = F.greatest("p0", "p1", "p2")
    predicted = (
        F.when(F.col("p0") == max_prob, LATE)
        .when(F.col("p1") == max_prob, MIDDLE)
        .otherwise(SOON)
    )
    return with_probs.withColumns(
        {"predicted_class": predicted, "next_purchase": horizon_label(predicted)}
    )
