"""Multiclass second-order gradient-boosted trees on Spark (Chen and Guestrin, 2016).

Each round adds one tree per class to the softmax margins. One pass over the data grows the current trees of all models
by one level: tasks sum gradients per node, feature and bin, and only the aggregated histograms reach the driver. The
sums are integers, so a model does not depend on row order or partitioning. Rows are binned once and cached on the
executors in blocks. Training takes at most ``trees * max_depth`` passes, regardless of the row count.
"""

import json
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal
from tillcast.operators.frames import bounded_sample
from tillcast.runtime import cache_and_checkpoint, compute_iterative_task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 256
GRADIENT_UNIT = 2.0**-24
MIN_ROWS_PER_TASK = 10_000
# Checkpoint the margins at this interval, so that each pass only applies the trees added since the last checkpoint.
PASSES_PER_CHECKPOINT = 25
BLOCK_ROWS = 50_000
# Maximum fan-in of the tree reduction. With more tasks, partial sums are merged on the executors first.
MAX_SUMS_PER_MERGE = 32


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting.

    Attributes:
        trees: Maximum number of boosting rounds. Each round adds one tree per class.
        max_depth: Maximum tree depth.
        min_leaf_weight: Minimum sum of Hessians in a leaf.
        split_penalty: Gain threshold that a split must exceed.
        leaf_penalty: L2 regularization term added to each leaf's Hessian sum, which shrinks low-weight leaves.
        learning_rate: Shrinkage factor applied to each leaf's optimal value.
        validation_share: Fraction of rows held out from the trial model to select the number of rounds.
        max_sample: Maximum number of rows sampled to compute quantile bin thresholds. Splits are scored on all rows.
        seed: Random seed for the validation split and the quantile sample.
    """

    trees: int = 100
    max_depth: int = 5
    min_leaf_weight: float = 3.0
    split_penalty: float = 5.0
    leaf_penalty: float = 1.0
    learning_rate: float = 0.3
    validation_share: float = 0.15
    max_sample: int = 20_000
    seed: int = 0


class Node(NamedTuple):
    """A tree node. Rows go to ``left`` if feature ``input`` is at most ``threshold``. A leaf points to itself."""

    left: int
    right: int
    value: float = 0.0
    input: int = 0
    threshold: float = 0.0


Tree = list[Node]


@dataclass(frozen=True)
class Forest:
    """A fitted model: a ``base`` margin per class, and one tree per class and round, at most ``depth`` levels deep."""

    base: list[float]
    depth: int
    rounds: list[list[Tree]] = field(default_factory=list)

    def to_json(self) -> str:
        """Serialize the model to a single-line JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Forest":
        """Deserialize a model written by ``to_json``."""
        parsed = cls(**json.loads(text))
        return replace(
            parsed,
            rounds=[
                [[Node(*node) for node in tree] for tree in trees]
                for trees in parsed.rounds
            ],
        )

    def _steps(self, inputs: Column) -> Column:
        """Return the margin update per round and class. The plan size is independent of the number of trees."""

        def leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return tree[
                    F.when(
                        inputs[node["input"]] <= node["threshold"], node["left"]
                    ).otherwise(node["right"])
                ]

            return F.aggregate(
                array_literal([0] * self.depth, "array<int>"), tree[0], descend
            )["value"]

        nodes = [
            [[node._asdict() for node in tree] for tree in trees]
            for trees in self.rounds
        ]
        node_type = (
            "struct<left int, right int, value double, input int, threshold double>"
        )
        return F.transform(
            array_literal(nodes, f"array<array<array<{node_type}>>>"),
            lambda trees: F.transform(trees, leaf_value),
        )

    def margins(self, inputs: Column, start: Column | None = None) -> Column:
        """Return the per-class margins for the feature array ``inputs``, starting from ``start`` or else ``base``."""
        return F.aggregate(
            self._steps(inputs),
            array_literal(self.base, "array<double>") if start is None else start,
            _add_margins,
        )

    def margins_in_batches(self, inputs: Column) -> Column:
        """Compute ``margins`` with an Arrow UDF. Bit-identical and much faster, but requires Python workers."""
        # Capture plain lists only: pickling the class would pull in imports of this package.
        base, rounds = self.base, self.rounds

        @F.arrow_udf("array<double>")
        def forest_margins(batch: pa.Array) -> pa.Array:
            features = np.ascontiguousarray(_as_matrix(batch, len(batch[0])).T)
            margins = _update_margins(
                rounds, features, np.array(base)[:, None].repeat(len(batch), 1)
            )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(base), margins.T.ravel()
            )

        return forest_margins(inputs)

    def margins_by_round(self, inputs: Column) -> Column:
        """Return the base margins followed by the cumulative ``margins`` after each round."""

        def append_round(acc: Column, step: Column) -> Column:
            return F.concat(acc, F.array(_add_margins(F.element_at(acc, -1), step)))

        return F.aggregate(
            self._steps(inputs),
            array_literal([self.base], "array<array<double>>"),
            append_round,
        )

    def margins_by_round_in_batches(self, inputs: Column) -> Column:
        """Compute bit-identical ``margins_by_round`` with an Arrow UDF. Null ``inputs`` are skipped and yield null."""
        base, rounds = self.base, self.rounds

        @F.arrow_udf("array<array<double>>")
        def forest_margins_by_round(batch: pa.Array) -> pa.Array:
            non_null = batch.drop_null()
            num_classes = len(base)
            num_stages = len(rounds) + 1
            if not len(non_null):
                return pa.nulls(len(batch), pa.list_(pa.list_(pa.float64())))
            features = np.ascontiguousarray(_as_matrix(non_null, len(non_null[0])).T)
            margins = [np.array(base)[:, None].repeat(len(non_null), 1)]
            for trees in rounds:
                margins.append(_update_margins([trees], features, margins[-1]))
            values = np.transpose(margins, (2, 0, 1)).ravel()
            by_round = pa.ListArray.from_arrays(
                np.arange(len(non_null) * num_stages + 1) * num_classes, values
            )
            end_offsets = (
                batch.is_valid().to_numpy(zero_copy_only=False).cumsum() * num_stages
            )
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), by_round, mask=batch.is_null()
            )

        return forest_margins_by_round(inputs)


def _add_margins(margins: Column, step: Column) -> Column:
    return F.zip_with(margins, step, lambda margin, delta: margin + delta)


def softmax(margins: Column, num_classes: int) -> list[Column]:
    """Convert margins to one probability column per class."""
    exp_margins = [
        F.exp(margins[label] - F.array_max(margins)) for label in range(num_classes)
    ]
    return [exp_margin / sum(exp_margins) for exp_margin in exp_margins]


def _traverse_subtree(
    node_id: int, tree: Tree, features: np.ndarray, dtype: type
) -> np.ndarray:
    node = tree[node_id]
    if node.left == node_id:
        return dtype(node_id)
    left = _traverse_subtree(node.left, tree, features, dtype)
    right = _traverse_subtree(node.right, tree, features, dtype)
    goes_left = (features[node.input] <= node.threshold).view(np.uint8)
    # Branchless equivalent of np.where, which branches on every row and is many times slower.
    return right ^ (goes_left * (left ^ right))


def _predict_leaves(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. ``features`` has shape (features, rows), so each split is vectorized over rows."""
    dtype = np.min_scalar_type(len(tree)).type
    return (
        _traverse_subtree(0, tree, features, dtype)
        if len(tree) > 1
        else np.zeros(features.shape[1], dtype)
    )


def _update_margins(
    rounds: list[list[Tree]], features: np.ndarray, margins: np.ndarray
) -> np.ndarray:
    """Return a copy of ``margins``, of shape (classes, rows), with ``rounds`` applied."""
    margins = margins.copy()
    for trees in rounds:
        for class_margins, tree in zip(margins, trees):
            class_margins += np.array([node.value for node in tree]).take(
                _predict_leaves(tree, features)
            )
    return margins


class _FeatureBins:
    """Bin thresholds for all features. The concatenated bins form the *cells* of a flat histogram."""

    def __init__(self, thresholds: np.ndarray):
        self.thresholds = [
            np.unique(feature_thresholds) for feature_thresholds in thresholds
        ]
        bin_counts = [
            len(feature_thresholds) + 1 for feature_thresholds in self.thresholds
        ]
        self.first_cells = np.cumsum([0, *bin_counts[:-1]])
        self.cell_inputs = np.arange(len(bin_counts)).repeat(bin_counts)

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value. Missing values go to the feature's last bin."""
        return np.array(
            list(map(np.searchsorted, self.thresholds, features)),
            np.min_scalar_type(BINS - 1),
        )

    def on_values(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to the bins' upper bounds."""
        return [
            (
                node
                if node.left == node_id
                else node._replace(
                    threshold=float(self.thresholds[node.input][node.threshold])
                )
            )
            for node_id, node in enumerate(tree)
        ]


# Maps each model index to a batch of its training rows: (binned features, one-hot labels, per-class margins).
_Block = dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _pack_blocks(
    bins: _FeatureBins, bases: list[list[float]], rows: Iterable[Row]
) -> Iterator[_Block]:
    """Pack rows of (features, label, one training-subset flag per model) into blocks."""
    for batch in batched(rows, BLOCK_ROWS):
        features, labels, *subset_masks = zip(*batch)
        binned, one_hot = (
            bins.of(np.array(features, float).T),
            np.array(labels) == np.arange(len(bases[0]))[:, None],
        )
        yield {
            model_id: (
                binned.compress(mask, 1),
                one_hot.compress(mask, 1),
                np.array(base)[:, None].repeat(mask.sum(), 1),
            )
            for model_id, (mask, base) in enumerate(
                zip(np.array(subset_masks, bool), bases)
            )
        }


def _update_block(recent: dict[int, list[list[Tree]]], block: _Block) -> _Block:
    """Apply the ``recent`` rounds to the block's margins and drop models that have finished training."""
    return {
        model_id: (binned, one_hot, _update_margins(recent[model_id], binned, margins))
        for model_id, (binned, one_hot, margins) in block.items()
        if model_id in recent
    }


def _block_histograms(
    bins: _FeatureBins, requests: dict[int, tuple], block: _Block
) -> np.ndarray:
    """Compute the block's gradient and Hessian histograms for each requested leaf.

    Both are accumulated in one pass as the real and imaginary parts of a complex number. A block's sums are integers
    small enough to be exact in floating point.
    """
    histograms = []
    for model_id, (recent, trees, open_leaves) in requests.items():
        binned, one_hot, margins = block[model_id]
        margins = _update_margins(recent, binned, margins)
        exp_margins = np.exp(margins - margins.max(axis=0))
        normalizer = exp_margins.sum(axis=0)
        leaves = [_predict_leaves(tree, binned) for tree in trees]
        for label, leaf in open_leaves:
            rows = np.flatnonzero(leaves[label] == leaf)
            probs = exp_margins[label].take(rows) / normalizer.take(rows)
            derivatives = np.column_stack(
                [probs - one_hot[label].take(rows), 2 * probs * (1 - probs)]
            )
            quantized = np.rint(derivatives / GRADIENT_UNIT).view(complex).ravel()
            sums = np.zeros(len(bins.cell_inputs), complex)
            for offset, bin_indices in zip(
                bins.first_cells, binned.take(rows, axis=1) if leaf else binned
            ):
                np.add.at(sums[offset:], bin_indices.astype(np.intp), quantized)
            histograms.append([sums.real, sums.imag])
    return np.array(histograms).astype(np.int64)


@dataclass
class _TrainingState:
    """Training state of one model. Its trees split on bin indices.

    Attributes:
        recent: Completed rounds not yet applied to the checkpointed margins.
        trees: Trees of the current round, one per class.
        open_leaves: The (class, node index) of each leaf to build a histogram for in the next pass: either a root or
            the sibling with the smaller Hessian sum.
        siblings: Maps each non-root open leaf to its sibling and their parent's histogram, for histogram subtraction.
        depth: Number of levels grown so far.
    """

    recent: list[list[Tree]]
    trees: list[Tree] = field(default_factory=list)
    open_leaves: list[tuple[int, int]] = field(default_factory=list)
    siblings: dict[tuple[int, int], tuple[int, np.ndarray]] = field(
        default_factory=dict
    )
    depth: int = 0

    def plant(self, num_classes: int) -> None:
        self.trees, self.siblings, self.depth = (
            [[Node(0, 0)] for _ in range(num_classes)],
            {},
            0,
        )
        self.open_leaves = [(label, 0) for label in range(num_classes)]

    def deepen(
        self, histograms: Iterator[np.ndarray], bins: _FeatureBins, config: Boosting
    ) -> None:
        """Set the value of each leaf in the last level, and apply its best split if the gain exceeds the penalty."""

        def structure_score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + config.leaf_penalty)

        def make_leaf(node_id: int, sums: np.ndarray) -> Node:
            return Node(
                node_id,
                node_id,
                float(
                    -config.learning_rate * sums[0] / (sums[1] + config.leaf_penalty)
                ),
            )

        leaf_histograms = dict(zip(self.open_leaves, histograms))
        for (label, leaf), (sibling, parent_histogram) in self.siblings.items():
            leaf_histograms[label, sibling] = (
                parent_histogram - leaf_histograms[label, leaf]
            )
        self.siblings, self.depth = {}, self.depth + 1
        for (label, leaf), histogram in sorted(leaf_histograms.items()):
            tree = self.trees[label]
            cumulative = histogram.cumsum(axis=1)
            # Every feature's bins sum to the same total.
            total = cumulative[:, -1:] // len(bins.thresholds)
            node_sums = total[:, 0] * GRADIENT_UNIT
            left_sums = (cumulative - total * bins.cell_inputs) * GRADIENT_UNIT
            right_sums = node_sums[:, None] - left_sums
            is_valid = np.minimum(left_sums[1], right_sums[1]) >= config.min_leaf_weight
            gains = np.where(
                is_valid,
                structure_score(left_sums)
                + structure_score(right_sums)
                - structure_score(node_sums),
                0,
            )
            best_cell = gains.argmax()
            tree[leaf] = make_leaf(leaf, node_sums)
            if gains[best_cell] > config.split_penalty:
                left = len(tree)
                right = len(tree) + 1
                feature = int(bins.cell_inputs[best_cell])
                tree[leaf] = Node(
                    left,
                    right,
                    tree[leaf].value,
                    feature,
                    int(best_cell - bins.first_cells[feature]),
                )
                tree += [
                    make_leaf(left, left_sums[:, best_cell]),
                    make_leaf(right, right_sums[:, best_cell]),
                ]
                smaller, larger = (
                    (left, right)
                    if left_sums[1, best_cell] <= right_sums[1, best_cell]
                    else (right, left)
                )
                self.siblings[label, smaller] = larger, histogram
        self.open_leaves = list(self.siblings) if self.depth < config.max_depth else []


def _as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _aggregate_histograms(
    blocks: RDD, active_states: dict[int, _TrainingState], bins: _FeatureBins
) -> np.ndarray:
    """Compute the histograms of all open leaves in a single pass."""
    requests = {
        model_id: (state.recent, state.trees, state.open_leaves)
        for model_id, state in active_states.items()
    }
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), MAX_SUMS_PER_MERGE))
    )
    return blocks.map(partial(_block_histograms, bins, requests)).treeReduce(
        np.add, reduce_depth
    )


def _compute_bin_thresholds(examples: DataFrame, config: Boosting) -> np.ndarray:
    """Return each feature's ascending bin upper bounds, excluding the last bin."""
    sample = bounded_sample(
        examples.select("id", "inputs"), config.max_sample, "id", config.seed
    ).toArrow()
    features = np.nan_to_num(
        _as_matrix(sample["inputs"].combine_chunks(), len(sample["inputs"][0]))
    )
    return np.quantile(features, np.arange(1, BINS) / BINS, axis=0, method="lower").T


def train_forests(
    examples: DataFrame, num_classes: int, subsets: Sequence[Column], config: Boosting
) -> list[Forest]:
    """Train one model per subset of rows, sharing each pass over the data between all models.

    Each model starts from its subset's class priors with add-one smoothing. It stops early if no split in a round
    exceeds the split penalty, since neither that round nor any later one would change the model.

    Args:
        examples: Materialized DataFrame with a unique ``id``, a feature array ``inputs`` and a zero-based ``label``.
        num_classes: Number of classes.
        subsets: One boolean column per model that selects its training rows.
        config: Boosting hyperparameters.
    """
    count_exprs = [
        F.array(
            *[
                F.count_if(subset & (F.col("label") == label))
                for label in range(num_classes)
            ]
        )
        for subset in subsets
    ]
    num_rows, *class_counts = examples.agg(F.count("*"), *count_exprs).first()
    forests = [
        Forest(np.log1p(counts).tolist(), config.max_depth) for counts in class_counts
    ]
    if num_rows == 0:
        return forests
    spark = examples.sparkSession
    bins = _FeatureBins(_compute_bin_thresholds(examples, config))
    repartitioned = examples.select("inputs", "label", *subsets).repartition(
        compute_iterative_task_count(spark, num_rows, MIN_ROWS_PER_TASK)
    )
    pack_partition = partial(_pack_blocks, bins, [forest.base for forest in forests])
    blocks = cache_and_checkpoint(
        spark, repartitioned.rdd.mapPartitions(pack_partition)
    )
    active_states = {model_id: _TrainingState([]) for model_id in range(len(forests))}
    num_passes = 0
    try:
        while active_states:
            for state in active_states.values():
                if not state.open_leaves:
                    state.plant(num_classes)
            histograms = iter(_aggregate_histograms(blocks, active_states, bins))
            for model_id, state in list(active_states.items()):
                state.deepen(histograms, bins, config)
                has_split = max(map(len, state.trees)) > 1
                if has_split and not state.open_leaves:
                    forests[model_id].rounds.append(
                        list(map(bins.on_values, state.trees))
                    )
                    state.recent.append(state.trees)
                if not has_split or len(forests[model_id].rounds) >= config.trees:
                    del active_states[model_id]
            num_passes += 1
            if active_states and num_passes % PASSES_PER_CHECKPOINT == 0:
                recent = {
                    model_id: state.recent for model_id, state in active_states.items()
                }
                stale_blocks, blocks = blocks, cache_and_checkpoint(
                    spark, blocks.map(partial(_update_block, recent))
                )
                stale_blocks.unpersist()
                for state in active_states.values():
                    state.recent = []
    finally:
        blocks.unpersist()
    return forests
