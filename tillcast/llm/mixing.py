"""Resample sources to target weights using pivotal dependent rounding, implemented entirely in Spark expressions.

To upsample a source by 1.4x, each document is included once, and a second time with probability 0.4. Independent
sampling would accumulate rounding error and miss the target. The pivotal method (Deville and Tillé, 1998) instead
pairs two documents and randomly redistributes their expected extra words until one has a full copy or none. The
other carries the remainder up a reduction tree, so only one document per source is left to round.

A long document would outlast all its shorter partners and be rounded last, with an error of up to half its length.
To avoid this, each of a source's few long documents is first paired against all shorter documents combined.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import open_unit_hash
from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.operators.frames import (
    lookup_join,
    null_safe_join,
    salted_join,
    unique_column_name,
    with_global_rank,
)
from tillcast.runtime import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc_id", "source"]
# A document is long if it exceeds this fraction of its source's size, so each source has fewer than 64 of them.
LONG_DOCUMENT_FRACTION = 1 / 64

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. ``None`` matches the null source, and unlisted sources get ``default``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources_df.sparkSession, rows, "source string, weight double"
        )
        return null_safe_join(sources_df, weights_df, ["source"]).fillna(
            default, ["weight"]
        )

    return add_weights


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_global_rank(sources_df, [F.asc_nulls_last("source")])
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", array_literal(weights, "array<double>")[index]
        ).drop("rank")

    return add_weights


def compute_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column that splits ``budget`` times the total size across sources by ``weight``.

    Targets are capped at ``max_epochs`` times ``source_size``. The excess is redistributed by weight until no source
    exceeds its cap or all are capped. Each iteration is one Spark aggregation, since there may be very many sources.
    """
    total_size, min_weight = sources_df.agg(
        F.sum("source_size"), F.min("weight")
    ).first()
    if min(budget, max_epochs, min_weight or 0) < 0:
        raise ValueError("The budget, the epochs and the weights must not be negative.")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_scale = (
            (budget * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources_df.withColumn(
                "target", F.least(cap, F.col("weight") * scale)
            )
        scale = next_scale


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Run one pivotal step between the undecided (``open``) document and the next candidate.

    The probabilities preserve each document's expected ``mass``. The winner either reaches a full copy and is
    appended to ``won``, or absorbs all the mass and stays undecided.
    """
    current = state["open"]
    total_mass = current["mass"] + challenger["mass"]
    max_mass = F.least(current["size"], total_mass)
    min_mass = F.greatest(total_mass - challenger["size"], F.lit(0.0))
    current_wins = (
        challenger["draw"] * (max_mass - min_mass) < current["mass"] - min_mass
    )
    winner = F.when(current_wins, current).otherwise(challenger)
    loser = F.when(current_wins, challenger).otherwise(current)
    selected_state = _pivotal_state(
        loser.withField("mass", total_mass - winner["size"]),
        F.concat(state["won"], F.array(winner["doc_id"])),
    )
    return F.when(winner["size"] <= total_mass, selected_state).otherwise(
        _pivotal_state(winner.withField("mass", total_mass), state["won"])
    )


def _pivotal_state(undecided: Column, selected_ids: Column) -> Column:
    return F.struct(undecided.alias("open"), selected_ids.alias("won"))


def _reduce_tree_nodes(candidates_df: DataFrame, random_draw: Column) -> DataFrame:
    """Reduce each tree node with pivotal steps, in descending size order so that similar sizes are paired."""
    candidate = F.struct("size", "doc_id", "mass", random_draw.alias("draw"))
    nodes_df = candidates_df.groupBy("source", "node").agg(
        F.sort_array(F.collect_list(candidate), False).alias("queue")
    )
    id_type = dict(candidates_df.dtypes)["doc_id"]
    state_type = f"struct<open struct<size bigint, doc_id {id_type}, mass double, draw double>, won array<{id_type}>>"
    initial_state = _pivotal_state(F.col("queue")[0], F.array()).cast(state_type)
    final_state = F.aggregate(
        F.slice("queue", 2, F.size("queue")), initial_state, _pivotal_step
    )
    return materialize(
        nodes_df.select("source", "node", F.inline(F.array(final_state)))
    )


def pivotal_round(fractions_df: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Sample documents with probability ``fraction``, keeping each source's total ``size`` near its expected value.

    The ``documents`` column is the source's row count. Each tree node holds about ``fan_in`` documents regardless of
    source size. The last undecided document of each source is rounded to the nearest whole copy.
    """
    num_leaves = F.ceil(F.col("documents") / fan_in)
    candidates_df = fractions_df.select(
        *DOCUMENT_KEY,
        "size",
        (F.col("size") * F.col("fraction")).alias("mass"),
        F.floor(open_unit_hash(seed, "doc_id") * num_leaves).alias("node"),
    )
    num_nodes = fractions_df.agg(F.max(num_leaves)).first()[0] or 1
    selected_df = candidates_df.select(DOCUMENT_KEY).limit(0)
    while True:
        reduced_df = _reduce_tree_nodes(
            candidates_df, open_unit_hash(seed, "doc_id", F.lit(num_nodes))
        )
        selected_df = selected_df.union(reduced_df.select(F.explode("won"), "source"))
        candidates_df = reduced_df.select(
            "source", "open.*", F.floor(F.col("node") / fan_in).alias("node")
        )
        if num_nodes == 1:
            return selected_df.union(
                candidates_df.filter(2 * F.col("mass") >= F.col("size")).select(
                    DOCUMENT_KEY
                )
            )
        num_nodes = -(-num_nodes // fan_in)


def _pivotal_step_with_pool(pool: Column, document: Column) -> Column:
    """Run one pivotal step between the longest document in ``pool`` and the rest, which share their mass uniformly.

    The probabilities preserve every expected mass, unless the remaining documents cannot compensate for one of the
    two outcomes. In that case the outcome closer to the target is chosen deterministically.
    """
    remaining_size = pool["size"] - document["size"]
    excess = F.greatest(document["size"] - pool["mass"], F.lit(0.0))
    shortfall = F.greatest(pool["mass"] - remaining_size, F.lit(0.0))
    is_selected = F.when(
        excess == shortfall, document["draw"] * pool["size"] < pool["mass"]
    ).otherwise(excess < shortfall)
    remaining_mass = pool["mass"] - F.when(is_selected, document["size"]).otherwise(0)
    selected_ids = F.when(
        is_selected, F.concat(pool["won"], F.array(document["doc_id"]))
    ).otherwise(pool["won"])
    return F.struct(
        remaining_size.alias("size"),
        remaining_mass.alias("mass"),
        selected_ids.alias("won"),
    )


def round_long_first(fractions_df: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Round each source's long documents first, then apply ``pivotal_round`` to the rest with the remaining mass.

    All documents of a source must have the same ``fraction``, and their sizes must sum to ``source_size``.
    """
    is_long = F.col("size") > F.col("source_size") * LONG_DOCUMENT_FRACTION
    document = F.struct(
        "size", "doc_id", open_unit_hash(seed, "doc_id", F.lit("long")).alias("draw")
    )
    id_type = dict(fractions_df.dtypes)["doc_id"]
    full_pool = F.struct(
        "source_size", F.col("source_size") * F.col("fraction"), F.array()
    )
    initial_pool = full_pool.cast(
        f"struct<size bigint, mass double, won array<{id_type}>>"
    )
    final_pool = F.aggregate(
        F.sort_array(F.collect_list(document), False),
        initial_pool,
        _pivotal_step_with_pool,
    ).alias("pool")
    pools_df = materialize(
        fractions_df.filter(is_long)
        .groupBy("source", "source_size", "fraction")
        .agg(final_pool)
    )

    remaining_df = pools_df.select(
        "source",
        F.least(F.try_divide("pool.mass", "pool.size"), F.lit(1.0)).alias("remaining"),
    )
    short_df = lookup_join(fractions_df.filter(~is_long), remaining_df, ["source"])
    short_df = short_df.withColumn(
        "fraction", F.coalesce("remaining", "fraction")
    ).filter(F.col("fraction") > 0)
    return pivotal_round(short_df, seed, fan_in).union(
        pools_df.select(F.explode("pool.won"), "source")
    )


def plan_mix(
    documents_df: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 3,
    size: Column | None = None,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Each source deviates from its target by at most half of one of its documents, and by at most 1/128 of its size
    unless a long document is larger than all shorter ones combined. The plan is deterministic for given rows and
    seed, regardless of row order or partitioning. Null sources and IDs are treated as ordinary key values. Rows with
    the same ID and source count as one document, with their sizes summed. Zero-size documents, such as null or empty
    texts, get no copies. An empty corpus yields an empty plan. A very long text is held in memory in full only while
    its words are counted, at about 70 bytes per word.

    Args:
        documents_df: Documents with ``doc_id``, ``source`` and, unless ``size`` is given, ``text``.
        weight_fn: Assigns source weights; see ``named_weights`` and ``cycled_weights``.
        budget: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum contribution of a source, as a multiple of its size.
        size: Integer expression for a document's size. Defaults to its word count.
        seed: Random seed.
        fan_in: Number of documents per node of the reduction tree.

    Returns:
        A DataFrame with ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, ``copies``,
        and ``taken`` (``size`` times ``copies``).
    """
    if fan_in < 2:
        raise ValueError("A node must hold at least two documents.")
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    sizes_df = materialize(
        documents_df.groupBy(DOCUMENT_KEY).agg(F.sum(size).alias("size"))
    )
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    with_targets_df = lookup_join(
        sizes_df,
        compute_source_targets(materialize(weight_fn(sources_df)), budget, max_epochs),
        ["source"],
    )

    epochs = F.when(F.col("size") > 0, F.try_divide("target", "source_size")).otherwise(
        0.0
    )
    fractions_df = with_targets_df.withColumn(
        "fraction", epochs - F.floor(epochs)
    ).filter(F.col("fraction") > 0)
    selected_df = round_long_first(fractions_df, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = (F.floor(epochs) + F.coalesce("extra", F.lit(0))).cast("int")
    return null_safe_join(with_targets_df, selected_df, DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (F.col("size") * copies).alias("taken"),
    )


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row, unchanged, as many times as ``plan_mix`` specified.

    Rows with the same ID and source (compared null-safely) get the same number of copies. Rows that are missing from
    the plan or have zero copies, such as null and empty texts, are dropped. An empty corpus or plan yields no rows.
    Each text is shuffled once, in full, before it is replicated.
    """
    copies_col = unique_column_name("_copies", documents_df)
    copies_df = plan_df.filter(F.col("copies") > 0).select(
        *DOCUMENT_KEY, F.col("copies").alias(copies_col)
    )
    joined_df = salted_join(documents_df, copies_df, DOCUMENT_KEY, "inner")
    return joined_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)
