"""Backtests that check whether a customer's next order contained any item from their recommended basket.

Baskets and orders are arrays of menu slots. The rank of a customer's first hit is enough to determine
the outcome for every basket size.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.functions.scores import RANK_DECIMALS, rank_key
from tillcast.operators.frames import evaluate_once
from tillcast.operators.ratings import order_count, order_profiles, own_rate
from tillcast.operators.recommender import RecommenderFit
from tillcast.operators.universe import Menu, attach_slots, restrict_to_universe
from tillcast.settings import BASKET_SIZE

SCORE_BANDS = 10


def order_baskets(
    future_lines: DataFrame, menu: Menu, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in-universe lines into each order's earliest date and ``ordered`` slots. Supports streaming input."""
    lines = restrict_to_universe(
        future_lines.filter(F.col("customer_id").isNotNull()), menu
    )
    return lines.groupBy(*group_cols, "customer_id", "order_id").agg(
        F.min("order_date").alias("order_date"),
        F.sort_array(F.collect_set("slot")).alias("ordered"),
    )


def first_orders(orders: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each customer's first row from ``order_baskets``, ordered by date and then ``order_id``.

    Uses an aggregate instead of a window so that customers with many orders are partially aggregated before the shuffle.
    """
    first_order = F.min(F.struct("order_date", "order_id", "ordered")).alias("first")
    return (
        orders.groupBy(*group_cols, "customer_id")
        .agg(first_order)
        .select(*group_cols, "customer_id", "first.*")
    )


def next_order(
    future_lines: DataFrame, menu: Menu, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's first order in ``future_lines`` that contains an in-universe item, per group."""
    return first_orders(order_baskets(future_lines, menu, group_cols), group_cols)


def customers_with_next_order(fit: RecommenderFit) -> DataFrame:
    """Return the cluster-assigned customers that the fit can be evaluated on, each with their next order."""
    return fit.customers(next_order(fit.future, fit.model.menu))


def first_hit_rank(basket: Column) -> Column:
    """Return the 1-based rank of the first ``basket`` item that appears in ``ordered``, or null if there is none."""
    return F.array_min(
        F.transform(
            basket,
            lambda slot, index: F.when(F.array_contains("ordered", slot), index + 1),
        )
    )


def basket_success(first_hit: Column, basket_size: Column | int) -> Column:
    """Check whether the top ``basket_size`` items include a hit. Ranks past the end of a basket count as misses."""
    return F.coalesce(first_hit <= basket_size, F.lit(False))


def rank_hits(
    customers: DataFrame, basket: Column, menu: Menu, size: int = BASKET_SIZE
) -> DataFrame:
    """Return ``size`` rows per customer with a next order: each rank's item, ``hit`` and cumulative ``success``."""
    baskets = evaluate_once(
        evaluate_once(customers, basket=basket),
        first_hit=first_hit_rank(F.col("basket")),
    )
    ranks = baskets.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(size))))
    slot = F.try_element_at("basket", F.col("rank"))
    return ranks.select(
        "customer_id",
        "rank",
        "order_id",
        menu.item_at(slot).alias("item_id"),
        F.coalesce(F.array_contains("ordered", slot), F.lit(False))
        .cast("int")
        .alias("hit"),
        basket_success(F.col("first_hit"), F.col("rank")).cast("int").alias("success"),
    )


def hit_rate_at_k(
    baskets: DataFrame,
    group_cols: Sequence[str] = (),
    groups: DataFrame | None = None,
    max_k: int = BASKET_SIZE,
) -> DataFrame:
    """Compute the customer count, success count and hit rate for each basket size from 1 to ``max_k``.

    Args:
        baskets: DataFrame with ``basket`` and ``ordered`` columns. Empty baskets are excluded.
        group_cols: Columns to group by.
        groups: Values of ``group_cols`` to include in the result even if they have no customers.
        max_k: Largest basket size to evaluate.
    """
    trials = baskets.filter(F.size("basket") > 0).select(
        *group_cols,
        F.lit(True).alias("counted"),
        first_hit_rank(F.col("basket")).alias("first_hit"),
    )
    if groups is not None:
        trials = trials.unionByName(groups, allowMissingColumns=True)
    successes = [
        F.count_if(basket_success(F.col("first_hit"), k)) for k in range(1, max_k + 1)
    ]
    totals = trials.groupBy(*group_cols).agg(
        F.count("counted").alias("customers"), F.array(*successes).alias("by_size")
    )
    return totals.select(
        "*", F.posexplode("by_size").alias("position", "successes")
    ).select(
        *group_cols,
        (F.col("position") + 1).alias("basket_size"),
        "customers",
        "successes",
        F.try_divide("successes", "customers").alias("hit_rate"),
    )


def backtest(fit: RecommenderFit) -> DataFrame:
    """Compute the hit rates of a fitted recommender's baskets."""
    return hit_rate_at_k(
        evaluate_once(
            customers_with_next_order(fit), basket=fit.basket(in_batches=True)
        )
    )


def compare_baskets(
    customers: DataFrame,
    variants: Sequence[tuple[Mapping[str, Any], Column]],
    label_schema: str,
) -> DataFrame:
    """Compute the hit rates of several basket variants in a single pass over the customers.

    Args:
        customers: DataFrame with an ``ordered`` column.
        variants: For each variant, the label values that identify it in the result and its basket expression.
        label_schema: DDL schema of the label values.
    """
    labels, baskets = zip(*variants)
    exploded = customers.select(
        "ordered", F.posexplode(F.array(*baskets)).alias("variant", "basket")
    )
    label = array_literal(labels, f"array<struct<{label_schema}>>")[F.col("variant")]
    labelled = exploded.withColumn("name", label).select("name.*", "basket", "ordered")
    groups = create_literal_df(customers.sparkSession, labels, label_schema)
    return hit_rate_at_k(labelled, groups.columns, groups)


def score_calibration(fit: RecommenderFit, num_bands: int = SCORE_BANDS) -> DataFrame:
    """Compare scores with later order rates per score ``band``, separately for purchased and unpurchased items.

    Every rated item is paired with every rated customer who has a later order. A pair's later rate is the fraction
    of all that customer's later orders that contain the item. Bands are equal-width bins numbered from 0, and empty
    bands have null means. ``all_pairs`` and ``all_later_rate`` aggregate over all bands. Pairs are generated and
    partially aggregated within the customer's partition.
    """
    later_profiles = order_profiles(
        attach_slots(fit.future, fit.model.menu),
        {"later_inclusions": "slot"},
        order_count(),
    )
    customers = fit.customers(
        later_profiles.withColumnRenamed("orders", "later_orders")
    )
    slot, score = F.col("slot"), F.col("score")
    pairs = customers.withColumn(
        "slot", F.explode(array_literal(fit.model.coclusters.rated_slots, "array<int>"))
    ).select(
        own_rate(slot).isNotNull().cast("int").alias("is_actual"),
        fit.model.score(slot, fit.settings.content_ratio).alias("score"),
        (
            F.coalesce(F.try_element_at("later_inclusions", slot), F.lit(0))
            / F.col("later_orders")
        ).alias("later_rate"),
    )
    band = F.least(
        F.floor(rank_key(score * num_bands) / 10**RANK_DECIMALS), F.lit(num_bands - 1)
    ).cast("int")
    grid = [
        {"is_actual": is_actual, "band": band_index}
        for is_actual in (0, 1)
        for band_index in range(num_bands)
    ]
    band_stats = (
        pairs.withColumn("band", band)
        .unionByName(
            create_literal_df(pairs.sparkSession, grid, "is_actual int, band int"),
            allowMissingColumns=True,
        )
        .groupBy("is_actual", "band")
        .agg(
            F.count(score).alias("pairs"),
            F.avg(score).alias("mean_score"),
            F.avg("later_rate").alias("mean_later_rate"),
            F.avg((score - F.col("later_rate")) ** 2).alias("mean_squared_error"),
        )
    )
    window = Window.partitionBy("is_actual")
    total_pairs = F.sum("pairs").over(window)
    rate_sum = F.sum(F.col("pairs") * F.col("mean_later_rate")).over(window)
    return band_stats.coalesce(1).withColumns(
        {
            "all_pairs": total_pairs,
            "all_later_rate": F.try_divide(rate_sum, total_pairs),
        }
    )
