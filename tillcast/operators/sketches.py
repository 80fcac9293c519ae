"""Approximate aggregations using mergeable sketches, which shuffle a few KB per group instead of customer rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal
from tillcast.operators.universe import Menu, restrict_to_universe
from tillcast.runtime import broadcast_if_small, materialize

# 2^13 registers or hashes per distinct-count sketch give a standard error of about 1.1%.
SKETCH_BITS = 13
MAX_BROADCAST_SKETCHES = 1000

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# A frequent-items sketch tracking n keys has a count error of at most FREQUENT_ITEMS_ERROR / n of its input rows.
# The same bound applies to keys that it omits.
FREQUENT_ITEMS_ERROR = 7
MERGE_GROUPS = 256


def _merge_group() -> Column:
    """Bucket partitions for a two-stage merge, so that no single task has to read every partial sketch."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def item_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per item and month, plus an ``"all"`` rollup of the monthly sketches."""
    distinct_keys = {
        "customers": F.xxhash64("customer_id"),
        "orders": F.xxhash64("customer_id", "order_id"),
    }
    monthly = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("item_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            *[
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in distinct_keys.items()
            ],
            F.max("order_date").alias("last_date"),
        )
    )
    periods = monthly.withColumn(
        "period", F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    merged = periods.groupBy("item_id", "period").agg(
        *[F.hll_union_agg(name).alias(name) for name in distinct_keys],
        F.max("last_date").alias("last_date"),
    )
    # An unmerged HLL sketch's estimate depends on insertion order; a self-union makes it order-independent.
    return merged.withColumns(
        {name: F.hll_sketch_estimate(F.hll_union(name, name)) for name in distinct_keys}
    )


def audience_overlap(history: DataFrame, menu: Menu) -> DataFrame:
    """For each pair of purchased universe items, estimate how many customers bought either and how many bought both.

    Pairs are built from one theta sketch per item, so the join cost scales with menu size, not customer count.
    """
    purchases = restrict_to_universe(
        history.filter(F.col("customer_id").isNotNull()), menu
    )
    partial_sketches = (
        purchases.select("slot", "item_id", "customer_id", _merge_group())
        .groupBy("slot", "item_id", "merge_group")
        .agg(F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("sketch"))
    )
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
    item_sketches = materialize(
        partial_sketches.groupBy("slot", "item_id").agg(merged_sketch)
    )
    slots = array_literal(list(menu.slots.values()), "array<int>")
    left = item_sketches.select(
        F.col("item_id").alias("item_a"),
        F.col("sketch").alias("sketch_a"),
        F.explode(F.filter(slots, lambda other_slot: other_slot > F.col("slot"))).alias(
            "slot_b"
        ),
    )
    right = broadcast_if_small(
        item_sketches.toDF("slot_b", "item_b", "sketch_b"), MAX_BROADCAST_SKETCHES
    )

    def estimate_count(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    either = estimate_count(F.theta_union("sketch_a", "sketch_b", SKETCH_BITS + 1))
    both = estimate_count(F.theta_intersection("sketch_a", "sketch_b"))
    pairs = left.join(right, "slot_b").select(
        "item_a", "item_b", either.alias("either_buyers"), both.alias("both")
    )
    return pairs.withColumn("both_buyers", F.least("both", "either_buyers")).drop(
        "both"
    )


def percentiles(
    df: DataFrame, by: str, value_col: str, percents: Sequence[int], count: str
) -> DataFrame:
    """Compute approximate percentiles of ``value_col``, with one row per ``by`` group and ``percent``.

    ``count`` names the output column that holds the group's exact row count.
    """
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    groups = df.groupBy(by).agg(
        F.count("*").alias(count),
        F.map_from_arrays(array_literal(percents, "array<int>"), estimates).alias(
            "estimates"
        ),
    )
    return groups.select(
        "*", F.explode("estimates").alias("percent", value_col)
    ).select(by, "percent", count, value_col)


def heavy_customers(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters, the customers with a large share of the lines, without shuffling all customers.

    Every customer with at least ``min_share`` is reported, and none with less than half of it. ``line_rows`` is
    accurate to within ``min_share / 4`` of the total row count. Each merge group meets that error bound on its
    own rows, so the sum of the groups' estimates does too.
    """
    tolerance = min_share / 4
    threshold = min_share - tolerance
    max_tracked = int(FREQUENT_ITEMS_ERROR / tolerance) + 1
    sketches = materialize(
        lines.filter(F.col("customer_id").isNotNull())
        .select("customer_id", _merge_group())
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k(customer_id, {max_tracked}, {max_tracked})").alias(
                "top"
            ),
            F.count("*").alias("rows"),
        )
    )
    return (
        sketches.select(F.inline("top").alias("customer_id", "line_rows"))
        .groupBy("customer_id")
        .agg(F.sum("line_rows").alias("line_rows"))
        .withColumn("total_rows", sketches.agg(F.sum("rows")).scalar())
        .withColumn("share", F.col("line_rows") / F.col("total_rows"))
        .filter(F.col("share") >= threshold)
    )
