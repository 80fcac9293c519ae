"""Content-based filtering for the recommender: customer affinity for product clusters and traits."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal
from tillcast.functions.scores import content_affinity, order_share, rank_key
from tillcast.operators.catalogue import trait_names, trait_vectors
from tillcast.operators.product_clusters import PRODUCT_CLUSTERS
from tillcast.operators.ratings import CLUSTER_GROUPING, order_count, order_profiles
from tillcast.runtime import broadcast_if_small

AUDIENCE_SIZE = 100
TRAITS_PER_MASK = 63


def attach_product_clusters(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's ``cluster_id``. The inner join drops lines whose item has no traits."""
    return lines.join(
        broadcast_if_small(products.select("item_id", "cluster_id")), "item_id"
    )


def cluster_orders(cluster_id: Column) -> Column:
    """Return a customer profile's count of orders containing any item in the product cluster, best seller or not."""
    return F.coalesce(F.try_element_at("cluster_orders", cluster_id), F.lit(0))


def cluster_order_share(cluster_id: Column) -> Column:
    """Return a customer profile's share of orders containing any item in the product cluster."""
    return order_share(cluster_orders(cluster_id), F.col("orders"))


def cluster_affinity(cluster_id: Column) -> Column:
    """Return a customer profile's affinity for the product cluster."""
    return content_affinity(cluster_order_share(cluster_id), F.col("orders"))


def customer_cluster_grid(
    history: DataFrame, products: DataFrame, k: int = PRODUCT_CLUSTERS
) -> DataFrame:
    """Return each customer's order count, share and affinity for all ``k`` clusters, including those with no orders."""
    profiles = order_profiles(
        attach_product_clusters(history, products), CLUSTER_GROUPING, order_count()
    )
    cluster_id = F.col("cluster_id")
    return profiles.withColumn(
        "cluster_id", F.explode(array_literal(list(range(k)), "array<int>"))
    ).select(
        "customer_id",
        "cluster_id",
        "orders",
        cluster_orders(cluster_id).alias("cluster_orders"),
        cluster_order_share(cluster_id).alias("share"),
        cluster_affinity(cluster_id).alias("affinity"),
    )


def customer_trait_grid(history: DataFrame, traits: DataFrame) -> DataFrame:
    """Return each customer's order count, share and affinity for every trait in the sheet.

    An order has a trait if any of its items has a positive value for it. Traits are packed into integer bitmasks for
    the shuffle.
    """
    items = trait_vectors(traits)
    names = trait_names(items)
    mask_cols = {
        f"mask_{i}": indices
        for i, indices in enumerate(batched(range(len(names)), TRAITS_PER_MASK))
    }

    def build_bitmask(indices: Sequence[int]) -> Column:
        return sum(
            F.shiftleft((F.col("traits")[index] > 0).cast("long"), bit)
            for bit, index in enumerate(indices)
        )

    item_masks = items.select(
        "item_id",
        *[
            build_bitmask(indices).alias(column)
            for column, indices in mask_cols.items()
        ],
    )
    orders = (
        history.filter(F.col("customer_id").isNotNull())
        .join(broadcast_if_small(item_masks), "item_id")
        .groupBy("customer_id", "order_id")
        .agg(*[F.bit_or(column).alias(column) for column in mask_cols])
    )
    counts = F.array(
        *[
            F.sum(F.getbit(column, F.lit(bit)))
            for column in mask_cols
            for bit in range(len(mask_cols[column]))
        ]
    )
    customers = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.map_from_arrays(array_literal(names, "array<string>"), counts).alias("held"),
    )
    grid = customers.select(
        "customer_id", "orders", F.explode("held").alias("trait", "trait_orders")
    )
    share = order_share(F.col("trait_orders"), F.col("orders"))
    return grid.select(
        "customer_id",
        "trait",
        "orders",
        "trait_orders",
        share.alias("share"),
        content_affinity(share, F.col("orders")).alias("affinity"),
    )


def unsold_item_audiences(
    history: DataFrame, products: DataFrame, size: int = AUDIENCE_SIZE
) -> DataFrame:
    """For each listed item with no sales history, return the top ``size`` customers by affinity for its cluster.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``size`` rows per cluster.
    """
    unsold = products.select("item_id", "cluster_id").join(
        history.select("item_id").distinct(), "item_id", "left_anti"
    )
    affinity_window = Window.partitionBy("cluster_id").orderBy(
        rank_key(F.col("affinity")).desc(), "customer_id"
    )
    ranked = customer_cluster_grid(history, products).withColumn(
        "rank", F.row_number().over(affinity_window)
    )
    audiences = unsold.join(ranked.filter(F.col("rank") <= size), "cluster_id")
    return audiences.select(
        "item_id", "rank", "cluster_id", "customer_id", "orders", "affinity"
    )
