"""Customer preference plans: the product universe, inclusion rates, product clusters and affinities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.recommend import cluster_report
from tillcast.operators import universe
from tillcast.operators.content import (
    customer_cluster_grid,
    customer_trait_grid,
    unsold_item_audiences,
)
from tillcast.operators.product_clusters import cluster_products
from tillcast.operators.ratings import inclusion_rate, order_count, weighted_order_count
from tillcast.plans.defaults import MONTHLY_DECAY, RUN_DATE, load_menu_history
from tillcast.runtime import materialize, work_folder
from tillcast.sources.reports import write_report
from tillcast.sources.tables import Tables

COMPARED_UNIVERSE_SIZES = (10, 25, 50, 125, 200)
RATE_COLUMNS = ("orders", "inclusions", "rate")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_products(Tables.in_folder(spark, data_dir).traits)


def product_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 125 best-selling listed items through the run date."""
    return universe.product_universe(load_menu_history(spark, data_dir))


def universe_size_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five universe sizes by sales, order and customer coverage and by candidate pairs to score."""
    return universe.universe_coverage(
        load_menu_history(spark, data_dir), COMPARED_UNIVERSE_SIZES
    )


def inclusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's purchased universe items by the share of their orders that include the item."""
    history_df = load_menu_history(spark, data_dir)
    rates_df = inclusion_rate(
        history_df, universe.product_universe(history_df), order_count()
    )
    return rates_df.select("customer_id", "item_id", *RATE_COLUMNS, "rank")


def decayed_inclusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inclusion rates with orders weighted by 5% monthly time decay."""
    history_df = load_menu_history(spark, data_dir)
    rates_df = inclusion_rate(
        history_df,
        universe.product_universe(history_df),
        weighted_order_count(RUN_DATE, MONTHLY_DECAY),
    )
    return rates_df.select("customer_id", "item_id", *RATE_COLUMNS)


def daypart_inclusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inclusion rates for all dayparts at once, each with its own product universe."""
    history_df = load_menu_history(spark, data_dir).filter(F.col("daypart").isNotNull())
    group_cols = ["daypart"]
    rates_df = inclusion_rate(
        history_df,
        universe.product_universe(history_df, by=group_cols),
        order_count(),
        group_cols,
    )
    return rates_df.select(
        "daypart", "customer_id", "item_id", "sales_rank", *RATE_COLUMNS
    )


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed item's trait-based cluster and its squared distance to the centroid."""
    return _products(spark, data_dir).select(
        "item_id", "cluster_id", "squared_distance"
    )


def product_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product cluster's mean traits, size and items."""
    report_df = materialize(cluster_report(_products(spark, data_dir)))
    write_report(report_df, work_folder(spark, "product-clusters"))
    return report_df


def cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's affinity for each product cluster, discounted for short order histories."""
    return customer_cluster_grid(
        load_menu_history(spark, data_dir), _products(spark, data_dir)
    )


def trait_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer affinity per item category, ingredient and price band, discounted for short order histories."""
    return customer_trait_grid(
        load_menu_history(spark, data_dir), Tables.in_folder(spark, data_dir).traits
    )


def cold_start_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed item with no sales yet, return the 100 customers with the highest affinity for similar items."""
    return unsold_item_audiences(
        load_menu_history(spark, data_dir), _products(spark, data_dir)
    )
