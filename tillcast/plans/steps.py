"""Intermediate job tables, for tracing an unexpected result back to its source lines."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.content import attach_product_clusters
from tillcast.operators.customers import purchase_days
from tillcast.operators.lines import coerce_types, dedupe_lines, filter_daypart
from tillcast.operators.product_clusters import cluster_products
from tillcast.operators.ratings import order_profiles, weighted_order_count
from tillcast.operators.universe import build_menu, restrict_to_universe
from tillcast.plans.defaults import (
    EXAMPLE_DAYPART,
    MONTHLY_DECAY,
    RUN_DATE,
    SETTINGS,
    load_menu_history,
    load_menu_lines,
    load_past_purchases,
)
from tillcast.sources.schemas import LINE_KEY
from tillcast.sources.tables import Tables

TRACE_COLUMNS = (*LINE_KEY, "customer_id", "order_date", "item_id")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract as every job reads it, after schema validation and column renaming."""
    return Tables.in_folder(spark, data_dir).lines


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quantity and price as both raw text and parsed values."""
    typed_df = coerce_types(raw_lines(spark, data_dir))
    return typed_df.select(
        *TRACE_COLUMNS, "quantity_text", "quantity", "price_text", "unit_price"
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct line with its number of occurrences in the extract."""
    return dedupe_lines(raw_lines(spark, data_dir), *TRACE_COLUMNS, "gross_sales")


def _dedupe_trace_columns(lines: DataFrame) -> DataFrame:
    return dedupe_lines(lines, *TRACE_COLUMNS).drop("copies")


def daypart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated menu lines used by a run for the breakfast daypart."""
    return _dedupe_trace_columns(
        filter_daypart(load_menu_lines(spark, data_dir), EXAMPLE_DAYPART)
    )


def clustered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated menu lines with each item's product cluster."""
    products_df = cluster_products(Tables.in_folder(spark, data_dir).traits)
    lines = _dedupe_trace_columns(load_menu_lines(spark, data_dir))
    return attach_product_clusters(lines, products_df).select(
        *TRACE_COLUMNS, "cluster_id"
    )


def universe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated menu lines for items in the product universe, with each item's sales rank."""
    lines = load_menu_lines(spark, data_dir)
    return restrict_to_universe(
        _dedupe_trace_columns(lines), build_menu(lines, SETTINGS)
    ).select(*TRACE_COLUMNS, "sales_rank")


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with a purchase on or before the run date. The tiers are fitted on these customers."""
    return load_past_purchases(spark, data_dir).select("customer_id").distinct()


def daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and spend per customer and purchase date through the run date."""
    return purchase_days(load_past_purchases(spark, data_dir))


def decayed_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count with 5% monthly decay, the denominator of all their rates and shares."""
    return order_profiles(
        load_menu_history(spark, data_dir),
        {},
        weighted_order_count(RUN_DATE, MONTHLY_DECAY),
    )
