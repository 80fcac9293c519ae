"""Ingestion plans: loading, cleaning, data quality checks and incremental updates of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.scores import time_decay_weight
from tillcast.jobs.corrections import (
    customer_table,
    line_table,
    merge_feed,
    refresh_customers,
    sales_table,
)
from tillcast.jobs.decayed_weights import DecayedWeights
from tillcast.jobs.ingest import ingest_lines, ingest_traits, summarize_load
from tillcast.operators.customers import RFM_COLUMNS, recency
from tillcast.operators.lines import PURCHASE_INPUTS, dedupe_lines, is_history, period
from tillcast.operators.quality import (
    conflicting_orders,
    monthly_quality_counts,
    unlisted_item_sales,
)
from tillcast.operators.universe import with_sales_ranks
from tillcast.plans.defaults import (
    FEED_END,
    MONTHLY_DECAY,
    NEXT_MONTH_END,
    RUN_DATE,
    load_menu_lines,
    load_purchases,
)
from tillcast.runtime import work_folder
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import LINE_KEY, TRAITS, with_warehouse_names
from tillcast.sources.tables import Tables


def ingest_pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the POS extract into a typed, date-partitioned table and return a load summary per date."""
    return summarize_load(
        ingest_lines(Tables.in_folder(spark, data_dir), work_folder(spark, "lines"))
    )


def load_product_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trait sheet to CSV, the format it is edited in, and ingest it as one row per item."""
    work_dir = work_folder(spark, "traits")
    write_report(
        with_warehouse_names(Tables.in_folder(spark, data_dir).traits),
        f"{work_dir}/sheet.csv",
    )
    return ingest_traits(spark, f"{work_dir}/sheet.csv", f"{work_dir}/loaded", TRAITS)


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed purchases used by the timing model, each labelled as history or future."""
    return load_purchases(spark, data_dir).select(
        "customer_id", "order_date", "quantity", "unit_price", period(RUN_DATE)
    )


def weighted_menu_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines used by the recommender, weighted with 5% monthly time decay."""
    columns = (
        "customer_id",
        "order_id",
        "order_date",
        "daypart",
        "item_id",
        "gross_sales",
    )
    weight = time_decay_weight(F.col("order_date"), RUN_DATE, MONTHLY_DECAY).alias(
        "weight"
    )
    return dedupe_lines(load_menu_lines(spark, data_dir), *columns).select(
        *columns, weight, period(RUN_DATE)
    )


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per month that are duplicates, anonymous, unparseable, modifiers or for unlisted items."""
    tables = Tables.in_folder(spark, data_dir)
    return monthly_quality_counts(tables.lines, tables.traits)


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with multiple customers, multiple dates or conflicting rows for the same line number."""
    return conflicting_orders(Tables.in_folder(spark, data_dir).lines)


def items_without_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of items that are missing from the trait sheet and therefore cannot be recommended."""
    tables = Tables.in_folder(spark, data_dir)
    return unlisted_item_sales(tables.lines.filter(is_history(RUN_DATE)), tables.traits)


def merge_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract, merge the feed into it, and return the resulting lines."""
    tables = Tables.in_folder(spark, data_dir)
    lines_table = line_table(tables.lines, work_folder(spark, "merged-lines"))
    merge_feed(lines_table, tables.feed)
    return lines_table.read().select(
        *LINE_KEY,
        "customer_id",
        "order_date",
        "item_id",
        "quantity_text",
        "gross_sales",
        "delivery_id",
    )


def refresh_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract's customer totals, then incrementally update the customers affected by the feed."""
    tables = Tables.in_folder(spark, data_dir)
    work_dir = work_folder(spark, "customers")
    lines_table = line_table(
        tables.lines.select(*LINE_KEY, *PURCHASE_INPUTS), f"{work_dir}/lines"
    )
    customer_totals = customer_table(lines_table, f"{work_dir}/totals")
    refresh_customers(customer_totals, lines_table, tables.feed)
    return recency(customer_totals.read()).select(*RFM_COLUMNS, "is_new")


def refresh_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract and its sales per item, day and daypart, merge the feed, and rank items by sales."""
    tables = Tables.in_folder(spark, data_dir)
    lines_table = line_table(tables.lines, work_folder(spark, "item-sales"))
    item_sales = sales_table(lines_table)
    merge_feed(lines_table, tables.feed)
    return with_sales_ranks(item_sales.read(), tables.traits, FEED_END).select(
        "item_id",
        "order_date",
        "daypart",
        "gross_sales",
        "line_rows",
        "sales_rank",
        "daypart_rank",
    )


def advance_decayed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store time-decayed order weights as of the run date, advance them one month, and return the inclusion rates."""
    lines_df = load_menu_lines(spark, data_dir)
    weights = DecayedWeights(spark, work_folder(spark, "weights"), MONTHLY_DECAY)
    weights.advance(lines_df, RUN_DATE)
    weights.advance(lines_df, NEXT_MONTH_END)
    return weights.rates()
