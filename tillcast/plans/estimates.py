"""Fast approximate aggregations over items and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.customers import purchase_gaps
from tillcast.operators.sketches import (
    audience_overlap,
    heavy_customers,
    item_reach,
    percentiles,
)
from tillcast.operators.tiers import MEASURES
from tillcast.operators.universe import build_menu
from tillcast.plans.customers import customer_rfm
from tillcast.plans.defaults import (
    SETTINGS,
    load_menu_history,
    load_menu_lines,
    load_purchases,
)
from tillcast.sources.tables import Tables

GAP_PERCENTS = (10, 25, 50, 75, 90, 99)
RFM_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per item, by month and overall."""
    return item_reach(load_menu_lines(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of universe items, so campaigns can avoid duplicate targeting."""
    history = load_menu_history(spark, data_dir)
    return audience_overlap(history, build_menu(history, SETTINGS))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase gap percentiles by month of the later purchase, to validate the timing class thresholds."""
    gaps = purchase_gaps(load_purchases(spark, data_dir)).select(
        F.trunc("order_date", "month").alias("month"),
        F.col("day_diff").alias("gap_days"),
    )
    return percentiles(gaps.dropna(), "month", "gap_days", GAP_PERCENTS, count="gaps")


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RFM percentiles, which unlike means are robust to outliers from shared payment tokens."""
    rfm_long = customer_rfm(spark, data_dir).unpivot(
        [], list(MEASURES), "measure", "quantile"
    )
    return percentiles(rfm_long, "measure", "quantile", RFM_PERCENTS, count="customers")


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: payment tokens with at least 0.1% of all lines, which are likely shared by many people."""
    return heavy_customers(Tables.in_folder(spark, data_dir).lines)
