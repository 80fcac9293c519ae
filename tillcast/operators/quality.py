"""Data quality checks that report the rows the timing and recommendation jobs drop or treat as ambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import sales_sum
from tillcast.operators.catalogue import flag_listed
from tillcast.operators.frames import with_global_rank
from tillcast.operators.lines import (
    NO_MODIFIER,
    coerce_types,
    dedupe_lines,
    drop_modifier_lines,
)
from tillcast.operators.universe import sales_rank_order
from tillcast.runtime import materialize


def monthly_quality_counts(lines: DataFrame, traits: DataFrame) -> DataFrame:
    """Count raw rows, exact duplicates and rows with each quality issue per month (null for undated rows)."""
    issue_flags = {
        "no_customer": F.isnull("customer_id"),
        "bad_quantity": F.isnull("quantity"),
        "bad_price": F.isnull("unit_price"),
        "null_modifier": F.isnull("modifier_code"),
        "modifier_rows": F.col("modifier_code") != NO_MODIFIER,
        "unlisted_item": ~F.col("is_listed"),
    }
    flagged = coerce_types(flag_listed(lines, traits)).withColumns(
        {"month": F.trunc("order_date", "month"), **issue_flags}
    )
    copies = F.col("copies")
    return (
        dedupe_lines(flagged, "month", *issue_flags)
        .groupBy("month")
        .agg(
            F.sum(copies).alias("raw_rows"),
            F.sum(copies - 1).alias("repeated_rows"),
            *[
                F.sum(F.when(F.col(issue), copies).otherwise(0)).alias(issue)
                for issue in issue_flags
            ],
        )
    )


def _find_conflict_candidates(lines: DataFrame) -> DataFrame:
    """Return the orders that may have a conflict, reading only four columns and shuffling one row per order."""

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    customer_hash = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    min_distinct_lines = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, pmod(line_no, 64))"))
    )
    is_candidate = (
        has_multiple_values(customer_hash)
        | has_multiple_values(F.col("order_date"))
        | (F.count("*") > min_distinct_lines)
    )
    return (
        lines.groupBy("order_id")
        .agg(is_candidate.alias("suspect"))
        .filter("suspect")
        .select("order_id")
    )


def conflicting_orders(lines: DataFrame) -> DataFrame:
    """Return the orders whose deduplicated lines have multiple customers, multiple dates or a repeated line number."""
    deduped = dedupe_lines(
        lines,
        "customer_id",
        "order_date",
        checks=materialize(_find_conflict_candidates(lines)),
    )
    conflict_cols = ["customer_id", "order_date", "line_no"]
    value_counts = deduped.groupingSets(
        [["order_id", column] for column in conflict_cols], "order_id", *conflict_cols
    ).count()
    rows_per_line_no = F.when(F.col("line_no").isNotNull(), F.col("count"))
    order_stats = value_counts.groupBy("order_id").agg(
        F.sum(rows_per_line_no).alias("line_rows"),
        F.count("customer_id").alias("customers"),
        F.count("order_date").alias("dates"),
        F.count_if(rows_per_line_no > 1).alias("clashing_positions"),
        F.min("order_date").alias("first_date"),
    )
    return order_stats.filter("customers > 1 OR dates > 1 OR clashing_positions > 0")


def unlisted_item_sales(lines: DataFrame, traits: DataFrame) -> DataFrame:
    """Return the sales of items missing from the trait sheet, with each item's rank among all sold items."""
    item_lines = flag_listed(
        drop_modifier_lines(lines).filter(F.col("item_id").isNotNull()), traits
    )
    item_lines = item_lines.withColumn(
        "unlisted_buyer", F.when(~F.col("is_listed"), F.col("customer_id"))
    )
    sales = (
        dedupe_lines(
            item_lines,
            "item_id",
            "is_listed",
            "unlisted_buyer",
            "order_date",
            "gross_sales",
        )
        .groupBy("item_id", "is_listed")
        .agg(
            sales_sum().alias("gross_sales"),
            F.count("*").alias("line_rows"),
            F.count_distinct("unlisted_buyer").alias("customers"),
            F.max("order_date").alias("last_date"),
        )
    )
    ranked = with_global_rank(sales, sales_rank_order(), "sales_rank")
    return (
        ranked.filter(~F.col("is_listed"))
        .drop("is_listed")
        .withColumn("sales_rank", F.col("sales_rank").cast("int"))
    )
