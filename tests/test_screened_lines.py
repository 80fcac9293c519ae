"""Tests that screening limits deduplication to orders that may contain duplicate lines."""

from tests.compare import assert_rows_equal
from tests.shop import RUN_DATE
from tests.work import measured
from tillcast.operators.lines import dedupe_lines
from tillcast.operators.universe import daily_sales, build_menu
from tillcast.settings import Settings

NUM_LINES = 8000


def make_eight_line_orders(spark):
    return spark.range(0, NUM_LINES, 1, 2).selectExpr(
        "id div 8 AS order_id",
        "int(id % 8) AS line_no",
        "DATE '2022-03-01' AS order_date",
        "'Lunch' AS daypart",
        "string(id % 3) AS item_id",
        "'N/A' AS modifier_code",
        "id % 5 AS gross_sales",
    )


def test_daily_sales_shuffles_only_orders_with_duplicates(spark):
    lines_df = make_eight_line_orders(spark)
    with measured(spark) as metrics:
        sales = daily_sales(
            lines_df.union(lines_df.filter("order_id % 100 = 0")), screen=True
        ).collect()
    assert_rows_equal(sales, daily_sales(lines_df))
    assert metrics.shuffled < NUM_LINES / 4


def test_screening_keeps_variants_and_handles_edge_case_keys(spark):
    rows = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 1, "b"),
        (2, 1, "a"),
        (2, 65, "a"),
        (3, -1, None),
        (3, 63, None),
        (4, 1, "a"),
    ]
    rows += [
        (5, None, "a"),
        (5, None, "a"),
        (None, 1, "a"),
        (None, 1, "a"),
        (6, 1, "a"),
        (6, 2, "a"),
    ]
    lines_df = spark.createDataFrame(rows, "order_id bigint, line_no int, note string")
    screened_df = dedupe_lines(lines_df, screen=True)
    unscreened_df = dedupe_lines(lines_df)
    assert screened_df.dtypes == unscreened_df.dtypes
    assert_rows_equal(screened_df, unscreened_df)


def test_build_menu_avoids_shuffling_all_lines(spark):
    lines_df = make_eight_line_orders(spark)
    duplicates_df = lines_df.filter("order_id % 100 = 0 AND item_id = '2'")
    with measured(spark) as metrics:
        menu = build_menu(lines_df.union(duplicates_df), Settings(RUN_DATE))
    sales = {
        item_id: sum(row_id % 5 for row_id in range(int(item_id), NUM_LINES, 3))
        for item_id in "012"
    }
    assert menu.best_sellers == sorted(
        sales, key=lambda item_id: (-sales[item_id], item_id)
    )
    assert metrics.shuffled < NUM_LINES / 4
