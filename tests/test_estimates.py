"""Test that sketch estimates stay within their stated error bounds of the exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.brute_force import aggregate_by_key
from tests.compare import assert_rows_equal, sql_rows
from tests.shop import ShopDataset
from tillcast.operators.sketches import audience_overlap, heavy_customers, item_reach
from tillcast.operators.universe import Menu
from tillcast.plans import estimates
from tillcast.plans.defaults_sql import MENU, PAST_PURCHASES, purchases


@pytest.fixture(scope="module")
def crowd(spark):
    """Order lines that exceed sketch capacity. Customers with an ID divisible by n buy item n in each of two months."""
    customers_df = spark.range(0, 60_000, 1, 4).withColumn(
        "n", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3)))
    )
    lines_df = customers_df.filter("id % n = 0").withColumn(
        "month", F.explode(F.array(F.lit(1), F.lit(2)))
    )
    return lines_df.selectExpr(
        "string(id) AS customer_id",
        "month AS order_id",
        "string(n) AS item_id",
        "make_date(2022, month, 5) AS order_date",
    )


def test_reach_deduplicates_customers_across_months(crowd):
    reach = item_reach(crowd).collect()
    assert len(reach) == 9
    for row in reach:
        buyer_count = 60_000 / int(row.item_id)
        assert row.customers == pytest.approx(buyer_count, rel=0.05)
        assert row.orders == pytest.approx(
            buyer_count * (2 if row.period == "all" else 1), rel=0.05
        )
        assert row.last_date == date(2022, 1 if row.period == "2022-01" else 2, 5)
    assert_rows_equal(
        item_reach(crowd.union(crowd.filter("item_id = '3'")).coalesce(1)), reach
    )


def test_reach_on_dirty_data(spark, shop_dir):
    exact = sql_rows(
        shop_dir,
        f"""WITH {MENU}
        SELECT item_id, period, count(DISTINCT customer_id), count(DISTINCT (customer_id, order_id)), max(order_date)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM menu_lines)
        WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    assert_rows_equal(estimates.approx_item_reach(spark, shop_dir), exact)


def test_overlap_of_large_audiences_is_within_tolerance(crowd):
    pairs = audience_overlap(crowd, Menu(["3", "unbought", "1", "2"])).collect()
    assert sorted(row[:2] for row in pairs) == list(combinations("123", 2))
    for item_a, item_b, union_size, intersection_size in pairs:
        a, b = int(item_a), int(item_b)
        exact_intersection = 60_000 / (a * b)
        exact_union = 60_000 / a + 60_000 / b - exact_intersection
        assert [union_size, intersection_size] == pytest.approx(
            [exact_union, exact_intersection], abs=0.05 * exact_union
        )


def test_overlap_of_small_audiences_is_exact(spark, shop_dir, expected):
    buyers = aggregate_by_key(
        ((item, customer) for customer, item in expected.rates), set
    )
    exact = [
        (a, b, len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
        for a, b in combinations(sorted(buyers), 2)
    ]
    assert_rows_equal(estimates.approx_audience_overlap(spark, shop_dir), exact)


def assert_percentiles(result_df, values, percentiles):
    groups = aggregate_by_key(values, sorted)
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (group, pct) for group in groups for pct in percentiles
    )
    for group, pct, count, value in rows:
        ordered = groups[group]
        min_rank = bisect_left(ordered, value) + 1
        max_rank = bisect_right(ordered, value)
        tolerance = 1 + 0.005 * count
        assert count == len(ordered) and value in ordered
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_gap_percentiles(spark, shop_dir):
    gaps_sql = "SELECT date_trunc('month', order_date)::DATE, day_diff FROM gaps WHERE day_diff IS NOT NULL"
    gaps = sql_rows(shop_dir, f"WITH {purchases()} {gaps_sql}")
    assert_percentiles(
        estimates.approx_gap_quantiles(spark, shop_dir), gaps, (10, 25, 50, 75, 90, 99)
    )


def test_rfm_percentiles(spark, shop_dir):
    rfm_sql = "SELECT unnest(['recency', 'frequency', 'revenue']), unnest([recency, frequency, revenue]) FROM rfm"
    values = sql_rows(shop_dir, f"WITH {PAST_PURCHASES} {rfm_sql}")
    assert_percentiles(
        estimates.approx_rfm_quantiles(spark, shop_dir),
        values,
        (1, 10, 25, 50, 75, 90, 99),
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = """CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 999 = 1 THEN '' WHEN id % 2100 = 2 THEN 'too light'
               WHEN id % 30 = 5 THEN NULL ELSE string(id) END AS customer_id"""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = session.range(0, 300_000, 1, 3).selectExpr(id_expr)
    rows = {row.customer_id: row for row in heavy_customers(lines_df).collect()}
    assert rows.keys() == {"shared", ""}
    assert {row.total_rows for row in rows.values()} == {290_000}
    assert [rows["shared"].line_rows, rows[""].line_rows] == pytest.approx(
        [100_000, 301], abs=0.00025 * 290_000
    )


def test_heavy_hitters_on_dirty_data(spark, shop, shop_dir):
    counts = Counter(
        row["customer_id"] for row in shop.lines if row["customer_id"] is not None
    )
    total = counts.total()
    exact = [
        (customer, count, total, count / total)
        for customer, count in counts.items()
        if count >= 0.00075 * total
    ]
    assert_rows_equal(estimates.approx_heavy_customers(spark, shop_dir), exact)


@pytest.mark.parametrize(
    "name", [name for name in vars(estimates) if name.startswith("approx_")]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert (
        getattr(estimates, name)(spark, ShopDataset().write(tmp_path)).collect() == []
    )
