"""Test that customer histories are aggregated with codegen and only a few rows per customer are collected."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from tests.plans import get_physical_plan
from tests.shop import RUN_DATE
from tillcast.functions.literals import create_literal_df
from tillcast.operators.customers import (
    customer_history,
    customer_totals,
    purchase_dates,
)
from tillcast.operators.lines import is_history, project_purchases


def test_purchases_are_hash_aggregated_before_collecting(shop_tables):
    plan_tree = get_physical_plan(
        customer_history(project_purchases(shop_tables.lines), RUN_DATE)
    ).partition("\n\n")[0]
    scan_stage = plan_tree.rpartition("Exchange")[2]
    assert (
        "- HashAggregate" in scan_stage
        and "ObjectHashAggregate" not in scan_stage
        and "Sort" not in scan_stage
    )


def test_customer_history_exactly_matches_direct_aggregation(spark):
    rng = random.Random(3)
    days = [
        start + timedelta(offset)
        for start in (date(1969, 10, 1), date(2022, 6, 1))
        for offset in range(200)
    ]
    rows = [
        {
            "customer_id": str(rng.randrange(1 + index % 60)),
            "order_date": rng.choice(days),
            "line_rows": 1,
        }
        | {"spend": rng.choice([None, rng.randint(-9, 99) / 8 * 2.49])}
        for index in range(3000)
    ]
    purchases_df = create_literal_df(
        spark, rows, "customer_id string, order_date date, line_rows int, spend double"
    )
    history_df = customer_history(purchases_df, RUN_DATE)
    totals_df = customer_totals(
        purchases_df.filter(is_history(RUN_DATE)), purchase_dates()
    )
    next_purchase_df = (
        purchases_df.filter(~is_history(RUN_DATE))
        .groupBy("customer_id")
        .agg(F.min("order_date"))
    )
    assert sorted(history_df.collect()) == sorted(
        totals_df.join(next_purchase_df, "customer_id", "left").collect()
    )


def test_null_quantity_filter_does_not_reparse_quantity(shop_tables):
    plan = get_physical_plan(
        customer_history(project_purchases(shop_tables.lines), RUN_DATE)
    )
    assert plan.count("cast(actqtysold") + plan.count("cast(quantity_text") == 2


def test_history_preserves_every_date_for_single_day_and_daily_customers(spark):
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(-64, 64)]
    rows = [
        {"customer_id": customer, "order_date": day}
        for day in days
        for customer in ("daily", str(day))
    ]
    purchases_df = create_literal_df(
        spark, rows, "customer_id string, order_date date, line_rows int, spend double"
    )
    dates_by_customer = dict(
        customer_history(purchases_df, RUN_DATE)
        .select("customer_id", "dates")
        .collect()
    )
    assert dates_by_customer == {"daily": days} | {str(day): [day] for day in days}
