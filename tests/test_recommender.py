"""Test rankings, backtests and planning views against the brute-force reference recommender."""

from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.brute_force import aggregate_by_key
from tests.compare import assert_rows_equal
from tests.shop import RUN_DATE, ShopDataset, item, make_order_line
from tillcast.functions.literals import create_literal_df
from tillcast.operators import campaigns
from tillcast.operators.backtest import backtest
from tillcast.operators.coclustering import fit_coclustering
from tillcast.operators.lines import menu_lines
from tillcast.operators.ratings import customer_item_rates
from tillcast.operators.recommender import fit_on_menu, rank_recommendations
from tillcast.operators.universe import build_menu
from tillcast.plans import backtests, tastes
from tillcast.settings import Settings
from tillcast.sources.tables import Tables

DEFAULT_SETTINGS = Settings(RUN_DATE)


@pytest.fixture(scope="module")
def classes(expected):
    """Timing classes for most rated customers and one unknown customer. Class 1 is left empty."""
    return {
        customer: 2 * (index % 2)
        for index, customer in enumerate([*sorted(expected.orders)[:40], "stranger"])
    }


@pytest.fixture(scope="module")
def predictions(spark, classes):
    rows = [
        {
            "customer_id": customer,
            "segment": "Low-Value",
            "recency": 3,
            "predicted_class": timing_class,
        }
        for customer, timing_class in classes.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "customer_id string, segment string, recency int, predicted_class int",
    )


def test_recommender_matches_hand_computed_example(spark, tmp_path):
    lines = [
        *[make_order_line("u1", 1, "08-01", "A", 1, "2.00")] * 2,
        make_order_line("u1", 1, "08-01", "C", 2),
        make_order_line("u1", 2, "08-11", "A", 1, "4.00"),
        make_order_line("u1", 2, "08-11", "A", 2, "0.50", modifier_code="M1"),
        make_order_line("u1", 3, "08-31", "B", 1, "5.00"),
        make_order_line("u1", 4, "09-25", "A", 1, "2.00"),
        make_order_line("u1", 5, "10-15", "B", 1, "5.00"),
        make_order_line("u2", 6, "09-01", "B", 1, "5.00"),
        make_order_line("u2", 7, "09-01", "D", 1, "0.50", quantity_text="x"),
        make_order_line("u2", 8, "09-10", "X", 1, "9.00"),
        make_order_line("u2", 9, "10-30", "C"),
        make_order_line("u3", 10, "07-01", "C", 1, "3.00"),
        make_order_line("u4", 11, "10-02", "A", 1, "2.00"),
    ]
    tables = Tables.in_folder(
        spark, ShopDataset(lines, [item(item_id) for item_id in "ABCD"]).write(tmp_path)
    )
    clusters = [
        {"item_id": item_id, "cluster_id": int(item_id in "CD")} for item_id in "ABCD"
    ]
    settings = Settings(RUN_DATE, universe_size=3)
    lines_df = menu_lines(tables.lines, tables.traits)
    menu = build_menu(lines_df, settings)
    fit = fit_on_menu(
        lines_df,
        menu,
        create_literal_df(spark, clusters, "item_id string, cluster_id int"),
        settings,
    )
    single_cocluster = fit_coclustering(
        fit.profiles, customer_item_rates(), 3, customer_k=1, item_k=1
    )
    fit = replace(fit, model=replace(fit.model, coclusters=single_cocluster))

    assert menu.best_sellers == ["B", "A", "C"]
    ranked_df = rank_recommendations(fit.customers(), fit.model, settings)
    assert_rows_equal(
        ranked_df.select(
            "customer_id",
            "rank",
            "item_id",
            "is_actual",
            "estimate",
            F.round("score", 6),
        ),
        [
            ("u1", 1, "A", 1, None, 0.75),
            ("u1", 2, "B", 1, None, 0.25),
            ("u1", 3, "C", 1, None, 0.25),
            ("u2", 1, "B", 1, None, 0.5),
            ("u2", 2, "A", 0, 0.7, 0.446315),
            ("u2", 3, "C", 0, 0.575, 0.383815),
            ("u3", 1, "C", 1, None, 1.0),
            ("u3", 2, "A", 0, 1.0, 0.5),
            ("u3", 3, "B", 0, 0.825, 0.4125),
        ],
    )
    assert [row.hit_rate for row in sorted(backtest(fit).collect())] == [0.0, 0.5] + [
        1.0
    ] * 8
    rows = [{"customer_id": "u1", "predicted_class": 2}]
    predictions = create_literal_df(
        spark,
        rows,
        "customer_id string, segment string, recency int, predicted_class int",
    )
    assert_rows_equal(
        campaigns.target_list(fit, predictions),
        [("u1", None, None, "A", 0.75, None, None)],
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"new_only": True, "content_ratio": 0.2},
        {"max_new_items": 10},
        {"max_new_items": 0},
    ],
)
def test_ranking_matches_reference(shop_fit, expected, options):
    settings = replace(DEFAULT_SETTINGS, **options)
    ranked_df = rank_recommendations(shop_fit.customers(), shop_fit.model, settings)
    assert_rows_equal(ranked_df.drop("candidates"), expected.rows(settings))


def test_cold_start_audience_is_limited_to_100_customers(spark, tmp_path):
    lines = [make_order_line(f"{index:03d}", index, "03-01") for index in range(130)]
    audience_df = tastes.cold_start_audiences(
        spark, ShopDataset(lines, [item("A"), item("new")]).write(tmp_path)
    )
    assert_rows_equal(
        audience_df.select("rank", "customer_id"),
        [(index + 1, f"{index:03d}") for index in range(100)],
    )


def test_calibration_compares_scores_with_future_purchase_rates(
    spark, shop, shop_dir, expected
):
    lines = [
        ((row["customer_id"], row["order_id"]), row["item_id"])
        for row in shop.lines
        if row["order_date"] and row["order_date"] > RUN_DATE
        if row["modifier_code"] == "N/A" and row["item_id"] in expected.clusters
    ]
    future_orders = aggregate_by_key(
        (
            (customer, items)
            for (customer, _), items in aggregate_by_key(lines, set).items()
        ),
        list,
    )
    pairs = [
        (
            row.is_actual,
            row.score,
            fmean(row.item_id in items for items in future_orders[row.customer_id]),
        )
        for row in expected.rows()
        if row.customer_id in future_orders
    ]
    rows = []
    for is_actual in 0, 1:
        group = [
            (score, rate)
            for actual_flag, score, rate in pairs
            if actual_flag == is_actual
        ]
        for band in range(10):
            band_pairs = [
                pair for pair in group if min(int(round(10 * pair[0], 9)), 9) == band
            ]
            metrics = zip(
                *[(score, rate, (score - rate) ** 2) for score, rate in band_pairs]
            )
            means = list(map(fmean, metrics)) or [None] * 3
            rows.append(
                (
                    is_actual,
                    band,
                    len(band_pairs),
                    *means,
                    len(group),
                    fmean(rate for _, rate in group),
                )
            )
    assert_rows_equal(backtests.recommendation_calibration(spark, shop_dir), rows)
