"""Tests that rankings computed in Arrow batches match expression-based rankings."""

from dataclasses import replace

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.plans import get_physical_plan
from tillcast.operators.campaigns import target_list
from tillcast.operators.recommender import recommendation_basket

VARIANTS = [
    ({}, 10),
    ({"content_ratio": 0.3}, None),
    ({"content_ratio": 1.0}, 10),
    ({"content_ratio": 0.0, "new_only": True}, 1),
    ({"new_only": True}, None),
    ({"max_new_items": 2}, None),
    ({"max_new_items": 0}, 3),
]


def test_batch_ranking_matches_expression_ranking_with_ties_and_limits(
    shop_fit, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.batch_ranking.PAIRS_PER_STEP", 100)
    rankings = [
        shop_fit.model.ranking(
            replace(shop_fit.settings, **overrides), size, in_batches
        ).alias(f"r{i}{in_batches}")
        for i, (overrides, size) in enumerate(VARIANTS)
        for in_batches in (False, True)
    ]
    rows = shop_fit.customers().select(*rankings).collect()
    assert rows and [row[::2] for row in rows] == [row[1::2] for row in rows]


def test_basket_ranking_uses_one_arrow_udf_without_shuffle(shop_fit):
    baskets_df = recommendation_basket(
        shop_fit.model.place(shop_fit.profiles), shop_fit.model, shop_fit.settings
    )
    plan_tree = get_physical_plan(baskets_df).partition("\n\n")[0]
    assert plan_tree.count("ArrowEvalPython") == 1 and "Exchange" not in plan_tree


def test_target_list_selects_new_item_with_one_arrow_udf(shop_fit):
    customers_df = shop_fit.profiles.selectExpr(
        "customer_id", "2 AS predicted_class", "'' AS segment", "0 AS recency"
    )
    targets_df = target_list(shop_fit, customers_df)
    model = shop_fit.model
    top_new_item = model.menu.item_at(
        F.get(model.top_n_unseen(shop_fit.settings.content_ratio, 1), 0)
    )
    assert (
        get_physical_plan(targets_df).partition("\n\n")[0].count("ArrowEvalPython") == 1
    )
    assert_rows_equal(
        targets_df.select("customer_id", "new_item"),
        shop_fit.customers().select("customer_id", top_new_item),
    )
