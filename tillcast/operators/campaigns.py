"""Campaign planning reports from a fitted recommender: target lists, item demand, exposure and basket turnover."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.classes import SOON, TIMING_CLASSES
from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.operators.frames import evaluate_once
from tillcast.operators.ratings import favourite_slots, own_rate
from tillcast.operators.recommender import RecommenderFit, score_items
from tillcast.settings import BASKET_SIZE


def target_list(
    fit: RecommenderFit, predictions: DataFrame, timing_class: int = SOON
) -> DataFrame:
    """Return the customers predicted in ``timing_class``, each with their favourite item and top unseen item."""
    model = fit.model
    content_ratio = fit.settings.content_ratio
    targets = predictions.filter(F.col("predicted_class") == timing_class).select(
        "customer_id", "segment", "recency"
    )
    top_unseen = F.get(model.top_n_unseen(content_ratio, 1, in_batches=True), 0)
    with_slots = evaluate_once(
        fit.customers(targets), usual=favourite_slots(1)[0], new=top_unseen
    )
    usual_slot = F.col("usual")
    new_slot = F.col("new")
    return with_slots.select(
        "customer_id",
        "segment",
        "recency",
        model.menu.item_at(usual_slot).alias("usual_item"),
        own_rate(usual_slot).alias("usual_rate"),
        model.menu.item_at(new_slot).alias("new_item"),
        model.predicted_score(new_slot, content_ratio).alias("new_score"),
    )


def item_demand(fit: RecommenderFit, predictions: DataFrame) -> DataFrame:
    """Sum scores per rated item and timing class, separately for past buyers and other customers.

    A score is the probability that an order contains the item, so each sum is an expected number of next orders.
    """
    model, spark = fit.model, predictions.sparkSession
    slots = model.coclusters.rated_slots
    customers = fit.customers(predictions.select("customer_id", "predicted_class"))
    scored_pairs = score_items(
        customers, model, slots, fit.settings.content_ratio, "predicted_class"
    )
    items = [model.menu.items[slot] for slot in slots]
    grid_rows = [
        {"item_id": item, "predicted_class": label}
        for item, label in product(items, TIMING_CLASSES)
    ]
    item_class_grid = create_literal_df(
        spark, grid_rows, "item_id string, predicted_class int"
    )
    is_buyer = F.col("is_actual") == 1
    demand = (
        scored_pairs.unionByName(item_class_grid, allowMissingColumns=True)
        .groupBy("item_id", "predicted_class")
        .agg(
            F.count("is_actual").alias("customers"),
            F.count_if(is_buyer).alias("buyers"),
            F.sum(F.when(is_buyer, F.col("score")).otherwise(0.0)).alias(
                "repeat_demand"
            ),
            F.sum(F.when(~is_buyer, F.col("score")).otherwise(0.0)).alias("new_demand"),
        )
    )
    item_window = Window.partitionBy("item_id")
    return demand.withColumns(
        {
            f"item_{name}": F.sum(name).over(item_window)
            for name in ("buyers", "repeat_demand")
        }
    )


def item_exposure(fit: RecommenderFit, size: int = BASKET_SIZE) -> DataFrame:
    """Count each universe item's buyers and the baskets that recommend it as a repeat, as a new item and first."""
    model = fit.model
    recommendations = fit.customers().select(
        "inclusions", F.posexplode(fit.basket(size)).alias("position", "slot")
    )
    placements = recommendations.select(
        "slot",
        "position",
        F.map_contains_key("inclusions", F.col("slot")).alias("bought"),
    )
    universe = model.menu.table(recommendations.sparkSession).select(
        "slot", "sales_rank"
    )
    counts = (
        placements.unionByName(universe, allowMissingColumns=True)
        .groupBy("slot")
        .agg(
            F.max("sales_rank").alias("sales_rank"),
            F.count_if(F.col("bought")).alias("repeat_slots"),
            F.count_if(~F.col("bought")).alias("new_slots"),
            F.count_if(F.col("position") == 0).alias("first_slots"),
        )
    )
    return counts.select(
        model.menu.item_at(F.col("slot")).alias("item_id"),
        "sales_rank",
        array_literal(model.coclusters.item_ratings, "array<bigint>")[
            F.col("slot")
        ].alias("buyers"),
        "repeat_slots",
        "new_slots",
        "first_slots",
    )


def basket_turnover(earlier: RecommenderFit, later: RecommenderFit) -> DataFrame:
    """Count the customers present in both fits by the number of items their two baskets have in common.

    Where ``ordered_since`` is false the customer placed no new orders, so any change is due to the model alone.
    """

    def select_baskets(fit: RecommenderFit, alias: str) -> DataFrame:
        items = fit.model.menu.items_at(fit.basket()).alias("items")
        return fit.customers().select(
            "customer_id", F.struct("orders", items).alias(alias)
        )

    joined = select_baskets(earlier, "before").join(
        select_baskets(later, "after"), "customer_id"
    )
    return joined.groupBy(
        (F.col("after.orders") > F.col("before.orders")).alias("ordered_since"),
        F.size(F.array_intersect("before.items", "after.items")).alias("kept_items"),
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(F.get("before.items", 0) == F.get("after.items", 0)).alias(
            "same_first_item"
        ),
    )
