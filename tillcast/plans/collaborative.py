"""Queries for the standalone collaborative filtering model: candidates, clusters, estimates and holdout error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.hashing import random_split
from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.functions.scores import rank_slots
from tillcast.operators.coclustering import fit_coclustering
from tillcast.operators.ratings import item_profiles, order_count, customer_item_rates
from tillcast.operators.recommender import unseen_slots
from tillcast.operators.universe import Menu, build_menu
from tillcast.plans.defaults import SETTINGS, load_menu_history
from tillcast.runtime import materialize
from tillcast.settings import BASKET_SIZE

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 20
MEMBER_COLUMNS = "side string, member_id string, ratings bigint, mean_rate double, cocluster int, cluster_mean double"


def _load_menu_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[Menu, DataFrame]:
    history = load_menu_history(spark, data_dir)
    menu = build_menu(history, SETTINGS)
    return menu, materialize(item_profiles(history, menu, order_count()))


def unseen_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate pairs to score: each rated customer with every rated item they have not purchased."""
    menu, profiles = _load_menu_and_profiles(spark, data_dir)
    rated_slots = (
        profiles.select(F.explode(F.map_keys("inclusions")).alias("slot"))
        .agg(F.collect_set("slot"))
        .scalar()
    )
    unseen = profiles.select(
        "customer_id",
        F.array_except(rated_slots, F.map_keys("inclusions")).alias("slots"),
    )
    pairs = unseen.select("customer_id", F.explode("slots").alias("slot"))
    return pairs.select("customer_id", menu.item_at(F.col("slot")).alias("item_id"))


def fit_coclusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-cluster assignment, mean rate and cluster mean rate for every rated customer and item."""
    menu, profiles = _load_menu_and_profiles(spark, data_dir)
    model = fit_coclustering(profiles, customer_item_rates(), len(menu.items))
    item_rows = [
        {
            "side": "item",
            "member_id": menu.items[slot],
            "ratings": model.item_ratings[slot],
            "mean_rate": model.item_means[slot],
            "cocluster": model.item_clusters[slot],
            "cluster_mean": model.item_cluster_means[model.item_clusters[slot]],
        }
        for slot in model.rated_slots
    ]
    customers = model.place(profiles, customer_item_rates()).select(
        F.lit("customer").alias("side"),
        F.col("customer_id").alias("member_id"),
        F.size("rates").alias("ratings"),
        F.col("customer_mean").alias("mean_rate"),
        F.col("customer_cluster").alias("cocluster"),
        array_literal(model.customer_cluster_means, "array<double>")[
            F.col("customer_cluster")
        ].alias("cluster_mean"),
    )
    return customers.unionByName(create_literal_df(spark, item_rows, MEMBER_COLUMNS))


def cocluster_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use co-clustering to estimate each customer's order rate for every rated item they have not purchased."""
    menu, profiles = _load_menu_and_profiles(spark, data_dir)
    model = fit_coclustering(profiles, customer_item_rates(), len(menu.items))
    slot = F.col("slot")
    return (
        model.place(profiles, customer_item_rates())
        .withColumn("slot", F.explode(unseen_slots(model)))
        .select(
            "customer_id",
            menu.item_at(slot).alias("item_id"),
            "customer_cluster",
            model.item_cluster(slot).alias("item_cluster"),
            "customer_mean",
            model.item_mean(slot).alias("item_mean"),
            model.estimate(slot).alias("estimate"),
        )
    )


def mean_offset_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unseen items per customer using only customer and item means, as a baseline for co-clustering."""
    menu, profiles = _load_menu_and_profiles(spark, data_dir)
    model = fit_coclustering(
        profiles,
        customer_item_rates(),
        len(menu.items),
        customer_k=1,
        item_k=1,
        epochs=0,
    )
    top_slots = F.posexplode(
        rank_slots(unseen_slots(model), model.estimate, BASKET_SIZE)
    ).alias("position", "slot")
    return (
        model.place(profiles, customer_item_rates())
        .select("*", top_slots)
        .select(
            "customer_id",
            menu.item_at(F.col("slot")).alias("item_id"),
            model.estimate(F.col("slot")).alias("estimate"),
            (F.col("position") + 1).alias("rank"),
        )
    )


def cocluster_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every observed rate with co-clustering and mean-offset estimates trained on a random 80% split."""
    menu, profiles = _load_menu_and_profiles(spark, data_dir)
    slot = F.col("slot")

    def assign_split(rated_slot: Column) -> Column:
        return random_split(
            HOLDOUT_FRACTION, HOLDOUT_SEED, "customer_id", menu.item_at(rated_slot)
        )

    train_rates = F.filter(
        customer_item_rates(), lambda rating: assign_split(rating["slot"]) == "train"
    )
    model = fit_coclustering(profiles, train_rates, len(menu.items))

    def with_cold_start_fallback(estimate: Column) -> Column:
        is_known = F.col("customer_mean").isNotNull() & (
            array_literal(model.item_ratings, "array<bigint>")[slot] > 0
        )
        return F.when(is_known, estimate).otherwise(model.overall_mean)

    estimate = with_cold_start_fallback(model.estimate(slot))
    return (
        model.place(profiles, train_rates)
        .select("*", F.inline(customer_item_rates()))
        .select(
            "customer_id",
            menu.item_at(slot).alias("item_id"),
            "rate",
            assign_split(slot).alias("split"),
            estimate.alias("estimate"),
            with_cold_start_fallback(model.mean_offset_estimate(slot)).alias(
                "baseline"
            ),
            F.pow(estimate - F.col("rate"), 2).alias("squared_error"),
        )
    )
