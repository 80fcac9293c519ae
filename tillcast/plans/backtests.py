"""Backtests of recommended baskets against customers' next orders, including parameter sweeps."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.classes import TIMING_CLASSES
from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.functions.scores import order_share, rank_slots
from tillcast.operators.backtest import (
    backtest,
    compare_baskets,
    customers_with_next_order,
    hit_rate_at_k,
    next_order,
    order_baskets,
    rank_hits,
    score_calibration,
)
from tillcast.operators.campaigns import basket_turnover
from tillcast.operators.frames import evaluate_once
from tillcast.operators.lines import split_as_of
from tillcast.operators.ratings import (
    favourite_slots,
    item_profiles,
    order_count,
    weighted_order_count,
)
from tillcast.operators.recommender import RecommenderFit, fit_recommenders
from tillcast.operators.universe import Menu, build_menu, restrict_to_universe
from tillcast.plans.defaults import (
    NEXT_MONTH_END,
    RUN_DATE,
    SETTINGS,
    fit_recommender_and_predict_timing,
    fit_default_recommender,
    load_menu_lines,
)
from tillcast.runtime import materialize, work_folder
from tillcast.settings import BASKET_SIZE, Settings
from tillcast.sources.reports import write_report
from tillcast.sources.tables import Tables

DECAY_PERCENTS = (0, 2, 5, 10, 20)
CONTENT_PERCENTS = (0, 25, 50, 75, 100)
BACKTEST_DATES = (date(2022, 8, 31), RUN_DATE, NEXT_MONTH_END)

# Minimum order count for each history depth band, in descending order because the first match is used.
DEPTH_BANDS = {"10+": 10, "4-9": 4, "2-3": 2, "1": 1}


def _load_menu_history_and_future(
    spark: SparkSession, data_dir: str
) -> tuple[Menu, DataFrame, DataFrame]:
    lines = load_menu_lines(spark, data_dir)
    return build_menu(lines, SETTINGS), *split_as_of(lines, RUN_DATE)


def _fit_at_dates(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date]
) -> list[RecommenderFit]:
    tables = Tables.in_folder(spark, data_dir)
    return fit_recommenders(
        tables.lines, tables.traits, [Settings(run_date) for run_date in run_dates]
    )


def future_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct universe items in each order placed after the run date."""
    menu, _, future = _load_menu_history_and_future(spark, data_dir)
    item_columns = {
        "items": menu.items_at(F.col("ordered")),
        "item_count": F.size("ordered"),
    }
    return order_baskets(future, menu).withColumns(item_columns).drop("ordered")


def next_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest ground truth: each customer's first order after the run date with a universe item."""
    menu, history, future = _load_menu_history_and_future(spark, data_dir)
    known_customers = (
        restrict_to_universe(history, menu)
        .select("customer_id", F.lit(True).alias("known"))
        .distinct()
    )
    return (
        next_order(future, menu)
        .join(known_customers, "customer_id", "left")
        .select(
            "customer_id",
            "order_id",
            "order_date",
            menu.items_at(F.col("ordered")).alias("items"),
            F.col("known").isNotNull().alias("has_history"),
        )
    )


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each of a customer's top 10 recommendations appears in their next order."""
    fit = fit_default_recommender(spark, data_dir)
    return rank_hits(customers_with_next_order(fit), fit.basket(), fit.model.menu)


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the next-order hit rate for basket sizes 1 to 10."""
    report = materialize(backtest(fit_default_recommender(spark, data_dir)))
    write_report(report, work_folder(spark, "accuracy"))
    return report


def recommendation_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores with observed future order rates for purchased and unseen items to detect overconfidence."""
    return score_calibration(fit_default_recommender(spark, data_dir))


def baseline_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for two baselines: per-customer favourites and overall best sellers."""
    menu, history, future = _load_menu_history_and_future(spark, data_dir)
    customers = item_profiles(history, menu, order_count()).join(
        next_order(future, menu), "customer_id"
    )
    best_sellers = array_literal(
        [menu.slots[item] for item in menu.best_sellers[:BASKET_SIZE]], "array<int>"
    )
    strategies = [
        ({"strategy": "favourites"}, favourite_slots()),
        ({"strategy": "best_sellers"}, best_sellers),
    ]
    return compare_baskets(customers, strategies, "strategy string")


def decay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates of customer favourites for five decay factors, aggregating all weights in one pass."""
    menu, history, future = _load_menu_history_and_future(spark, data_dir)
    weights = F.array(
        *[weighted_order_count(RUN_DATE, percent / 100) for percent in DECAY_PERCENTS]
    )
    customers = item_profiles(history, menu, weights).join(
        next_order(future, menu), "customer_id"
    )

    def rank_favourites(index: int) -> Column:
        def order_rate(slot: Column) -> Column:
            return order_share(F.col("inclusions")[slot][index], F.col("orders")[index])

        return rank_slots(F.map_keys("inclusions"), order_rate, BASKET_SIZE)

    variants = [
        ({"decay_percent": percent}, rank_favourites(index))
        for index, percent in enumerate(DECAY_PERCENTS)
    ]
    return compare_baskets(customers, variants, "decay_percent int")


def daypart_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hit rates of daypart-specific and all-day favourites on the next order in each daypart.

    Both use the all-day universe and are evaluated on the same customers: those with history in the daypart.
    """
    menu, history, future = _load_menu_history_and_future(spark, data_dir)
    by = ["daypart"]
    all_day = item_profiles(history, menu, order_count()).select(
        "customer_id", favourite_slots().alias("all_day")
    )
    per_daypart = item_profiles(history, menu, order_count(), by).select(
        *by, "customer_id", favourite_slots().alias("own")
    )
    customers = per_daypart.join(
        next_order(future, menu, by), [*by, "customer_id"]
    ).join(all_day, "customer_id")
    baskets = customers.unpivot(
        [*by, "ordered"], ["own", "all_day"], "favourites", "basket"
    )
    return hit_rate_at_k(baskets, [*by, "favourites"])


def content_ratio_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for five content ratios from a single fit, with and without previously purchased items."""
    fit = fit_default_recommender(spark, data_dir)
    variants = [
        (
            {"content_percent": percent, "new_only": new_only},
            fit.model.ranking(
                replace(SETTINGS, content_ratio=percent / 100, new_only=new_only),
                BASKET_SIZE,
            ),
        )
        for percent, new_only in product(CONTENT_PERCENTS, (False, True))
    ]
    return compare_baskets(
        customers_with_next_order(fit),
        variants,
        "content_percent int, new_only boolean",
    )


def hit_rate_by_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommender hit rates, bucketed by the customer's historical order count."""
    fit = fit_default_recommender(spark, data_dir)
    depth = F.coalesce(
        *[
            F.when(F.col("orders") >= min_orders, band)
            for band, min_orders in DEPTH_BANDS.items()
        ]
    )
    baskets = evaluate_once(
        customers_with_next_order(fit), basket=fit.basket(), depth=depth
    )
    bands = create_literal_df(
        spark, [{"depth": band} for band in DEPTH_BANDS], "depth string"
    )
    return hit_rate_at_k(baskets, ["depth"], bands)


def hit_rate_by_timing_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommender hit rates by predicted timing class, using out-of-fold predictions."""
    fit, predictions = fit_recommender_and_predict_timing(
        spark, data_dir, out_of_fold=True
    )
    scored = customers_with_next_order(fit).join(
        predictions.select("customer_id", "predicted_class"), "customer_id"
    )
    classes = create_literal_df(
        spark,
        [{"predicted_class": label} for label in TIMING_CLASSES],
        "predicted_class int",
    )
    return hit_rate_at_k(
        evaluate_once(scored, basket=fit.basket()), ["predicted_class"], classes
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and backtest at three month ends, including the hit counts of the favourites baseline."""

    def compute_hit_rates(fit: RecommenderFit) -> DataFrame:
        variants = [
            ({"strategy": "hybrid"}, fit.basket()),
            ({"strategy": "favourites"}, favourite_slots()),
        ]
        rates = compare_baskets(
            customers_with_next_order(fit), variants, "strategy string"
        )
        return rates.withColumn("run_date", F.lit(fit.settings.run_date))

    def strategy_metric(strategy: str, column: str) -> Column:
        return F.max(F.when(F.col("strategy") == strategy, F.col(column)))

    return (
        reduce(
            DataFrame.unionByName,
            map(compute_hit_rates, _fit_at_dates(spark, data_dir, BACKTEST_DATES)),
        )
        .groupBy("run_date", "basket_size")
        .agg(
            strategy_metric("hybrid", "customers").alias("customers"),
            strategy_metric("favourites", "successes").alias("favourite_successes"),
            strategy_metric("hybrid", "successes").alias("successes"),
            strategy_metric("hybrid", "hit_rate").alias("hit_rate"),
        )
    )


def basket_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure basket overlap after the next month's refit, reporting customers with no new orders separately."""
    return basket_turnover(*_fit_at_dates(spark, data_dir, (RUN_DATE, NEXT_MONTH_END)))
