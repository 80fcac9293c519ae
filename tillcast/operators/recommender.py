"""Hybrid recommender combining collaborative filtering with content-based affinity.

Purchased items are scored by their observed rate, and unseen items by a blend of the collaborative estimate
and cluster affinity. The model's size is proportional to the menu, so it is sent to tasks as literals. Scoring
and ranking run within each profile row, so the customer-item matrix is never shuffled or sorted.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal
from tillcast.functions.scores import hybrid_score, rank_key, rank_slots
from tillcast.operators.batch_ranking import BatchRanker
from tillcast.operators.coclustering import CoClusters, fit_coclustering
from tillcast.operators.content import attach_product_clusters, cluster_affinity
from tillcast.operators.frames import evaluate_once, with_global_rank
from tillcast.operators.lines import (
    filter_daypart,
    menu_lines,
    filter_listed_items,
    split_as_of,
)
from tillcast.operators.product_clusters import cluster_products
from tillcast.operators.ratings import (
    CLUSTER_GROUPING,
    ITEM_GROUPING,
    order_profiles,
    own_rate,
    customer_item_rates,
    rated_customers,
    weighted_order_count,
)
from tillcast.operators.universe import (
    Menu,
    attach_slots,
    build_menus,
    restrict_to_universe,
)
from tillcast.runtime import run_concurrently, materialize, compute_task_count
from tillcast.settings import BASKET_SIZE, Settings

PROFILE_GROUPINGS = ITEM_GROUPING | CLUSTER_GROUPING
MIN_PAIRS_PER_TASK = 50_000


def unseen_slots(coclusters: CoClusters) -> Column:
    """Return the slots of rated items that a profile's customer has never purchased."""
    return F.array_except(
        array_literal(coclusters.rated_slots, "array<int>"), F.map_keys("inclusions")
    )


@dataclass(frozen=True)
class Recommender:
    """A fitted recommender model. Its column expressions require profiles prepared by ``place``.

    Attributes:
        menu: The product universe.
        product_clusters: The trait cluster ID of each item, indexed by slot.
        coclusters: The collaborative filtering model.
    """

    menu: Menu
    product_clusters: list[int]
    coclusters: CoClusters

    def to_json(self) -> str:
        """Serialize the model to a single-line JSON string."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Recommender":
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        return cls(
            Menu(**payload["menu"]),
            payload["product_clusters"],
            CoClusters(**payload["coclusters"]),
        )

    def place(self, profiles: DataFrame) -> DataFrame:
        """Prepare profiles for scoring by precomputing each customer's co-cluster and product cluster affinities."""
        cluster_ids = array_literal(
            list(range(max(self.product_clusters, default=0) + 1)), "array<int>"
        )
        with_coclusters = self.coclusters.place(profiles, customer_item_rates())
        return evaluate_once(
            with_coclusters, affinities=F.transform(cluster_ids, cluster_affinity)
        )

    def product_cluster(self, slot: Column) -> Column:
        """Return the trait cluster ID of the item in ``slot``."""
        return array_literal(self.product_clusters, "array<int>")[slot]

    def affinity(self, slot: Column) -> Column:
        """Return the customer's affinity for the cluster of the item in ``slot``."""
        return F.col("affinities")[self.product_cluster(slot)]

    def predicted_score(self, slot: Column, content_ratio: float) -> Column:
        """Return the hybrid score for the item in ``slot``, used when the customer has never purchased it."""
        return hybrid_score(
            self.coclusters.estimate(slot), self.affinity(slot), content_ratio
        )

    def score(self, slot: Column, content_ratio: float) -> Column:
        """Return the customer's observed rate for a purchased item, falling back to the predicted score."""
        return F.coalesce(own_rate(slot), self.predicted_score(slot, content_ratio))

    def _in_batches(
        self,
        content_ratio: float,
        max_new_items: int | None,
        new_only: bool,
        size: int | None,
    ) -> Column:
        model_params = (
            self.coclusters.shifts,
            self.product_clusters,
            self.coclusters.rated_slots,
        )
        return BatchRanker(
            *model_params, content_ratio, max_new_items, new_only, size
        ).slots()

    def top_n_unseen(
        self, content_ratio: float, n: int | None, in_batches: bool = False
    ) -> Column:
        """Return the customer's top ``n`` unseen slots by descending score, or all of them if ``n`` is ``None``."""
        if in_batches:
            return self._in_batches(content_ratio, n, True, n)
        return rank_slots(
            unseen_slots(self.coclusters),
            lambda slot: self.predicted_score(slot, content_ratio),
            n,
        )

    def ranking(
        self, settings: Settings, size: int | None = None, in_batches: bool = False
    ) -> Column:
        """Return the slots to recommend under ``settings``, ranking purchased and unseen items by descending score.

        ``in_batches`` computes the same result on Arrow batches, which requires Python workers but is much faster.
        """
        limit = min(
            (n for n in (settings.max_new_items, size) if n is not None), default=None
        )
        if settings.new_only:
            return self.top_n_unseen(settings.content_ratio, limit, in_batches)
        if in_batches:
            return self._in_batches(settings.content_ratio, limit, False, size)
        unseen = (
            unseen_slots(self.coclusters)
            if limit is None
            else self.top_n_unseen(settings.content_ratio, limit)
        )
        candidates = F.concat(F.map_keys("inclusions"), unseen)
        return rank_slots(
            candidates, lambda slot: self.score(slot, settings.content_ratio), size
        )

    def describe(self, slot: Column, content_ratio: float) -> list[Column]:
        """Return columns for the item in ``slot``, its score and the score's components. Unused components are null."""
        inclusions = F.try_element_at("inclusions", slot)
        is_purchased = inclusions.isNotNull()
        return [
            self.menu.item_at(slot).alias("item_id"),
            is_purchased.cast("int").alias("is_actual"),
            F.when(is_purchased, F.col("orders")).alias("orders"),
            inclusions.alias("inclusions"),
            self.product_cluster(slot).alias("cluster_id"),
            F.when(~is_purchased, self.coclusters.estimate(slot)).alias("estimate"),
            F.when(~is_purchased, self.affinity(slot)).alias("affinity"),
            self.score(slot, content_ratio).alias("score"),
        ]


@dataclass(frozen=True)
class RecommenderFit:
    """A fitted recommender together with its training and holdout data.

    Attributes:
        settings: The run configuration.
        model: The fitted model.
        profiles: The profiles of rated customers.
        products: Every listed item with its trait cluster.
        future: The menu lines after the run date, held out from training.
    """

    settings: Settings
    model: Recommender
    profiles: DataFrame
    products: DataFrame
    future: DataFrame

    @property
    def scoring_tasks(self) -> int:
        """Number of scoring tasks, sized by customer-item pairs because input size understates the work and output."""
        num_pairs = self.model.coclusters.customers * len(
            self.model.coclusters.rated_slots
        )
        return compute_task_count(
            self.profiles.sparkSession, num_pairs, MIN_PAIRS_PER_TASK
        )

    def basket(self, size: int = BASKET_SIZE, in_batches: bool = False) -> Column:
        """Return the top ``size`` slots for a prepared profile under the run's settings."""
        return self.model.ranking(self.settings, size, in_batches)

    def customers(self, join_df: DataFrame | None = None) -> DataFrame:
        """Return the profiles repartitioned and prepared for scoring, inner-joined to ``join_df`` if provided."""
        profiles = self.profiles.repartition(self.scoring_tasks, "customer_id")
        return self.model.place(
            profiles if join_df is None else profiles.join(join_df, "customer_id")
        )


def profile_lines(lines: DataFrame, menu: Menu, products: DataFrame) -> DataFrame:
    """Add the key columns of both ``PROFILE_GROUPINGS`` to menu lines."""
    return attach_slots(attach_product_clusters(lines, products), menu)


def profile_key_sizes(menu: Menu, products: DataFrame) -> dict[str, int]:
    """Return the cardinality of each key column added by ``profile_lines``."""
    return {
        "slot": len(menu.items),
        "cluster_id": (products.agg(F.max("cluster_id")).first()[0] or 0) + 1,
    }


def order_scope(settings: Settings) -> tuple[date, str, float]:
    """Return the settings that determine which orders a run includes and how they are weighted."""
    return settings.run_date, settings.daypart, settings.decay


class SharedProfiles:
    """Profiles shared by several ``menus`` with the same ``order_scope``, computed lazily and cached."""

    def __init__(
        self,
        lines: DataFrame,
        menus: Sequence[Menu],
        products: DataFrame,
        settings: Settings,
    ):
        history, _ = split_as_of(
            filter_daypart(lines, settings.daypart), settings.run_date
        )
        self._menu = Menu(
            list(dict.fromkeys(item for menu in menus for item in menu.best_sellers))
        )
        self._lines = profile_lines(history, self._menu, products)
        self._weight = weighted_order_count(settings.run_date, settings.decay)
        self._products = products
        self._decay = settings.decay
        self._counting = Lock()

    @cached_property
    def _profiles(self) -> DataFrame:
        key_sizes = (
            None if self._decay else profile_key_sizes(self._menu, self._products)
        )
        profiles = order_profiles(
            self._lines, PROFILE_GROUPINGS, self._weight, key_sizes=key_sizes
        )
        return materialize(rated_customers(profiles))

    def of(self, menu: Menu) -> DataFrame:
        """Return materialized profiles of the customers rated under ``menu``, with ``inclusions`` keyed by its slots.

        ``menu`` must be one of the menus passed to the constructor.
        """
        with self._counting:
            profiles = self._profiles
        if menu.items == self._menu.items:
            return profiles
        slot_mapping = array_literal(
            [menu.slots.get(item) for item in self._menu.items], "array<int>"
        )
        menu_inclusions = F.map_filter(
            "inclusions", lambda slot, _: slot_mapping[slot].isNotNull()
        )
        inclusions = F.transform_keys(
            menu_inclusions, lambda slot, _: slot_mapping[slot]
        )
        return materialize(
            rated_customers(profiles.withColumn("inclusions", inclusions))
        )


def fit_on_menu(
    lines: DataFrame,
    menu: Menu,
    products: DataFrame,
    settings: Settings,
    shared: SharedProfiles | None = None,
) -> RecommenderFit:
    """Fit a recommender on menu lines, using a precomputed universe and product clusters that runs can share."""
    _, holdout = split_as_of(filter_daypart(lines, settings.daypart), settings.run_date)
    profiles = (shared or SharedProfiles(lines, [menu], products, settings)).of(menu)
    cluster_rows = sorted(
        restrict_to_universe(products, menu).select("slot", "cluster_id").collect()
    )
    coclusters = fit_coclustering(profiles, customer_item_rates(), len(menu.items))
    model = Recommender(menu, [row.cluster_id for row in cluster_rows], coclusters)
    return RecommenderFit(settings, model, profiles, products, holdout)


def build_shared_profiles(
    lines: DataFrame,
    menus: Sequence[Menu],
    products: DataFrame,
    runs: Sequence[Settings],
) -> list[SharedProfiles]:
    """Return a ``SharedProfiles`` for each run. Runs with the same ``order_scope`` get the same instance."""
    scopes = [order_scope(settings) for settings in runs]
    profiles_by_scope = {}
    for scope, settings in dict(zip(scopes, runs)).items():
        scope_menus = [
            menu for menu, menu_scope in zip(menus, scopes) if menu_scope == scope
        ]
        profiles_by_scope[scope] = SharedProfiles(
            lines, scope_menus, products, settings
        )
    return [profiles_by_scope[scope] for scope in scopes]


def build_menus_and_products(
    lines: DataFrame,
    traits: DataFrame,
    runs: Sequence[Settings],
    sales: DataFrame | None = None,
) -> tuple[list[Menu], DataFrame]:
    """Build the inputs to ``fit_on_menu``: one universe per run, and the product clusters common to all runs.

    If provided, ``sales`` (the persisted ``daily_sales`` of the lines) is used to build the universes.
    """
    listed_sales = None if sales is None else filter_listed_items(sales, traits)
    menus, products = run_concurrently(
        lines.sparkSession,
        lambda: build_menus(lines, runs, listed_sales),
        lambda: cluster_products(traits),
    )
    return menus, products


def fit_recommenders(
    lines: DataFrame,
    traits: DataFrame,
    runs: Sequence[Settings],
    sales: DataFrame | None = None,
) -> list[RecommenderFit]:
    """Fit one recommender per run concurrently, each on the raw lines up to and including its run date."""
    listed_lines = menu_lines(lines, traits)
    menus, products = build_menus_and_products(listed_lines, traits, runs, sales)
    fit_tasks = [
        partial(fit_on_menu, listed_lines, menu, products, settings)
        for menu, settings in zip(menus, runs)
    ]
    return run_concurrently(lines.sparkSession, *fit_tasks)


def fit_recommender(
    lines: DataFrame,
    traits: DataFrame,
    settings: Settings,
    sales: DataFrame | None = None,
) -> RecommenderFit:
    """Fit a recommender on raw lines up to and including the run date. Output filters do not affect training."""
    return fit_recommenders(lines, traits, [settings], sales)[0]


def filter_by_horizon(
    profiles: DataFrame, predictions: DataFrame, timing_class: int
) -> DataFrame:
    """Filter profiles to customers predicted to be in ``timing_class``. Customers with no prediction are dropped."""
    return profiles.join(
        predictions.filter(F.col("predicted_class") == timing_class),
        "customer_id",
        "left_semi",
    )


def rank_recommendations(
    customers: DataFrame, model: Recommender, settings: Settings
) -> DataFrame:
    """Return one row per prepared profile and recommended item, in input order and then by ``rank``.

    ``candidates`` counts all of the customer's unseen items, whether or not they were recommended.
    """
    ranked = evaluate_once(customers, slots=model.ranking(settings))
    return ranked.select("*", F.posexplode("slots").alias("position", "slot")).select(
        "customer_id",
        *model.describe(F.col("slot"), settings.content_ratio),
        (F.col("position") + 1).alias("rank"),
        (len(model.coclusters.rated_slots) - F.size("inclusions")).alias("candidates"),
    )


def score_items(
    customers: DataFrame,
    model: Recommender,
    slots: list[int],
    content_ratio: float,
    *passthrough_cols: str,
) -> DataFrame:
    """Score each prepared profile against each item in ``slots``, unranked, retaining ``passthrough_cols``."""
    pairs = customers.withColumn("slot", F.explode(array_literal(slots, "array<int>")))
    return pairs.select(
        "customer_id", *model.describe(F.col("slot"), content_ratio), *passthrough_cols
    )


def filter_new_items(pairs: DataFrame) -> DataFrame:
    """Filter scored customer-item pairs to items the customer has never purchased."""
    return pairs.filter(F.col("is_actual") == 0)


def product_audience(
    customers: DataFrame, model: Recommender, settings: Settings
) -> DataFrame:
    """Rank prepared profiles by descending score for ``settings.item``, adding a ``rank`` column.

    The result is empty if no customer has a rate for the item.
    """
    slots = [
        slot
        for slot in model.coclusters.rated_slots
        if model.menu.items[slot] == settings.item
    ]
    scores = score_items(customers, model, slots, settings.content_ratio)
    if settings.new_only:
        scores = filter_new_items(scores)
    return with_global_rank(
        scores, [rank_key(F.col("score")).desc(), F.asc("customer_id")]
    )


def recommendation_basket(
    customers: DataFrame,
    model: Recommender,
    settings: Settings,
    size: int = BASKET_SIZE,
) -> DataFrame:
    """Return one row per prepared profile, with its top ``size`` items and their scores in rank order."""
    slots = F.col("slots")
    return evaluate_once(
        customers, slots=model.ranking(settings, size, in_batches=True)
    ).select(
        "customer_id",
        F.size("inclusions").alias("bought_items"),
        model.menu.items_at(slots).alias("basket"),
        F.transform(
            slots, lambda slot: model.score(slot, settings.content_ratio)
        ).alias("scores"),
        F.size(F.array_except(slots, F.map_keys("inclusions"))).alias("new_items"),
    )
