"""Brute-force Python reference implementation of the recommender, used to verify the Spark version."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from statistics import fmean
from typing import NamedTuple

import numpy as np

from tests.shop import ShopDataset
from tillcast.settings import Settings


def aggregate_by_key(pairs: Iterable[tuple], agg_func: Callable) -> dict:
    """Group (key, value) pairs by key and apply ``agg_func`` to each group's values."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: agg_func(values) for key, values in groups.items()}


def draw(seed: int, *keys: str) -> float:
    return (
        int(hashlib.md5(":".join([str(seed), *keys]).encode()).hexdigest()[:8], 16)
        / 2**32
    )


def clip(value: float) -> float:
    return min(max(value, 0.0), 1.0)


class CoClustering:
    """Co-clustering with 3 customer clusters, 3 item clusters and 20 epochs, initialised like the Spark version."""

    def __init__(self, rates: dict[tuple[str, str], float], item_ids: list[str]):
        self.rates = rates
        self.overall = fmean(rates.values())
        self.customer_mean = self._means(lambda customer, item: customer)
        self.item_mean = self._means(lambda customer, item: item)
        self.customer_cluster = {
            customer: int(draw(0, customer) * 3) for customer in self.customer_mean
        }
        self.item_cluster = dict(
            zip(
                sorted(item_ids),
                np.random.default_rng(0).integers(3, size=len(item_ids)).tolist(),
            )
        )
        for _ in range(20):
            self._update_means()
            self.customer_cluster |= self._best(
                lambda u, i, k: (u, self._raw(u, i, k, self.item_cluster[i]))
            )
            self.item_cluster |= self._best(
                lambda u, i, k: (i, self._raw(u, i, self.customer_cluster[u], k))
            )
        self._update_means()

    def _means(self, key_func: Callable[[str, str], Hashable]) -> dict:
        return aggregate_by_key(
            ((key_func(*pair), rate) for pair, rate in self.rates.items()), fmean
        )

    def _update_means(self) -> None:
        self.customer_cluster_mean = self._means(lambda u, i: self.customer_cluster[u])
        self.item_cluster_mean = self._means(lambda u, i: self.item_cluster[i])
        self.block_mean = self._means(
            lambda u, i: (self.customer_cluster[u], self.item_cluster[i])
        )

    def _raw(
        self, customer: str, item: str, customer_cluster: int, item_cluster: int
    ) -> float:
        block_mean = self.block_mean.get((customer_cluster, item_cluster), self.overall)
        customer_offset = self.customer_mean[customer] - self.customer_cluster_mean.get(
            customer_cluster, self.overall
        )
        return (
            block_mean
            + customer_offset
            + self.item_mean[item]
            - self.item_cluster_mean.get(item_cluster, self.overall)
        )

    def _best(self, estimate_func: Callable) -> dict[str, int]:
        errors = defaultdict(lambda: np.zeros(3))
        for (customer, item), rate in self.rates.items():
            for cluster in range(3):
                member, estimate = estimate_func(customer, item, cluster)
                errors[member][cluster] += (rate - estimate) ** 2
        return {member: int(error.argmin()) for member, error in errors.items()}

    def estimate(self, customer: str, item: str) -> float:
        return clip(
            self._raw(
                customer, item, self.customer_cluster[customer], self.item_cluster[item]
            )
        )


class Recommendation(NamedTuple):
    customer_id: str
    item_id: str
    is_actual: int
    orders: float | None
    inclusions: float | None
    cluster_id: int
    estimate: float | None
    affinity: float | None
    score: float
    rank: int = 0


class Run:
    """Reference recommender fitted on a shop dataset with precomputed product clusters."""

    def __init__(self, shop: ShopDataset, clusters: dict[str, int], settings: Settings):
        self.clusters, self.settings = clusters, settings
        distinct_lines = {
            frozenset(field for field in row.items() if field[1] is not None): row
            for row in shop.lines
        }
        lines = [
            row
            for row in distinct_lines.values()
            if row["order_date"]
            and row["modifier_code"] == "N/A"
            and row["item_id"] in clusters
            if settings.daypart in ("All", row["daypart"])
        ]
        self.history = [row for row in lines if row["order_date"] <= settings.run_date]
        sales = aggregate_by_key(
            ((row["item_id"], row["gross_sales"] or 0) for row in self.history), sum
        )
        self.universe = sorted(sales, key=lambda item: (-sales[item], item.encode()))[
            : settings.universe_size
        ]

        self.orders = {
            customer: total
            for (customer, _), total in self._weights(lambda item: None).items()
        }
        self.cluster_orders = self._weights(clusters.get)
        self.inclusions = {
            pair: total
            for pair, total in self._weights(str).items()
            if pair[1] in self.universe
        }
        self.rates = {
            pair: total / self.orders[pair[0]]
            for pair, total in self.inclusions.items()
        }
        self.model = CoClustering(self.rates, self.universe)

        holdout_lines = [
            ((row["customer_id"], row["order_id"]), row)
            for row in lines
            if row["order_date"] > settings.run_date and row["customer_id"] is not None
            if row["item_id"] in self.universe
        ]
        holdout_orders = [
            (
                customer,
                (
                    min(row["order_date"] for row in rows),
                    order_id,
                    {row["item_id"] for row in rows},
                ),
            )
            for (customer, order_id), rows in aggregate_by_key(
                holdout_lines, list
            ).items()
        ]
        self.next_orders = aggregate_by_key(holdout_orders, min)

    def _weights(self, group_key_func: Callable[[str], Hashable]) -> dict[tuple, float]:
        order_dates = [
            (
                (row["customer_id"], group_key_func(row["item_id"]), row["order_id"]),
                row["order_date"],
            )
            for row in self.history
            if row["customer_id"] is not None
        ]
        base = 1 + self.settings.decay
        run_date = self.settings.run_date
        weights = [
            (key[:2], base ** ((day - run_date).days / 30.436875))
            for key, day in aggregate_by_key(order_dates, max).items()
        ]
        return aggregate_by_key(weights, sum)

    def affinity(self, customer: str, cluster: int) -> float:
        orders = self.orders[customer]
        return abs(
            self.cluster_orders.get((customer, cluster), 0)
            / orders
            * (1 - (orders + 0.25) ** -0.6)
        )

    def _pair(self, customer: str, item: str, content_ratio: float) -> Recommendation:
        cluster = self.clusters[item]
        if (customer, item) in self.rates:
            counts = self.orders[customer], self.inclusions[customer, item]
            return Recommendation(
                customer,
                item,
                1,
                *counts,
                cluster,
                None,
                None,
                self.rates[customer, item]
            )
        estimate = self.model.estimate(customer, item)
        affinity = self.affinity(customer, cluster)
        score = (1 - content_ratio) * estimate + content_ratio * affinity
        return Recommendation(
            customer, item, 0, None, None, cluster, estimate, affinity, score
        )

    def rankings(
        self, settings: Settings | None = None
    ) -> dict[str, list[Recommendation]]:
        """Return ranked recommendations per customer. ``settings`` may override options that need no refit."""
        settings, result = settings or self.settings, {}
        for customer in self.model.customer_mean:
            rows = [
                self._pair(customer, item, settings.content_ratio)
                for item in self.model.item_mean
            ]
            rows.sort(key=lambda row: (-round(row.score, 9), row.item_id.encode()))
            top_new_rows = set(
                [row for row in rows if not row.is_actual][: settings.max_new_items]
            )
            selected_rows = [
                row
                for row in rows
                if row in top_new_rows or (row.is_actual and not settings.new_only)
            ]
            result[customer] = [
                row._replace(rank=rank)
                for rank, row in enumerate(selected_rows, start=1)
            ]
        return result

    def rows(self, settings: Settings | None = None) -> list[Recommendation]:
        return [row for ranking in self.rankings(settings).values() for row in ranking]

    def hit_rates(self, rankings: dict[str, list[Recommendation]]) -> list[tuple]:
        """Return (basket size, customer count, success count, hit rate) for basket sizes 1 to 10."""
        hits = [
            [row.item_id in self.next_orders[customer][2] for row in ranking]
            for customer, ranking in rankings.items()
            if ranking and customer in self.next_orders
        ]
        successes = {
            size: sum(any(flags[:size]) for flags in hits) for size in range(1, 11)
        }
        return [
            (size, len(hits), count, count / len(hits) if hits else None)
            for size, count in successes.items()
        ]
