"""Time-decayed order weights, updated incrementally without rescanning historical order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import create_empty_df
from tillcast.functions.scores import order_share, time_decay_weight
from tillcast.operators.lines import is_history
from tillcast.operators.ratings import with_order_level_rows
from tillcast.runtime import materialize
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.schemas import CHECKS_PER_PARTITION
from tillcast.sources.versions import Versions

ORDER_KEY = ["order_id", "customer_id"]
ORDER_COLUMNS = "order_id bigint, customer_id string, entries array<struct<item_id string, order_date date>>"
WEIGHT_COLUMNS = "customer_id string, item_id string, weight double"


class DecayedWeights:
    """Persisted weights per customer and item, as of a date. A null item holds the customer's order-level total.

    Decay is exponential, so all stored weights decay by the same factor. A ledger table keeps one row per order
    with its latest dates: if an order later gains a line, its previous weight is retracted to avoid double counting.
    The ledger is range-partitioned by ``span`` order IDs, and ``advance`` reads only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        decay: float,
        span: int = CHECKS_PER_PARTITION,
    ):
        self._spark = spark
        self._decay = decay
        self._versions = Versions(spark, f"{base_dir}/decay-{decay}/weights")
        self._ledger = KeyedTable(
            f"{base_dir}/decay-{decay}/ledger",
            ORDER_KEY,
            create_empty_df(spark, ORDER_COLUMNS),
            span,
        )

    def as_of(self) -> date | None:
        """Return the as-of date of the stored weights, or ``None`` before the first ``advance``."""
        current = self._versions.current()
        return date.fromisoformat(current.label) if current else None

    def advance(self, lines: DataFrame, as_of: date) -> None:
        """Decay the weights to ``as_of`` and merge in menu lines since the last update. Repeating a date is a no-op."""
        stored_date = self.as_of()
        if stored_date == as_of:
            return
        if stored_date is not None:
            if as_of < stored_date:
                raise ValueError(
                    f"The weights are as of {stored_date} and cannot go back to {as_of}."
                )
            lines = lines.filter(~is_history(stored_date))
        self._book_last_advance()
        new_df = materialize(
            _latest_dates(with_order_level_rows(lines.filter(is_history(as_of))))
        )
        existing_df = materialize(
            _explode_entries(
                self._ledger.read(new_df.filter(F.isnull("item_id")).select(ORDER_KEY))
            )
        )

        def write(path: str) -> None:
            entries = F.collect_list(F.struct("item_id", "order_date")).alias("entries")
            _latest_dates(new_df.unionByName(existing_df)).groupBy(ORDER_KEY).agg(
                entries
            ).write.parquet(f"{path}/orders")
            decay_factor = self._weight(F.lit(stored_date or as_of), as_of)
            contributions_df = self._weights().withColumn(
                "weight", F.col("weight") * decay_factor
            )
            for sign, entries_df in (1, _explode_entries(self._orders(path))), (
                -1,
                existing_df,
            ):
                weight = sign * self._weight(F.col("order_date"), as_of)
                contributions_df = contributions_df.union(
                    entries_df.select("customer_id", "item_id", weight)
                )
            weights_df = contributions_df.groupBy("customer_id", "item_id").agg(
                F.sum("weight").alias("weight")
            )
            weights_df.write.parquet(f"{path}/weights")

        self._versions.publish(write, as_of.isoformat())

    def rates(self) -> DataFrame:
        """Return ``orders``, ``inclusions`` and ``rate`` for each customer and purchased item."""
        total_orders = F.max(F.when(F.isnull("item_id"), F.col("weight"))).over(
            Window.partitionBy("customer_id")
        )
        pairs_df = self._weights().select(
            "customer_id",
            "item_id",
            total_orders.alias("orders"),
            F.col("weight").alias("inclusions"),
        )
        return pairs_df.dropna(subset="item_id").withColumn(
            "rate", order_share(F.col("inclusions"), F.col("orders"))
        )

    def _weight(self, order_date: Column, as_of: date) -> Column:
        return time_decay_weight(order_date, as_of, self._decay)

    def _weights(self) -> DataFrame:
        current = self._versions.current()
        if current is None:
            return create_empty_df(self._spark, WEIGHT_COLUMNS)
        return self._spark.read.schema(WEIGHT_COLUMNS).parquet(
            f"{current.path}/weights"
        )

    def _orders(self, path: str) -> DataFrame:
        return self._spark.read.schema(ORDER_COLUMNS).parquet(f"{path}/orders")

    def _book_last_advance(self) -> None:
        """Upsert the orders staged in the current version into the ledger. Staging keeps ``advance`` to one commit."""
        current = self._versions.current()
        if current and self._ledger.last_note() != current.label:
            self._ledger.upsert(self._orders(current.path), note=current.label)


def _explode_entries(orders_df: DataFrame) -> DataFrame:
    return orders_df.select(*ORDER_KEY, F.inline("entries"))


def _latest_dates(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy(*ORDER_KEY, "item_id").agg(
        F.max("order_date").alias("order_date")
    )
