"""Streaming jobs that maintain item inclusion rates and evaluate stored baskets against incoming orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.functions.scores import order_share
from tillcast.operators.backtest import first_hit_rank, first_orders, order_baskets
from tillcast.operators.lines import MENU_LINE_INPUTS, menu_lines, split_as_of
from tillcast.operators.ratings import (
    favourite_slots,
    item_profiles,
    order_count,
    with_order_level_rows,
)
from tillcast.operators.universe import Menu, build_menu
from tillcast.runtime import materialize
from tillcast.settings import UNIVERSE_SIZE, Settings
from tillcast.streaming.dedupe import dedupe_by_key
from tillcast.streaming.job import StreamJob


class InclusionRatesJob(StreamJob):
    """Maintains, for each customer and item, the fraction of the customer's orders that contain the item.

    The stream counts distinct orders. A new order lowers the rate of every item it does not contain, so each
    micro-batch rewrites all rows for the customers in that batch. Other customers are left unchanged.
    """

    inputs = MENU_LINE_INPUTS

    def __init__(self, spark: SparkSession, folder: str, traits: DataFrame):
        super().__init__(spark, folder)
        self._traits = traits
        self._rates = self.keyed_table(
            "rates",
            ["customer_id"],
            "customer_id string, item_id string, orders bigint, inclusions bigint, rate double",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        order_items = with_order_level_rows(menu_lines(stream, self._traits)).drop(
            "order_date"
        )
        deduped = dedupe_by_key(order_items, order_items.columns)
        counts = deduped.groupBy("customer_id", "item_id").agg(
            order_count().alias("inclusions")
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._rates.read()

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert rates using the maximum of the stored and new counts. This is idempotent, as counts only increase."""
        updated_counts = materialize(batch_df)
        existing_rates = self._rates.read(updated_counts.select("customer_id"))
        new_counts = updated_counts.withColumn(
            "orders", F.when(F.isnull("item_id"), F.col("inclusions"))
        )
        counts = (
            existing_rates.drop("rate")
            .unionByName(new_counts)
            .withColumn(
                "orders", F.max("orders").over(Window.partitionBy("customer_id"))
            )
            .dropna(subset="item_id")
            .groupBy("customer_id", "item_id", "orders")
            .agg(F.max("inclusions").alias("inclusions"))
        )
        self._rates.upsert(
            counts.withColumn("rate", order_share(F.col("inclusions"), F.col("orders")))
        )


class NextOrderHitsJob(StreamJob):
    """Evaluates each customer's favourite items as of the run date against their first order after that date.

    Call ``store_baskets`` once before starting the job. A customer's row is updated when an earlier order or
    another line of their first order arrives.
    """

    inputs = MENU_LINE_INPUTS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        traits: DataFrame,
        run_date: date,
        size: int = UNIVERSE_SIZE,
    ):
        super().__init__(spark, folder)
        self._traits = traits
        self._settings = Settings(run_date, universe_size=size)
        self._universe = self.keyed_table(
            "universe", ["item_id"], "sales_rank int, item_id string"
        )
        self._baskets = self.keyed_table(
            "baskets", ["customer_id"], "customer_id string, basket array<int>"
        )
        self._hits = self.keyed_table(
            "hits",
            ["customer_id"],
            "customer_id string, order_id bigint, order_date date, first_hit_rank int",
        )

    def store_baskets(self, lines: DataFrame) -> None:
        """Build and store the product universe and baskets from the history in ``lines``, unless already stored."""
        if self._baskets.is_stored():
            return
        history, _ = split_as_of(
            menu_lines(lines, self._traits), self._settings.run_date
        )
        menu = build_menu(history, self._settings)
        self._universe.replace(menu.table(self.spark))
        self._baskets.replace(
            item_profiles(history, menu, order_count()).withColumn(
                "basket", favourite_slots()
            )
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._baskets.is_stored():
            raise RuntimeError("Store the baskets before starting the stream.")
        menu = Menu([row.item_id for row in sorted(self._universe.read().collect())])
        _, future_lines = split_as_of(
            menu_lines(stream, self._traits), self._settings.run_date
        )
        return (
            order_baskets(future_lines, menu)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
        )

    def read(self) -> DataFrame:
        return self._hits.read()

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert each customer's minimum row, since new lines can only make an order earlier or improve its rank."""
        orders = materialize(first_orders(batch_df))
        customer_ids = orders.select("customer_id")
        joined = self._baskets.read(customer_ids).join(orders, "customer_id")
        candidates = self._hits.read(customer_ids).unionByName(
            joined.withColumn("first_hit_rank", first_hit_rank(F.col("basket"))).drop(
                "basket", "ordered"
            )
        )
        sort_key = F.struct(
            "order_date",
            "order_id",
            F.isnull("first_hit_rank").alias("missed"),
            "first_hit_rank",
        )
        best_hits = candidates.groupBy("customer_id").agg(F.min(sort_key).alias("best"))
        self._hits.upsert(best_hits.select("customer_id", "best.*"))
