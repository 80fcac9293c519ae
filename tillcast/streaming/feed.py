"""Streaming jobs that consume delivery records from the restaurant feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.functions.literals import create_empty_df
from tillcast.functions.numbers import parse_number, sales_sum
from tillcast.jobs.ingest import outcome
from tillcast.operators.catalogue import flag_listed
from tillcast.operators.feed import latest_deliveries, newer_deliveries
from tillcast.operators.lines import coerce_types, menu_lines
from tillcast.operators.universe import top_sellers
from tillcast.runtime import materialize
from tillcast.settings import UNIVERSE_SIZE
from tillcast.sources.schemas import (
    CHECKS_PER_PARTITION,
    FEED_COLUMNS,
    LINE_KEY,
    SHORT_NAMES,
    to_ddl,
    with_short_names,
)
from tillcast.streaming.dedupe import dedupe_by_key
from tillcast.streaming.job import StreamJob

LATE_AFTER_DAYS = 1


class FeedIngestJob(StreamJob):
    """Deduplicates and casts deliveries, writing them to ``outcome=stored``, or ``outcome=quarantined`` if undated.

    Both are partitions of the same file sink, so each micro-batch is committed to them atomically.
    """

    inputs = tuple(SHORT_NAMES.get(name, name) for name in FEED_COLUMNS)

    @staticmethod
    def _typed(deliveries: DataFrame) -> DataFrame:
        return coerce_types(deliveries).withColumn("outcome", outcome())

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        typed = self._typed(dedupe_by_key(stream, ["delivery_id"]))
        return (
            typed.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.folder}/deliveries")
        )

    def read(self) -> DataFrame:
        schema = self._typed(
            with_short_names(create_empty_df(self.spark, to_ddl(FEED_COLUMNS)))
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/deliveries")


class FeedHealthJob(StreamJob):
    """Maintains daily data quality metrics: counts of total, late, undated and invalid deliveries."""

    inputs = ("delivery_id", "sent_at", "order_date", "item_id", "quantity_text")

    def __init__(self, spark: SparkSession, folder: str, traits: DataFrame):
        super().__init__(spark, folder)
        self._traits = traits
        self._days = self.keyed_table(
            "days",
            ["sent_date"],
            "sent_date date, deliveries bigint, late_lines bigint, undated bigint, max_days_late int, "
            "bad_quantity bigint, unlisted_item bigint",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = flag_listed(
            dedupe_by_key(stream.select(*self.inputs), ["delivery_id"]), self._traits
        )
        sent_date = F.col("sent_at").cast("date")
        days_late = F.datediff(sent_date, "order_date")
        daily_metrics = deliveries.groupBy(sent_date.alias("sent_date")).agg(
            F.count("*").alias("deliveries"),
            F.count_if(days_late > LATE_AFTER_DAYS).alias("late_lines"),
            F.count_if(F.isnull("order_date")).alias("undated"),
            F.max(days_late).alias("max_days_late"),
            F.count_if(parse_number(F.col("quantity_text")).isNull()).alias(
                "bad_quantity"
            ),
            F.count_if(~F.col("is_listed")).alias("unlisted_item"),
        )
        return daily_metrics.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: self._days.replace(df)
        )

    def read(self) -> DataFrame:
        return self._days.read()


class ProductUniverseJob(StreamJob):
    """Maintains the feed's top-selling items. A correction retracts its line's previous contribution to sales."""

    inputs = (
        "delivery_id",
        "sent_at",
        *LINE_KEY,
        "order_date",
        "item_id",
        "modifier_code",
        "gross_sales",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        traits: DataFrame,
        size: int = UNIVERSE_SIZE,
    ):
        super().__init__(spark, folder)
        self._traits = traits
        self._size = size
        self._lines = self.keyed_table(
            "lines",
            LINE_KEY,
            "delivery_id bigint, sent_at timestamp_ntz, order_id bigint, line_no int, order_date date, "
            "item_id string, modifier_code string, gross_sales decimal(10,2)",
            span=CHECKS_PER_PARTITION,
        )
        sales_schema = "item_id string, gross_sales decimal(20,2), line_rows bigint"
        self._sales = self.keyed_table("sales", ["item_id"], sales_schema)
        self._universe = self.keyed_table(
            "universe", ["item_id"], f"{sales_schema}, sales_rank int"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.inputs).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._universe.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Sales are written first and only once, as they depend on the lines before the upsert."""
        latest_lines = materialize(latest_deliveries(batch_df))
        existing_lines = materialize(self._lines.read(latest_lines.select(*LINE_KEY)))
        changed_lines = materialize(newer_deliveries(latest_lines, existing_lines))
        if self._sales.last_note() != str(batch_id):
            superseded_lines = existing_lines.join(
                changed_lines, list(LINE_KEY), "left_semi"
            )
            self._sales.replace(
                self._sales_after(changed_lines, superseded_lines), str(batch_id)
            )
        self._lines.upsert(changed_lines)
        self._universe.replace(top_sellers(self._sales.read(), self._size))

    def _sales_after(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        signed_lines = added.withColumn("sign", F.lit(1)).unionByName(
            removed.withColumn("sign", F.lit(-1))
        )
        deltas = menu_lines(signed_lines, self._traits).select(
            "item_id",
            (F.col("gross_sales") * F.col("sign")).alias("gross_sales"),
            F.col("sign").alias("line_rows"),
        )
        sales = self._sales.read().unionByName(deltas)
        totals = sales.groupBy("item_id").agg(
            sales_sum().alias("gross_sales"), F.sum("line_rows").alias("line_rows")
        )
        return totals.filter(F.col("line_rows") > 0)
