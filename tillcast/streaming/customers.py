"""Streaming jobs that maintain customer totals, purchase gap features and timing predictions.

They reuse the batch aggregations unchanged, so results do not depend on how lines are split into micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.jobs.timing import PREDICTION_COLUMNS
from tillcast.operators.boosting import Forest
from tillcast.operators.classifier import predict_horizon
from tillcast.operators.customers import (
    RFM_COLUMNS,
    SPEND_PARTS,
    add_gap_features,
    customer_totals,
    purchase_dates,
    purchase_spans,
    recency,
    filter_scorable_customers,
    span_totals,
)
from tillcast.operators.features import assemble_features
from tillcast.operators.lines import PURCHASE_INPUTS, project_purchases
from tillcast.runtime import materialize
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.schemas import to_ddl
from tillcast.streaming.job import StreamJob

TOTALS_SCHEMA = "frequency bigint, revenue double"
GAP_FEATURES_SCHEMA = (
    "customer_id string, purchase_days int, last_date date, "
    "day_diff int, day_diff2 int, day_diff3 int, day_diff_mean double, day_diff_std double"
)
# Extra state needed to merge new purchases into a customer summary exactly.
RUNNING_STATE_COLUMNS = {"known_dates": "array<date>"} | dict.fromkeys(
    SPEND_PARTS, "double"
)


class CustomerTotalsJob(StreamJob):
    """Maintains each customer's last purchase date, frequency and revenue, upserting only changed customers.

    Recency changes daily for every customer, so it is computed at read time.
    """

    inputs = PURCHASE_INPUTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"customer_id string, last_date date, {TOTALS_SCHEMA}"
        self._totals = self.keyed_table("totals", ["customer_id"], schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        totals = customer_totals(project_purchases(stream))
        return totals.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self._totals.upsert(df)
        )

    def read(self) -> DataFrame:
        return recency(self._totals.read()).select(*RFM_COLUMNS)


class GapFeaturesJob(StreamJob):
    """Maintains gap features. The state holds each customer's purchase dates, so late data can split a gap."""

    inputs = PURCHASE_INPUTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._rhythms = self.keyed_table(
            "rhythms", ["customer_id"], GAP_FEATURES_SCHEMA
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        dates = project_purchases(stream).groupBy("customer_id").agg(purchase_dates())
        gap_features = filter_scorable_customers(
            add_gap_features(dates.withColumn("last_date", F.array_max("dates")))
        )
        return gap_features.writeStream.outputMode("update").foreachBatch(
            lambda df, _: self._rhythms.upsert(df)
        )

    def read(self) -> DataFrame:
        return self._rhythms.read()


class TimingScoresJob(StreamJob):
    """Maintains next-purchase predictions with a saved model, using the latest purchase date as the run date.

    A micro-batch shifts every customer's recency and may change the tiers, so all customers are rescored after
    each one. Scoring reads stored summaries rather than order lines, and only changed summaries are written.
    The summaries are the job's only state. They record the last merged batch ID, so retries are not double-counted.
    """

    inputs = PURCHASE_INPUTS

    def __init__(self, spark: SparkSession, folder: str, model: Forest):
        super().__init__(spark, folder)
        self._model = model
        schema = (
            f"{GAP_FEATURES_SCHEMA}, {TOTALS_SCHEMA}, {to_ddl(RUNNING_STATE_COLUMNS)}"
        )
        self._customers = self.keyed_table("customers", ["customer_id"], schema)
        self._predictions = self.keyed_table(
            "predictions", ["customer_id"], to_ddl(PREDICTION_COLUMNS)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        customers = self._customers
        if (
            customers.is_stored()
            and KeyedTable.open(self.spark, customers.folder).columns
            != customers.columns
        ):
            raise RuntimeError(
                f"The summaries in {self.folder} lack their purchase dates. Backfill a new folder."
            )
        return (
            project_purchases(stream)
            .drop("quantity", "unit_price")
            .writeStream.foreachBatch(self._apply)
        )

    def read(self) -> DataFrame:
        return self._predictions.read()

    def _add(self, purchases: DataFrame, batch_id: str) -> None:
        new_spans = materialize(purchase_spans(purchases))
        existing_summaries = self._customers.read(
            materialize(new_spans.select("customer_id").distinct())
        )
        existing_spans = existing_summaries.withColumnsRenamed(
            {"last_date": "order_date", "frequency": "line_rows"}
        )
        spans = (
            existing_spans.withColumnRenamed("known_dates", "dates")
            .select(new_spans.columns)
            .union(new_spans)
        )
        totals = span_totals(spans, *[F.sum(name).alias(name) for name in SPEND_PARTS])
        self._customers.upsert(
            add_gap_features(totals.withColumn("known_dates", F.col("dates"))),
            note=batch_id,
        )

    def _apply(self, purchases: DataFrame, batch_id: int) -> None:
        if self._customers.last_note() != str(batch_id):
            self._add(purchases, str(batch_id))
        all_customers = materialize(self._customers.read().drop(*RUNNING_STATE_COLUMNS))
        self._predictions.replace(
            predict_horizon(self._model, assemble_features(all_customers))
        )
