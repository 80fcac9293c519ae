"""Ingestion of the raw extract and the trait sheet into validated, typed tables."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import sales_sum
from tillcast.operators.catalogue import item_traits
from tillcast.operators.copies import count_copies, count_copies_by_date
from tillcast.operators.lines import coerce_types, explode_copies
from tillcast.runtime import clone_session
from tillcast.sources.reports import write_report
from tillcast.sources.schemas import QUARANTINED, REJECTED, STORED
from tillcast.sources.tables import Tables, scan_ingested, scan_product_traits
from tillcast.sources.versions import Versions, fingerprint_inputs

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"
# Full rows are many times larger in memory than in Parquet, so extracts are read in small input splits.
EXTRACT_BYTES_PER_TASK = 8 * 2**20


def outcome() -> Column:
    """Return a line's ingestion outcome. Lines with a null order date are quarantined, as no job can use them."""
    return F.when(F.isnull("order_date"), QUARANTINED).otherwise(STORED)


def _classify_lines(tables: Tables, keep_rejects: bool) -> DataFrame:
    """Add an ``outcome`` column to the lines. Only rejected and quarantined rows keep their raw text."""
    if not keep_rejects:
        return tables.lines.withColumn("outcome", outcome())
    when_rejected = F.when(F.size("bad_columns") > 0, REJECTED)
    lines = tables.lines_with_faults.withColumn(
        "outcome", when_rejected.otherwise(outcome())
    )
    return lines.withColumn(
        "raw_text", F.when(F.col("outcome") != STORED, F.col("raw_text"))
    )


def ingest_lines(
    tables: Tables, output_dir: str, keep_rejects: bool = False
) -> DataFrame:
    """Deduplicate the extract, write it as a typed table with row counts in ``copies``, and return that table.

    The table is partitioned by ``outcome`` and ``order_date``. The load is idempotent: ingesting unchanged files
    reuses the existing table. All jobs accept ``output_dir`` in place of an extract.

    An unparseable value fails the load with an error naming its column, and nothing is published. With
    ``keep_rejects``, mismatched column types are cast and the load continues: invalid rows are stored as rejected,
    with their parse errors and raw text, and are hidden from downstream jobs. Undated rows then keep their raw text
    too, and ``unreadable_values`` is published as CSV in a subdirectory of that name. Validation needs no extra pass.
    If the extract is too large for one task, its dates and order IDs are scanned first to partition the lines.
    """
    spark = tables.spark
    num_splits = math.ceil(tables.lines_size() / EXTRACT_BYTES_PER_TASK)
    scan_session = clone_session(
        spark,
        {
            SCAN_TASKS_SETTING: str(
                max(num_splits, spark.sparkContext.defaultParallelism)
            )
        },
    )
    lines = _classify_lines(replace(tables, spark=scan_session), keep_rejects)

    def write(path: str) -> None:
        deduped_df = (
            count_copies_by_date(lines)
            if num_splits > 1
            else count_copies(lines).hint("rebalance", "order_date")
        )
        coerce_types(deduped_df).write.partitionBy("outcome", "order_date").parquet(
            path, compression="zstd"
        )

    fingerprint = fingerprint_inputs(tables.lines_stamp(), keep_rejects)
    Versions(spark, output_dir).ensure(write, fingerprint)
    ingested_df = scan_ingested(spark, output_dir)
    if keep_rejects:
        report_df = (
            unreadable_values(ingested_df)
            .coalesce(1)
            .sortWithinPartitions("column_name")
        )
        Versions(spark, f"{output_dir}/unreadable_values").ensure(
            partial(write_report, report_df), fingerprint
        )
    return ingested_df


def unreadable_values(ingested_df: DataFrame) -> DataFrame:
    """Count the unparseable values in each affected column, with the smallest raw string as an example."""
    errors_df = ingested_df.filter(F.col("outcome") == REJECTED).select(
        "copies", F.arrays_zip("bad_columns", "bad_values")
    )
    values_df = errors_df.select(
        "copies", F.inline(errors_df[1]).alias("column_name", "text")
    )
    return values_df.groupBy("column_name").agg(
        F.sum("copies").alias("unreadable"), F.min("text").alias("example")
    )


def get_row_outcomes(ingested_df: DataFrame) -> DataFrame:
    """Return every input row of ``ingest_lines``, including duplicates, as ``stored``, ``undated`` or ``rejected``."""
    return explode_copies(ingested_df).replace(QUARANTINED, "undated", ["outcome"])


def summarize_load(ingested_df: DataFrame) -> DataFrame:
    """Summarize the non-rejected output of ``ingest_lines`` by business date. Undated rows fall under a null date."""
    return (
        ingested_df.filter(F.col("outcome") != REJECTED)
        .groupBy(F.col("order_date").alias("business_date"))
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("stored_rows"),
            F.count_if(F.isnull("quantity")).alias("null_quantities"),
            F.count_if(F.isnull("unit_price")).alias("null_prices"),
            sales_sum().alias("gross_sales"),
        )
    )


def ingest_traits(
    spark: SparkSession,
    sheet_path: str,
    output_dir: str,
    trait_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Write one row per item in the trait sheet to ``items``, and rows with a null item ID to ``no_code``.

    Every column other than the item ID is kept as a trait unless ``trait_cols`` is given. Returns the written items.
    """
    sheet_df = scan_product_traits(spark, sheet_path, trait_cols)
    items_df = item_traits(sheet_df)

    def write(path: str) -> None:
        items_df.write.parquet(f"{path}/items")
        sheet_df.filter(F.isnull("item_id")).write.parquet(f"{path}/no_code")

    path = Versions(spark, output_dir).publish(write)
    return spark.read.schema(items_df.schema).parquet(f"{path}/items")
