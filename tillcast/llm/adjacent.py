"""Pairing of each document with the next one, e.g. to compare consecutive revisions or crawled pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal, bucket_index
from tillcast.operators.frames import bounded_sample
from tillcast.runtime import get_shuffle_partitions

RANGES_PER_TASK = 16


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in ascending ID order, wrapping from the last to the first.

    Null text is treated as empty. Null IDs sort first, and ties on ID are broken by text. An empty corpus returns no
    rows. The texts are shuffled once into ID ranges, and the first row of each range is replicated to the previous
    range so that ``lead`` works across boundaries. A task holds two full texts at a time.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place")
    texts_df = documents.select(
        "doc_id", sort_key, F.coalesce("text", F.lit("")).alias("text")
    )
    keys_df = texts_df.select("place")
    sample_df = bounded_sample(
        keys_df,
        RANGES_PER_TASK * get_shuffle_partitions(texts_df.sparkSession),
        "place",
    )
    lower_bounds = sorted(
        {
            row[0]
            for row in sample_df.union(
                keys_df.agg(F.coalesce(F.min("place"), F.lit(0)))
            ).collect()
        }
    )

    bucketed_df = texts_df.withColumn(
        "home", bucket_index(F.col("place"), lower_bounds)
    )
    is_range_start = (
        F.col("place") == array_literal(lower_bounds, "array<bigint>")[F.col("home")]
    )
    replicated_df = bucketed_df.withColumn(
        "is_guest", F.explode(F.sequence(F.lit(0), is_range_start.cast("int")))
    )
    replicated_df = replicated_df.withColumn(
        "range", F.pmod(F.col("home") - F.col("is_guest"), F.lit(len(lower_bounds)))
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("is_guest", "place", "text")
    )
    return (
        replicated_df.withColumn("next_text", next_text)
        .filter("is_guest = 0")
        .select("doc_id", "text", "next_text")
    )
