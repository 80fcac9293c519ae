"""Tests for Arrow batch size limits and text UDF input handling."""

import pyarrow as pa
from pyspark.sql import functions as F

from tillcast.llm.texts import (
    DEFAULT_BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_batch_bytes,
    apply_text_udf,
)


def test_sets_default_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    limit_batch_bytes(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == DEFAULT_BATCH_BYTES
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "9m")
    limit_batch_bytes(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "9m"


def test_text_udf_treats_null_as_empty_and_replaces_invalid_utf8(spark):
    # The second text is deliberately not valid UTF-8.
    df = spark.range(2).select(
        F.when(F.col("id") == 1, F.unhex(F.lit("61ff")).cast("string")).alias("text")
    )
    assert [
        row[0]
        for row in df.select(apply_text_udf(str.upper, pa.string(), "text")).collect()
    ] == ["", "A\ufffd"]
