"""Helpers for expressing model parameters and report headers as Spark literals."""

import json
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(value: Sequence[Any], data_type: str) -> Column:
    """Build a single literal from a possibly nested array.

    ``lit`` would send each element to the JVM separately. This makes one call that the optimizer
    constant-folds, and a different value of the same type reuses the generated code.
    """
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def bucket_index(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the ascending ``lower_bounds`` for the index of the last bound <= ``value``, or 0 if none is."""
    bounds = array_literal(lower_bounds, "array<bigint>")
    steps = array_literal(
        [2**power for power in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def date_literal(value: date) -> Column:
    """Build a date literal for any year. ``lit`` fails before the year 1000, which a settings typo can produce."""
    return F.lit(value.isoformat()).cast("date")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. ``schema`` is a DDL string."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(array_literal(rows, f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
