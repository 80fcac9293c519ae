"""Test column expressions and generic DataFrame operations."""

import math
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.shop import INVALID_NUMBERS, RUN_DATE
from tillcast.functions.classes import horizon_class, value_segment
from tillcast.functions.hashing import random_split, row_fingerprint
from tillcast.functions.literals import array_literal, create_literal_df
from tillcast.functions.numbers import parse_number, deterministic_sum, weight_sum
from tillcast.functions.scores import content_affinity, rank_slots, time_decay_weight
from tillcast.operators.frames import with_global_rank
from tillcast.operators.lines import coerce_types


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on a list of values."""

    def evaluate(column_fn, values, data_type):
        df = create_literal_df(
            spark, [{"value": value} for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_parse_number_accepts_only_finite_decimals(apply):
    valid = {
        "2": 2,
        " 1 ": 1,
        "-1": -1,
        "+3.": 3,
        ".5": 0.5,
        "1e2": 100,
        "1E-2": 0.01,
        "007": 7,
    }
    invalid = [*INVALID_NUMBERS, ".", "e", "1e", "--1", "1.2.3", "١"]
    assert apply(parse_number, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_strict_coercion_error_reports_invalid_value(spark):
    lines_df = create_literal_df(
        spark, [{"quantity_text": "two"}], "quantity_text string, price_text string"
    )
    assert coerce_types(lines_df, strict=True).select("unit_price").first()[0] is None
    with pytest.raises(
        SparkRuntimeException, match="quantity_text is not a number: two"
    ):
        coerce_types(lines_df, strict=True).collect()


def test_deterministic_sum_is_independent_of_row_order(spark):
    rng = random.Random(1)
    values = [rng.random() * 10 ** rng.randint(-3, 4) for _ in range(500)]
    rows = [
        {"trial": trial, "value": value}
        for trial in range(10)
        for value in rng.sample(values, len(values))
    ]
    trials = create_literal_df(spark, rows, "trial int, value double").groupBy("trial")
    _, builtin_sums, deterministic_sums = zip(
        *trials.agg(F.sum("value"), deterministic_sum(F.col("value"))).collect()
    )
    assert len(set(builtin_sums)) > 1
    assert list(set(deterministic_sums)) == [pytest.approx(sum(values), abs=1e-9)]


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_literal_df(
        spark, [{"a": 0}, {"b": 0}, {}, {"a": 0, "b": 0}], "a int, b int"
    )
    assert len(set(df.select(row_fingerprint(["a", "b"])).collect())) == 4


def test_random_split_holds_out_requested_fraction(spark):
    test_count = (
        spark.range(20_000)
        .filter(random_split(0.2, 44, F.col("id").cast("string")) == "test")
        .count()
    )
    assert test_count == pytest.approx(4000, abs=200)


def test_horizon_class_and_value_segment_boundaries(apply):
    assert apply(horizon_class, [1, 20, 20.5, 50, 51, 999, None], "double") == [
        2,
        2,
        1,
        1,
        0,
        0,
        0,
    ]
    assert [name[0] for name in apply(value_segment, range(7), "int")] == list(
        "LLLMMHH"
    )
    with pytest.raises(ValueError):
        horizon_class(F.lit(1), soon=20, late=999)


def test_time_decay_weight(apply):
    days = [RUN_DATE, date(2022, 7, 1), date(2022, 10, 30)]
    weights = apply(lambda day: time_decay_weight(day, RUN_DATE, 0.05), days, "date")
    assert weights == pytest.approx([1, 0.864268, 1.049265], abs=1e-6)
    assert (
        apply(lambda day: time_decay_weight(day, RUN_DATE, 1e200), days[1:2], "date")[0]
        > 0
    )


def test_content_affinity_uses_absolute_discount_for_lapsed_customers(apply):
    affinities = apply(
        lambda orders: content_affinity(F.lit(1.0), orders),
        [0.01, 0.25, 0.75, 1, 10],
        "double",
    )
    assert affinities == pytest.approx(
        [1.243965, 0.515717, 0, 0.125310, 0.752505], abs=1e-6
    )


def test_scores_equal_to_nine_decimals_break_ties_by_slot(apply):
    scores = array_literal([0.3, 0.1 + 0.2, 1.3, 0.0, 0.300000002], "array<double>")
    rankings = apply(
        lambda slots: rank_slots(slots, lambda slot: scores[slot], 4),
        [[3, 1, 0, 4, 2], []],
        "array<int>",
    )
    assert rankings == [[2, 4, 0, 1], []]


def test_global_rank_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).withColumn("score", F.greatest(F.col("id") % 7, F.lit(4)))
    ranked = (
        with_global_rank(df, [F.desc("score"), F.asc("id")])
        .withColumn("part", F.spark_partition_id())
        .collect()
    )
    assert len({row.part for row in ranked}) > 1
    assert [
        row.rank for row in sorted(ranked, key=lambda row: (-row.score, row.id))
    ] == list(range(1, 1001))


def test_weight_sum_is_independent_of_row_order_and_does_not_underflow(spark):
    weights_df = spark.range(3000).select(F.pow(0.99, "id").alias("weight"))
    totals = {
        weights_df.repartition(n).agg(weight_sum(F.col("weight"))).first()[0]
        for n in (1, 3, 7)
    }
    assert list(totals) == [
        pytest.approx(math.fsum(row.weight for row in weights_df.collect()), rel=1e-15)
    ]
    assert weights_df.agg(weight_sum(F.col("weight") * 1e-200)).first()[
        0
    ] == pytest.approx(1e-198, rel=1e-9, abs=0)
