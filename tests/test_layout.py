"""Test the assignment of rows to hash partitions."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.plans import get_physical_plan
from tillcast.functions.literals import create_literal_df
from tillcast.sources.layout import HASH_SPACE_SIZE, Layout

EVEN_BOUNDARIES = [HASH_SPACE_SIZE * part // 37 for part in range(37)]


@pytest.mark.parametrize(
    ("starts", "is_searched"),
    [
        ([0], False),
        (EVEN_BOUNDARIES, False),
        (sorted([*EVEN_BOUNDARIES, 1, 5, 2**30, HASH_SPACE_SIZE - 1]), False),
        (list(range(20)), True),
    ],
)
def test_partition_lookup_uses_search_only_for_dense_boundaries(
    spark, starts, is_searched
):
    hashes = {
        (start + offset) % HASH_SPACE_SIZE
        for start in [*starts, 2**29, 2**30]
        for offset in (-1, 0, 1)
    }
    df = create_literal_df(
        spark, [{"place": value} for value in hashes], "place bigint"
    )
    result_df = df.select(
        "place",
        Layout(["key"], "key string", None, 1, starts)
        .part(F.col("place"))
        .alias("part"),
    )
    assert_rows_equal(
        result_df,
        [(value, str(starts[bisect_right(starts, value) - 1])) for value in hashes],
    )
    assert ("lambdafunction" in get_physical_plan(result_df)) == is_searched
