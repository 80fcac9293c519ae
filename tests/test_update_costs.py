"""Tests that the cost of a small batch is roughly independent of the size of the stored tables."""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.shop import ShopDataset, item, make_order_line
from tests.work import measured
from tillcast.sources.keyed_table import PAGE_ROWS, KeyedTable
from tillcast.sources.layout import MAX_CHANGE_SETS, Layout
from tillcast.sources.tables import Tables

TABLE_SIZES = (50_000, 500_000)
BATCH_KEYS = 50


def assert_constant_cost(small_metrics, large_metrics):
    assert (
        large_metrics.read < 1.5 * small_metrics.read
        and large_metrics.read < TABLE_SIZES[1] / 4
    )
    assert large_metrics.written == small_metrics.written < 10 * BATCH_KEYS


@pytest.fixture(scope="module")
def traits(spark, tmp_path_factory):
    shop = ShopDataset(traits=[item("A", "food"), item("B", "beverage")])
    return Tables.in_folder(spark, shop.write(tmp_path_factory.mktemp("menu"))).traits


def make_first_orders(spark, num_customers):
    return spark.range(num_customers).selectExpr(
        "string(id) AS customer_id",
        "id AS order_id",
        "1 AS line_no",
        "DATE '2022-03-01' AS order_date",
        "if(id = 1, 'B', 'A') AS item_id",
        "'N/A' AS modifier_code",
        "'Lunch' AS daypart",
        "1 AS gross_sales",
    )


def make_second_orders(num_customers, item_id):
    customer_ids = range(0, num_customers, num_customers // BATCH_KEYS)
    return [
        make_order_line(str(customer_id), num_customers + customer_id, "10-01", item_id)
        for customer_id in customer_ids
    ]


def test_lookup_exceeding_filter_key_limit_reads_only_matching_pages(spark, tmp_path):
    df = spark.range(1_000_000).selectExpr("string(id) AS key", "id AS value")
    table = KeyedTable(str(tmp_path), ["key"], df)
    table.compact()
    lookup_keys = range(0, 1_000_000, 2000)
    with measured(spark) as metrics:
        actual_rows = table.read(
            spark.range(0, 1_000_000, 2000).selectExpr("string(id) AS key")
        ).collect()
    assert_rows_equal(actual_rows, [(str(key), key) for key in lookup_keys])
    assert metrics.read < 1.1 * len(lookup_keys) * PAGE_ROWS


@pytest.mark.parametrize("span", [None, 500], ids=["hashed", "ranges"])
def test_lookup_mixes_seeks_and_full_scans_across_updated_partitions(
    spark, tmp_path, monkeypatch, span
):
    monkeypatch.setattr("tillcast.sources.layout.PART_ROWS", 500)
    for name, value in {
        "PAGE_ROWS": 10,
        "KEYS_PER_SCAN": 12,
        "MAX_SEEKING_SCANS": 2,
    }.items():
        monkeypatch.setattr(f"tillcast.sources.keyed_table.{name}", value)
    df = spark.range(4000).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(str(tmp_path), ["key"], df, span)
    for value, step in (1, 200), (2, 400):
        table.upsert(
            df.filter(f"key % {step} = 0").withColumn("value", F.lit(value)),
            df.filter("key % 1000 = 100"),
        )
    with measured(spark) as metrics:
        actual_rows = table.read(spark.range(0, 4500, 100).toDF("key")).collect()
    remaining_keys = (key for key in range(0, 4000, 100) if key % 1000 != 100)
    assert_rows_equal(
        actual_rows,
        [(key, (key % 200 == 0) + (key % 400 == 0)) for key in remaining_keys],
    )
    assert 500 < metrics.read < 3500


def test_lookup_join_count_is_independent_of_scan_count(spark, tmp_path, monkeypatch):
    for name, value in {"PAGE_ROWS": 10, "KEYS_PER_SCAN": 1}.items():
        monkeypatch.setattr(f"tillcast.sources.keyed_table.{name}", value)
    df = spark.range(1200).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(str(tmp_path), ["key"], df, span=100)
    table.upsert(df.filter("key % 100 = 0").withColumn("value", F.lit(1)))
    small_lookup_df, large_lookup_df = (
        table.read(spark.range(0, end, 100).toDF("key")) for end in (200, 1200)
    )
    join_counts = [
        lookup_df._jdf.queryExecution().optimizedPlan().toString().count("Join")
        for lookup_df in (small_lookup_df, large_lookup_df)
    ]
    assert join_counts[0] == join_counts[1]
    assert_rows_equal(large_lookup_df, [(key, 1) for key in range(0, 1200, 100)])


def test_upsert_of_multi_row_keys_collects_each_key_once(spark, tmp_path):
    def measure_upsert(rows_per_key):
        ids_df = spark.range(0, 2000 * rows_per_key, 1, 2)
        df = ids_df.selectExpr("sha2(string(id % 2000), 256) AS key", "id AS value")
        table = KeyedTable(str(tmp_path / str(rows_per_key)), ["key"], df)
        table.compact()
        with measured(spark) as metrics:
            upserted_df = table.upsert(
                df.filter("value % 2 = 0").withColumn("value", F.lit(-1).cast("long"))
            )
        assert (
            upserted_df.count()
            == table.read().filter("value = -1").count()
            == 1000 * rows_per_key
        )
        return metrics

    assert measure_upsert(100).returned_bytes < 2 * measure_upsert(1).returned_bytes


def test_read_with_uncompacted_changes_triggers_no_spark_job(spark, tmp_path):
    df = spark.range(1000).selectExpr("string(id) AS key", "id AS value")
    table = KeyedTable(str(tmp_path), ["key"], df)
    assert_rows_equal(
        table.upsert(df.filter("value = 1"), deleted=df.filter("value = 2")), [("1", 1)]
    )
    with measured(spark) as metrics:
        current_df = table.read()
    assert metrics.jobs == 0 and current_df.count() == 999


@given(initial_rows=st.integers(1, 240_000), batch_size=st.integers(1, 2000))
def test_write_amplification_is_bounded_over_many_batches(initial_rows, batch_size):
    layout = Layout(["key"], "key int", None, 1, parts={"0": {"first": initial_rows}})
    total_written = 0
    for version in range(300):
        retained_versions = layout.making_room(
            Counter({"0": batch_size}), float("inf")
        ).parts.get("0", {})
        rows_written = (
            layout.rows_in("0") - sum(retained_versions.values()) + batch_size
            if retained_versions
            else max(initial_rows, batch_size)
        )
        layout = replace(
            layout, parts={"0": retained_versions | {str(version): rows_written}}
        )
        total_written = total_written + rows_written
        assert len(layout.parts["0"]) <= 1 + MAX_CHANGE_SETS
    assert total_written <= 8 * 300 * batch_size


def test_hash_partitions_split_as_table_grows(
    spark, tmp_path, monkeypatch, opened_parts
):
    monkeypatch.setattr("tillcast.sources.layout.PART_ROWS", 100)
    df = spark.range(1200).selectExpr("string(id) AS key", "id AS value")
    table = KeyedTable(str(tmp_path / "table"), ["key"], df.limit(0))
    partition_counts = []
    for start, end in (0, 90), (90, 100), (100, 350), (350, 1200):
        table.upsert(
            df.filter(F.col("value").between(start, end - 1)),
            deleted=df.filter(f"value = {start - 1}"),
        )
        layout = Layout.of_version(spark, f"{table.folder}/{table.version()}")
        partition_counts.append(len(layout.parts))
        assert max(map(layout.rows_in, layout.parts)) < 130
    assert partition_counts[:3] == [1, 1, 4] and partition_counts[3] >= 12
    assert_rows_equal(table.read(), df.filter("value NOT IN (89, 99, 349)"))
    opened_parts("table")
    assert_rows_equal(table.read(df.filter("value = 5").select("key")), [("5", 5)])
    assert len(opened_parts("table")) == 1


@pytest.mark.parametrize("span", [None, 10_000], ids=["hashed", "ranges"])
def test_small_change_sets_merge_without_rewriting_base_partition(
    spark, tmp_path, monkeypatch, span
):
    monkeypatch.setattr("tillcast.sources.layout.MAX_CHANGE_SETS", 2)
    df = spark.range(5000).selectExpr("int(id) AS key", "0 AS value")
    table = KeyedTable(str(tmp_path), ["key"], df, span)
    for step, (updated_key, deleted_key) in enumerate(
        [(1, 2), (3, 1), (4, 5), (2, 4), (6, 7)], start=1
    ):
        updates_df = df.filter(F.col("key") == updated_key).withColumn(
            "value", F.lit(step)
        )
        table.upsert(updates_df, df.filter(F.col("key") == deleted_key))
    expected = [(0, 0), (2, 4), (3, 2), (6, 5)]
    assert_rows_equal(table.read(spark.range(8).toDF("key")), expected)
    assert_rows_equal(table.read(), [*expected, *((key, 0) for key in range(8, 5000))])
    (row_counts_by_version,) = Layout.of_version(
        spark, f"{table.folder}/{table.version()}"
    ).parts.values()
    assert row_counts_by_version == {"v000001": 5000, "v000006": 7}
