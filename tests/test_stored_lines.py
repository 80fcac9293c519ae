"""Tests that jobs return the same results from an ingested or merged table as from an equivalent extract."""

from dataclasses import replace

import pytest
from tests.compare import assert_rows_equal
from tests.plans import get_physical_plan, get_shuffles
from tests.shop import RUN_DATE, ShopDataset, item
from tillcast import cli
from tillcast.jobs.ingest import ingest_lines
from tillcast.operators.boosting import Boosting
from tillcast.operators.lines import dedupe_lines, is_history, explode_copies
from tillcast.sources.tables import Tables

SMALL_BOOSTING_CONFIG = Boosting(trees=2)


@pytest.fixture(scope="module")
def ingested(shop_tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    ingest_lines(shop_tables, output_dir)
    return replace(shop_tables, lines_path=output_dir)


@pytest.fixture(scope="module")
def merged_shop(shop):
    sorted_feed = sorted(
        shop.feed, key=lambda row: (row["sent_at"], row["delivery_id"])
    )
    latest_by_key = {(row["order_id"], row["line_no"]): row for row in sorted_feed}
    unchanged_rows = [
        row
        for row in shop.lines
        if (row["order_id"], row["line_no"]) not in latest_by_key
    ]
    return ShopDataset([*unchanged_rows, *latest_by_key.values()], shop.traits)


@pytest.fixture(scope="module")
def merged_dir(merged_shop, tmp_path_factory):
    return merged_shop.write(tmp_path_factory.mktemp("merged"))


@pytest.fixture
def known_clusters(shop_fit, monkeypatch):
    monkeypatch.setattr(
        "tillcast.operators.recommender.cluster_products", lambda _: shop_fit.products
    )


def test_ingested_lines_use_partition_pruning_and_skip_deduplication(ingested):
    history_df = dedupe_lines(ingested.lines.filter(is_history(RUN_DATE)), "item_id")
    plan = get_physical_plan(history_df)
    assert "2022-09-30" in plan.partition("PartitionFilters: ")[2].splitlines()[0]
    assert "description" not in plan and not get_shuffles(history_df)


def test_feed_merges_into_ingested_table(spark, ingested, merged_dir, tmp_path):
    cli.main(
        [
            "apply-feed",
            "--lines",
            ingested.lines_path,
            "--feed",
            ingested.feed_path,
            "--output",
            str(tmp_path),
        ]
    )
    expected_df = Tables.in_folder(spark, merged_dir).lines
    assert_rows_equal(
        explode_copies(Tables(spark, str(tmp_path / "lines")).lines).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_explode_copies_restores_all_rows_of_heavily_duplicated_line(spark):
    deduped_df = spark.createDataFrame(
        [(1, 1, 30_001), (2, 1, 2)], "order_id bigint, line_no int, copies bigint"
    )
    assert_rows_equal(
        explode_copies(deduped_df).groupBy("order_id", "line_no").count(), deduped_df
    )
