"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from tests.brute_force import Run
from tests.shop import RUN_DATE, ShopDataset, make_dirty_dataset
from tillcast.operators.recommender import RecommenderFit, fit_recommender
from tillcast.session import build_session
from tillcast.settings import Settings
from tillcast.sources.tables import Tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tillcast-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "3g",
            # The tables are tiny, so the JVM's optimising compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop() -> ShopDataset:
    return make_dirty_dataset()


@pytest.fixture(scope="session")
def shop_dir(shop: ShopDataset, tmp_path_factory: pytest.TempPathFactory) -> str:
    return shop.write(tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="session")
def shop_tables(spark: SparkSession, shop_dir: str) -> Tables:
    return Tables.in_folder(spark, shop_dir)


@pytest.fixture(scope="session")
def shop_fit(shop_tables: Tables) -> RecommenderFit:
    return fit_recommender(shop_tables.lines, shop_tables.traits, Settings(RUN_DATE))


@pytest.fixture(scope="session")
def shop_clusters(shop_fit: RecommenderFit) -> dict[str, int]:
    return dict(shop_fit.products.select("item_id", "cluster_id").collect())


@pytest.fixture(scope="session")
def expected(shop: ShopDataset, shop_clusters: dict[str, int]) -> Run:
    """Return the brute-force reference run on the shop dataset with default settings."""
    return Run(shop, shop_clusters, Settings(RUN_DATE))


@pytest.fixture
def opened_parts(monkeypatch):
    """Return a function that reports which partitions of a table were read since its previous call."""
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    def pop_read_partitions(table):
        partitions = {
            path.rpartition("=")[2]
            for path in read_paths
            if f"/{table}/" in path and "/part=" in path
        }
        read_paths.clear()
        return partitions

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return pop_read_partitions
