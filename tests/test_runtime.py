"""Tests for the shared directory, size checks and physical query plans."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.plans import NO_BROADCASTS, get_physical_plan, session_settings, get_shuffles
from tests.shop import RUN_DATE
from tillcast.operators.customers import customer_totals
from tillcast.operators.lines import is_history, menu_lines, project_purchases
from tillcast.operators.quality import conflicting_orders
from tillcast.operators.ratings import item_profiles, order_count
from tillcast.operators.recommender import rank_recommendations
from tillcast.runtime import (
    broadcast_if_small,
    run_concurrently,
    get_shared_dir,
    compute_task_count,
    work_folder,
)


def fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folder_is_unique_and_under_checkpoint_dir():
    cluster_session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(cluster_session, "model").startswith(
        "hdfs:///shared/tillcast/model-"
    )
    assert work_folder(cluster_session, "model") != work_folder(
        cluster_session, "model"
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session("yarn", {}))


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = fake_session("local[2]", {})
    assert (
        get_shared_dir(local_session)
        == get_shared_dir(local_session)
        == str(next(tmp_path.iterdir()))
    )


def test_task_count_plateaus_at_shuffle_partitions_then_grows_again():
    session = fake_session("yarn", {"spark.sql.shuffle.partitions": "200"})
    assert [
        compute_task_count(session, num_rows, 10)
        for num_rows in (0, 11, 5_000, 200_000, 2_000_000)
    ] == [1, 2, 200, 200, 2000]


def test_run_concurrently_completes_other_calls_when_one_fails(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(True))
    assert finished == [True]


def test_only_small_tables_are_broadcast(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr("tillcast.runtime.MAX_BROADCAST_ROWS", 5)
    small_join_df, large_join_df = (
        session.range(99).join(broadcast_if_small(session.range(num_rows)), "id")
        for num_rows in (5, 6)
    )
    assert "Broadcast" in get_physical_plan(
        small_join_df
    ) and "Broadcast" not in get_physical_plan(large_join_df)


def test_customer_totals_read_four_columns_and_shuffle_once(shop_tables):
    plan = get_physical_plan(
        customer_totals(
            project_purchases(shop_tables.lines).filter(is_history(RUN_DATE))
        )
    )
    assert plan.count(") Exchange") == 1
    assert "LessThanOrEqual(business_date,2022-09-30)" in plan
    assert plan.partition("ReadSchema: ")[2].splitlines()[0].count(":") == 4


def test_profiles_aggregate_before_every_shuffle(shop_tables, shop_fit):
    plan = get_physical_plan(
        item_profiles(
            menu_lines(shop_tables.lines, shop_tables.traits),
            shop_fit.model.menu,
            order_count(),
        )
    )
    plan_tree = plan.partition("\n\n")[0].splitlines()
    shuffle_inputs = [
        child for node, child in zip(plan_tree, plan_tree[1:]) if "- Exchange" in node
    ]
    assert len(shuffle_inputs) == 3 and all(
        "Aggregate" in child for child in shuffle_inputs
    )
    assert (
        "EqualTo(modification_product_code,N/A)" in plan
        and "lineitem_description" not in plan
    )


def test_ranking_plan_has_no_shuffle_join_or_python_udf(shop_fit):
    ranked_df = rank_recommendations(
        shop_fit.model.place(shop_fit.profiles), shop_fit.model, shop_fit.settings
    )
    plan_tree = get_physical_plan(ranked_df.filter(F.col("rank") <= 10)).partition(
        "\n\n"
    )[0]
    assert [
        node
        for node in ("Exchange", "Join", "Cartesian", "Sort", "Window", "Python")
        if node in plan_tree
    ] == []


def test_conflict_detection_does_not_shuffle_descriptions(
    spark, shop_tables, monkeypatch
):
    monkeypatch.setattr("tillcast.operators.frames.materialize", lambda df: df)
    with session_settings(spark, NO_BROADCASTS):
        shuffles = get_shuffles(conflicting_orders(shop_tables.lines))
    assert any("_fingerprint" in shuffle for shuffle in shuffles)
    assert not any("description" in shuffle for shuffle in shuffles)
