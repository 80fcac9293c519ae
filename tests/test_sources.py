"""Tests for source readers, CSV reports, versioned directories and keyed tables."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.plans import NO_BROADCASTS, session_settings, get_shuffles
from tests.shop import EDGE_CASE_STRINGS, write_table
from tillcast.functions.literals import create_literal_df
from tillcast.operators.lines import coerce_types
from tillcast.sources.files import read_text
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.reports import read_report, write_report
from tillcast.sources.schemas import LINE_COLUMNS, TRAIT_HEADERS, TRAITS, SchemaError
from tillcast.sources.tables import Tables, scan_product_traits, scan_transactions
from tillcast.sources.versions import Versions


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    columns = {
        name: data_type for name, data_type in LINE_COLUMNS.items() if name != "acttax"
    }
    write_table(
        tmp_path / "lines.parquet",
        [],
        columns | {"business_date": "string", "extra": "int"},
    )
    with pytest.raises(
        SchemaError,
        match="business_date is string, not date; column acttax is missing$",
    ):
        scan_transactions(spark, str(tmp_path / "lines.parquet"))


def test_missing_table_path_raises(spark):
    with pytest.raises(ValueError, match="path of the feed"):
        Tables(spark).feed.count()


def test_trait_columns_are_matched_by_name_or_header(spark, tmp_path):
    headers = ["Note", *reversed(TRAIT_HEADERS.values()), "child_product_code"]
    values = ["new", "1", *["0"] * 15, "", '"007, XL"']
    (tmp_path / "traits.csv").write_bytes(
        f"{','.join(headers)}\r\n{','.join(values)}\r\n".encode("utf-8-sig")
    )
    traits_df = scan_product_traits(spark, str(tmp_path / "traits.csv"), TRAITS)
    assert traits_df.columns == ["item_id", *TRAITS]
    assert_rows_equal(traits_df, [("007, XL", None, *[0] * 15, 1)])


def test_rejects_csv_with_missing_trait_column(spark, tmp_path):
    (tmp_path / "traits.csv").write_text(
        ",".join(["child_product_code", *TRAITS[1:]]) + "\n"
    )
    with pytest.raises(SchemaError, match="column food is missing"):
        scan_product_traits(spark, str(tmp_path / "traits.csv"), TRAITS)


def test_report_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases for CSV quoting and escaping.
    texts = [*EDGE_CASE_STRINGS, None, "a\r\nb", "#1", '""', "\t", "\\N"]
    rows = [
        {"text": text, "score": 1 / (index + 3), "codes": ["a,b", "c"]}
        for index, text in enumerate(texts)
    ]
    write_report(
        create_literal_df(
            spark, rows, "text string, score double, codes array<string>"
        ),
        str(tmp_path / "report"),
    )
    actual_rows = read_report(
        spark, str(tmp_path / "report"), "text string, score double, codes string"
    ).collect()
    assert actual_rows == [(row["text"], row["score"], '["a,b","c"]') for row in rows]


def make_text_writer(text):
    def write(path):
        Path(path).mkdir(parents=True)
        Path(path, "note").write_text(text)
        if text == "half":
            raise InterruptedError

    return write


def test_publish_replaces_version_pointer_atomically(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    versions.publish(make_text_writer("first"), "monday")
    with (tmp_path / "CURRENT").open() as pointer_file:
        versions.publish(make_text_writer("second"), "tuesday")
        assert pointer_file.read() == "v000001-monday"
    assert (
        (tmp_path / "CURRENT").read_text()
        == read_text(spark, f"{tmp_path}/CURRENT")
        == "v000002-tuesday"
    )
    assert not list(tmp_path.glob("*_CURRENT*"))


def test_interrupted_write_leaves_current_version_unchanged(spark, tmp_path):
    versions = Versions(spark, str(tmp_path / "output"))
    with pytest.raises(FileNotFoundError):
        versions.current_path()
    first_path = versions.publish(make_text_writer("first"), "monday")
    with pytest.raises(InterruptedError):
        versions.publish(make_text_writer("half"), "tuesday")
    assert (
        versions.current_path()
        == first_path
        == versions.ensure(make_text_writer("half"), "monday")
    )

    versions.ensure(make_text_writer("second"), "tuesday")
    assert Path(versions.current_path(), "note").read_text() == "second"
    assert Path(first_path, "note").read_text() == "first"
    assert [version.name for version in versions.superseded()] == [
        "v000002-tuesday",
        "v000001-monday",
    ]


def test_reads_arbitrary_numeric_csv_columns_as_traits(spark, tmp_path):
    path = tmp_path / "traits.csv"
    path.write_text("kcal.100g,child_product_code,`hot`\n1.5,007, \n,7,2\n")
    traits_df = scan_product_traits(spark, str(path))
    assert traits_df.columns == ["item_id", "kcal.100g", "`hot`"]
    assert_rows_equal(traits_df, [("007", 1.5, None), ("7", None, 2.0)])
    path.write_text("child_product_code,hot\n007,very\n")
    with pytest.raises(Exception, match="The trait hot is not a number: very"):
        scan_product_traits(spark, str(path), None).collect()


@pytest.mark.parametrize(
    "day",
    [
        "'2022-09-05'",
        "' 9/5/2022 23:30'",
        "TIMESTAMP_NTZ '2022-09-05 23:30'",
        "TIMESTAMP '2022-09-05 23:30:00Z'",
    ],
)
def test_mistyped_dates_and_numbers_load_only_with_coercion(
    spark, shop_tables, tmp_path, day
):
    mistyped_columns = {
        "business_date": F.expr(day),
        "actqtysold": F.lit(0.125),
        "actgrosssales": F.lit("2.49"),
    }
    spark.read.parquet(shop_tables.lines_path).limit(1).withColumns(
        mistyped_columns
    ).write.parquet(str(tmp_path / "lines"))
    with pytest.raises(SchemaError, match="actqtysold is double"):
        scan_transactions(spark, str(tmp_path / "lines"))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        lines_df = scan_transactions(spark, str(tmp_path / "lines"), coerce=True)
        assert lines_df.dtypes == shop_tables.lines.dtypes
        coerced_df = coerce_types(lines_df).select(
            "order_date", "quantity", "gross_sales"
        )
        assert_rows_equal(coerced_df, [(date(2022, 9, 5), 0.125, Decimal("2.49"))])


def test_unparseable_date_raises(spark, tmp_path):
    write_table(
        tmp_path / "lines.parquet",
        [{"order_date": "2/30/2022"}],
        LINE_COLUMNS | {"business_date": "string"},
    )
    with pytest.raises(Exception, match="business_date is not a date: 2/30/2022"):
        scan_transactions(spark, str(tmp_path / "lines.parquet"), coerce=True).collect()


@pytest.mark.parametrize("span", [None, 2], ids=["hashed", "ranges"])
def test_keyed_table_behaves_like_a_dictionary(spark, tmp_path, monkeypatch, span):
    def to_pairs(values_by_key):
        return [
            (key, value) for key, values in values_by_key.items() for value in values
        ]

    def to_df(values_by_key):
        rows = [{"key": key, "value": value} for key, value in to_pairs(values_by_key)]
        return create_literal_df(spark, rows, "key int, value int")

    monkeypatch.setattr("tillcast.sources.layout.MAX_CHANGE_SETS", 2)
    rng = random.Random(5)
    expected = {key: [0, 0] for key in range(12)}
    table = KeyedTable(str(tmp_path), ["key"], to_df(expected), span, part_count=7)
    for step in range(1, 8):
        updates = {
            key: [step, None][: rng.randint(1, 2)] for key in rng.sample(range(15), 4)
        }
        deleted_keys = rng.sample(range(15), 3)
        table.upsert(
            to_df(updates), to_df(dict.fromkeys(deleted_keys, [0])), note=f"step-{step}"
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | updates
        if step == 6:
            table.compact()
        assert table.last_note() == f"step-{step}"
        assert_rows_equal(table.read(), to_pairs(expected))
    lookup_keys_df = to_df(dict.fromkeys(range(7), [0])).select("key")
    assert_rows_equal(
        table.read(lookup_keys_df), [pair for pair in to_pairs(expected) if pair[0] < 7]
    )
    reopened_df = KeyedTable.open(spark, str(tmp_path)).read()
    assert_rows_equal(reopened_df, to_pairs(expected))
    previous_dirs = [f"{tmp_path}/v{version:06d}" for version in range(8, 0, -1)]
    unreferenced_dirs = [
        folder
        for folder in previous_dirs
        if not any(folder in file for file in reopened_df.inputFiles())
    ]
    assert (
        table.superseded() == unreferenced_dirs
        and unreferenced_dirs[-7:] == previous_dirs[1:]
    )


@pytest.mark.parametrize(
    "layout", [{"part_count": 6}, {"span": 1000}], ids=["hashed", "ranges"]
)
def test_small_upsert_reads_and_writes_only_affected_partition(
    spark, tmp_path, opened_parts, layout
):
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "if(id % 3 = 0, id, 1) AS key", "id AS value"
    )
    table = KeyedTable(str(tmp_path / "table"), ["key"], df, **layout)
    updates_df = df.filter("key = 3")
    table.compact()
    with session_settings(spark, NO_BROADCASTS):
        table.upsert(updates_df)
        assert_rows_equal(table.read(updates_df.select("key")), updates_df)
        (opened_partition,) = opened_parts("table")
        assert_rows_equal(table.read(), df)
        assert "span" not in layout or not get_shuffles(table.read())
    assert len(list(tmp_path.glob("table/v000001/part=*"))) == 6
    assert [partition.name for partition in tmp_path.glob("table/v000002/part=*")] == [
        f"part={opened_partition}"
    ]


def test_range_partitions_keep_change_sets_only_within_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillcast.runtime.MAX_BROADCAST_ROWS", 20)
    df = spark.range(600).selectExpr("id AS key", "0 AS value")
    table = KeyedTable(str(tmp_path), ["key"], df, 100)
    is_updated = F.expr("key % 50 = 0 OR key > 570")
    table.upsert(df.filter(is_updated).withColumn("value", F.lit(1)))
    partition_counts_df = (
        spark.read.parquet(str(tmp_path / "v000002")).groupBy("part").count()
    )
    assert_rows_equal(
        partition_counts_df, [*((partition, 2) for partition in range(5)), (5, 100)]
    )
    assert not get_shuffles(table.read())
    assert_rows_equal(table.read(), df.withColumn("value", is_updated.cast("int")))


def test_skewed_key_is_split_across_tasks_when_changes_cannot_be_broadcast(
    spark, tmp_path
):
    df = spark.range(0, 6000, 1, 4).selectExpr(
        "if(id % 3 = 0, id, 1) AS key", "id AS value"
    )
    table = KeyedTable(str(tmp_path), ["key"], df)
    task_per_file_conf = {
        "spark.sql.files.maxRecordsPerFile": "500",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, NO_BROADCASTS | task_per_file_conf):
        table.upsert(df.filter("key = 3"))
        partition_sizes = (
            table.read()
            .filter("key = 1")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 4000
        and max(size for _, size in partition_sizes) < 2500
    )
