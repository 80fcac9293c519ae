"""Test that unparseable values fail ingestion or are rejected with error details. All invalid data is synthetic."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.shop import make_order_line, write_table
from tests.work import measured
from tillcast import cli
from tillcast.jobs.ingest import ingest_lines, get_row_outcomes
from tillcast.operators.lines import explode_copies
from tillcast.sources.coercion import coerce_with_error_columns
from tillcast.sources.schemas import LINE_COLUMNS
from tillcast.sources.tables import Tables
from tillcast.sources.versions import Versions


def write_text_extract(folder, *overrides: dict) -> str:
    rows = [make_order_line("007", 1, "03-01") | override for override in overrides]
    string_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    write_table(
        folder / "extract.parquet", string_rows, dict.fromkeys(LINE_COLUMNS, "string")
    )
    return str(folder / "extract.parquet")


@pytest.mark.parametrize(
    ("fault", "complaint"),
    [
        ({"order_id": "GC123"}, "dw_gc_header is not a bigint: GC123"),
        ({"gross_sales": "$2.49"}, "actgrosssales is not a decimal(10,2): $2.49"),
        ({"actmodqty": "3000000000"}, "actmodqty is not an int: 3000000000"),
    ],
)
def test_invalid_value_fails_ingest_and_reports_column(
    spark, tmp_path, capsys, fault, complaint
):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "ingest",
                "--lines",
                write_text_extract(tmp_path, {}, fault),
                "--coerce",
                "--output",
                str(tmp_path),
            ]
        )
    assert f"tillcast: {complaint}" in capsys.readouterr().err
    assert Versions(spark, str(tmp_path)).current() is None


def test_rejected_rows_are_stored_with_errors_and_excluded_downstream(spark, tmp_path):
    two_errors = {"order_id": "GC123", "gross_sales": "$2.49"}
    edge_cases = [
        {"quantity_text": "N/A"},
        {"order_date": None},
        {"order_date": "2022-11-31"},
        {"gross_sales": ""},
    ]
    extract_path = write_text_extract(
        tmp_path, *[{}] * 1000, two_errors, two_errors, *edge_cases
    )
    output_dir = str(tmp_path / "lines")
    with measured(spark) as metrics:
        stored_df = ingest_lines(
            Tables(spark, extract_path), output_dir, keep_rejects=True
        )
    assert metrics.read < 1100

    day = date(2022, 3, 1)
    assert_rows_equal(
        get_row_outcomes(stored_df)
        .groupBy("outcome", "bad_columns", "bad_values", "order_id", "order_date")
        .count(),
        [
            ("stored", [], [], 1, day, 1001),
            ("undated", [], [], 1, None, 1),
            (
                "rejected",
                ["actgrosssales", "dw_gc_header"],
                ["$2.49", "GC123"],
                None,
                day,
                2,
            ),
            ("rejected", ["actgrosssales"], [""], 1, day, 1),
            ("rejected", ["business_date"], ["2022-11-31"], 1, None, 1),
        ],
    )
    raw_records = [
        json.loads(row.raw_text) for row in stored_df.collect() if row.raw_text
    ]
    assert sorted(row["dw_gc_header"] for row in raw_records) == [
        "1",
        "1",
        "1",
        "GC123",
    ]
    report_df = spark.read.csv(
        Versions(spark, f"{output_dir}/unreadable_values").current_path(), header=True
    )
    assert_rows_equal(
        report_df.drop("example"),
        [("actgrosssales", "3"), ("business_date", "1"), ("dw_gc_header", "2")],
    )
    downstream_df = Tables(spark, output_dir).lines.select(
        "order_date", "gross_sales", "copies"
    )
    assert_rows_equal(
        downstream_df,
        [(day, Decimal(1), 1000), (day, Decimal(1), 1), (None, Decimal(1), 1)],
    )

    cli.main(
        ["ingest", "--lines", extract_path, "--keep-rejects", "--output", output_dir]
    )
    assert Versions(spark, output_dir).current().number == 1
    with pytest.raises(Exception, match="is not a"):
        ingest_lines(Tables(spark, extract_path, coerce=True), output_dir)


def test_string_and_typed_extracts_produce_identical_lines(
    spark, shop_tables, tmp_path
):
    typed_df = spark.read.parquet(shop_tables.lines_path).filter(
        "coalesce(month(business_date), 3) = 3"
    )
    typed_df.select(
        [F.col(name).cast("string") for name in typed_df.columns]
    ).write.parquet(str(tmp_path / "text"))
    typed_df.write.parquet(str(tmp_path / "typed"))
    tables = Tables(spark, [str(tmp_path / "text"), str(tmp_path / "typed")])
    ingest_lines(tables, str(tmp_path / "lines"), keep_rejects=True)
    loaded_df = explode_copies(Tables(spark, str(tmp_path / "lines")).lines)
    assert_rows_equal(
        loaded_df.select(shop_tables.lines.columns), typed_df.union(typed_df)
    )


def test_numeric_coercion_rejects_truncation_and_overflow(spark):
    rows = [(7.0, 2.49), (7.5, 1e9), (math.nan, math.nan), (math.inf, None)]
    coerced_df = coerce_with_error_columns(
        spark.createDataFrame(rows, "n double, sum float"),
        {"n": "int", "sum": "decimal(10,2)"},
        "",
    )
    expected = [
        (7, Decimal("2.49"), []),
        (None, None, ["n", "sum"]),
        (None, None, []),
        (None, None, ["n"]),
    ]
    assert_rows_equal(coerced_df.select("n", "sum", "bad_columns"), expected)
