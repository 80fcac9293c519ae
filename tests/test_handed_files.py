"""Test the recommender with externally supplied input files. Predictions are synthetic."""

import csv
from dataclasses import replace

import pytest

from tests.compare import assert_rows_equal
from tests.shop import RUN_DATE, ShopDataset, make_order_line
from tillcast.jobs.ingest import ingest_traits
from tillcast.operators.content import customer_trait_grid
from tillcast.settings import Settings
from tillcast.sources.tables import Tables, scan_product_traits

DUE_SOON_SETTINGS = Settings(RUN_DATE, timing_class=2)


def test_all_trait_columns_are_ingested_and_scored(spark, tmp_path):
    trait_cols = ["kcal.100g", *(f"flag {index}" for index in range(69))]
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        f"child_product_code,{','.join(trait_cols)}\nA,0.5{',' * 69}\nA,0.25{',0' * 68},1\nB{',1' * 70}\n"
    )
    (stored_row,) = (
        ingest_traits(spark, str(csv_path), str(tmp_path / "loaded"))
        .filter("item_id = 'A'")
        .collect()
    )
    assert [stored_row[name] for name in (*trait_cols, "has_conflict")] == [
        0.5,
        *[0] * 68,
        1,
        True,
    ]

    lines_df = Tables.in_folder(
        spark,
        ShopDataset(
            [make_order_line("u", 1, "03-01"), make_order_line("u", 2, "03-02", "B")]
        ).write(tmp_path),
    ).lines
    grid_df = customer_trait_grid(lines_df, scan_product_traits(spark, str(csv_path)))
    assert_rows_equal(
        grid_df.select("trait", "trait_orders"), zip(trait_cols, [2, *[1] * 68, 2])
    )
