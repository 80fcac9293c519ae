"""End-to-end job tests covering outputs, reruns and failures."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from tests.compare import assert_rows_equal
from tests.shop import ShopDataset, item, make_order_line, run, write_table
from tillcast import cli
from tillcast.jobs.ingest import ingest_lines, ingest_traits
from tillcast.sources.schemas import TRAIT_COLUMNS
from tillcast.sources.tables import Tables


def list_subfolder_prefixes(folder) -> list[str]:
    return sorted(
        path.name.partition("-")[0] for path in Path(folder).iterdir() if path.is_dir()
    )


def test_ingest_is_idempotent(spark, tmp_path):
    lines = [make_order_line("u1", 1, "03-01")] * 2 + [
        make_order_line("u1", 1, "03-01", quantity_text="1.0"),
        make_order_line("u2", 2, None),
    ]
    tables = Tables.in_folder(spark, ShopDataset(lines).write(tmp_path))
    output_dir = tmp_path / "typed"
    cli.main(["ingest", "--lines", tables.lines_path, "--output", str(output_dir)])
    stored_df = ingest_lines(tables, str(output_dir))
    assert list_subfolder_prefixes(output_dir) == ["v000001"]
    assert list(output_dir.glob("*/outcome=stored/order_date=2022-03-01/*.parquet"))
    assert_rows_equal(
        stored_df.select("outcome", "quantity", "copies"),
        [("stored", 1.0, 2), ("stored", 1.0, 1), ("quarantined", 1.0, 1)],
    )

    assert (
        ingest_lines(
            Tables.in_folder(spark, ShopDataset(lines[:1]).write(tmp_path)),
            str(output_dir),
        ).count()
        == 1
    )


def test_trait_rows_without_item_id_are_quarantined(spark, tmp_path):
    write_table(
        tmp_path / "sheet.parquet",
        [item("A", "food"), item(None, "egg")],
        TRAIT_COLUMNS,
    )
    assert (
        ingest_traits(
            spark, str(tmp_path / "sheet.parquet"), str(tmp_path / "loaded")
        ).count()
        == 1
    )
    assert (
        spark.read.parquet(str(tmp_path / "loaded" / "v000001" / "no_code")).first().egg
        == 1
    )


def test_cli_reports_invalid_settings(spark, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            "recommend --lines a --traits b --output c --run-date 2022-09-30 --content-ratio 3".split()
        )
    assert exc_info.value.code == 2
    assert "content_ratio must lie between 0 and 1" in capsys.readouterr().err
