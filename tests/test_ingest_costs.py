"""Test large-extract ingestion, which shuffles each line once in tasks of bounded size. All data is synthetic."""

import random
from datetime import date

import pytest
from tests.shop import make_order_line
from tests.test_rejects import write_text_extract
from tillcast import cli


def test_invalid_date_fails_large_ingest_and_reports_value(spark, tmp_path, capsys):
    extract_path = write_text_extract(
        tmp_path, {"order_date": "3/1/2022"}, {"order_date": "11/31/2022"}
    )
    with pytest.raises(SystemExit):
        cli.main(
            [
                "ingest",
                "--lines",
                extract_path,
                "--coerce",
                "--output",
                str(tmp_path / "lines"),
            ]
        )
    assert (
        "tillcast: business_date is not a date: 11/31/2022" in capsys.readouterr().err
    )
