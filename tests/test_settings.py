"""Tests for parsing and validating run settings."""

from datetime import date

import pytest

from tests.shop import RUN_DATE, DEFAULT_RUN_CONFIG, run
from tillcast.settings import Settings, SettingsError, parse_settings

DEFAULT_SETTINGS = Settings(RUN_DATE, training_cutoff=RUN_DATE, measure_accuracy=True)


def parse(**overrides):
    return parse_settings(
        {field: [value] for field, value in (DEFAULT_RUN_CONFIG | overrides).items()}
    )


def test_config_fields_map_to_settings():
    assert parse() == DEFAULT_SETTINGS
    assert parse(
        daypart_name="Late Night",
        time_decay_factor="5e-2",
        product_universe_size="8",
        run_date="02/29/2024",
        measure_accuracy="0",
        content_filtering_ratio="1",
        new_items_only="1",
        specific_product="00930",
        specific_cluster="0",
    ) == Settings(
        date(2024, 2, 29),
        8,
        "Late Night",
        0.05,
        1.0,
        True,
        None,
        "00930",
        0,
        RUN_DATE,
        False,
    )


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "run_date",
            ["31/11/2022", "2/29/2022", "9/30/22", "2022-09-30", "1/1/0000", ""],
        ),
        ("date_training_cutoff", ["", "9/31/2022"]),
        ("product_universe_size", ["0", "-3", "many", "1.5", "1_0", "١٢"]),
        ("time_decay_factor", ["-0.1", "nan", "inf", "1e999", ""]),
        ("content_filtering_ratio", ["1.4", "-0.1", "0,5"]),
        ("measure_accuracy", ["2", "true", ""]),
        ("new_items_only", ["01"]),
        ("daypart_name", [""]),
        ("specific_cluster", ["3", "2.0"]),
    ],
)
def test_rejects_invalid_values(field, values):
    for value in values:
        with pytest.raises(SettingsError, match=f"^{field} must"):
            parse(**{field: value})


def test_constructor_validates_arguments():
    with pytest.raises(
        SettingsError,
        match="universe_size must be at least 1; content_ratio must lie between",
    ):
        Settings(RUN_DATE, universe_size=0, content_ratio=2)
