"""Input table schemas and the mapping from warehouse column names to the library's short names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

LINE_COLUMNS = {
    "dw_gc_header": "bigint",
    "token_primary_account_identifier": "string",
    "business_date": "date",
    "fiscal_week_end": "date",
    "fiscal_year": "int",
    "fiscal_week": "int",
    "daypart_name": "string",
    "dw_gc_header_2": "bigint",
    "lineitem_sequence": "int",
    "lineitem_seq_parent": "int",
    "lineitem_description": "string",
    "parent_product_code": "string",
    "parent_product_description": "string",
    "child_product_code": "string",
    "child_product_description": "string",
    "modification_product_code": "string",
    "modification_description": "string",
    "actqtysold": "string",
    "actprodprice": "string",
    "actgrosssales": "decimal(10,2)",
    "actdiscsales": "decimal(10,2)",
    "actpromosales": "decimal(10,2)",
    "actnetsales": "decimal(10,2)",
    "acttax": "decimal(10,2)",
    "actpromoqty": "int",
    "actmodqty": "int",
    "actdiscqty": "int",
}

DELIVERY_COLUMNS = {"delivery_id": "bigint", "sent_at": "timestamp_ntz"}
FEED_COLUMNS = DELIVERY_COLUMNS | LINE_COLUMNS

# The 17 menu item traits, each mapped to its alternative spreadsheet header.
TRAIT_HEADERS = {
    "food": "Food",
    "combo": "Combo",
    "beverage": "Beverage",
    "has_meat": "Has Meat",
    "beef": "Beef",
    "chicken": "Chicken",
    "beans": "Beans",
    "cheese": "Cheese",
    "potatoes": "Potatoes",
    "pork": "Pork",
    "egg": "Egg",
    "price_under_2": "Price < 2",
    "price_2_4": "Price 2-4",
    "price_4_6": "Price 4-6",
    "price_6_8": "Price 6-8",
    "price_8_10": "Price 8-10",
    "price_10_up": "Price >= 10",
}
TRAITS = tuple(TRAIT_HEADERS)
ITEM_CODE = "child_product_code"
TRAIT_COLUMNS = {ITEM_CODE: "string"} | dict.fromkeys(TRAITS, "int")

SETTING_COLUMNS = {
    "run_name": "string",
    "setting_field": "string",
    "setting_value": "string",
}

# Columns the recommender requires in a timing predictions file.
CLASS_COLUMNS = {"customer_id": "string", "predicted_class": "int"}

SHORT_NAMES = {
    "dw_gc_header": "order_id",
    "token_primary_account_identifier": "customer_id",
    "business_date": "order_date",
    "daypart_name": "daypart",
    "lineitem_sequence": "line_no",
    "child_product_code": "item_id",
    "modification_product_code": "modifier_code",
    "actqtysold": "quantity_text",
    "actprodprice": "price_text",
    "actgrosssales": "gross_sales",
}

LINE_KEY = ("order_id", "line_no")

# Check numbers (order IDs) increase with load order, so tables keyed by them use range partitions at least this wide.
CHECKS_PER_PARTITION = 1_000_000

# Subdirectory of a merged line table that stores sales aggregated by item, day and daypart.
SALES_DIR = "item_sales"

# Parse error details for a row, along with the raw record.
ERROR_COLUMNS = {
    "bad_columns": "array<string>",
    "bad_values": "array<string>",
    "raw_text": "string",
}

# Ingestion outcomes. Rows without a date are quarantined; rows with an unparseable value are rejected.
STORED = "stored"
QUARANTINED = "quarantined"
REJECTED = "rejected"

# Schema of the ingested table, which is deduplicated and partitioned by outcome and order_date.
INGESTED_COLUMNS = {
    SHORT_NAMES.get(name, name): data_type for name, data_type in LINE_COLUMNS.items()
} | {
    "copies": "bigint",
    "quantity": "double",
    "unit_price": "double",
    "outcome": "string",
    **ERROR_COLUMNS,
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def validate_schema(
    actual: Mapping[str, str], expected: Mapping[str, str], path: str
) -> None:
    """Raise a ``SchemaError`` listing every missing column and type mismatch. Extra columns are allowed."""
    errors = []
    for name, data_type in expected.items():
        if name not in actual:
            errors.append(f"column {name} is missing")
        elif actual[name].removesuffix("_ntz") != data_type.removesuffix("_ntz"):
            errors.append(f"column {name} is {actual[name]}, not {data_type}")
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")


def with_short_names(raw_df: DataFrame) -> DataFrame:
    """Rename warehouse columns to their short names, leaving values unchanged."""
    return raw_df.withColumnsRenamed(SHORT_NAMES)


def with_warehouse_names(df: DataFrame) -> DataFrame:
    """Restore the warehouse column names; the inverse of ``with_short_names``."""
    return df.withColumnsRenamed(
        {short_name: name for name, short_name in SHORT_NAMES.items()}
    )
