"""Type coercion for input columns that do not match the declared schema. No value is silently cast to null.

Dates may arrive as timestamps, or as year-month-day or month/day/year strings. Keys, counts and amounts may arrive as
strings or other numeric types; amounts are rounded to cents, and a floating-point NaN is treated as missing. Any other
value that cannot be cast to its column's type is *malformed*. Quantities and prices are declared as strings, so they
are never malformed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import parse_number
from tillcast.sources.schemas import ERROR_COLUMNS, validate_schema

DATE_PATTERNS = {"-": "yyyy-M-d", "/": "M/d/yyyy"}
SECONDS_PER_DAY = 86_400
_DATETIME_REGEX = r"^ *(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})([ T]\d\d?:\d\d.*)? *$"


def _converted_or_raise(
    converted: Column, original: Column, error_message: str
) -> Column:
    error = F.raise_error(
        F.concat(F.lit(f"{error_message}: "), original.cast("string"))
    )
    return F.when(original.isNotNull(), F.coalesce(converted, error))


def _cast_to_date(value: Column, source_type: str) -> Column:
    """Cast to a date. Time-zone-aware timestamps are evaluated in UTC, regardless of the session time zone."""
    if source_type == "timestamp_ntz":
        return value.cast("date")
    if source_type == "timestamp":
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(value) / SECONDS_PER_DAY).cast("int")
        )
    date_str = F.regexp_extract(value.cast("string"), _DATETIME_REGEX, 1)
    # Check the separator first: parsing with a non-matching format would cost an exception on every row.
    return F.coalesce(
        *[
            F.when(date_str.contains(sep), F.try_to_date(date_str, fmt))
            for sep, fmt in DATE_PATTERNS.items()
        ]
    )


def _build_conversions(
    df: DataFrame, schema: Mapping[str, str], path: str
) -> dict[str, tuple[Column, Column]]:
    """Map each mistyped column, sorted by name, to its source value and its converted value (null if malformed)."""
    source_types = dict(df.dtypes)
    validate_schema(
        {name: schema[name] for name in schema if name in source_types}, schema, path
    )

    def convert(name: str) -> tuple[Column, Column]:
        value = (
            F.when(~F.isnan(name), F.col(name))
            if source_types[name] in ("float", "double")
            else F.col(name)
        )
        converted = (
            _cast_to_date(value, source_types[name])
            if schema[name] == "date"
            else value.try_cast(schema[name])
        )
        may_truncate = schema[name].endswith("int") and source_types[name].startswith(
            ("float", "double", "decimal")
        )
        return value, (
            F.when(converted == value, converted) if may_truncate else converted
        )

    return {
        name: convert(name)
        for name in sorted(schema)
        if source_types[name] != schema[name]
    }


def coerce_to_schema(df: DataFrame, schema: Mapping[str, str], path: str) -> DataFrame:
    """Select the ``schema`` columns and cast them to their declared types. Reading a malformed value fails the job."""
    strict_casts = {}
    for name, (value, converted) in _build_conversions(df, schema, path).items():
        article = "an" if schema[name] == "int" else "a"
        strict_casts[name] = _converted_or_raise(
            converted, value, f"{name} is not {article} {schema[name]}"
        )
    return df.select(*schema).withColumns(strict_casts)


def coerce_with_error_columns(
    df: DataFrame, schema: Mapping[str, str], path: str
) -> DataFrame:
    """Like ``coerce_to_schema``, but set malformed values to null and record them in the ``ERROR_COLUMNS``.

    ``bad_columns`` lists a row's malformed columns in ascending order, ``bad_values`` holds their values as strings,
    and ``raw_text`` is the whole original row as JSON.
    """
    conversions = _build_conversions(df, schema, path)
    bad_values = {
        name: F.when(F.isnull(converted), value.cast("string"))
        for name, (value, converted) in conversions.items()
    }
    error_exprs = {
        "bad_columns": F.array_compact(
            F.array(
                *[F.when(F.isnotnull(text), name) for name, text in bad_values.items()]
            )
        ),
        "bad_values": F.array_compact(F.array(*bad_values.values())),
        "raw_text": F.to_json(F.struct(*schema), {"timeZone": "UTC"}),
    }
    converted_cols = {name: converted for name, (_, converted) in conversions.items()}
    error_cols = {
        name: error_exprs[name].cast(data_type)
        for name, data_type in ERROR_COLUMNS.items()
    }
    return df.select(*schema).withColumns(converted_cols | error_cols)


def trait_value(
    value: Column, name: str, source_type: str, require_integer: bool
) -> Column:
    """Parse a trait sheet value as a number. Blanks become null, and any other unparseable value raises an error."""
    if source_type == "int":
        return value
    text = F.nullif(F.trim(value.cast("string")), F.lit(""))
    if require_integer:
        return _converted_or_raise(
            text.try_cast("int"), text, f"The trait {name} is not a whole number"
        )
    return _converted_or_raise(
        parse_number(text), text, f"The trait {name} is not a number"
    )
