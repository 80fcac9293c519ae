"""Deduplicate the manually maintained trait sheet to one row per item. Every column after ``item_id`` is a trait."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.frames import unique_column_name
from tillcast.runtime import broadcast_if_small


def _select_traits_by_position(traits: DataFrame) -> DataFrame:
    """Rename the trait columns by position so they need no quoting, and drop rows with a null ``item_id``."""
    names = [f"trait_{index}" for index in range(1, len(traits.columns))]
    return traits.toDF("item_id", *names).dropna(subset="item_id")


def item_traits(traits: DataFrame) -> DataFrame:
    """Deduplicate by ``item_id``, treating null traits as 0 and taking each trait's maximum across duplicates.

    ``sheet_rows``, ``has_blank`` and ``has_conflict`` flag data quality issues for the sheet's maintainers.
    """
    renamed = _select_traits_by_position(traits)
    trait_cols = renamed.columns[1:]
    filled_cols = [F.coalesce(column, F.lit(0)) for column in trait_cols]
    quality_aggs = {
        "sheet_rows": F.count("*"),
        "has_blank": F.bool_or(
            F.array_contains(F.array(*map(F.isnull, trait_cols)), True)
        ),
        "has_conflict": F.min(F.array(*filled_cols)) != F.max(F.array(*filled_cols)),
    }
    items = renamed.groupBy("item_id").agg(
        *map(F.max, filled_cols), *quality_aggs.values()
    )
    return items.toDF(
        *traits.columns, *[unique_column_name(name, traits) for name in quality_aggs]
    )


def trait_vectors(traits: DataFrame) -> DataFrame:
    """Deduplicate like ``item_traits``, but return the traits as a single array column ``traits``."""
    renamed = _select_traits_by_position(traits)
    vector = F.array(
        *[
            F.max(F.coalesce(column, F.lit(0))).cast("double")
            for column in renamed.columns[1:]
        ]
    )
    return renamed.groupBy("item_id").agg(
        vector.alias("traits", metadata={"names": traits.columns[1:]})
    )


def trait_names(items: DataFrame) -> list[str]:
    """Return the trait names, in vector order, from the column metadata set by ``trait_vectors``."""
    return items.schema["traits"].metadata["names"]


def flag_listed(lines: DataFrame, traits: DataFrame) -> DataFrame:
    """Add ``is_listed``, true if the line's item is in the trait sheet. ``lines`` may be a streaming DataFrame."""
    listed_items = traits.select("item_id", F.lit(True).alias("is_listed")).distinct()
    return lines.join(broadcast_if_small(listed_items), "item_id", "left").fillna(
        False, ["is_listed"]
    )
