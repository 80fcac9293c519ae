"""Clean raw order lines into purchases for the timing model and menu lines for the recommender."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.hashing import row_fingerprint
from tillcast.functions.literals import date_literal
from tillcast.functions.numbers import bit_mask, parse_number
from tillcast.operators.frames import evaluate_once, lookup_join, bloom_prefilter
from tillcast.runtime import broadcast_if_small, get_shuffle_partitions
from tillcast.settings import ALL_DAYPARTS
from tillcast.sources.schemas import LINE_KEY

NO_MODIFIER = "N/A"
COPIES_PER_CHUNK = 10_000

# Input columns required to build purchases and menu lines.
PURCHASE_INPUTS = ("customer_id", "order_date", "quantity_text", "price_text")
MENU_LINE_INPUTS = ("customer_id", "order_id", "order_date", "item_id", "modifier_code")


def coerce_types(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add numeric ``quantity`` and ``unit_price`` columns. Unparseable text becomes null, or raises if ``strict``."""

    def parse_column(column: str) -> Column:
        text = F.col(column)
        if not strict:
            return parse_number(text)
        error = F.raise_error(F.concat(F.lit(f"{column} is not a number: "), text))
        return F.when(text.isNotNull(), F.coalesce(parse_number(text), error))

    return lines.withColumns(
        {
            "quantity": parse_column("quantity_text"),
            "unit_price": parse_column("price_text"),
        }
    )


def drop_invalid_quantity(lines: DataFrame) -> DataFrame:
    """Drop lines whose parsed quantity is null. Voids, refunds and lines without a price are kept."""
    return lines.filter(F.col("quantity").isNotNull())


def line_copies(lines: DataFrame) -> Column:
    """Return the number of identical rows each row represents: ``copies`` in an ingested table, otherwise 1."""
    return F.col("copies") if "copies" in lines.columns else F.lit(1)


def explode_copies(distinct_lines: DataFrame) -> DataFrame:
    """Repeat each distinct line ``copies`` times. Heavily duplicated lines are split into chunks across tasks."""

    def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
        return df.withColumn("copies", F.explode(F.sequence(F.lit(1), times))).drop(
            "copies", "_made"
        )

    copies = F.col("copies")
    chunk_offsets = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK)))
    chunks = distinct_lines.filter(copies > COPIES_PER_CHUNK).withColumn(
        "_made", chunk_offsets
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(distinct_lines.sparkSession), *LINE_KEY, "_made"
    )
    unchunked = repeat_rows(distinct_lines.filter(copies <= COPIES_PER_CHUNK), copies)
    return unchunked.union(
        repeat_rows(
            repartitioned, F.least(copies - F.col("_made"), F.lit(COPIES_PER_CHUNK))
        )
    )


def project_purchases(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select purchases: every line with a customer, a date and a quantity, including duplicates and modifiers.

    ``line_rows`` and ``spend`` are the line's contribution, including its copies, to customer frequency and revenue.
    """
    typed = coerce_types(
        lines.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    )
    # Skip for streams: Spark fails to checkpoint the aggregates of a micro-batch after evaluate_once.
    if not lines.isStreaming:
        typed = evaluate_once(typed, _quantity=F.col("quantity")).withColumn(
            "quantity", F.col("_quantity")
        )
    return drop_invalid_quantity(typed).select(
        *extra_cols,
        "customer_id",
        "order_date",
        "quantity",
        "unit_price",
        line_copies(lines).alias("line_rows"),
        (F.col("quantity") * F.col("unit_price") * line_copies(lines)).alias("spend"),
    )


def drop_modifier_lines(lines: DataFrame) -> DataFrame:
    """Drop modifier lines. A null or misspelt modifier code is treated as a modifier."""
    return lines.filter(F.col("modifier_code") == NO_MODIFIER)


def filter_listed_items(df: DataFrame, traits: DataFrame) -> DataFrame:
    """Keep the rows whose item is listed in the trait sheet."""
    return df.join(broadcast_if_small(traits.select("item_id")), "item_id", "left_semi")


def menu_lines(lines: DataFrame, traits: DataFrame) -> DataFrame:
    """Return the dated, non-modifier lines of items listed in the trait sheet.

    Duplicates are not removed. They do not affect which orders contain an item, so only the steps
    that sum sales incur the cost of ``dedupe_lines``.
    """
    return filter_listed_items(
        drop_modifier_lines(lines).filter(F.col("order_date").isNotNull()), traits
    )


def _find_duplicate_candidate_orders(lines: DataFrame) -> DataFrame:
    """Return the ``order_id`` of each order with a repeated line number. Very long orders may be false positives."""
    num_line_numbers = F.bit_count(F.bit_or(bit_mask(F.col("line_no"))))
    orders = lines.groupBy("order_id").agg(
        num_line_numbers.eqNullSafe(F.count("*")).alias("is_distinct")
    )
    return orders.filter(~F.col("is_distinct")).select("order_id")


def dedupe_lines(
    lines: DataFrame,
    *extra_cols: str,
    checks: DataFrame | None = None,
    screen: bool = False,
) -> DataFrame:
    """Deduplicate lines, returning the line key, ``extra_cols`` and the number of ``copies`` of each.

    Lines are compared on all columns, but only a row fingerprint is shuffled. It only needs to distinguish
    rows with the same order and line number. Ingested lines are already distinct, so they are neither read
    in full nor shuffled. ``checks``, a stored table of ``order_id``, restricts the result to those orders.

    With ``screen``, a key-only pass first finds the orders that may contain duplicates, so nearly all other orders
    skip the comparison and the shuffle. This costs two extra narrow scans and is worthwhile for large stored tables.
    """
    is_distinct = "copies" in lines.columns
    if screen and not is_distinct:
        candidate_orders = _find_duplicate_candidate_orders(lines)
        unique_lines = bloom_prefilter(
            lines, candidate_orders, ["order_id"], "left_anti"
        ).withColumn("copies", F.lit(1).cast("long"))
        deduped_candidates = dedupe_lines(
            bloom_prefilter(lines, candidate_orders, ["order_id"]),
            *extra_cols,
            checks=checks,
        )
        return dedupe_lines(unique_lines, *extra_cols, checks=checks).union(
            deduped_candidates
        )
    copies_or_fingerprint = (
        F.col("copies")
        if is_distinct
        else row_fingerprint(lines.columns).alias("_fingerprint")
    )
    projected = lines.select(
        *dict.fromkeys([*LINE_KEY, *extra_cols]), copies_or_fingerprint
    )
    if checks is not None:
        projected = lookup_join(projected, checks, ["order_id"], "left_semi")
    if is_distinct:
        return projected
    return (
        projected.groupBy(projected.columns)
        .agg(F.count("*").alias("copies"))
        .drop("_fingerprint")
    )


def in_daypart(daypart: str) -> Column:
    """Return a predicate for lines in ``daypart``. ``"All"`` matches every line."""
    return F.lit(True) if daypart == ALL_DAYPARTS else F.col("daypart") == daypart


def filter_daypart(lines: DataFrame, daypart: str) -> DataFrame:
    """Keep the lines in ``daypart``."""
    return lines.filter(in_daypart(daypart))


def is_history(as_of: date | Column) -> Column:
    """Return a predicate for lines dated on or before ``as_of``."""
    return F.col("order_date") <= (
        date_literal(as_of) if isinstance(as_of, date) else as_of
    )


def split_as_of(lines: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Split lines into those dated on or before ``as_of`` and those dated after it."""
    return lines.filter(is_history(as_of)), lines.filter(~is_history(as_of))


def period(as_of: date) -> Column:
    """Label a line ``"history"`` if it is dated on or before ``as_of``, otherwise ``"future"``."""
    return F.when(is_history(as_of), "history").otherwise("future").alias("period")
