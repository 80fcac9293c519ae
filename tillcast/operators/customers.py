"""Per-customer purchase aggregates: recency, frequency, revenue, inter-purchase gaps and the next purchase.

All of them pre-aggregate before the shuffle, so a task holds at most one entry per customer and calendar day,
regardless of how many lines the customer has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.classes import NO_RETURN_DAYS, horizon_class
from tillcast.functions.literals import array_literal
from tillcast.functions.numbers import (
    WORD_BITS,
    bit_mask,
    deterministic_sum,
    sum_fixed_point,
    split_fixed_point,
)
from tillcast.operators.lines import is_history

REVENUE_DECIMALS = 4
SPEND_PARTS = ("spend_high", "spend_low")

# Days since the first, second and third previous purchase day.
LAG_COLUMNS = ("day_diff", "day_diff2", "day_diff3")
GAP_COLUMNS = (*LAG_COLUMNS, "day_diff_mean", "day_diff_std")
MIN_PURCHASE_DAYS = len(LAG_COLUMNS) + 1

RFM_COLUMNS = ("customer_id", "last_date", "recency", "frequency", "revenue")
RHYTHM_COLUMNS = ("customer_id", "purchase_days", "last_date", *GAP_COLUMNS)


def frequency() -> Column:
    """Return an aggregate expression that counts purchase lines (not orders)."""
    return F.sum("line_rows").alias("frequency")


def revenue(use_fixed_point: bool = False) -> Column:
    """Return an aggregate expression that sums price times quantity.

    Refunds reduce the total, and lines without a price are ignored. With ``use_fixed_point``, the input must have
    the ``SPEND_PARTS`` columns instead of ``spend``.
    """
    total = (
        sum_fixed_point(*map(F.col, SPEND_PARTS))
        if use_fixed_point
        else deterministic_sum(F.col("spend"))
    )
    return F.round(total, REVENUE_DECIMALS).alias("revenue")


def purchase_dates() -> Column:
    """Return an aggregate expression that collects the distinct purchase dates in ascending order."""
    return F.sort_array(F.collect_set("order_date")).alias("dates")


def purchase_days(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and day. The functions below accept the result in place of raw purchases."""
    return purchases.groupBy("customer_id", "order_date").agg(
        F.sum("line_rows").alias("line_rows"),
        deterministic_sum(F.col("spend")).alias("spend"),
    )


def _decode_date_bitmask(bitmask: Column, first_day: Column) -> Column:
    """Decode a bitmask into an ascending array of dates, one per set bit.

    Higher-order array functions are interpreted, so a lookup table is used to decode a whole byte at a time.
    """
    set_bits_by_byte = array_literal(
        [[bit for bit in range(8) if byte >> bit & 1] for byte in range(256)],
        "array<array<int>>",
    )

    def decode_byte(bit_offset: Column) -> Column:
        byte = (
            F.call_function("shiftright", bitmask, bit_offset)
            .bitwiseAND(255)
            .cast("int")
        )
        return F.transform(
            set_bits_by_byte[byte],
            lambda bit: F.date_from_unix_date(first_day + bit_offset + bit),
        )

    return F.flatten(
        F.transform(
            array_literal(list(range(0, WORD_BITS, 8)), "array<int>"), decode_byte
        )
    )


def purchase_spans(
    purchases: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate purchases by customer and 64-day span, with the span's ``dates`` and the latest as ``order_date``.

    Days are accumulated in a bitmask, because ``collect_set`` would make Spark sort every purchase and fall back
    from whole-stage code generation.
    """
    epoch_day = F.unix_date("order_date")
    spans = purchases.groupBy(
        *by, "customer_id", epoch_day.bitwiseAND(-WORD_BITS).alias("_first_day")
    ).agg(
        F.bit_or(bit_mask(epoch_day)).alias("_days"),
        F.max("order_date").alias("order_date"),
        F.sum("line_rows").alias("line_rows"),
        *[
            F.sum(part).alias(name)
            for name, part in zip(SPEND_PARTS, split_fixed_point(F.col("spend")))
        ],
        *extra_aggs,
    )
    return spans.withColumn(
        "dates", _decode_date_bitmask(F.col("_days"), F.col("_first_day"))
    ).drop("_first_day", "_days")


def customer_totals(
    purchases: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``last_date``, ``frequency``, ``revenue`` and any ``extra_aggs`` per customer. Supports streaming."""
    return purchases.groupBy(*by, "customer_id").agg(
        F.max("order_date").alias("last_date"),
        frequency(),
        revenue("spend" not in purchases.columns),
        *extra_aggs,
    )


def span_totals(
    spans: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``customer_totals`` and the sorted distinct ``dates`` from possibly overlapping ``purchase_spans``."""
    dates = F.sort_array(F.array_distinct(F.flatten(F.collect_list("dates")))).alias(
        "dates"
    )
    # A customer's few spans are in different partitions, so partial aggregation would not reduce the shuffle.
    return customer_totals(spans.repartition("customer_id"), dates, *extra_aggs, by=by)


def customer_history(
    purchases: DataFrame, cutoff: date | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute totals and ``dates`` as of ``cutoff`` for each customer with a purchase on or before it.

    Only ``next_date``, the customer's first later purchase, uses data after the cutoff.
    """
    in_history = is_history(cutoff)
    masked = purchases.select(
        *by,
        "customer_id",
        *[
            F.when(in_history, F.col(name)).alias(name)
            for name in ("order_date", "line_rows", "spend")
        ],
        F.when(~in_history, F.col("order_date")).alias("later_date"),
    )
    spans = purchase_spans(masked, F.min("later_date").alias("later_date"), by=by)
    totals = span_totals(spans, F.min("later_date").alias("next_date"), by=by)
    return totals.filter(F.col("last_date").isNotNull())


def customer_histories(purchases: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute ``customer_history`` at each ``cutoff``. Rows are exploded only after the last shuffle."""
    daily_purchases = purchase_days(purchases).repartition("customer_id")
    per_cutoff = daily_purchases.withColumn(
        "cutoff", F.explode(array_literal(cutoffs, "array<date>"))
    )
    return customer_history(per_cutoff, F.col("cutoff"), by=["cutoff"])


def recency(customers: DataFrame) -> DataFrame:
    """Add ``recency``: the days from a customer's ``last_date`` to the latest ``last_date`` of all customers.

    ``customers`` is read twice, so it should be stored or materialized.
    """
    last_day = F.unix_date("last_date")
    max_last_day = customers.agg(F.max(last_day)).first()[0]
    return customers.withColumn("recency", F.lit(max_last_day).cast("int") - last_day)


def recency_per_cutoff(histories: DataFrame) -> DataFrame:
    """Add ``recency`` within each cutoff of materialized ``customer_histories``. Broadcasts one row per cutoff."""
    latest_dates = histories.groupBy("cutoff").agg(F.max("last_date").alias("latest"))
    joined = histories.join(F.broadcast(latest_dates), "cutoff")
    return joined.withColumn("recency", F.datediff("latest", "last_date")).drop(
        "latest"
    )


def next_purchase_gap(history: DataFrame) -> DataFrame:
    """Add ``next_purchase_days``, measured from the last purchase rather than the cutoff, and its ``label``."""
    gap_days = F.coalesce(F.datediff("next_date", "last_date"), F.lit(NO_RETURN_DAYS))
    return history.withColumns(
        {"next_purchase_days": gap_days, "label": horizon_class(gap_days)}
    )


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return, per customer and purchase day, the previous purchase date and the days since the previous three."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    lagged_dates = {
        name: F.lag("order_date", lag).over(customer_window)
        for lag, name in enumerate(LAG_COLUMNS, start=1)
    }
    return purchase_days(purchases).select(
        "customer_id",
        "order_date",
        lagged_dates["day_diff"].alias("previous_date"),
        *[
            F.datediff("order_date", lagged_date).alias(name)
            for name, lagged_date in lagged_dates.items()
        ],
    )


def latest_gaps(history: DataFrame) -> DataFrame:
    """Add the days between the last of ``dates`` and each of the previous three, or null if there is no such date."""

    def date_from_end(offset: int) -> Column:
        return F.try_element_at("dates", F.lit(-1 - offset))

    return history.withColumns(
        {
            name: F.datediff(date_from_end(0), date_from_end(lag))
            for lag, name in enumerate(LAG_COLUMNS, start=1)
        }
    )


def gap_stats(history: DataFrame) -> DataFrame:
    """Add the mean and sample standard deviation of all gaps between consecutive ``dates``.

    The sums use integer arithmetic, so the result is bit-for-bit reproducible.
    """
    num_gaps = F.size("dates") - 1
    end_dates = F.slice("dates", 2, num_gaps)
    start_dates = F.slice("dates", 1, num_gaps)
    gaps = F.zip_with(
        end_dates, start_dates, lambda end, start: F.datediff(end, start).cast("long")
    )
    sum_squares = F.aggregate(
        gaps, F.lit(0).cast("long"), lambda acc, gap: acc + gap * gap
    )
    total_days = F.datediff(F.array_max("dates"), F.array_min("dates")).cast("long")
    variance = F.try_divide(
        num_gaps * sum_squares - total_days * total_days,
        num_gaps.cast("long") * (num_gaps - 1),
    )
    return history.withColumns(
        {
            "day_diff_mean": F.try_divide(total_days, num_gaps),
            "day_diff_std": F.sqrt(variance),
        }
    )


def add_gap_features(history: DataFrame) -> DataFrame:
    """Replace ``dates`` with its length, ``purchase_days``, and the five ``GAP_COLUMNS``."""
    return (
        gap_stats(latest_gaps(history))
        .withColumn("purchase_days", F.size("dates"))
        .drop("dates")
    )


def filter_scorable_customers(customers: DataFrame) -> DataFrame:
    """Keep customers with enough purchase days to populate every gap column, which scoring requires."""
    return customers.filter(F.col("purchase_days") >= MIN_PURCHASE_DAYS)
