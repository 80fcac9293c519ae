"""Recommender scoring formulas and per-row array ranking."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.literals import date_literal

DAYS_PER_MONTH = 30.436875
MIN_WEIGHT = 1e-300

# Offset and exponent of the curve that discounts content affinity for customers with few orders.
DISCOUNT_OFFSET = 0.25
DISCOUNT_POWER = 0.6

RANK_DECIMALS = 9
SLOT_BITS = 31


def time_decay_weight(order_date: Column, as_of: date | Column, decay: float) -> Column:
    """Return ``(1 + decay) ** -months`` for the months from ``order_date`` to ``as_of``. The weight is never 0."""
    if decay == 0:
        return F.lit(1.0)
    months = (
        F.datediff(
            date_literal(as_of) if isinstance(as_of, date) else as_of, order_date
        )
        / DAYS_PER_MONTH
    )
    return F.greatest(F.pow(F.lit(1.0 + decay), -months), F.lit(MIN_WEIGHT))


def order_share(matching_orders: Column, total_orders: Column) -> Column:
    """Return ``matching_orders`` as a fraction of a customer's total (weighted) orders.

    Summing the same weights in a different order can change the last bit, so the share is capped at 1.
    """
    return matching_orders / F.greatest(matching_orders, total_orders)


def content_affinity(share: Column, orders: Column) -> Column:
    """Discount ``share`` by order count, penalizing customers with fewer orders more heavily.

    With time decay, ``orders`` can fall below 0.75, where the factor turns negative, so the absolute value is used.
    """
    return F.abs(share * (1 - F.pow(orders + DISCOUNT_OFFSET, -DISCOUNT_POWER)))


def hybrid_score(
    estimate: Column, affinity: Column, content_ratio: Column | float
) -> Column:
    """Score an unpurchased item as a weighted average of the co-clustering estimate and the trait affinity."""
    return estimate * (1.0 - content_ratio) + affinity * content_ratio


def rank_key(score: Column) -> Column:
    """Quantize ``score`` to an integer with nine decimals of precision, so floating-point noise cannot break ties."""
    return F.floor(score * 10.0**RANK_DECIMALS + 0.5)


def rank_slots(
    slots: Column, score_fn: Callable[[Column], Column], top_n: int | None = None
) -> Column:
    """Sort an array of menu slots by descending ``score_fn(slot)``, then by slot, keeping the ``top_n`` if given.

    Each score (which must be below 4) is packed with its slot into one long, so ranking a customer's items is a
    primitive array sort within a single row and needs no window or shuffle.
    """
    sort_keys = F.sort_array(
        F.transform(
            slots, lambda slot: slot - F.shiftleft(rank_key(score_fn(slot)), SLOT_BITS)
        )
    )
    if top_n is not None:
        sort_keys = F.slice(sort_keys, 1, top_n)
    return F.transform(
        sort_keys, lambda key: key.bitwiseAND(2**SLOT_BITS - 1).cast("int")
    )
