"""Numeric string parsing, and deterministic sums that do not depend on row order."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_CHARACTERS = "0123456789.+-eE "
HIGH_PART_SCALE = 1e4
LOW_PART_SCALE = 1e9
WEIGHT_BITS = 30
MIN_EXACT_WEIGHT = 1e-13
WORD_BITS = 64


def parse_number(text: Column) -> Column:
    """Parse a finite decimal string such as ``2``, `` -1 `` or ``1e2``. Return null for any other text.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    value = text.try_cast("double")
    is_decimal = ~text.rlike(f"[^{re.escape(DECIMAL_CHARACTERS)}]")
    return F.when(is_decimal & (F.abs(value) < math.inf), value)


def deterministic_sum(value: Column) -> Column:
    """Aggregate function: sum doubles with a bit-identical result in any row order. Nulls count as 0.

    Each value is split into two fixed-point parts, covering its first 4 and next 9 decimal places. Both are
    integer-valued, so doubles add them exactly. Unlike decimal arithmetic, this is as fast as a plain sum,
    and a very large total loses low-order bits instead of overflowing.
    """
    return sum_fixed_point(*split_fixed_point(value))


def split_fixed_point(value: Column) -> list[Column]:
    """Split a value into the high and low parts used by ``deterministic_sum``. Both support partial aggregation."""
    scaled = value * HIGH_PART_SCALE
    high = F.rint(scaled)
    return [high, F.rint((scaled - high) * LOW_PART_SCALE)]


def sum_fixed_point(high: Column, low: Column) -> Column:
    """Aggregate function: compute ``deterministic_sum`` from ``split_fixed_point`` parts or their partial sums."""
    return F.coalesce(
        (F.sum(high) + F.sum(low) / LOW_PART_SCALE) / HIGH_PART_SCALE, F.lit(0.0)
    )


def weight_sum(weight: Column) -> Column:
    """Aggregate function: sum weights between 0 and 1 with a bit-identical result in any row order.

    The first 90 fractional bits of each weight are summed as three integers. A total too small to represent
    precisely this way falls back to a plain sum, so that it stays positive.
    """
    base = 2.0**WEIGHT_BITS
    remainder = weight
    total = F.lit(0.0)
    for place in range(1, 4):
        digit = F.floor(remainder * base)
        remainder = remainder * base - digit
        total = total + F.sum(digit) / base**place
    return F.when(total > MIN_EXACT_WEIGHT, total).otherwise(F.sum(weight))


def sales_sum(gross_sales: Column | str = "gross_sales") -> Column:
    """Aggregate function: sum gross sales, returning 0 if all values are null."""
    return F.coalesce(F.sum(gross_sales), F.lit(0)).cast("decimal(20,2)")


def bit_mask(position: Column) -> Column:
    """Return a long with only bit ``position`` (modulo ``WORD_BITS``) set. ``bit_or`` combines masks into a bitset."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        position.bitwiseAND(WORD_BITS - 1).cast("int"),
    )


def clip_to_unit(value: Column) -> Column:
    """Clip ``value`` to the range [0, 1]."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
