"""Hash expressions for row fingerprints and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns.

    Spark's hash functions skip nulls, so ``(null, 0)`` and ``(0, null)`` would collide without the null flags.
    """
    return F.xxhash64(*columns, *[F.isnull(column) for column in columns])


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across task retries, repartitioning and the addition of other rows.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / float(2**32)


def open_unit_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys of any type to a uniformly distributed value in the open interval (0, 1).

    This is cheaper and has higher resolution than ``uniform_hash``, but other SQL engines cannot reproduce it.
    """
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )


def assign_random_group(num_groups: int, seed: int, *keys: Column | str) -> Column:
    """Deterministically assign each key a uniformly distributed group number from 0 to ``num_groups - 1``."""
    return F.floor(uniform_hash(seed, *keys) * num_groups).cast("int")


def random_split(test_fraction: float, seed: int, *keys: Column | str) -> Column:
    """Deterministically assign about ``test_fraction`` of the keys to ``"test"`` and the rest to ``"train"``."""
    return F.when(uniform_hash(seed, *keys) < test_fraction, "test").otherwise("train")
