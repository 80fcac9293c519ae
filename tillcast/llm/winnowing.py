"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of ``gram`` characters is hashed, and the minimum of every ``window`` consecutive hashes is selected,
taking the rightmost on ties. Selection depends only on the text in the window, so two texts that share a substring
of ``gram + window - 1`` characters are guaranteed to share a selected hash, whose positions locate the match.
"""

import base64
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.texts import code_points, apply_text_udf

FINGERPRINT_TYPE = pa.struct(
    {"hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int32())}
)

# Texts are processed in overlapping blocks so that a 48-bit hash and its offset in the block pack into 64 bits.
POSITION_BITS = 16
BLOCK_SIZE = 2**POSITION_BITS
HASH_BASE = 0x9E3779B97F4A7C15
_POWERS = np.full(BLOCK_SIZE, HASH_BASE, np.uint64).cumprod()
_INVERSE_POWERS = np.full(BLOCK_SIZE, pow(HASH_BASE, -1, 2**64), np.uint64).cumprod()
_REVERSED_POSITIONS = np.arange(BLOCK_SIZE, dtype=np.uint64)[::-1].copy()


def rolling_hashes(codepoints: np.ndarray, gram_size: int) -> np.ndarray:
    """Return the 48-bit hash of every k-gram of ``gram_size`` code points in a block.

    The Karp-Rabin polynomial hash is computed for all positions at once as a difference of prefix sums,
    then mixed so that small hash values are not biased towards particular characters.
    """
    prefix_sums = np.zeros(len(codepoints) + 1, np.uint64)
    np.cumsum((codepoints + 1) * _POWERS[: len(codepoints)], out=prefix_sums[1:])
    hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * _INVERSE_POWERS[
        : len(prefix_sums) - gram_size
    ]
    return ((hashes ^ (hashes >> 29)) * HASH_BASE) >> POSITION_BITS


def _window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the deduplicated positions of the rightmost minimum hash in each sliding window."""
    keys = (hashes << POSITION_BITS) | _REVERSED_POSITIONS[: len(hashes)]
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    distinct_keys = np.append(keys[:-1][keys[:-1] != keys[1:]], keys[-1])
    return (~distinct_keys & (BLOCK_SIZE - 1)).astype(np.int32)


def encode_fingerprint(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Serialise a fingerprint to Base64, using six bytes per hash and two for its delta-encoded position."""
    deltas = np.diff(positions, prepend=0).astype(np.uint64)
    return base64.b64encode(
        ((hashes.view(np.uint64) << POSITION_BITS) | deltas).astype(">u8")
    ).decode()


def decode_fingerprint(encoded: str) -> dict[str, np.ndarray]:
    """Deserialise a fingerprint produced by ``encode_fingerprint``."""
    entries = np.frombuffer(base64.b64decode(encoded), ">u8")
    return {
        "hashes": (entries >> POSITION_BITS).astype(np.int64),
        "positions": (entries % BLOCK_SIZE).cumsum(dtype=np.int32),
    }


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters that control fingerprint density.

    Attributes:
        gram: K-gram length in characters. Shorter shared substrings are never reported.
        window: Number of hashes per window. About ``2 / (window + 1)`` of all hashes are selected.
    """

    gram: int = 12
    window: int = 16

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guarantee > BLOCK_SIZE // 2:
            raise ValueError(
                f"gram and window must be at least 1, and together at most {BLOCK_SIZE // 2}."
            )

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: shared substrings of at least this many characters are always detected."""
        return self.gram + self.window - 1

    def of_text(self, text: str) -> dict[str, np.ndarray]:
        """Compute the fingerprint of a single text."""
        codepoints = code_points(text)
        hashes = [np.empty(0, np.uint64)]
        positions = [np.empty(0, np.int32)]
        last_position = -1
        span = min(self.guarantee, len(codepoints))
        for start in range(
            0, len(codepoints) - span + 1 if span else 0, BLOCK_SIZE - span + 1
        ):
            block_hashes = rolling_hashes(
                codepoints[start : start + BLOCK_SIZE], min(self.gram, span)
            )
            offsets = _window_minima(block_hashes, min(self.window, len(block_hashes)))
            new_offsets = offsets[offsets + start > last_position]
            hashes.append(block_hashes[new_offsets])
            positions.append(new_offsets + start)
            last_position = offsets[-1] + start
        return {
            "hashes": np.concatenate(hashes).view(np.int64),
            "positions": np.concatenate(positions),
        }

    def fingerprint(self, text: Column | str, encoded: bool = False) -> Column:
        """Return a struct of the text's selected ``hashes`` and their ``positions`` as 0-based code point offsets.

        A text shorter than a window yields its minimum hash, and one shorter than a k-gram yields the hash of the
        entire text. Null and empty texts yield no hashes. Equal texts have equal fingerprints. A very long text needs
        about ten bytes of memory per character. If ``encoded`` is set, a field of that name holds the Base64 form.
        """

        def fingerprint_with_base64(value: str) -> dict:
            result = self.of_text(value)
            return result | {"encoded": encode_fingerprint(**result)}

        if encoded:
            return apply_text_udf(
                fingerprint_with_base64,
                pa.struct([*FINGERPRINT_TYPE, ("encoded", pa.string())]),
                text,
            )
        return apply_text_udf(self.of_text, FINGERPRINT_TYPE, text)


def fingerprint_documents(
    documents: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` without a shuffle. Keeps duplicates and accepts empty input."""
    return documents.withColumn("fingerprint", config.fingerprint("text"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1; 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def shared_positions(left: Column, right: Column) -> Column:
    """For each hash common to both fingerprints, return its first position in each text."""

    def locate(shared_hash: Column) -> Column:
        sides = {"left": left, "right": right}
        indices = {
            name: (F.array_position(side["hashes"], shared_hash) - 1).cast("int")
            for name, side in sides.items()
        }
        return F.struct(
            *[
                side["positions"][indices[name]].alias(name)
                for name, side in sides.items()
            ]
        )

    return F.transform(F.array_intersect(left["hashes"], right["hashes"]), locate)


def compare_texts(
    documents: DataFrame,
    other_columns: Mapping[str, str],
    config: WinnowingConfig = WinnowingConfig(),
    encoded: Collection[str] = (),
) -> DataFrame:
    """Compare each row's ``text`` with other text columns in that row, such as a later revision or a suspected source.

    Adds ``fingerprint`` and, for each name and text column in ``other_columns``, ``<name>_fingerprint`` and
    ``near_<name>``, the ``jaccard_similarity`` of the two. Fingerprints of the text columns listed in ``encoded``
    also include their Base64 form. Keeps every row and does not shuffle.
    """
    text_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": text for name, text in other_columns.items()
    }
    fingerprints = {
        name: config.fingerprint(text, text in encoded)
        for name, text in text_columns.items()
    }
    similarities = {
        f"near_{name}": jaccard_similarity(
            F.col("fingerprint"), F.col(f"{name}_fingerprint")
        )
        for name in other_columns
    }
    return documents.withColumns(fingerprints).withColumns(similarities)
