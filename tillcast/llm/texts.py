"""Shared helpers for processing text on executors."""

import unicodedata
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = "2m"

# Character classes. The first two are letters, and the first three are word characters.
CHAR_CLASSES = range(7)
LETTER, CAPITAL, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL = CHAR_CLASSES
PROSE_PUNCTUATION = ".,;:'\"()-?¿’“”«»–—、。，"


def _build_char_class_table() -> np.ndarray:
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    char_classes = np.where(is_letter, LETTER, SYMBOL).astype(np.uint8)
    char_classes[is_letter & np.char.isupper(characters)] = CAPITAL
    char_classes[
        [
            code_point
            for code_point in range(0x10000)
            if unicodedata.category(chr(code_point)).startswith("M")
        ]
    ] = MARK
    char_classes[np.char.isdigit(characters)] = DIGIT
    char_classes[np.char.isspace(characters)] = SPACE
    char_classes[list(map(ord, PROSE_PUNCTUATION))] = PUNCTUATION
    return char_classes


CHAR_CLASS_BY_CODE_POINT = _build_char_class_table()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as an array."""
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    With Spark's default batch size, copies of a batch can exhaust a small executor's memory. The setting is not
    restored afterwards because Spark reads it at execution time; it does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_text_udf(
    func: Callable[[str], Any], result_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to each full text as an Arrow UDF. Null is treated as empty; invalid UTF-8 decodes to U+FFFD."""
    limit_batch_bytes(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(data.decode(errors="replace")) for data in texts.to_pylist()],
            result_type,
        )

    return F.arrow_udf(process_batch, from_arrow_type(result_type))(text_bytes(text))
