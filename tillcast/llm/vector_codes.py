"""Compress vectors to a few bytes with product quantisation (Jégou et al., 2011), using exact integer arithmetic.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest centroid
in its codebook. Distances use limb-split matrix products and means are floored, so codebooks and codes are identical
across machines and partitionings. Vectors are never shuffled: each task emits only its partial sums per centroid.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.literals import array_literal
from tillcast.llm.limbs import exact_products, split_limbs
from tillcast.llm.texts import limit_batch_bytes
from tillcast.llm.vectors import as_matrix, is_whole, require_int64_range
from tillcast.operators.frames import lookup_join
from tillcast.runtime import materialize

MAX_ENTRIES = 256
SEED_BUCKETS = 4 * MAX_ENTRIES


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subvector. ``entries`` holds integer centroids, indexed by subvector, centroid and component."""

    entries: np.ndarray

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into subvectors, returning an array indexed by row, subvector and component."""
        parts, _, width = self.entries.shape
        matrix = as_matrix(vectors, parts * width)
        if matrix.shape[1] > parts * width:
            raise ValueError(
                f"The codebooks are for vectors of at most {parts * width} components."
            )
        return matrix.reshape(len(matrix), parts, width)

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each subvector's nearest centroid index (lowest on ties) and each vector's total squared error."""
        distance_bounds = np.linalg.norm(subvectors, axis=2) + np.linalg.norm(
            self.entries, axis=2
        ).max(axis=1, initial=0)
        require_int64_range(
            np.square(distance_bounds).sum(axis=1).max(initial=0), "squared distances"
        )
        codes = np.empty(subvectors.shape[:2], np.uint8)
        errors = np.square(subvectors).sum(axis=(1, 2))
        for part, codebook in enumerate(self.entries):
            products = exact_products(
                split_limbs(subvectors[:, part]), split_limbs(codebook)
            )
            # Omit the subvector's squared norm: it is constant across centroids and already included in errors.
            distances = np.square(codebook).sum(axis=1) - 2 * products
            codes[:, part] = distances.argmin(axis=1)
            errors += distances[np.arange(len(subvectors)), codes[:, part]]
        return codes, errors

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from its ``code``."""

        def lookup_centroid(codebook: Column, part: Column) -> Column:
            return codebook[
                F.conv(F.hex(code.substr(part + 1, F.lit(1))), 16, 10).cast("int")
            ]

        return F.flatten(
            F.transform(
                array_literal(self.entries.tolist(), "array<array<array<bigint>>>"),
                lookup_centroid,
            )
        )

    def sha256(self) -> str:
        """Return a digest of all centroid components, for matching stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def _init_codebooks(vectors: DataFrame, parts: int, size: int) -> Codebooks:
    """Initialise the codebooks from the subvectors of the ``size`` vectors with the smallest ids.

    Rows are prefiltered using the minimum id of each hash bucket; otherwise every task would send ``size`` vectors.
    """
    buckets = vectors.groupBy(F.pmod(F.hash("vec_id"), F.lit(SEED_BUCKETS)))
    buckets = buckets.agg(
        F.min("vec_id").alias("least"), F.max(F.size("vector")).alias("longest")
    ).collect()
    min_ids = sorted(bucket.least for bucket in buckets if bucket.least is not None)
    if len(min_ids) >= size:
        vectors = vectors.filter(F.col("vec_id") <= min_ids[size - 1])
    width = max(
        1, math.ceil(max((bucket.longest for bucket in buckets), default=0) / parts)
    )
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
        .limit(size)
        .toArrow()["vector"]
    )
    return Codebooks(
        as_matrix(seeds, parts * width).reshape(-1, parts, width).swapaxes(0, 1).copy()
    )


def _partial_sums_per_entry(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sum and count of assigned values for each component (``cell``) of a used centroid."""
    cells = np.arange(codebooks.entries.size).reshape(codebooks.entries.shape)
    totals, counts = np.zeros((2, cells.size), np.int64)
    for batch in batches:
        subvectors = codebooks.cut(batch["vector"])
        assigned_cells = cells[
            np.arange(len(cells)), codebooks.assign(subvectors)[0]
        ].ravel()
        np.add.at(totals, assigned_cells, subvectors.ravel())
        counts += np.bincount(assigned_cells, minlength=cells.size)
    used_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        [used_cells, totals[used_cells], counts[used_cells]],
        ["cell", "total", "members"],
    )


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    schema = "cell bigint, total bigint, members bigint"
    partial_sums = vectors.select("vector").mapInArrow(
        lambda batches: _partial_sums_per_entry(batches, codebooks), schema
    )
    total = F.sum(F.col("total").cast("decimal(28,0)"))
    count = F.sum("members")
    floored_mean = F.call_function("div", total - F.pmod(total, count), count)
    cells, means = partial_sums.groupBy("cell").agg(floored_mean).toArrow().columns
    centroids = codebooks.entries.copy()
    centroids.flat[cells.to_numpy()] = means.to_numpy()
    return Codebooks(centroids)


def fit_codebooks(
    vectors: DataFrame, parts: int = 4, size: int = MAX_ENTRIES, steps: int = 4
) -> Codebooks:
    """Train codebooks on all rows with Lloyd's algorithm, initialised from the vectors with the smallest ids.

    Each iteration assigns every subvector to its nearest centroid (lowest index on ties) and updates each centroid
    to the floored mean of its subvectors. Unused centroids are unchanged. Rows with a null vector or component are
    ignored, and duplicate rows all count. For initialisation, null ids sort last and equal ids are ordered by vector.
    Vectors, including empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
    With fewer than ``size`` rows there is one centroid per row, so an empty table yields none. Raises an error if
    distances could overflow 64 bits.

    Args:
        vectors: Materialised table with ``vec_id`` and an integer array ``vector``; see ``quantize``.
        parts: Number of subvectors per vector, which is also the code length in bytes.
        size: Number of centroids in each codebook.
        steps: Number of iterations. Each iteration scans ``vectors`` once.
    """
    if parts < 1 or not 1 <= size <= MAX_ENTRIES:
        raise ValueError(
            f"There must be a part, and a codebook holds from 1 to {MAX_ENTRIES} entries."
        )
    limit_batch_bytes(vectors.sparkSession)
    valid_vectors = vectors.select("vec_id", "vector").filter(is_whole("vector"))
    codebooks = _init_codebooks(valid_vectors, parts, size)
    for _ in range(steps):
        codebooks = _update_codebooks(valid_vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each row's ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error).

    Drops rows whose ``vector`` is null or contains a null and keeps all others, including duplicates. Does not shuffle.
    """

    def encode(batch: pa.Array) -> pa.Array:
        codes, errors = codebooks.assign(codebooks.cut(batch))
        return pa.StructArray.from_arrays(
            [pa.array(map(bytes, codes), pa.binary()), errors], ["code", "error"]
        )

    limit_batch_bytes(vectors.sparkSession)
    encoded = F.arrow_udf(encode, "code binary, error bigint")("vector")
    return vectors.filter(is_whole("vector")).withColumns(
        {"code": encoded["code"], "error": encoded["error"]}
    )


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per ``label``. Null labels form their own group."""
    materialized = materialize(encoded.drop("label_error"))
    return lookup_join(
        materialized,
        materialize(
            materialized.groupBy("label").agg(F.sum("error").alias("label_error"))
        ),
        ["label"],
    )
