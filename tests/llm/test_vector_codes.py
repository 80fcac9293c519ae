"""Tests for exact matrix products and product quantization against Python's arbitrary-precision integers."""

import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tests.plans import get_shuffles
from tillcast.llm.limbs import exact_products, split_limbs
from tillcast.llm.vector_codes import encode_vectors, fit_codebooks, with_label_error
from tillcast.llm.vectors import quantize

VECTOR_COLUMNS = "vec_id bigint, vector array<bigint>"


def reference_pq_codes(
    vectors: list[list[int]],
    num_subspaces: int,
    codebook_size: int,
    num_iterations: int,
) -> tuple[list, list[tuple[bytes, int]]]:
    """Return the codebooks and each vector's (code, squared error). Vectors must be sorted by ascending id."""

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    width = len(vectors[0]) // num_subspaces
    codebooks = []
    matches = []
    for subspace in range(num_subspaces):
        subvectors = [
            vector[subspace * width : (subspace + 1) * width] for vector in vectors
        ]
        codebook = subvectors[:codebook_size]
        for _ in range(num_iterations):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == index
                ]
                for index in range(len(codebook))
            ]
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        matches.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*matches)
    ]


@settings(deadline=None)
@given(
    seed=st.integers(0, 999),
    width=st.integers(1, 70),
    bits=st.integers(0, 56),
    extreme=st.booleans(),
)
def test_products_are_exact_up_to_64_bits(seed, width, bits, extreme):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(
            2**num_bits - 1 if extreme else -(2**num_bits),
            2**num_bits,
            (num_rows, width),
        )
        for num_bits, num_rows in ((bits, 5), (56 - bits, 7))
    )
    expected = left.astype(object) @ right.astype(object).T
    assert (
        exact_products(split_limbs(left), split_limbs(right)).tolist()
        == expected.tolist()
    )


def test_limbs_avoid_float64_precision_loss():
    row = np.array([[2**31 - 1, 2**30 + 1]])
    exact = (2**31 - 1) ** 2 + (2**30 + 1) ** 2
    assert (
        int((row @ row.T.astype(float)).item())
        != exact
        == exact_products(*[split_limbs(row)] * 2).item()
    )
    assert len(split_limbs(row)) == 2 and len(split_limbs(row >> 10)) == 1


@pytest.mark.parametrize(
    ("offset", "spread"), [(0, 2), (2**28, 6)], ids=["ties", "beyond doubles"]
)
def test_codes_match_reference_lloyd_iterations(spark, offset, spread):
    matrix = np.random.default_rng(0).integers(
        -spread, spread, (300, 6)
    ) + offset * np.array([1, -1] * 3)
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(
        list(enumerate(matrix.tolist(), -40))[::-1], VECTOR_COLUMNS
    )
    expected_codebooks, expected_codes = reference_pq_codes(matrix.tolist(), 2, 20, 3)
    codebooks = fit_codebooks(df, parts=2, size=20, steps=3)
    assert codebooks.entries.tolist() == expected_codebooks
    assert (
        codebooks.sha256()
        == sha256(",".join(map(str, np.ravel(expected_codebooks))).encode()).hexdigest()
    )

    encoded_df = encode_vectors(df, codebooks)
    assert not get_shuffles(encoded_df)
    rows = sorted(
        encoded_df.withColumn("decoded", codebooks.decode(F.col("code"))).collect()
    )
    assert [(row.code, row.error) for row in rows] == expected_codes
    assert all(
        row.error
        == sum((x - y) ** 2 for x, y in zip(row.vector, row.decoded, strict=True))
        for row in rows
    )


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (0, 7, [0.5, -0.001, 2.0]),
        (1, None, [1.0]),
        (1, None, [1.0]),
        (2, 7, []),
        (None, None, [-3.0, 0.25]),
    ]
    invalid_rows = [
        (-1, 7, None),
        (-2, 7, [1.0, None]),
        (-3, 7, [math.nan]),
        (-4, None, [1.0, -math.inf]),
    ]
    df = spark.createDataFrame(
        invalid_rows + valid_rows, "vec_id int, label int, embedding array<float>"
    )
    df = with_conflicting_columns(
        df.withColumn("vector", quantize("embedding", 4)),
        "code",
        "error",
        "label_error",
    )
    vectors = [[2, -1, 8, 0], [4, 0, 0, 0], [4, 0, 0, 0], [0, 0, 0, 0], [-12, 1, 0, 0]]
    assert (
        fit_codebooks(df, parts=2, steps=1).entries.tolist()
        == reference_pq_codes(vectors, 2, 256, 1)[0]
    )

    codes = reference_pq_codes(vectors, 2, 2, 4)[1]
    error_by_label = {
        label: sum(code[1] for row, code in zip(valid_rows, codes) if row[1] == label)
        for label in (7, None)
    }
    encoded_df = with_label_error(
        encode_vectors(df, fit_codebooks(df, parts=2, size=2))
    )
    expected = [
        (vec_id, *code, error_by_label[label], "mine")
        for (vec_id, label, _), code in zip(valid_rows, codes)
    ]
    assert_rows_equal(
        encoded_df.select("vec_id", "code", "error", "label_error", "count"), expected
    )
    invalid_df = df.filter("vec_id < 0")
    assert (
        with_label_error(
            encode_vectors(invalid_df, fit_codebooks(invalid_df))
        ).collect()
        == []
    )


def test_raises_when_distances_overflow_64_bits(spark):
    with pytest.raises(Exception, match="64 bits"):
        fit_codebooks(
            spark.createDataFrame([(1, [2**40]), (2, [-(2**40)])], VECTOR_COLUMNS),
            size=1,
        )
