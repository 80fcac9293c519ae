"""Exact integer matrix multiplication using floating-point BLAS (based on Ozaki et al., 2012).

A double represents every integer up to 2**53 exactly. If the absolute values of a dot product's terms sum to less
than that, no rounding occurs, regardless of summation order. Larger integers are split into *limbs* small enough
to satisfy this bound.
"""

import numpy as np

EXACT_BITS = 53


def limb_bits(num_terms: int) -> int:
    """Return the maximum bits per limb that keeps a dot product of ``num_terms`` terms below 2**53."""
    return (EXACT_BITS - (num_terms - 1).bit_length()) // 2


def split_limbs(matrix: np.ndarray) -> np.ndarray:
    """Split an integer matrix into a stack of float limb matrices, least significant first, preserving signs.

    Only as many limbs as the largest magnitude requires are produced, so small integers need a single multiplication.
    """
    bits = limb_bits(matrix.shape[1])
    signs = np.sign(matrix).astype(np.float64)
    magnitudes = np.abs(matrix.astype(np.int64)).view(np.uint64)
    shifts = range(0, int(magnitudes.max(initial=1)).bit_length(), bits)
    return np.stack(
        [signs * ((magnitudes >> shift) & (2**bits - 1)) for shift in shifts]
    )


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise dot products between the rows of two matrices, both in ``split_limbs`` form.

    Partial products are recombined modulo 2**64, so every result that fits in 64 bits is exact.
    """
    bits = limb_bits(left.shape[2])
    products = (left[0] @ right[0].T).astype(np.int64)
    for i, j in np.ndindex(len(left), len(right)):
        if i or j:
            products += (left[i] @ right[j].T).astype(np.int64) << bits * (i + j)
    return products
