"""Compute the leading singular vectors of a sparse matrix that is large in both dimensions.

MLlib's SVD keeps one full dimension of the matrix on a single machine. This is a block Krylov method
(Musco and Musco, 2015): a basis over the rows grows by one block per product with the matrix and
its transpose, until it spans the requested vectors. The basis stays a DataFrame throughout.
"""

import logging
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from reviewrank.operators.matrices import (
    SparseMatrix,
    compute_gram_matrix,
    multiply_by_local_matrix,
)
from reviewrank.sources.scratch import stage

log = logging.getLogger(__name__)

# Iteration stops once every requested vector's relative residual is within this tolerance.
_RESIDUAL_TOLERANCE = 0.02

# Fail beyond this basis width, since width-by-width matrices are collected to the driver.
_MAX_WIDTH = 4096

# Squared norms below this fraction of the largest are treated as rounding error.
_EPSILON = 1e-12


def compute_scaled_left_vectors(
    matrix: SparseMatrix,
    transpose: SparseMatrix,
    row_ids: DataFrame,
    n_components: int,
    seed: int,
) -> DataFrame:
    """Return the top ``n_components`` left singular vectors, each divided by its singular value.

    Multiplying the transpose by this tall matrix gives the right singular vectors.
    """
    width = block_size = 2 * n_components
    random_vector = (
        f"transform(sequence(1, {width}), i -> xxhash64({seed}, i, id) / pow(2, 63))"
    )
    basis = row_ids.selectExpr("id", f"{random_vector} AS vector")
    projected, extended_basis = np.zeros((0, 0)), None
    for n_blocks in count(1):
        last_block = basis.selectExpr(
            "id", f"slice(vector, -{block_size}, {block_size}) AS vector"
        )
        image = (
            matrix.times(last_block, first=transpose).toDF("id", "image").hint("merge")
        )
        joined = basis.join(image, "id").selectExpr("id", "vector || image AS vector")
        extended_basis = stage(joined, replaces=extended_basis)
        matrix.release_products()
        gram = compute_gram_matrix(extended_basis, width + block_size)
        projected = np.pad(projected, (0, block_size))
        projected[:, -block_size:] = gram[:width, width:]
        projected[-block_size:, :] = gram[width:, :width]

        to_singular, to_next_block, residual = _rayleigh_ritz(
            gram, projected, n_components
        )
        log.info(
            "With %d blocks the largest relative residual is %.4f", n_blocks, residual
        )
        if residual <= _RESIDUAL_TOLERANCE or not to_next_block.size:
            return multiply_by_local_matrix(extended_basis, to_singular)
        if width + block_size > _MAX_WIDTH:
            raise RuntimeError(
                f"The singular vectors did not converge: residual {residual:.4f}"
            )
        basis = multiply_by_local_matrix(
            extended_basis,
            np.hstack([np.eye(width + block_size, width), to_next_block]),
        )
        block_size = to_next_block.shape[1]
        width += block_size


def _rayleigh_ritz(
    gram: np.ndarray, projected: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Solve the projected eigenproblem for a basis extended by the image of its last block.

    ``gram`` holds the inner products of all those columns, and ``projected`` those of the basis
    with its full image. Returns two transforms of the columns (to the leading left singular vectors
    divided by their singular values, and to the next block) and the largest relative residual.
    """
    width = len(projected)
    block_size = len(gram) - width
    to_orthonormal = _compute_whitening_matrix(gram[:width, :width])
    eigvals, eigvecs = np.linalg.eigh(to_orthonormal.T @ projected @ to_orthonormal)
    top_indices = np.flatnonzero(eigvals > _EPSILON * eigvals.max(initial=0))[
        -n_components:
    ]
    eigvals = eigvals[top_indices]
    eigvecs = to_orthonormal @ eigvecs[:, top_indices]
    to_singular = np.pad(
        eigvecs / np.sqrt(eigvals), ((0, block_size), (0, n_components - len(eigvals)))
    )

    projection_coeffs = to_orthonormal @ (to_orthonormal.T @ gram[:width, width:])
    to_complement = np.vstack([-projection_coeffs, np.eye(block_size)])
    complement_gram = to_complement.T @ gram @ to_complement
    last_block_coeffs = eigvecs[-block_size:]
    residuals = (
        np.sqrt(
            np.abs(
                np.sum(
                    last_block_coeffs * (complement_gram @ last_block_coeffs), axis=0
                )
            )
        )
        / eigvals
    )
    to_next_block = to_complement @ _compute_whitening_matrix(
        complement_gram, scale=gram.diagonal()[width:].max()
    )
    return to_singular, to_next_block, residuals.max(initial=0)


def _compute_whitening_matrix(
    gram: np.ndarray, scale: float | None = None
) -> np.ndarray:
    """Return the orthonormalizing transform for a Gram matrix, dropping dependent directions."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_independent = eigvals > _EPSILON * (eigvals.max() if scale is None else scale)
    return eigvecs[:, is_independent] / np.sqrt(eigvals[is_independent])
