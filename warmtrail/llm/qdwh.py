"""Eigendecomposition of a covariance matrix using spectral divide and conquer.

See Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the
Symmetric Eigenvalue Decomposition and the SVD" (2013).
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps

# A shift fails only if it nearly equals an eigenvalue, which is unlikely to recur on random retries.
_MAX_SHIFTS = 32


def compute_top_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues of a symmetric matrix and their unit eigenvectors.

    Eigenvalues are in descending order. Eigenvectors are columns, with signs chosen so that each
    one's largest-magnitude entry is positive.
    """
    tol = 16 * _EPSILON * np.linalg.norm(matrix)
    vectors = _compute_leading_eigenvectors(matrix, k, tol, np.random.default_rng(0))
    values = np.einsum("ik,ik->k", vectors, matrix @ vectors)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]


def compute_polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. The factor has the same
    eigenvectors as the input, with each eigenvalue replaced by its sign. ``bound`` is a lower bound
    on the singular values and converges from machine epsilon to 1 in six iterations.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    bound = _EPSILON
    while 1 - bound > 4 * _EPSILON:
        gamma = np.cbrt(4 * (1 - bound**2) / bound**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(8 - 4 * gamma + 8 * (2 - bound**2) / (bound**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        factor = (factor + factor.T) / 2
        bound = bound * (a + b * bound**2) / (1 + c * bound**2)
    return factor


def _compute_leading_eigenvectors(
    matrix: np.ndarray, k: int, tol: float, rng: np.random.Generator
) -> np.ndarray:
    """Compute the top ``k`` eigenvectors recursively, skipping subspaces that contain none."""
    size = len(matrix)
    centred = (matrix + matrix.T) / 2 - np.trace(matrix) / size * np.eye(size)
    if k <= 0 or np.linalg.norm(centred) <= tol:
        return np.eye(size)[:, : max(k, 0)]
    blocks = []
    for basis in _split_spectrum(centred, tol, rng):
        blocks.append(
            basis
            @ _compute_leading_eigenvectors(basis.T @ centred @ basis, k, tol, rng)
        )
        k -= basis.shape[1]
    return np.hstack(blocks)


def _split_spectrum(
    centred: np.ndarray, tol: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return bases for the invariant subspaces with eigenvalues above and below a shift.

    The shift is chosen near the mean eigenvalue, which is zero for ``centred``.
    """
    size, shift = len(centred), 0.0
    for _ in range(_MAX_SHIFTS):
        projector = (
            compute_polar_factor(centred - shift * np.eye(size)) + np.eye(size)
        ) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis, _ = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            )
            basis, _ = np.linalg.qr(projector @ initial_basis, mode="complete")
            upper_basis = basis[:, :rank]
            lower_basis = basis[:, rank:]
            if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tol:
                return upper_basis, lower_basis
        shift = rng.uniform(-1, 1) * np.linalg.norm(centred) / size
    raise ArithmeticError(f"none of {_MAX_SHIFTS} shifts divided the spectrum")
