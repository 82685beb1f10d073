"""Symmetric eigendecomposition by spectral divide and conquer.

Based on Nakatsukasa and Higham, "Stable and efficient spectral divide and conquer algorithms for the symmetric
eigenvalue decomposition and the SVD" (2013). The polar factor of ``A - shift * I`` has eigenvalue 1 for each eigenvalue
of A above the shift and -1 for each one below it, which gives the projector onto an invariant subspace. That subspace
and its complement are then split recursively.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)
# Up to this weight, a step is sufficiently well-conditioned for Cholesky, which is cheaper than QR.
_CHOLESKY_WEIGHT = 100
_MAX_SHIFT_ATTEMPTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    ``sigma_min`` is a lower bound on the scaled singular values. It converges from machine epsilon to 1 in six steps.
    """
    size, identity = len(matrix), np.eye(len(matrix))
    factor = matrix / np.linalg.norm(matrix)
    sigma_min = EPSILON
    while 1 - sigma_min > 10 * EPSILON:
        a, b, c = _halley_weights(sigma_min)
        if c > _CHOLESKY_WEIGHT:
            q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, identity])).Q
            damped = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            lower = np.linalg.cholesky(identity + c * factor.T @ factor)
            damped = np.linalg.solve(lower.T, np.linalg.solve(lower, factor.T)).T
        factor = b / c * factor + (a - b / c) * damped
        sigma_min *= (a + b * sigma_min**2) / (1 + c * sigma_min**2)
    return factor


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    tolerance = 10 * np.sqrt(size) * EPSILON * np.linalg.norm(matrix / scale)
    rng = np.random.default_rng(0)
    values = []
    bases = []
    stack = [(matrix / scale, np.eye(size))]
    while stack:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            values.extend(np.diag(block) * scale)
            bases.append(basis)
        else:
            stack += [
                (q.T @ block @ q, basis @ q)
                for q in _split_spectrum(block, tolerance, rng)
            ]
    order = np.argsort(np.negative(values), kind="stable")
    vectors = np.hstack(bases)[:, order]
    return np.array(values)[order], vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(size)]
    )


def _halley_weights(sigma_min: float) -> tuple[float, float, float]:
    """Compute the weights for which the step x (a + b x^2) / (1 + c x^2) maps all of [sigma_min, 1] closest to 1."""
    gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
    root = np.sqrt(1 + gamma)
    a = root + np.sqrt(2 - gamma + 2 * (2 - sigma_min**2) / (sigma_min**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of two complementary invariant subspaces, skipping shifts that hit an eigenvalue."""
    size, identity = len(block), np.eye(len(block))
    for shift in _candidate_shifts(block, rng):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            approx_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ approx_basis, mode="complete").Q, [rank]
            )
            if np.linalg.norm(lower_basis.T @ block @ upper_basis) <= tolerance:
                return upper_basis, lower_basis
    raise np.linalg.LinAlgError("No shift splits the spectrum.")


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, which tends to bisect the spectrum, then random shifts within the spectral range."""
    yield np.median(np.diag(block))
    mean = np.trace(block) / len(block)
    spread = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + spread * rng.uniform(-0.5, 0.5, _MAX_SHIFT_ATTEMPTS)
