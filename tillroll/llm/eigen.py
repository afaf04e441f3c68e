"""The leading eigenvalues and eigenvectors of a symmetric matrix that fits one machine.

The matrix is reduced to three diagonals by Householder reflections. Counting
sign changes of its Sturm sequence tells how many eigenvalues lie below a
number, which bisection turns into the eigenvalues. Inverse iteration gives the
vectors; those of close eigenvalues are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix's size form a cluster.
CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal, the diagonal beside it, and the unit vectors of the reflections."""
    a, mirrors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        v[0] += np.copysign(size, v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each of ``bounds``."""
    tiny = np.finfo(float).tiny / EPSILON
    count, q = np.zeros(len(bounds), int), np.ones(len(bounds))
    for d, e in zip(diagonal, np.r_[0.0, beside], strict=True):
        q = d - bounds - e * e / q
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def largest_values(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each to the last bits that bisection can tell apart."""
    n = len(diagonal)
    reach = np.abs(np.r_[0.0, beside]) + np.abs(np.r_[beside, 0.0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += EPSILON * np.abs(high) + np.finfo(float).tiny
    wanted = n - np.arange(k)  # so many eigenvalues lie below anything above the one sought
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    n = len(matrix)
    k = min(k, n)
    if not k:
        return np.empty(0), np.empty((0, n))
    scale = float(np.abs(matrix).max()) or 1.0
    diagonal, beside, mirrors = tridiagonal(matrix / scale)
    values = largest_values(diagonal, beside, k)
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    size = max(1.0, np.abs(whole).sum(axis=0).max())
    vectors, start = np.zeros((k, n)), np.random.default_rng(1)
    for i, value in enumerate(values):
        # A shift slightly beside the eigenvalue, another for each of a cluster, keeps the equations solvable.
        shifted = whole - (value + (i + 1) * 4 * EPSILON * size) * np.eye(n)
        cluster = vectors[:i][np.abs(values[:i] - value) < CLOSE * size]
        v = start.normal(size=n)
        for _ in range(6):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v -= cluster.T @ (cluster @ v)
            v /= np.linalg.norm(v)
        vectors[i] = v
    for at in range(len(mirrors) - 1, -1, -1):
        v = mirrors[at]
        vectors[:, at + 1 :] -= 2 * np.outer(vectors[:, at + 1 :] @ v, v)
    return np.einsum("ki,ij,kj->k", vectors, matrix, vectors), vectors
