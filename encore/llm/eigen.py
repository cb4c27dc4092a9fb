"""Leading eigenpairs of a symmetric matrix.

Reflections turn the matrix into a tridiagonal one with the same eigenvalues. How many of those lie below a number
can be read off the signs of one recurrence, so each wanted eigenvalue is found by halving an interval. Inverse
iteration then gives its eigenvector; vectors of eigenvalues that lie close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues nearer than this share of the matrix's norm form a cluster.
CLUSTER = 1e-3
EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, side diagonal, q), where q.T @ a @ q has these diagonals and q is orthogonal."""
    a = np.array(a, dtype=float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if not length:
            continue
        v /= length
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        column = a[k + 1 :, k] - 2 * v * (v @ a[k + 1 :, k])
        a[k + 1 :, k] = a[k, k + 1 :] = column
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, x: float) -> int:
    """Eigenvalues of a tridiagonal matrix below ``x``: the negative pivots of the matrix less x."""
    below, pivot = 0, 1.0
    least = EPS * ((np.abs(diagonal).max() + np.abs(side).max(initial=0.0)) or 1.0)
    for d, e in zip(diagonal, np.r_[0.0, side]):
        pivot = d - x - e * e / pivot
        if abs(pivot) < least:
            pivot = -least
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues of a tridiagonal matrix, falling, to the last bits."""
    n = len(diagonal)
    reach = np.abs(np.r_[0.0, side]) + np.abs(np.r_[side, 0.0])
    lowest, highest = (diagonal - reach).min(), (diagonal + reach).max()
    found = []
    for rank in range(1, min(count, n) + 1):
        low, high = lowest, found[-1] if found else highest + EPS * abs(highest)
        while True:
            middle = (low + high) / 2
            if not low < middle < high:
                break
            if n - count_below(diagonal, side, middle) >= rank:
                low = middle
            else:
                high = middle
        found.append(low)
    return np.array(found)


def _solve(diagonal: np.ndarray, side: np.ndarray, x: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (tridiagonal - x) y = b by elimination with row exchanges."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # each row's entries from the diagonal on
    rows[:, 0] = diagonal - x
    rows[:-1, 1] = side
    y = b.copy()
    for k in range(n - 1):
        below = np.array([side[k], rows[k + 1, 0], rows[k + 1, 1]])
        if abs(below[0]) > abs(rows[k, 0]):
            rows[k], below = below, rows[k].copy()
            y[k], y[k + 1] = y[k + 1], y[k]
        if abs(rows[k, 0]) < least:
            rows[k, 0] = least
        factor = below[0] / rows[k, 0]
        rows[k + 1] = [below[1] - factor * rows[k, 1], below[2] - factor * rows[k, 2], 0.0]
        y[k + 1] -= factor * y[k]
    if abs(rows[-1, 0]) < least:
        rows[-1, 0] = least
    for k in range(n - 1, -1, -1):
        later = y[k + 1 : k + 3]
        y[k] = (y[k] - rows[k, 1 : 1 + len(later)] @ later) / rows[k, 0]
    return y


def leading_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    diagonal, side, q = tridiagonal(a)
    values = leading_values(diagonal, side, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0)
    least = EPS * (norm or 1.0)
    start = np.random.default_rng(7)
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        first = i
        while first and values[first - 1] - values[first] <= CLUSTER * norm:
            first -= 1
        near = np.array(vectors[first:i]).reshape(i - first, len(diagonal))
        v = start.normal(size=len(diagonal))
        for _ in range(5):
            for _ in range(2):  # once more, for what rounding leaves
                v -= near.T @ (near @ v)
            v = _solve(diagonal, side, value, v / np.linalg.norm(v), least)
            v /= np.linalg.norm(v)
        for _ in range(2):
            v -= near.T @ (near @ v)
        vectors.append(v / np.linalg.norm(v))
    return values, q @ np.array(vectors).reshape(len(values), len(diagonal)).T
