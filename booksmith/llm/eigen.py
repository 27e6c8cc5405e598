"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is made tridiagonal by Householder reflections. Counting sign changes in its Sturm sequence
tells how many eigenvalues lie under a number, so bisection finds each eigenvalue on its own; inverse
iteration then gives its vector.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal matrix Q for which `matrix` = Q T Q'."""
    work, size = np.array(matrix, dtype=float), len(matrix)
    turned = np.eye(size)
    for k in range(size - 2):
        column = work[k + 1:, k].copy()
        if not column[1:].any():
            continue
        # Opposite signs, so that the subtraction loses no digits.
        reached = -np.copysign(np.linalg.norm(column), column[0])
        column[0] -= reached
        column /= np.linalg.norm(column)
        rest = work[k + 1:, k + 1:]
        image = rest @ column
        image -= (column @ image) * column
        rest -= 2 * (np.outer(column, image) + np.outer(image, column))
        work[k + 1, k], work[k + 2:, k] = reached, 0
        turned[:, k + 1:] -= 2 * np.outer(turned[:, k + 1:] @ column, column)
    return np.diag(work).copy(), np.diag(work, -1).copy(), turned


def eigenvalues_under(limits: np.ndarray, diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """For each limit, how many eigenvalues of the tridiagonal matrix are less than it."""
    squares = np.concatenate(([0.0], beside ** 2))
    pivot, under = np.ones(len(limits)), np.zeros(len(limits), dtype=np.int64)
    least = max(_TINY, squares.max(initial=0.0) * _TINY / _EPS)
    for entry, square in zip(diagonal, squares, strict=True):
        pivot = entry - limits - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        under += pivot < 0
    return under


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues of a tridiagonal matrix, falling, by bisection down to neighbouring numbers."""
    reach = np.abs(np.concatenate(([0.0], beside))) + np.abs(np.concatenate((beside, [0.0])))
    wanted = len(diagonal) - 1 - np.arange(count)
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    margin = _EPS * max(np.abs(low).max(initial=0), np.abs(high).max(initial=0)) * len(diagonal) + _TINY
    low, high = low - margin, high + margin
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= margin * 1e-6)).all():
            return middle
        above = eigenvalues_under(middle, diagonal, beside) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves a tridiagonal system with row exchanges; a vanishing pivot counts as `least`."""
    size = len(diagonal)
    rows = [[diagonal[0], beside[0] if size > 1 else 0.0, 0.0]]
    right = right.copy()
    for i in range(1, size):
        lower, upper = rows[i - 1], [beside[i - 1], diagonal[i], beside[i] if i < size - 1 else 0.0]
        if abs(upper[0]) > abs(lower[0]):
            lower, upper = upper, lower
            right[i - 1], right[i] = right[i], right[i - 1]
        if abs(lower[0]) < least:
            lower = [least, *lower[1:]]
        factor = upper[0] / lower[0]
        rows[i - 1] = lower
        rows.append([upper[1] - factor * lower[1], upper[2] - factor * lower[2], 0.0])
        right[i] -= factor * right[i - 1]
    if abs(rows[-1][0]) < least:
        rows[-1][0] = least
    found = np.zeros(size + 2)
    for i in range(size - 1, -1, -1):
        found[i] = (right[i] - rows[i][1] * found[i + 1] - rows[i][2] * found[i + 2]) / rows[i][0]
    return found[:size]


def leading_eigenpairs(matrix: np.ndarray, count: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are made orthogonal to each other at every step, since
    inverse iteration alone would find the same one again.
    """
    count = min(count, len(matrix))
    if not count or not matrix.any():
        return np.zeros(count), np.eye(len(matrix), count)
    diagonal, beside, turned = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    scale = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), _TINY)
    random, vectors, cluster = np.random.default_rng(seed), np.zeros((len(matrix), count)), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            cluster = k
        vector = random.normal(size=len(matrix))
        for _ in range(5):
            vector = _solve(diagonal - value, beside, vector / np.abs(vector).max(), _EPS * scale)
            for _ in range(2):
                vector -= vectors[:, cluster:k] @ (vectors[:, cluster:k].T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    return values, turned @ vectors
