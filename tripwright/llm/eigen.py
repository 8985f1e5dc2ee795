"""Leading eigenpairs of a symmetric matrix.

The matrix becomes tridiagonal by Householder reflections. Sturm counts, the
number of eigenvalues below a point, then halve an interval around each
eigenvalue until it cannot shrink. Inverse iteration gives the vectors; those
of close eigenvalues are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

SAME_CLUSTER = 1e-3
INVERSE_STEPS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal, and the reflections that lead from ``matrix`` to them."""
    work = np.array(matrix, np.float64)
    mirrors = []
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        mirrors.append(mirror)
        rest = work[k + 1 :, k + 1 :]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        work[k + 1 :, k] -= 2 * (mirror @ work[k + 1 :, k]) * mirror
    return np.diag(work).copy(), np.diag(work, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    count = np.zeros(len(points), np.int64)
    pivot = np.ones(len(points))
    for value, link in zip(diagonal, np.r_[0, beside]):
        pivot = value - points - link * link / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues of a tridiagonal matrix, falling."""
    radius = np.abs(np.r_[beside, 0]) + np.abs(np.r_[0, beside])
    low = np.full(wanted, (diagonal - radius).min())
    high = np.full(wanted, (diagonal + radius).max())
    below = len(diagonal) - 1 - np.arange(wanted)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= np.finfo(float).eps * np.abs(middle))):
            return middle
        right = count_below(diagonal, beside, middle) <= below
        low, high = np.where(right, middle, low), np.where(right, high, middle)


def _solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = side for each shift, by elimination that swaps rows where needed."""
    size = len(diagonal)
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    upper = np.zeros((3, size, len(shifts)))
    sides = sides.copy()
    row = [diagonal[0] - shifts, np.full(len(shifts), beside[0] if size > 1 else 0.0), np.zeros(len(shifts))]
    for k in range(size - 1):
        after = beside[k + 1] if k + 2 < size else 0.0
        below = [np.full(len(shifts), beside[k]), diagonal[k + 1] - shifts, np.full(len(shifts), after)]
        swap = np.abs(below[0]) > np.abs(row[0])
        top = [np.where(swap, b, r) for b, r in zip(below, row)]
        other = [np.where(swap, r, b) for b, r in zip(below, row)]
        first, second = np.where(swap, sides[k + 1], sides[k]), np.where(swap, sides[k], sides[k + 1])
        top[0] = np.where(np.abs(top[0]) < tiny, tiny, top[0])
        factor = other[0] / top[0]
        upper[:, k] = top
        sides[k], sides[k + 1] = first, second - factor * first
        row = [other[1] - factor * top[1], other[2] - factor * top[2], np.zeros(len(shifts))]
    upper[0, -1] = np.where(np.abs(row[0]) < tiny, tiny, row[0])
    for k in range(size - 1, -1, -1):
        known = sum(upper[j, k] * sides[k + j] for j in (1, 2) if k + j < size)
        sides[k] = (sides[k] - known) / upper[0, k]
    return sides


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size = len(matrix)
    wanted = min(wanted, size)
    if not wanted:
        return np.empty(0), np.empty((size, 0))
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, wanted)
    close = SAME_CLUSTER * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    starts = [0]
    for k in range(1, wanted):
        starts.append(starts[-1] if values[k - 1] - values[k] <= close else k)
    vectors = np.random.default_rng(0).standard_normal((size, wanted))
    for _ in range(INVERSE_STEPS):
        vectors = _solve_shifted(diagonal, beside, values, vectors / np.abs(vectors).max(axis=0))
        vectors /= np.abs(vectors).max(axis=0)
        for k in range(wanted):
            own = vectors[:, k]
            others = vectors[:, starts[k] : k]
            for _ in range(2):
                own = own - others @ (others.T @ own)
            vectors[:, k] = own / np.linalg.norm(own)
    for k in range(len(mirrors) - 1, -1, -1):
        part = vectors[k + 1 :]
        part -= 2 * np.outer(mirrors[k], mirrors[k] @ part)
    return values, vectors
