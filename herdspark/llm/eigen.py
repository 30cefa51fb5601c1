"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The factorisation L D L^T of the matrix less a shift has as many negative eigenvalues in D as the matrix has
eigenvalues below the shift. Such counts halve an interval until it holds one eigenvalue; Rayleigh quotient
iteration then finds it, and the interval says which number it has.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues closer together than this share of the largest are found as a group.
CLOSE = 1e-11
PIVOT = (1 + np.sqrt(17)) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are below ``shift``.

    Counted from the blocks of D, of one or two rows, that symmetric pivoting after Bunch and Kaufman
    chooses. A pivot of exactly zero counts as not below.
    """
    a = matrix - shift * np.eye(len(matrix))
    negative = 0

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while len(a):
        column = np.abs(a[1:, 0])
        r = 1 + int(column.argmax()) if len(column) else 0
        size = 1
        if r and abs(a[0, 0]) < PIVOT * column[r - 1]:
            other = np.abs(np.delete(a[r], r)).max()
            if abs(a[0, 0]) * other >= PIVOT * column[r - 1] ** 2:
                pass
            elif abs(a[r, r]) >= PIVOT * other:
                swap(0, r)
            else:
                swap(1, r)
                size = 2
        if size == 2:  # such a block has one eigenvalue on each side of zero
            negative += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            negative += a[0, 0] < 0
            a = a[1:, 1:] - (np.outer(a[1:, 0], a[1:, 0] / a[0, 0]) if a[0, 0] else 0)
    return int(negative)


def solve(matrix: np.ndarray, shift: float, vectors: np.ndarray) -> np.ndarray:
    """One step of inverse iteration; a shift that is an eigenvalue to the last bit is moved a little."""
    nudge = np.finfo(float).eps * np.abs(matrix).max()
    for _ in range(60):
        try:
            found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vectors)
            if np.isfinite(found).all():
                return np.linalg.qr(found)[0]
        except np.linalg.LinAlgError:
            pass
        shift, nudge = shift + nudge, 2 * nudge
    raise ArithmeticError("no finite solution beside the shift")


def rayleigh(matrix: np.ndarray, vector: np.ndarray) -> float:
    return float((vector.T @ matrix @ vector)[0, 0])


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues (all, if there are fewer), falling, and their unit eigenvectors as columns.

    Equal eigenvalues get orthonormal vectors of their common space. The largest component of each vector
    is positive.
    """
    size = len(matrix)
    k = min(k, size)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is further from zero
    if not bound:
        return np.zeros(k), np.eye(size)[:, :k]
    start = np.random.default_rng(0).normal(size=(size, size))
    values, vectors = np.zeros(0), np.zeros((size, 0))
    above = 1.01 * bound  # all eigenvalues found so far are above this, all others below
    while len(values) < k:
        low, high, rest = -1.01 * bound, above, size - len(values)  # ``rest`` eigenvalues are below ``high``
        below = 0  # eigenvalues below ``low``
        while True:
            if rest - below == 1:
                vector = start[:, :1]
                for _ in range(3):  # the only eigenvalue of the interval is the nearest to its middle
                    vector = solve(matrix, (low + high) / 2, vector)
                for _ in range(8):
                    value = rayleigh(matrix, vector)
                    if np.linalg.norm(matrix @ vector - value * vector) <= 4 * np.finfo(float).eps * bound:
                        break
                    vector = solve(matrix, value, vector)
                value = rayleigh(matrix, vector)
                if low <= value < high:
                    found, group = np.array([value]), vector
                    break
            if high - low <= CLOSE * bound:
                group = start[:, : rest - below]
                for _ in range(4):
                    group = solve(matrix, (low + high) / 2, group)
                found, turn = np.linalg.eigh(group.T @ matrix @ group)
                found, group = found[::-1], group @ turn[:, ::-1]
                break
            middle = (low + high) / 2
            count = count_below(matrix, middle)
            if count < rest:
                low, below = middle, count
            else:
                high = middle
        values, vectors, above = np.append(values, found), np.hstack((vectors, group)), low
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    return values[:k], (vectors * signs)[:, :k]
