"""Singular values and right singular vectors of a small matrix through its bidiagonal form.

Householder reflections make the matrix bidiagonal.  The quotient-difference
algorithm with shifts (dqds) then finds all singular values without ever
squaring small ones away, and a twisted factorisation of each shifted
tridiagonal gives the vector that belongs to a value.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector ``u`` such that ``x - 2 u (u . x)`` is zero behind its first entry."""
    if len(x) < 2 or not x[1:].any():
        return None
    u = x / np.abs(x).max()
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u / np.linalg.norm(u)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and orthogonal ``v`` with ``matrix = u @ bidiagonal @ v.T`` for a square matrix."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    v = np.eye(n)
    for k in range(n):
        left = _reflector(a[k:, k])
        if left is not None:
            a[k:, k:] -= 2 * np.outer(left, left @ a[k:, k:])
        right = _reflector(a[k, k + 1 :])
        if right is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ right, right)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ right, right)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One quotient-difference step; the third result holds the inner differences."""
    d = q[0] - shift
    new_q, new_e, inner = [], [], [d]
    for i, step in enumerate(e):
        top = d + step
        if top > 0:
            ratio = q[i + 1] / top
            new_e.append(step * ratio)
            d = d * ratio - shift
        else:  # the matrix falls apart here
            new_e.append(0.0)
            d = q[i + 1] - shift
        new_q.append(top)
        inner.append(d)
    new_q.append(d)
    return new_q, new_e, inner


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first.

    Steps without a shift alternate with shifted ones.  The inner differences of
    the former are the inverse diagonal of the inverse, so the reciprocal of the
    sum of their reciprocals never exceeds the smallest eigenvalue.  With that as
    the shift, no step fails.
    """
    scale = float(max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)))
    if scale == 0:
        return np.zeros(len(diagonal))
    q, e = ((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist()
    found, moved = [], 0.0
    while q:
        while e and e[-1] > _EPS**2 * (moved + q[-1]) and e[-1] > np.finfo(float).tiny:
            q, e, inner = _pass(q, e, 0.0)
            if min(inner) > 0:
                shift = (1 - 8 * len(q) * _EPS) / sum(1 / d for d in inner)
                shifted = _pass(q, e, shift)
                if min(shifted[2]) >= 0:
                    q, e, _ = shifted
                    moved += shift
        found.append(moved + max(q.pop(), 0.0))
        if e:
            e.pop()
    return np.sort(found)[::-1] * scale**2


def _twisted(main: np.ndarray, side: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of a tridiagonal less ``value`` from the top and from the bottom, and the pivot where they meet at each row."""
    n, least = len(main), _EPS * max(np.abs(main).max(), np.abs(side).max(initial=0)) * _EPS
    shifted = main - value
    down, up = shifted.copy(), shifted.copy()
    for i in range(1, n):
        down[i - 1] = down[i - 1] or least
        down[i] -= side[i - 1] ** 2 / down[i - 1]
    for i in range(n - 2, -1, -1):
        up[i + 1] = up[i + 1] or least
        up[i] -= side[i] ** 2 / up[i + 1]
    return side / down[:-1], side / up[1:], down + up - shifted


def tridiagonal_vectors(main: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors, as columns, for the eigenvalues ``values`` of a symmetric tridiagonal matrix.

    Each vector starts at the row with the smallest meeting pivot.  Where values
    nearly coincide, that may give an earlier vector again; then the next row is tried.
    """
    n, found = len(main), []
    for value in values:
        below, above, pivots = _twisted(main, side, value)
        best, left = None, 0.0
        for k in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(n)
            z[k] = 1.0
            for i in range(k - 1, -1, -1):
                z[i] = -below[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -above[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in found:
                    z -= other * (other @ z)
            norm = float(np.linalg.norm(z))
            if norm > left:
                best, left = z / norm, norm
            if left > 0.5:
                break
        found.append(best / np.linalg.norm(best))
    return np.array(found).reshape(len(found), n).T


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, and right singular vectors of the first ``most`` that are not zero."""
    diagonal, above, v = bidiagonalise(matrix)
    squares = squared_singular_values(diagonal, above)
    rank = int((squares > squares.max(initial=0) * (len(squares) * _EPS) ** 2 * 100).sum())
    main = diagonal**2
    main[1:] += above**2
    return squares, v @ tridiagonal_vectors(main, diagonal[:-1] * above, squares[: min(most, rank)])
