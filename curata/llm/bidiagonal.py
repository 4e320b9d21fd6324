"""Singular values and right singular vectors of a triangular matrix, accurate even where values are small.

Householder reflections make the matrix bidiagonal; the shifted differential
qd algorithm finds its singular values; twisted factorisations of the shifted
tridiagonal matrix give each singular vector from its value alone.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit vector ``u`` such that ``x - 2 u (u x)`` has only a first entry."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size else None


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``b``, and orthogonal ``v``, where ``r = u b v'`` for some orthogonal ``u``."""
    b, n = r.astype(float).copy(), len(r)
    v = np.eye(n)
    for k in range(n):
        if (u := reflector(b[k:, k])) is not None:
            b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < n - 1 and (u := reflector(b[k, k + 1:])) is not None:
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first.

    Works on the squares ``q`` and ``e`` of the entries. Each sweep subtracts a
    shift below the smallest value left, so that all numbers stay positive and
    no value loses digits; a shift that proves too large is halved.
    """
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0)) or 1.0
    q, e = ((x / scale) ** 2 for x in (diagonal, upper))
    q, e = q.tolist(), e.tolist()
    found, pending = [], [(q, e, 0.0)]
    while pending:
        q, e, moved = pending.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (moved + min(q[i], q[i + 1])) or e[i] < TINY), None)
            if cut is not None:
                pending.append((q[:cut + 1], e[:cut], moved))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
                continue
            new_q, new_e, d, least = [], [], q[0] - shift, q[0] - shift
            for i, step in enumerate(e):
                if d < 0:
                    break
                new_q.append(d + step)
                ratio = q[i + 1] / new_q[-1]
                new_e.append(step * ratio)
                d = d * ratio - shift
                least = min(least, d)
            if least < 0:
                shift = shift / 4 if shift > EPS * (moved + TINY) else 0.0
                continue
            q, e, moved = [*new_q, d], new_e, moved + shift
            # Gershgorin's bound for the last rows and the smallest d both lie near the smallest value.
            shift = max(0.0, min(least, q[-1]) - (e[-1] * q[-1]) ** 0.5) if least > 0 else 0.0
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1] * scale ** 2


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``b'b - value`` from the top and from the bottom, and the remainder at each possible twist."""
    n = len(diagonal)
    q, off = diagonal ** 2, diagonal[:-1] * upper  # entries of b'b
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    small = TINY + EPS * EPS * (q.max(initial=0) + value)
    s, p = np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + q[i]
        pivot = pivot if abs(pivot) > small else small
        down[i] = off[i] / pivot
        s[i + 1] = upper[i] ** 2 * s[i] / pivot - value
    for i in range(n - 2, -1, -1):
        pivot = upper[i] ** 2 + p[i + 1]
        pivot = pivot if abs(pivot) > small else small
        up[i] = off[i] / pivot
        p[i] = (p[i + 1] * q[i] / pivot if upper[i] else q[i]) - value
    return down, up, s + p + value


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors for falling squared singular ``values``, as columns.

    Values that nearly agree share a plane of vectors. Each of them takes the
    twist that leaves most after the vectors already found are removed.
    """
    n = len(diagonal)
    out = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        first = j
        while first and values[first - 1] - value <= 1e-4 * values[first - 1]:
            first -= 1
        near = out[:, first:j]
        down, up, left = twisted_vectors(diagonal, upper, value)
        best = 0.0
        for twist in np.argsort(np.abs(left), kind="stable"):
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            if (size := np.linalg.norm(z)) > best:
                best, out[:, j] = size, z / size
            if best > 0.5:
                break
    return out
