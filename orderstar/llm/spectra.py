"""Eigendecompositions that grow by rank-one updates.

A spectrum holds the eigenvalues and eigenvectors of the scatter of some rows about their mean.
Adding a row, or another spectrum, changes the scatter by one or more symmetric rank-one terms.
Each term moves the eigenvalues to the roots of a secular equation, one between each pair of
neighbouring old ones, and turns the eigenvectors by a matrix known from these roots.
Directions that a term does not touch, and all but one of equal eigenvalues, are deflated: they
keep their place and leave the equation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
MOST_STEPS = 80


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``gaps[i, j]``: pole i less root j of 1 + sum(weights / (poles - x)) = 0.

    Poles ascend and weights are positive, so root j lies between poles j and j + 1, the last
    one within the sum of all weights above the last pole.  Each root is found as a distance from
    its nearer pole, which keeps small gaps exact.  A step fits one simple pole at either end of
    the interval; where that leaves the bracket, the bracket is halved.
    """
    k = len(poles)
    at = np.arange(k)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    width = ends - poles
    middle = 1 + (weights[:, None] / ((poles[:, None] - poles) - width / 2)).sum(axis=0)
    from_right = (middle < 0) & (at < k - 1)
    shifted = poles[:, None] - np.where(from_right, ends, poles)
    low = np.where(from_right, -width / 2, np.where(middle < 0, width / 2, 0))
    high = np.where(from_right, 0, np.where(middle < 0, width, width / 2))
    step = (low + high) / 2
    below = at[:, None] <= at
    right = np.where(from_right, 0, width)
    for _ in range(MOST_STEPS):
        gaps = shifted - step
        parts = weights[:, None] / gaps
        slopes = parts / gaps
        value = 1 + parts.sum(axis=0)
        found = np.abs(value) <= 4 * k * EPS * (1 + np.abs(parts).sum(axis=0))
        if found.all():
            break
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        near, far = gaps[at, at], right - step
        left_slope = np.where(below, slopes, 0).sum(axis=0)
        right_slope = slopes.sum(axis=0) - left_slope
        a = (near + far) * value - near * far * (left_slope + right_slope)
        b = near * far * value
        c = value - near * left_slope - far * right_slope
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            moved = step + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step = np.where(found, step, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return shifted - step


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding ``added`` times its transpose."""
    z = added @ vectors
    size = float(z @ z)
    tiny = 8 * EPS * max(values[-1], size)
    active = np.flatnonzero(np.abs(z) * np.sqrt(size) > tiny)
    if not len(active):
        return values, vectors
    close = np.flatnonzero(np.diff(values[active]) <= tiny)
    if len(close):
        vectors, z = vectors.copy(), z.copy()
        for i in close:
            a, b = active[i], active[i + 1]
            length = np.hypot(z[a], z[b])
            cos, sin = z[b] / length, z[a] / length
            vectors[:, [a, b]] = vectors[:, [a, b]] @ np.array([[cos, sin], [-sin, cos]])
            z[a], z[b] = 0, length
        active = np.delete(active, close)
    poles, part = values[active], z[active]
    gaps = secular_roots(poles, part * part)
    # Weights for which these roots are exact keep the new eigenvectors orthogonal.
    k = len(active)
    between = poles - poles[:, None]
    below = np.tri(k, k, -1, dtype=bool)
    between = np.where(below, between, np.roll(between, -1, axis=1))
    between[:, -1] = 1
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=1)))
    turned = np.copysign(exact, part)[:, None] / gaps
    turned /= np.sqrt((turned * turned).sum(axis=0))
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[active] = poles - np.diagonal(gaps)
    new_vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


@dataclass
class Spectrum:
    rows: int
    mean: np.ndarray
    values: np.ndarray  # scatter along each eigenvector, ascending
    vectors: np.ndarray  # one eigenvector in each column

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def take_in(self, rows: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Add ``rows`` rows of the given mean, whose scatter is the sum of ``directions`` times themselves."""
        total = self.rows + rows
        apart = (mean - self.mean) * np.sqrt(self.rows * rows / total)
        for added in (*directions, apart):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, added)
        self.mean = self.mean + (mean - self.mean) * (rows / total)
        self.rows = total

    def add_row(self, row: np.ndarray) -> None:
        self.take_in(1, row, np.empty((0, len(row))))

    def add_rows(self, block: np.ndarray) -> None:
        """Add many rows; those beyond one for each dimension are first condensed to as many with the same scatter."""
        mean = block.mean(axis=0)
        centred = block - mean
        self.take_in(len(block), mean, np.linalg.qr(centred, "r") if len(block) > block.shape[1] else centred)

    def add_spectrum(self, other: Spectrum) -> None:
        if other.rows:
            self.take_in(other.rows, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
