"""Whitening of embeddings: uncorrelated components of unit variance, leading ones first.

Vectors are given in fixed point, as arrays of whole numbers, so their sums are
exact and do not depend on the order in which tasks finish.  Spark gathers the
covariance; only that matrix, as wide as one vector, is taken apart on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Each entry as ``floor(scale * entry) + offset``; null if the vector or an entry is null or not finite.

    Entries must stay below 2**40 after scaling.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")) + F.lit(offset))
    return F.when(finite, whole)


# ---------------------------------------------------------------- eigenvectors of one symmetric matrix

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: (diagonal, off-diagonal, reflections) of a similar tridiagonal matrix."""
    a = np.array(matrix, dtype=float)
    reflections = []
    for j in range(len(a) - 2):
        v = a[j + 1 :, j].copy()
        end = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= end
        if length := np.linalg.norm(v):
            v /= length
            rest = a[j + 1 :, j + 1 :]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[j, j + 1] = end
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(len(at), dtype=int), np.ones(len(at))
    for d, e in zip(diagonal, np.concatenate([[0.0], off]), strict=True):
        pivot = d - at - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues, falling, by bisection on Sturm counts."""
    n = len(diagonal)
    spread = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = np.full(min(most, n), (diagonal - spread).min()), np.full(min(most, n), (diagonal + spread).max())
    margin = 4 * np.finfo(float).eps * max(np.abs(low).max(), np.abs(high).max())
    low, high = low - margin, high + margin
    place = n - 1 - np.arange(len(low))  # how many eigenvalues lie below the one looked for
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) y = right for a tridiagonal T by elimination with row exchanges."""
    n = len(diagonal)
    small = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) or 1.0
    main, up, up2 = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    down, y = off.tolist(), right.tolist()
    for i in range(n - 1):
        if abs(down[i]) > abs(main[i]):
            main[i], up[i], up2[i], below, after = down[i], main[i + 1], up[i + 1], main[i], up[i]
            y[i], y[i + 1] = y[i + 1], y[i]
            factor = below / main[i]
            main[i + 1], up[i + 1] = after - factor * up[i], -factor * up2[i]
        else:
            main[i] = main[i] or small
            factor = down[i] / main[i]
            main[i + 1] -= factor * up[i]
        y[i + 1] -= factor * y[i]
    for i in range(n - 1, -1, -1):
        later = (up[i] * y[i + 1] if i + 1 < n else 0.0) + (up2[i] * y[i + 2] if i + 2 < n else 0.0)
        y[i] = (y[i] - later) / (main[i] if abs(main[i]) > small else small)
    return np.array(y)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as rows) of a symmetric matrix, the ``most`` largest, falling.

    Each vector comes from inverse iteration on the tridiagonal form.  Vectors whose
    eigenvalues lie close together would all turn to the same direction, so each is
    kept at right angles to those before it in its cluster.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_values(diagonal, off, most)
    random = np.random.default_rng(0)
    near = 1e-3 * max(np.abs(values).max(initial=0.0), np.finfo(float).tiny)
    found: list[np.ndarray] = []
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > near:
            cluster = i
        y = random.normal(size=len(diagonal))
        for _ in range(5):
            y = solve_shifted(diagonal, off, value, y / np.linalg.norm(y))
            y /= np.abs(y).max()
            for _ in range(2):
                for other in found[cluster:i]:
                    y -= (other @ y) * other
        found.append(y / np.linalg.norm(y))
    vectors = np.array(found).reshape(len(values), len(diagonal))
    for j in range(len(reflections) - 1, -1, -1):
        v = reflections[j]
        vectors[:, j + 1 :] -= 2 * np.outer(vectors[:, j + 1 :] @ v, v)
    return values, vectors


# ---------------------------------------------------------------- fitting and applying

@dataclass
class Whitening:
    """What whitening needs for vectors of one length: their number and sums, and the scaled components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; the mean's whole part is taken off exactly."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return (rows - whole) - np.array([s % self.n / self.n for s in self.sums])

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Sum over the entries of (n * entry - sum) squared, exact; None where it passes a long."""
        reach = max((abs(self.n * int(rows[:, i].min()) - s) + abs(self.n * int(rows[:, i].max()) - s)) for i, s in enumerate(self.sums))
        if reach * reach * len(self.sums) < 2**63 and self.n * int(np.abs(rows).max()) < 2**63:
            return ((self.n * rows - np.array(self.sums, dtype=np.int64)) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums, strict=True)) for row in rows.tolist()]
        return [total if total < 2**63 else None for total in exact]


def by_length(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, rows) for each length of vector in a batch; empty vectors are left out."""
    sizes = vectors.map(len).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        yield int(size), at, np.stack(vectors.iloc[at].to_list()).astype(np.int64)


def sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number and exact sum of the vectors of each length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, at, rows in by_length(batch["vector"]):
                yield pd.DataFrame({"size": size, "place": range(size), "n": len(at), "total": rows.sum(axis=0)})

    parts = vectors.select("vector").mapInPandas(run, "size int, place int, n long, total long")
    merged = parts.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(28,0)")).alias("total"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in merged.orderBy("size", "place").collect():
        found.setdefault(row["size"], (row["n"], []))[1].append(int(row["total"]))
    return found


def products(vectors: DataFrame, models: dict[int, Whitening], projected: bool) -> dict[int, np.ndarray]:
    """Sum of the products of all pairs of centred entries (or whitened ones, and a constant 1) by vector length.

    Each task adds up one matrix; its rows are then added up by their number, so no
    task receives the matrices whole.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(models)
    columns = "size int, place int, entries array<double>"

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, rows in by_length(batch["vector"]):
                model = shared.value[size]
                values = np.pad(model.project(rows), [(0, 0), (0, 1)], constant_values=1) if projected else model.centred(rows)
                total[size] = total.get(size, 0) + values.T @ values
        for size, matrix in total.items():
            yield pd.DataFrame({"size": size, "place": range(len(matrix)), "entries": list(matrix)})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for size, place, entries in zip(batch["size"], batch["place"], batch["entries"], strict=True):
                total[size, place] = total.get((size, place), 0) + entries
        if total:
            yield pd.DataFrame([(*key, entries) for key, entries in total.items()], columns=["size", "place", "entries"])

    parts = vectors.select("vector").mapInPandas(gather, columns)
    rows = parts.repartition("size", "place").mapInPandas(add, columns).collect()
    found: dict[int, list[list[float]]] = {}
    for row in sorted(rows, key=lambda r: (r["size"], r["place"])):
        found.setdefault(row["size"], []).append(row["entries"])
    return {size: np.array(matrix) for size, matrix in found.items()}


def fit(vectors: DataFrame, components: int = 32) -> dict[int, Whitening]:
    """The whitening of each vector length in ``vector``, an array of longs; null vectors are left out.

    Components whose variance is nothing but rounding error are left out, since
    they cannot be scaled to variance 1.
    """
    rows = vectors.where("vector IS NOT NULL")
    models = {size: Whitening(n, total, np.ones(0), np.zeros((0, size)), 0.0) for size, (n, total) in sums(rows).items()}
    for size, matrix in products(rows, models, projected=False).items():
        covariance = (matrix + matrix.T) / 2 / models[size].n
        values, found = leading_components(covariance, components)
        real = values > size * np.finfo(float).eps * max(values[0], 0.0)
        models[size].values, models[size].vectors = values[real], found[real]
        models[size].trace = float(np.trace(covariance))
    for size, matrix in products(rows, models, projected=True).items():
        mean = matrix[-1, :-1] / models[size].n
        error = matrix[:-1, :-1] / models[size].n - np.outer(mean, mean) - np.eye(len(mean))
        models[size].identity_error = float(np.abs(error).max(initial=0.0))
    return models


def whiten(vectors: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """``vec_id``, ``size``, ``deviation`` and ``whitened`` (array of doubles) for every vector that is not null.

    ``deviation`` is n squared times the squared distance from the mean, exact, or
    null where it passes a long.  Repeated rows are kept; empty vectors are left out.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, at, rows in by_length(batch["vector"]):
                model = shared.value[size]
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].iloc[at].astype("Int64").to_numpy(dtype=object, na_value=None),
                    "size": size,
                    "deviation": pd.array(model.deviation(rows), dtype="Int64"),
                    "whitened": list(model.project(rows)),
                })

    kept = vectors.select("vec_id", "vector").where("vector IS NOT NULL")
    return kept.mapInPandas(run, "vec_id long, size int, deviation long, whitened array<double>")
