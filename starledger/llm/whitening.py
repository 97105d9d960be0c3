"""Whitening of embeddings: decorrelated directions of unit variance, strongest first.

The covariance of the distinct vectors is summed by Spark, task by task. Its eigenvectors come from
spectral divide and conquer: the polar factor of the covariance, shifted by the mean of its
eigenvalues, is +1 on the directions above that mean and -1 on those below. The two projectors made of
it split the space, and each part is split again until single directions are left. Only matrices of the
vectors' dimension reach the Spark driver; they don't grow with the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.frames import stored

#: Eigenvalues below this share of the largest count as no variance at all.
NO_VARIANCE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by dynamically weighted Halley steps with QR.

    ``low`` is a lower bound of the singular values; the weights follow from it, so that six steps are
    enough in double precision whatever the condition of the matrix.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), 1e-16
    for _ in range(12):
        ratio = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + ratio)
        wa = root + np.sqrt(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        stepped = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        moved, x = np.linalg.norm(stepped - x), (stepped + stepped.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        if moved < 1e-14 * n and low > 1 - 1e-12:
            break
    return x


def split_spectrum(a: np.ndarray, scale: float, seed: int = 1) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no given order.

    Parts whose eigenvalues differ by rounding alone (against ``scale``) are left as they are: any
    basis of them is one of eigenvectors.
    """
    n = len(a)
    middle = np.trace(a) / n
    shifted = a - middle * np.eye(n)
    if n == 1 or np.linalg.norm(shifted) <= 1e-15 * n * scale:
        return np.eye(n)
    sign = polar_factor(shifted)
    above = (np.eye(n) + sign) / 2
    k = min(max(round(np.trace(above)), 1), n - 1)
    basis = np.random.default_rng(seed).standard_normal((n, n))
    for _ in range(3):  # the first k columns settle in the upper part, the others in the lower one
        basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:]]))
    parts = [basis[:, :k], basis[:, k:]]
    return np.hstack([p @ split_spectrum((s := p.T @ a @ p) / 2 + s.T / 2, scale, seed + 1) for p in parts])


def principal_directions(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(covariance)
    if not scale:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    vectors = split_spectrum(covariance, scale)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What turns a vector x into its whitened components.

    ``base`` holds whole numbers near the means and ``rest`` what the means exceed them by, so that
    large coordinates lose no digits.
    """

    n: int
    sums: list[int]
    base: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest

    def deviation(self, x: np.ndarray) -> list[int]:
        """Per vector the squared length of n*x - sums, exact."""
        off = self.n * (x - self.base) - (np.array(self.sums, object) - self.n * self.base.astype(object)).astype(np.int64)
        if not len(off) or float(np.abs(off).max()) ** 2 * off.shape[1] < 2**62:
            return (off * off).sum(1).tolist()
        return [sum(v * v for v in row) for row in off.tolist()]


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _summed_products(vectors: DataFrame, centred, width: int, of: int) -> np.ndarray:
    """Sum over all vectors of centred(x) times itself: one ``of`` by ``of`` matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((of, of))
        for batch in batches:
            z = centred(_rows(batch, width))
            total += z.T @ z
        yield pa.RecordBatch.from_pydict({"i": np.arange(of), "products": list(total)})

    parts = vectors.select("x").mapInArrow(partial, "i long, products array<double>")
    cells = parts.select("i", F.posexplode("products").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((of, of))
    for i, j, v in cells.collect():
        out[i, j] = v
    return out


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the distinct vectors of column ``x`` (array of long, all of one length).

    Returns None if there is no vector, or none with any coordinate.
    """
    fit = stored(vectors.select("x").distinct(), "whitening")
    sums = [tuple(r) for r in fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.sum("v"), F.count("v")).orderBy("i").collect()]
    if not sums:
        return None
    n, width = sums[0][2], len(sums)
    totals = [int(s) for _, s, _ in sums]
    base = np.array([s // n for s in totals])
    rest = np.array([s % n / n for s in totals])
    covariance = _summed_products(fit, lambda x: (x - base) - rest, width, width) / n
    values, directions = principal_directions(covariance)
    kept = min(components, int((values > NO_VARIANCE * max(values[0], 0)).sum()))
    matrix = directions[:, :kept] / np.sqrt(values[:kept])
    model = Whitening(n, totals, base, rest, values[:kept], matrix, values[:kept] / max(np.trace(covariance), 1e-300))
    if not kept:
        return model
    check = _summed_products(fit, lambda x: ((x - base) - rest) @ matrix, width, kept) / n
    return Whitening(**{**model.__dict__, "identity_error": float(np.abs(check - np.eye(kept)).max())})


def whiten(vectors: DataFrame, id_column: str = "vec_id", components: int = 16) -> DataFrame:
    """Per vector and component: the whitened coordinate and what the component explains.

    ``vectors`` has ``id_column`` and ``x``, an array of long. Rows whose ``x`` is null, empty or holds a
    null are left out; if lengths differ, so are those that differ from the longest. Repeated vectors
    count once in the fit, but each row gets its result. Components without any variance are left out,
    so a table of equal vectors, like an empty one, gives no rows. Other columns are ignored.
    """
    whole = vectors.select(F.col(id_column).alias("id"), "x").where(
        (F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull()))
    widest = whole.agg(F.max(F.size("x"))).first()[0]
    whole = whole.where(F.size("x") == F.lit(widest))
    schema = "id {}, n long, deviation long, identity_error double, whitened array<double>, explained array<double>"
    schema = schema.format(whole.schema["id"].dataType.simpleString())
    model = fit_whitening(whole, components) if widest else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, rows = _rows(batch, widest), len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([model.n] * rows), pa.array(model.deviation(x), pa.int64()),
                 pa.array([model.identity_error] * rows), pa.array(list(model.centred(x) @ model.matrix), pa.list_(pa.float64())),
                 pa.array([model.explained] * rows, pa.list_(pa.float64()))],
                ["id", "n", "deviation", "identity_error", "whitened", "explained"])

    if model is None:
        found = whole.sparkSession.createDataFrame([], schema)
    else:
        found = whole.mapInArrow(apply, schema)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("value").alias("whitened"), F.element_at("explained", F.col("at") + 1).alias("explained"), "identity_error")
