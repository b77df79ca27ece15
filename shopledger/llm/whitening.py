"""Whitening of embeddings: projections on the main directions of their covariance, each scaled to variance 1.

Spark sums the covariance; its eigenvectors come from spectral divide and
conquer. The polar decomposition of the covariance, shifted by a value within
its spectrum, gives the projector on the directions above that value, and both
parts are split again until every part is one direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
# Entries become whole numbers: this many steps per 1, moved up so that usual ones are positive.
STEPS = 64
OFFSET = 1_000_000
# Entries beyond this do not fit into exact whole numbers of 64 bits any more.
LARGEST = 2.0**40
BATCH = 16_384


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix, by dynamically weighted Halley steps.

    Each step maps the singular values towards 1, with weights that suit the
    smallest one. It uses a QR decomposition, so nothing is inverted.
    """
    n, eps = len(a), np.finfo(float).eps
    x = a / np.linalg.norm(a)
    low = eps
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        s = np.sqrt(1 + d)
        wa = s + np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * s), 0)) / 2
        wb = (wa - 1)**2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        change = np.linalg.norm(new - x)
        x, low = (new + new.T) / 2, min(low * (wa + wb * low**2) / (1 + wc * low**2), 1.0)
        if change < np.cbrt(eps) and 1 - low < 10 * eps:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below some value within the spectrum of `a`; None if all are equal."""
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= 4 * np.finfo(float).eps * n * max(abs(middle), np.linalg.norm(a)):
        return None
    # The mean always has values on both sides; the median splits more evenly. A shift that hits a value is moved a little.
    for shift in (np.median(np.diag(a)), *(middle + spread / n * t for t in (0, 1e-3, -1e-3, 1e-2, -1e-2))):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(above))
        if 0 < size < n and np.linalg.norm(above @ above - above) < 1e-9:
            # Columns in order of their length after those before are taken out span the projector's range well.
            left, chosen = above.copy(), []
            for _ in range(size):
                best = int(np.argmax((left**2).sum(0)))
                unit = left[:, best] / np.linalg.norm(left[:, best])
                left -= np.outer(unit, unit @ left)
                chosen.append(best)
            # The complete QR decomposition also gives a basis of all that is orthogonal to them.
            q, _ = np.linalg.qr(above[:, chosen], mode="complete")
            return q[:, :size], q[:, size:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns."""
    parts, found = [np.eye(len(a))], []
    while parts:
        basis = parts.pop()
        inner = basis.T @ a @ basis
        split = _split((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if split is None:
            found.append(basis)
        else:
            parts += [basis @ side for side in split]
    vectors = np.hstack(found)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _whole(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as whole numbers, one per row; all have one length."""
    return np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False)).astype(np.int64).reshape(len(column), -1) + OFFSET


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, v): rows whose vector has only finite entries below 2**40, as doubles."""
    v = F.col("v")
    return (rows.select("vec_id", F.col(vector).cast("array<double>").alias("v"))
            .where(v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))))


def _mean(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors of the most frequent length there are, and the exact sum of their whole numbers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column("v").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(lengths).tolist():
                x = _whole(batch.column("v").filter(pa.array(lengths == size)))
                known = found.setdefault(size, [0, np.zeros(size, np.int64)])
                known[0] += len(x)
                known[1] += x.sum(0)
        for size, (n, total) in found.items():
            yield pa.RecordBatch.from_pydict({"size": pa.array([size] * size, pa.int32()), "n": [n] * size, "i": pa.array(range(size), pa.int32()), "total": total})

    rows = vectors.select("v").mapInArrow(sums, "size int, n long, i int, total long").groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # One row per dimension and length.
    found = sorted((tuple(r) for r in rows.select("n", "size", "i", "total").collect()), key=lambda r: (-r[0], r[1], r[2]))
    best = [r for r in found if r[:2] == found[0][:2]]
    return (best[0][0], np.array([r[3] for r in best], np.int64)) if best else (0, np.zeros(0, np.int64))


def _covariance(vectors: DataFrame, n: int, of: Callable[[np.ndarray], np.ndarray], mean: np.ndarray) -> np.ndarray:
    """The covariance of `of(x)` over all vectors x, centred before it is multiplied. Each task adds up a matrix of its own."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            y = of(_whole(batch.column("v"))) - mean
            total += y.T @ y
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_pydict({"i": pa.array([i] * len(row), pa.int32()), "j": pa.array(range(len(row)), pa.int32()), "value": row})

    rows = vectors.select("v").mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    matrix = np.zeros((len(mean), len(mean)))
    for r in rows:
        matrix[r["i"], r["j"]] = r["value"] / n
    return matrix


def whitened_embeddings(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): each vector on the main components.

    An entry c becomes the whole number floor(64 c) + 1000000. Components are
    the unit eigenvectors of these numbers' covariance over all usable rows,
    from the largest eigenvalue down; `whitened` has mean 0 and variance 1 in
    each. `deviation` is the exact squared distance to the mean times n
    squared, null where it exceeds a long. `explained` is the component's part
    of all variance, and `identity_error` tells how far the covariance of the
    result is from the identity.

    Left out are rows whose vector is null, empty, has a null, infinite or NaN
    entry, one of 2**40 or more, or another length than most. Repeated rows
    all count. Directions without variance have no component, so equal rows
    or an empty table give an empty result. Only sums over the dimensions
    reach the driver, and only the components go to every task.
    """
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = usable_vectors(rows, vector)
    n, total = _mean(usable)
    usable = usable.where(F.size("v") == len(total))
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    mean = total / n
    covariance = _covariance(usable, n, lambda x: x, mean)
    values, vectors = eigenvectors(covariance)
    kept = min(components, int((values > 1e-12 * max(values[0], 1e-12)).sum()))
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    scale = vectors[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(covariance)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - mean) @ scale

    result = _covariance(usable, n, project, np.zeros(kept))
    error = float(np.abs(result - np.eye(kept)).max())

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, BATCH):
                batch = whole[a:a + BATCH]
                x = _whole(batch.column("v"))
                distance = n * x - total
                fits = (distance.astype(float)**2).sum(1) < 2.0**62
                each = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), n)), pa.array((distance**2).sum(1)[each], mask=~fits[each]), pa.array(project(x).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(emitted, schema)
