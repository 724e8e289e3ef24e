"""Whitening of embeddings along their leading principal components.

The components come from subspace iteration. No covariance matrix is built: each pass
over the vectors multiplies a few columns by it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpanel.llm.integer_vectors import with_integers
from gridpanel.llm.vectors import matrix
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Columns of the iterated subspace for each component wanted.
COLUMNS = 8
#: Degree of the polynomial between two orthogonalisations.
DEGREE = 8
#: Passes of filter and projection after which the search is given up.
ROUNDS = 200
#: Largest residual of a component, relative to the largest eigenvalue.
RESIDUAL = 1e-13
#: Vectors that a task reads in one pass.
TASK_ROWS = 50_000


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors (columns).

    ``product`` multiplies a matrix by the covariance. A Chebyshev polynomial of it,
    applied by its recurrence, keeps the spectrum below the subspace's smallest Ritz
    value small and lets the rest grow. Then QR and a Rayleigh-Ritz step give new
    estimates, until the residual of every component is at the level of rounding.
    """
    columns = min(width, COLUMNS * count)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, columns)))[0]
    best = math.inf
    for _ in range(ROUNDS):
        image = product(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        most = max(float(values[0]), 0.0)
        residual = float(np.linalg.norm(image - basis * values, axis=0)[:count].max())
        # Rounding in the passes sets a floor; it is reached when a round no longer helps.
        if residual <= RESIDUAL * most or best <= 1e3 * RESIDUAL * most and residual > best / 2:
            return values[:count], basis[:, :count]
        best = min(best, residual)
        half = max(float(values[-1]), 1e-6 * most) / 2
        first = scale = half / (most - half)
        before, now = basis, (image - half * basis) * (scale / half)
        for _ in range(DEGREE - 1):
            scale_next = 1 / (2 / first - scale)
            before, now = now, 2 * (scale_next / half) * (product(now) - half * now) - scale * scale_next * before
            scale = scale_next
        basis = np.linalg.qr(now)[0]
    raise RuntimeError(f"no certain components after {ROUNDS} rounds; the residual is {best}")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = batch.column(0).flatten().to_numpy().astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([rows.tobytes()], pa.binary())], names=["count", "rows"])


def _total(blocks: DataFrame, tasks: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``work`` over blocks of vectors. Tasks add up what they read, and a few more
    add these up, so the driver gets about the square root of the number of tasks."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], names=["total", "kind"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(
            work(np.frombuffer(rows, "<i8").reshape(count, -1))
            for batch in batches for count, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(row["total"], row["kind"]) for batch in batches for row in batch.to_pylist())

    sums = blocks.mapInArrow(each, "total binary, kind string")
    if tasks > 8:
        sums = sums.repartition(math.isqrt(tasks)).mapInArrow(meet, "total binary, kind string")
    return sum(np.frombuffer(r.total, r.kind) for r in sums.collect())


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Projects vectors on their leading principal components, each with unit variance.

    Entries count as whole numbers, floor(``scale`` * entry). Equal vectors count once for
    the mean and the covariance (divisor n), so copies don't shape the components.

    Returns for each row and component (from 1, by falling variance): the key, component,
    n (distinct vectors), deviation (the squared distance from the mean, times n squared;
    exact, null beyond the range of a long), whitened, explained (share of the total variance)
    and identity_error (the largest difference between the covariance of ``whitened`` and
    the identity). A component's sign is arbitrary, but the same for all rows.

    Rows whose vector is null, empty, of unusual length, or holds null or non-finite
    entries are left out. Rows with a null or repeated key each get their own result.
    Directions without variance are no components, so a table with one distinct vector or
    none gives no rows.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = with_integers(vectors.select(F.col(key).alias("key"), F.col(vector).alias("x")), "x", scale)
    kind = rows.schema["key"].dataType.simpleString()
    distinct, n = write_and_reload(spark, rows.select("x").distinct(), f"{folder}/distinct")
    if n < 2:
        return spark.createDataFrame([], f"key {kind}, {schema}").withColumnRenamed("key", key)
    tasks = -(-n // TASK_ROWS)
    blocks, _ = write_and_reload(spark, distinct.coalesce(tasks).mapInArrow(_packed, "count long, rows binary"), f"{folder}/blocks")

    sums = _total(blocks, tasks, lambda x: x.sum(axis=0))
    mean, width = sums / n, len(sums)
    trace = float(_total(blocks, tasks, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()

        return _total(blocks, tasks, part).reshape(columns.shape) / n

    values, axes = leading_components(product, width, min(components, width))
    values = values[values > 1e-12 * values[0]]
    turn = axes[:, : len(values)] / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ turn
        return (white.T @ white).ravel()

    error = float(np.abs(_total(blocks, tasks, spread).reshape(len(values), -1) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(values)
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1))
            away = n * x.astype(np.int64) - sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(batch)), many)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(batch))), pa.array(np.full(len(each), n)),
                    deviation.take(pa.array(each)), pa.array(((x - mean) @ turn).ravel()), pa.array(np.tile(values / trace, len(batch))), pa.array(np.full(len(each), error)),
                ],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, f"key {kind}, {schema}").withColumnRenamed("key", key)
