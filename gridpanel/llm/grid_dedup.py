"""Near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from gridpanel.llm.components import components
from gridpanel.llm.vectors import matrix, sample_matrix, usable
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Vectors in a stored run, and in a piece that is compared at once.
RUN_ROWS, PIECE_ROWS = 2000, 500
#: Leading principal dimensions of the grid.
GRID_DIMENSIONS = 4

RUNS = "run long, part int, low double, high double, ids binary, weights binary, places binary, units binary"


def _directions(sample: np.ndarray) -> np.ndarray:
    """Leading principal directions of unit vectors. They decide how much is skipped, not what is found."""
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else np.zeros((1, 1))
    return np.linalg.svd(units - units.mean(axis=0), full_matrices=False)[2][:GRID_DIMENSIONS].T


def grid_runs(vectors: DataFrame, epsilon: float, sample: int) -> DataFrame:
    """Vectors sorted by part and grid cell, stored in runs of at most ``RUN_ROWS``."""
    directions = _directions(sample_matrix(vectors, "vector", sample))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column(3))
            units = rows / np.linalg.norm(rows, axis=1, keepdims=True) if len(rows) else rows
            places = units @ directions if len(rows) else np.zeros((0, directions.shape[1]))
            cells = [np.floor(places[:, i] / epsilon).astype(np.int32) if i < places.shape[1] else np.zeros(len(rows), np.int32) for i in range(GRID_DIMENSIONS)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *map(pa.array, cells), pa.array([p.tobytes() for p in places], pa.binary()), pa.array([u.tobytes() for u in units], pa.binary())],
                names=["id", "part", "weight", *(f"cell{i}" for i in range(GRID_DIMENSIONS)), "place", "unit"],
            )

    cells = [f"cell{i}" for i in range(GRID_DIMENSIONS)]
    placed = vectors.select("id", "part", "weight", "vector").mapInArrow(place, f"id long, part int, weight long, {', '.join(f'{c} int' for c in cells)}, place binary, unit binary")
    ordered = placed.repartitionByRange("part", *cells, "id").sortWithinPartitions("part", *cells, "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            part = batch.column(1).to_numpy()
            borders = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                for at in range(start, end, RUN_ROWS):
                    own = batch.slice(at, min(RUN_ROWS, end - at))
                    places = b"".join(own.column(3 + GRID_DIMENSIONS).to_pylist())
                    first = np.frombuffer(places).reshape(len(own), -1)[:, 0]
                    yield pa.RecordBatch.from_pylist([{
                        "run": number, "part": int(part[at]), "low": float(first.min()), "high": float(first.max()),
                        "ids": own.column(0).to_numpy().tobytes(), "weights": own.column(2).to_numpy().tobytes(),
                        "places": places, "units": b"".join(own.column(4 + GRID_DIMENSIONS).to_pylist()),
                    }], schema=pa.schema([("run", pa.int64()), ("part", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), *((n, pa.binary()) for n in ("ids", "weights", "places", "units"))]))
                    number += 1

    return ordered.mapInArrow(cut, RUNS)


def _apart(one: np.ndarray, two: np.ndarray) -> float:
    """Least distance between the boxes around two sets of places."""
    gap = np.maximum(0, np.maximum(one.min(axis=0) - two.max(axis=0), two.min(axis=0) - one.max(axis=0)))
    return float(np.sqrt((gap**2).sum()))


def join_runs(one: dict[str, np.ndarray], two: dict[str, np.ndarray], same: bool, cosine: float, epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two sorted intervals: ids, linked copies and a linked id that connects them.

    Intervals whose boxes lie further apart than ``epsilon`` are skipped; large ones are
    halved and joined in turn.
    """
    if _apart(one["places"], two["places"]) > epsilon:
        return
    if max(len(one["ids"]), len(two["ids"])) > PIECE_ROWS:
        halves = [[{k: v[part] for k, v in x.items()} for part in (slice(None, len(x["ids"]) // 2), slice(len(x["ids"]) // 2, None))] for x in (one, two)]
        for i, a in enumerate(halves[0]):
            for j, b in enumerate(halves[1]):
                if len(a["ids"]) and len(b["ids"]) and not (same and j < i):
                    yield from join_runs(a, b, same and i == j, cosine, epsilon)
        return
    near = one["units"] @ two["units"].T >= cosine
    if same:
        np.fill_diagonal(near, False)
    rows, columns = near.any(axis=1), near.any(axis=0)
    if not rows.any():
        return
    near = near[rows][:, columns]
    # Spread the smallest id over what is connected here.
    top, left = one["ids"][rows], two["ids"][columns]
    most = np.iinfo(np.int64).max
    while True:
        top_ = np.minimum(top, np.where(near, left, most).min(axis=1))
        left_ = np.minimum(left, np.where(near, top_[:, None], most).min(axis=0))
        if (top_ == top).all() and (left_ == left).all():
            break
        top, left = top_, left_
    yield one["ids"][rows], near @ two["weights"][columns], top
    if not same:
        yield two["ids"][columns], one["weights"][rows] @ near, left


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", part: str = "label", cosine: float = 0.93, sample: int = 10_000) -> DataFrame:
    """Links vectors of the same part whose cosine is at least ``cosine``, and groups what is linked.

    Returns per row: the key, n_links (other vectors linked directly), component_id
    (the smallest key reachable, itself included) and kept (whether that is its own).
    Vectors that are null, zero or not finite, and those without a part, link with
    nothing. All links are found.

    Equal vectors count once with their number of copies. The others are sorted by grid
    cells as wide as the largest distance of linked unit vectors, on the leading
    principal directions of up to ``sample`` vectors. Sorted runs are joined pair by
    pair; distant ones are skipped. Only counts and connecting links leave a task, never all
    pairs. Repeated keys count as separate vectors of one group; null keys get a null group.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "grid-dedup")
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) * (1 + 1e-9)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(part).cast("int").alias("part"), F.col(vector).alias("vector"))
    able = usable(F.col("vector")) & F.col("part").isNotNull() & F.col("id").isNotNull()
    classes, _ = write_and_reload(spark, rows.where(able).groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), f"{folder}/classes")
    runs, _ = write_and_reload(spark, grid_runs(classes, epsilon, sample), f"{folder}/runs")

    # Runs of a part that come within epsilon along the first direction share a strip.
    width = max(epsilon, 1e-6)
    strips = runs.select("run", "part", "low", "high", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor(F.col("high") / width) + 1)).alias("strip"))
    other = strips.toDF("run2", "part", "low2", "high2", "strip")
    pairs = strips.join(other, ["part", "strip"]).where((F.col("run") <= F.col("run2")) & (F.col("low2") <= F.col("high") + epsilon) & (F.col("low") <= F.col("high2") + epsilon)).select("run", "run2").distinct()
    payload = ["ids", "weights", "places", "units"]
    loaded = pairs.join(runs.select("run", *payload), "run").join(runs.select(F.col("run").alias("run2"), *(F.col(c).alias(f"{c}2") for c in payload)), "run2")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def opened(row: dict, suffix: str) -> dict[str, np.ndarray]:
            ids = np.frombuffer(row[f"ids{suffix}"], np.int64)
            return {"ids": ids, "weights": np.frombuffer(row[f"weights{suffix}"], np.int64), **{n: np.frombuffer(row[f"{n}{suffix}"]).reshape(len(ids), -1) for n in ("places", "units")}}

        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                for ids, links, low in join_runs(opened(row, ""), opened(row, "2"), row["run"] == row["run2"], cosine, epsilon):
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(low)], names=["id", "links", "low"])

    # A run pair is about two megabytes.
    spark_rows = loaded.select("run", "run2", *payload, *(f"{c}2" for c in payload))
    found, _ = write_and_reload(spark, spark_rows.mapInArrow(join, "id long, links long, low long"), f"{folder}/found")
    groups = components(found.select("id", "low"), f"{folder}/groups")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    marked = classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "part", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(marked, ["part", "vector"], "left").select(
        F.col("id").alias(key), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
