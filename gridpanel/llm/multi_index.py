"""Approximate nearest neighbours by an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridpanel.llm.vectors import matrix, sample_matrix, usable
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Indexed vectors and queries in a block.
ENTRY_ROWS, QUERY_ROWS = 4096, 512


def _centroids(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids of a sample, started from evenly spaced rows."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(rows, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) / 2 - rows @ centres.T).argmin(axis=1)


class MultiIndex:
    """Centroids for the two halves of the vectors; a cell is a pair of centroids."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = max(1, sample.shape[1] // 2)
        self.one, self.two = _centroids(sample[:, : self.half], centroids), _centroids(sample[:, self.half :], centroids)

    def cells(self, rows: np.ndarray) -> np.ndarray:
        return _nearest(rows[:, : self.half], self.one) * len(self.two) + _nearest(rows[:, self.half :], self.two)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Cells by falling sum of the halves' inner products with the query."""
        first, second = -(self.one @ query[: self.half]), -(self.two @ query[self.half :])
        by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        a, b = first[by_first].tolist(), second[by_second].tolist()
        rows, columns, width = by_first.tolist(), by_second.tolist(), len(self.two)
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heap[0]
            yield rows[i] * width + columns[j]
            # Each first centroid enters once its predecessor's best cell is out.
            if j + 1 < len(b):
                heapq.heapreplace(heap, (a[i] + b[j + 1], i, j + 1))
            else:
                heapq.heappop(heap)
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def visited(self, query: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
        """The first cells, until they hold ``wanted`` vectors. A cell counts with at most a
        hundredth of that, so one crowded cell doesn't end the search."""
        seen, counts, total = np.zeros(len(sizes), bool), np.minimum(sizes, max(1, wanted // 100)).tolist(), 0
        for cell in self.traverse(query):
            seen[cell] = True
            total += counts[cell]
            if total >= wanted:
                break
        return seen

    def share_for(self, sample: np.ndarray, recall: float, neighbours: int, queries: int = 200) -> float:
        """Share of the vectors to visit so that a sample's true neighbours are found with the given recall."""
        asked = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
        score = sample[asked] @ sample.T
        score[np.arange(len(asked)), asked] = -np.inf
        cells = self.cells(sample)
        sizes, needed = np.bincount(cells, minlength=len(self.one) * len(self.two)), []
        for i, q in enumerate(asked):
            order = np.fromiter(self.traverse(sample[q]), np.int64)
            before = np.empty(len(order))
            before[order] = np.cumsum(sizes[order]) / len(sample)
            needed.append(before[cells[np.argsort(-score[i], kind="stable")[:neighbours]]])
        return float(np.quantile(np.concatenate(needed), recall))


def _best(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, rough: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of a block's candidates: by exact score, then by id."""
    able = np.flatnonzero((rough > -np.inf) & (ids != own))
    if len(able) > count:
        least = np.partition(rough[able], -count)[-count]
        able = able[rough[able] >= least - 1e-9 * (1 + abs(least))]
    exact = (rows[able] * query).sum(axis=1)
    order = np.lexsort((ids[able], -exact))[:count]
    return ids[able][order], exact[order]


def nearest_vectors(
    vectors: DataFrame, asked: Column, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding",
    centroids: int = 128, recall: float = 0.96, sample: int = 10_000,
) -> DataFrame:
    """Finds, for the rows where ``asked`` holds, the other vectors with the largest inner products.

    Returns query_id, rank (from 1), the neighbour's key and score (in double
    precision), ties by smaller key. Vectors that are null, zero or not finite and rows
    without a key take no part. A vector is never its own neighbour, nor are rows with
    its key. With fewer candidates, all are returned.

    Both halves of the vectors are quantised with centroids from up to ``sample`` rows.
    Every vector is indexed. A query visits cells by falling summed inner product from
    a heap, and what they hold is ranked by exact scores. How much is visited follows from
    the ``recall`` on the sample. Small tables are searched whole.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "multi-index")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    schema = "query_id long, rank int, id long, score double"
    taken = sample_matrix(rows, "vector", sample)
    if not len(taken):
        return spark.createDataFrame([], schema).withColumnRenamed("id", key)
    index = MultiIndex(taken, centroids)
    share = index.share_for(taken, recall, neighbours)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(index.cells(found) if len(found) else [], pa.int64()), pa.array([r.tobytes() for r in found], pa.binary())], names=["id", "asked", "cell", "row"])

    entries, count = write_and_reload(spark, rows.mapInArrow(encode, "id long, asked boolean, cell long, row binary"), f"{folder}/entries")
    sizes = np.zeros(len(index.one) * len(index.two), np.int64)
    for r in entries.groupBy("cell").count().collect():  # at most one row for each pair of centroids
        sizes[r["cell"]] = r["count"]
    wanted = max(int(share * count) + 1, 2000)

    def blocks(columns: list[str], size: int):
        """Gathers rows into blocks: one row with the bytes of each column."""

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), size):
                    own = batch.slice(at, size)
                    parts = [own.column(i) for i in range(len(columns))]
                    packed = [b"".join(p.to_pylist()) if pa.types.is_binary(p.type) else p.to_numpy().tobytes() for p in parts]
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], names=columns)

        return gather

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.packbits(index.visited(np.frombuffer(r), sizes, wanted)).tobytes() for r in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(seen, pa.binary())], names=["id", "row", "seen"])

    stored = entries.select("id", "cell", "row").repartitionByRange("cell", "id").sortWithinPartitions("cell", "id")
    # Whole blocks, however many partitions the sort has: each block gives every query some rows.
    held = stored.coalesce(-(-count // (4 * ENTRY_ROWS)) or 1).mapInArrow(blocks(["ids", "cells", "rows"], ENTRY_ROWS), "ids binary, cells binary, rows binary")
    held, number = write_and_reload(spark, held.withColumn("block", F.monotonically_increasing_id()), f"{folder}/blocks")
    # Traversal takes time but hardly any data, so its tasks are counted out.
    spread = entries.where("asked").select("id", "row").repartition(-(-count // 2000) or 1, "id")
    queries, asked_rows = write_and_reload(spark, spread.mapInArrow(visit, "id long, row binary, seen binary"), f"{folder}/visits")
    queries = queries.coalesce(-(-asked_rows // (4 * QUERY_ROWS)) or 1)
    queries, _ = write_and_reload(spark, queries.mapInArrow(blocks(["queries", "query_rows", "seen"], QUERY_ROWS), "queries binary, query_rows binary, seen binary"), f"{folder}/queries")
    numbers = held.select("block").agg(F.collect_list("block").alias("all"))  # a number for each 4096 vectors
    asks = queries.join(F.broadcast(numbers)).select("queries", "query_rows", "seen", F.explode("all").alias("block")) if number else queries

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, cells, asks_ = (np.frombuffer(row[n], np.int64) for n in ("ids", "cells", "queries"))
                held_, asked_ = np.frombuffer(row["rows"]).reshape(len(ids), -1), np.frombuffer(row["query_rows"]).reshape(len(asks_), -1)
                seen = np.unpackbits(np.frombuffer(row["seen"], np.uint8).reshape(len(asks_), -1), axis=1)[:, cells].astype(bool)
                rough = np.where(seen, asked_ @ held_.T, -np.inf)
                found = [_best(asked_[q], asks_[q], ids, held_, rough[q], neighbours) for q in range(len(asks_))]
                lengths = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asks_, lengths)), pa.array(np.concatenate([f[0] for f in found])), pa.array(np.concatenate([f[1] for f in found]))], names=["query_id", "id", "score"])

    found = asks.join(held, "block").select("queries", "query_rows", "seen", "ids", "cells", "rows").mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(key), "score")
