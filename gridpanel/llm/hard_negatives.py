"""Hard negatives of anchor vectors by exact inner products from lookup tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridpanel.llm.integer_vectors import with_integers
from gridpanel.llm.vectors import matrix
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Anchors sent to all tasks at a time: a few megabytes, however many there are.
WAVE = 4096
#: Anchors with tables in use and candidates scored together, so that both fit a processor's cache.
TABLE_ANCHORS, CHUNK_ROWS = 512, 1024
#: Candidates of a stored file, unless there are more cores than files.
FILE_ROWS = 500_000
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def bit_planes(rows: np.ndarray, planes: int) -> np.ndarray:
    """Bytes of each row's bit planes, from the highest: a byte holds one bit of eight dimensions.

    Numbers are in two's complement, so the highest plane counts negatively.
    """
    bits = (rows[:, None, :] >> np.arange(planes - 1, -1, -1)[None, :, None]) & 1
    return np.packbits(bits.astype(bool), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each eight dimensions, the anchors' sums over all 256 subsets: groups x 256 x anchors."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), kind)
    padded[:, : anchors.shape[1]] = anchors
    own = padded.T.reshape(groups, 8, len(anchors))
    tables = np.zeros((groups, 256, len(anchors)), kind)
    for j in range(8):
        tables[:, 1 << j : 2 << j] = tables[:, : 1 << j] + own[:, j, None]
    return tables


def products(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors: table entries are looked up by the
    planes' bytes, and the sum is doubled from plane to plane."""
    total = None
    for plane in range(planes.shape[1]):
        part = tables[0][planes[:, plane, 0]]
        for group in range(1, len(tables)):
            part += tables[group][planes[:, plane, group]]
        if total is None:
            total = -part
        else:
            total <<= 1
            total += part
    return total


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The first ``count`` of each group by falling score, then by id."""
    order = np.lexsort((ids, -score, group))
    group, score, ids = group[order], score[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    place = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
    return group[place < count], score[place < count], ids[place < count]


class Search:
    """Finds, for each anchor and each of its score ranges, the best rows of a set of candidates.

    ``low`` and ``high`` (ranges x anchors) bound the scores; ``same`` tells whether rows
    of the anchor's label or those of all other labels are wanted.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int, planes: int):
        self.ids, self.labels, self.rows, self.low, self.high, self.same, self.count, self.planes = ids, labels, rows, low, high, same, count, planes
        # A sum of products that surely fits 31 bits is added up in half the memory.
        self.kind = np.int32 if (2 * planes + rows.shape[1].bit_length()) < 31 else np.int64

    def over(self, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
        """The best of all blocks (ids, labels, planes): anchor and range number, score and id."""
        parts = [slice(at, at + TABLE_ANCHORS) for at in range(0, len(self.ids), TABLE_ANCHORS)]
        tables = [subset_sums(self.rows[p], self.kind) for p in parts]
        best = [(np.zeros(0, np.int64),) * 3 for _ in parts]
        least = [self.low[:, p].copy() for p in parts]
        for ids, labels, planes in blocks:
            for at in range(0, len(ids), CHUNK_ROWS):
                chunk = slice(at, at + CHUNK_ROWS)
                for i, part in enumerate(parts):
                    best[i], least[i] = self._merged(best[i], least[i], part, ids[chunk], labels[chunk], products(planes[chunk], tables[i]))
        for part, (group, score, found) in zip(parts, best, strict=True):
            many = len(self.ids[part])
            yield group % many + part.start, group // many, score, found

    def _merged(self, best: tuple[np.ndarray, ...], least: np.ndarray, part: slice, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> tuple:
        able = ((labels[:, None] == self.labels[part]) == self.same) & (ids[:, None] != self.ids[part])
        groups, values, found = [best[0]], [best[1]], [best[2]]
        for number, (low, high) in enumerate(zip(least, self.high[:, part], strict=True)):
            row, anchor = np.nonzero(able & (scores >= low) & (scores <= high))
            groups.append(anchor + number * scores.shape[1])
            values.append(scores[row, anchor].astype(np.int64))
            found.append(ids[row])
        if sum(map(len, groups[1:])):
            best = _first(np.concatenate(groups), np.concatenate(values), np.concatenate(found), self.count)
            # Once a range has all it needs, only scores as high as its last one matter.
            full = np.bincount(best[0], minlength=least.size) >= self.count
            last = np.full(least.size, _HIGHEST)
            np.minimum.at(last, best[0], best[1])
            least = np.where(full, last, least.ravel()).reshape(least.shape)
        return best, least


def _searched(blocks: DataFrame, search: Search) -> DataFrame:
    """Rows (anchor, part, id, score): the best rows of each anchor and range over all tasks, with their rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unpacked() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids = np.frombuffer(row["ids"], np.int64)
                    yield ids, np.frombuffer(row["labels"], np.int64), np.frombuffer(row["planes"], np.uint8).reshape(len(ids), search.planes, -1)

        for anchor, part, score, found in search.over(unpacked()):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (anchor, part, found, score)], names=["anchor", "part", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id"))
    found = blocks.mapInArrow(run, "anchor long, part long, id long, score long")
    return found.withColumn("rank", rank).where(F.col("rank") <= search.count)


def hard_negatives(
    vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Finds rows of other labels that score almost as high with an anchor as its positives do.

    Anchors are the rows where ``asked`` holds. Scores are inner products of whole
    numbers, floor(``scale`` * entry). An anchor's positives are the ``positives`` best other
    rows of its label. For each of them, the ``negatives`` best rows of other labels are
    returned whose score is at most the positive's and at least ``least_percent`` % of it.
    Ties go to the smaller key. If fewer rows qualify, there are fewer.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null key or label take no part, nor do those whose
    vector is null, empty, of unusual length, or holds null or non-finite entries. Rows that
    share a key count as one: the one with the smallest label, then vector.

    Every row is scored exactly with every anchor. Anchors go to the tasks in waves of
    bounded size, and each task keeps only its best rows, so no vector is shuffled again
    and no score leaves its task.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("x"), F.coalesce(asked, F.lit(False)).alias("asked"))
    rows = with_integers(rows.where("id IS NOT NULL AND label IS NOT NULL"), "x", scale)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "x", "asked")).alias("row")).select("id", F.xxhash64("row.label").alias("label"), "row.x", "row.asked")
    rows, count = write_and_reload(spark, rows, f"{folder}/rows")
    low, high, asking = rows.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.count_if("asked")).first()
    if not asking:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    planes = 1 + max((-low - 1).bit_length() if low < 0 else 0, high.bit_length() if high > 0 else 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), bit_planes(matrix(batch.column(2)).astype(np.int64), planes)
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["ids", "labels", "planes"])

    files = max(-(-count // FILE_ROWS), min(-(-count // CHUNK_ROWS), spark.sparkContext.defaultParallelism))
    packed = rows.select("id", "label", "x").repartition(files, "id").mapInArrow(pack, "ids binary, labels binary, planes binary")
    blocks, _ = write_and_reload(spark, packed, f"{folder}/blocks")

    waves = -(-asking // WAVE)
    for wave in range(waves):
        taken = rows.where(F.col("asked") & (F.pmod(F.xxhash64("id"), F.lit(waves)) == wave)).select("id", "label", "x").toArrow().combine_chunks()
        if not len(taken):
            continue
        ids, labels, own = taken.column(0).to_numpy(), taken.column(1).to_numpy(), matrix(taken.column(2).combine_chunks()).astype(np.int64)
        every = np.full((1, len(ids)), _LOWEST), np.full((1, len(ids)), _HIGHEST)
        near = _searched(blocks, Search(ids, labels, own, *every, True, positives, planes)).toArrow()  # a few rows for each anchor of the wave
        anchor, place = near.column("anchor").to_numpy(), near.column("rank").to_numpy() - 1
        # Ranges of anchors with fewer positives stay empty.
        least, most, positive = (np.full((positives, len(ids)), v) for v in (_HIGHEST, _LOWEST, -1))
        score = near.column("score").to_numpy()
        least[place, anchor], most[place, anchor], positive[place, anchor] = -(-least_percent * score // 100), score, near.column("id").to_numpy()
        found = _searched(blocks, Search(ids, labels, own, least, most, False, negatives, planes))
        names = spark.createDataFrame(
            pa.table({"anchor": anchor, "part": place.astype(np.int64), "anchor_id": ids[anchor], "positive_id": positive[place, anchor], "positive_score": score})
        )
        found = found.join(names, ["anchor", "part"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found.write.parquet(f"{folder}/found/wave={wave}")
    return spark.read.parquet(f"{folder}/found").drop("wave")
