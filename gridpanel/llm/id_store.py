"""Token ids of documents in raw binary shards with keyed access.

A store is a folder with, for each shard,

- ``ids-NNNNN.bin``: the ids of its documents one after another, little-endian,
  2 bytes each if the vocabulary allows it, else 4;
- ``ids-NNNNN.idx``: an index (NumPy arrays) from keys to places in that file;

and ``shards``, a Parquet table with one row per shard. Documents lie in ascending
order of their key, within shards and across them.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridpanel.llm.chunks import encoder, with_end
from gridpanel.llm.keyhash import KeyHash, fingerprints

SHARDS = "shard int, last_key long, documents long, tokens long, width int"


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int, width: int) -> Iterator[pa.RecordBatch]:
    """Writes one partition as one shard. Each attempt writes files of its own and
    then takes their final names, so a repeated task replaces equal files."""
    task = TaskContext.get()
    shard, table = task.partitionId(), encoder(tokenizer)
    store, root = FileSystem.from_uri(folder)
    name, attempt = f"{root}/ids-{shard:05d}", task.taskAttemptId()
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    nulls = 0
    with store.open_output_stream(f"{name}.{attempt}.bin") as out:
        for batch in batches:
            ids, bounds = with_end(*table.per_text(batch.column(1)), end_id)
            out.write(np.ascontiguousarray(ids.astype(f"<u{width}")))
            nulls += batch.column(0).null_count
            keys.append(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False))
            counts.append(np.diff(bounds))
    key, count = np.concatenate(keys), np.concatenate(counts)
    if not len(key):
        store.delete_file(f"{name}.{attempt}.bin")
        return
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]) & (np.arange(len(key)) >= nulls) | (np.arange(len(key)) == nulls))
    places = KeyHash.build(key[first])
    slot = places.slots(key[first])
    document, mark = np.zeros(len(first), np.int64), np.zeros(len(first), np.uint32)
    document[slot], mark[slot] = first, fingerprints(key[first])
    copies = np.zeros(len(first), np.int64)
    copies[slot] = np.diff(np.append(first, len(key)))
    index = io.BytesIO()
    np.savez(index, sizes=places.sizes, bits=np.packbits(places.bits), document=document, copies=copies, mark=mark, starts=np.concatenate([[0], np.cumsum(count)]))
    with store.open_output_stream(f"{name}.{attempt}.idx") as out:
        out.write(index.getvalue())
    for kind in ("bin", "idx"):
        store.move(f"{name}.{attempt}.{kind}", f"{name}.{kind}")
    last = int(key[-1]) if nulls < len(key) else None
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "last_key": last, "documents": len(key), "tokens": int(count.sum()), "width": width}],
        schema=pa.schema([("shard", pa.int32()), ("last_key", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64()), ("width", pa.int32())]),
    )


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary_size: int, key: str = "doc_id", text: str = "text", shards: int | None = None) -> None:
    """Encodes whole texts, adds ``end_id`` to each and writes the store into an empty ``folder``.

    The folder must be one that all executors share. ``shards`` defaults to the
    session's number of shuffle partitions. Null and empty texts are a single end
    id. Rows with equal keys are stored side by side. Rows without a key come
    first; they are stored, but keyed access can't reach them.
    """
    spark = docs.sparkSession
    width = 2 if vocabulary_size <= 1 << 16 else 4
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange(shards, "key").sortWithinPartitions("key")
    ordered.mapInArrow(lambda batches: _write_shard(batches, folder, tokenizer, end_id, width), SHARDS).write.parquet(f"{folder}/shards")


class _Shard:
    """An open shard: its index in memory, its ids in the file."""

    def __init__(self, folder: str, shard: int, width: int):
        store, root = FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/ids-{shard:05d}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
            self.index = {k: index[k] for k in index.files}
        sizes = self.index["sizes"]
        self.places = KeyHash(sizes, np.unpackbits(self.index["bits"], count=int(sizes.sum())))
        self.file, self.width = store.open_input_file(f"{root}/ids-{shard:05d}.bin"), width

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stored documents of the keys: positions in ``keys`` and document numbers."""
        slot = self.places.slots(keys)
        known = np.flatnonzero(slot >= 0)
        known = known[self.index["mark"][slot[known]] == fingerprints(keys[known])]
        copies = self.index["copies"][slot[known]]
        step = np.arange(int(copies.sum())) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(known, copies), np.repeat(self.index["document"][slot[known]], copies) + step

    def ids(self, document: int) -> np.ndarray:
        start, end = self.index["starts"][document : document + 2]
        return np.frombuffer(self.file.read_at(int(end - start) * self.width, int(start) * self.width), f"<u{self.width}")


def read_ids(spark: SparkSession, folder: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Ids of the documents with the given keys, through the index.

    Returns the key, start (ids of all stored documents before it), n_tokens and ids
    (little-endian unsigned 32-bit). Repeated and null keys are looked up once and not
    at all; unknown keys give no row (a foreign key passes its 32-bit fingerprint once
    in four billion times). A key that was stored several times gives a row for each.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    placed = shards.select("shard", "last_key", "width", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))
    listed = sorted((r.last_key, r.shard, r.width, r.before) for r in placed.where("last_key IS NOT NULL").collect())  # one row per shard
    last = np.array([x[0] for x in listed], np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, shard = -1, None
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            of = np.searchsorted(last, wanted)
            for place in np.unique(of[of < len(listed)]):
                _, number, width, before = listed[place]
                if at != place:
                    at, shard = place, _Shard(folder, number, width)
                own = wanted[of == place]
                positions, documents = shard.find(own)
                for low in range(0, len(documents), 1000):
                    part = documents[low : low + 1000]
                    ids = [shard.ids(d).astype("<u4") for d in part]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[positions[low : low + 1000]]), pa.array(shard.index["starts"][part] + before), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                        names=["key", "start", "n_tokens", "ids"],
                    )

    wanted = keys.select(F.col(key).cast("long").alias("key")).where("key IS NOT NULL").distinct()
    wanted = wanted.repartitionByRange(max(1, len(listed)), "key").sortWithinPartitions("key")
    return wanted.mapInArrow(look_up, "key long, start long, n_tokens long, ids binary").withColumnRenamed("key", key)
