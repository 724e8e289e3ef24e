"""Packing of documents into training sequences whose lengths are powers of two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridpanel.llm.chunks import ChunkTable, encoder, portions, with_end

#: Documents and bytes of text that a task cuts at a time.
CUT_ROWS, CUT_BYTES = 1000, 1 << 20

PIECES = "start long, length long, doc_tokens long, ids binary"


def piece_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Splits each length into pieces of ``longest`` and then the powers of two of the rest.

    Returns each piece's document (its position in ``tokens``) and length, in order.
    """
    powers = longest >> np.arange(longest.bit_length())
    counts = np.concatenate([(tokens // longest)[:, None], (tokens[:, None] & powers[1:]) != 0], axis=1).astype(np.int64)
    docs = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
    return docs, np.repeat(np.tile(powers, len(tokens)), counts.ravel())


def pack(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", longest: int = 4096) -> DataFrame:
    """Cuts every document into pieces whose lengths are powers of two, each a sequence of its own.

    No sequence crosses documents and none needs padding. Sequences of one
    ``bucket`` (the power of two) have equal length, so batches are drawn bucket by
    bucket. ``longest`` must be a power of two.

    Returns per piece: the key, start (the document's ids before it), length,
    doc_tokens, ids (little-endian unsigned 32-bit), bucket, sequence_id and offset
    (0: a piece begins its sequence). A null or empty text is a single end id.
    Repeated rows and null keys are packed as separate documents. Documents are
    cut where they lie, without a shuffle; other columns are left out.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def pieces(table: ChunkTable, keys: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        ids, bounds = with_end(*table.per_text(texts), end_id)
        tokens = np.diff(bounds)
        doc, length = piece_lengths(tokens, longest)
        ends = np.cumsum(length)
        payload = pa.Array.from_buffers(
            pa.large_binary(), len(length), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
        )
        for at in range(0, len(length), 10_000):
            part = slice(at, at + 10_000)
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(doc[part])), pa.array(ends[part] - length[part] - bounds[:-1][doc[part]]), pa.array(length[part]), pa.array(tokens[doc[part]]), payload[at : at + 10_000].cast(pa.binary())],
                names=["key", "start", "length", "doc_tokens", "ids"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = encoder(tokenizer)
        for batch in batches:
            for run in portions(batch.column(1), CUT_ROWS, CUT_BYTES):
                yield from pieces(table, batch.column(0)[run], batch.column(1)[run])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, {PIECES}").select(
        F.col("key").alias(key), "start", "length", "doc_tokens", "ids",
        F.log2("length").cast("int").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
