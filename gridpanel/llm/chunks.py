"""Work on whole texts through their distinct chunks.

Tokenizers treat the pieces between certain borders on their own, so a result for
a chunk holds wherever the chunk occurs. Texts are cut at such borders, and each
distinct chunk is worked out once per block of text and kept for later blocks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut and looked up at a time.
BLOCK_BYTES = 1 << 20
#: Chunks whose results a worker keeps, and chunks worked out at a time.
KEPT_CHUNKS, WORKED_CHUNKS = 400_000, 2000

_WORD, _STOP, _SPACE, _LINE, _INK, _ASCII_INK = 1, 2, 4, 8, 16, 32


def _byte_classes() -> np.ndarray:
    """Classes of bytes. Ink starts a character that is surely not white space:
    visible ASCII, or a lead byte whose characters include none. A "<" may begin a special
    token, before which tokenizers treat white space as at the end of a text."""
    table = np.zeros(256, np.uint8)
    table[0x21:0x7F] |= _INK | _ASCII_INK
    table[ord("<")] = 0
    table[0xC3:0xE0] |= _INK
    table[0xE4:0xF5] |= _INK
    for low, high in (("0", "9"), ("A", "Z"), ("a", "z")):
        table[ord(low) : ord(high) + 1] |= _WORD
    for stop in ".,":
        table[ord(stop)] |= _STOP
    table[ord(" ")] |= _SPACE
    table[ord("\n")] |= _LINE
    return table


BYTE_CLASSES = _byte_classes()


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes at which a text may be cut without changing its tokens.

    These are a space before ink, a full stop or comma after a letter or digit,
    and both sides of a single line feed between ink. Neither word pattern of the
    byte-level tokenizers joins characters across them.
    """
    starts = np.zeros(len(data), bool)
    if len(data) < 2:
        return starts
    kind = BYTE_CLASSES[data]
    before, after = kind[:-1], kind[1:]
    starts[:-1] |= (before & _SPACE != 0) & (after & _INK != 0)
    starts[1:] |= (before & _WORD != 0) & (after & _STOP != 0)
    lines = np.flatnonzero((kind[:-2] & _ASCII_INK != 0) & (kind[1:-1] & _LINE != 0) & (kind[2:] & _INK != 0))
    starts[lines + 1] = True
    starts[lines + 2] = True
    return starts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the borders between the texts (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def portions(texts: pa.Array, rows: int, size: int) -> Iterator[slice]:
    """Cuts a column of texts into runs of up to ``rows`` texts and about ``size`` bytes.

    A longer text is a run of its own. So what a worker holds at a time doesn't depend on
    how many texts arrive together.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = int(ends[at - 1]) if at else 0
        end = max(at + 1, min(at + rows, int(np.searchsorted(ends, before + size, side="right"))))
        yield slice(at, end)
        at = end


def blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Cuts the bytes of many texts into blocks: each block's position and its chunk starts.

    Blocks end where a chunk ends, so a text of any length takes bounded memory.
    """
    at = 0
    while at < len(data):
        size = BLOCK_BYTES
        while True:
            end = min(at + size, len(data))
            starts = chunk_starts(data[at:end])
            own = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
            starts[own] = True
            starts[0] = True
            cut = np.flatnonzero(starts)
            if end == len(data):
                break
            if len(cut) > 1:  # the last chunk may go on beyond the block
                end, cut = at + int(cut[-1]), cut[:-1]
                break
            size *= 2
        yield at, np.append(cut, end - at)
        at = end


class ChunkTable:
    """Lists of numbers for chunks, worked out once and kept up to a limit."""

    def __init__(self, work: Callable[[list[str]], list[list[int]]], kept: int = KEPT_CHUNKS):
        self.work, self.kept = work, kept
        self.rows: dict[bytes, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.uint32)

    def lists(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of all chunks in order, and how many each chunk has."""
        column = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        coded = column.dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        rows = np.fromiter((self.rows.get(c, -1) for c in chunks), np.int64, len(chunks))
        new = np.flatnonzero(rows < 0)
        all_lengths, all_values = [self.lengths], [self.values]
        for at in range(0, len(new), WORKED_CHUNKS):
            found = self.work([chunks[i].decode("utf-8", "replace") for i in new[at : at + WORKED_CHUNKS]])
            all_lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            all_values.append(np.fromiter((v for x in found for v in x), np.uint32))
        lengths, values = np.concatenate(all_lengths), np.concatenate(all_values)
        rows[new] = len(self.lengths) + np.arange(len(new))
        if len(lengths) <= self.kept:
            self.rows.update(zip((chunks[i] for i in new), rows[new].tolist(), strict=True))
            self.lengths, self.values = lengths, values
        at = rows[coded.indices.to_numpy()]
        first = (np.cumsum(lengths) - lengths)[at]
        counts = lengths[at]
        ends = np.cumsum(counts)
        places = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first - (ends - counts), counts)
        return values[places], counts

    def per_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Values of all texts in order, and the borders between the texts."""
        data, bounds = text_bytes(texts)
        parts, ends, done = [np.zeros(0, np.uint32)], np.zeros(len(bounds), np.int64), 0
        for at, cuts in blocks(data, bounds):
            values, counts = self.lists(data[at : at + int(cuts[-1])], cuts)
            before = np.concatenate([[0], np.cumsum(counts)]) + done
            inside = slice(np.searchsorted(bounds, at), np.searchsorted(bounds, at + int(cuts[-1])))
            ends[inside] = before[np.searchsorted(cuts, bounds[inside] - at)]
            parts.append(values)
            done = int(before[-1])
        ends[np.searchsorted(bounds, len(data)) :] = done
        return np.concatenate(parts), ends


_ENCODERS: dict[str, ChunkTable] = {}


def encoder(path: str) -> ChunkTable:
    """Token ids by a tokenizer file, one table for each worker process."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        _ENCODERS[path] = ChunkTable(lambda chunks: [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])
    return _ENCODERS[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Adds an end id after each text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
