"""Counts of greedy longest-match word pieces, without building the pieces."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from gridpanel.llm.chunks import ChunkTable

#: A word is a run of letters, one digit, or a run of other visible characters.
WORDS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Follows the last byte of a word, as some pieces hold only at a word's end.
WORD_END = 256


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones
    stand for themselves, the rest follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Pieces of a byte-level tokenizer file as byte values; the mark </w> becomes ``WORD_END``."""
    model = json.load(open(path, encoding="utf-8"))["model"]
    mark, of = model.get("end_of_word_suffix") or "", byte_characters()
    pieces = []
    for piece in model["vocab"]:
        last = bool(mark) and piece.endswith(mark)
        body = piece[: len(piece) - len(mark)] if last else piece
        if all(c in of for c in body):
            pieces.append((*(of[c] for c in body), *[WORD_END] * last))
    return pieces


class PieceCounter:
    """An automaton that reads each symbol of a word once.

    States are the nodes of the vocabulary's trie. Where no child fits the next
    symbol, the failure link leads to the node of the text that is left once the
    longest pieces are taken off, and ``popped`` says how many pieces those were.
    A piece without the end mark cannot take a word's last byte, as that would leave
    the bare mark. So ``ending`` holds how many pieces spell a node's text at a word's
    end, with shorter pieces where needed (0: none do).
    """

    def __init__(self, vocabulary: Iterable[tuple[int, ...]]):
        self.child: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in vocabulary:
            node = 0
            for symbol in piece:
                if symbol not in self.child[node]:
                    self.child[node][symbol] = len(self.child)
                    self.child.append({})
                    whole.append(False)
                node = self.child[node][symbol]
            whole[node] = node > 0
        self.link, self.popped, self.ending = [-1] * len(self.child), [0] * len(self.child), [0] * len(self.child)
        bare = WORD_END in self.child[0]
        self.ending[0] = int(bare)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in self.child[parent].items():
                queue.append(node)
                rest, count = self.link[parent], self.popped[parent]
                while rest >= 0 and symbol not in self.child[rest]:
                    count += self.popped[rest]
                    rest = self.link[rest]
                if rest >= 0:
                    rest = self.child[rest][symbol]
                if WORD_END in self.child[node]:
                    self.ending[node] = 1
                elif whole[node] and bare:
                    self.ending[node] = 2
                elif rest >= 0 and self.ending[rest]:
                    self.ending[node] = count + self.ending[rest]
                if whole[node]:
                    self.link[node], self.popped[node] = 0, 1
                elif rest >= 0:
                    self.link[node], self.popped[node] = rest, count

    def count(self, word: Iterable[int]) -> int:
        """Pieces of a word; 1 (an unknown word) if the vocabulary cannot spell it."""
        node = total = 0
        for symbol in word:
            if symbol == WORD_END:
                return total + self.ending[node] if self.ending[node] else 1
            while symbol not in self.child[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.child[node][symbol]
        while node > 0:
            total += self.popped[node]
            node = self.link[node]
        return 1 if node < 0 else total


_COUNTERS: dict[str, ChunkTable] = {}


def chunk_counter(path: str) -> ChunkTable:
    """Piece counts of chunks, one table for each worker process."""
    if path not in _COUNTERS:
        automaton = PieceCounter(read_vocabulary(path))

        def counts(chunks: list[str]) -> list[list[int]]:
            return [[sum(automaton.count((*w.encode(), WORD_END)) for w in WORDS.findall(c.lower()))] for c in chunks]

        _COUNTERS[path] = ChunkTable(counts)
    return _COUNTERS[path]


def count_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of greedy longest-match word pieces of each whole text.

    Returns the key and n_tokens. A null or empty text has 0 pieces. Every input row
    gives one row, repeated and null keys included; other columns are left out.
    ``vocabulary`` is a byte-level tokenizer file whose pieces are used as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = chunk_counter(vocabulary)
        for batch in batches:
            values, bounds = table.per_text(batch.column(1))
            before = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(before[bounds[1:]] - before[bounds[:-1]])], names=["key", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_tokens long").withColumnRenamed("key", key)
