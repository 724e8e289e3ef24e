"""Word shingles of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridpanel.llm.chunks import text_bytes
from gridpanel.llm.keyhash import mix

#: Bytes of text whose words are hashed at a time.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Random values of the bytes; A-Z have those of a-z, white space has none.
_VALUES = mix(np.arange(256, dtype=np.uint64), 77)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept by the worker."""
    if not _powers or len(_powers[0]) < size:
        with np.errstate(over="ignore"):
            _powers[:] = [np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))) for base in (_BASE, _INVERSE)]
    return _powers


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in ``data``, and the borders between the texts in them.

    A word is a run of bytes other than the ASCII white space; A-Z count as a-z.
    """
    parts, ends, done, at = [np.zeros(0, np.uint64)], np.zeros(len(bounds), np.int64), 0, 0
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    while at < len(data):
        size = BLOCK_BYTES
        while True:
            end = min(at + size, len(data))
            if end == len(data):
                break
            breaks = np.flatnonzero(_BLANK[data[at:end]] | border[at:end])
            if len(breaks) and breaks[-1]:
                end = at + int(breaks[-1])
                break
            size *= 2
        own, cut = data[at:end], border[at : end + 1]
        ink = ~_BLANK[own]
        starts = np.flatnonzero(ink & (cut[:-1] | np.concatenate([[True], ~ink[:-1]])))
        stops = np.flatnonzero(ink & (cut[1:] | np.concatenate([~ink[1:], [True]]))) + 1
        with np.errstate(over="ignore"):
            power, inverse = _power_tables(max(len(own) + 1, BLOCK_BYTES + 1))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[own] * power[: len(own)], dtype=np.uint64)])
            parts.append(mix((total[stops] - total[starts]) * inverse[starts], 0))
        inside = slice(np.searchsorted(bounds, at), np.searchsorted(bounds, end))
        ends[inside] = done + np.searchsorted(starts, bounds[inside] - at)
        done += len(starts)
        at = end
    ends[np.searchsorted(bounds, len(data)) :] = done
    return np.concatenate(parts), ends


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, bounds = word_hashes(*text_bytes(texts))
    base = np.uint64(_BASE)
    with np.errstate(over="ignore"):
        count = max(0, len(hashes) - words + 1)
        runs = np.zeros(count, np.uint64)
        for i in range(words):
            runs = runs * base + hashes[i : i + count]
        runs = mix(runs, 1)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= words:
                found = np.sort(runs[start : end - words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif end > start:
                short = np.uint64(end - start)
                for h in hashes[start:end]:
                    short = short * base + h
                yield mix(np.array([short]), 2)
            else:
                yield np.zeros(0, np.uint64)
