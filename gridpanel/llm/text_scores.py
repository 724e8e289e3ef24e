"""Probabilities of texts under a language model whose n-gram counts lie in a Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridpanel.llm.chunks import portions, text_bytes
from gridpanel.llm.keyhash import mix
from gridpanel.llm.shingles import word_hashes
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Hashes of the marks before and after each text.
START, END = (np.uint64(x) for x in (0x5BD1E995A1B2C3D4, 0xE17A1465C0FFEE11))
#: Counts are kept to the nearest lower one of these: 1, 2, 3, 4, 6, 8, 12, 18, ...
LEVELS = np.unique(np.ceil(1.5 ** np.arange(0, 100)).astype(np.int64))
#: Bits of the filter for each entry. An absent entry is taken for a present one about once in 60 times.
ENTRY_BITS = 10
#: Text behind one segment of the model, and text whose grams a task counts or looks up at a time.
SEGMENT_BYTES, COUNTED_BYTES, LOOKED_UP_BYTES = 4 << 20, 2 << 20, 1 << 20

_LOW = np.concatenate([[0], LEVELS]).astype(np.float64)
_HIGH = np.concatenate([[0], LEVELS[1:] - 1, [LEVELS[-1]]]).astype(np.float64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def marked_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words between two start marks and an end mark, and each text's first place."""
    hashes, bounds = word_hashes(*text_bytes(texts))
    many = np.arange(len(texts))
    first = bounds[:-1] + 3 * many
    tokens = np.empty(len(hashes) + 3 * len(texts), np.uint64)
    tokens[np.arange(len(hashes)) + np.repeat(3 * many + 2, np.diff(bounds))] = hashes
    tokens[first] = tokens[first + 1] = START
    tokens[bounds[1:] + 3 * many + 2] = END
    return tokens, first


def grams(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the pairs and the triples that end at each place, and whether a text has one there."""
    pairs, triples = np.zeros_like(tokens), np.zeros_like(tokens)
    with np.errstate(over="ignore"):
        pairs[1:] = mix(tokens[:-1] * _BASE + tokens[1:], 11)
        triples[2:] = mix(pairs[1:-1] * _BASE + tokens[2:], 12)
    has_pair = np.ones(len(tokens), bool)
    has_pair[first] = False
    has_triple = has_pair.copy()
    has_triple[first + 1] = False
    return pairs, triples, has_pair, has_triple


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)


def _entry(grams_: np.ndarray, level: np.ndarray | int, first: np.ndarray | int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where the filter notes that a gram reaches a level: a word of 64 bits, and up to five bits in it."""
    low = grams_ & np.uint64(0xFFFFFFFF)
    key = mix(low | (np.asarray(level).astype(np.uint64) << np.uint64(32)), 13)
    word = first + ((key >> np.uint64(32)) * np.asarray(size).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(len(key), np.uint64)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << ((key >> np.uint64(shift)) & np.uint64(63))
    return word, bits


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _squeezed(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as compressed steps, their bytes sorted by rank."""
    steps = np.diff(values, prepend=np.uint32(0)).astype("<u4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unsqueezed(packed: bytes, count: int) -> np.ndarray:
    if not count:
        return np.zeros(0, np.uint64)
    steps = np.frombuffer(pa.decompress(packed, 4 * count, "zstd", asbytes=True), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u4").ravel(), dtype=np.uint64)


def _learn(docs: DataFrame, segments: int) -> DataFrame:
    """Word counts and filter of each segment of the model, from the texts of ``docs``.

    A segment has its share of all hashes. Exact word counts keep the whole hash. Pairs and
    triples are told apart by their segment and 32 bits, which confuses far fewer of them
    than the filter itself does.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch.column(0), len(batch), COUNTED_BYTES):
                tokens, first = marked_tokens(batch.column(0)[part])
                pairs, triples, has_pair, has_triple = grams(tokens, first)
                words, word_counts = np.unique(tokens[has_pair], return_counts=True)
                segment = _segment(words, segments)
                order = np.lexsort((words, segment))
                words, word_counts, a = words[order], word_counts[order].astype("<u4"), np.searchsorted(segment[order], np.arange(segments + 1))
                # A gram's segment above its 32 bits, so that one sort both counts and deals them.
                pieces = np.concatenate([pairs[has_pair], triples[has_triple]])
                pieces = (pieces >> np.uint64(32)) % np.uint64(segments) << np.uint64(32) | pieces & np.uint64(0xFFFFFFFF)
                pieces, piece_counts = np.unique(pieces, return_counts=True)
                b = np.searchsorted(pieces, np.arange(segments + 1, dtype=np.uint64) << np.uint64(32))
                pieces, piece_counts = pieces & np.uint64(0xFFFFFFFF), piece_counts.astype("<u4")
                used, pieces = np.flatnonzero((np.diff(a) > 0) | (np.diff(b) > 0)), pieces.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(used), *(pa.array([x[a[s] : a[s + 1]].tobytes() for s in used], pa.binary()) for x in (words, word_counts)),
                        pa.array([_squeezed(pieces[b[s] : b[s + 1]]) for s in used], pa.binary()),
                        pa.array([pa.compress(piece_counts[b[s] : b[s + 1]].tobytes(), "zstd", asbytes=True) for s in used], pa.binary()), pa.array(b[used + 1] - b[used]),
                    ],
                    names=["segment", "words", "word_counts", "grams", "gram_counts", "many"],
                )

    def build(rows: pa.Table) -> pa.Table:
        def joined(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

        words, word_counts = _counted(joined("words", "<u8"), joined("word_counts", "<u4").astype(np.int64))
        many = rows.column("many").to_pylist()
        pieces = np.concatenate([_unsqueezed(x, n) for x, n in zip(rows.column("grams").to_pylist(), many, strict=True)])
        counts = np.frombuffer(b"".join(pa.decompress(x, 4 * n, "zstd", asbytes=True) for x, n in zip(rows.column("gram_counts").to_pylist(), many, strict=True)), "<u4")
        pieces, counts = _counted(pieces, counts.astype(np.int64))
        level = np.searchsorted(LEVELS, counts, side="right")
        bits = np.zeros(int(level.sum()) * ENTRY_BITS // 64 + 1, np.uint64)
        for reached in range(1, int(level.max(initial=0)) + 1):
            np.bitwise_or.at(bits, *_entry(pieces[level >= reached], reached, 0, len(bits)))
        return pa.table({"segment": rows.column("segment")[:1], "words": [words.tobytes()], "counts": [word_counts.tobytes()], "bits": [bits.tobytes()], "distinct": [len(words)], "tokens": [int(word_counts.sum())]})

    parts = docs.mapInArrow(count, "segment long, words binary, word_counts binary, grams binary, gram_counts binary, many long")
    return parts.groupBy("segment").applyInArrow(build, "segment long, words binary, counts binary, bits binary, distinct long, tokens long")


class Slice:
    """Some segments of the model, as the workers look them up."""

    def __init__(self, rows: pa.Table, segments: int):
        own = rows.column("segment").to_numpy()
        self.segments, self.first, self.size = segments, np.zeros(segments, np.int64), np.zeros(segments, np.int64)
        self.size[own] = [len(x.as_buffer()) // 8 for x in rows.column("bits")]
        self.first[own] = np.cumsum(self.size[own]) - self.size[own]
        self.bits = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("bits"))])
        words, counts = (np.concatenate([np.zeros(0, k), *(np.frombuffer(x.as_buffer(), k) for x in rows.column(n))]) for n, k in (("words", np.uint64), ("counts", np.int64)))
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def owns(self, hashes: np.ndarray) -> np.ndarray:
        return self.size[_segment(hashes, self.segments)] > 0

    def word_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Exact counts of words; 0 for unknown ones."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.counts[place], 0)

    def gram_levels(self, hashes: np.ndarray) -> np.ndarray:
        """Levels of the grams' counts: the filter is asked for one level after the other, until it says no."""
        found, back = np.unique(hashes, return_inverse=True)
        segment, levels, asked = _segment(found, self.segments), np.zeros(len(found), np.uint8), np.arange(len(found))
        for level in range(1, len(LEVELS) + 1):
            word, bits = _entry(found[asked], level, self.first[segment[asked]], self.size[segment[asked]])
            asked = asked[self.bits[word] & bits == bits]
            if not len(asked):
                break
            levels[asked] = level
        return levels[back]


def _situations(levels: np.ndarray) -> np.ndarray:
    """Levels of the word, pair and triple that end at each place but the first two, and of those one place before."""
    words, pairs, triples = levels
    # A gram is no more frequent than the shorter ones in it; this corrects the filter's errors.
    pairs = np.minimum(pairs, np.minimum(words, np.concatenate([[0], words[:-1]])))
    triples = np.minimum(triples, np.minimum(pairs, np.concatenate([[0], pairs[:-1]])))
    right = np.stack([words, pairs, triples])
    return np.concatenate([right[:, 2:], right[:, 1:-1]]).astype(np.uint8)


def _evidence(situations: np.ndarray, tokens: int, distinct: int, less: int = 0) -> tuple[np.ndarray, ...]:
    """Shares of the token in each situation: among all tokens, after the last one and after
    the last two; and for these two, the kind of context.

    A gram counts with the least count of its level and its context with the greatest, so
    shares never add up to over 1. ``less`` is taken from each count. The kind holds the
    context's level and whether the text was on known ground one place before.
    """
    low, high = (np.maximum(x[situations] - less, 0) for x in (_LOW, _HIGH))
    found = [(low[0] + 0.5) / (tokens + 0.5 * (distinct + 1))]
    for gram, context in ((1, 3), (2, 4)):
        there = high[context] > 0
        share = np.divide(low[gram], high[context], out=np.zeros(len(there)), where=there)
        found += [share, np.where(there, 2 * situations[context].astype(np.int64) + (low[gram + 3] > 0), 0)]
    return tuple(found)


def _weights(share: np.ndarray, shorter: np.ndarray, kind: np.ndarray, many: np.ndarray, rounds: int = 30) -> np.ndarray:
    """For each kind of context, the weight of its shares beside the shorter context's that makes the tokens most likely."""
    weight, seen = np.full(2 * len(_LOW), 0.5), np.bincount(kind, many, 2 * len(_LOW))
    for _ in range(rounds):
        own = weight[kind] * share
        weight = (np.bincount(kind, many * own / (own + (1 - weight[kind]) * shorter), 2 * len(_LOW)) + 0.5) / (seen + 1)
        weight[0] = 0  # an unknown context says nothing
    return weight


def fit_weights(noted: DataFrame, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of pairs and triples from all training texts, each token judged by the counts of all other occurrences.

    ``noted`` holds the texts' levels. Tokens in the same situation count together, so that
    only the different situations are left, whose number depends on the levels and not on
    the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in portions(batch.column(0), len(batch), LOOKED_UP_BYTES):
                levels, is_token, _ = _places(batch.column(0)[cut])
                found = np.zeros((int(is_token[2:].sum()), 8), np.uint8)
                found[:, :6] = _situations(levels)[:, is_token[2:]].T
                found[:, 5] = np.minimum(found[:, 5], 2)  # it only tells whether the triple before occurs elsewhere
                keys, many = np.unique(found.view("<i8").ravel(), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(many)], names=["situation", "many"])

    counted = noted.mapInArrow(count, "situation long, many long").groupBy("situation").agg(F.sum("many").alias("many")).orderBy("situation").toArrow()
    situations = counted.column("situation").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6].T
    many = counted.column("many").to_numpy().astype(float)
    one, two, kind_two, three, kind_three = _evidence(situations, tokens, distinct, less=1)
    pair = _weights(two, one, kind_two, many)
    return pair, _weights(three, pair[kind_two] * two + (1 - pair[kind_two]) * one, kind_three, many)


def log_probabilities(levels: np.ndarray, weights: tuple[np.ndarray, np.ndarray], tokens: int, distinct: int) -> np.ndarray:
    """Log10 probability of the token at each place but the first two."""
    one, two, kind_two, three, kind_three = _evidence(_situations(levels), tokens, distinct)
    two = weights[0][kind_two] * two + (1 - weights[0][kind_two]) * one
    return np.log10(weights[1][kind_three] * three + (1 - weights[1][kind_three]) * two)


def _remove(spark: SparkSession, path: str) -> None:
    """Removes a table that this run has written and no longer needs."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", slice_bytes: int = 80 << 20) -> DataFrame:
    """Scores every text by a trigram model of the texts where ``training`` holds.

    Tokens are words (parted by ASCII white space, A-Z as a-z) and one end for each text.
    Counts of pairs and triples lie in a Bloom filter by levels that grow by half; exact word
    counts lie beside it. Both grow with the corpus. They go to the workers in slices of about
    ``slice_bytes``. With more than one slice the texts are read again for each, and what
    a slice knows of them is noted for the next. The weights of pairs and triples are fitted
    on all training texts.

    Returns per row: the key, held_out (not used for training), n_tokens, n_known (tokens
    that occur in training texts), train_tokens, base_score (log10 probability by word
    counts alone, each with half a count more) and score (log10 probability by the model).
    Null and empty texts are a single end. Rows with null or repeated keys are scored one by
    one; where ``training`` is null, a row is held out. Without training texts every count is 0.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "text-scores")
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), (~F.coalesce(training, F.lit(False))).alias("held_out"))
    kind = rows.schema["key"].dataType.simpleString()
    taught = rows.where("NOT held_out").select("text")
    size, texts = taught.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    segments = size // SEGMENT_BYTES + 1
    model, _ = write_and_reload(spark, _learn(taught, segments), f"{folder}/model")
    held = F.octet_length("bits") + F.octet_length("words") + F.octet_length("counts")
    total, distinct, tokens = (int(x or 0) for x in model.agg(F.sum(held), F.sum("distinct"), F.sum("tokens")).first())
    # The start mark is counted once for each text and is no token.
    distinct, tokens = distinct - (texts > 0), tokens - texts
    scale, slices = tokens + 0.5 * (distinct + 1), total // slice_bytes + 1

    rows = rows.select("*", F.lit(None).cast("binary").alias("levels"), F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("known"))
    for number in range(slices):
        part = model.where(F.col("segment") % slices == number).select("segment", "words", "counts", "bits").toArrow()
        sent = spark.sparkContext.broadcast(Slice(part, segments))
        del part

        def look(batches: Iterator[pa.RecordBatch], sent=sent, last=number == slices - 1) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for cut in portions(batch.column(1), len(batch), LOOKED_UP_BYTES):
                    yield _looked_up(batch.slice(cut.start, cut.stop - cut.start), sent.value, last, scale)

        looked = rows.mapInArrow(look, f"key {kind}, text string, held_out boolean, levels binary, base double, known long")
        looked.write.option("compression", "zstd").parquet(f"{folder}/slice-{number}")
        rows = spark.read.parquet(f"{folder}/slice-{number}")
        sent.unpersist()
        if number:  # the texts are kept once, however many slices there are
            _remove(spark, f"{folder}/slice-{number - 1}")

    weights = fit_weights(rows.where("NOT held_out").select("levels"), tokens, distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cut in portions(batch.column(1), len(batch), LOOKED_UP_BYTES):
                part = batch.slice(cut.start, cut.stop - cut.start)
                levels, is_token, first = _places(part.column(1))
                logs = np.zeros(len(is_token))
                logs[2:] = log_probabilities(levels, weights, tokens, distinct)
                logs[~is_token] = 0
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(np.append(first, len(logs))) - 2), pa.array(np.add.reduceat(logs, first)), *part.columns[2:]],
                    names=["key", "n_tokens", "score", "held_out", "known", "base"],
                )

    scored = rows.select("key", "levels", "held_out", "known", "base").mapInArrow(score, f"key {kind}, n_tokens long, score double, held_out boolean, known long, base double")
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score"
    )


def _places(noted: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Noted levels of some texts in one array, which places hold tokens, and each text's first place."""
    each = [np.frombuffer(x.as_buffer(), np.uint8).reshape(3, -1) for x in noted]
    levels = np.concatenate([np.zeros((3, 0), np.uint8), *each], axis=1)
    first = np.cumsum([0, *(x.shape[1] for x in each)])[:-1]
    is_token = np.ones(levels.shape[1], bool)
    is_token[first] = is_token[first + 1] = False
    return levels, is_token, first


def _looked_up(batch: pa.RecordBatch, own: Slice, last: bool, scale: float) -> pa.RecordBatch:
    """Adds what a slice of the model knows of some texts. After the last slice the texts are left out."""
    hashes, first = marked_tokens(batch.column(1))
    pairs, triples, has_pair, has_triple = grams(hashes, first)
    levels = np.zeros((3, len(hashes)), np.uint8) if batch.column(3).null_count else _places(batch.column(3))[0]
    mine = np.flatnonzero(own.owns(hashes) & has_pair)
    counts = own.word_counts(hashes[mine])
    levels[0, mine] = np.searchsorted(LEVELS, counts, side="right")
    for row, found, there in ((1, pairs, has_pair), (2, triples, has_triple)):
        there = np.flatnonzero(there & own.owns(found))
        levels[row, there] = own.gram_levels(found[there])
    # Sums over each text's tokens, without its start marks.
    logs, known, is_token = np.zeros(len(hashes)), np.zeros(len(hashes), np.int64), has_triple[mine]
    logs[mine[is_token]] = np.log10((counts[is_token] + 0.5) / scale)
    known[mine[is_token]] = counts[is_token] > 0
    ends = np.append(first[1:], len(hashes))
    return pa.RecordBatch.from_arrays(
        [
            batch.column(0), pa.nulls(len(batch), pa.string()) if last else batch.column(1), batch.column(2), pa.array([levels[:, a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
            pa.array(batch.column(4).to_numpy() + np.add.reduceat(logs, first)), pa.array(batch.column(5).to_numpy() + np.add.reduceat(known, first)),
        ],
        names=["key", "text", "held_out", "levels", "base", "known"],
    )
