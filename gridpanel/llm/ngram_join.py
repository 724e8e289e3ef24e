"""Similarity join of documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridpanel.llm.components import components
from gridpanel.llm.keyhash import mix
from gridpanel.llm.shingles import shingle_sets
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Smallest hashes of a set by which documents meet. At a similarity of 0.75 two sets
#: share none of them once in 4**32 pairs.
MEETING_HASHES = 32
#: A shingle in more documents is common. Documents meet at it only if over a quarter of
#: their meeting hashes are common; the others of a similar pair share rarer ones.
COMMON = 300
#: Documents of a tile that are compared in one block.
BLOCK_ROWS = 5000


def _bitmap(hashes: np.ndarray) -> bytes:
    """Signature with a bit for each shingle, four to eight bits wide per shingle."""
    width = 1 << min(16, max(8, int(4 * len(hashes) - 1).bit_length()))
    bits = np.zeros(width, bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def profiles(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Size, digest, meeting hashes and bitmap of each document's shingle set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, least, bits = [], [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                size.append(len(found))
                one.append(int(mix(found, 3).sum(dtype=np.uint64).astype(np.int64)))
                two.append(int(mix(found, 4).sum(dtype=np.uint64).astype(np.int64)))
                least.append(found[:MEETING_HASHES].astype(np.int64))
                bits.append(_bitmap(mix(found, 5)))
            places = np.concatenate([[0], np.cumsum([len(x) for x in least])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.ListArray.from_arrays(places, np.concatenate([np.zeros(0, np.int64), *least])), pa.array(bits, pa.binary())],
                names=["id", "size", "digest", "digest2", "least", "bits"],
            )

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(profile, "id long, size long, digest long, digest2 long, least array<long>, bits binary")


def _tiles(sets: DataFrame, similarity: float) -> DataFrame:
    """Rows (key, band, visits, id, size, weight): documents that may be similar share a key and a size band.

    A document belongs to the band of its size and visits the next, and sizes of similar
    pairs differ by less than a band. Visitors have met each other in their own band.
    Keys with the same documents give one tile.
    """
    met = sets.select("id", "size", F.explode("least").alias("key"))
    shared = met.groupBy("key").agg(F.count("*").alias("docs"), F.bit_xor(F.xxhash64("id")).alias("who"), F.sum("size").alias("sizes")).where("docs > 1")
    rows = met.join(shared, "key")
    common = rows.where(F.col("docs") > COMMON).groupBy("id").agg(F.count("*").alias("common"))
    # How typical a document is of those around it: the more of its shingles are widespread, the more.
    typical = rows.groupBy("id").agg(F.sum("docs").alias("weight"))
    kept = shared.groupBy("docs", "who", "sizes").agg(F.min("key").alias("key")).select("key")
    rows = rows.join(kept, "key", "left_semi").join(common, "id", "left").join(typical, "id")
    rows = rows.where((F.col("docs") <= COMMON) | (F.col("common") * 4 > F.least("size", F.lit(MEETING_HASHES))))
    band = F.floor(F.log("size") / F.log(F.lit(1.005 / similarity)))
    return rows.select("key", F.posexplode(F.array(band, band + 1)).alias("visits", "band"), "id", "size", "weight")


def _blocked(tiles: DataFrame) -> DataFrame:
    """Splits large tiles into blocks and sends each row to every pair of blocks that has its own."""
    counts = tiles.groupBy("key", "band").agg(F.count("*").alias("docs")).where("docs > 1")
    blocks = F.ceil(F.col("docs") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (
        tiles.join(counts, ["key", "band"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", "band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), (F.col("own") <= F.col("other")).alias("first"), (F.col("visits") == 1).alias("visits"), "id", "size", "weight")
    )


def _possible(size: np.ndarray, bits: list[bytes], at: int, others: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``others`` may be similar to row ``at``, by sizes and bitmaps.

    A bit that only one of two sets has stands for a shingle that the other lacks, so
    the bits bound the overlap from above.
    """
    low = np.minimum(size[others], size[at])
    others = others[low >= similarity * np.maximum(size[others], size[at]) - 1e-9]
    found = []
    widths = np.array([len(bits[i]) for i in others], np.int64)
    for width in np.unique(widths):
        own = others[widths == width]
        least = min(int(width), len(bits[at]))
        one = _folded(np.frombuffer(bits[at], np.uint8)[None], least)
        many = _folded(np.frombuffer(b"".join(bits[i] for i in own), np.uint8).reshape(len(own), -1), least)
        lacks = np.bitwise_count(one & ~many).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(many & ~one).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(size[at] - lacks, size[own] - extra)
        found.append(own[overlap >= similarity * (size[at] + size[own] - overlap) - 1e-9])
    return np.concatenate([np.zeros(0, np.int64), *found])


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps at a smaller width: a shingle's bit is its hash modulo the width."""
    return np.bitwise_or.reduce(bits.reshape(len(bits), -1, width), axis=1).view(np.uint64)


def _pairs(size: np.ndarray, bits: list[bytes], weight: np.ndarray, group: np.ndarray, first: np.ndarray, visits: np.ndarray, cross: bool, spanning: bool, similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of a tile that may be similar and lie in different groups.

    With ``spanning``, only as many as connect what may be connected, each document to
    the most typical one that it may be similar to.
    """
    group, order = group.copy(), np.argsort(-weight, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    for at in order:
        others = np.flatnonzero((group != group[at]) & (spanning | (place > place[at])))
        if visits[at]:
            others = others[~visits[others]]
        if cross:
            others = others[first[others] != first[at]]
        if not len(others):
            continue
        for other in _possible(size, bits, at, others, similarity):
            if not spanning:
                yield at, other
            elif group[other] != group[at]:
                yield at, other
                group[group == group[other]] = group[at]


def candidates(tiles: DataFrame, sets: DataFrame, groups: DataFrame | None, similarity: float) -> DataFrame:
    """Pairs (one, two) that may be similar: enough to connect all of them, or, given the
    groups found so far, all between different groups."""
    spanning = groups is None
    rows = tiles.withColumn("group", F.col("id")) if spanning else tiles.join(groups, tiles["id"] == groups["node"], "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component")
    tile = ["key", "band", "one", "two"]
    if not spanning:
        mixed = rows.groupBy(*tile).agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select(*tile)
        rows = rows.join(mixed, tile, "left_semi")
    rows = rows.join(sets.select("id", "size", "bits"), ["id", "size"])
    ordered = rows.select(F.xxhash64(*tile).alias("tile"), (F.col("one") != F.col("two")).alias("cross"), "first", "visits", "id", "group", "size", "weight", "bits")
    ordered = ordered.repartition("tile").sortWithinPartitions("tile", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            tile_ = table.column("tile").to_numpy()
            borders = np.concatenate([[0], np.flatnonzero(tile_[1:] != tile_[:-1]) + 1, [len(tile_)]])
            columns = {n: table.column(n).to_numpy(zero_copy_only=False) for n in ("cross", "first", "visits", "id", "group", "size", "weight")}
            bits, ones, twos = table.column("bits").to_pylist(), [], []
            for start, end in zip(borders[:-1], borders[1:], strict=True):
                if end - start > 1:
                    own = {n: c[start:end] for n, c in columns.items()}
                    for a, b in _pairs(own["size"], bits[start:end], own["weight"], own["group"], own["first"], own["visits"], bool(own["cross"][0]), spanning, similarity):
                        ones.append(own["id"][a])
                        twos.append(own["id"][b])
            yield pa.RecordBatch.from_arrays([pa.array(ones, pa.int64()), pa.array(twos, pa.int64())], names=["one", "two"])

    found = ordered.mapInArrow(compare, "one long, two long")
    return found.select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).where("one < two").distinct()


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroups sorted batches so that none ends within a tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tile = batch.column(0).to_numpy()
        if not len(tile):
            continue
        starts = np.flatnonzero(tile != tile[-1])
        cut = int(starts[-1]) + 1 if len(starts) else 0
        if held and (cut or held[-1].column(0)[-1].as_py() != tile[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)]).combine_chunks()
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def verified(pairs: DataFrame, docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Pairs whose exact similarity reaches the threshold, by intersecting their sorted sets."""
    wanted = pairs.select(F.explode(F.array("one", "two")).alias("id")).distinct()
    chosen = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).join(wanted, "id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                if len(one) > len(two):
                    one, two = two, one
                place = np.searchsorted(two, one)
                shared = int((two[np.minimum(place, len(two) - 1)] == one).sum()) if len(two) else 0
                keep.append(shared > 0 and 100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["one", "two"]).filter(pa.array(keep, pa.bool_()))

    hashes = chosen.mapInArrow(sets, "id long, hashes binary")
    left = pairs.join(hashes.select(F.col("id").alias("two"), F.col("hashes").alias("right_hashes")), "two")
    return left.join(hashes.select(F.col("id").alias("one"), "hashes"), "one").select("one", "two", "hashes", "right_hashes").mapInArrow(compare, "one long, two long").distinct()


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents that are linked by a Jaccard similarity of at least ``percent`` %.

    A document's set holds its distinct runs of ``words`` words (A-Z as a-z, words
    parted by ASCII white space); a shorter text is one run. Returns per row: the
    key, n_shingles and component_id, the smallest key reachable by links, itself
    included. Documents without words are linked with nothing.

    Equal sets count once. The rest meet in tiles of one shingle and one band of
    sizes, where bitmaps bound the overlap of pairs from above; sorted sets decide on
    the pairs that may pass. First only as many pairs are taken as connect what may be
    connected, then all that are left between different groups. So no group is
    expanded into all its pairs, and no link between groups is missed. Tiles of any size
    are compared block by block.

    Each row is grouped by its own text, also where a key repeats. Rows with a null key
    take part only as copies: they get the group of an equal text, or null.
    """
    spark, folder, similarity = docs.sparkSession, run_folder(docs.sparkSession, "ngram-join"), percent / 100
    profile, _ = write_and_reload(spark, profiles(docs, key, text, words), f"{folder}/profiles")
    digest = ["size", "digest", "digest2"]
    classes = profile.where("size > 0").groupBy(*digest).agg(F.min("id").alias("first"))
    sets = profile.join(classes.select(F.col("first").alias("id"), *digest), ["id", *digest], "left_semi").dropDuplicates(["id", *digest])
    sets, _ = write_and_reload(spark, sets.select("id", "size", "least", "bits"), f"{folder}/sets")
    tiles, _ = write_and_reload(spark, _blocked(_tiles(sets, similarity)), f"{folder}/tiles")

    def links(groups: DataFrame | None, step: str) -> DataFrame:
        pairs, _ = write_and_reload(spark, candidates(tiles, sets, groups, similarity), f"{folder}/pairs-{step}")
        return write_and_reload(spark, verified(pairs, docs, key, text, words, percent), f"{folder}/links-{step}")[0]

    near = links(None, "spanning")
    rest = links(components(near, f"{folder}/groups-spanning"), "rest")
    groups = components(near.unionByName(rest), f"{folder}/groups")
    return (
        profile.select("id", *digest).join(classes, digest, "left").join(groups, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )
