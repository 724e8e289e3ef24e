"""Language identification that weighs a text against what is known about its origin."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from gridpanel.llm.chunks import text_bytes
from gridpanel.sources.sinks import run_folder, write_and_reload

#: Byte trigrams are hashed to so many values.
GRAMS = 1 << 16
#: Trigrams overlap, so a text weighs no more than so many independent ones.
TEXT_WEIGHT = 50.0
#: Documents for which a wider group speaks in the prior of a narrower one.
PRIOR_WEIGHT = 20.0
#: Texts that teach a language's trigrams, however many languages there are.
LEAST_TEXTS = 100
#: No known language.
UNKNOWN = "und"

_BLOCK = 1 << 19


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashed trigrams that start at each byte but the last two; A-Z count as a-z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    return ((low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA77) ^ low[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(13)) & np.uint32(GRAMS - 1)


def _spans(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Trigrams of each text, block by block."""
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for at in range(start, end - 2, _BLOCK):
            yield i, _grams(data[at : min(end, at + _BLOCK + 2)])


def learn_languages(docs: DataFrame, text: str, declared: str, sample: int) -> tuple[list[str], np.ndarray]:
    """All declared languages and the log-probabilities of trigrams in each.

    About ``sample`` rows teach them, dealt evenly to the languages, but ``LEAST_TEXTS`` of each if it has them.
    The last column stands for texts in no known language: every trigram is as likely.
    """
    labelled = docs.select(F.col(declared).alias("language"), F.col(text).alias("text")).where("language IS NOT NULL AND octet_length(text) > 2")
    sizes = {r.language: r["count"] for r in labelled.groupBy("language").count().collect()}  # a row for each language
    share = max(LEAST_TEXTS, sample // max(1, len(sizes)))
    # One partition, so each language's counts reach the driver once.
    rows = labelled.sampleBy("language", {x: min(1.0, share / n) for x, n in sizes.items()}, seed=0).repartition(1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for i, grams in _spans(*text_bytes(batch.column(1))):
                totals[languages[i]] = totals.get(languages[i], 0) + np.bincount(grams, minlength=GRAMS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.astype(np.int64).tobytes() for t in totals.values()], pa.binary())], names=["language", "counts"])

    counts: dict[str, np.ndarray] = {}
    for r in rows.mapInArrow(count, "language string, counts binary").collect():  # half a megabyte for each language of the sample
        counts[r.language] = counts.get(r.language, 0) + np.frombuffer(r.counts, np.int64)
    languages = sorted(counts)
    tables = [np.log((counts[x] + 0.05) / (counts[x].sum() + 0.05 * GRAMS)) for x in languages]
    return [*languages, UNKNOWN], np.stack([*tables, np.full(GRAMS, -math.log(GRAMS))], axis=1).astype(np.float32)


def identify_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", declared: Column | None = None, suffix: Column | None = None,
    host: Column | None = None, sample: int = 5000, least: float = 0.5,
) -> DataFrame:
    """Finds each text's language from its letters and from where it comes.

    Four sources of evidence are multiplied: trigram likelihoods of the whole text, the
    declared language (how often texts of a language declare it), and the languages
    usual for the address suffix and for the host. Host counts are smoothed by those of
    the suffix, and these by those of the whole table. Missing evidence counts for
    nothing. ``declared`` also labels the texts that teach the trigrams: about ``sample``,
    and some of every language that any row declares.

    Returns the key, language, probability and accepted. Not accepted are texts in no
    known language ('und'), those of fewer than three bytes, null and empty ones, and those whose
    best language has a probability below ``least``. Where no row declares a language,
    there is nothing to judge by: all texts of three bytes or more are accepted as 'und',
    with a null probability. Every input row gives a row, repeated and null keys included.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language")
    none = F.lit(None).cast("string")
    rows = docs.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
        *((none if c is None else c.cast("string")).alias(n) for n, c in (("declared", declared), ("suffix", suffix), ("host", host))),
    )
    languages, table = learn_languages(rows, "text", "declared", sample)
    number = len(languages)
    if languages == [UNKNOWN]:
        return rows.select(
            F.col("key").alias(key), F.lit(UNKNOWN).alias("language"), F.lit(None).cast("double").alias("probability"),
            F.coalesce(F.octet_length("text") > 2, F.lit(False)).alias("accepted"),
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            sums, counts = np.zeros((len(batch), number)), np.zeros(len(batch))
            for i, grams in _spans(data, bounds):
                sums[i] += table[grams].sum(axis=0, dtype=np.float64)
                counts[i] += len(grams)
            sums *= (np.minimum(counts, TEXT_WEIGHT) / np.maximum(counts, 1))[:, None]
            sums[counts == 0, :-1] = -2 * TEXT_WEIGHT * math.log(GRAMS)
            read = sums.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), number).cast(pa.list_(pa.float64())), pa.array(read, pa.int32())],
                names=["key", "declared", "suffix", "host", "scores", "read"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"key {kind}, declared string, suffix string, host string, scores array<double>, read int")
    scored, _ = write_and_reload(spark, scored, f"{folder}/scored")

    each = range(number)
    totals = scored.agg(*(F.count_if(F.col("read") == i).alias(f"n{i}") for i in each)).first()
    total = [float(n) + 1 for n in totals]
    overall = F.array(*(F.lit(n / sum(total)) for n in total))

    def smoothed(base: Column) -> Column:
        size = F.aggregate("counts", F.lit(0.0), lambda a, x: a + x)
        return F.zip_with("counts", base, lambda n, p: (n + PRIOR_WEIGHT * p) / (size + PRIOR_WEIGHT))

    def counts() -> Column:
        return F.array(*(F.count_if(F.col("read") == i).cast("double") for i in each)).alias("counts")

    suffixes = scored.where("suffix IS NOT NULL").groupBy("suffix").agg(counts()).select("suffix", smoothed(overall).alias("suffix_prior"))
    hosts = scored.where("host IS NOT NULL").groupBy("host", "suffix").agg(counts()).join(suffixes, "suffix", "left")
    hosts = hosts.select("host", F.col("suffix").alias("host_suffix"), smoothed(F.coalesce("suffix_prior", overall)).alias("host_prior"))
    # How likely each language's texts declare this value.
    stated = scored.where("declared IS NOT NULL").groupBy("declared").agg(counts())
    stated = stated.select("declared", F.zip_with("counts", F.array(*(F.lit(n) for n in total)), lambda n, all_: (n + 0.5) / (all_ + 1)).alias("stated"))
    prior = F.coalesce("host_prior", "suffix_prior", overall)
    logs = F.zip_with(F.zip_with("scores", prior, lambda s, p: s + F.log(p)), F.coalesce("stated", F.array(*[F.lit(1.0)] * number)), lambda s, p: s + F.log(p))
    found = (
        scored.join(hosts, (scored["host"] == hosts["host"]) & scored["suffix"].eqNullSafe(hosts["host_suffix"]), "left").drop(hosts["host"])
        .join(suffixes, "suffix", "left").join(stated, "declared", "left")
        .select("key", "read", logs.alias("logs"))
    )
    best = F.array_max("logs")
    share = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("logs", best).cast("int"))
    return found.select(F.col("key").alias(key), language.alias("language"), share.alias("probability")).withColumn(
        "accepted", (F.col("language") != UNKNOWN) & (F.col("probability") >= least)
    )
