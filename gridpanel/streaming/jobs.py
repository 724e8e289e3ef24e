"""Structured Streaming jobs over arriving extracts and landed documents.

Every query runs ``foreachBatch`` with a checkpoint, so a restarted stream
replays at most the batch that was in flight; each batch's effect is
written to a path derived from its batch id and then committed, so a
replay overwrites instead of appending twice. Streams run with
``availableNow`` and stop once the input present at start is processed;
with a continuous trigger the same code serves a long-running stream.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpanel.config import RAW_TABLES
from gridpanel.functions import area_code
from gridpanel.operators import marts, rollups
from gridpanel.operators.staging import staged
from gridpanel.plans.warehouse import DATASET_ORDER, source_id
from gridpanel.sources import payloads, sinks
from gridpanel.sources.schemas import LANDED_PAYLOADS_SCHEMA, RAW_SCHEMAS
from gridpanel.sources.tables import table_path
from gridpanel.streaming.buckets import BucketedTable
from gridpanel.streaming.upsert import upsert
from gridpanel.streaming.versioned import VersionedTable


def _state_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """State of a job over a source folder; it stays the same while files arrive there."""
    return f"{sinks.output_root(spark)}/gridpanel/streams/{source_id(source_dir)}/{job}"


#: Files count as new whatever their modification time. By default, Spark ignores those
#: that are a week older than the newest one seen.
ANY_AGE = "36500d"
#: Files of a micro-batch together. Each batch rewrites the buckets it touches, so a backlog of
#: many files must not become as many batches.
BATCH_BYTES = 4 << 30


def read_stream(spark: SparkSession, path: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of a table: a folder of parts, or one file inside a folder."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).option("maxFileAge", ANY_AGE)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    q.awaitTermination()


# Current generation records ------------------------------------------------------
def upsert_stream(spark: SparkSession, stream: DataFrame, state_dir: str, dataset: str = "generation") -> DataFrame:
    """Upsert every micro-batch of raw rows into the current table, whose buckets of areas it touches; return the table."""
    table = BucketedTable(spark, f"{state_dir}/current_{dataset}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not table.holds(batch_id):  # else it was applied before a restart
            upsert(table, batch_id, batch, dataset)

    _run(stream, handle, f"{state_dir}/checkpoint_{dataset}")
    out = table.read()
    if out is None:
        raise RuntimeError("the stream delivered no rows")
    return out


def stream_generation_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current generation records maintained from the raw generation table read as a stream."""
    path = table_path(source_dir, RAW_TABLES["generation"])
    state = _state_dir(spark, source_dir, "generation_upsert")
    return upsert_stream(spark, read_stream(spark, path, RAW_SCHEMAS["generation"]), state)


# Landed documents ------------------------------------------------------------------
def ingest_stream(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Route each micro-batch of documents to raw record sets and quarantine; return outcomes."""
    log = VersionedTable(spark, f"{state_dir}/outcomes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = log.last_commit()
        if last is not None and batch_id <= last[0]:
            return
        docs = payloads.classify_documents(batch).persist()
        part = f"batch={batch_id:012d}"
        for d in DATASET_ORDER:
            payloads.records_of(docs, d).write.mode("overwrite").parquet(
                f"{state_dir}/raw_{d}/{part}")
        docs.where(F.col("reason").isNotNull()).select(
            "payload_id", "dataset", "file_name", "extracted_at", "reason").write.mode("overwrite").parquet(
            f"{state_dir}/quarantine/{part}")
        outcomes = docs.select(
            "payload_id", "dataset", "file_name",
            F.when(F.col("reason").isNull(), F.size("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
            "reason",
        )
        log.commit(batch_id, outcomes)
        docs.unpersist()

    _run(stream, handle, f"{state_dir}/checkpoint")
    committed = log.last_commit()
    if committed is None:
        raise RuntimeError("the stream delivered no documents")
    versions = f"{log.root}/versions"
    return spark.read.parquet(versions).where(F.col("batch") <= committed[0]).drop("batch")


def stream_payload_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents parsed as they land: one outcome row per document (records or quarantine reason)."""
    path = table_path(source_dir, "landed_payloads")
    state = _state_dir(spark, source_dir, "payload_ingest")
    return ingest_stream(spark, read_stream(spark, path, LANDED_PAYLOADS_SCHEMA), state)


# The energy fact -----------------------------------------------------------------
_ENVELOPE = ("entity", "entity_code", "is_aggregate_entity", "date", "series", "is_aggregate_series",
             "generation_twh", "share_of_generation_pct", "demand_twh", "emissions_mtco2", "share_of_emissions_pct",
             "emissions_intensity_gco2_per_kwh", "extracted_at")


def fact_stream(spark: SparkSession, streams: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Maintain the four current tables and the fact from one union of raw streams.

    All five tables keep an area in the same bucket. Each batch upserts every
    dataset's current table, then recomputes the fact for the buckets with
    areas of the batch; all others keep their files.
    """
    tagged = [s.withColumn("_dataset", F.lit(d)) for d, s in streams.items()]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    current = {d: BucketedTable(spark, f"{state_dir}/current_{d}") for d in DATASET_ORDER}
    fact_table = BucketedTable(spark, f"{state_dir}/fact")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if fact_table.holds(batch_id):
            return
        batch = batch.persist()
        codes = batch.select("_dataset", area_code("entity_code").alias("country_code")).where(F.col("country_code").isNotNull())
        touched = codes.select("_dataset", fact_table.bucket().alias("bucket")).distinct().collect()
        for d in DATASET_ORDER:
            # A replayed batch leaves the tables that it has already reached.
            if not current[d].holds(batch_id):
                rows = batch.where(F.col("_dataset") == d).select(*[c.name for c in RAW_SCHEMAS[d].fields])
                upsert(current[d], batch_id, rows, d, buckets={r.bucket for r in touched if r["_dataset"] == d})
        buckets = {r.bucket for r in touched}
        st = {d: staged(current[d].read(buckets), d) for d in DATASET_ORDER}
        fact_table.commit(batch_id, buckets, marts.country_monthly_energy(
            st["demand"], rollups.generation_monthly(st["generation"]), rollups.emissions_monthly(st["emissions"]),
            st["intensity"]))
        batch.unpersist()

    _run(union, handle, f"{state_dir}/checkpoint")
    out = fact_table.read()
    if out is None:
        raise RuntimeError("the streams delivered no rows")
    return out


def stream_monthly_energy_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly energy fact maintained continuously from the four raw tables read as streams."""
    streams = {
        d: read_stream(spark, table_path(source_dir, RAW_TABLES[d]), RAW_SCHEMAS[d]) for d in DATASET_ORDER
    }
    return fact_stream(spark, streams, _state_dir(spark, source_dir, "energy_fact"))
