"""Streams end in the batch results, whatever the arrival order of the extracts."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from gridpanel.functions import area_code
from gridpanel.operators.current import current_records
from gridpanel.plans.warehouse import Warehouse
from gridpanel.sources import payloads
from gridpanel.sources.schemas import LANDED_PAYLOADS_SCHEMA, RAW_SCHEMAS
from gridpanel.sources.tables import read_payloads, read_raw
from gridpanel.streaming import jobs
from gridpanel.streaming.buckets import BucketedTable


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _arrivals(df, folder, parts=5):
    """Write ``df`` as files of extracts in scrambled order (newest extracts first), one file per arrival."""
    ranked = df.withColumn("_arrival", F.abs(F.hash(F.date_trunc("week", "extracted_at"))) % parts)
    for i in range(parts):
        ranked.where(F.col("_arrival") == i).drop("_arrival").coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")
    return folder


def test_generation_upsert_out_of_order(spark, sf001):
    raw = read_raw(spark, sf001, "generation")
    folder = _arrivals(raw, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/in")
    stream = spark.readStream.schema(RAW_SCHEMAS["generation"]).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/*")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = jobs.upsert_stream(spark, stream, state)
    assert _rows(got) == _rows(current_records(raw, "generation"))
    # A restart with nothing new leaves the table as it is.
    stream2 = spark.readStream.schema(RAW_SCHEMAS["generation"]).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/*")
    assert _rows(jobs.upsert_stream(spark, stream2, state)) == _rows(got)


def test_files_with_an_old_date_are_read(spark, sf001):
    raw = read_raw(spark, sf001, "generation").limit(3000).cache()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, part in (("first", raw.limit(1500)), ("second", raw.exceptAll(raw.limit(1500)))):
        part.coalesce(1).write.parquet(f"{work}/in", mode="append")
        if name == "second":  # it arrives later but was written a month earlier
            new = max(glob.glob(f"{work}/in/*.parquet"), key=os.path.getmtime)
            os.utime(new, (os.path.getmtime(new) - 30 * 86400,) * 2)
        got = jobs.upsert_stream(spark, jobs.read_stream(spark, f"{work}/in", RAW_SCHEMAS["generation"]), f"{work}/state")
    assert _rows(got) == _rows(current_records(raw, "generation"))


def test_a_backlog_of_small_files_is_one_batch(spark, sf001):
    raw = read_raw(spark, sf001, "generation").limit(600).cache()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.repartition(6).write.parquet(f"{work}/in")
    assert len(glob.glob(f"{work}/in/*.parquet")) == 6
    got = jobs.upsert_stream(spark, jobs.read_stream(spark, f"{work}/in", RAW_SCHEMAS["generation"]), f"{work}/state")
    assert _rows(got) == _rows(current_records(raw, "generation"))
    assert BucketedTable(spark, f"{work}/state/current_generation").last_commit().batch == 0


def test_payload_ingest_matches_batch(spark, sf001):
    docs = read_payloads(spark, sf001)
    stream = jobs.read_stream(spark, f"{sf001}/landed_payloads.parquet", LANDED_PAYLOADS_SCHEMA)
    got = jobs.ingest_stream(spark, stream, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _rows(got) == _rows(payloads.document_outcomes(docs))


def test_stream_fact_matches_batch(spark, sf001):
    got = jobs.stream_monthly_energy_fact(spark, sf001)
    want = Warehouse.open(spark, sf001).stored_fact()
    assert _rows(got) == _rows(want, got.columns)


def test_a_backlog_of_all_datasets_is_one_batch_of_the_fact(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams = {}
    for d, schema in RAW_SCHEMAS.items():
        read_raw(spark, sf001, d).repartition(3).write.parquet(f"{work}/{d}")
        streams[d] = jobs.read_stream(spark, f"{work}/{d}", schema)
    got = jobs.fact_stream(spark, streams, f"{work}/state")
    assert _rows(got) == _rows(Warehouse.open(spark, sf001).stored_fact(), got.columns)
    assert BucketedTable(spark, f"{work}/state/fact").last_commit().batch == 0


def test_a_batch_of_the_fact_is_searched_for_its_buckets_once(spark, sf001, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams = {}
    for d, schema in RAW_SCHEMAS.items():
        read_raw(spark, sf001, d).where(area_code("entity_code") == "VLD").coalesce(1).write.parquet(f"{work}/{d}")
        streams[d] = jobs.read_stream(spark, f"{work}/{d}", schema)
    monkeypatch.delattr(BucketedTable, "buckets_of")  # the search of each table's own
    got = jobs.fact_stream(spark, streams, f"{work}/state")
    assert _rows(got) == _rows(Warehouse.open(spark, sf001).stored_fact().where("country_code = 'VLD'"), got.columns)
