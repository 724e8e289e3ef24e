"""Resumable incremental refresh of the current generation records.

Only extracts that no earlier run has applied are read. They are applied in
batches, one per quarter of ``extracted_at``, oldest first. After each batch
the buckets of areas it touched are committed (see
``gridpanel.streaming.buckets``), and then the progress of its files is noted.
Merging is idempotent and independent of order, so a run may stop anywhere: a
restart applies at most one batch again and ends in exactly the table of one
uninterrupted full merge. Late extracts and those of a quarter that was
already seen count like any other. A run with no new files changes nothing. If
a file that was applied is gone or changed, everything is built anew, as its
records can't be taken back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from gridpanel.config import RAW_TABLES
from gridpanel.plans.warehouse import source_id
from gridpanel.sources import sinks
from gridpanel.sources.schemas import RAW_SCHEMAS
from gridpanel.sources.tables import table_path
from gridpanel.streaming.buckets import BucketedTable
from gridpanel.streaming.upsert import upsert

FILE = ("path", "size", "modified")
#: Extracts of a file before ``until`` are applied.
PROGRESS_SCHEMA = "path string, size long, modified timestamp, until timestamp"
COMPLETE = dt.datetime(9999, 1, 1)


def _with_files(raw: DataFrame) -> DataFrame:
    """Rows with path, size and modification time of their file."""
    meta = F.col("_metadata")
    return raw.select("*", meta["file_path"].alias("path"), meta["file_size"].alias("size"), meta["file_modification_time"].alias("modified"))


def _progress(spark: SparkSession, folder: str) -> DataFrame:
    try:
        noted = spark.read.schema(PROGRESS_SCHEMA).parquet(folder)
    except AnalysisException:
        noted = spark.createDataFrame([], PROGRESS_SCHEMA)
    return noted.groupBy(*FILE).agg(F.max("until").alias("until"))


def incremental_refresh(spark: SparkSession, path: str, state_dir: str, dataset: str = "generation", before_commit=None) -> DataFrame:
    """Apply every extract of the table at ``path`` not yet applied; return the committed current table.

    ``before_commit(batch)`` runs after a batch is written and before it is
    committed; a stop there is the worst case a restart must absorb.
    """
    rows = _with_files(spark.read.schema(RAW_SCHEMAS[dataset]).parquet(path))
    files = rows.select(*FILE).distinct()
    build = sinks.announced(spark, f"{state_dir}/build")
    if build is None or not _progress(spark, f"{build}/progress").join(files, list(FILE), "left_anti").isEmpty():
        build = f"{state_dir}/{uuid.uuid4().hex}"
        sinks.announce(spark, f"{state_dir}/build", build)
    table, noted = BucketedTable(spark, f"{build}/current"), f"{build}/progress"
    pending = files.join(_progress(spark, noted), list(FILE), "left").where(F.col("until").isNull() | (F.col("until") < F.lit(COMPLETE))).persist()
    # Rows without a time of extraction count as older than all others.
    taken = F.coalesce("extracted_at", F.lit(dt.datetime(1900, 1, 1)))
    left = rows.join(pending.select("path", "until"), "path").where(F.col("until").isNull() | (taken >= F.col("until"))).drop(*FILE, "until")
    quarters = sorted(r.start for r in left.select(F.date_trunc("quarter", taken).alias("start")).distinct().collect())
    for start, end in zip(quarters, [*quarters[1:], COMPLETE]):
        last = table.last_commit()
        batch = left.where((taken >= F.lit(start)) & (taken < F.lit(end)))
        upsert(table, 0 if last is None else last.batch + 1, batch, dataset, before_commit)
        pending.select(*FILE, F.lit(end).alias("until")).coalesce(1).write.mode("append").parquet(noted)
    pending.unpersist()
    current = table.read()
    if current is None:
        raise RuntimeError("no extracts to apply")
    return current


def resume_raw_refresh_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally refresh the current generation records, resuming any stopped earlier run."""
    state = f"{sinks.output_root(spark)}/gridpanel/refresh/{source_id(source_dir)}/generation"
    return incremental_refresh(spark, table_path(source_dir, RAW_TABLES["generation"]), state)
