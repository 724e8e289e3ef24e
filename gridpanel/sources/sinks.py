"""Table writers: full refresh with a row count, sorted CSV export, run snapshots."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

PLACE_SCHEMA = "written long, path string"


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only
    when the session has none, a folder under the session's warehouse
    directory (``spark.sql.warehouse.dir``, shared storage on a cluster) is
    taken and registered as the checkpoint directory. Nothing is written to
    a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/gridpanel-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the output root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/gridpanel/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def announce(spark: SparkSession, place: str, path: str) -> None:
    """Make the finished output at ``path`` the one that ``place`` stands for, replacing the earlier one.

    Each record has its own folder, so applications may announce at the same time.
    """
    written = time.time_ns()
    spark.createDataFrame([(written, path)], PLACE_SCHEMA).coalesce(1).write.json(f"{place}/{written}-{uuid.uuid4().hex[:12]}")


def announced(spark: SparkSession, place: str) -> str | None:
    """Path of the output that ``place`` stands for, or None before the first one."""
    try:
        records = spark.read.schema(PLACE_SCHEMA).option("recursiveFileLookup", "true").json(place)
    except AnalysisException:
        return None
    last = records.orderBy(F.col("written").desc()).first()
    return None if last is None else last.path


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet at ``path``, replacing any earlier table; return rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Materialise ``df`` at ``path`` and read it back, cutting the lineage."""
    rows = replace_table(df, path)
    return spark.read.parquet(path), rows
