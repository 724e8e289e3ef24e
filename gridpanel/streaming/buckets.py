"""A table kept in buckets of its key, of which a batch rewrites only those it touches.

A commit names the folder of every bucket: the batch's own for the buckets it
rewrote, those of earlier batches for all others. Folders are written before
the commit, at a path derived from the batch, and readers see the last commit
only. So a batch stopped half way leaves no visible trace, and redoing it
gives the same table. Folders that no commit names any more stay on disk.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

#: ``folders`` has one place per bucket, null for an empty one.
COMMIT_SCHEMA = "batch long, row_schema string, folders array<string>"


class BucketedTable:
    """``buckets`` is fixed by the first commit. Choose it so that one bucket is a good size for a task or a few."""

    def __init__(self, spark: SparkSession, root: str, key: str = "country_code", buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def last_commit(self) -> Row | None:
        try:
            last = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits").orderBy(F.col("batch").desc()).first()
        except AnalysisException:
            return None
        if last is not None and len(last.folders) != self.buckets:
            raise ValueError(f"{self.root} has {len(last.folders)} buckets, not {self.buckets}")
        return last

    def holds(self, batch: int) -> bool:
        """Whether ``batch`` or a later one is committed."""
        last = self.last_commit()
        return last is not None and batch <= last.batch

    def bucket(self) -> F.Column:
        """Bucket of a row that has the key."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame | None:
        """The committed table, or only some of its buckets; None before the first commit."""
        last = self.last_commit()
        if last is None:
            return None
        schema = StructType.fromJson(json.loads(last.row_schema))
        folders = [f for b, f in enumerate(last.folders) if f is not None and (buckets is None or b in buckets)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def commit(self, batch: int, buckets: Collection[int], rows: DataFrame, before_commit: Callable[[int], None] | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets``; the other buckets keep their files."""
        last = self.last_commit()
        folders = [None] * self.buckets if last is None else list(last.folders)
        if buckets:
            folder = f"{self.root}/versions/batch={batch:012d}"
            # Adaptive execution splits large buckets and puts small ones together.
            spread = rows.withColumn("bucket", self.bucket()).hint("rebalance", F.col("bucket"))
            spread.write.mode("overwrite").partitionBy("bucket").parquet(folder)
            written = {r.bucket for r in self.spark.read.schema("bucket int").parquet(folder).distinct().collect()}
            if not written <= set(buckets):
                raise ValueError(f"rows belong to buckets {sorted(written - set(buckets))}, which are not replaced")
            for b in buckets:
                folders[b] = f"{folder}/bucket={b}" if b in written else None
        if before_commit is not None:
            before_commit(batch)
        record = self.spark.createDataFrame([(batch, rows.schema.json(), folders)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/commits")
