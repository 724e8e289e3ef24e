"""A table kept as committed versions plus a commit log, using only DataFrame writes.

Each batch writes a complete new version to a path derived from the batch
id (overwriting whatever a stopped attempt left there) and only then
appends one row to the commit log. Readers see the last committed version
only, so a batch stopped half way leaves no visible trace, and redoing it
gives the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "batch long, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/commits"

    def version_path(self, batch: int) -> str:
        return f"{self.root}/versions/batch={batch:012d}"

    def last_commit(self) -> tuple[int, str] | None:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
            row = log.orderBy(F.col("batch").desc()).first()
        except AnalysisException:
            return None
        return None if row is None else (int(row.batch), row.path)

    def commit(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as the version of ``batch`` and record it."""
        path = self.version_path(batch)
        df.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(batch, path)], LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
