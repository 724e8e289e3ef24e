"""Ranks and row positions without a single-partition window.

A global ``row_number`` over an unpartitioned window moves every row into
one task. Here the rows are range-partitioned on the full sort key, each
partition is numbered locally, and a per-partition offset (one row per
partition, so its size is bounded by the partition count) is added back.
The range-partitioned rows are checkpointed to the shared checkpoint
folder first, so the counts and the numbering see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order is expected)."""
    from gridpanel.sources.sinks import output_root

    spark = df.sparkSession
    output_root(spark)  # makes sure checkpoints go to the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = Window.partitionBy("_pid").orderBy(*order)
    ranked = staged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.row_number().over(local)).cast("int")
    )
    return ranked.drop("_pid", "_offset")


def desc_nulls_last(col: str) -> Column:
    return F.col(col).desc_nulls_last()


def asc(col: str) -> Column:
    return F.col(col).asc_nulls_last()
