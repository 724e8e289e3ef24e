"""Assignment of documents to shards that moves few rows when shards are added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a stable key, by jump consistent hashing.

    A key starts in shard 0 and jumps ahead at shard counts drawn from its own
    pseudo-random numbers; the last jump below ``shards`` is its place. With one more
    shard, a key either stays or jumps into the new shard. There is no ring table.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")

    def jump(at: Column) -> Column:
        # A number in (0, 1] that the key and its present shard decide.
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11).cast("double") + 1) / float(1 << 53)
        return F.least(F.floor((at + 1) / draw), F.lit(shards)).cast("long")

    def step(state: Column, _: Column) -> Column:
        ahead = state["ahead"]
        return F.when(ahead >= shards, state).otherwise(F.struct(ahead.alias("shard"), jump(ahead).alias("ahead")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), jump(F.lit(0).cast("long")).alias("ahead"))
    # Each step goes at least one shard ahead.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", rows_per_run: int = 100_000) -> DataFrame:
    """Puts every row into a shard and numbers the rows of each shard from 0 without gaps.

    Returns the key, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot
    and grown_shard (its shard if there were one more). The key and the shard count
    alone decide the shard; rows with equal or null keys share one. Null texts count
    as empty.

    Slots are given in runs of about ``rows_per_run`` rows: a run's rows are numbered
    by a window, and the runs of a shard follow each other. So no task sorts a
    whole shard.
    """
    runs = -(-docs.count() // (shards * rows_per_run)) or 1
    id_, body = F.col(key), F.coalesce(F.col(text).cast("string"), F.lit(""))
    run = F.pmod(F.xxhash64(id_, F.lit("run")), F.lit(runs)).alias("run")
    placed = docs.select(id_.alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), jump_shard(id_, shards).alias("shard"), jump_shard(id_, shards + 1).alias("grown_shard"), run)
    sizes = docs.select(jump_shard(id_, shards).alias("shard"), run).groupBy("shard", "run").count()
    before = sizes.select("shard", "run", (F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "text_crc32", "size")) - 1
    return placed.withColumn("own", own).join(before, ["shard", "run"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("before") + F.col("own")).cast("long").alias("slot"), "grown_shard"
    )
