"""Turns a table of documents into packed training sequences.

``run(spark, folder)`` takes the documents of a folder through all stages. Each stage's
result is written as Parquet and read again by the next, so a lost executor costs no
more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpanel.llm.jobs import languages_of, mixed
from gridpanel.llm.ngram_join import similar_documents
from gridpanel.llm.packing import pack
from gridpanel.sources.sinks import run_folder, write_and_reload
from gridpanel.sources.tables import table_path


#: What tells rows apart within a stage, as documents may share an id or have none.
ROW = "_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no known language.

    Each row is judged by its own text, whatever its id. Null, empty and one- or
    two-byte texts are dropped. Where no row declares a language, all others stay.
    """
    rows = docs.withColumn(ROW, F.xxhash64("text", "lang", F.isnull("lang"), "source"))
    refused = languages_of(rows, key=ROW).where("NOT accepted").select(ROW).distinct()
    return rows.join(refused, ROW, "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies: the one with the smallest doc_id.

    Rows are compared by their texts alone, so exact copies leave one row even where they
    share an id or have none, and no other text goes with them. A row without an id stays
    only if none of its group has one. Null texts and those without words have no near
    copies; of those that share an id, too, one stays.
    """
    folder = run_folder(spark, "near-copies")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("_shared"))
    shared, _ = write_and_reload(spark, shared, f"{folder}/shared-ids")
    own = F.when(F.col("doc_id").isNotNull() & F.col("_shared").isNull(), F.col("doc_id")).otherwise(F.xxhash64("text", "doc_id"))
    rows = docs.join(shared, "doc_id", "left").withColumn(ROW, own)
    groups = similar_documents(rows, key=ROW).select(ROW, "component_id").distinct().join(rows.select(ROW, "doc_id").distinct(), ROW)
    groups, _ = write_and_reload(spark, groups, f"{folder}/groups")
    chosen = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
    copies = groups.select(ROW).join(chosen.select(F.col(f"first.{ROW}").alias(ROW)), ROW, "left_anti")
    return rows.dropDuplicates([ROW]).join(copies, ROW, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Selects documents by the target mixture; those read in several epochs are repeated.

    Null languages and sources are groups of their own, and a null text has no words to
    count. Rows that share an id are chosen together.
    """
    chosen = mixed(docs)
    return chosen.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts documents into training sequences of up to 4096 ids, the ids included.

    A null or empty text is a single end id. Rows that share an id or have none are cut one by one.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs, _ = write_and_reload(spark, stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
