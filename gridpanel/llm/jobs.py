"""The corpus operators over the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridpanel.llm.grid_dedup import near_duplicate_vectors
from gridpanel.llm.id_store import read_ids, write_ids
from gridpanel.llm.language_id import identify_languages
from gridpanel.llm.main_text import extract_main_text
from gridpanel.llm.mixing import mix_sources
from gridpanel.llm.multi_index import nearest_vectors
from gridpanel.llm.ngram_join import similar_documents
from gridpanel.llm.packing import pack
from gridpanel.llm.sharding import shard_documents
from gridpanel.llm.text_scores import score_texts
from gridpanel.llm.whitening import whiten
from gridpanel.llm.wordpieces import count_pieces
from gridpanel.sources.sinks import run_folder
from gridpanel.sources.tables import table_path

#: Shards of the training corpus.
CORPUS_SHARDS = 16


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


#: Weights among siblings: half of the prose is English, and tables are a tenth of all.
MIXTURE = {"prose": 9.0, "tables": 1.0, "prose/en": 3.0, "tables/en": 3.0}


def mixture_levels() -> dict[str, Column]:
    """Levels of the mixing tree: kind of text, language, source."""
    return {
        "domain": F.when(F.instr("text", " | ") > 0, "tables").otherwise("prose"),
        "language": F.col("lang"),
        "origin": F.col("source"),
    }


def mixed(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` chosen by the production mixture, counted in words, with their number of copies."""
    return mix_sources(docs, mixture_levels(), F.regexp_count("text", F.lit(r"\S+")), MIXTURE)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of the training mixture and how often each is read."""
    return mixed(documents(spark, source_dir)).select("doc_id", "lang", "source", "copies")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word pieces of every document."""
    return count_pieces(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of up to 4096 ids cut from all documents, each piece with a checksum of its ids."""
    packed = pack(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def corpus_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, and where it would go with one shard more."""
    placed = shard_documents(documents(spark, source_dir), CORPUS_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def stored_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the ids of all documents to binary shards and reads every document back by its key."""
    docs, folder = documents(spark, source_dir), run_folder(spark, "ids")
    write_ids(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=0, vocabulary_size=50_257)
    return read_ids(spark, folder, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return similar_documents(documents(spark, source_dir))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_duplicate_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    return nearest_vectors(spark.read.parquet(table_path(source_dir, "embeddings")), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their four leading principal components, each with unit variance."""
    return whiten(spark.read.parquet(table_path(source_dir, "embeddings")))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a model of about four fifths of them."""
    return score_texts(documents(spark, source_dir), training=F.crc32(F.col("doc_id").cast("string")) % 5 != 1)


def languages_of(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Language of each document, given the language it declares and its source as host."""
    return identify_languages(docs, key, declared=F.col("lang"), host=F.col("source"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, and whether it is sure enough to keep the document."""
    return languages_of(documents(spark, source_dir))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page's main text, given its markup, address suffix and host."""
    pages = extract_main_text(spark.read.parquet(table_path(source_dir, "pages")))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.when(host != "", host)
    declared = F.lower(F.regexp_extract("html", r"<html[^>]*\slang=[\"']?([a-zA-Z]+)", 1))
    return identify_languages(pages, "page_id", declared=F.when(declared != "", declared), suffix=F.regexp_extract(host, r"([^.]+)$", 1), host=host)
