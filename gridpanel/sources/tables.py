"""Readers for the stored tables of a source folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.config import RAW_TABLES
from gridpanel.sources.schemas import AREA_REGISTRY_SCHEMA, LANDED_PAYLOADS_SCHEMA, RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    """One raw extract table ('generation', 'demand', 'emissions', 'intensity') as stored."""
    return spark.read.schema(RAW_SCHEMAS[dataset]).parquet(table_path(source_dir, RAW_TABLES[dataset]))


def read_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_PAYLOADS_SCHEMA).parquet(table_path(source_dir, "landed_payloads"))


def read_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(AREA_REGISTRY_SCHEMA).parquet(table_path(source_dir, "area_registry"))
