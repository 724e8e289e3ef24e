"""Jobs that land raw records from the landed JSON documents."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpanel.config import DATASETS
from gridpanel.functions import area_code
from gridpanel.operators.current import CURRENT_COLUMNS, CURRENT_KEYS, MEASURES, before_and_after
from gridpanel.plans.warehouse import DATASET_ORDER, Warehouse
from gridpanel.sources import payloads, sinks

log = logging.getLogger(__name__)


def _parse_and_write(spark: SparkSession, source_dir: str, dataset: str) -> DataFrame:
    wh = Warehouse.open(spark, source_dir)
    name = f"parsed_{dataset}"
    stored = wh.stored_once(name, lambda: payloads.parse_records(wh.payloads(), dataset))
    log.info("raw %s records parsed from payloads: %d rows", dataset, wh.rows_written(name))
    return stored


def parse_generation_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed generation documents to raw records, written as a table."""
    return _parse_and_write(spark, source_dir, "generation")


def parse_demand_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed demand documents to raw records, written as a table."""
    return _parse_and_write(spark, source_dir, "demand")


def parse_emissions_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed emissions documents to raw records, written as a table."""
    return _parse_and_write(spark, source_dir, "emissions")


def parse_intensity_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed carbon-intensity documents to raw records, written as a table."""
    return _parse_and_write(spark, source_dir, "intensity")


def payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed documents that cannot yield records, with the reason, written as a table."""
    wh = Warehouse.open(spark, source_dir)
    return wh.stored_once("payload_quarantine", lambda: payloads.quarantine(wh.payloads()))


def apply_landed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merges the records of all usable landed documents into the current records, and lists what they add or revise.

    The four updated record sets are written as tables ``updated_generation`` and so on;
    the current records stay as they are.
    """
    wh, changes = Warehouse.open(spark, source_dir), []
    for d in DATASET_ORDER:
        merged = before_and_after(wh.raw(d), _parse_and_write(spark, source_dir, d), d)
        merged, _ = sinks.write_and_reload(spark, merged, f"{sinks.run_folder(spark, 'landed-documents')}/{d}")
        wh.store(f"updated_{d}", merged.select(*(c if c in CURRENT_KEYS[d] else F.col(f"after.{c}") for c in CURRENT_COLUMNS[d])))
        old, new = F.col(f"before.{MEASURES[d]}"), F.col(f"after.{MEASURES[d]}")
        source = F.col("energy_source") if "energy_source" in CURRENT_KEYS[d] else F.lit(None).cast("string")
        changes.append(merged.where(F.col("before").isNull() | ~old.eqNullSafe(new)).select(
            F.lit(d).alias("dataset"), "country_code", "month", source.alias("energy_source"),
            F.when(F.col("before").isNull(), "added").otherwise("revised").alias("change"),
            old.alias("old_value"), new.alias("new_value"), F.col("after.extracted_at").alias("extracted_at"),
        ))
    return reduce(DataFrame.unionByName, changes)


def extraction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed records per dataset and expected area, with dataset totals; fails on an empty dataset."""
    wh = Warehouse.open(spark, source_dir)
    parsed = [
        _parse_and_write(spark, source_dir, d).select(
            F.lit(DATASETS[d]).alias("dataset"), area_code("entity_code").alias("code"), "date"
        )
        for d in DATASET_ORDER
    ]
    records = reduce(DataFrame.unionByName, parsed)
    totals = records.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("bigint").alias("dataset_records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    names = spark.createDataFrame([(DATASETS[d],) for d in DATASET_ORDER], "dataset string")
    totals = names.join(totals, "dataset", "left").fillna(0, subset=["dataset_records"])
    empty = [r.dataset for r in totals.where(F.col("dataset_records") == 0).select("dataset").collect()]
    if empty:
        raise RuntimeError(f"no records parsed for: {', '.join(sorted(empty))}")
    per_area = records.groupBy("dataset", F.col("code").alias("area_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )
    # Every expected area once per dataset: four names exploded over the registry rows.
    grid = wh.expected_codes().select(
        F.explode(F.array(*[F.lit(DATASETS[d]) for d in DATASET_ORDER])).alias("dataset"), "area_code"
    )
    out = grid.join(per_area, ["dataset", "area_code"], "left").join(F.broadcast(totals), "dataset", "left")
    return out.select(
        "dataset", "area_code", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "dataset_records", "first_date", "last_date",
    )
