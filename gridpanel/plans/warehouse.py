"""The layered warehouse over one source folder.

raw extracts -> current records -> staged views -> monthly rollups -> fact
                                                                   -> dimensions, forecast fact

Layers up to the marts are lazy DataFrames, so Catalyst sees raw to mart
as one plan: filters and column pruning reach the Parquet scans. Marts and
the four current record sets are written once as tables under the shared
checkpoint folder and read back, which cuts lineage and lets every later
job of the application read them, as analysis reads stored marts. Other
applications find the last stored table of a source with ``read_mart``.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpanel.config import DEFAULTS, PanelConfig
from gridpanel.operators import marts, rollups
from gridpanel.operators.current import current_records
from gridpanel.operators.staging import staged
from gridpanel.sources import sinks, tables

DATASET_ORDER = ("generation", "demand", "emissions", "intensity")

FACT = "fct_country_monthly_energy"
FORECAST = "fct_carbon_intensity_forecast"

#: The tables that are published, and that other applications read.
MARTS = ("dim_country", "dim_month", FACT, FORECAST)

_SHARED: dict[tuple, "Warehouse"] = {}
_LOCK = threading.RLock()


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Identity of the input tables: path, size and modification time of every file.

    Local folders are listed directly; any other URI through Spark's
    ``binaryFile`` listing, which reads no file content.
    """
    entries = []
    if os.path.isdir(source_dir):
        for base, _dirs, files in os.walk(source_dir):
            for f in sorted(files):
                st = os.stat(os.path.join(base, f))
                entries.append(f"{os.path.join(base, f)}:{st.st_size}:{st.st_mtime_ns}")
    else:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_dir)
        for r in listing.select("path", "length", "modificationTime").collect():
            entries.append(f"{r.path}:{r.length}:{r.modificationTime}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def source_id(source_dir: str) -> str:
    """Identity of a source folder, whatever it holds."""
    path = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def table_place(spark: SparkSession, source_dir: str, name: str) -> str:
    """Fixed place of table ``name`` of a source folder."""
    return f"{sinks.output_root(spark)}/gridpanel/tables/{source_id(source_dir)}/{name}"


def read_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` last stored for a source folder, by any application; fails when there is none."""
    path = sinks.announced(spark, table_place(spark, source_dir, name))
    if path is None:
        raise FileNotFoundError(f"no table {name} has been stored for {source_dir}")
    return spark.read.parquet(path)


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, cfg: PanelConfig, fingerprint: str):
        self.spark = spark
        self.source_dir = source_dir
        self.cfg = cfg
        self.fingerprint = fingerprint
        self._stored: dict[str, DataFrame] = {}
        self._folder: str | None = None
        # Model-sized results kept for later jobs (fitted models, search tables).
        self.extras: dict[str, object] = {}

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, cfg: PanelConfig = DEFAULTS) -> "Warehouse":
        """The warehouse of ``source_dir`` shared by the jobs of this application.

        Stored tables are written once per input fingerprint and reused; a
        changed input gets a new warehouse.
        """
        path = os.path.abspath(source_dir) if os.path.isdir(source_dir) else source_dir
        fingerprint = source_fingerprint(spark, source_dir)
        key = (id(spark), path, fingerprint, cfg)
        with _LOCK:
            wh = _SHARED.get(key)
            if wh is None:
                wh = _SHARED[key] = cls(spark, source_dir, cfg, fingerprint)
        return wh

    # Inputs -----------------------------------------------------------------
    def raw(self, dataset: str) -> DataFrame:
        return tables.read_raw(self.spark, self.source_dir, dataset)

    def registry(self) -> DataFrame:
        return tables.read_registry(self.spark, self.source_dir)

    def expected_codes(self) -> DataFrame:
        """Active registry codes (one column ``area_code``)."""
        return self.registry().where(F.col("active") == F.lit(True)).select("area_code").distinct()

    def payloads(self) -> DataFrame:
        return tables.read_payloads(self.spark, self.source_dir)

    # Layers -----------------------------------------------------------------
    def current(self, dataset: str) -> DataFrame:
        """Current records: the stored table once written, else the lazy merge."""
        stored = self._stored.get(f"current_{dataset}")
        if stored is not None:
            return stored
        return current_records(self.raw(dataset), dataset)

    def staged(self, dataset: str) -> DataFrame:
        return staged(self.current(dataset), dataset)

    def generation_rollup(self) -> DataFrame:
        return rollups.generation_monthly(self.staged("generation"), self.cfg)

    def emissions_rollup(self) -> DataFrame:
        return rollups.emissions_monthly(self.staged("emissions"), self.cfg)

    def fact(self) -> DataFrame:
        """The energy fact as a plan over the current records."""
        return marts.country_monthly_energy(
            self.staged("demand"), self.generation_rollup(), self.emissions_rollup(), self.staged("intensity")
        )

    def dim_country(self) -> DataFrame:
        return marts.dim_country(self.staged("demand"))

    def dim_month(self, fact: DataFrame | None = None) -> DataFrame:
        return marts.dim_month(fact if fact is not None else self.fact())

    def forecast_fact(self, fact: DataFrame | None = None) -> DataFrame:
        return marts.persistence_forecast(fact if fact is not None else self.fact(), self.cfg)

    # Stored tables ----------------------------------------------------------
    @property
    def folder(self) -> str:
        if self._folder is None:
            self._folder = sinks.run_folder(self.spark, "warehouse")
        return self._folder

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this source, replacing the earlier one, and keep the stored copy."""
        stored, rows = sinks.write_and_reload(self.spark, df, f"{self.folder}/{name}")
        sinks.announce(self.spark, table_place(self.spark, self.source_dir, name), f"{self.folder}/{name}")
        self._stored[name] = stored
        self._stored[f"_rows_{name}"] = rows
        return stored

    def stored_once(self, name: str, build) -> DataFrame:
        """Table ``name`` written from ``build()`` on first use, then reused."""
        with _LOCK:
            if name not in self._stored:
                self.store(name, build())
        return self._stored[name]

    def rows_written(self, name: str) -> int:
        return self._stored[f"_rows_{name}"]

    def store_current(self) -> dict[str, int]:
        """Write the four current record sets once; later layers read them back."""
        with _LOCK:
            for d in DATASET_ORDER:
                if f"current_{d}" not in self._stored:
                    self.store(f"current_{d}", current_records(self.raw(d), d))
        return {d: self.rows_written(f"current_{d}") for d in DATASET_ORDER}

    def stored(self, name: str) -> DataFrame:
        """A stored mart, built on first use from the stored current records."""
        with _LOCK:
            if name not in self._stored:
                self.store_current()
                builders = {
                    FACT: self.fact,
                    "dim_country": self.dim_country,
                    "dim_month": lambda: self.dim_month(self.stored(FACT)),
                    FORECAST: lambda: self.forecast_fact(self.stored(FACT)),
                }
                self.store(name, builders[name]())
        return self._stored[name]

    def stored_fact(self) -> DataFrame:
        return self.stored(FACT)

    def stored_forecast(self) -> DataFrame:
        return self.stored(FORECAST)
