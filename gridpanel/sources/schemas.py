"""Explicit schemas of the raw extract tables and their JSON records.

Raw tables are read with these schemas, never inferred: inference costs an
extra pass and cannot type an empty ``data`` array.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_KEY = [
    StructField("entity", StringType()),
    StructField("entity_code", StringType()),
    StructField("is_aggregate_entity", BooleanType()),
    StructField("date", StringType()),
]

# Record fields of each dataset, in delivered order (without extracted_at).
RECORD_SCHEMAS = {
    "generation": StructType(
        _KEY
        + [
            StructField("series", StringType()),
            StructField("is_aggregate_series", BooleanType()),
            StructField("generation_twh", DoubleType()),
            StructField("share_of_generation_pct", DoubleType()),
        ]
    ),
    "demand": StructType(_KEY + [StructField("demand_twh", DoubleType())]),
    "emissions": StructType(
        _KEY
        + [
            StructField("series", StringType()),
            StructField("is_aggregate_series", BooleanType()),
            StructField("emissions_mtco2", DoubleType()),
            StructField("share_of_emissions_pct", DoubleType()),
        ]
    ),
    "intensity": StructType(_KEY + [StructField("emissions_intensity_gco2_per_kwh", DoubleType())]),
}

# Raw tables: the record fields plus the extract time.
RAW_SCHEMAS = {
    name: StructType(list(s.fields) + [StructField("extracted_at", TimestampType())])
    for name, s in RECORD_SCHEMAS.items()
}

LANDED_PAYLOADS_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("dataset", StringType()),
        StructField("file_name", StringType()),
        StructField("extracted_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

AREA_REGISTRY_SCHEMA = StructType(
    [
        StructField("area_code", StringType()),
        StructField("area_name", StringType()),
        StructField("area_type", StringType()),
        StructField("active", BooleanType()),
    ]
)

# Measures of each raw table, profiled by the quality reports.
RAW_MEASURES = {
    "generation": ("generation_twh", "share_of_generation_pct"),
    "demand": ("demand_twh",),
    "emissions": ("emissions_mtco2", "share_of_emissions_pct"),
    "intensity": ("emissions_intensity_gco2_per_kwh",),
}

# Grain of each raw table as delivered.
RAW_KEYS = {
    "generation": ("entity_code", "date", "series"),
    "demand": ("entity_code", "date"),
    "emissions": ("entity_code", "date", "series"),
    "intensity": ("entity_code", "date"),
}
