"""Merge repeated extracts into the current record set.

Every extract of an area repeats its whole history, so a record arrives
many times, often revised. The current record of a key is the copy with
the greatest ``extracted_at``. The merge is one grouped aggregate over rows
that have first been sent to their keys. Whole records can only be compared
in sorted rows, so reducing them before the shuffle as well would sort all
rows of every input task, and spill them where they are many. It would also
save little, as the copies of a key mostly lie in different files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridpanel.functions import area_code, iso_date, strip_spaces

# Output columns of the current record sets, per dataset.
CURRENT_COLUMNS = {
    "generation": (
        "country_name", "country_code", "month", "energy_source", "is_aggregate_entity",
        "is_aggregate_series", "generation_twh", "share_of_generation_pct", "extracted_at",
    ),
    "demand": ("country_name", "country_code", "month", "is_aggregate_entity", "demand_twh", "extracted_at"),
    "emissions": (
        "country_name", "country_code", "month", "energy_source", "is_aggregate_entity",
        "is_aggregate_series", "emissions_mtco2", "share_of_emissions_pct", "extracted_at",
    ),
    "intensity": (
        "country_name", "country_code", "month", "is_aggregate_entity",
        "carbon_intensity_gco2_per_kwh", "extracted_at",
    ),
}

CURRENT_KEYS = {
    "generation": ("country_code", "month", "energy_source"),
    "demand": ("country_code", "month"),
    "emissions": ("country_code", "month", "energy_source"),
    "intensity": ("country_code", "month"),
}

MEASURES = {
    "generation": "generation_twh", "demand": "demand_twh", "emissions": "emissions_mtco2",
    "intensity": "carbon_intensity_gco2_per_kwh",
}


def clean_raw(raw: DataFrame, dataset: str) -> DataFrame:
    """Cleaned keys beside the delivered values, rows with a NULL key part removed.

    Names and labels lose U+0020/U+00A0 padding, codes are upper-cased, the
    date string is parsed strictly (an unreadable date fails the job).
    """
    cols = [
        strip_spaces("entity").alias("country_name"),
        area_code("entity_code").alias("country_code"),
        iso_date("date").alias("month"),
    ]
    if dataset in ("generation", "emissions"):
        cols.append(strip_spaces("series").alias("energy_source"))
    cols.append(F.col("is_aggregate_entity"))
    if dataset in ("generation", "emissions"):
        cols.append(F.col("is_aggregate_series"))
    if dataset == "generation":
        cols += [F.col("generation_twh"), F.col("share_of_generation_pct")]
    elif dataset == "demand":
        cols.append(F.col("demand_twh"))
    elif dataset == "emissions":
        cols += [F.col("emissions_mtco2"), F.col("share_of_emissions_pct")]
    else:
        cols.append(F.col("emissions_intensity_gco2_per_kwh").alias("carbon_intensity_gco2_per_kwh"))
    cols.append(F.col("extracted_at"))
    keyed = raw.select(*cols)
    # The month is tested first so that every non-null date is parsed.
    order = ["month"] + [k for k in CURRENT_KEYS[dataset] if k != "month"]
    cond = None
    for k in order:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return keyed.where(cond)


def latest_per_key(df: DataFrame, keys: tuple[str, ...], order_col: str = "extracted_at") -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each key.

    Implemented as ``max(struct(order_col, other columns...))``, a single
    aggregate after one shuffle of the rows. Identical copies collapse; among
    differing rows tied on ``order_col`` the struct order picks one
    deterministically, so reruns give the same rows.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")
    out = df.repartition(*keys).groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col] + others])


def current_records(raw: DataFrame, dataset: str) -> DataFrame:
    """Current record set of one dataset from all its raw extracts."""
    latest = latest_per_key(clean_raw(raw, dataset), CURRENT_KEYS[dataset])
    return latest.select(*CURRENT_COLUMNS[dataset])


def before_and_after(raw: DataFrame, arriving: DataFrame, dataset: str) -> DataFrame:
    """Each key's current record from ``raw`` alone (``before``, null without one) and together with ``arriving`` (``after``).

    One aggregate per key gives both, so no two merged tables need to be joined.
    """
    keys = CURRENT_KEYS[dataset]
    rows = clean_raw(raw, dataset).withColumn("_arriving", F.lit(False)).unionByName(clean_raw(arriving, dataset).withColumn("_arriving", F.lit(True)))
    record = F.struct("extracted_at", *[c for c in CURRENT_COLUMNS[dataset] if c not in keys and c != "extracted_at"])
    return rows.repartition(*keys).groupBy(*keys).agg(F.max(F.when(~F.col("_arriving"), record)).alias("before"), F.max(record).alias("after"))


def late_revisions(raw: DataFrame) -> DataFrame:
    """Generation keys delivered by two or more extracts and how their value moved.

    One aggregate per key: the first and the
    latest extract's value through ``min``/``max`` of (extracted_at, value)
    structs, the distinct extracts and values through the sets of them, which
    are small. Distinct counts would send every row several times instead.
    """
    keys = CURRENT_KEYS["generation"]
    # A key's copies mostly lie in different files, where sums of one row each are wider than the row.
    cleaned = clean_raw(raw, "generation").select(*keys, "extracted_at", "generation_twh").repartition(*keys)
    agg = cleaned.groupBy(*keys).agg(
        F.size(F.collect_set("extracted_at")).alias("extracts"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("latest_extracted_at"),
        F.min(F.struct("extracted_at", "generation_twh")).alias("_first"),
        F.max(F.struct("extracted_at", "generation_twh")).alias("_last"),
        # Adding 0 makes -0.0 and 0.0 the same value.
        F.size(F.collect_set(F.col("generation_twh") + F.lit(0.0))).alias("distinct_values"),
    )
    return agg.where(F.col("extracts") >= 2).select(
        *keys,
        F.col("extracts").cast("bigint").alias("extracts"),
        "first_extracted_at",
        "latest_extracted_at",
        F.col("_first.generation_twh").alias("first_value"),
        F.col("_last.generation_twh").alias("latest_value"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("distinct_values") > 1).alias("revised"),
    )


def scope_extract(raw: DataFrame, expected_codes: DataFrame, start_month) -> DataFrame:
    """Raw generation rows inside the extract request: expected areas, from a month, leaf series.

    ``expected_codes`` has one column ``area_code``; it is joined with a
    left semi join so repeated raw rows stay as often as they occur. A NULL
    in any tested value fails the row.
    """
    month = iso_date("date")
    keyed = raw.withColumn("_code", area_code("entity_code"))
    kept = keyed.where((month >= F.lit(start_month)) & (F.col("is_aggregate_series") == F.lit(False)))
    codes = expected_codes.select(F.col("area_code").alias("_code")).distinct()
    return kept.join(codes, "_code", "left_semi").drop("_code")
