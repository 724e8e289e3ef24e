"""Vectors of a table as vectors of whole numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is not null and not empty and holds finite numbers only."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def with_integers(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose ``vector`` is finite, with each entry c as the whole number floor(``scale`` * c).

    Rows with another length than most vectors have (the longer one of two as common)
    are left out, as they can't be compared with the others.
    """
    usable = rows.where(finite(F.col(vector)))
    usual = usable.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is not None:
        usable = usable.where(F.size(vector) == usual["width"])
    return usable.withColumn(vector, F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double"))))
