"""Landed JSON documents: quarantine of bad documents and flattening of good ones.

Each landed document is one JSON object whose ``data`` array holds the
records. Each record is parsed into Spark's VARIANT type, which keeps each
value's JSON type, so a value of the wrong JSON type becomes NULL instead of
being coerced (a number is never read as a name, a quoted number never as a
measure). Only single records have that type's size limit; a document may be
larger. Where a record repeats a name, its last value counts. Parsing is per
row and splits across tasks by document; a multi-line JSON file is not
splittable, so parallelism comes from the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from gridpanel.config import DATASETS
from gridpanel.sources.schemas import RECORD_SCHEMAS

# Quarantine reasons, in the order they are tested.
REASON_MISSING = "missing"
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_NO_DATA = "no_data"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _typed_field(element: Column, name: str, dtype) -> Column:
    """Field ``name`` of a record, NULL unless its JSON type matches ``dtype``."""
    value = F.try_variant_get(element, f"$.{name}", "variant")
    kind = _json_type(value)
    if isinstance(dtype, StringType):
        ok = kind == F.lit("STRING")
        out = F.try_variant_get(value, "$", "string")
    elif isinstance(dtype, BooleanType):
        ok = kind == F.lit("BOOLEAN")
        out = F.try_variant_get(value, "$", "boolean")
    elif isinstance(dtype, DoubleType):
        ok = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
        out = F.try_variant_get(value, "$", "double")
    else:  # pragma: no cover - schemas only use the three types above
        raise TypeError(dtype)
    return F.when(ok, out).alias(name)


def _is_json_object(content: Column) -> Column:
    """Whether a text is one complete JSON object.

    Spark's parser stops after the first value. So the text is tried as a field of an
    object and as an element of an array: what follows a value can continue one of
    them, but not both.
    """
    options = {"columnNameOfCorruptRecord": "broken", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

    def broken(before: str, after: str) -> Column:
        return F.from_json(F.concat(F.lit(before), content, F.lit(after)), "unread int, broken string", options)["broken"]

    starts = F.regexp_like(content, F.lit(r"^[ \t\r\n]*\{"))
    return starts & broken('{"value":', "}").isNull() & broken('{"values":[', "]}").isNull()


def classify_documents(payloads: DataFrame) -> DataFrame:
    """Add ``records`` (the data array) and ``reason``.

    ``reason`` is NULL for a document that yields records; otherwise the
    first of 'missing', 'empty', 'malformed', 'no_data' that applies.
    """
    content = F.col("content")
    # Repeated names within a record are valid JSON.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records = F.from_json(content, "data array<variant>")["data"]
    reason = (
        F.when(content.isNull(), F.lit(REASON_MISSING))
        .when(F.length(content) == 0, F.lit(REASON_EMPTY))
        .when(~_is_json_object(content), F.lit(REASON_MALFORMED))
        .when(F.coalesce(F.size(F.col("records")), F.lit(0)) <= 0, F.lit(REASON_NO_DATA))
    )
    return payloads.withColumn("records", records).withColumn("reason", reason)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Documents that cannot yield records, with the reason."""
    return (
        classify_documents(payloads.drop("records"))
        .where(F.col("reason").isNotNull())
        .select("payload_id", "dataset", "file_name", "extracted_at", "reason")
    )


def parse_records(payloads: DataFrame, dataset: str) -> DataFrame:
    """Flatten the good documents of one dataset to raw records.

    One row per element of ``data``; ``payload_id`` and ``extracted_at`` come
    from the document. Field values are kept as delivered.
    """
    return records_of(classify_documents(payloads.where(F.col("dataset") == DATASETS[dataset])), dataset)


def records_of(docs: DataFrame, dataset: str) -> DataFrame:
    """Raw records of one dataset from classified documents."""
    schema = RECORD_SCHEMAS[dataset]
    good = (F.col("dataset") == DATASETS[dataset]) & F.col("reason").isNull()
    elements = docs.where(good).select(
        "payload_id", "extracted_at", F.explode("records").alias("e")
    )
    fields = [_typed_field(F.col("e"), f.name, f.dataType) for f in schema.fields]
    return elements.select("payload_id", "extracted_at", *fields)


def document_outcomes(payloads: DataFrame) -> DataFrame:
    """One row per document: records it yields (0 if none) and quarantine reason."""
    docs = classify_documents(payloads)
    return docs.select(
        "payload_id",
        "dataset",
        "file_name",
        F.when(F.col("reason").isNull(), F.size("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        "reason",
    )


def land_payload_files(spark, paths) -> DataFrame:
    """Landed files kept byte for byte: (path, length, modified, content as UTF-8 text).

    Read through Spark's ``binaryFile`` source, one row per file, so files
    are spread over tasks and never parsed on the way in. Zero-byte files
    are skipped by Spark's file sources; :func:`missing_inputs` catches them.
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        "path", "length", F.col("modificationTime").alias("modified"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def missing_inputs(spark, manifest: DataFrame, paths) -> DataFrame:
    """Manifest rows (column ``path``) whose file is absent from the listing or empty."""
    listing = spark.read.format("binaryFile").load(paths).select("path", "length").where(F.col("length") > 0)
    return manifest.join(listing.select("path"), "path", "left_anti")
