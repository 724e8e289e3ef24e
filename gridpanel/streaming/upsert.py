"""Upserts of arriving extracts into the current record sets.

Merging is associative: the current record of a key is the maximum of
(extracted_at, values...) over every copy ever seen, so applying batches in
any order, late and out-of-order extracts included, ends in the same table
as one full merge. A late row never replaces a stored row with a greater
``extracted_at``, and no month is ever closed for revisions.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from gridpanel.operators.current import CURRENT_COLUMNS, CURRENT_KEYS, clean_raw, latest_per_key
from gridpanel.streaming.buckets import BucketedTable


def upsert(table: BucketedTable, batch: int, raw_batch: DataFrame, dataset: str, before_commit=None, buckets: Collection[int] | None = None) -> None:
    """Apply one batch of raw rows to a current table. Only buckets of areas in the batch are read and rewritten.

    ``buckets`` names them if they are known already, which saves a pass over the batch.
    """
    arriving = clean_raw(raw_batch, dataset).select(*CURRENT_COLUMNS[dataset])
    if buckets is None:
        buckets = table.buckets_of(arriving)
    before = table.read(buckets)
    rows = arriving if before is None else before.unionByName(arriving)
    latest = latest_per_key(rows, CURRENT_KEYS[dataset]).select(*CURRENT_COLUMNS[dataset])
    table.commit(batch, buckets, latest, before_commit)
