"""The resumable refresh ends exactly as one full merge, whatever the stops and arrivals."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpanel.operators.current import current_records
from gridpanel.plans.incremental import incremental_refresh
from gridpanel.sources.tables import read_raw
from gridpanel.streaming.buckets import BucketedTable
from gridpanel.streaming.upsert import upsert


class Stop(Exception):
    pass


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stops_and_late_extracts_end_in_the_full_merge(spark, sf001):
    raw = read_raw(spark, sf001, "generation")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state = f"{scratch}/raw", f"{scratch}/state"
    # Late extracts and some of a quarter that is already there arrive after the others.
    kind = F.pmod(F.xxhash64("entity_code", "extracted_at"), F.lit(4))
    first = raw.where(kind < 3)
    first.repartition(3).write.parquet(source)
    quarters = first.select(F.date_trunc("quarter", "extracted_at")).distinct().count()
    assert quarters > 2
    batches = []

    def stop_on_second(batch):
        batches.append(batch)
        if len(batches) == 2:
            raise Stop()  # the batch is written but not committed

    with pytest.raises(Stop):
        incremental_refresh(spark, source, state, before_commit=stop_on_second)
    got = incremental_refresh(spark, source, state, before_commit=batches.append)
    assert batches == [0, 1, *range(1, quarters)]  # applied extracts are not applied again
    assert _rows(got) == _rows(current_records(spark.read.parquet(source), "generation"))

    raw.where(kind == 3).coalesce(1).write.mode("append").parquet(source)
    got = incremental_refresh(spark, source, state, before_commit=batches.append)
    assert _rows(got) == _rows(current_records(raw, "generation"))
    done = len(batches)
    assert _rows(incremental_refresh(spark, source, state, before_commit=batches.append)) == _rows(got)
    assert len(batches) == done

    # The source is written anew with fewer rows: what is gone must not stay.
    fewer = raw.where(kind == 1)
    fewer.coalesce(1).write.mode("overwrite").parquet(source)
    assert _rows(incremental_refresh(spark, source, state)) == _rows(current_records(fewer, "generation"))


def test_a_batch_rewrites_only_the_buckets_of_its_areas(spark, sf001):
    raw = read_raw(spark, sf001, "generation")
    cleaned = current_records(raw, "generation")
    area = cleaned.groupBy("country_code").count().orderBy(F.desc("count")).first().country_code
    own = F.upper(F.trim(F.translate("entity_code", " ", " "))) == area
    cut = raw.agg(F.percentile_approx(F.unix_timestamp("extracted_at"), 0.5)).first()[0]
    late = own & (F.unix_timestamp("extracted_at") > cut)
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/current", buckets=8)
    upsert(table, 0, raw.where(~F.coalesce(late, F.lit(False))), "generation")
    before = table.last_commit().folders
    rows = _rows(table.read())

    def stop(_batch):
        raise Stop()

    with pytest.raises(Stop):
        upsert(table, 1, raw.where(late), "generation", stop)
    assert table.last_commit().folders == before and _rows(table.read()) == rows
    upsert(table, 1, raw.where(late), "generation")
    after = table.last_commit().folders
    assert sum(a != b for a, b in zip(before, after)) == 1
    assert _rows(table.read()) == _rows(cleaned)
    assert len(glob.glob(f"{table.root}/versions/batch=000000000001/bucket=*")) == 1
    # An empty batch changes no bucket; rows outside the replaced buckets are refused; the number of buckets is fixed.
    upsert(table, 2, raw.limit(0), "generation")
    assert table.last_commit().folders == after
    with pytest.raises(ValueError):
        table.commit(3, table.buckets_of(cleaned.where(F.col("country_code") == area)), cleaned)
    with pytest.raises(ValueError):
        BucketedTable(spark, table.root, buckets=9).read()
