"""Payload parsing and quarantine against a plain-Python reading of the same documents."""

import json

import pyarrow.parquet as pq
import pytest

from gridpanel.plans import ingest_jobs as ij
from gridpanel.plans.warehouse import Warehouse, read_mart
from gridpanel.sources import payloads
from gridpanel.sources.schemas import RECORD_SCHEMAS

DATASETS = {
    "generation": "electricity-generation/monthly",
    "demand": "electricity-demand/monthly",
    "emissions": "power-sector-emissions/monthly",
    "intensity": "carbon-intensity/monthly",
}


def _typed(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def _reason(content):
    if content is None:
        return "missing", None
    if len(content) == 0:
        return "empty", None
    try:
        doc = json.loads(content)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    data = doc.get("data")
    if not isinstance(data, list) or not data:
        return "no_data", None
    return None, data


def brute_force(source_dir):
    docs = pq.read_table(f"{source_dir}/landed_payloads.parquet").to_pylist()
    quarantined, records = [], {d: [] for d in DATASETS}
    for doc in docs:
        reason, data = _reason(doc["content"])
        if reason:
            quarantined.append((doc["payload_id"], reason))
            continue
        for ds, name in DATASETS.items():
            if doc["dataset"] != name:
                continue
            for e in data:
                e = e if isinstance(e, dict) else {}
                row = [doc["payload_id"]]
                for f in RECORD_SCHEMAS[ds].fields:
                    row.append(_typed(e.get(f.name), f.dataType.simpleString()))
                records[ds].append(tuple(row))
    return sorted(quarantined), records


def _key(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_and_quarantine(spark, request, folder):
    source = request.getfixturevalue(folder)
    want_q, want_records = brute_force(source)
    got_q = sorted((r.payload_id, r.reason) for r in ij.payload_quarantine(spark, source).collect())
    assert got_q == want_q
    for ds in DATASETS:
        df = getattr(ij, f"parse_{ds}_payloads")(spark, source)
        cols = ["payload_id"] + [f.name for f in RECORD_SCHEMAS[ds].fields]
        got = sorted((tuple(r) for r in df.select(*cols).collect()), key=_key)
        assert got == sorted(want_records[ds], key=_key), ds


def test_wrong_types_become_null(spark):
    # Made-up documents for the test: wrong JSON types, extra fields, cut-off and non-object documents.
    docs = [
        (1, "carbon-intensity/monthly", '{"data": [{"entity": 7, "entity_code": "ab", "is_aggregate_entity": "false", '
            '"date": "2024-01-01", "emissions_intensity_gco2_per_kwh": "300", "x": 1}, '
            '{"entity": "A\\u00e9", "emissions_intensity_gco2_per_kwh": 12}]}'),
        (2, "carbon-intensity/monthly", '{"data": [{"entity": "A"}'),
        (3, "carbon-intensity/monthly", "[1, 2]"),
        (4, "carbon-intensity/monthly", '{"data": {"a": 1}}'),
        (5, "carbon-intensity/monthly", "   "),
        (6, "carbon-intensity/monthly", ""),
        (7, "carbon-intensity/monthly", None),
        (8, "carbon-intensity/monthly", '{"error": "rate limited", "data": null}'),
    ]
    df = spark.createDataFrame(docs, "payload_id long, dataset string, content string").selectExpr(
        "payload_id", "dataset", "'f.json' AS file_name", "current_timestamp() AS extracted_at", "content")
    rows = sorted(payloads.parse_records(df, "intensity").collect(), key=lambda r: r.entity or "")
    assert [(r.entity, r.entity_code, r.is_aggregate_entity, r.emissions_intensity_gco2_per_kwh) for r in rows] == [
        (None, "ab", None, None), ("Aé", None, None, 12.0)]
    reasons = dict((r.payload_id, r.reason) for r in payloads.quarantine(df).collect())
    assert reasons == {2: "malformed", 3: "malformed", 4: "no_data", 5: "malformed", 6: "empty", 7: "missing",
                       8: "no_data"}


def test_extraction_audit(spark, sf001):
    out = ij.extraction_audit(spark, sf001).toPandas()
    _, records = brute_force(sf001)
    assert set(out["dataset"]) == set(DATASETS.values())
    for ds, name in DATASETS.items():
        sub = out[out.dataset == name]
        assert (sub["dataset_records"] == len(records[ds])).all()
        for _, r in sub.iterrows():
            n = sum(1 for rec in records[ds] if rec[2] and rec[2].strip("  ").upper() == r["area_code"])
            assert r["records"] == n


def test_only_one_complete_json_object_is_accepted(spark):
    # Deliberately broken documents, made up for the test.
    good = '{"data":[{"entity":"A","entity":"B"}]}'
    cases = {
        good: None, good + " trailing": "malformed", good + good: "malformed", good + ',"k":2': "malformed", good + ',{"k":2}': "malformed",
        good[:-1]: "malformed", "[1]": "malformed", "  ": "malformed", '{"data":5}': "no_data", "{}": "no_data", '{"data":[]}': "no_data",
    }
    docs = spark.createDataFrame(
        [(i, "electricity-demand/monthly", "f", None, c) for i, c in enumerate(cases)], "payload_id long, dataset string, file_name string, extracted_at timestamp, content string"
    )
    got = {r.payload_id: r.reason for r in payloads.document_outcomes(docs).collect()}
    assert got == dict(enumerate(cases.values()))
    assert [r.entity for r in payloads.parse_records(docs, "demand").collect()] == ["B"]


def _latest(rows, dataset):
    """Newest record by key, read row by row in plain Python; later rows win."""
    measure = {"generation": "generation_twh", "demand": "demand_twh", "emissions": "emissions_mtco2", "intensity": "emissions_intensity_gco2_per_kwh"}[dataset]
    found = {}
    for r in rows:
        code, source = (r[c].strip(" \u00a0") if r.get(c) is not None else None for c in ("entity_code", "series"))
        if code is None or r["date"] is None or (source is None and dataset in ("generation", "emissions")):
            continue
        key = (code.upper(), str(r["date"]), source)
        found.setdefault(key, {}).setdefault(r["extracted_at"], set()).add(r[measure])
    return {k: (max(v), v[max(v)]) for k, v in found.items()}


def test_landed_documents_are_merged_into_the_current_records(spark, sf001):
    changes = ij.apply_landed_documents(spark, sf001).toPandas()
    wh = Warehouse.open(spark, sf001)
    for dataset in DATASETS:
        raw = [r.asDict() for r in wh.raw(dataset).collect()]
        landed = [r.asDict() for r in wh.stored_once(f"parsed_{dataset}", None).collect()]
        before, after = _latest(raw, dataset), _latest(raw + landed, dataset)
        assert read_mart(spark, sf001, f"updated_{dataset}").count() == len(after)
        rows = changes[changes["dataset"] == dataset]
        got = {(r.country_code, str(r.month), r.energy_source if isinstance(r.energy_source, str) else None): r for r in rows.itertuples()}
        assert len(got) == len(rows)
        assert {k for k, r in got.items() if r.change == "added"} == set(after) - set(before)
        # Keys whose newest extract holds two values are open.
        sure = {k for k in before if len(before[k][1]) == len(after[k][1]) == 1}
        assert {k for k, r in got.items() if r.change == "revised"} & sure == {k for k in sure if before[k][1] != after[k][1]}
        for key in sure & set(got):
            (old,), (new,) = before[key][1], after[key][1]
            assert (got[key].old_value == old or old is None) and (got[key].new_value == new or new is None)
