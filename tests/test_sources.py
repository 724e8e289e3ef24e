"""Landing of payload files and the manifest check."""

import os
import tempfile
from gridpanel.plans.warehouse import Warehouse
from gridpanel.sources import payloads


def test_land_and_check_inputs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up payload files for the test: one good, one empty.
    with open(os.path.join(folder, "demand.json"), "w", encoding="utf-8") as fh:
        fh.write('{"data": [{"entity": "Alpha", "entity_code": "aa", "date": "2024-01-01", "demand_twh": 1}]}')
    open(os.path.join(folder, "intensity.json"), "w").close()
    landed = payloads.land_payload_files(spark, folder).collect()
    assert [os.path.basename(r.path) for r in landed] == ["demand.json"]
    assert landed[0].content.startswith('{"data"') and landed[0].length == len(landed[0].content)
    manifest = spark.createDataFrame(
        [(f"file:{folder}/{n}",) for n in ("demand.json", "intensity.json", "emissions.json")], "path string")
    missing = sorted(os.path.basename(r.path) for r in payloads.missing_inputs(spark, manifest, folder).collect())
    assert missing == ["emissions.json", "intensity.json"]
