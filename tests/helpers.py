"""Small hand-made inputs for the tests.

All responses, bodies, areas and figures here are made up for the tests; the
URLs use the reserved .invalid domain.
"""

from __future__ import annotations

import datetime
import json

from cubewright import schemas
from cubewright.specs import POPULATION_PRESET

T0 = datetime.datetime(2024, 1, 1, 12, 0, 0)


def body(cells, bom: bool = False) -> str:
    text = json.dumps({"columns": [], "comments": [], "data": [{"key": k, "values": v} for k, v in cells]})
    return ("\ufeff" + text) if bom else text


def responses(spark, rows):
    """rows: (response_id, request_id, dataset, status, body, minutes after T0)."""
    data = [
        (rid, req, ds, f"https://stats.example.invalid/{ds}", status, b, T0 + datetime.timedelta(minutes=m))
        for rid, req, ds, status, b, m in rows
    ]
    return spark.createDataFrame(data, schemas.CUBE_RESPONSES)


def panel_inputs():
    """The four datasets of a tiny panel (area 'A'), one request each."""
    return {
        "civilstand": [
            (["A", "G", "1", "2000"], ["10"]),
            (["A", "G", "1", "2000"], ["13"]),
            (["A", "OG", "1", "2000"], ["20"]),
            (["A", "SK", "1", "2000"], ["3"]),
            (["A", "OG", "2", "2000"], ["21"]),
            (["A", "ÄNKL", "2", "1990"], ["7"]),
        ],
        "levande_fodda": [(["A", "1", "2000"], ["5", "999"]), (["A", "2", "2001"], ["6"])],
        "doda": [(["A", "1", "1999"], ["4"])],
        "folkmangd": [(["A", "1", "2000"], ["40"]), (["A", "2", "2000"], ["30"]), (["A", "1", "1999"], ["39"])],
    }


def panel_responses(spark, inputs=None, status=None, bodies=None):
    inputs = inputs or panel_inputs()
    status = status or {}
    bodies = bodies or {}
    rows = []
    for i, spec in enumerate(POPULATION_PRESET):
        ds = spec.dataset
        rows.append((100 + i, 10 + i, ds, status.get(ds, 200), bodies.get(ds, body(inputs[ds], bom=i % 2 == 0)), i))
    return responses(spark, rows)


SPECS = POPULATION_PRESET
