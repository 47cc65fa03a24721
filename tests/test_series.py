"""Series conversion against a brute-force reading of the same documents."""

from __future__ import annotations

import json
import math
import re

import pytest
from telemetry_triage.plans import series as SP
from telemetry_triage.session import setting

DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
LABELS = {"malware": 1, "benign": 0}


def _value(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str) and DECIMAL.match(x.strip()):
        return float(x.strip())
    return None


def _load(body):
    try:
        obj = json.loads(body)
    except (TypeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def brute_force(docs):
    """Plain-Python conversion: the width, accepted rows and rejects."""
    n = 12
    malware = sorted((d for d in docs if d["source"] == "malware"),
                     key=lambda d: (d["path"], d["doc_id"]))
    if malware:
        obj = _load(malware[0]["body"])
        if obj:
            first = obj[next(iter(obj))]
            if isinstance(first, list) and first and isinstance(first[0], list) and first[0]:
                n = len(first[0])
    rows, rejects = [], []
    for d in docs:
        obj = _load(d["body"])
        if obj is None:
            rejects.append((d["doc_id"], None, None, "bad_document", None))
            continue
        for key, val in obj.items():
            if not isinstance(val, list):
                rejects.append((d["doc_id"], key, None, "not_a_list", None))
                continue
            for step, row in enumerate(val):
                if not isinstance(row, list):
                    rejects.append((d["doc_id"], key, step, "not_a_row", None))
                elif len(row) != n:
                    rejects.append((d["doc_id"], key, step, "wrong_width", len(row)))
                elif d["source"] in LABELS:
                    rows.append((d["doc_id"], LABELS[d["source"]], key, step,
                                 *[_value(x) for x in row]))
    return n, rows, rejects


def _norm(row):
    return tuple(("nan",) if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_a_repeated_key_in_a_cell_costs_only_that_cell(spark, scratch):
    # Made-up document, converted in a session with Spark's own setting.
    key, body = "spark.sql.variant.allowDuplicateKeys", '{"p": [[1, {"a": 1, "a": 2}, 3]], "q": [[4, 5, 6]]}'
    spark.createDataFrame([(1, "malware", "a.json", body)], "doc_id long, source string, path string, body string").write.parquet(
        f"{scratch}/series_docs.parquet")
    with setting(spark, key, "false"):
        rows = SP.convert_series_to_samples(spark, scratch).select("hash", "f1", "f2", "f3").collect()
        assert sorted(map(tuple, rows)) == [("p", 1.0, None, 3.0), ("q", 4.0, 5.0, 6.0)]
        assert SP.series_conversion_rejects(spark, scratch).count() == 0
        assert spark.conf.get(key) == "false"
