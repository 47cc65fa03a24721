"""Reports on the deployed detector against SQL and worked examples."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from telemetry_triage.operators.calibration import calibrate
from telemetry_triage.operators.ordering import running_totals
from pyspark.sql import functions as F


def test_running_totals_of_one_large_group(spark):
    rows = spark.range(50_000).select(F.lit(1).alias("g"), "id", F.lit(1).alias("one"))
    sums = running_totals(rows, "g", F.col("id").desc(), {"upto": "one"})
    assert sums.count() == 50_000 and sums.where("upto != 50000 - id").count() == 0


def test_calibrated_scores_equal_pooled_rates(spark):
    rng = random.Random(4)
    # Made-up predictions: three runs, few distinct probabilities, rows that cannot be used.
    rows = [(rng.randrange(3), rng.choice([0, 1, None]), rng.randrange(40) / 40) for _ in range(900)]
    rows += [(7, 1, 0.5), (7, 1, 0.1), (8, 0, float("nan")), (9, None, 0.5), (0, 1, None)]
    preds = spark.createDataFrame(rows, "run_id long, label int, probability double")
    want = {}
    for run in {r[0] for r in rows}:
        pools = []
        for p in sorted({p for r, y, p in rows if r == run and y is not None and p == p and p is not None}):
            labels = [y for r, y, q in rows if r == run and y is not None and q == p]
            pools.append(([p], len(labels), sum(labels)))
            while len(pools) > 1 and pools[-2][2] / pools[-2][1] >= pools[-1][2] / pools[-1][1]:
                last = pools.pop()
                pools[-1] = tuple(a + b for a, b in zip(pools[-1], last))
        want |= {(run, p): malware / n for ps, n, malware in pools for p in ps}
    for block_rows in (3, 1 << 20):
        got = {(r.run_id, r.probability): r.calibrated for r in calibrate(preds, block_rows).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert calibrate(preds.limit(0)).count() == 0
