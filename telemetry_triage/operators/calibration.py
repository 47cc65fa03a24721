"""Calibrated scores: the malware rate really seen at each probability of a training run.

The rates are those of isotonic regression, which never fall as the probability rises.
Count a run's rows and malware rows up to each probability, and draw the points: the
rates are the slopes of the lowest chain that never bends down, stretched under them.
Only its corners matter. They are found in blocks of rows first, then among the corners
of neighbouring blocks, until one chain is left per run. Corners are few, since their
coordinates are whole numbers, so no task ever sees all of a large run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_triage.operators.monitoring import usable_predictions
from telemetry_triage.operators.ordering import running_totals

#: Rows of a run per block, and blocks whose corners are merged at a time.
BLOCK_ROWS = 1 << 20
MERGED_BLOCKS = 64


def lower_corners(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the lowest chain under ``points``, which are sorted; whole numbers, so exact."""
    chain: list[tuple[int, int]] = []
    for x, y in points:
        while len(chain) > 1:
            (x1, y1), (x2, y2) = chain[-2:]
            if (y2 - y1) * (x - x2) < (y - y2) * (x2 - x1):
                break
            chain.pop()
        chain.append((x, y))
    return chain


def _corners_of_block(block: pa.Table) -> pa.Table:
    chain = lower_corners(sorted(zip(block["upto"].to_pylist(), block["malware_upto"].to_pylist())))
    upto, malware = zip(*chain)
    return pa.table({"run_id": pa.array([block["run_id"][0].as_py()] * len(chain), pa.int64()),
                     "upto": pa.array(upto, pa.int64()), "malware_upto": pa.array(malware, pa.int64())})


def calibrate(preds: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per run and distinct probability: rows, malware rows and the calibrated probability.

    Rows without a label of 0 or 1 or without a probability are left out.
    """
    counts = usable_predictions(preds).groupBy(F.col("run_id").cast("long").alias("run_id"), "probability").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("label").alias("n_malware"))
    points = running_totals(counts, "run_id", F.col("probability"), {"upto": "n_rows", "malware_upto": "n_malware"}).checkpoint()
    runs = points.groupBy("run_id").agg(F.max("upto").alias("rows"))
    longest = runs.agg(F.max("rows")).first()[0] or 0
    start = runs.select("run_id", F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("malware_upto"))
    corners, width = points.select(*start.columns).unionByName(start), block_rows
    while True:
        corners = corners.groupBy("run_id", F.floor(F.col("upto") / width)).applyInArrow(
            _corners_of_block, "run_id long, upto long, malware_upto long")
        if width > longest:
            break
        width *= MERGED_BLOCKS
    before = Window.partitionBy("run_id").orderBy("upto")
    since, malware_since = F.lag("upto").over(before), F.lag("malware_upto").over(before)
    slopes = corners.select("run_id", "upto", since.alias("since"), (
        (F.col("malware_upto") - malware_since) / (F.col("upto") - since)).alias("slope")).where("since is not null")
    # Every block gets the slopes that reach into it; a point takes that of the next corner.
    reaching = slopes.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("since") / block_rows), F.floor(F.col("upto") / block_rows))))
    marked = points.withColumn("block", F.floor(F.col("upto") / block_rows)).unionByName(reaching.select(
        "run_id", "upto", "slope", "block"), allowMissingColumns=True)
    following = Window.partitionBy("run_id", "block").orderBy(F.desc("upto"), F.col("slope").isNull())
    return marked.withColumn("calibrated", F.last("slope", ignorenulls=True).over(
        following.rowsBetween(Window.unboundedPreceding, 0))).where("n_rows is not null").select(
        "run_id", "probability", "n_rows", "n_malware", "calibrated")
