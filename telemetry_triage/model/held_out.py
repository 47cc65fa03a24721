"""Probabilities from models that never saw the program they judge.

Rows are scored in folds: the rows of a fold get their probability from a random forest
fitted on the other folds. With folds by program, no program's own rows influence it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_triage.operators.sampling import program_folds
from telemetry_triage.session import ensure_context_checkpoint

FOLDS = 3
TREES = 50
DEPTH = 10
SEED = 42
#: Rows per task while forests grow. They are short, so by size alone one task would get most of them.
ROWS_PER_TASK = 10_000
#: The probability where no other fold has rows to learn from.
UNKNOWN = 0.5
#: Missing values count as this, with either sign; larger numbers are cut to it.
BEYOND_ALL = 1e300


def missing_either_way(columns: list[Column]) -> Column:
    """A vector of ``columns`` with missing values (null or NaN) below all others, then the same with them above."""
    known = [F.when(c.isNotNull() & ~F.isnan(c), F.least(F.greatest(c, F.lit(-BEYOND_ALL)), F.lit(BEYOND_ALL))) for c in columns]
    return array_to_vector(F.array(*[F.coalesce(c, F.lit(side * BEYOND_ALL)) for side in (-1, 1) for c in known]))


def fit_forest(rows: DataFrame, features: str, label: str = "label") -> RandomForestRegressionModel:
    """A forest whose prediction is the probability of class 1, the mean label in the leaves."""
    return RandomForestRegressor(
        numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=3, featureSubsetStrategy="sqrt", subsamplingRate=0.8,
        seed=SEED, featuresCol=features, labelCol=label, predictionCol="probability", maxMemoryInMB=1024).fit(rows)


def held_out_by_program(rows: DataFrame, features: list[Column], k: int = FOLDS) -> DataFrame:
    """``rows`` (hash, label and others) with ``fold``, ``features`` and ``probability``.

    Programs are dealt to ``k`` folds of equal size. Missing features drop no row.
    """
    ensure_context_checkpoint(rows.sparkSession)
    folds = program_folds(rows.select("hash"), k).select("hash", "fold")
    folded = rows.withColumn("features", missing_either_way(features)).join(folds, "hash").repartition(
        -(-rows.count() // ROWS_PER_TASK) or 1).checkpoint()
    filled = {r.fold for r in folded.select("fold").distinct().collect()}
    scored = [
        fit_forest(folded.where(F.col("fold") != fold), "features").transform(folded.where(F.col("fold") == fold))
        if filled - {fold} else folded.where(F.col("fold") == fold).withColumn("probability", F.lit(UNKNOWN))
        for fold in range(k)]
    return reduce(DataFrame.unionByName, scored)
