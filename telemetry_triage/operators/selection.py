"""Model selection over logged metrics: hold-out accuracy, CV means, early stopping.

These reductions read small per-run logs, but each is still a grouped plan with
partial aggregation; windows are partitioned by run or search, whose size is
bounded by the number of boosting rounds or search candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_PATIENCE = 50

PARAM_FIELDS = ["n_estimators", "learning_rate", "max_depth", "subsample", "colsample_bytree",
                "min_child_weight", "gamma"]


def accuracy_by_group(preds: DataFrame, keys: list[str], label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Per group: labelled rows, share predicted right, share of the larger class.

    Rows with a null label are left out; a group without labelled rows gives no row.
    """
    labelled = preds.where(F.col(label).isNotNull())
    agg = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col(prediction) == F.col(label)).cast("long")).alias("n_right"),
        F.sum((F.col(label) == 1).cast("long")).alias("n_pos"))
    n = F.col("n_rows")
    return agg.select(
        *keys, "n_rows",
        (F.col("n_right") / n).alias("accuracy"),
        (F.greatest(F.col("n_pos"), n - F.col("n_pos")) / n).alias("majority_share"))


def confusion_counts(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (label, prediction) pair that occurs, labelled rows only."""
    return (preds.where(F.col("label").isNotNull())
            .groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("n_rows")))


def mean_cv_scores(folds: DataFrame, keys: list[str] = ("search_id", "candidate")) -> DataFrame:
    """Unweighted mean fold accuracy per candidate (NaN if any fold failed), with settings."""
    keys = list(keys)
    agg = folds.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        # Rounded, as the order of summation may change the last bits of equal means.
        F.round(F.avg("accuracy"), 12).alias("mean_accuracy"),
        F.any_value("params").alias("params"))
    return agg.select(*keys, "n_folds", "mean_accuracy",
                      *[F.col(f"params.{f}").alias(f) for f in PARAM_FIELDS])


def rank_candidates(means: DataFrame, group: str = "search_id") -> DataFrame:
    """Rank 1 + the number of strictly better candidates; NaN means rank last, tied."""
    w = Window.partitionBy(group).orderBy(F.isnan("mean_accuracy").asc(),
                                          F.col("mean_accuracy").desc())
    return means.withColumn("rank", F.rank().over(w).cast("int"))


def best_candidate(means: DataFrame, group: str = "search_id") -> DataFrame:
    """Highest non-NaN mean per group; ties go to the lowest candidate number.

    When every mean is NaN the lowest candidate wins with its NaN mean. One
    ``max(struct)`` aggregation, so no sort of the whole group.
    """
    ok = ~F.isnan("mean_accuracy")
    cols = [c for c in means.columns if c != group]
    pick = F.struct(ok.alias("ok"),
                    F.when(ok, F.col("mean_accuracy")).otherwise(F.lit(0.0)).alias("m"),
                    (-F.col("candidate")).alias("neg"),
                    *[F.col(c) for c in cols])
    return (means.groupBy(group).agg(F.max(pick).alias("best"))
            .select(group, *[F.col(f"best.{c}").alias(c) for c in cols]))


def early_stop(curve: DataFrame, group: str = "run_id",
               patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Where boosting stops and which round it keeps, per run.

    ``best(r)`` is the earliest round holding the minimum error among rounds
    ``0..r``; the run stops at the first ``r`` with ``r - best(r) >= patience``,
    else at its last round, and keeps ``best(stop_round)``. Exact repeats of a
    logged round count once.
    """
    rounds = curve.select(group, "round", "error").distinct()
    w = (Window.partitionBy(group).orderBy("round")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    walked = rounds.withColumn("best", F.min(F.struct("error", "round")).over(w))
    state = F.struct(F.col("round").alias("round"), F.col("best.round").alias("best_round"),
                     F.col("best.error").alias("best_error"))
    stopped = (F.col("round") - F.col("best.round")) >= F.lit(patience)
    agg = walked.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("n_rounds"),
        F.min(F.when(stopped, state)).alias("first_stop"),
        F.max(state).alias("last"))
    end = F.coalesce("first_stop", "last")
    return agg.select(group, "n_rounds",
                      end.getField("best_round").cast("int").alias("best_round"),
                      end.getField("best_error").alias("best_error"),
                      end.getField("round").cast("int").alias("stop_round"))
