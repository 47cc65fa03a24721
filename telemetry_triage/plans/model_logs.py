"""Reports over training logs: hold-out predictions, CV folds and boosting curves.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_triage.operators import selection as S
from telemetry_triage.sources.tables import read_table


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of each training run next to the majority-class share."""
    preds = read_table(spark, tables_dir, "holdout_preds")
    return S.accuracy_by_group(preds, ["run_id"])


def holdout_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each (label, prediction) pair per training run."""
    return S.confusion_counts(read_table(spark, tables_dir, "holdout_preds"), ["run_id"])


def cv_mean_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-validated accuracy of each search candidate, with its settings."""
    return S.mean_cv_scores(read_table(spark, tables_dir, "cv_folds"))


def cv_candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates of each search ranked by mean cross-validated accuracy."""
    means = S.mean_cv_scores(read_table(spark, tables_dir, "cv_folds"))
    return S.rank_candidates(means.select("search_id", "candidate", "mean_accuracy"))


def best_search_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning candidate of each search with its settings."""
    means = S.mean_cv_scores(read_table(spark, tables_dir, "cv_folds")).drop("n_folds")
    return S.best_candidate(means).select("search_id", "candidate", "mean_accuracy",
                                          *S.PARAM_FIELDS)


def early_stopping_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each boosting run stops under patience 50 and which round it keeps."""
    return S.early_stop(read_table(spark, tables_dir, "boost_rounds"))


def training_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: the kept and stopping rounds and the hold-out accuracy reached."""
    stops = early_stopping_round(spark, tables_dir)
    acc = holdout_accuracy(spark, tables_dir)
    return stops.join(acc, "run_id").select("run_id", "best_round", "stop_round", "n_rows",
                                            "accuracy")


HOLDOUT_ACCURACY_SQL = """
SELECT run_id, count(*) AS n_rows,
       avg(CASE WHEN prediction = label THEN 1.0e0 ELSE 0.0e0 END) AS accuracy,
       greatest(count(CASE WHEN label = 1 THEN 1 END), count(CASE WHEN label <> 1 THEN 1 END))
         / count(*) AS majority_share
FROM holdout_preds WHERE label IS NOT NULL GROUP BY run_id
"""

HOLDOUT_CONFUSION_COUNTS_SQL = """
SELECT run_id, label, prediction, count(*) AS n_rows
FROM holdout_preds WHERE label IS NOT NULL GROUP BY run_id, label, prediction
"""

_MEANS_SQL = """
SELECT search_id, candidate, CAST(count(*) AS INTEGER) AS n_folds,
       round(avg(accuracy), 12) AS mean_accuracy,
       any_value(params) AS params
FROM cv_folds GROUP BY search_id, candidate
"""

CV_MEAN_ACCURACY_SQL = f"""
SELECT search_id, candidate, n_folds, mean_accuracy,
       params.n_estimators, params.learning_rate, params.max_depth, params.subsample,
       params.colsample_bytree, params.min_child_weight, params.gamma
FROM ({_MEANS_SQL})
"""

CV_CANDIDATE_RANKING_SQL = f"""
SELECT search_id, candidate, mean_accuracy,
       CAST(CASE WHEN isnan(mean_accuracy)
                 THEN 1 + count(CASE WHEN NOT isnan(mean_accuracy) THEN 1 END)
                          OVER (PARTITION BY search_id)
                 ELSE rank() OVER (PARTITION BY search_id ORDER BY
                        CASE WHEN isnan(mean_accuracy) THEN NULL ELSE mean_accuracy END
                        DESC NULLS LAST) END AS INTEGER) AS rank
FROM ({_MEANS_SQL})
"""

BEST_SEARCH_CANDIDATE_SQL = f"""
SELECT search_id, candidate, mean_accuracy,
       params.n_estimators, params.learning_rate, params.max_depth, params.subsample,
       params.colsample_bytree, params.min_child_weight, params.gamma
FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY
           CASE WHEN isnan(mean_accuracy) THEN 1 ELSE 0 END,
           CASE WHEN isnan(mean_accuracy) THEN NULL ELSE mean_accuracy END DESC,
           candidate) AS rn
  FROM ({_MEANS_SQL})
) WHERE rn = 1
"""

EARLY_STOPPING_ROUND_SQL = """
WITH d AS (SELECT DISTINCT run_id, round, error FROM boost_rounds),
f AS (SELECT run_id, error, min(round) AS first_round FROM d GROUP BY run_id, error),
m AS (
  SELECT run_id, round, min(error) OVER (PARTITION BY run_id ORDER BY round
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_err
  FROM d),
b AS (
  SELECT m.run_id, m.round, m.best_err, f.first_round AS best_round
  FROM m JOIN f ON m.run_id = f.run_id AND m.best_err = f.error),
s AS (
  SELECT run_id, count(*) AS n_rounds,
         coalesce(min(CASE WHEN round - best_round >= 50 THEN round END), max(round)) AS stop_round
  FROM b GROUP BY run_id)
SELECT s.run_id, CAST(s.n_rounds AS INTEGER) AS n_rounds, CAST(b.best_round AS INTEGER) AS best_round,
       b.best_err AS best_error, CAST(s.stop_round AS INTEGER) AS stop_round
FROM s JOIN b ON s.run_id = b.run_id AND b.round = s.stop_round
"""

TRAINING_RUN_SUMMARY_SQL = f"""
SELECT e.run_id, e.best_round, e.stop_round, a.n_rows, a.accuracy
FROM ({EARLY_STOPPING_ROUND_SQL}) e JOIN ({HOLDOUT_ACCURACY_SQL}) a ON e.run_id = a.run_id
"""
