"""Training-log reports against their SQL statements and worked examples."""

from __future__ import annotations

import math

import pytest
from oracle_check import assert_same

from telemetry_triage.operators import selection as S
from telemetry_triage.plans import model_logs as ML

JOBS = [
    (ML.holdout_accuracy, ML.HOLDOUT_ACCURACY_SQL),
    (ML.holdout_confusion_counts, ML.HOLDOUT_CONFUSION_COUNTS_SQL),
    (ML.cv_mean_accuracy, ML.CV_MEAN_ACCURACY_SQL),
    (ML.cv_candidate_ranking, ML.CV_CANDIDATE_RANKING_SQL),
    (ML.best_search_candidate, ML.BEST_SEARCH_CANDIDATE_SQL),
    (ML.early_stopping_round, ML.EARLY_STOPPING_ROUND_SQL),
    (ML.training_run_summary, ML.TRAINING_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_early_stop_worked_example(spark):
    errors = [0.30, 0.20, 0.20, 0.25, 0.10, 0.10]
    rows = [(7, r, e) for r, e in enumerate(errors)] + [(7, 2, 0.20)]
    curve = spark.createDataFrame(rows, "run_id long, round int, error double")
    short = S.early_stop(curve, patience=2).collect()[0]
    assert (short.best_round, short.stop_round, short.n_rounds) == (1, 3, 6)
    long = S.early_stop(curve, patience=50).collect()[0]
    assert (long.best_round, long.stop_round, long.best_error) == (4, 5, 0.10)


def test_best_candidate_tie_and_nan(spark):
    folds = [(1, 0, f, a) for f, a in enumerate([0.5, 0.75, 1.0])]
    folds += [(1, 1, f, 0.75) for f in range(3)]
    folds += [(1, 2, 0, float("nan")), (1, 2, 1, 0.9), (1, 2, 2, 0.9)]
    folds += [(2, 0, 0, float("nan")), (2, 1, 0, float("nan"))]
    df = spark.createDataFrame(folds, "search_id long, candidate int, fold int, accuracy double")
    means = df.groupBy("search_id", "candidate").agg({"accuracy": "avg"}) \
        .withColumnRenamed("avg(accuracy)", "mean_accuracy")
    best = {r.search_id: r for r in S.best_candidate(means).collect()}
    assert best[1].candidate == 0 and best[1].mean_accuracy == 0.75
    assert best[2].candidate == 0 and math.isnan(best[2].mean_accuracy)
    ranks = {r.candidate: r.rank for r in S.rank_candidates(means).where("search_id = 1").collect()}
    assert ranks == {0: 1, 1: 1, 2: 3}


def test_accuracy_by_group_example(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 0), (1, 0, 0), (1, 0, 0), (1, None, 1)],
                               "run_id long, label int, prediction int")
    row = S.accuracy_by_group(df, ["run_id"]).collect()[0]
    assert (row.n_rows, row.accuracy, row.majority_share) == (4, 0.75, 0.5)
