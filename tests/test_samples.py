"""Sample-table jobs: SQL statements, exact sizes and partition independence."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from oracle_check import assert_same
from pyspark.sql import functions as F

from telemetry_triage.operators import sampling as S
from telemetry_triage.plans import samples as SP
from telemetry_triage.schemas import feature_names, sample_schema

COLS = ["label", "hash", *feature_names()]


@pytest.mark.parametrize("job,sql", [
    (SP.count_samples_by_label, SP.COUNT_SAMPLES_BY_LABEL_SQL),
    (SP.label_conflict_programs, SP.LABEL_CONFLICT_PROGRAMS_SQL),
])
@pytest.mark.parametrize("which", ["odd_dir", "mid_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _norm(v):
    return ("nan",) if isinstance(v, float) and math.isnan(v) else v


def _rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_row_keys_unique_stable_and_complete(spark, odd_dir):
    samples = SP.read_samples(spark, odd_dir)
    keyed = SP.sample_row_keys(spark, odd_dir)
    got = keyed.collect()
    keys = [r.row_key for r in got]
    assert len(keys) == len(set(keys)) == samples.count()
    assert _rows(keyed, COLS) == _rows(samples, COLS)
    again = S.with_row_keys(samples.repartition(7).orderBy("f3"))
    assert {r.row_key for r in again.collect()} == set(keys)
    per_row = Counter(tuple(_norm(r[c]) for c in COLS) for r in got)
    occ = {}
    for r in got:
        occ.setdefault(tuple(_norm(r[c]) for c in COLS), []).append(r.occurrence)
    for row, k in per_row.items():
        assert sorted(occ[row]) == list(range(1, k + 1))


def test_hot_group_of_copies_is_split(spark, monkeypatch):
    monkeypatch.setattr(S, "COPY_CHUNK", 10)
    rows = [(1, "hot", 0.5)] * 35 + [(0, "cold", None), (0, "cold", None), (1, "x", 1.0)]
    df = spark.createDataFrame(rows, "label int, hash string, f1 double")
    keyed = S.with_row_keys(df).collect()
    hot = sorted(r.occurrence for r in keyed if r.hash == "hot")
    assert hot == list(range(1, 36))
    assert len({r.row_key for r in keyed}) == 38


def test_train_test_split_exact_and_partition_free(spark, odd_dir):
    out = SP.train_test_split(spark, odd_dir).collect()
    n = len(out)
    test = {r.row_key for r in out if r.side == "test"}
    assert len(test) == math.ceil(0.2 * n)
    keyed = S.with_row_keys(SP.read_samples(spark, odd_dir).repartition(5))
    again = S.train_test_sides(keyed).where("side = 'test'").collect()
    assert {r.row_key for r in again} == test


def test_stratified_folds_balance(spark, odd_dir):
    out = SP.stratified_folds(spark, odd_dir).collect()
    sizes = Counter((r.label, r.fold) for r in out)
    for label in {r.label for r in out}:
        counts = [sizes.get((label, f), 0) for f in range(3)]
        assert max(counts) - min(counts) <= 1


def test_program_split_and_folds(spark, odd_dir):
    samples = SP.read_samples(spark, odd_dir)
    m = samples.select("hash").distinct().count()
    split = SP.program_grouped_split(spark, odd_dir).collect()
    assert len(split) == m
    assert sum(r.side == "test" for r in split) == math.ceil(0.2 * m)
    assert sum(r.n_rows for r in split) == samples.count()
    folds = SP.program_grouped_folds(spark, odd_dir).collect()
    sizes = Counter(r.fold for r in folds)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(folds) == m


def test_approx_split_within_bounds(spark, mid_dir):
    out = SP.approx_train_test_split(spark, mid_dir).collect()
    n = len(out)
    t = sum(r.side == "test" for r in out)
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_sample_fraction_within_bounds(spark, mid_dir):
    n = SP.read_samples(spark, mid_dir).count()
    got = SP.sample_rows_fraction(spark, mid_dir).count()
    assert abs(got - 0.1 * n) <= 4 * math.sqrt(0.1 * n)


def test_replay_draws_exact_and_uniform(spark, odd_dir, scratch):
    samples = SP.read_samples(spark, odd_dir)
    n = samples.count()
    out = SP.replay_samples_as_packets(spark, odd_dir, out_dir=scratch)
    rows = out.collect()
    assert sorted(r.draw for r in rows) == list(range(n))
    share = Counter(r.hash for r in samples.collect())
    drawn = Counter(r.hash for r in rows)
    for h, c in share.items():
        p = c / n
        assert abs(drawn.get(h, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1e-9
    source = _rows(samples, COLS)
    assert all(row in source for row in _rows(out, COLS))


def test_export_round_trip(spark, odd_dir, scratch):
    samples = SP.read_samples(spark, odd_dir)
    back = SP.export_samples_as_packets(spark, odd_dir, out_dir=scratch)
    cols = ["hash", *feature_names(), "label"]
    assert _rows(back, cols) == _rows(samples, cols)


def test_exported_values_come_back(spark, scratch):
    # Made-up rows with ids and values that are hard to write as text.
    rows = [(1, 'a,"b"', float("nan"), 0.1), (0, " two\nlines ", float("-inf"), None), (None, "007", 1e-300, float("inf")), (1, None, 1.0, 2.0)]
    samples = spark.createDataFrame([(*r, *[None] * 10) for r in rows], sample_schema()).withColumn("more", F.lit("x"))
    found = SP.export_packets(samples, f"{scratch}/packets").select("label", "hash", "f1", "f2").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, rows))
    numbered = SP.export_packets(samples.drop("hash"), f"{scratch}/numbered")
    assert sorted(r.hash for r in numbered.collect()) == ["0", "1", "2", "3"]
    assert sorted(str((r.label, r.f1, r.f2)) for r in numbered.collect()) == sorted(str((a, c, d)) for a, _, c, d in rows)
