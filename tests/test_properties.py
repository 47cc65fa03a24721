"""Property tests: CSV fields, dense indices, row keys, enrichment and early stopping."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from telemetry_triage.operators.ordering import dense_index
from telemetry_triage.operators.sampling import with_row_keys
from telemetry_triage.operators.selection import early_stop
from telemetry_triage.plans.enrichment import enrich_scores

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"0.1-xé')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=16)


def _csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(min_value=1, max_value=3000), parts=st.integers(min_value=1, max_value=9),
       seed=st.integers(min_value=0, max_value=10**6))
def test_dense_index_is_a_partition_free_permutation(spark, n, parts, seed):
    df = spark.range(n).select(F.col("id").cast("string").alias("key"),
                               (F.col("id") % 2).alias("g"))
    a = {r.key: r.idx for r in dense_index(df.repartition(parts), seed, "key").collect()}
    b = {r.key: r.idx for r in dense_index(df.coalesce(1), seed, "key").collect()}
    assert a == b and sorted(a.values()) == list(range(n))
    per = dense_index(df.repartition(parts), seed, "key", partition_by=["g"]).collect()
    for g in (0, 1):
        idx = sorted(r.idx for r in per if r.g == g)
        assert idx == list(range(len(idx)))


SCORE = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=0.0, max_value=1.0),
                  st.sampled_from([0.5, 0.85, 0.51, 0.86, 0.6875, 0.9375]))
HASH = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(HASH, SCORE), min_size=1, max_size=60))
def test_enrichment_keeps_rows_and_ranges(spark, rows):
    data = [(i, dt.datetime(2026, 5, 1), h, p) for i, (h, p) in enumerate(rows)]
    out = enrich_scores(spark.createDataFrame(
        data, "score_id long, scored_at timestamp_ntz, hash string, threat_score double")).collect()
    assert len(out) == len(rows)
    for r in out:
        p = r.threat_score
        if p is None or math.isnan(p):
            assert r.status is None and r.cve_id is None and r.cvss_score is None
        elif p <= 0.5:
            assert (r.cve_id, r.cvss_score, r.cve_source) == ("N/A", 0.0, "none")
        elif r.filename_hash is not None:
            assert 6.8 <= r.cvss_score <= 10.0 and r.cve_id.startswith("CVE-")


def _stop_by_hand(errors, patience):
    best, best_round = float("inf"), -1
    for r, e in enumerate(errors):
        if e < best:
            best, best_round = e, r
        if r - best_round >= patience:
            return best_round, r
    return best_round, len(errors) - 1


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(runs=st.lists(st.lists(st.sampled_from([0.1, 0.2, 0.25, 0.3]), min_size=1, max_size=40),
                     min_size=1, max_size=5),
       patience=st.integers(min_value=1, max_value=6))
def test_early_stop_matches_a_walk_by_hand(spark, runs, patience):
    rows = [(run, r, e) for run, errs in enumerate(runs) for r, e in enumerate(errs)]
    rows += rows[:3]
    curve = spark.createDataFrame(rows, "run_id long, round int, error double")
    got = {r.run_id: (r.best_round, r.stop_round) for r in
           early_stop(curve, patience=patience).collect()}
    assert got == {run: _stop_by_hand(errs, patience) for run, errs in enumerate(runs)}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from([0, 1]), st.sampled_from(["a", "b", " a"]),
                               st.one_of(st.none(), st.sampled_from([0.5, -1.0]))),
                     min_size=1, max_size=60),
       parts=st.integers(min_value=1, max_value=5))
def test_row_keys_number_copies(spark, rows, parts):
    df = spark.createDataFrame(rows, "label int, hash string, f1 double").repartition(parts)
    got = with_row_keys(df).collect()
    assert len({r.row_key for r in got}) == len(rows)
    copies = Counter(rows)
    seen = {}
    for r in got:
        seen.setdefault((r.label, r.hash, r.f1), []).append(r.occurrence)
    assert {k: sorted(v) for k, v in seen.items()} == {
        k: list(range(1, n + 1)) for k, n in copies.items()}
