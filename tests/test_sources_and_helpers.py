"""Sources, sinks and small table helpers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from telemetry_triage.operators import feed as feed_ops
from telemetry_triage.operators import packets as P
from telemetry_triage.operators.ordering import dense_index, ordered_index
from telemetry_triage.plans.samples import read_samples
from telemetry_triage.schemas import FEED_SCHEMA
from telemetry_triage.sources.series import read_samples_csv, write_samples_csv


def test_samples_csv_round_trip(spark, odd_dir, scratch):
    samples = read_samples(spark, odd_dir)
    path = os.path.join(scratch, "samples_csv")
    write_samples_csv(samples, path)
    back = read_samples_csv(spark, path)
    assert back.columns == samples.columns
    assert back.exceptAll(samples).count() == 0 and samples.exceptAll(back).count() == 0


def test_feed_report_compact(spark):
    feed = spark.createDataFrame(
        [(1, "00:00:01", "x" * 30, 0.123456, "s", "N/A", 0.0),
         (2, "00:00:02", "short", 0.9, "s", "CVE-2020-0001", 9.1)], FEED_SCHEMA)
    full = feed_ops.feed_report(feed).collect()
    assert full[0]["FILE / HASH"] == "x" * 30 and full[0]["AI SCORE"] == 0.123456
    compact = {r["CVSS"]: r for r in feed_ops.feed_report(feed, compact=True).collect()}
    assert compact[0.0]["FILE / HASH"] == "x" * 25 + "..."
    assert compact[9.1]["FILE / HASH"] == "short..." and compact[9.1]["AI SCORE"] == "0.9000"


def test_conform_and_ensure_hash(spark):
    df = spark.createDataFrame([(5, 1.0, 0, "x"), (3, 2.0, 1, "y"), (9, None, 1, "z")],
                               "t int, f1 double, label int, extra string")
    keyed = P.ensure_hash(df, "t")
    assert {r.t: r.hash for r in keyed.collect()} == {3: "0", 5: "1", 9: "2"}
    assert P.conform_columns(keyed).columns == ["hash", "f1", "label"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ordered_index_is_dense(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(150_000).select((F.col("id") * 7919 % 150_000).alias("k"), F.col("id").cast("string").alias("a"), F.rand(1))
        row = ordered_index(df, "k", slices=5).agg(F.count_distinct("idx"), F.max("idx"), F.count_if(F.col("idx") != F.col("k"))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(row) == (150_000, 149_999, 0)


def test_rows_without_label_keep_their_place(spark):
    rows = spark.createDataFrame([("a", 1), ("b", None), ("c", 0), ("d", None)], "k string, label int")
    found = dense_index(rows, 1, "k", ["label"]).collect()
    assert {r.k for r in found} == {"a", "b", "c", "d"}
    assert sorted(r.idx for r in found if r.label is None) == [0, 1]
