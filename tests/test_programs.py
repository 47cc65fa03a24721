"""Verdicts on whole programs, and explanations of alerts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from telemetry_triage.model.held_out import held_out_by_program
from telemetry_triage.plans.programs import classify_program_series, suspect_labels
from telemetry_triage.schemas import feature_names


def test_wrong_labels_are_suspected(spark, scratch):
    # Made-up samples: f1 tells the classes apart, and one program carries the wrong label.
    rows = spark.range(1200).select(
        F.concat(F.lit("p"), F.col("id") % 60).alias("hash"), (F.col("id") % 2).cast("int").alias("true"),
        *[(F.col("id") * (i + 3) % 17 / 17.0).alias(f) for i, f in enumerate(feature_names()[1:])])
    samples = rows.withColumn("f1", F.when(F.col("true") == 1, 0.9).otherwise(0.1)).withColumn(
        "label", F.when(F.col("hash") == "p7", 0).otherwise(F.col("true"))).drop("true")
    samples.write.parquet(f"{scratch}/samples.parquet")
    got = suspect_labels(spark, scratch).collect()
    assert len(got) == 60 and all(r.n_rows == 20 for r in got)
    assert {r.hash for r in got if r.suspect} == {"p7"}


def test_one_program_has_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([("a", 1, 0.5), ("a", 0, None)], "hash string, label int, x double")
    assert [r.probability for r in held_out_by_program(rows, [F.col("x")]).collect()] == [0.5, 0.5]
    assert held_out_by_program(rows.limit(0), [F.col("x")]).count() == 0


def test_forests_grow_on_many_tasks(spark):
    # Made-up samples of 40 programs.
    rows = spark.range(45_000).select(F.concat(F.lit("p"), F.col("id") % 40).alias("hash"), (F.col("id") % 2).cast("int").alias("label"), "id")
    scored = held_out_by_program(rows, [F.col("id").cast("double")])
    assert scored.where("fold = 0").select(F.spark_partition_id()).distinct().count() >= 5


def test_series_verdicts(spark, data_root):
    got = classify_program_series(spark, f"{data_root}/sf0.1").cache()
    n, distinct, right, malware = got.agg(
        F.count(F.lit(1)), F.count_distinct("doc_id", "hash"), F.avg((F.col("label") == F.col("prediction")).cast("int")),
        F.avg("label")).first()
    assert n == distinct and right > max(malware, 1 - malware)
    assert got.select("hash", "fold").distinct().count() == got.select("hash").distinct().count()
