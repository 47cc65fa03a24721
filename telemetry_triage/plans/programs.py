"""Jobs that judge whole programs by models that never saw them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.model.held_out import fit_forest, held_out_by_program
from telemetry_triage.operators.series import convert_series, store_parsed
from telemetry_triage.schemas import DEFAULT_N_FEATURES, feature_names
from telemetry_triage.session import work_dir
from telemetry_triage.sources.models import save_model
from telemetry_triage.sources.tables import read_table

SUSPECT_BELOW = 0.5


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program and label: how far models that never saw the program support the label."""
    samples = read_table(spark, tables_dir, "samples")
    scored = held_out_by_program(samples, [F.col(f) for f in feature_names()])
    support = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.groupBy("hash", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(support).alias("label_support")).withColumn(
        "suspect", F.col("label_support") < SUSPECT_BELOW)


def series_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the models that judge whole series are kept."""
    return work_dir(spark, tables_dir, "models", "series")


def _course(feature: str) -> dict[str, Column]:
    """What one feature does over a series: level, spread, extremes, start and end."""
    value = F.nanvl(F.col(feature).cast("double"), F.lit(None))
    return {f"{feature}_{name}": found for name, found in {
        "mean": F.avg(value), "spread": F.stddev_pop(value), "least": F.min(value), "most": F.max(value),
        "first": F.min_by(value, "step"), "last": F.max_by(value, "step")}.items()}


def classify_program_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per program and series document, from all of the series' steps.

    Each verdict comes from a model that saw no series of that program. A model of all
    series is saved for new ones.
    """
    steps = store_parsed(convert_series(read_table(spark, tables_dir, "series_docs"), DEFAULT_N_FEATURES),
                         work_dir(spark, tables_dir, "conversion", "series_steps"))
    courses = {name: found for f in feature_names() for name, found in _course(f).items()}
    series = steps.groupBy("doc_id", "hash").agg(
        F.max("label").alias("label"), F.count(F.lit(1)).cast("int").alias("n_steps"),
        *[found.alias(name) for name, found in courses.items()])
    scored = held_out_by_program(series, [F.col("n_steps").cast("double"), *map(F.col, courses)]).select(
        "doc_id", "hash", "label", "fold", "n_steps", "features", F.col("probability").alias("malware_probability"))
    if not scored.isEmpty():
        save_model(fit_forest(scored, "features"), series_path(spark, tables_dir))
    return scored.drop("features").withColumn("prediction", (F.col("malware_probability") > 0.5).cast("int"))
