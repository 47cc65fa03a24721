"""Series conversion jobs: documents to the labelled sample table, and its rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_triage.operators import series as SR
from telemetry_triage.operators.sampling import count_by_label
from telemetry_triage.session import work_dir
from telemetry_triage.sources.series import write_samples_csv
from telemetry_triage.sources.tables import read_table


def convert_series_to_samples(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Flatten malware and benign documents into sample rows and publish the table.

    After a small action for the width, one pass over the documents writes the
    converted rows; the headed sample CSV and the per-class counts are then
    produced from that written table rather than by converting again.
    Returns the converted rows ``doc_id, label, hash, step, f1..fn``.
    """
    base = out_dir or work_dir(spark, tables_dir, "conversion")
    docs = read_table(spark, tables_dir, "series_docs")
    n = SR.width_from_docs(docs)
    rows = SR.store_parsed(SR.convert_series(docs, n), base + "/rows")
    write_samples_csv(rows, base + "/samples_csv", n)
    count_by_label(rows.select("label")).write.mode("overwrite").parquet(base + "/counts")
    return rows


def series_conversion_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item the conversion drops, by document, program and step, with the reason."""
    docs = read_table(spark, tables_dir, "series_docs")
    rejects = SR.conversion_rejects(docs, SR.width_from_docs(docs))
    return SR.store_parsed(rejects, work_dir(spark, tables_dir, "conversion", "rejects"))
