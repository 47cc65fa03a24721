"""Series documents and the sample table on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.schemas import DEFAULT_N_FEATURES, feature_names, sample_schema


def read_series_json(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Series documents from JSON files (one object per file) under ``path``.

    Returns ``doc_id, source, path, body, loaded_at`` like the stored document
    table. A missing folder gives no rows (with the same columns) instead of an
    error, so a class without documents converts to nothing.
    """
    cols = "doc_id bigint, source string, path string, body string, loaded_at timestamp_ntz"
    try:
        files = (spark.read.option("recursiveFileLookup", "true")
                 .text(path, wholetext=True).select("value", "_metadata"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], cols)
    file_path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(file_path).alias("doc_id"), F.lit(source).alias("source"),
        file_path.alias("path"), F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"))


def write_samples_csv(df: DataFrame, path: str, n: int = DEFAULT_N_FEATURES) -> None:
    """Overwrite the sample table as CSV with header ``label, hash, f1..fn``."""
    (df.select("label", "hash", *feature_names(n)).write.mode("overwrite")
     .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("escape", '"')
     .csv(path))


def read_samples_csv(spark: SparkSession, path: str, n: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Read a headed sample CSV with typed columns; the id is never re-typed."""
    return (spark.read.schema(sample_schema(n)).option("header", "true")
            .option("enforceSchema", "false").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
