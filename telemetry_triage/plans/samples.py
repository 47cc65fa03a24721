"""Jobs over the labelled sample table: counts, keys, splits, folds and samples.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
publish files write them under the shared working folder (see
``telemetry_triage.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.operators import sampling as S
from telemetry_triage.operators.packets import conform_columns, ensure_hash
from telemetry_triage.schemas import feature_count, feature_names
from telemetry_triage.session import work_dir
from telemetry_triage.sources.packets import read_packet_csv, write_packet_csv
from telemetry_triage.sources.tables import read_table

def read_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample table ``label, hash, f1..fN`` at its own width; stops if it is absent."""
    samples = read_table(spark, tables_dir, "samples")
    return samples.select("label", "hash", *feature_names(feature_count(samples.columns)))


def keyed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_row_keys(read_samples(spark, tables_dir))


def count_samples_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class and in total."""
    return S.count_by_label(read_table(spark, tables_dir, "samples").select("label"))


def label_conflict_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs that appear under both labels."""
    return S.label_conflicts(read_table(spark, tables_dir, "samples").select("hash", "label"))


def sample_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample row with a stable ``row_key`` and its ``occurrence``."""
    return keyed_samples(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded 80/20 row split with an exact test size."""
    out = S.train_test_sides(keyed_samples(spark, tables_dir), test_size, seed)
    return out.select("row_key", "side", "label", "hash", *feature_names(feature_count(out.columns)))


def approx_train_test_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2,
                            seed: int = 42) -> DataFrame:
    """Fast split, each row test independently with probability ``fraction``."""
    out = S.approx_sides(keyed_samples(spark, tables_dir), fraction, seed)
    return out.select("row_key", "side", "label")


def program_grouped_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2,
                          seed: int = 42) -> DataFrame:
    """80/20 split by program, so a program never sits on both sides."""
    samples = read_table(spark, tables_dir, "samples").select("hash")
    return S.program_sides(samples, test_size, seed).select("hash", "side", "n_rows")


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 3,
                     seed: int = 42) -> DataFrame:
    """Three shuffled folds that keep the class ratio."""
    out = S.stratified_folds(keyed_samples(spark, tables_dir), k, seed)
    return out.select("row_key", "label", "fold")


def program_grouped_folds(spark: SparkSession, tables_dir: str, k: int = 3,
                          seed: int = 42) -> DataFrame:
    """Three folds by program."""
    samples = read_table(spark, tables_dir, "samples").select("hash")
    return S.program_folds(samples, k, seed).select("hash", "fold", "n_rows")


def sample_rows_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                         seed: int = 42) -> DataFrame:
    """Poisson sample of the sample table with replacement."""
    return S.sample_fraction(read_samples(spark, tables_dir), fraction, seed)


def export_samples_as_packets(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the sample table as headerless packet files and read them back."""
    return export_packets(read_samples(spark, tables_dir), out_dir or work_dir(spark, tables_dir, "exported_packets"))


def export_packets(samples: DataFrame, out_dir: str) -> DataFrame:
    """Write any sample table as headerless packet files and read them back.

    A table without program ids gets row numbers as ids; columns that packets don't
    have are dropped. The result shows what the files hold.
    """
    if "hash" not in samples.columns:
        order = "_".join(["row_order", *samples.columns])  # no column has this name
        samples = ensure_hash(samples.withColumn(order, F.monotonically_increasing_id()), order)
    write_packet_csv(conform_columns(samples), out_dir, mode="overwrite")
    return read_packet_csv(samples.sparkSession, out_dir)


def replay_samples_as_packets(spark: SparkSession, tables_dir: str, n: int | None = None,
                              seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Draw ``n`` rows uniformly with replacement and publish them as packet files.

    ``n`` defaults to the sample row count. The draws are materialised once in
    the shared working folder, then published, so the files and the returned
    rows are the same draws.
    """
    keyed = keyed_samples(spark, tables_dir)
    if n is None:
        n = read_table(spark, tables_dir, "samples").count()
    draws = S.resample(keyed, n, seed).select(
        F.col("draw").cast("long").alias("draw"), "hash", *feature_names(), "label")
    base = out_dir or work_dir(spark, tables_dir, "replay")
    draws.write.mode("overwrite").parquet(base + "/draws")
    stored = spark.read.parquet(base + "/draws")
    write_packet_csv(stored, base + "/packets", mode="overwrite")
    return stored


COUNT_SAMPLES_BY_LABEL_SQL = """
SELECT label, false AS is_total, count(*) AS n_rows FROM samples GROUP BY label
UNION ALL
SELECT NULL, true, count(*) FROM samples
"""

LABEL_CONFLICT_PROGRAMS_SQL = """
SELECT hash, count(CASE WHEN label = 1 THEN 1 END) AS n_malware,
       count(CASE WHEN label = 0 THEN 1 END) AS n_benign
FROM samples GROUP BY hash
HAVING count(CASE WHEN label = 1 THEN 1 END) > 0 AND count(CASE WHEN label = 0 THEN 1 END) > 0
"""

EXPORTED_PACKETS_SQL = """
SELECT hash, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, label FROM samples
"""
"""Exported packet files read back equal the sample table's packet columns."""
