"""Packet lines: parse, validate and quarantine.

Input is one row per text line of a landed packet file (``file_path``,
``file_mtime``, ``line_no``, ``line``), from the stored line table, a folder of
CSV files, or a stream. All work is a narrow projection or a small grouped
count, identical in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_triage.functions import packets as P
from telemetry_triage.operators.ordering import ordered_index
from telemetry_triage.schemas import DEFAULT_N_FEATURES, feature_names


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_values`` (unquoted fields) and ``n_fields``."""
    return (lines.withColumn("_values", P.field_values("line"))
            .withColumn("n_fields", F.size("_values")))


def parse_packets(lines: DataFrame, n: int = DEFAULT_N_FEATURES, keep: list[str] | None = None,
                  scorable_only: bool = True) -> DataFrame:
    """Packets ``hash, f1..fN, label`` from lines, led by the ``keep`` columns.

    With ``scorable_only`` (the detector's rule) only lines with at least
    ``n + 1`` fields are kept, so the label is optional; otherwise every
    non-blank line gives a row and missing fields are null.
    """
    keep = keep or []
    parsed = with_fields(lines).where(~P.is_blank("line"))
    if scorable_only:
        parsed = parsed.where(F.col("n_fields") >= n + 1)
    return parsed.select(*keep, *P.packet_columns(F.col("_values"), n))


def outcome(n: int = DEFAULT_N_FEATURES):
    """``blank``, ``short`` (fewer than n + 1 fields) or ``scorable``."""
    return (F.when(P.is_blank("line"), F.lit("blank"))
            .when(F.col("n_fields") < n + 1, F.lit("short"))
            .otherwise(F.lit("scorable")))


def validation_report(lines: DataFrame, n: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Lines per outcome; among scorable ones, those lacking a label or a feature."""
    parsed = with_fields(lines.select("line")).withColumn("outcome", outcome(n))
    values = F.col("_values")
    label = F.get(values, n + 1)
    no_label = label.isNull() | ~label.rlike(P.INTEGER_PATTERN)
    feats = F.slice(values, 2, n)
    bad_feature = F.exists(feats, lambda v: ~P.is_decimal(v))
    scorable = F.col("outcome") == "scorable"
    return parsed.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((scorable & no_label).cast("long")).alias("n_no_label"),
        F.sum((scorable & bad_feature).cast("long")).alias("n_bad_feature"))


def quarantine(lines: DataFrame, n: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Non-blank lines with fewer than ``n + 1`` fields, with where they came from."""
    parsed = with_fields(lines)
    return (parsed.where(~P.is_blank("line") & (F.col("n_fields") < n + 1))
            .select("file_path", "file_mtime", "line_no", "line",
                    F.col("n_fields").cast("int").alias("n_fields")))


def packet_line_for(df: DataFrame, n: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Columns in packet order ``hash, f1..fN, label`` (extra columns dropped)."""
    return df.select("hash", *feature_names(n), "label")


def conform_columns(df: DataFrame, n: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Reorder to ``hash, f1..fN, label``; drop other columns, omit absent ones."""
    wanted = ["hash", *feature_names(n), "label"]
    return df.select(*[c for c in wanted if c in df.columns])


def ensure_hash(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``hash`` as the 0-based row number (text) in ``order_col`` order if absent.

    Existing ``hash`` values, null ones included, are left as they are.
    """
    if "hash" in df.columns:
        return df
    return ordered_index(df, order_col, "_row").withColumn(
        "hash", F.col("_row").cast("string")).drop("_row")


# Packet file names carry their emit time: pkt_<epoch seconds>_<sequence>.csv.
EMIT_EPOCH_PATTERN = r"pkt_([0-9]+)_"
LATE_AFTER_SECONDS = 3600


def arrival_lag_by_day(lines: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per emit day: files landed, files landed late, and the largest lag in seconds.

    A file is one distinct ``(file_path, file_mtime)``; its lag is the
    modification time minus the emit time in its name. Files whose name has
    no emit time form the null day.
    """
    files = lines.select("file_path", "file_mtime").distinct()
    epoch = F.regexp_extract("file_path", EMIT_EPOCH_PATTERN, 1)
    emitted = F.when(epoch != "", epoch.cast("long"))
    # Stored times are UTC without a zone, so they are counted from the epoch without one.
    landed = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("file_mtime").cast("timestamp_ntz"))
    lag = landed - emitted
    timed = files.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(emitted / 86400).cast("int")).alias("day"), lag.alias("lag"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum((F.col("lag") > late_after).cast("long")).alias("n_late_files"),
        F.max("lag").alias("max_lag_seconds"))


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Packet files whose lines arrived more than once (a file delivered again).

    Per file: line records, distinct line numbers and the most copies of one
    line. Two grouped counts with map-side partial aggregation.
    """
    per_line = lines.groupBy("file_path", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return (per_line.groupBy("file_path")
            .agg(F.sum("_copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_line_numbers"),
                 F.max("_copies").alias("max_copies"))
            .where(F.col("max_copies") > 1))


def unscored_programs(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Programs whose scorable lines outnumber their scores: ``hash, n_packets, n_scored, n_lost`` and when they landed.

    A score counts once however often its row is repeated, and only with a value. Both
    tables come down to one row per program before they meet.
    """
    landed = parse_packets(lines, keep=["file_mtime"]).groupBy("hash").agg(
        F.count(F.lit(1)).alias("n_packets"), F.min("file_mtime").alias("first_landed"), F.max("file_mtime").alias("last_landed"))
    scored = scores.where(F.col("threat_score").isNotNull() & ~F.isnan("threat_score")).groupBy("hash").agg(
        F.countDistinct("score_id").alias("n_scored"))
    both = landed.join(scored, "hash", "left").withColumn("n_scored", F.coalesce("n_scored", F.lit(0)))
    return both.where("n_packets > n_scored").select(
        "hash", "n_packets", "n_scored", (F.col("n_packets") - F.col("n_scored")).alias("n_lost"), "first_landed", "last_landed")
