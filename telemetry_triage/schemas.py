"""Schemas shared by batch and streaming jobs.

One builder takes the feature count, so conversion, training, packets and
scoring agree on the positional layout ``f1..fN``.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEFAULT_N_FEATURES = 12


def feature_names(n: int = DEFAULT_N_FEATURES) -> list[str]:
    """1-based feature column names ``f1..fN``."""
    return [f"f{i}" for i in range(1, n + 1)]


def feature_count(columns: list[str]) -> int:
    """How many features f1 to fN a table has."""
    names = set(columns)
    return next(n for n in range(len(names) + 1) if f"f{n + 1}" not in names)


def sample_schema(n: int = DEFAULT_N_FEATURES) -> T.StructType:
    """The labelled sample table: ``label, hash, f1..fN``."""
    fields = [T.StructField("label", T.IntegerType()), T.StructField("hash", T.StringType())]
    fields += [T.StructField(f, T.DoubleType()) for f in feature_names(n)]
    return T.StructType(fields)


def packet_schema(n: int = DEFAULT_N_FEATURES) -> T.StructType:
    """Headerless packet CSV: ``hash, f1..fN, label``; every field nullable."""
    fields = [T.StructField("hash", T.StringType())]
    fields += [T.StructField(f, T.DoubleType()) for f in feature_names(n)]
    fields.append(T.StructField("label", T.IntegerType()))
    return T.StructType(fields)


PACKET_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_mtime", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
"""One text line of a landed packet file, with where it came from."""

SCORED_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("scored_at", T.TimestampNTZType()),
    T.StructField("hash", T.StringType()),
    T.StructField("threat_score", T.DoubleType()),
])
"""Model output before enrichment."""

FEED_SCHEMA = T.StructType([
    T.StructField("rowid", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("filename_hash", T.StringType()),
    T.StructField("threat_score", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("cve_id", T.StringType()),
    T.StructField("cvss_score", T.DoubleType()),
])
"""The stored feed with its insertion order ``rowid``."""
