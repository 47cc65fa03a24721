"""Packet files on storage: read a landing folder as line records, write packet CSV."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetry_triage.operators.packets import packet_line_for
from telemetry_triage.schemas import DEFAULT_N_FEATURES, packet_schema
from telemetry_triage.session import ensure_context_checkpoint

# Writer settings that keep ids exact: no trimming, quotes doubled inside
# quoted fields, nulls as empty fields and empty strings as "".
PACKET_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def _relative_path(root: str | None) -> Column:
    """The path of a row's file, relative to ``root`` when given."""
    path = F.col("_metadata.file_path")
    if not root:
        return path
    prefix = _root_prefix(root)
    pos = F.locate(prefix, path)
    return F.when(pos > 0, F.substr(path, pos + F.lit(len(prefix)))).otherwise(path)


def split_file_lines(files: DataFrame, root: str | None = None) -> DataFrame:
    """Whole-file rows (``value`` plus ``_metadata``) to one row per text line.

    ``line_no`` is the 0-based line within the file; a final newline does not
    start an extra line and an empty file gives no rows. ``file_path`` is made
    relative to ``root`` when given.
    """
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(
        F.split(text, r"\r?\n", -1))
    return files.select(
        _relative_path(root).alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
        F.posexplode(lines).alias("line_no", "line"),
    ).withColumn("line_no", F.col("line_no").cast("int"))


def _root_prefix(root: str) -> str:
    """The folder as it appears inside file URIs, with a trailing slash."""
    if "://" in root:
        return root.rstrip("/") + "/"
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.abspath(root).rstrip("/") + "/"


def read_packet_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """All packet files under ``folder`` (recursively) as line records, numbered from 0 in each file.

    Large files are read in blocks by many tasks. Lines are counted per block, and each
    block adds the counts of the earlier ones. The lines are kept in the checkpoint
    folder, as another reading may cut the files elsewhere.
    """
    ensure_context_checkpoint(spark)
    text = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
            .option("lineSep", "\n").text(folder))
    lines = text.select(
        _relative_path(folder).alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place")).checkpoint()
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(starts, ["file_path", "_block"]).select(
        "file_path", "file_mtime", (F.col("_before") + F.col("_place") - F.col("_first")).cast("int").alias("line_no"), "line")


def write_packet_csv(df: DataFrame, path: str, mode: str = "append",
                     n: int = DEFAULT_N_FEATURES) -> None:
    """Write headerless packet CSV ``hash, f1..fN, label``.

    Files appear only when the write job commits (the output committer stages
    and renames), so a watcher never sees a half-written file.
    """
    packet_line_for(df, n).write.mode(mode).options(**PACKET_CSV_OPTIONS).csv(path)


def read_packet_csv(spark: SparkSession, path: str, n: int = DEFAULT_N_FEATURES) -> DataFrame:
    """Packet files that ``write_packet_csv`` wrote, row by row: ids with line breaks, NaN and infinite values too."""
    return spark.read.schema(packet_schema(n)).options(
        **PACKET_CSV_OPTIONS, multiLine=True, lineSep="\n", positiveInf="Infinity", negativeInf="-Infinity").csv(path)
