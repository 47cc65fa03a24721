"""Jobs over landed packet lines: validation and quarantine.

Each job takes ``(spark, tables_dir)`` and reads the stored ``packet_lines``
table; the same operators run over a folder of packet files
(``sources.packets.read_packet_files``) or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_triage.operators import packets as P
from telemetry_triage.session import work_dir
from telemetry_triage.sources.tables import read_table


def packet_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per outcome (blank, short, scorable) and the flaws of scorable ones."""
    return P.validation_report(read_table(spark, tables_dir, "packet_lines"))


def quarantine_bad_packets(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write unscorable lines, with their origin, to the quarantine table.

    Returns the quarantine table as written.
    """
    out_dir = out_dir or work_dir(spark, tables_dir, "quarantine")
    bad = P.quarantine(read_table(spark, tables_dir, "packet_lines"))
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def lost_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs with fewer scores than packets that could be scored, and when those packets landed."""
    return P.unscored_programs(read_table(spark, tables_dir, "packet_lines"), read_table(spark, tables_dir, "scored_packets"))


_FIELDS_SQL = """regexp_extract_all(',' || line, ',((?:[^",]|"[^"]*(?:"|$))*)', 1)"""
_UNQUOTE_SQL = """CASE WHEN regexp_matches(v, '^"(?s:.*)"$') AND length(v) >= 2
                  THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END"""

PACKET_VALIDATION_REPORT_SQL = f"""
WITH f AS (
  SELECT line, list_transform({_FIELDS_SQL}, lambda v: {_UNQUOTE_SQL}) AS vals FROM packet_lines
), o AS (
  SELECT vals,
    CASE WHEN line IS NULL OR line = '' THEN 'blank'
         WHEN len(vals) < 13 THEN 'short' ELSE 'scorable' END AS outcome
  FROM f
)
SELECT outcome, count(*) AS n_lines,
  count(CASE WHEN outcome = 'scorable' AND (len(vals) < 14
              OR NOT regexp_matches(vals[14], '^[+-]?\\d+$')) THEN 1 END) AS n_no_label,
  count(CASE WHEN outcome = 'scorable' AND len(list_filter(vals[2:13],
              lambda x: NOT regexp_matches(x, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$'))) > 0
        THEN 1 END) AS n_bad_feature
FROM o GROUP BY outcome
"""

QUARANTINE_BAD_PACKETS_SQL = f"""
SELECT file_path, file_mtime, line_no, line, CAST(len({_FIELDS_SQL}) AS INTEGER) AS n_fields
FROM packet_lines
WHERE line IS NOT NULL AND line <> '' AND len({_FIELDS_SQL}) < 13
"""

_DEC = "'^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$'"
_INT = "'^[+-]?\\d+$'"
_FEATURES_SQL = ",\n  ".join(
    f"CASE WHEN regexp_matches(vals[{i + 1}], {_DEC}) THEN TRY_CAST(vals[{i + 1}] AS DOUBLE) END "
    f"AS f{i}" for i in range(1, 13))

PARSED_PACKET_LINES_SQL = f"""
WITH f AS (
  SELECT list_transform({_FIELDS_SQL}, lambda v: {_UNQUOTE_SQL}) AS vals
  FROM packet_lines WHERE line IS NOT NULL AND line <> ''
)
SELECT vals[1] AS hash,
  {_FEATURES_SQL},
  CASE WHEN regexp_matches(vals[14], {_INT}) THEN TRY_CAST(vals[14] AS INTEGER) END AS label
FROM f
"""
"""Every non-blank packet line parsed to ``hash, f1..f12, label`` (what the relay hands off)."""


def packet_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emit day: packet files landed, how many landed over an hour late, worst lag."""
    lines = read_table(spark, tables_dir, "packet_lines").select("file_path", "file_mtime")
    return P.arrival_lag_by_day(lines)


PACKET_ARRIVAL_LAG_SQL = """
WITH f AS (SELECT DISTINCT file_path, file_mtime FROM packet_lines),
t AS (
  SELECT CASE WHEN regexp_extract(file_path, 'pkt_([0-9]+)_', 1) <> ''
              THEN CAST(regexp_extract(file_path, 'pkt_([0-9]+)_', 1) AS BIGINT) END AS emitted,
         file_mtime FROM f)
SELECT CAST(to_timestamp(emitted) AS DATE) AS day, count(*) AS n_files,
       count(CASE WHEN CAST(epoch(file_mtime) AS BIGINT) - emitted > 3600 THEN 1 END) AS n_late_files,
       max(CAST(epoch(file_mtime) AS BIGINT) - emitted) AS max_lag_seconds
FROM t GROUP BY 1
"""


def repeated_packet_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet files delivered more than once, so their verdicts can be read with care."""
    lines = read_table(spark, tables_dir, "packet_lines").select("file_path", "line_no")
    return P.repeated_deliveries(lines)


REPEATED_PACKET_FILES_SQL = """
SELECT file_path, sum(copies) AS n_rows, count(*) AS n_line_numbers, max(copies) AS max_copies
FROM (SELECT file_path, line_no, count(*) AS copies FROM packet_lines GROUP BY file_path, line_no)
GROUP BY file_path HAVING max(copies) > 1
"""

LOST_VERDICTS_SQL = f"""
WITH packets AS (
  SELECT list_transform({_FIELDS_SQL}, lambda v: {_UNQUOTE_SQL}) AS vals, file_mtime FROM packet_lines WHERE line <> ''
), landed AS (
  SELECT vals[1] AS hash, count(*) AS n_packets, min(file_mtime) AS first_landed, max(file_mtime) AS last_landed
  FROM packets WHERE len(vals) >= 13 GROUP BY vals[1]
), scored AS (
  SELECT hash, count(DISTINCT score_id) AS n FROM scored_packets
  WHERE threat_score IS NOT NULL AND NOT isnan(threat_score) GROUP BY hash
)
SELECT hash, n_packets, coalesce(n, 0) AS n_scored, n_packets - coalesce(n, 0) AS n_lost, first_landed, last_landed
FROM landed LEFT JOIN scored USING (hash) WHERE n_packets > coalesce(n, 0)
"""
