"""Feed reports: what the analyst dashboard and triage overview show.

Each job takes ``(spark, tables_dir)``, reads the stored ``verdict_feed`` and
returns a DataFrame. The SQL constants state the same results in plain SQL over
the stored tables and are used to check the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.operators import feed as feed_ops
from telemetry_triage.operators.enrich import enrich_threats
from telemetry_triage.plans.enrichment import synthetic_id_sql
from telemetry_triage.session import work_dir
from telemetry_triage.sources.feed import read_feed, write_feed
from telemetry_triage.sources.tables import newest_rows, read_table

FEED_COLUMNS = ["rowid", "timestamp", "filename_hash", "threat_score", "status", "cve_id",
                "cvss_score"]


def latest_ten_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recently inserted verdicts, newest first (the dashboard view)."""
    feed = newest_rows(spark, tables_dir, "verdict_feed", 10, feed_ops.FEED_ORDER).select(*FEED_COLUMNS)
    return feed_ops.latest_feed(feed, 10).select(
        F.col("position").cast("int").alias("position"), *FEED_COLUMNS)


def verdict_tiers_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each verdict with its status tier and severity band."""
    feed = read_table(spark, tables_dir, "verdict_feed").select("rowid", "status", "cvss_score")
    return feed_ops.tiers_and_bands(feed)


def verdict_counts_by_tier_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict counts per status tier and severity band."""
    return feed_ops.counts_by_tier_band(read_table(spark, tables_dir, "verdict_feed"))


def verdicts_by_cve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CVE-style id: how often, for how many programs, top severity, last row."""
    return feed_ops.summary_by_cve(read_table(spark, tables_dir, "verdict_feed"))


def latest_verdict_per_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current verdict of every program: its newest feed row."""
    feed = read_table(spark, tables_dir, "verdict_feed").select(*FEED_COLUMNS)
    return feed_ops.latest_per_program(feed).select(
        "filename_hash", "rowid", "timestamp", "threat_score", "status", "cve_id",
        "cvss_score", "n_verdicts")


def date_feed_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day of every verdict, counted from the first: the feed stores only the time of day."""
    return feed_ops.dated(read_table(spark, tables_dir, "verdict_feed"))


def reissue_feed(spark: SparkSession, tables_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Work out all verdicts of the feed anew, with the signature table as it is now.

    ``changed`` tells whether status, id or severity differ from the stored ones. The
    corrected feed is written whole and then takes the place of the one before.
    """
    fields = ["status", "cve_id", "cvss_score"]
    stored = read_table(spark, tables_dir, "verdict_feed").select(
        "rowid", F.struct("timestamp", *fields).alias("_stored"), "filename_hash", "threat_score")
    new = enrich_threats(stored, "filename_hash", signatures=read_table(spark, tables_dir, "signatures"))
    same = F.struct(*fields).eqNullSafe(F.struct(*[F.col(f"_stored.{f}") for f in fields]))
    new = new.select("rowid", "_stored.timestamp", "filename_hash", "threat_score", *fields, "cve_source", (~same).alias("changed"))
    path = feed_dir or work_dir(spark, tables_dir, "reissued_feed")
    return read_feed(spark, path, write_feed(new, path, reset=True))


def top_threat_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most severe programs in the feed."""
    feed = read_table(spark, tables_dir, "verdict_feed")
    out = feed_ops.top_threat_programs(feed, 10)
    return out.withColumn("rank", F.col("rank").cast("int"))


_TIER_SQL = """CASE WHEN status IS NULL THEN NULL
            WHEN contains(status, 'MALWARE') THEN 'malware'
            WHEN contains(status, 'SUSPICIOUS') THEN 'suspicious'
            ELSE 'normal' END"""
_BAND_SQL = """CASE WHEN cvss_score IS NULL THEN NULL
            WHEN isnan(cvss_score) THEN 'none'
            WHEN cvss_score >= 9.0e0 THEN 'critical'
            WHEN cvss_score >= 7.0e0 THEN 'high'
            WHEN cvss_score > 0.0e0 THEN 'moderate'
            ELSE 'none' END"""

LATEST_TEN_VERDICTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rowid DESC) AS INTEGER) AS position,
       rowid, timestamp, filename_hash, threat_score, status, cve_id, cvss_score
FROM verdict_feed ORDER BY rowid DESC LIMIT 10
"""

VERDICT_TIERS_BANDS_SQL = f"""
SELECT rowid, status, cvss_score, {_TIER_SQL} AS tier, {_BAND_SQL} AS band
FROM verdict_feed
"""

VERDICT_COUNTS_BY_TIER_BAND_SQL = f"""
SELECT tier, band, count(*) AS n_rows FROM (
  SELECT {_TIER_SQL} AS tier, {_BAND_SQL} AS band FROM verdict_feed
) GROUP BY tier, band
"""

VERDICTS_BY_CVE_SQL = """
SELECT cve_id, count(*) AS n_rows, count(DISTINCT filename_hash) AS n_programs,
       max(CASE WHEN NOT isnan(cvss_score) THEN cvss_score END) AS max_cvss,
       max(rowid) AS last_rowid
FROM verdict_feed WHERE cve_id IS NOT NULL AND cve_id <> 'N/A'
GROUP BY cve_id
"""

LATEST_VERDICT_PER_PROGRAM_SQL = """
SELECT filename_hash, rowid, timestamp, threat_score, status, cve_id, cvss_score, n_verdicts
FROM (
  SELECT *, row_number() OVER (PARTITION BY filename_hash ORDER BY rowid DESC) AS rn,
         count(*) OVER (PARTITION BY filename_hash) AS n_verdicts
  FROM verdict_feed
) WHERE rn = 1
"""

TOP_THREAT_PROGRAMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY max_cvss DESC, n_verdicts DESC, filename_hash) AS INTEGER)
         AS rank, filename_hash, max_cvss, max_threat, n_verdicts
FROM (
  SELECT filename_hash,
         max(CASE WHEN NOT isnan(cvss_score) THEN cvss_score END) AS max_cvss,
         max(CASE WHEN NOT isnan(threat_score) THEN threat_score END) AS max_threat,
         count(*) AS n_verdicts
  FROM verdict_feed WHERE filename_hash IS NOT NULL GROUP BY filename_hash
) WHERE max_cvss IS NOT NULL
ORDER BY max_cvss DESC, n_verdicts DESC, filename_hash LIMIT 10
"""


def program_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every verdict that changes a program's status, with the status it replaces."""
    feed = read_table(spark, tables_dir, "verdict_feed").select(
        "filename_hash", "rowid", "status")
    return feed_ops.status_transitions(feed)


PROGRAM_STATUS_CHANGES_SQL = """
SELECT filename_hash, rowid, previous_rowid, from_status, to_status FROM (
  SELECT filename_hash, rowid,
         lag(rowid) OVER w AS previous_rowid, lag(status) OVER w AS from_status,
         status AS to_status, row_number() OVER w AS rn
  FROM verdict_feed
  WINDOW w AS (PARTITION BY filename_hash ORDER BY rowid)
) WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
"""

DATE_FEED_VERDICTS_SQL = """
WITH marked AS (
  SELECT rowid, timestamp, coalesce(timestamp < lag(timestamp) OVER (ORDER BY rowid), false)::BIGINT AS begins
  FROM (SELECT rowid AS rowid, timestamp FROM verdict_feed)
)
SELECT rowid, timestamp, sum(begins) OVER (ORDER BY rowid)::BIGINT AS day_no FROM marked
"""

REISSUE_FEED_SQL = f"""
WITH winners AS (
  SELECT id, arg_min(cve_id, priority) AS signature
  FROM (SELECT DISTINCT filename_hash AS id FROM verdict_feed) JOIN signatures
    ON pattern <> '' AND cve_id <> '' AND contains(lower(id), lower(pattern))
  GROUP BY id
), new AS (
  SELECT f.rowid, f.timestamp, filename_hash, threat_score, isnan(threat_score) AS missing, threat_score > 0.5e0 AS above, signature,
    f.status AS old_status, f.cve_id AS old_id, f.cvss_score AS old_score,
    CASE WHEN isnan(threat_score) THEN NULL WHEN threat_score > 0.85e0 THEN '🔴 MALWARE DETECTED'
         WHEN threat_score > 0.5e0 THEN '⚠️ SUSPICIOUS ACTIVITY' ELSE '🟢 NORMAL TRAFFIC' END AS status,
    CASE WHEN isnan(threat_score) THEN NULL WHEN threat_score <= 0.5e0 THEN 'N/A'
         ELSE coalesce(signature, {synthetic_id_sql("filename_hash")}) END AS cve_id,
    CASE WHEN isnan(threat_score) THEN NULL WHEN threat_score <= 0.5e0 THEN 0.0e0
         ELSE floor(least(10.0e0, 4.0e0 + threat_score * 5.6e0
                    + ('0x' || substr(md5(filename_hash), 7, 2))::INTEGER / 255.0e0 * 0.4e0) * 10.0e0 + 0.5e0) / 10.0e0 END AS cvss_score
  FROM verdict_feed f LEFT JOIN winners ON filename_hash = id
)
SELECT rowid, timestamp, filename_hash, threat_score, status, cve_id, cvss_score,
  CASE WHEN missing THEN NULL WHEN NOT above THEN 'none' WHEN signature IS NOT NULL THEN 'signature' ELSE 'synthetic' END AS cve_source,
  status IS DISTINCT FROM old_status OR cve_id IS DISTINCT FROM old_id OR cvss_score IS DISTINCT FROM old_score AS changed
FROM new
"""
