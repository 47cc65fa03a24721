"""Enrichment jobs over model scores: verdicts, signature coverage, id collisions.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The SQL constants
state the same results in plain SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.functions import enrichment as E
from telemetry_triage.operators.enrich import enrich_threats
from telemetry_triage.operators.feed import daily_score_profile as score_profile
from telemetry_triage.operators.signatures import match_signatures, usable_signatures
from telemetry_triage.sources.tables import read_table

VERDICT_COLUMNS = ["score_id", "timestamp", "filename_hash", "threat_score", "status", "cve_id",
                   "cvss_score", "cve_source"]


def enrich_scores(scored: DataFrame) -> DataFrame:
    """Feed verdicts for scored packets, stamped with their scoring time."""
    return enrich_threats(scored, "hash", "threat_score", ts_col="scored_at").select(
        *VERDICT_COLUMNS)


def enrich_scored_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feed verdict per scored packet, repeated rows included."""
    return enrich_scores(read_table(spark, tables_dir, "scored_packets"))


def signature_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning signature of every distinct scored program id."""
    ids = (read_table(spark, tables_dir, "scored_packets").select("hash")
           .where(F.col("hash").isNotNull()).distinct())
    sigs = read_table(spark, tables_dir, "signatures")
    return match_signatures(ids, sigs, "hash").select("hash", "priority", "cve_id")


def signature_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scored packets, programs and above-gate rows each signature wins.

    Rows are first reduced to one per program id (with its row and above-gate
    counts), so matching runs once per id and a hot id costs nothing extra.
    """
    scored = read_table(spark, tables_dir, "scored_packets")
    per_id = (scored.where(F.col("hash").isNotNull())
              .groupBy("hash")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if((F.col("threat_score") > F.lit(E.THREAT_GATE)) & ~F.isnan("threat_score"))
                   .alias("n_above")))
    sigs = read_table(spark, tables_dir, "signatures")
    won = (match_signatures(per_id, sigs, "hash")
           .where(F.col("priority").isNotNull())
           .groupBy("priority")
           .agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_programs"),
                F.sum(F.coalesce("n_above", F.lit(0))).alias("n_above_gate")))
    return (usable_signatures(sigs).join(won, "priority", "left")
            .select("priority", "pattern", "cve_id",
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_programs", F.lit(0)).cast("long").alias("n_programs"),
                    F.coalesce("n_above_gate", F.lit(0)).cast("long").alias("n_above_gate")))


def synthetic_cve_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic ids that the enrichment rule gives to two or more distinct programs.

    Above-gate rows without a signature hit are reduced to one row per program
    before the digest is taken, then grouped by id; the program list of an id is
    bounded by the ids that share its 16-bit digest slice.
    """
    scored = read_table(spark, tables_dir, "scored_packets").select("hash", "threat_score")
    p = F.col("threat_score")
    synthetic = scored.where(
        F.col("hash").isNotNull() & ~E.is_missing_score(p) & (p > F.lit(E.THREAT_GATE))
        & E.signature_cve("hash").isNull())
    per_id = synthetic.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.withColumn("cve_id", E.synthetic_cve_id("hash"))
            .groupBy("cve_id")
            .agg(F.count(F.lit(1)).alias("n_programs"),
                 F.sort_array(F.collect_list("hash")).alias("programs"),
                 F.sum("n").alias("n_rows"))
            .where(F.col("n_programs") >= 2))


def scored_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores per status, with how many sit exactly on a cut-off."""
    scored = read_table(spark, tables_dir, "scored_packets").select("hash", "threat_score")
    p = F.col("threat_score")
    on_cut = (p == F.lit(E.THREAT_GATE)) | (p == F.lit(E.MALWARE_THRESHOLD))
    return (scored.withColumn("status", E.status_class(p))
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.coalesce(on_cut, F.lit(False)).cast("long")).alias("n_on_threshold"),
                 F.countDistinct("hash").alias("n_programs")))


def synthetic_id_sql(program: str) -> str:
    """SQL for the synthetic id of the program in a column."""
    return f"""'CVE-' || CAST(2018 + (('0x' || substr(md5({program}), 1, 2))::INTEGER % 7) AS VARCHAR)
      || '-' || printf('%04d', ('0x' || substr(md5({program}), 3, 4))::INTEGER)"""


_DIGEST = "md5(hash)"
_SYNTHETIC_SQL = synthetic_id_sql("hash")
_SIGNATURE_SQL = """CASE WHEN contains(lower(hash), 'vlc') THEN 'CVE-2019-13615'
      WHEN contains(lower(hash), 'java') THEN 'CVE-2021-44228'
      WHEN contains(lower(hash), 'silverlight') THEN 'CVE-2016-0034' END"""
_MISSING_SQL = "(threat_score IS NULL OR isnan(threat_score))"

ENRICH_SCORED_PACKETS_SQL = f"""
SELECT score_id, strftime(scored_at, '%H:%M:%S') AS timestamp, hash AS filename_hash,
  threat_score,
  CASE WHEN {_MISSING_SQL} THEN NULL
       WHEN threat_score > 0.85e0 THEN '🔴 MALWARE DETECTED'
       WHEN threat_score > 0.5e0 THEN '⚠️ SUSPICIOUS ACTIVITY'
       ELSE '🟢 NORMAL TRAFFIC' END AS status,
  CASE WHEN {_MISSING_SQL} THEN NULL
       WHEN threat_score <= 0.5e0 THEN 'N/A'
       WHEN hash IS NULL THEN NULL
       ELSE coalesce({_SIGNATURE_SQL}, {_SYNTHETIC_SQL}) END AS cve_id,
  CASE WHEN {_MISSING_SQL} THEN NULL
       WHEN threat_score <= 0.5e0 THEN 0.0e0
       WHEN hash IS NULL THEN NULL
       ELSE floor(least(10.0e0, 4.0e0 + threat_score * 5.6e0
                  + ('0x' || substr({_DIGEST}, 7, 2))::INTEGER / 255.0e0 * 0.4e0) * 10.0e0 + 0.5e0)
            / 10.0e0 END AS cvss_score,
  CASE WHEN {_MISSING_SQL} THEN NULL
       WHEN threat_score <= 0.5e0 THEN 'none'
       WHEN ({_SIGNATURE_SQL}) IS NOT NULL THEN 'signature'
       ELSE 'synthetic' END AS cve_source
FROM scored_packets
"""

_USABLE_SIGNATURES_SQL = """
SELECT priority, pattern, cve_id FROM signatures
WHERE pattern IS NOT NULL AND pattern <> '' AND cve_id IS NOT NULL AND cve_id <> ''
"""

SIGNATURE_MATCHES_SQL = f"""
WITH ids AS (SELECT DISTINCT hash FROM scored_packets WHERE hash IS NOT NULL),
sigs AS ({_USABLE_SIGNATURES_SQL}),
hits AS (
  SELECT ids.hash, min(sigs.priority) AS priority
  FROM ids JOIN sigs ON contains(lower(ids.hash), lower(sigs.pattern))
  GROUP BY ids.hash
)
SELECT ids.hash, hits.priority, sigs.cve_id
FROM ids LEFT JOIN hits ON ids.hash = hits.hash
LEFT JOIN sigs ON hits.priority = sigs.priority
"""

SIGNATURE_HIT_COUNTS_SQL = f"""
WITH sigs AS ({_USABLE_SIGNATURES_SQL}),
rows_won AS (
  SELECT s.hash, s.threat_score,
         (SELECT min(priority) FROM sigs WHERE contains(lower(s.hash), lower(sigs.pattern)))
           AS priority
  FROM scored_packets s WHERE s.hash IS NOT NULL
)
SELECT sigs.priority, sigs.pattern, sigs.cve_id,
       count(r.hash) AS n_rows, count(DISTINCT r.hash) AS n_programs,
       count(CASE WHEN r.threat_score > 0.5e0 AND NOT isnan(r.threat_score) THEN 1 END) AS n_above_gate
FROM sigs LEFT JOIN rows_won r ON r.priority = sigs.priority
GROUP BY sigs.priority, sigs.pattern, sigs.cve_id
"""

SYNTHETIC_CVE_COLLISIONS_SQL = f"""
WITH v AS (
  SELECT hash, {_SYNTHETIC_SQL} AS cve_id FROM scored_packets
  WHERE hash IS NOT NULL AND NOT {_MISSING_SQL} AND threat_score > 0.5e0
    AND ({_SIGNATURE_SQL}) IS NULL
)
SELECT cve_id, count(DISTINCT hash) AS n_programs,
       list_sort(list(DISTINCT hash)) AS programs, count(*) AS n_rows
FROM v GROUP BY cve_id HAVING count(DISTINCT hash) >= 2
"""

SCORED_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS n_rows,
       count(CASE WHEN threat_score = 0.5e0 OR threat_score = 0.85e0 THEN 1 END) AS n_on_threshold,
       count(DISTINCT hash) AS n_programs
FROM (
  SELECT hash, threat_score,
    CASE WHEN {_MISSING_SQL} THEN NULL
         WHEN threat_score > 0.85e0 THEN 'malware'
         WHEN threat_score > 0.5e0 THEN 'suspicious'
         ELSE 'normal' END AS status
  FROM scored_packets
) GROUP BY status
"""


def daily_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring day: status counts, missing scores and mean score, for drift review."""
    return score_profile(read_table(spark, tables_dir, "scored_packets").select(
        "scored_at", "threat_score"))


DAILY_SCORE_PROFILE_SQL = f"""
SELECT CAST(scored_at AS DATE) AS day, count(*) AS n_rows,
       count(CASE WHEN NOT {_MISSING_SQL} AND threat_score > 0.85e0 THEN 1 END) AS n_malware,
       count(CASE WHEN NOT {_MISSING_SQL} AND threat_score > 0.5e0
                   AND threat_score <= 0.85e0 THEN 1 END) AS n_suspicious,
       count(CASE WHEN NOT {_MISSING_SQL} AND threat_score <= 0.5e0 THEN 1 END) AS n_normal,
       count(CASE WHEN {_MISSING_SQL} THEN 1 END) AS n_missing,
       avg(CASE WHEN NOT {_MISSING_SQL} THEN threat_score END) AS mean_score
FROM scored_packets GROUP BY 1
"""


def program_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program: how often it was scored, how risky, and when first and last seen.

    One grouped aggregation with a map-side partial step; null and NaN scores
    are counted apart and left out of the mean and maximum.
    """
    scored = read_table(spark, tables_dir, "scored_packets").select(
        "hash", "scored_at", "threat_score")
    p = F.col("threat_score")
    ok = ~E.is_missing_score(p)
    return (scored.where(F.col("hash").isNotNull()).groupBy("hash")
            .agg(F.count(F.lit(1)).alias("n_scores"),
                 F.sum((~ok).cast("long")).alias("n_missing"),
                 F.avg(F.when(ok, p)).alias("mean_score"),
                 F.max(F.when(ok, p)).alias("max_score"),
                 F.sum((ok & (p > F.lit(E.THREAT_GATE))).cast("long")).alias("n_above_gate"),
                 F.min("scored_at").alias("first_scored_at"),
                 F.max("scored_at").alias("last_scored_at")))


PROGRAM_SCORE_SUMMARY_SQL = f"""
SELECT hash, count(*) AS n_scores,
       count(CASE WHEN {_MISSING_SQL} THEN 1 END) AS n_missing,
       avg(CASE WHEN NOT {_MISSING_SQL} THEN threat_score END) AS mean_score,
       max(CASE WHEN NOT {_MISSING_SQL} THEN threat_score END) AS max_score,
       count(CASE WHEN NOT {_MISSING_SQL} AND threat_score > 0.5e0 THEN 1 END) AS n_above_gate,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at
FROM scored_packets WHERE hash IS NOT NULL GROUP BY hash
"""
