"""Reports over the append-only verdict feed.

Every report is a declarative plan: groupings use partial (map-side)
aggregation, so a hot program or id is collapsed before the shuffle, and the
top-k reports plan as ``TakeOrderedAndProject`` instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_triage.functions.enrichment import NO_CVE, severity_band, status_tier
from telemetry_triage.functions.enrichment import status_class as status_class_of
from telemetry_triage.session import ensure_context_checkpoint

FEED_ORDER = "rowid"


def _non_nan(c: str):
    """The value, or null when it is NaN, so max/min ignore NaN."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def tiers_and_bands(feed: DataFrame) -> DataFrame:
    """Add ``tier`` (from the status text) and ``band`` (from the rounded score)."""
    return feed.withColumns({"tier": status_tier("status"), "band": severity_band("cvss_score")})


def counts_by_tier_band(feed: DataFrame) -> DataFrame:
    """Rows per (tier, band) pair that occurs; nulls form their own groups."""
    return (tiers_and_bands(feed.select("status", "cvss_score"))
            .groupBy("tier", "band").agg(F.count(F.lit(1)).alias("n_rows")))


def latest_feed(feed: DataFrame, n: int = 10, order_by: str = FEED_ORDER) -> DataFrame:
    """The ``n`` most recently inserted rows, newest first, with ``position`` 1..n.

    Ordered by insertion order only, never by score or by the wrapping time
    text. The limit makes this a ``TakeOrderedAndProject``: each partition keeps
    its own top ``n`` and only those reach the final merge.
    """
    top = feed.orderBy(F.col(order_by).desc()).limit(n)
    w = Window.orderBy(F.col(order_by).desc())
    return top.withColumn("position", F.row_number().over(w))


def latest_per_program(feed: DataFrame, id_col: str = "filename_hash") -> DataFrame:
    """Most recently inserted row per program id, plus ``n_verdicts``.

    ``max(struct(rowid, ...))`` picks the newest row in one aggregation with a
    map-side partial step, so a program holding a third of the feed costs no
    more than any other.
    """
    cols = [c for c in feed.columns if c not in (id_col, FEED_ORDER)]
    agg = feed.groupBy(id_col).agg(
        F.max(F.struct(F.col(FEED_ORDER), *[F.col(c) for c in cols])).alias("last"),
        F.count(F.lit(1)).alias("n_verdicts"))
    return agg.select(id_col, *[F.col(f"last.{c}").alias(c) for c in [FEED_ORDER, *cols]],
                      "n_verdicts")


def summary_by_cve(feed: DataFrame) -> DataFrame:
    """Per CVE-style id (not null, not ``N/A``): rows, programs, top severity, last row."""
    return (feed.where(F.col("cve_id").isNotNull() & (F.col("cve_id") != NO_CVE))
            .groupBy("cve_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("filename_hash").alias("n_programs"),
                 F.max(_non_nan("cvss_score")).alias("max_cvss"),
                 F.max(FEED_ORDER).alias("last_rowid")))


def top_threat_programs(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` programs with the highest severity, ranked 1..n.

    Ties go to more verdicts, then to the smaller id by code point.
    """
    per = (feed.where(F.col("filename_hash").isNotNull())
           .groupBy("filename_hash")
           .agg(F.max(_non_nan("cvss_score")).alias("max_cvss"),
                F.max(_non_nan("threat_score")).alias("max_threat"),
                F.count(F.lit(1)).alias("n_verdicts"))
           .where(F.col("max_cvss").isNotNull()))
    order = [F.col("max_cvss").desc(), F.col("n_verdicts").desc(), F.col("filename_hash").asc()]
    top = per.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "filename_hash", "max_cvss", "max_threat", "n_verdicts"))


# Column titles of the analyst report, in display order.
REPORT_TITLES = ["TIME", "FILE / HASH", "AI SCORE", "STATUS", "CVE ID", "CVSS"]
COMPACT_ID_CHARS = 25


def feed_report(feed: DataFrame, compact: bool = False) -> DataFrame:
    """The feed under its report titles.

    The compact form shows the first 25 characters of the id followed by
    ``...`` (always added) and the score to four decimals.
    """
    hash_col, score = F.col("filename_hash"), F.col("threat_score")
    if compact:
        hash_col = F.concat(F.substring(hash_col, 1, COMPACT_ID_CHARS), F.lit("..."))
        score = F.format_string("%.4f", score)
    cols = [F.col("timestamp"), hash_col, score, F.col("status"), F.col("cve_id"),
            F.col("cvss_score")]
    return feed.select(*[c.alias(t) for c, t in zip(cols, REPORT_TITLES)])


def daily_score_profile(scored: DataFrame, ts_col: str = "scored_at") -> DataFrame:
    """Per scoring day: rows per status, missing scores and the mean score.

    A shift in these shares after a retrain or a data change is the first sign
    of model drift. Null and NaN scores are counted apart and left out of the mean.
    """
    p = F.col("threat_score")
    status = status_class_of(p)
    ok = p.isNotNull() & ~F.isnan(p)
    return (scored.select(F.to_date(F.col(ts_col)).alias("day"), p, status.alias("status"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum((F.col("status") == "malware").cast("long")).alias("n_malware"),
                 F.sum((F.col("status") == "suspicious").cast("long")).alias("n_suspicious"),
                 F.sum((F.col("status") == "normal").cast("long")).alias("n_normal"),
                 F.sum((~ok).cast("long")).alias("n_missing"),
                 F.avg(F.when(ok, p)).alias("mean_score")))


def status_transitions(feed: DataFrame, id_col: str = "filename_hash",
                       slices: int | None = None) -> DataFrame:
    """Verdicts whose status differs from the same program's previous verdict.

    Returns ``filename_hash, rowid, previous_rowid, from_status, to_status`` in
    insertion (``rowid``) order per program; a null id is one program.

    A window partitioned by program would put a program holding a third of the
    feed into one task. Instead rows are range-partitioned on (program, rowid),
    so a hot program spans many ranges; the previous row is taken within each
    range, and the first row of a range looks up the last row of the nearest
    earlier non-empty range in a table with one row per range.
    """
    n = slices or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_context_checkpoint(feed.sparkSession)
    ranged = (feed.select(id_col, FEED_ORDER, "status")
              .repartitionByRange(n, F.col(id_col).asc_nulls_first(), F.col(FEED_ORDER))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())  # keeps one set of range bounds for both uses below
    row = F.struct(F.col(id_col).alias("id"), F.col(FEED_ORDER).alias("rowid"),
                   F.col("status").alias("status"))
    within = Window.partitionBy("_range").orderBy(F.col(id_col).asc_nulls_first(),
                                                  F.col(FEED_ORDER))
    with_prev = ranged.withColumn("_prev", F.lag(row).over(within))
    tails = ranged.groupBy("_range").agg(F.max(row).alias("_tail"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("_range", F.last("_tail", ignorenulls=True).over(earlier)
                           .alias("_carried"))
    joined = with_prev.join(carried, "_range", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    same_program = prev.isNotNull() & prev.getField("id").eqNullSafe(F.col(id_col))
    changed = ~prev.getField("status").eqNullSafe(F.col("status"))
    return (joined.where(same_program & changed)
            .select(id_col, FEED_ORDER, prev.getField("rowid").alias("previous_rowid"),
                    prev.getField("status").alias("from_status"),
                    F.col("status").alias("to_status")))


def dated(feed: DataFrame, time_col: str = "timestamp", slices: int | None = None) -> DataFrame:
    """``rowid``, the time of day and ``day_no``, the days begun since the first verdict.

    A day begins where the time of day is earlier than in the row before. Rows are
    range-partitioned in insertion order; each range counts its own days and adds those of
    the ranges before, which come from one small row per range.
    """
    n = slices or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_context_checkpoint(feed.sparkSession)
    ranged = feed.select(FEED_ORDER, time_col).repartitionByRange(n, FEED_ORDER).withColumn(
        "_range", F.spark_partition_id()).checkpoint()  # keeps one set of range bounds for both uses below
    own = Window.partitionBy("_range").orderBy(FEED_ORDER)
    days = ranged.withColumn("_begins", F.coalesce(F.col(time_col) < F.lag(time_col).over(own), F.lit(False)).cast("long"))
    ends = days.groupBy("_range").agg(
        F.sum("_begins").alias("_days"), F.min_by(time_col, FEED_ORDER).alias("_first"), F.max_by(time_col, FEED_ORDER).alias("_last"))
    by_range = Window.orderBy("_range")
    begins = F.coalesce(F.col("_first") < F.lag("_last").over(by_range), F.lit(False)).cast("long")
    before = ends.withColumn("_at_start", begins).select("_range", (F.sum(F.col("_days") + F.col("_at_start")).over(
        by_range) - F.col("_days")).alias("_before"))
    return days.join(before, "_range").select(
        FEED_ORDER, time_col, (F.col("_before") + F.sum("_begins").over(own)).alias("day_no"))
