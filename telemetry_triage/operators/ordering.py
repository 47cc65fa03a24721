"""Deterministic pseudo-random order and a dense row index without a global sort.

Splits, folds and draws need a 0-based index of rows in a seeded shuffled
order. A plain ``row_number()`` over an unpartitioned window would pull every
row into one task. Instead:

1. each row gets a 64-bit hash of (seed, key); its top 16 bits pick one of
   65,536 buckets, so buckets are uniform whatever the key skew (keys are
   unique, so no bucket is hot);
2. rows are ranked only within their bucket (a window partitioned by bucket);
3. a table of per-bucket counts, at most 65,536 rows per group, gives each
   bucket's starting offset; it is joined back (small enough for Spark's
   adaptive planner to broadcast) and offset + rank is the index.

The group total comes from the same count table, so callers can cut at
``ceil(fraction * n)`` without a separate action.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_triage.session import ensure_context_checkpoint

BUCKET_BITS = 16
_UNIT = float(1 << 53)


def seeded_hash(seed: int, key: Column | str) -> Column:
    """64-bit hash of ``(seed, key)``; stable across runs, orderings and partitionings."""
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)).cast("long"), key)


def seeded_uniform(seed: int, key: Column | str) -> Column:
    """A uniform double in [0, 1) determined by ``(seed, key)`` alone."""
    return F.shiftrightunsigned(seeded_hash(seed, key), 11).cast("double") / F.lit(_UNIT)


def dense_index(df: DataFrame, seed: int, key: str, partition_by: list[str] | None = None,
                index_col: str = "idx", total_col: str = "group_total") -> DataFrame:
    """Add a 0-based index in seeded shuffled order of ``key`` and the group size.

    ``key`` must be unique within each ``partition_by`` group; ties in the hash
    are broken by the key itself, so the index is a pure function of the seed
    and the keys. ``partition_by`` indexes each group separately and must have
    few distinct values (labels, not ids).
    """
    part = list(partition_by or [])
    h = seeded_hash(seed, key)
    keyed = df.withColumns({"_h": h, "_bucket": F.shiftrightunsigned(h, 64 - BUCKET_BITS)})
    counts = keyed.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    offsets = counts.select(
        *part, "_bucket",
        F.coalesce(F.sum("_n").over(run), F.lit(0)).alias("_start"),
        F.sum("_n").over(whole).alias(total_col))
    within = Window.partitionBy(*part, "_bucket").orderBy("_h", key)
    ranked = keyed.withColumn("_rn", F.row_number().over(within))
    # Groups may be null, so the keys are compared null-safely.
    keys = [*part, "_bucket"]
    offsets = offsets.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.equal_null(F.col(k), F.col(f"_of_{k}")) for k in keys]
    out = ranked.join(offsets, same).drop(*[f"_of_{k}" for k in keys])
    return out.withColumn(index_col, F.col("_start") + F.col("_rn") - F.lit(1)).drop(
        "_h", "_bucket", "_rn", "_start")


def share_count(total: Column, fraction: float) -> Column:
    """``ceil(fraction * total)`` in exact integer arithmetic (0.2 is read as 1/5)."""
    frac = Fraction(str(fraction))
    num, den = frac.numerator, frac.denominator
    up = total.cast("long") * F.lit(num) + F.lit(den - 1)
    return ((up - F.pmod(up, F.lit(den))) / F.lit(den)).cast("long")


def first_share(index_col: str, total_col: str, fraction: float) -> Column:
    """True for the first ``ceil(fraction * total)`` indices of a group."""
    return F.col(index_col) < share_count(F.col(total_col), fraction)


def ordered_index(df: DataFrame, order_col: str, index_col: str = "idx",
                  slices: int | None = None) -> DataFrame:
    """A 0-based index in ``order_col`` order, without a single-task sort.

    Rows are range-partitioned on ``order_col`` (Spark samples the bounds),
    ranked within their range, and offset by the sizes of the earlier ranges
    (one small count per range). Ties in ``order_col`` keep an arbitrary but
    dense order.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_context_checkpoint(df.sparkSession)
    # Bounds are sampled anew for every run of the plan; both uses below need the same ones.
    ranged = df.repartitionByRange(n, F.col(order_col)).withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_start"))
    ranked = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)))
    return (ranked.join(offsets, "_range")
            .withColumn(index_col, F.col("_start") + F.col("_rn") - F.lit(1))
            .drop("_range", "_rn", "_start"))


def running_totals(df: DataFrame, group: str, order: Column, totals: dict[str, str],
                   slices: int | None = None) -> DataFrame:
    """Add running sums within each ``group``, in ``order``, without a task per group.

    ``totals`` maps a new column to the column it sums; a row's sum includes the
    row. Rows must be unique in (group, order). They are range-partitioned on
    both, so a large group spans many ranges; each range adds the group's sums
    over the earlier ranges, which come from one small row per range and group.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_context_checkpoint(df.sparkSession)
    # Bounds are sampled anew for every run of the plan; both uses below need the same ones.
    ranged = df.repartitionByRange(n, F.col(group), order).withColumn(
        "_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in totals.values()])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "_range", *[
        F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals.values()])
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({name: F.sum(c).over(within) for name, c in totals.items()})
    joined = summed.join(before, [group, "_range"])
    return joined.select(*df.columns, *[
        (F.col(name) + F.col(f"_before_{c}")).alias(name) for name, c in totals.items()])
