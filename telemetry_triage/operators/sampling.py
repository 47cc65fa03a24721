"""Row keys, splits, folds and samples for the keyless sample table.

The sample table has no row key and exact repeated rows. ``with_row_keys``
gives every row a key that depends only on its values and its occurrence among
identical rows, so every split and fold below is a pure function of the seed
and the data, the same under any ordering, partitioning or task retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_triage.operators.ordering import dense_index, first_share, seeded_uniform

# Identical rows are counted first, then re-expanded. Groups of copies larger
# than this are expanded in chunks on many tasks instead of one.
COPY_CHUNK = 1 << 16


def _expand(grouped: DataFrame, start: Column, stop: Column) -> DataFrame:
    """One row per occurrence number in ``start..stop``."""
    out = grouped.withColumn("occurrence", F.explode(F.sequence(start, stop)))
    return out.withColumn("occurrence", F.col("occurrence").cast("int"))


def with_row_keys(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add ``row_key`` and ``occurrence`` (1..k among k identical rows).

    Identical rows (nulls equal nulls) are collapsed by a grouped count with a
    map-side partial step, so a row repeated millions of times is one row in the
    shuffle. Small groups are re-expanded in place; a hot group is cut into
    chunks of ``COPY_CHUNK`` copies that are spread over tasks before expanding.
    The key is a digest of the row's values plus its occurrence number.
    """
    cols = list(cols or df.columns)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    k = F.col("_k")
    small = _expand(grouped.where(k <= COPY_CHUNK), F.lit(1).cast("long"), k)
    hot = (grouped.where(k > COPY_CHUNK)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.floor((k - 1) / F.lit(COPY_CHUNK)))))
           .repartition("_chunk", *cols))
    hot = _expand(hot, F.col("_chunk") * F.lit(COPY_CHUNK) + F.lit(1),
                  F.least(k, (F.col("_chunk") + 1) * F.lit(COPY_CHUNK))).drop("_chunk")
    rows = small.unionByName(hot)
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    key = F.concat(F.substring(digest, 1, 32), F.lit("-"), F.col("occurrence").cast("string"))
    return rows.select(key.alias("row_key"), "occurrence", *cols)


def train_test_sides(keyed: DataFrame, test_size: float = 0.2, seed: int = 42,
                     key: str = "row_key") -> DataFrame:
    """Exact seeded split: ``side`` is ``test`` for ``ceil(test_size * n)`` rows.

    Test rows are the first in an order fixed by a hash of (seed, key), so
    membership is independent of label, program and partitioning.
    """
    idx = dense_index(keyed, seed, key)
    side = F.when(first_share("idx", "group_total", test_size), F.lit("test")).otherwise(
        F.lit("train"))
    return idx.withColumn("side", side).drop("idx", "group_total")


def approx_sides(keyed: DataFrame, fraction: float = 0.2, seed: int = 42,
                 key: str = "row_key") -> DataFrame:
    """Each row is ``test`` independently with probability ``fraction``; no shuffle."""
    side = F.when(seeded_uniform(seed, key) < F.lit(float(fraction)), F.lit("test")).otherwise(
        F.lit("train"))
    return keyed.withColumn("side", side)


def stratified_folds(keyed: DataFrame, k: int = 3, seed: int = 42, key: str = "row_key",
                     label: str = "label") -> DataFrame:
    """Shuffled folds 0..k-1 that keep the class ratio.

    Rows are indexed in seeded order within each label and dealt round-robin,
    so fold sizes within a label differ by at most one.
    """
    idx = dense_index(keyed, seed, key, partition_by=[label])
    return idx.withColumn("fold", F.pmod(F.col("idx"), F.lit(k)).cast("int")).drop(
        "idx", "group_total")


def programs(df: DataFrame, id_col: str = "hash") -> DataFrame:
    """One row per distinct program id with its row count (partial aggregation)."""
    return df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_rows"))


def program_sides(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                  id_col: str = "hash") -> DataFrame:
    """Split programs, not rows: ``ceil(test_size * m)`` of ``m`` programs are test."""
    return train_test_sides(programs(df, id_col), test_size, seed, key=id_col)


def program_folds(df: DataFrame, k: int = 3, seed: int = 42, id_col: str = "hash") -> DataFrame:
    """Folds by program; program counts per fold differ by at most one."""
    idx = dense_index(programs(df, id_col), seed, id_col)
    return idx.withColumn("fold", F.pmod(F.col("idx"), F.lit(k)).cast("int")).drop(
        "idx", "group_total")


def resample(keyed: DataFrame, n: int, seed: int = 42, key: str = "row_key") -> DataFrame:
    """Exactly ``n`` draws, uniform with replacement, numbered ``draw`` 0..n-1.

    Rows get a dense index in a fixed order of their keys; draw ``i`` picks the
    row at ``floor(u(seed, i) * rows)``. The draws are an equi-join of
    ``spark.range(n)`` against the indexed rows, so nothing passes through the
    driver and the result does not depend on partitioning.
    """
    spark = keyed.sparkSession
    rows = keyed.count()
    indexed = dense_index(keyed, 0, key).drop("group_total")
    if rows == 0 or n <= 0:
        return indexed.limit(0).withColumn("draw", F.lit(None).cast("long")).drop("idx")
    draws = spark.range(n).withColumnRenamed("id", "draw")
    picks = draws.withColumn(
        "idx", F.floor(seeded_uniform(seed, F.col("draw")) * F.lit(rows)).cast("long"))
    return picks.join(indexed, "idx").drop("idx")


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Poisson sample with replacement: each row appears a random number of times, mean ``fraction``."""
    return df.sample(withReplacement=True, fraction=float(fraction), seed=seed)


def count_by_label(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label plus a total row (``is_total`` true, label null)."""
    return (df.rollup(label)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.grouping(label).alias("_g"))
            .select(label, (F.col("_g") == 1).alias("is_total"), "n_rows"))


def label_conflicts(df: DataFrame, id_col: str = "hash", label: str = "label") -> DataFrame:
    """Programs seen with both label 1 and label 0, with their row counts per label."""
    per = df.groupBy(id_col).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("n_malware"),
        F.sum((F.col(label) == 0).cast("long")).alias("n_benign"))
    return per.where((F.col("n_malware") > 0) & (F.col("n_benign") > 0))
