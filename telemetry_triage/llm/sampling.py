"""Documents set aside for measuring a model, and bounded samples for fitting one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the document belongs to a fold by the CRC-32 of its id; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def about(df: DataFrame, rows: int, key: str, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (for each value of ``by``), chosen by a hash of ``key``.

    All of them if there are fewer. The choice does not depend on partitions.
    ``by`` must have few values, such as languages.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(11), key), 11) / F.lit(float(1 << 53))
    if by is None:
        return df.where(draw * df.count() < rows)
    sizes = df.groupBy(by).agg(F.count(F.lit(1)).alias("in_all"))
    return df.join(F.broadcast(sizes), by).where(draw * F.col("in_all") < rows).drop("in_all")
