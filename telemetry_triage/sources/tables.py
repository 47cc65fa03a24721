"""Reading the stored Parquet tables of the triage service."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.session import setting


class MissingInputError(FileNotFoundError):
    """A required input table, file or model is absent; the job stops."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; stop with a clear error if absent.

    Parquet scans prune columns and push filters down, so callers select only
    what they need and the scan reads nothing more.
    """
    path = table_path(tables_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input table {name!r} not found at {path}") from exc
        raise


def newest_rows(spark: SparkSession, tables_dir: str, name: str, n: int, order_by: str) -> DataFrame:
    """The rows of a table from some value of ``order_by`` (a whole number) on, at least ``n`` if there are so many.

    File statistics give the largest value, and the scan skips all row groups below the
    bound, so little of a table that grows in this order is read. The bound is lowered
    until enough rows lie above it.
    """
    table = read_table(spark, tables_dir, name)
    with setting(spark, "spark.sql.sources.useV1SourceList", ""), setting(spark, "spark.sql.parquet.aggregatePushdown", "true"):
        lowest, highest = read_table(spark, tables_dir, name).agg(F.min(order_by), F.max(order_by)).first()
    reach = n
    while highest is not None and highest - reach >= lowest:
        newest = table.where(F.col(order_by) > highest - reach)
        if newest.select(order_by).limit(n).count() == n:
            return newest
        reach *= 16
    return table
