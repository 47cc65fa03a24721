"""Intermediate tables in the cluster's shared folder.

Writing a table cuts its lineage and survives lost executors. Every job gets a
new folder, so runs never see or overwrite each other's tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_triage.session import checkpoint_root, setting


#: Row numbers hold the number of a file, then the row's place in it in so many bits.
PLACE_BITS = 36
#: Lists of files up to so many are sent to all executors.
SENT_FILES = 1 << 20
#: Rows that are sent to Python at a time while a table is written.
ROWS_PER_BATCH = 1000


class Workspace:
    """A new folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self.folder = f"{checkpoint_root(spark)}/corpus/{job}-{uuid.uuid4().hex}"

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` once and return it as read back.

        Texts are long, so fewer of them than usual go to Python at a time.
        """
        with setting(self._spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH)):
            df.write.parquet(self.path(table))
        return self._spark.read.schema(df.schema).parquet(self.path(table))

    def drop(self, table: str) -> None:
        """Delete a table that this workspace wrote and nothing reads any more."""
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def number_rows(df: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``df`` with a number per row (``name``) that is the same on every reading.

    Rows of stored tables are numbered by file and place, so they need no copy; others
    are stored first.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias(f"{name}_file"), F.col("_metadata.row_index").alias(name))
    except AnalysisException:  # not read from files
        return work.store(df.withColumn(name, F.monotonically_increasing_id()), "rows")
    files = work.store(placed.select(f"{name}_file").distinct().coalesce(1).withColumn(
        f"{name}_number", F.monotonically_increasing_id()), "files")
    listed = F.broadcast(files) if files.count() <= SENT_FILES else files
    return placed.join(listed, f"{name}_file").withColumn(
        name, F.shiftleft(f"{name}_number", PLACE_BITS) + F.col(name)).drop(f"{name}_file", f"{name}_number")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, for steps that need more memory than the rows do."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file exists, on whatever storage the path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(found)
