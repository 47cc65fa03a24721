"""Session settings and the shared working folder for job outputs.

Jobs that write tables (feeds, quarantine, models, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes job output with it.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

APP_NAME = "telemetry-triage"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join handling splits hot keys. Time zone is pinned to UTC so
    that ``HH:MM:SS`` texts do not depend on the machine.
    """
    builder = SparkSession.builder.appName(APP_NAME)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # A key repeated in an object inside a series keeps its last value.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        # Iterative fits checkpoint often; files of checkpoints no longer in use are deleted.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run what is inside with another session setting, and restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` from the session, then the SparkContext's
    checkpoint folder. With neither, a session on a local master gets a new
    temporary folder; on a cluster the job stops, as other machines would not
    see that folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="telemetry-triage-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for outputs derived from the tables in ``tables_dir``.

    Each input folder gets its own namespace, so jobs over different inputs
    never mix their feeds, models or checkpoints. The folder's full URI names
    it, wherever the job is started.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri = path.getFileSystem(conf).makeQualified(path).toString()
    tag = hashlib.md5(uri.encode("utf-8")).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "telemetry_triage", tag, *parts])


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoints at the session's checkpoint folder.

    ``DataFrame.checkpoint()`` writes where the SparkContext says; when only the
    session setting names the folder, the context is pointed at it.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
