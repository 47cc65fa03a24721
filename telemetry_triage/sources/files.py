"""Small steps on whatever storage a path names: look, list, commit by one new file."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _on_storage(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), found


def exists(spark: SparkSession, path: str) -> bool:
    storage, found = _on_storage(spark, path)
    return storage.exists(found)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of files and folders in ``folder``, sorted; none if it is absent."""
    storage, found = _on_storage(spark, folder)
    return sorted(f.getPath().getName() for f in storage.listStatus(found)) if storage.exists(found) else []


def create(spark: SparkSession, path: str) -> bool:
    """Create an empty file at once; False if there was one, so only one of several writers succeeds."""
    storage, found = _on_storage(spark, path)
    try:
        storage.create(found, False).close()
    except Py4JJavaError as exc:
        if storage.exists(found):
            return False
        raise exc
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made itself."""
    storage, found = _on_storage(spark, path)
    storage.delete(found, True)
