"""Small file-system checks through Hadoop's FileSystem API.

They work the same on local disk, HDFS and object stores, which is what the
resumable jobs need to find complete saved stages.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def inputs_key(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Short name for a state of the files under ``paths`` and for ``settings``.

    It changes with any file's name, size or time of change, so that a saved
    stage kept under it is never taken for that of other inputs.
    """
    seen = [repr(settings)]
    for path in paths:
        fs, hpath = _fs_path(spark, path)
        files, found = fs.listFiles(hpath, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        seen += [path, *sorted(found)]
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:16]


def save_attempt(df: DataFrame, stage: str) -> str:
    """Write ``df`` to a new folder under ``stage`` and return its path. What an
    earlier, broken attempt left there stays and is never read."""
    path = f"{stage.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def committed_attempt(spark: SparkSession, stage: str) -> str | None:
    """Path of a committed write under ``stage``, if there is one."""
    fs, hpath = _fs_path(spark, stage)
    if fs.exists(hpath):
        for found in fs.listStatus(hpath):
            if is_complete(spark, found.getPath().toString()):
                return found.getPath().toString()
    return None
