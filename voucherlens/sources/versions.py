"""Versioned output folders: a version is visible once its ``_SUCCESS`` marker exists.

Spark's file committer writes the marker only after every part file is in place,
so picking the newest folder that has it gives all-at-once replacement without
renames or deletes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of folders under ``root`` starting with ``prefix`` whose write has
    committed, in name order (oldest first when names carry a padded sequence)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return sorted(found)


def latest_version_path(spark: SparkSession, root: str, prefix: str) -> str | None:
    versions = committed_versions(spark, root, prefix)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files that hold the rows of a written folder, in the order of the tasks that wrote them."""
    fs, hpath = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isFile()]
    return [f"{path.rstrip('/')}/{name}" for name in sorted(names) if not name.startswith(("_", "."))]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
