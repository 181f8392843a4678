"""What the file system says about an input, on any store that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder of part files, not a single file."""
    files, location = _open(spark, path)
    return files.getFileStatus(location).isDirectory()


def input_version(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of every file of an input; differs once the input has changed."""
    files, location = _open(spark, path)
    found = (file for file in files.listStatus(location))
    return tuple(sorted((file.getPath().getName(), file.getLen(), file.getModificationTime()) for file in found))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below a path whose write was completed; none if the path does not exist."""
    files, location = _open(spark, path)
    if not files.exists(location):
        return []
    folders = [file.getPath() for file in files.listStatus(location) if file.isDirectory()]
    marker = spark._jvm.org.apache.hadoop.fs.Path
    return [folder.getName() for folder in folders if files.exists(marker(folder, "_SUCCESS"))]
