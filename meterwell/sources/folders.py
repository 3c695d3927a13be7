"""Hadoop FileSystem helpers for any URI scheme that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Enables the `_SUCCESS` marker that `is_committed` relies on. Some clusters disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves `path` to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string for change detection, based on file size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [child.getPath().getName() for child in fs.listStatus(hadoop_path)]


def read_state_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small state file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_state_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small state file via a temp file and rename, so readers never see a partial write."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop.Path(path), options)
