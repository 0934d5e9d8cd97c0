"""Directory utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names in `folder` that match a regex, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one '{a,b}' string. A Py4J call per path would take seconds for a long-running stream's markers.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(match[1] for match in re.finditer(f"/({pattern})[,}}]", listing))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent`. Only the new directory is deleted on application exit."""
    temp_dir = f"{parent}/onblocks-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
