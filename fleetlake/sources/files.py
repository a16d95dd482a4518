"""File system helpers for any Hadoop-compatible storage that Spark can read."""

import uuid
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def join_path(base_dir: str, *parts: str) -> str:
    return "/".join([base_dir.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def list_subdirs(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = locate(spark, directory)
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def make_dirs(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = locate(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = locate(spark, source)
    if not fs.rename(source_path, locate(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def check_writable(spark: SparkSession, directory: str) -> None:
    """Check write access by creating and deleting a hidden file. Storage errors propagate."""
    fs, probe_path = locate(spark, join_path(directory, f".trial-{uuid.uuid4().hex}"))
    fs.create(probe_path, False).close()
    fs.delete(probe_path, False)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another job has written {path}")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
