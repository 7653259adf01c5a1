"""Helpers for small control files on any Hadoop file system (HDFS, object stores, local disk)."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class by its fully qualified name."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in ``folder`` non-recursively. A missing folder gives an empty list."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Format the array as "{path,path}" in the JVM to avoid one Py4J call per entry.
    listing = get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[
        1:
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualified(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Encode ``text`` as UTF-8 and write it with ``write_new_bytes``."""
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def move_folder(spark: SparkSession, path: str, destination: str) -> None:
    """Move a folder to ``destination``, which must not already exist."""
    (fs, src_path), (_, dest_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, destination)
    fs.mkdirs(dest_path.getParent())
    if fs.exists(dest_path) or not fs.rename(src_path, dest_path):
        raise OSError(f"{path} could not be moved to {destination}")
