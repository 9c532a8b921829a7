"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import instr, lit, replace, substr, url_decode


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, name)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required by non-Spark libraries."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or network mount, rather than HDFS or an object store."""
    file_system, _ = _resolve(spark, path)
    return file_system.getUri().getScheme() == "file"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the Java array as a single "{a,b,c}" string to avoid Py4J round trips for each element.
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    _, *entries = listing.split(f"{file_system.makeQualified(hadoop_path).toString()}/")
    return [entry[:-1] for entry in entries]


def list_input_files(df: DataFrame, path: str) -> set[str]:
    """Return the input file paths of ``df`` with the ``path`` prefix removed."""
    spark = df.sparkSession
    input_files = _java_class(spark, "scala.Predef").genericWrapArray(
        df._jdf.inputFiles()
    )
    uris = input_files.mkString("\n")
    root = _uri_to_path(qualify_path(spark, path))
    return {_uri_to_path(uri).removeprefix(root) for uri in uris.splitlines()}


def relative_input_file(spark: SparkSession, path: str) -> Column:
    """Return a column with each row's source file, in the same format as ``list_input_files``."""
    decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    root = _uri_to_path(qualify_path(spark, path))
    return substr(decoded_path, instr(decoded_path, f"{root}/") + len(root))


def _uri_to_path(uri: str) -> str:
    return unquote(urlparse(uri).path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory atomically. Return False without making changes if ``target`` exists."""
    file_system, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        return False
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    # If a concurrent writer created the target first, Hadoop moved the source inside it, so roll back.
    _, nested_path = _resolve(spark, f"{target}/{source_path.getName()}")
    if file_system.exists(nested_path):
        file_system.rename(nested_path, source_path)
        return False
    return True
