"""Folder listing and small-file utilities for any file system Spark is configured to access."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark creates this file in the output folder when a write commits.
SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def escape_globs(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entries(
    spark: SparkSession, folder: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    return sorted(_iter_visible_names(spark, folder, folders_only))


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return any one name that :func:`list_entries` would list, or None if there are none."""
    return next(_iter_visible_names(spark, folder, folders_only=False), None)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(("_", "."))


def iter_file_metadata(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, str, int, datetime]]:
    """Yield each file's name, full path, size and UTC modification time, including hidden files."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if status.isFile():
            path = status.getPath().toString()
            modified = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
            yield path.rpartition("/")[2], path, status.getLen(), modified.replace(
                tzinfo=None
            )


def list_descendants(spark: SparkSession, folder: str, depth: int) -> list[list[str]]:
    """Return the relative path segments of each non-hidden entry ``depth`` levels below a folder."""
    fs, pattern = resolve_hadoop_path(
        spark, join(escape_globs(folder), *["[^_.]*"] * depth)
    )
    paths = (status.getPath().toString() for status in fs.globStatus(pattern))
    return [path.split("/")[-depth:] for path in paths]


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> None:
    """Create an empty marker file in the folder if it does not exist."""
    if not exists(spark, join(folder, marker)):
        write_text(spark, join(folder, marker), "")


def list_marked_folders(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> list[str]:
    """Return the names of the subfolders that contain the marker file."""
    fs, pattern = resolve_hadoop_path(spark, join(escape_globs(folder), "*", marker))
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def discover_partition_columns(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Infer the partition columns from a single path of nested ``column=value`` folders."""
    entry = find_any_entry(spark, folder)
    if entry is None or "=" not in entry:
        return ()
    return unquote(entry.partition("=")[0]), *discover_partition_columns(
        spark, join(folder, entry)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if it exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file. Fails if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def _iter_visible_names(
    spark: SparkSession, folder: str, folders_only: bool
) -> Iterator[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not is_hidden(name) and (not folders_only or status.isDirectory()):
            yield name
