"""Helpers for any Hadoop-compatible file system: local, HDFS or object store."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from termloom.errors import OutputExistsError, TermloomError, UnfinishedInputError

# Marker files: the folder is locked by a job, fully written, or incomplete and unsafe to read.
CLAIMED = "_CLAIMED"
FINISHED = "_FINISHED"
UNFINISHED = "_UNFINISHED"


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    fs, hadoop_path = _open(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with :class:`OutputExistsError` if the output path already exists."""
    if exists(spark, path):
        raise OutputExistsError(f"output already exists: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the job that wrote ``folder`` committed it."""
    return exists(spark, f"{folder}/_SUCCESS") and not is_unfinished(spark, folder)


def is_unfinished(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder that a job has started but not finished writing."""

    def has_marker(name: str) -> bool:
        return exists(spark, f"{path}/{name}")

    if is_file(spark, path):
        return False
    in_progress = (
        has_marker(CLAIMED)
        and not has_marker(FINISHED)
        or has_marker("_temporary")
        and not has_marker("_SUCCESS")
    )
    return in_progress or has_marker(UNFINISHED)


def get_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` glob-escaped for a reader, raising if it is only partially written."""
    if is_unfinished(spark, path):
        raise UnfinishedInputError(f"the job that writes {path} has not finished")
    return literal(path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching the glob ``pattern``, raising if there are none."""
    fs, hadoop_path = _open(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        raise TermloomError(f"nothing matches {pattern}")
    return _java_array_to_strings(
        spark,
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or a file directly in it, has a ``.parquet`` extension."""
    fs, parquet_glob = _open(spark, f"{literal(path)}/*.parquet")
    return path.rstrip("/").endswith(".parquet") or bool(fs.globStatus(parquet_glob))


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = _open(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def paths_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the full paths directly under ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _open(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return _java_array_to_strings(
        spark,
        _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it is missing."""
    return sorted(path.rpartition("/")[2] for path in paths_in(spark, folder))


def _java_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to strings, joining in the JVM to avoid a Py4J call per element."""
    joined = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which caps its read parallelism."""
    fs, hadoop_path = _open(spark, path)
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(fs.getConf(), hadoop_path).getBlocks().size()


def write_small_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a new file, such as a header or a commit marker. Fails if it already exists."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def create_file_if_absent(spark: SparkSession, path: str, content: bytes = b"") -> bool:
    """Create a file like :func:`write_small_file`, but return ``False`` if it already exists."""
    try:
        write_small_file(spark, path, content)
    except Py4JJavaError:
        if not exists(spark, path):
            raise
        return False
    return True


def create_folder(spark: SparkSession, path: str) -> bool:
    """Create a folder, or return ``False`` if ``path`` exists. Atomic only on a local disk."""
    fs, hadoop_path = _open(spark, path)
    if fs.exists(hadoop_path):
        return False
    if fs.getUri().getScheme() != "file":
        return fs.mkdirs(hadoop_path)
    folder = _get_java_class(spark, "java.io.File")(get_absolute_path(spark, path))
    folder.getParentFile().mkdirs()
    if not (created := folder.mkdir()) and not folder.exists():
        raise TermloomError(f"could not create {path}")
    return created


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read an entire file as text."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_file_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file atomically. Return ``False`` if another writer stored other text first."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        write_small_file(spark, temp_path, text.encode())
        if not fs.exists(hadoop_path):
            fs.rename(_open(spark, temp_path)[1], hadoop_path)
    return read_small_file(spark, path) == text


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate the files in ``parts``, in order, into a new file using constant memory."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path, False)) as target:
        for source_fs, part in (_open(spark, part) for part in parts):
            with closing(source_fs.open(part)) as source:
                source.transferTo(target)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Only for folders the caller named and created in this run."""
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, hadoop_path = _open(spark, source)
    if not fs.rename(hadoop_path, _open(spark, target)[1]):
        raise TermloomError(f"could not rename {source} to {target}")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted recursively when the application exits."""
    require_absent(spark, path)
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
