"""File system utilities built on Spark's Hadoop FileSystem client."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Marker file that Spark's output committer creates when a write completes.
SUCCESS_MARKER = "_SUCCESS"
# Glob patterns for the data files, markers and temporary files in a Spark output folder.
_SPARK_OUTPUT_PATTERNS = ("part-*", "_*", ".*")


def join_path(root: str, *parts: str) -> str:
    """Join path segments with ``/``, ignoring any trailing slash on ``root``."""
    return "/".join([str(root).rstrip("/"), *parts])


def unique_path(root: str, name: str) -> str:
    """Return ``<root>/<name>-<random suffix>``, which is unique across runs and attempts."""
    return join_path(root, f"{name}-{uuid.uuid4().hex}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Storage errors are raised, not treated as a missing path."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a committed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def committed_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the committed folders under ``root`` that match a glob pattern."""
    markers = glob(spark, join_path(escape_glob(root), pattern, SUCCESS_MARKER))
    return [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]


def require_committed(spark: SparkSession, folder: str) -> None:
    """Raise if a newly written folder has no success marker, since readers would ignore it."""
    if not is_committed(spark, folder):
        raise RuntimeError(f"{folder} needs a committer that writes {SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total recursive size in bytes of the paths matching a glob, or 0 if none match."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def has_unexpected_files(
    spark: SparkSession, path: str, tables: Iterable[str] = ()
) -> bool:
    """Return whether ``path`` is a file or contains anything but Spark output and ``tables``."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, path)

    def count_matches(pattern: str) -> int:
        matches = file_system.globStatus(
            _hadoop_path(spark, join_path(escape_glob(path), pattern))
        )
        return len(matches or ())

    if not file_system.exists(hadoop_path):
        return False
    expected_glob = "{" + ",".join([*_SPARK_OUTPUT_PATTERNS, *tables]) + "}"
    return file_system.getFileStatus(hadoop_path).isFile() or count_matches(
        "*"
    ) > count_matches(expected_glob)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within one file system. ``target`` must not already exist."""
    target_path, file_system = _get_path_and_filesystem(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"Could not rename {source} to {target}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller wrote in this run."""
    hadoop_path, file_system = _get_path_and_filesystem(spark, folder)
    file_system.delete(hadoop_path, True)


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _get_path_and_filesystem(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
