"""Directory listing and small text file I/O on any file system in the session's Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyard.errors import WriteRefused

BACKUP_FOLDER = "_earlier"


@dataclass(frozen=True)
class Entry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    size_bytes: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or directory with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent directory and its base name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(
    spark: SparkSession, path: str, hidden_too: bool = False
) -> list[Entry]:
    """Return a directory's entries sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = []
    for status in fs.listStatus(hadoop_path):
        full_path = status.getPath().toString()
        name = full_path.rpartition("/")[2]
        if hidden_too or not is_hidden(name):
            entries.append(Entry(name, full_path, status.getLen()))
    return sorted(entries, key=lambda entry: entry.name)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a saved schema."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent directory if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_run_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tallyard-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def new_draft(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``parent``. It is deleted on exit unless it was published."""
    staging_path = f"{parent}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    try:
        yield staging_path
    finally:
        fs.delete(hadoop_path, True)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staging path ``draft`` to ``path``, so readers never see partial output."""
    fs, source_path = _get_fs_and_path(spark, draft)
    _, target_path = _get_fs_and_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise WriteRefused(f"could not publish {path}; is another job writing there?")


def publish_staged_files(spark: SparkSession, draft: str, folder: str) -> None:
    """Move all entries staged in ``draft`` into ``folder``, backing up any replaced entries under ``_earlier``.

    Only renames are used, so the directory is only briefly incomplete. If one fails, the others are rolled back.
    """
    backup_dir = f"{folder}/{BACKUP_FOLDER}/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
    with ExitStack() as rollback:
        for entry in list_folder(spark, draft, hidden_too=True):
            final_path = f"{folder}/{entry.name}"
            backup_moves = (
                [(final_path, f"{backup_dir}/{entry.name}")]
                if exists(spark, final_path)
                else []
            )
            for source, target in [*backup_moves, (entry.path, final_path)]:
                publish(spark, source, target)
                rollback.callback(publish, spark, target, source)
        rollback.pop_all()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists."""
    with new_draft(spark, path.rpartition("/")[0]) as staging_path:
        write_text(spark, staging_path, text)
        publish(spark, staging_path, path)
