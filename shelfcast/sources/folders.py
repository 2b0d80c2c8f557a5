"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

_PART_FILE_PATTERN = re.compile(r"part-(\d+)(-.+[-.]c)(\d+)(\..+)")


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a folder and its subfolders, or 0 if it does not exist."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(path, "_SUCCESS"))


def numbered_path(folder: str, prefix: str, number: int) -> str:
    """Return the path of the subfolder `<prefix>-<zero-padded number>`."""
    return join(folder, f"{prefix}-{number:06d}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the file and subfolder names in a folder, or return `[]` if it does not exist."""
    file_system, hadoop_path = resolve_filesystem(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_subfolder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """List the numbers of a folder's `numbered_path` subfolders in ascending order."""
    parts = (name.rpartition("-") for name in list_names(spark, folder))
    return sorted(
        int(number) for head, _, number in parts if head == prefix and number.isdigit()
    )


def pad_part_numbers(spark: SparkSession, folder: str) -> None:
    """Zero-pad the numbers in part file names so that any number of files sorts correctly by name.

    Spark pads task numbers to five digits and file numbers to three, but both can exceed that.
    """
    matches = [
        match
        for match in map(_PART_FILE_PATTERN.fullmatch, list_names(spark, folder))
        if match
    ]
    task_width, file_width = (
        max((len(match[n]) for match in matches), default=0) for n in (1, 3)
    )
    file_system, _ = resolve_filesystem(spark, folder)
    for match in matches:
        padded_name = f"part-{match[1].zfill(task_width)}{match[2]}{match[3].zfill(file_width)}{match[4]}"
        if padded_name != match[0]:
            old_path, new_path = (
                resolve_filesystem(spark, join(folder, name))[1]
                for name in (match[0], padded_name)
            )
            if not file_system.rename(old_path, new_path):
                raise OSError(f"cannot rename {match[0]} in {folder}")


def next_numbered_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the subfolder path numbered one above the highest existing subfolder."""
    return numbered_path(
        folder,
        prefix,
        max(list_subfolder_numbers(spark, folder, prefix), default=0) + 1,
    )


def iter_subfolder_metadata(
    spark: SparkSession, folder: str, prefix: str, file_name: str
) -> Iterator[tuple[str, dict]]:
    """Yield (path, metadata), newest first, for numbered subfolders with a valid JSON `file_name`."""
    for number in reversed(list_subfolder_numbers(spark, folder, prefix)):
        path = numbered_path(folder, prefix, number)
        if exists(spark, join(path, file_name)):
            try:
                yield path, json.loads(read_text(spark, join(path, file_name)))
            except json.JSONDecodeError:
                continue


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_filesystem(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails instead of overwriting an existing file."""
    file_system, hadoop_path = resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
