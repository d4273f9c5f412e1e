"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_made_folders: set[str] = set()


def join_path(path: str, *names: str) -> str:
    """Join ``path`` and ``names`` with forward slashes."""
    return "/".join([str(path).rstrip("/"), *names])


@cache
def _get_hadoop_class(jvm, name: str):
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark._jvm, "Path")(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return _resolve_path(spark, path)[1].toString()


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent folder of ``path``."""
    return _resolve_path(spark, path)[1].getParent().toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path of an existing ``path``, or None if it is not locally mounted."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.resolvePath(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file, such as a marker or a header line."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def reserve_folder(spark: SparkSession, home: str, label: str) -> str:
    """Return a unique folder path, registered as owned by this process but not yet created."""
    _made_folders.add(
        folder := qualify_path(spark, join_path(home, f"{label}-{uuid.uuid4().hex}"))
    )
    return folder


def make_folder(
    spark: SparkSession, home: str, label: str, *, until_exit: bool = False
) -> str:
    """Create a new, uniquely named folder; ``until_exit`` removes it when the application ends."""
    fs, hadoop_path = _resolve_path(spark, folder := reserve_folder(spark, home, label))
    fs.mkdirs(hadoop_path)
    if until_exit:
        fs.deleteOnExit(hadoop_path)
    return folder


def is_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether this process created or reserved the folder and may therefore delete it."""
    return qualify_path(spark, folder) in _made_folders


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Raises KeyError if this process does not own it."""
    fs, hadoop_path = _resolve_path(spark, folder)
    _made_folders.remove(prefix := hadoop_path.toString())
    _made_folders.difference_update(
        [path for path in list(_made_folders) if path.startswith(prefix)]
    )
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, home: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder and delete it when the context exits."""
    folder = make_folder(spark, home, label)
    try:
        yield folder
    finally:
        remove_owned_folder(spark, folder)


def check_no_path_overlap(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise ValueError if the output path equals, contains or is nested under an input path."""
    output_prefix = join_path(qualify_path(spark, output), "")
    for pattern in inputs:
        fs, hadoop_path = _resolve_path(spark, pattern)
        for status in fs.globStatus(hadoop_path) or []:
            input_prefix = join_path(status.getPath().toString(), "")
            if input_prefix.startswith(output_prefix) or output_prefix.startswith(
                input_prefix
            ):
                raise ValueError(f"result path {output} overlaps the input {pattern}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename within a file system, atomically replacing any existing file at ``target``."""
    (fs, source_path), (_, target_path) = _resolve_path(spark, source), _resolve_path(
        spark, target
    )
    if fs.getUri().getScheme() == "file" and fs.isFile(source_path):
        # Delete the checksum file, which would make the target unreadable after a manual edit.
        checksum_path = fs.getChecksumFile(source_path)
        fs = fs.getRawFileSystem()
        fs.delete(checksum_path, False)
    elif fs.exists(target_path):
        rename_enum = _get_hadoop_class(spark._jvm, "Options$Rename")
        context_class = _get_hadoop_class(spark._jvm, "FileContext")
        context = context_class.getFileContext(fs.getUri(), fs.getConf())
        context.rename(
            source_path,
            target_path,
            _to_java_array(spark, rename_enum, [rename_enum.OVERWRITE]),
        )
        return
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def can_concat(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system can concatenate files without copying data, as HDFS can."""
    fs, hadoop_path = _resolve_path(spark, folder)
    is_local = fs.getUri().getScheme() == "file"
    return not is_local and fs.hasPathCapability(
        hadoop_path, "fs.capability.paths.concat"
    )


def concat(spark: SparkSession, target: str, pieces: Sequence[str]) -> bool:
    """Append ``pieces`` to ``target``, consuming them. Return False if the concat is rejected."""
    fs, target_path = _resolve_path(spark, target)
    sources = [_resolve_path(spark, part)[1] for part in pieces]
    try:
        if non_empty := [
            source for source in sources if fs.getFileStatus(source).getLen()
        ]:
            fs.concat(
                target_path,
                _to_java_array(spark, _get_hadoop_class(spark._jvm, "Path"), non_empty),
            )
    except IllegalArgumentException:
        # HDFS rejects concat within an encryption zone and leaves the source files unchanged.
        return False
    return True


def _to_java_array(spark: SparkSession, item_class, items):
    array = spark.sparkContext._gateway.new_array(item_class, len(items))
    for index, item in enumerate(items):
        array[index] = item
    return array
