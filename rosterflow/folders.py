"""Utilities for folders and small marker files on any file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The v2 commit algorithm makes output files visible on task commit rather than on job commit.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# Non-data files and folders that a Spark job leaves in its output folder.
_JOB_ARTIFACT_GLOBS = "_SUCCESS,_temporary,.spark-staging-*,.*.crc"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _glob(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    matches = _glob(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of immediate subfolders, excluding those Spark treats as hidden."""
    return sorted(
        entry.getPath().getName()
        for entry in _glob(spark, f"{folder}/[^_.]*")
        if entry.isDirectory()
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{_qualify_path(spark, parent)}rosterflow-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under ``parent`` and delete it when the context exits."""
    path = create_temp_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ValueError if the output folder equals, contains or is inside the source folder."""
    source_uri = _qualify_path(spark, source)
    output_uri = _qualify_path(spark, output)
    if source_uri.startswith(output_uri) or output_uri.startswith(source_uri):
        raise ValueError(f"the output {output} must lie outside the input {source}")


def require_no_input_overlap(df: DataFrame, output: str) -> None:
    """Raise ValueError if the output folder contains any input file of ``df``."""
    spark = df.sparkSession
    output_uri = _qualify_path(spark, output)
    for source in (
        {unquote(file).rpartition("/")[0] for file in df.inputFiles()}
        if exists(spark, output)
        else ()
    ):
        if _qualify_path(spark, source).startswith(output_uri):
            raise ValueError(f"the output {output} must lie outside the input {source}")


def require_safe_to_overwrite(
    spark: SparkSession, folder: str, data_file_globs: str
) -> None:
    """Raise if the path holds anything but previous job output, so that a mistyped path cannot cause data loss.

    ``data_file_globs`` is a comma-separated list of patterns for the expected data files, which may be nested in
    ``name=value`` partition folders.
    """
    level_glob = folder
    while entries := _glob(spark, level_glob):
        expected_entries = _glob(
            spark, f"{level_glob}/{{{_JOB_ARTIFACT_GLOBS},{data_file_globs},*=*}}"
        )
        all_expected = len(_glob(spark, f"{level_glob}/*")) == len(expected_entries)
        if not (all_expected and all(entry.isDirectory() for entry in entries)):
            raise FileExistsError(
                f"{folder} is not the output of an earlier run and will not be overwritten"
            )
        level_glob += "/*=*"


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
