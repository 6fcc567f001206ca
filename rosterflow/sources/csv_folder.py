"""Lossless reads and writes for folders of CSV files with headers.

Output follows RFC 4180: quotes are doubled and quoted values may span lines. Null is an empty field and the empty
string is ``""``, so no text is reserved as a null marker. Files from other writers may also use CRLF line endings or
backslash-escaped quotes (Spark's default escaping).
"""

import csv
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from rosterflow import folders
from rosterflow.functions.csv_text import (
    BACKSLASH,
    QUOTE,
    count_quotes,
    is_complete_record,
)
from rosterflow.schemas import string_schema

_PART_FILE_GLOBS = "part-*.csv,part-*.csv.*"
_READ_OPTIONS = {
    # Fail on unescaped quotes or an incorrect field count rather than shifting values into the wrong columns.
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Spark reads values equal to nullValue as null. The default matches the quoted empty string, so use a random value.
    "nullValue": uuid.uuid4().hex,
}


class CsvLayout(NamedTuple):
    """Metadata needed to read a CSV folder. ``row_count`` is only available when captured at write time."""

    header: list[str]
    subfolder_columns: list[str]
    escape: str
    spans_lines: bool
    has_crlf: bool
    row_count: int | None = None


def write_csv(
    rows: DataFrame,
    folder: str,
    single_file: bool = False,
    subfolders_by: Sequence[str] = (),
    max_rows_per_file: int = 0,
) -> None:
    """Overwrite ``folder`` with ``rows``. It may contain only previous CSV output, and no input files of ``rows``.

    ``single_file`` repartitions the result into a single write task and is intended for small outputs.
    A ``max_rows_per_file`` of 0 means no limit.
    """
    folders.require_no_input_overlap(rows, folder)
    validate_csv_output(rows.sparkSession, folder)
    writer = (
        (rows.repartition(1) if single_file else rows)
        .write.mode("overwrite")
        .partitionBy(*subfolders_by)
    )
    writer.options(
        **_build_dialect_options(QUOTE),
        maxRecordsPerFile=max_rows_per_file,
        partitionOverwriteMode="static",
    ).csv(folder)


def write_csv_with_layout(
    rows: DataFrame, folder: str, single_file: bool = False
) -> CsvLayout:
    """Call ``write_csv`` on an unpartitioned folder and return its layout, so ``read_csv`` can skip inference."""
    observation = Observation()
    has_line_break = F.concat_ws("", "*").contains("\n")
    metrics = F.count("*").alias("rows"), F.count_if(has_line_break).alias(
        "multiline_rows"
    )
    # Observe after any shuffle so that retried tasks are not double-counted.
    write_csv(
        (rows.repartition(1) if single_file else rows).observe(observation, *metrics),
        folder,
    )
    counts = observation.get
    return CsvLayout(
        rows.columns,
        [],
        QUOTE,
        counts["multiline_rows"] > 0,
        has_crlf=False,
        row_count=counts["rows"],
    )


def validate_csv_output(spark: SparkSession, folder: str) -> None:
    """Raise an error if ``write_csv`` cannot safely overwrite the folder."""
    folders.require_safe_to_overwrite(spark, folder, _PART_FILE_GLOBS)


def append_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Append ``rows`` to an unpartitioned folder using its existing header and dialect, and read back the new files.

    Each task's file becomes visible as soon as that task finishes.
    """
    spark, layout, existing_files = (
        rows.sparkSession,
        CsvLayout([], [], QUOTE, False, False),
        set(),
    )
    if folders.exists(spark, folder):
        layout, existing_files = _infer_layout(spark, folder), set(
            spark.read.text(folder).inputFiles()
        )
    header = layout.header or rows.columns
    aligned_df = rows.select(
        *[
            name if name in rows.columns else F.lit(None).cast("string").alias(name)
            for name in header
        ]
    )
    aligned_df.write.mode("append").options(
        **_build_dialect_options(layout.escape), **folders.COMMITTER_V2_OPTIONS
    ).csv(folder)
    new_files = [
        unquote(file)
        for file in spark.read.text(folder).inputFiles()
        if file not in existing_files
    ]
    return read_csv(spark, folder, header, layout.escape, new_files)


def read_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str] | None = None,
    escape: str | None = None,
    files: Sequence[str] | None = None,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Read a CSV folder, or the given ``files`` in it, with all columns as strings, including partition columns.

    All files must have the same header, and the column names must match ``columns`` if given. An inference pass detects
    line endings and, unless ``escape`` is given, whether quotes are doubled or backslash-escaped. Large files are split
    across tasks unless any value contains a line break. A malformed record fails the read.

    Pass the ``layout`` captured at write time to skip the inference pass.
    """
    layout = layout or _infer_layout(spark, folder, files, escape)
    actual_columns = [*layout.header, *layout.subfolder_columns]
    if layout.header and columns and actual_columns != list(columns):
        raise ValueError(
            f"the header in {folder} names {actual_columns} and not {list(columns)}"
        )
    if not (layout.header or columns):
        raise FileNotFoundError(f"there is no CSV file in {folder}")
    reader = spark.read.schema(string_schema(columns or actual_columns)).format("csv")
    reader = reader.options(
        **_build_dialect_options(layout.escape),
        **_READ_OPTIONS,
        multiLine=layout.spans_lines,
    )
    rows = _load_files(reader, folder, files)
    if not layout.has_crlf:
        return rows
    # Strip the trailing CR here, since setting lineSep to CRLF would also rewrite line breaks inside values.
    last_column = F.col(f"`{layout.header[-1]}`")
    return rows.withColumn(
        layout.header[-1],
        F.when(last_column != "\r", F.regexp_replace(last_column, r"\r\z", "")),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all lines in a folder as ``file_id`` (the path), ``line_no`` (a sort key) and ``line_text``."""
    lines_df = _with_line_position(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    return lines_df.withColumn("line_text", F.regexp_replace("line_text", r"\r\z", ""))


def _build_dialect_options(escape: str) -> dict[str, str]:
    return {
        "header": "true",
        "escape": escape,
        "charToEscapeQuoteEscaping": escape,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _load_files(
    reader: DataFrameReader, folder: str, files: Sequence[str] | None
) -> DataFrame:
    if files is None:
        return reader.load(folder)
    return reader.option("basePath", folder).load(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    )


def _with_line_position(lines_df: DataFrame) -> DataFrame:
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("serial")
    )
    return lines_df.select("_metadata.file_path", position, "value").toDF(
        "file_id", "line_no", "line_text"
    )


def _infer_layout(
    spark: SparkSession,
    folder: str,
    files: Sequence[str] | None = None,
    escape: str | None = None,
) -> CsvLayout:
    lines_df = _load_files(
        spark.read.format("text").option("lineSep", "\n"), folder, files
    )
    line_text = F.col("line_text")
    escape_chars = [escape] if escape else [QUOTE, BACKSLASH]
    file_stats = (
        _with_line_position(lines_df)
        .where(~line_text.isin("", "\r"))
        .groupBy("file_id")
    )
    file_stats = file_stats.agg(
        F.min_by(line_text, "line_no").alias("header"),
        F.array(
            *[F.bool_and(is_complete_record(line_text, char)) for char in escape_chars]
        ).alias("fits"),
        (F.sum(count_quotes(line_text, escape_chars[0])) % 2 == 1).alias(
            "is_unbalanced"
        ),
    )
    normalized_header = F.translate("header", '"\r', "")
    summary = file_stats.agg(
        F.min("header").alias("header"),
        (F.min(normalized_header) != F.max(normalized_header)).alias("headers_differ"),
        F.bool_or(F.col("header").endswith("\r")).alias("has_crlf"),
        F.array(
            *[F.bool_and(F.col("fits")[i]) for i in range(len(escape_chars))]
        ).alias("fits"),
        F.min(
            F.when(F.col("is_unbalanced") & ~F.col("fits")[0], F.col("file_id"))
        ).alias("unbalanced_file"),
    ).first()

    matching_escapes = [
        char for char, is_match in zip(escape_chars, summary.fits) if is_match
    ]
    if summary.headers_differ:
        raise ValueError(f"the files in {folder} have different headers")
    if summary.unbalanced_file and not matching_escapes:
        raise ValueError(
            f"{summary.unbalanced_file} has an unclosed quote, or escapes quotes in another way"
        )
    escape = (matching_escapes or escape_chars)[0]
    header = next(
        csv.reader(
            [summary.header or ""], escapechar=None if escape == QUOTE else escape
        )
    )
    return CsvLayout(
        header,
        lines_df.columns[1:],
        escape,
        not matching_escapes,
        bool(summary.has_crlf),
    )
