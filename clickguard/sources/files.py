"""Readers for newline-delimited partner files in a landing folder. Large files are split across tasks.

Spark's text source doesn't report whether a file's last line is terminated, and it strips a leading byte order mark
(BOM). Both can be inferred from the file size, which equals the total bytes of all lines including their line feeds,
minus one if the last line is unterminated, plus three if there was a BOM.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from clickguard.operators.ordered import with_running
from clickguard.operators.skew import join_lookup
from clickguard.storage.workspace import materialize

BYTE_ORDER_MARK = "\ufeff"
_BOM_LENGTH = len(BYTE_ORDER_MARK.encode())

# The size of a compressed file can't be compared with its line lengths.
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$"
_WILDCARD_PATTERN = re.compile(r"[\\*?\[\]{}]")
_LINE_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips files over a week older than the newest."""
    return spark.readStream.option("maxFileAge", "365000d")


def _select_line_columns(text_df: DataFrame, *metadata_fields: str) -> DataFrame:
    # Spark reports URI-encoded names, where a plus sign is literal and must not be decoded as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("line"),
        *[col(f"_metadata.{field}") for field in metadata_fields],
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder``, including blank ones, with their file name and modification time."""
    return _select_line_columns(
        spark.read.option("recursiveFileLookup", "true").text(folder)
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines under ``folder`` for ``to_raw_lines``. Each file is read once, so it must appear atomically."""
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    )
    return _select_line_columns(
        file_stream_reader(spark)
        .options(**_LINE_READ_OPTIONS, **rate_limit_options)
        .text(folder),
        "file_block_start",
        "file_size",
    )


def _with_line_size_and_position(lines: DataFrame) -> DataFrame:
    line_position = struct(
        "file_block_start", monotonically_increasing_id().alias("number")
    )
    return lines.withColumns(
        {"_bytes": octet_length("line") + 1, "_place": line_position}
    )


def _find_file_boundaries(sized_lines: DataFrame) -> DataFrame:
    """Locate the BOM line (``_marked``) and the unterminated line (``_unfinished``) of files that have either."""
    line_id = col("_place.number")
    # Pre-aggregate per block, since aggregating numeric columns doesn't require a sort.
    blocks = sized_lines.groupBy("file_uri", "file_size", "file_block_start").agg(
        F.sum("_bytes").alias("bytes"),
        struct("file_block_start", F.min(line_id).alias("number")).alias("first"),
        struct("file_block_start", F.max(line_id).alias("number")).alias("last"),
    )
    size_diff = F.max("file_size") - F.sum("bytes")
    bom_position = when(
        size_diff.isin(_BOM_LENGTH, _BOM_LENGTH - 1), F.min("first")
    ).alias("_marked")
    unterminated_position = when(~size_diff.isin(0, _BOM_LENGTH), F.max("last")).alias(
        "_unfinished"
    )
    is_compressed = bool_or(col("file_uri").rlike(_COMPRESSED_FILE_PATTERN)).alias(
        "packed"
    )
    files = (
        blocks.groupBy("file_uri")
        .agg(bom_position, unterminated_position, is_compressed)
        .filter("NOT packed")
        .drop("packed")
    )
    return files.dropna(how="all", subset=["_marked", "_unfinished"])


def _restore_lines(sized_lines: DataFrame) -> DataFrame:
    line = col("line")
    line_position = col("_place")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    bom_prefix = when(line_position == col("_marked"), BYTE_ORDER_MARK).otherwise("")
    lines_with_boundaries = join_lookup(
        sized_lines,
        _find_file_boundaries(sized_lines),
        ["file_uri"],
        spread_by=["_place"],
        how="left",
    )
    return lines_with_boundaries.withColumns(
        {
            "line": concat(bom_prefix, stripped_line),
            "_finished": ~line_position.eqNullSafe(col("_unfinished")),
        }
    )


def to_raw_lines(batch_df: DataFrame) -> DataFrame:
    """Restore the original lines of a ``stream_lines`` batch, without their LF or CRLF. Scans the batch twice."""
    return _restore_lines(_with_line_size_and_position(batch_df)).select(
        *batch_df.columns
    )


def find_changed_files(folder: str, positions: DataFrame) -> list[str]:
    """Return the paths of files under ``folder`` whose size differs from the ``position`` for their ``file_uri``.

    No file content is read. One path per changed file is collected to the driver, which holds the full listing anyway.
    """
    files = positions.sparkSession.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    file_sizes = files.select(
        "path", "length", col("_metadata.file_path").alias("file_uri")
    )
    changed_files = file_sizes.join(positions, "file_uri", "left").filter(
        col("length") != zeroifnull("position")
    )
    return [
        _WILDCARD_PATTERN.sub(r"\\\g<0>", row.path)
        for row in changed_files.select("path").collect()
    ]


def read_complete_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw lines from files that are still being appended to, with each line's end byte offset as ``position``.

    An unterminated last line is left for a later read. Offsets exclude the BOM.
    """
    text_df = spark.read.options(**_LINE_READ_OPTIONS).text(paths)
    lines = materialize(
        _with_line_size_and_position(
            _select_line_columns(text_df, "file_block_start", "file_size")
        ),
        "lines",
    )
    order_cols = [col("_place.file_block_start"), col("_place.number")]
    lines_with_offsets = with_running(
        _restore_lines(lines),
        "_before",
        F.sum,
        "_bytes",
        keys=["file_uri"],
        order=order_cols,
    )
    end_offset = (zeroifnull("_before") + col("_bytes")).alias("position")
    return lines_with_offsets.filter("_finished").select(
        "file_name", "file_uri", "written_at", "line", end_offset
    )
