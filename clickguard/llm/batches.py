"""Helpers for applying vectorised functions to DataFrame text columns in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A slice's intermediate arrays are many times its size and should fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Fixed per-row overhead, which bounds the row count of a slice of very short texts.
_ROW_BYTES = 64

# Number of partial counts a task buffers before aggregating and flushing them to Spark.
_MAX_PENDING_COUNTS = 2_000_000


def sanitise_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split columns into slices on row boundaries. A slice exceeds ``slice_bytes`` by at most one row."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if not pa.types.is_primitive(column.type):
            row_sizes += np.asarray(pc.binary_length(column))
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute_fn: Callable[..., Sequence],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to slices of ``inputs``, which must not contain nulls.

    Only the inputs are sent to Python; the other columns stay in the JVM, and nothing is shuffled.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch.flatten(), slice_bytes):
                results = [
                    pa.array(values, field.type)
                    for values, field in zip(
                        compute_fn(*batch_slice), fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(results, fields=fields)
            # Python workers are reused across tasks, and Arrow's memory pool would otherwise stay at its peak size.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer never duplicates the call, e.g. into a filter on its result.
    udf_result = arrow_udf(process_batches, result_type).asNondeterministic()(
        struct(*inputs)
    )
    existing_cols = {name.lower() for name in df.columns}
    temp_col = next(
        name
        for suffix in count()
        if (name := f"_computed{suffix}") not in existing_cols
    )
    result_cols = {name: col(temp_col)[name] for name in result_type.names}
    return df.withColumn(temp_col, udf_result).withColumns(result_cols).drop(temp_col)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray], text_col: str
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, with their columns unchanged."""
    wrapped = docs.select(
        struct("*").alias("row"), sanitise_text(text_col).alias("text")
    )
    evaluated = with_computed_columns(
        wrapped, "passes boolean", lambda texts: [predicate(texts)], col("text")
    )
    return evaluated.where("passes").select("row.*")


def count_keys(
    df: DataFrame,
    count_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
    *inputs: Column,
) -> DataFrame:
    """Return the total ``count`` per integer ``key``. ``count_fn`` maps each slice of ``inputs`` to keys and counts."""

    def merge_counts(
        slice_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        table = pa.table(
            [np.concatenate(chunks).astype(np.int64) for chunks in zip(*slice_counts)],
            ["key", "count"],
        )
        summed = table.group_by("key", use_threads=False).aggregate([("count", "sum")])
        return (
            summed.select(["key", "count_sum"])
            .rename_columns(table.column_names)
            .to_batches()
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_pending = [], 0
        for batch in batches:
            for batch_slice in iter_slices(batch.columns):
                pending.append(count_fn(*batch_slice))
                n_pending += len(pending[-1][0])
                if n_pending >= _MAX_PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending, n_pending = [], 0
        if pending:
            yield from merge_counts(pending)

    partial_counts = df.select(*inputs).mapInArrow(
        process_batches, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
