"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickguard.operators.decode import to_events
from clickguard.sources.tables import SCHEMAS
from clickguard.streaming.job import MicroBatch, StreamJob

# 2025-03-09 00:00 UTC, the cutoff between the two loads of the incremental queries.
MIDNIGHT = 1_741_478_400


def instant(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``MIDNIGHT``."""
    return instant(MIDNIGHT) + timedelta(seconds=seconds)


def encode_message(
    unix_time: int | None, category: int | None, ip: str | None, action: str | None
) -> str:
    """Serialize a message in the JSON format that partners produce."""
    return json.dumps(
        {"unixTime": unix_time, "categoryId": category, "ip": ip, "actionType": action}
    )


def burst(
    ip: str,
    second: int,
    count: int,
    action: str = "click",
    arrival: float | None = None,
) -> list[tuple]:
    """Build topic records for ``count`` identical events; times are seconds after ``MIDNIGHT``."""
    value = encode_message(MIDNIGHT + second, 1, ip, action).encode()
    return [
        (0, offset, at(second if arrival is None else arrival), value)
        for offset in range(count)
    ]


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def create_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create an events DataFrame from (epoch seconds, category, IP, action) rows, with no arrival delay."""
    messages = [
        (msg_id, *row, "partner", instant(row[0])) for msg_id, row in enumerate(rows)
    ]
    return to_events(create_df(spark, messages, SCHEMAS["messages"]))


def append_rows(data_dir: str | Path, table: str, rows: Iterable[tuple]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table]), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def crash_before_commit(job: StreamJob) -> None:
    """Process the job's next micro-batch in full, then fail just before Spark commits it."""

    def process_then_fail(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        job.on_step(batch_df, micro_batch)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, on_step=process_then_fail).catch_up()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*table.to_pydict().values()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def difference(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> str | None:
    """Describe how ``actual`` differs from the result of ``sql``, ignoring row order; return None if they match."""
    expected = pa.table(connection.sql(sql))
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    connection.register("found", actual)
    connection.register("wanted", expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in float_cols
    )
    for mismatch_type, left, right in (
        ("unexpected", "found", "wanted"),
        ("missing", "wanted", "found"),
    ):
        rows = connection.sql(
            f"SELECT {exact_cols} FROM {left} EXCEPT ALL SELECT {exact_cols} FROM {right} LIMIT 3"
        ).fetchall()
        if rows:
            return f"{mismatch_type} rows {rows} ({actual.num_rows} rows, {expected.num_rows} expected)"
    for name in float_cols:
        actual_values, expected_values = (
            pa.table(
                connection.sql(
                    f'SELECT "{name}"::DOUBLE FROM {view} ORDER BY {exact_cols}, 1'
                )
            )[0].to_numpy()
            for view in ("found", "wanted")
        )
        mismatch_mask = ~np.isclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-12, equal_nan=True
        )
        if mismatch_mask.any():
            return f"{name} has {actual_values[mismatch_mask][:3]} instead of {expected_values[mismatch_mask][:3]}"
    return None
