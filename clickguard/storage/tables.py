"""Crash-safe, idempotent appends and upserts on plain Parquet.

Every write is identified by a ``Load``. A table skips loads it has already committed, so it is safe to
replay a micro-batch or rerun a batch job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType, TimestampType

from clickguard.functions.clock import (
    MIN_TIMESTAMP_MICROS,
    collect_epoch_micros,
    utc_date,
)
from clickguard.storage.folders import FolderManager


@dataclass(frozen=True)
class Load:
    """The idempotency key of a write: a plain ``writer`` name and a number that increases with each of its loads."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number:012d}"


class Sink(Protocol):
    """A destination for appended rows, such as a table or topic."""

    def append(self, df: DataFrame, load: Load) -> object:
        """Write the rows of a load."""


class AppendTable:
    """An append table with one folder per load, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._folders = FolderManager(spark, path)

    def _read(self, *paths: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )

    def append(self, df: DataFrame, load: Load) -> DataFrame:
        """Append ``df`` unless the load is already committed, and return the rows stored for that load."""
        self._folders.publish(f"load={load}", df.to(self._schema))
        return self._read(self._folders.path_of(f"load={load}"))

    def discard(self, load: Load) -> None:
        """Delete a load if this instance appended it."""
        self._folders.retire(f"load={load}")

    def read(self) -> DataFrame:
        """Read the rows of all loads."""
        return (
            self._read(self._folders.path)
            if self._folders.has("")
            else empty_dataframe(self._spark, self._schema)
        )


class RollingTable(AppendTable):
    """An append table for short-lived rows. Loads are immutable, selected by max timestamp and deleted as a unit."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema)
        self._times = [
            field.name
            for field in self._schema
            if isinstance(field.dataType, TimestampType)
        ]
        self._notes: dict[str, dict] = {}

    def append(self, df: DataFrame, load: Load) -> DataFrame:
        """Append ``df`` unless the load is already committed, and return the rows stored for that load."""

        def build_metadata(staging_name: str) -> dict:
            max_micros = collect_epoch_micros(
                self._read(self._folders.path_of(staging_name)),
                *map(F.max, self._times),
            )
            return {"load": astuple(load), "newest": dict(zip(self._times, max_micros))}

        self._folders.publish(f"load={load}", df.to(self._schema), note=build_metadata)
        return self.read_loads([load])

    def newest(self, time: str, without: Load | None = None) -> dict[Load, int]:
        """Return the max ``time`` in epoch microseconds for each non-empty load except ``without``, in load order."""
        self._notes = {
            name: self._notes.get(name) or self._folders.note(name)
            for name in self._folders.names()
        }
        max_micros = {
            Load(*metadata["load"]): metadata["newest"][time]
            for metadata in self._notes.values()
        }
        return {
            load: micros
            for load, micros in max_micros.items()
            if micros > MIN_TIMESTAMP_MICROS and load != without
        }

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the rows of the given loads."""
        paths = [self._folders.path_of(f"load={load}") for load in loads]
        return (
            self._read(*paths) if paths else empty_dataframe(self._spark, self._schema)
        )

    def keep_only(self, loads: Sequence[Load]) -> None:
        """Delete all loads appended by this instance except ``loads``."""
        self._folders.retire_all_but([f"load={load}" for load in loads])


class _TableSnapshot(NamedTuple):
    """Table metadata as of the latest ``version``.

    ``parts`` maps each partition's folder name to the versions containing its rows. Readers that started before the
    last rewrite, version ``base``, may still need ``previous_parts``; the rewrite before that was ``previous_base``.
    ``loads`` maps each writer to its last committed load number.
    """

    version: int
    base: int
    previous_base: int
    parts: dict[str, list[int]]
    previous_parts: dict[str, list[int]]
    loads: dict[str, int]

    def holds(self, load: Load) -> bool:
        return self.loads.get(load.writer, -1) >= load.number

    def scattered(self) -> list[str]:
        """Return the partitions that span multiple versions and need merging."""
        return [part for part, versions in self.parts.items() if len(versions) > 1]

    def followed_by(
        self,
        load: Load | None,
        written_parts: Sequence[str],
        rewritten: Sequence[str] | None,
    ) -> _TableSnapshot:
        version = self.version + 1
        loads = {**self.loads, load.writer: load.number} if load else self.loads
        parts = {
            part: self.parts[part] for part in self.parts.keys() - set(rewritten or ())
        }
        parts |= {part: [*parts.get(part, ()), version] for part in written_parts}
        if rewritten is None:
            return self._replace(version=version, parts=parts, loads=loads)
        return _TableSnapshot(version, version, self.base, parts, self.parts, loads)


def _version_path(version: int, part: str = "") -> str:
    return f"version={version:012d}/{part}".rstrip("/")


class KeyedTable:
    """A merge-on-read table with one row per key that supports concurrent upserts.

    An upsert writes only its own rows as the next version, and reads merge the versions by key. Every
    ``compact_after`` versions, partitions that span multiple versions are compacted. Other partitions are neither
    rewritten nor merged on read. Writers use optimistic concurrency: on a version conflict one of them retries,
    so no write is lost and readers only see complete versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._partition_by = list(partition_by)
        self._compact_after = compact_after
        self._folders = FolderManager(spark, path)

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self._folders.path!r})"

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest version."""
        value_cols = [name for name in self._schema.names if name not in self._keys]
        latest_df = versions_df.groupBy(*self._keys).agg(
            max_by(struct(*value_cols), "version").alias("_row")
        )
        return latest_df.select(*self._keys, "_row.*")

    def _worth_keeping(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction."""
        return df

    def _head(self) -> _TableSnapshot:
        names = self._folders.names()
        return (
            _TableSnapshot(**self._folders.note(names[-1]))
            if names
            else _TableSnapshot(0, 1, 1, {}, {}, {})
        )

    def _scan(self, snapshot: _TableSnapshot, parts: Sequence[str]) -> DataFrame:
        paths = [
            self._folders.path_of(_version_path(version, part))
            for part in parts
            for version in snapshot.parts[part]
        ]
        versioned_schema = StructType(list(self._schema)).add("version", "long")
        return (
            self._spark.read.schema(versioned_schema)
            .option("basePath", self._folders.path)
            .parquet(*paths)
        )

    def _publish(
        self,
        df: DataFrame,
        snapshot: _TableSnapshot,
        load: Load | None,
        rewritten: Sequence[str] | None = None,
    ) -> bool:
        def build_metadata(staging_name: str) -> dict:
            written_parts = (
                self._folders.names(staging_name) if self._partition_by else [""]
            )
            return snapshot.followed_by(load, written_parts, rewritten)._asdict()

        published = self._folders.publish(
            _version_path(snapshot.version + 1),
            df.to(self._schema),
            self._partition_by,
            build_metadata,
        )
        if published and rewritten is not None:
            for name in self._obsolete():
                self._folders.retire(name)
        return published

    def _obsolete(self) -> Iterator[str]:
        snapshot = self._head()
        part_versions = [*snapshot.parts.items(), *snapshot.previous_parts.items()]
        referenced_paths = {
            _version_path(version, subfolder)
            for part, versions in part_versions
            for version in versions
            for subfolder in (part, "")
        }
        for name in self._folders.names():
            if (
                name < _version_path(snapshot.previous_base)
                and name not in referenced_paths
            ):
                yield name
            elif name < _version_path(snapshot.previous_base) and self._partition_by:
                yield from {
                    f"{name}/{part}" for part in self._folders.names(name)
                } - referenced_paths

    def obsolete_paths(self) -> list[str]:
        """List the folders that readers no longer need. Those written by an earlier run must be deleted manually."""
        return sorted(map(self._folders.path_of, self._obsolete()))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later upserts don't change the returned DataFrame."""
        snapshot = self._head()
        df = empty_dataframe(self._spark, self._schema)
        if single_version_parts := sorted(snapshot.parts.keys() - snapshot.scattered()):
            df = self._scan(snapshot, single_version_parts).select(*self._schema.names)
        if snapshot.scattered():
            df = (
                self._merge(self._scan(snapshot, snapshot.scattered()))
                .select(*self._schema.names)
                .union(df)
            )
        return df

    def is_new(self) -> bool:
        """Return whether the table has no commits yet, not even an empty load."""
        return not self._head().version

    def next_load(self, writer: str) -> Load:
        """Return the next load for ``writer``, numbered from 1."""
        return Load(writer, self._head().loads.get(writer, 0) + 1)

    def upsert(self, df: DataFrame, load: Load) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        while not (snapshot := self._head()).holds(load):
            self._publish(df, snapshot, load)
        if snapshot.version - snapshot.base >= self._compact_after:
            self.compact()

    def replace(self, df: DataFrame, load: Load) -> None:
        """Overwrite the entire table with ``df``."""
        while not (snapshot := self._head()).holds(load):
            self._publish(df, snapshot, load, rewritten=list(snapshot.parts))

    def compact(self) -> bool:
        """Compact each partition into one version. If another writer commits first, do nothing and return False."""
        snapshot = self._head()
        parts = snapshot.scattered() if self._partition_by else list(snapshot.parts)
        merged_df = (
            self._merge(self._scan(snapshot, parts))
            if parts
            else empty_dataframe(self._spark, self._schema)
        )
        return self._publish(
            self._worth_keeping(merged_df), snapshot, None, rewritten=parts
        )


class DailyTable(KeyedTable):
    """A keyed table partitioned by the UTC date of the key column ``time``, to avoid rewriting past days."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, day date", [*keys, "day"], partition_by=["day"]
        )
        self._time = time

    def upsert(self, df: DataFrame, load: Load) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        super().upsert(df.withColumn("day", utc_date(self._time)), load)

    def read(self) -> DataFrame:
        """Read the current snapshot without the partition column."""
        return super().read().drop("day")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst recognizes as empty and can prune from unions and joins."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )
