"""Incrementally maintained tables that accept arbitrarily late events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from clickguard.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_time,
    floor_to,
    utc_date,
    utc_hour,
)
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.operators.activity import (
    combine_panes,
    count_aggs,
    explode_windows,
    max_aggs,
    merge_count_aggs,
    explode_categories,
    window_runs,
    with_category_count,
    with_pane,
)
from clickguard.storage.folders import FolderManager
from clickguard.storage.tables import KeyedTable, Load, empty_dataframe
from clickguard.storage.workspace import materialize


def _collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date]:
    """Collect a load's distinct dates as literals for partition pruning. There are at most 47,482 before 2100."""
    return [row.day for row in df.select(date_col.alias("day")).distinct().collect()]


def split_loads_at(df: DataFrame, cutoff: datetime) -> list[tuple[int, DataFrame]]:
    """Split rows by arrival time into load 1 (before ``cutoff``) and load 2 (at or after it)."""
    before_cutoff = col("arrived_at") < lit(cutoff)
    return [(1, df.filter(before_cutoff)), (2, df.filter(~before_cutoff))]


def filter_valid_partials(partials: DataFrame) -> DataFrame:
    """Flatten ``wind`` into ``window_start`` and ``window_end``, and drop partial counts with a null IP or bound."""
    flattened = partials.withColumns(
        {"window_start": col("wind.win_start"), "window_end": col("wind.win_end")}
    )
    return flattened.filter(
        "ip IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL"
    ).drop("wind")


def merge_partials(partials: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Merge partial counts into one total per IP and window, using map-side aggregation.

    ``last_event`` is null (unknown) if any partial has a null event time.
    """
    last_event = when(bool_and(col("event_time").isNotNull()), F.max("event_time"))
    totals = (
        explode_categories(filter_valid_partials(partials))
        .groupBy("ip", "window_start", "window_end")
        .agg(
            count_if("leading").alias("partials"),
            *count_aggs(),
            last_event.alias("last_event"),
        )
        .withColumn("categories", sort_array("categories"))
    )
    return (
        with_category_count(totals)
        .withColumn("flagged", rules.broken)
        .drop("n_categories")
    )


class MinuteTable(KeyedTable):
    """Pre-aggregated counts per IP and event-time minute, which roll up into windows of any length.

    Counts are additive, so the cost of a load is independent of table size. Each row also stores its
    ``day`` (the partition column) and the last ``load`` that updated it.
    """

    COLUMNS = ("ip", "minute_start", "clicks", "views", "categories", "last_event")
    _SCHEMA = (
        "ip string, minute_start timestamp, clicks bigint, views bigint, categories array<int>, "
        "last_event timestamp, load bigint, day date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            self._SCHEMA,
            ["minute_start", "ip", "day"],
            partition_by=["day"],
        )

    def _merge(self, versions: DataFrame) -> DataFrame:
        minutes = versions.groupBy(*self._keys).agg(
            *merge_count_aggs(), *max_aggs("last_event", "load")
        )
        return minutes.withColumn("categories", sort_array("categories"))

    def add(self, events: DataFrame, load_number: int) -> None:
        """Upsert a load's per-minute counts. Load numbers must increase, and each load is applied only once."""
        minute = floor_time("event_time", SECONDS_PER_MINUTE).alias("minute_start")
        minutes = events.groupBy(minute, "ip").agg(
            *count_aggs(), F.max("event_time").alias("last_event")
        )
        derived_cols = {
            "categories": sort_array("categories"),
            "load": lit(load_number),
            "day": utc_date("minute_start"),
        }
        self.upsert(minutes.withColumns(derived_cols), Load("events", load_number))

    def windows(self, window_minutes: int = 10) -> DataFrame:
        """Roll up the stored minutes into sliding windows. The result matches aggregating the raw events."""
        grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
        return combine_panes(
            with_pane(self.read(), grid, "minute_start"), grid, latest=["last_event"]
        )


class DetectionTable:
    """Incrementally maintained flagged windows, equivalent to a full recompute over all events loaded so far."""

    COLUMNS = ("ip", "window_start", "clicks", "views", "n_categories")
    _SCHEMA = (
        "ip string, window_start timestamp, clicks bigint, views bigint, n_categories bigint, "
        "change string, load bigint, day date"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int = 10,
        rules: Rules = Rules(),
    ) -> None:
        self._grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
        self._rules = rules
        self._keys = ["window_start", "ip", "day"]
        self._minutes = MinuteTable(spark, f"{path}/minutes")
        self._table = KeyedTable(
            spark, f"{path}/windows", self._SCHEMA, self._keys, partition_by=["day"]
        )

    def add(self, events: DataFrame, load_number: int) -> None:
        """Re-evaluate the windows affected by a load, and insert, update or soft-delete them.

        To recover from an interrupted load, rerun it before starting the next one.
        """
        self._minutes.add(events, load_number)
        minutes = self._minutes.read()
        existing_flags = self._table.read().filter("change <> 'delete'")
        # The first load affects every stored minute, so there is nothing to prune.
        if not self._table.is_new():
            affected_hours = materialize(self._hours_in_reach(events), "hours")
            partition_filter = col("day").isin(
                _collect_distinct_dates(affected_hours, utc_date("hour"))
            )
            minutes_with_hour = minutes.filter(partition_filter).withColumn(
                "hour", floor_time("minute_start", SECONDS_PER_HOUR)
            )
            minutes = minutes_with_hour.join(
                affected_hours, ["hour", "ip"], "left_semi"
            )
            existing_flags = existing_flags.filter(partition_filter)
        affected_windows = self._touched_windows(minutes, load_number)
        joined = affected_windows.join(
            existing_flags.select(*self._keys, lit(True).alias("listed")),
            self._keys,
            "left",
        )
        is_flagged = self._rules.broken
        was_flagged = col("listed").isNotNull()
        change_type = (
            when(is_flagged & was_flagged, "update")
            .when(is_flagged, "insert")
            .when(was_flagged, "delete")
        )
        self._table.upsert(
            joined.withColumn("change", change_type).filter(is_flagged | was_flagged),
            Load("events", load_number),
        )

    def _hours_in_reach(self, events: DataFrame) -> DataFrame:
        """Return each IP and ``hour`` that shares a window with one of the events. Only these are recomputed."""
        second = unix_seconds("event_time")
        window_length = self._grid.length
        hour_starts = sequence(
            floor_to(second - window_length, SECONDS_PER_HOUR),
            floor_to(second + window_length, SECONDS_PER_HOUR),
            lit(SECONDS_PER_HOUR),
        )
        hours = events.select("ip", explode(hour_starts).alias("start")).distinct()
        return hours.select("ip", timestamp_seconds("start").alias("hour"))

    def _touched_windows(self, minutes: DataFrame, load_number: int) -> DataFrame:
        """Return the windows with events from this load that are flagged now or may have been flagged before."""
        in_current_load = (col("load") == load_number).cast("long")
        cells = explode_categories(minutes).withColumns(
            {"event_time": col("last_event"), "fresh": in_current_load}
        )
        runs = window_runs(cells, self._grid, counts=("clicks", "views", "fresh"))
        windows = explode_windows(
            runs.filter((col("fresh") > 0) & self._rules.breakable), self._grid
        )
        return windows.withColumns(
            {"load": lit(load_number), "day": utc_date("window_start")}
        )

    def read(self) -> DataFrame:
        """Return the currently flagged windows."""
        return self._table.read().filter("change <> 'delete'").select(*self.COLUMNS)

    def changes_since(self, load_number: int) -> DataFrame:
        """Return the latest change for each window modified after ``load_number``."""
        changes = self._table.read().filter(col("load") > load_number)
        return changes.select(
            "ip", "window_start", "change", "clicks", "views", "n_categories"
        )


class EventArchive:
    """Plain Parquet archive of decoded events, partitioned by UTC event date and hour.

    Each topic position (partition and offset) is stored once.
    """

    _SCHEMA = (
        "partition_id bigint, record_offset bigint, arrived_at timestamp, event_time timestamp, category_id int, "
        "ip string, clicks bigint, views bigint, load bigint, event_date date, event_hour int"
    )
    _HOUR = ("event_date", "event_hour")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(self._SCHEMA)
        self._folders = FolderManager(spark, path)

    def add(self, events: DataFrame, load_number: int) -> None:
        """Append events whose topic position isn't archived yet, so repeated, overlapping or partial loads are safe."""
        incoming = events.withColumns(
            {
                "load": lit(load_number),
                "event_date": utc_date("event_time"),
                "event_hour": utc_hour("event_time"),
            }
        ).to(self._schema)
        if self._folders.names():
            incoming = materialize(incoming, "load")
            existing = self.read().filter(
                col("event_date").isin(
                    _collect_distinct_dates(incoming, col("event_date"))
                )
            )
            incoming = incoming.join(
                existing, ["partition_id", "record_offset"], "left_anti"
            )
        # Rebalance to avoid small files while still splitting a skewed hour across tasks.
        incoming.hint("rebalance", *self._HOUR).write.mode("append").partitionBy(
            *self._HOUR
        ).parquet(self._folders.path)

    def read(self) -> DataFrame:
        """Return all archived events. Filters on ``event_date`` and ``event_hour`` prune partitions."""
        if not self._folders.names():
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folders.path)
