"""Block list maintenance, and reports on blocked IPs and traffic derived from its write log.

A write blocks its IP from ``date_create`` (inclusive) until one TTL later (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from clickguard.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    floor_time,
    micros_between,
    add_seconds,
    seconds_between,
)
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.functions.totals import sum_if, aggregate_per_candidate
from clickguard.jobs.detection import find_flagged_runs
from clickguard.operators.activity import explode_windows, sum_aggs
from clickguard.operators.ordered import with_running
from clickguard.operators.skew import join_lookup
from clickguard.operators.spans import merge_spans, to_spans
from clickguard.settings import LATENESS_SECONDS
from clickguard.storage.block_list import (
    MINUTE_SOURCE,
    TTL_SECONDS,
    WINDOW_SOURCE,
    WRITE_COLUMNS,
    BlockList,
    latest_entries,
)
from clickguard.storage.tables import Load
from clickguard.storage.workspace import materialize


def _epoch_minute(time_col: str) -> Column:
    return floor_div(unix_seconds(time_col), SECONDS_PER_MINUTE)


def upsert_block_list(
    block_list: BlockList, writes: DataFrame, load: Load, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Upsert ``writes`` and return every entry with its ``change``: inserted, updated or unchanged."""
    entry = struct("date_create", "source_stream")
    before_df = block_list.read().select("ip", entry.alias("before"))
    block_list.register(writes, load, ttl_seconds)
    change_type = when(col("before").isNull(), "inserted").when(
        col("before") == entry, "unchanged"
    )
    after_df = block_list.read().join(before_df, "ip", "left")
    return after_df.select(
        *WRITE_COLUMNS, change_type.otherwise("updated").alias("change")
    )


def purge(
    writes: DataFrame, now: Column, target: BlockList, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Copy the entries that are unexpired at ``now`` to the new block list ``target`` and return each IP's status.

    The source is only read and the target is written atomically, so an interrupted purge loses no data.
    """
    target.upsert(
        latest_entries(writes, ttl_seconds).filter(col("expires_at") > now),
        Load("purge"),
    )
    before_df = writes.groupBy("ip").agg(
        add_seconds(F.max("date_create"), ttl_seconds).alias("expires_at"),
        count("*").alias("rows"),
    )
    is_retained = col("kept").isNotNull()
    return before_df.join(
        target.read().select("ip", lit(True).alias("kept")), "ip", "left"
    ).select(
        "ip",
        "expires_at",
        when(is_retained, "kept").otherwise("released").alias("status"),
        (col("rows") - is_retained.cast("long")).alias("rows_removed"),
    )


def periods(writes: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Return each IP's continuous block periods. A write exactly at expiry extends the current period."""
    deduplicated_df = writes.select(*WRITE_COLUMNS).distinct()
    spans_df = to_spans(
        deduplicated_df, ["ip"], "date_create", ttl_seconds, count("*").alias("writes")
    )
    expiry = add_seconds("span_end", ttl_seconds)
    previous_expiry = lag(expiry).over(Window.partitionBy("ip").orderBy("session"))
    return merge_spans(spans_df, ["ip"], ttl_seconds, *sum_aggs("writes")).select(
        "ip",
        col("session").alias("period_no"),
        col("span_start").alias("blocked_from"),
        expiry.alias("blocked_until"),
        "writes",
        seconds_between(previous_expiry, "span_start").alias("free_seconds_before"),
    )


def compute_size_timeline(
    writes: DataFrame, ttl_minutes: int = TTL_SECONDS // SECONDS_PER_MINUTE
) -> DataFrame:
    """Count the IPs blocked at each minute boundary, and those added and released since the previous minute."""
    first_minute = -floor_div(
        -unix_micros("date_create"), SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )
    starts_df = writes.select("ip", first_minute.alias("start")).distinct()
    start = col("start")
    minute = col("minute")
    ip_window = Window.partitionBy("ip").orderBy("start")
    # Each interval ends just before the IP's next start or at its release minute, whichever comes first.
    ip_minutes_df = starts_df.select(
        start,
        coalesce(lag(start).over(ip_window) + ttl_minutes < start, lit(True)).alias(
            "was_free"
        ),
        least(lead(start).over(ip_window) - 1, start + ttl_minutes).alias("end"),
    ).withColumn("minute", explode(sequence("start", "end")))
    return ip_minutes_df.groupBy(
        timestamp_seconds(minute * SECONDS_PER_MINUTE).alias("minute_start")
    ).agg(
        count_if(minute < start + ttl_minutes).alias("blocked_ips"),
        count_if((minute == start) & col("was_free")).alias("added"),
        count_if(minute == start + ttl_minutes).alias("released"),
    )


def _with_latest_write(messages: DataFrame, writes: DataFrame) -> DataFrame:
    """Add ``_write``, the IP's latest write at or before ``arrived_at``, using an as-of join.

    Messages and writes are unioned and sorted, so a message is never paired with more than one write.
    """
    deduplicated_df = writes.groupBy("ip", "date_create").agg(
        F.max("source_stream").alias("source_stream")
    )
    entries_df = deduplicated_df.select(
        "ip", struct("date_create", "source_stream").alias("_write")
    )
    # On equal timestamps, the write sorts before the messages.
    sort_keys = [
        unix_micros(coalesce("arrived_at", "_write.date_create")),
        col("_write").isNull().cast("int"),
        coalesce("msg_id", lit(0)),
    ]
    combined_df = messages.unionByName(entries_df, allowMissingColumns=True)
    return with_running(
        combined_df, "_write", F.max, "_write", keys=["ip"], order=sort_keys
    ).filter("arrived_at IS NOT NULL")


def with_block_details(
    messages: DataFrame, writes: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Add the ``blocked`` flag as of each message's arrival time, and the write that blocked it.

    ``with_blocked_flag`` identifies the blocked messages, and only those are sorted to find their write.
    """
    annotated_df = with_blocked_flag(messages, writes, ttl_seconds)
    matched_df = _with_latest_write(
        materialize(annotated_df.filter("blocked"), "blocked"), writes
    )
    blocked_df = matched_df.select(
        *messages.columns, lit(True).alias("blocked"), "_write.*"
    )
    return blocked_df.unionByName(
        annotated_df.filter("NOT blocked"), allowMissingColumns=True
    )


def with_blocked_flag(
    messages: DataFrame, writes: DataFrame, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Add only the ``blocked`` flag. This needs no sort, and no shuffle if the block list is small.

    Within a TTL-sized time bucket, an IP is blocked until the previous bucket's last write expires and again
    from the current bucket's first write. Two timestamps per bucket are therefore enough for any number of writes.
    """
    bounds = {
        "_from": col("span_start"),
        "_until": add_seconds("span_end", ttl_seconds),
    }
    bucket_bounds_df = (
        to_spans(writes, ["ip"], "date_create", ttl_seconds)
        .withColumns(bounds)
        .unpivot("ip", list(bounds), "bound", "instant")
        .groupBy("ip", floor_time("instant", ttl_seconds).alias("_cell"))
        .agg(
            *[
                F.max(when(col("bound") == bound, col("instant"))).alias(bound)
                for bound in bounds
            ]
        )
    )
    arrived_at = col("arrived_at")
    bucketed_df = messages.withColumn("_cell", floor_time(arrived_at, ttl_seconds))
    joined_df = join_lookup(
        bucketed_df, bucket_bounds_df, ["_cell", "ip"], spread_by=["msg_id"], how="left"
    )
    is_blocked = coalesce(
        (arrived_at < col("_until")) | (arrived_at >= col("_from")), lit(False)
    )
    return joined_df.select(*messages.columns, is_blocked.alias("blocked"))


def _sessionise_writes(
    writes: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Group writes into spans with no gap above ``gap_seconds``, adding the ``next_start`` for the same key."""
    next_start = lead("span_start").over(
        Window.partitionBy(*keys).orderBy("span_start")
    )
    return to_spans(writes, keys, "date_create", gap_seconds).withColumn(
        "next_start", next_start
    )


def _blocked_micros(ttl_seconds: int) -> Column:
    """Return the blocked duration of a ``_sessionise_writes`` span in microseconds, clipped at the next span's start."""
    return micros_between(
        "span_start", least(add_seconds("span_end", ttl_seconds), "next_start")
    )


def sweep_ttls(
    messages: DataFrame, writes: DataFrame, labels: DataFrame, ttls: Sequence[int]
) -> DataFrame:
    """For each candidate TTL, compute the blocked message counts (total, bot and human) and the total blocked time."""
    write_age_micros = micros_between("_write.date_create", "arrived_at")
    max_ttl_blocked_df = with_blocked_flag(
        messages.select("msg_id", "ip", "arrived_at"), writes, max(ttls)
    ).filter("blocked")
    ip_counts_df = (
        _with_latest_write(materialize(max_ttl_blocked_df, "blocked"), writes)
        .groupBy("ip")
        .agg(
            *[
                count_if(write_age_micros < ttl * MICROS_PER_SECOND).alias(
                    f"blocked_{ttl}"
                )
                for ttl in ttls
            ]
        )
        .join(labels, "ip", "left")
    )

    def build_traffic_aggs(ttl: int) -> list[Column]:
        conditions = {
            "blocked_messages": lit(True),
            "bot_messages": col("is_bot"),
            "people_messages": ~col("is_bot"),
        }
        return [
            sum_if(condition, f"blocked_{ttl}").alias(name)
            for name, condition in conditions.items()
        ]

    def build_duration_aggs(ttl: int) -> list[Column]:
        return [
            (sum_if(lit(True), _blocked_micros(ttl)) / MICROS_PER_SECOND).alias(
                "blocked_ip_seconds"
            )
        ]

    durations_df = aggregate_per_candidate(
        _sessionise_writes(writes, ["ip"], min(ttls)),
        "ttl_seconds",
        ttls,
        build_duration_aggs,
    )
    return aggregate_per_candidate(
        ip_counts_df, "ttl_seconds", ttls, build_traffic_aggs
    ).join(durations_df, "ttl_seconds")


def detector_agreement(flagged_by_window: Column, flagged_by_minute: Column) -> Column:
    """Return a label indicating which of the two detectors flagged an IP."""
    return (
        when(flagged_by_window & flagged_by_minute, "both")
        .when(flagged_by_window, "only_structured")
        .otherwise("only_dstream")
    )


def compare_detectors(writes: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """For each IP, compute the time blocked by both detectors or by only one, and the lead time between them."""
    scopes = {"window": WINDOW_SOURCE, "minute": MINUTE_SOURCE, "either": "either"}
    scoped_df = writes.filter(
        col("source_stream").isin(WINDOW_SOURCE, MINUTE_SOURCE)
    ).withColumn("scope", explode(array("source_stream", lit(scopes["either"]))))
    in_scope = {name: col("scope") == scope for name, scope in scopes.items()}
    totals_df = (
        _sessionise_writes(scoped_df, ["ip", "scope"], ttl_seconds)
        .groupBy("ip")
        .agg(
            *[
                sum_if(in_scope[name], _blocked_micros(ttl_seconds)).alias(name)
                for name in scopes
            ],
            *[
                F.min(when(in_scope[name], col("span_start"))).alias(f"{name}_first")
                for name in scopes
            ],
        )
    )
    window_micros, minute_micros, either_micros = map(col, scopes)
    return totals_df.select(
        "ip",
        detector_agreement(window_micros > 0, minute_micros > 0).alias("status"),
        ((window_micros + minute_micros - either_micros) / MICROS_PER_SECOND).alias(
            "both_seconds"
        ),
        ((either_micros - minute_micros) / MICROS_PER_SECOND).alias(
            "only_structured_seconds"
        ),
        ((either_micros - window_micros) / MICROS_PER_SECOND).alias(
            "only_dstream_seconds"
        ),
        seconds_between("window_first", "minute_first").alias("lead_seconds"),
    )


def audit_block_writes(
    events: DataFrame,
    writes: DataFrame,
    window_minutes: int = 10,
    grace_minutes: int = LATENESS_SECONDS // SECONDS_PER_MINUTE,
    rules: Rules = Rules(),
) -> DataFrame:
    """For each IP, count flagged windows with no matching write and writes with no matching flagged window.

    A write matches a window from the window's start until ``grace_minutes`` after its end. Both sides are
    pre-aggregated per minute, so matching is a short rolling sum instead of an all-pairs join.
    """
    grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
    flag_minutes_df = explode_windows(
        find_flagged_runs(events, grid, rules), grid
    ).select(
        "ip",
        _epoch_minute("window_start").alias("minute"),
        lit(1).alias("flags"),
        lit(0).alias("writes"),
    )
    write_minutes_df = (
        writes.select(*WRITE_COLUMNS)
        .distinct()
        .select("ip", _epoch_minute("date_create"), lit(0), lit(1))
    )
    max_lag_minutes = window_minutes + grace_minutes - 1
    ip_window = Window.partitionBy("ip").orderBy("minute")
    return (
        flag_minutes_df.union(write_minutes_df)
        .groupBy("ip", "minute")
        .agg(*sum_aggs("flags", "writes"))
        .withColumn(
            "writes_after",
            F.sum("writes").over(ip_window.rangeBetween(0, max_lag_minutes)),
        )
        .withColumn(
            "flags_before",
            F.sum("flags").over(ip_window.rangeBetween(-max_lag_minutes, 0)),
        )
        .groupBy("ip")
        .agg(
            F.sum("flags").alias("flagged_windows"),
            sum_if(col("writes_after") == 0, "flags").alias("missed_windows"),
            F.sum("writes").alias("writes"),
            sum_if(col("flags_before") == 0, "writes").alias("unfounded_writes"),
        )
    )
