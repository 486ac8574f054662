"""Botnet detection: find IPs with identical request patterns and the connected components that they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    sha2,
    shiftleft,
    size,
    sort_array,
    unix_seconds,
    xxhash64,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time
from clickguard.operators.graph import connected_components, find_nearest_sources
from clickguard.operators.skew import join_lookup, with_group_totals
from clickguard.storage.workspace import materialize

# Shorter request patterns can match by chance.
MIN_SCRIPT_SIZE = 3


def find_lockstep_groups(
    events: DataFrame, min_script_size: int = MIN_SCRIPT_SIZE
) -> DataFrame:
    """Return one row per minute and IP whose request pattern matches that of another IP.

    A request pattern (``script``) is the set of (second, category) pairs within the minute. Matches are found by
    grouping on its SHA-256, which avoids pairwise comparison of IPs. The ``leader`` is the group's minimum ``ip``.
    """
    request_key = (
        shiftleft(col("category_id").cast("long"), 6)
        + unix_seconds("event_time") % SECONDS_PER_MINUTE
    )
    patterns_df = (
        events.groupBy(
            floor_time("event_time", SECONDS_PER_MINUTE).alias("minute_start"), "ip"
        )
        .agg(sort_array(collect_set(request_key)).alias("script"))
        .withColumn("script_size", size("script").cast("long"))
        .filter(col("script_size") >= min_script_size)
        .withColumn("script", sha2(col("script").cast("string"), 256))
    )
    # Nearly all patterns are unique. Counting 64-bit hashes filters them out before any IP or digest is shuffled.
    hashed_df = materialize(
        patterns_df.withColumn("hash", xxhash64("minute_start", "script")), "scripts"
    )
    duplicate_hashes_df = (
        hashed_df.groupBy("hash").count().filter("count > 1").drop("count")
    )
    groups_df = with_group_totals(
        join_lookup(hashed_df, duplicate_hashes_df, ["hash"], spread_by=["ip"]),
        ["minute_start", "script"],
        F.min("ip").alias("leader"),
        count("*").alias("group_size"),
        spread_by=["ip"],
        having=col("group_size") > 1,
    )
    return groups_df.select("minute_start", "ip", "leader", "group_size", "script_size")


def find_botnets(groups: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each linked IP with its ``botnet`` ID (the minimum ``ip``) and counts of total and ever-blocked members."""
    components_df = connected_components(
        groups.select(col("ip").alias("node"), col("leader").alias("other"))
    )
    blocked_ips_df = writes.select("ip").distinct().withColumn("blocked", lit(True))
    botnets_df = with_group_totals(
        components_df.toDF("ip", "botnet").join(blocked_ips_df, "ip", "left"),
        ["botnet"],
        count("*").alias("members"),
        count("blocked").alias("blocked_members"),
        spread_by=["ip"],
    )
    return botnets_df.select("ip", "botnet", "members", "blocked_members")


def find_unblocked_members(groups: DataFrame, writes: DataFrame) -> DataFrame:
    """Return IPs that were never blocked but are connected to a blocked IP, with the hop count to the nearest one."""
    group_key = concat_ws(" ", unix_seconds("minute_start"), "leader")
    members_df = groups.select(col("ip").alias("node"), group_key.alias("group"))
    reachable_df = find_nearest_sources(
        members_df, writes.select(col("ip").alias("node"))
    )
    return reachable_df.filter("hops > 0").select(
        col("node").alias("ip"), "hops", col("source").alias("nearest_known")
    )
