"""Reports on traffic and on coordinated activity across IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clickguard.jobs import botnets, summaries, traffic
from clickguard.sources.tables import read_events, read_table
from clickguard.storage.workspace import save, work_folder


def volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inbound volume per minute with the design throughput of 200,000 events per minute."""
    return traffic.compute_inbound_volume(read_table(spark, data_dir, "messages"))


def top_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by event count in each sliding window."""
    return traffic.find_top_addresses(read_events(spark, data_dir))


def bot_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot clicks and views per partner and category, with subtotals."""
    return traffic.compute_bot_share(read_events(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between categories, separately for flagged and unflagged IPs."""
    return traffic.count_transitions_by_verdict(read_events(spark, data_dir))


def lockstep_ip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of IPs that request the same categories in the same seconds of a minute."""
    return botnets.find_lockstep_groups(read_events(spark, data_dir))


def botnet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lockstep IPs into botnets (connected components) and count the members that were ever blocked."""
    return botnets.find_botnets(
        lockstep_ip_groups(spark, data_dir), read_table(spark, data_dir, "block_writes")
    )


def hops_to_blocked_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unblocked IPs connected to a blocked IP in the lockstep graph, with their hop distance."""
    return botnets.find_unblocked_members(
        lockstep_ip_groups(spark, data_dir), read_table(spark, data_dir, "block_writes")
    )


def approx_distinct_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs in each sliding window from stored per-minute sketches."""
    sketches = save(
        summaries.build_minute_sketches(read_events(spark, data_dir)),
        work_folder(spark, "sketches"),
    )
    return summaries.estimate_active_addresses(sketches)


def approx_rule_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the three rule metrics, to compare the thresholds with real traffic."""
    return summaries.compute_metric_quantiles(
        read_events(spark, data_dir), (500, 900, 990, 999)
    )


def approx_known_bot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source IP against a stored Bloom filter of all IPs that were ever blocked."""
    path = work_folder(spark, "bloom_filter")
    summaries.write_bloom_filter(read_table(spark, data_dir, "block_writes"), path)
    messages_by_ip = (
        read_table(spark, data_dir, "messages")
        .filter(col("ip").isNotNull())
        .groupBy("ip")
    )
    return summaries.with_bloom_membership(
        messages_by_ip.agg(count("*").alias("n_messages")), path
    )
