"""Per-address behavioural features for analysis and modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    concat,
    lag,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    unix_seconds,
    when,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_to
from clickguard.functions.totals import bit_mask
from clickguard.jobs.traffic import VISIT_GAP_SECONDS
from clickguard.operators.activity import sum_aggs

_ADDITIVE_COLUMNS = ("events", "clicks", "active_minutes")
_VOLUME_FEATURES = (
    "events",
    "click_share",
    "n_categories",
    "active_minutes",
    "peak_minute",
)


def _minutes(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per address and minute, with a bitmask of the seconds that have events."""
    epoch_seconds = unix_seconds("event_time")
    minute_stats = events.groupBy(
        "ip", floor_to(epoch_seconds, SECONDS_PER_MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("events"),
        *sum_aggs("clicks"),
        bit_or(bit_mask(epoch_seconds % SECONDS_PER_MINUTE)).alias("busy"),
        F.min(epoch_seconds).alias("first"),
        F.max(epoch_seconds).alias("last"),
    )
    return minute_stats.withColumns(
        {"active_minutes": lit(1), "peak_minute": col("events")}
    )


def _totals() -> list[Column]:
    return [*sum_aggs(*_ADDITIVE_COLUMNS), F.max("peak_minute").alias("peak_minute")]


def _with_diversity_features(totals: DataFrame, events: DataFrame) -> DataFrame:
    """Add click share, distinct category count and category entropy to each address's totals."""
    count = col("count")
    total = F.sum("count")
    n_categories = F.count("*")
    entropy = when(n_categories == 1, 0.0).otherwise(
        log2(total) - F.sum(count * log2(count)) / total
    )
    category_stats = (
        events.groupBy("ip", "category_id")
        .count()
        .groupBy("ip")
        .agg(n_categories.alias("n_categories"), entropy.alias("category_entropy"))
    )
    return totals.withColumn("click_share", col("clicks") / col("events")).join(
        category_stats, "ip"
    )


def build_volume_profiles(events: DataFrame) -> DataFrame:
    """Build volume, event rate and category diversity features for each address."""
    totals = _minutes(events).groupBy("ip").agg(*_totals())
    return _with_diversity_features(totals, events).select(
        "ip", *_VOLUME_FEATURES, "category_entropy"
    )


def _build_gap_histogram(minute_stats: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build a per-address histogram of inter-event times: ``gap`` in whole seconds and its frequency, ``weight``.

    Each minute's totals are attached to the gap preceding it. If that gap isn't within a visit, gap and weight are null.
    """

    def make_entry(gap: Column, weight: Column) -> Column:
        return struct(
            gap.cast("long").alias("gap"), weight.cast("long").alias("weight")
        )

    preceding_gap = col("first") - lag("last").over(
        Window.partitionBy("ip").orderBy("minute")
    )
    zero_gap_entry = make_entry(lit(0), col("events") - bit_count("busy"))
    # In the bitmask's binary string, each gap between active seconds is the length of a 1 plus the zeros after it.
    bit_runs = regexp_extract_all(F.bin("busy"), lit("10*(?=1)"), 0)
    intra_minute_entries = transform(
        bit_runs, lambda bits: make_entry(length(bits), lit(1))
    )
    entries = concat(
        array(make_entry(col("pause"), lit(1)), zero_gap_entry), intra_minute_entries
    )
    in_visit = (col("entry.weight") > 0) & (col("entry.gap") <= max_gap_seconds)
    return (
        minute_stats.withColumn("pause", preceding_gap)
        .select("*", posexplode(entries).alias("place", "entry"))
        .withColumns(
            {name: when(in_visit, col("entry")[name]) for name in ("gap", "weight")}
        )
        .withColumns(
            {name: when(col("place") == 0, col(name)) for name in _ADDITIVE_COLUMNS}
        )
        .groupBy("ip", "gap")
        .agg(*sum_aggs("weight"), *_totals())
    )


def build_behaviour_profiles(
    events: DataFrame, max_gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Build the features of ``build_volume_profiles`` plus the median and standard deviation of within-visit gaps.

    Bots have more regular timing than people. Both statistics are exact, come from a histogram with at most one row
    per second up to ``max_gap_seconds``, and are null for an address without gaps.
    """
    gap = col("gap")
    weight = col("weight")
    ip_window = Window.partitionBy("ip")
    histogram = _build_gap_histogram(_minutes(events), max_gap_seconds).withColumns(
        {
            "past_half": 2 * F.sum(weight).over(ip_window.orderBy(gap))
            >= F.sum(weight).over(ip_window),
            "deviation": gap
            - F.sum(gap * weight).over(ip_window) / F.sum(weight).over(ip_window),
        }
    )
    address_stats = histogram.groupBy("ip").agg(
        *_totals(),
        F.min(when(col("past_half"), gap)).alias("median_gap"),
        sqrt(F.sum(weight * col("deviation") ** 2) / F.sum(weight)).alias("gap_stddev"),
    )
    return _with_diversity_features(address_stats, events).select(
        "ip", *_VOLUME_FEATURES, "median_gap", "gap_stddev", "category_entropy"
    )
