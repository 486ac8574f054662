"""Compact summaries that avoid rescanning events: HyperLogLog sketches, quantiles and Bloom filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import click_ratio, event_count
from clickguard.functions.totals import bit_mask
from clickguard.operators.activity import (
    explode_windows,
    sum_aggs,
    window_runs,
    with_pane,
)
from clickguard.operators.ordered import exact_quantiles
from clickguard.storage.workspace import materialize

# 2**13 HyperLogLog registers: at most 8 KiB per sketch and a standard error of about 1.2%.
SKETCH_PRECISION = 13

# Each IP sets six bits in one 64-bit word. At three IPs per word, the false positive rate is about 0.15%.
BITS_PER_ADDRESS = 6
ADDRESSES_PER_WORD = 3


def build_minute_sketches(events: DataFrame) -> DataFrame:
    """Build an ``events`` count and a mergeable HyperLogLog ``sketch`` of IPs for each event-time minute."""
    # Hash the IP first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ip"), SKETCH_PRECISION)
    minutes = events.groupBy(
        floor_time("event_time", SECONDS_PER_MINUTE).alias("minute_start")
    )
    return minutes.agg(count("*").alias("events"), sketch.alias("sketch"))


def estimate_active_addresses(
    sketches: DataFrame, window_minutes: int = 10
) -> DataFrame:
    """Merge ``build_minute_sketches`` output into exact event and approximate distinct IP counts per sliding window."""
    grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
    windows = explode_windows(with_pane(sketches, grid, "minute_start"), grid).groupBy(
        "window_start"
    )
    return windows.agg(
        *sum_aggs("events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ips"),
    )


def compute_metric_quantiles(
    events: DataFrame, per_milles: Sequence[int], grid: SlidingGrid = SlidingGrid()
) -> DataFrame:
    """Compute quantiles of the three rule metrics across all IPs and windows.

    The metrics are small integers, so an exact histogram is as compact as a quantile sketch.
    """
    metrics = {
        "events": event_count(),
        "ratio": click_ratio(),
        "categories": col("n_categories"),
    }
    histogram = (
        window_runs(events, grid)
        .withColumns(metrics)
        .unpivot("windows", list(metrics), "metric", "value")
        .groupBy("metric", "value")
        .agg(F.sum("windows").alias("weight"))
    )
    quantiles = exact_quantiles(
        materialize(histogram, "measures"), ["metric"], per_milles, bucket_width=100_000
    )
    return quantiles.withColumnsRenamed({"value": "estimate", "total": "n_windows"})


def _bloom_word_index(n_words: Column) -> Column:
    return pmod(xxhash64("ip"), n_words)


def _bloom_bit_mask() -> Column:
    ip_hash = xxhash64(lit("bits"), "ip")
    masks = (
        bit_mask(shiftrightunsigned(ip_hash, 6 * i).bitwiseAND(63))
        for i in range(BITS_PER_ADDRESS)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def write_bloom_filter(addresses: DataFrame, path: str) -> None:
    """Write a Bloom filter of the ``ip`` column, using under 3 bytes per distinct IP.

    This is a blocked Bloom filter: all bits for an IP fall in one word (Putze et al., "Cache-, Hash- and
    Space-Efficient Bloom Filters", 2007). It is thus a plain table, built by an aggregation and probed by a join.
    """
    distinct_ips = addresses.select("ip").distinct()
    n_words = lit(distinct_ips.count() // ADDRESSES_PER_WORD + 1).cast("long")
    words = distinct_ips.groupBy(_bloom_word_index(n_words).alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    # Word -1 is a header that stores the filter's length. Sorted word indexes compress well with delta encoding.
    header = addresses.sparkSession.range(-1, 0, numPartitions=1).select("id", n_words)
    parquet_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    }
    words.union(header).orderBy("word").write.options(**parquet_options).parquet(path)


def with_bloom_membership(addresses: DataFrame, path: str) -> DataFrame:
    """Probe the stored Bloom filter to add ``maybe_listed`` to rows with distinct ``ip``, with no false negatives."""
    words = addresses.sparkSession.read.schema("word bigint, bits bigint").parquet(path)
    n_words = words.filter("word = -1").select("bits").scalar()
    probed = addresses.withColumn("word", _bloom_word_index(n_words)).join(
        words, "word", "left"
    )
    mask = _bloom_bit_mask()
    return probed.select(
        *addresses.columns,
        col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_listed"),
    )
