"""Tests for the error bounds and size limits of approximate summaries."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql.functions import concat, expr, lit

from clickguard.jobs.summaries import (
    estimate_active_addresses,
    build_minute_sketches,
    with_bloom_membership,
    write_bloom_filter,
)
from clickguard.sources.tables import read_events, stream_events
from clickguard.streaming.traffic import HeavyHitters
from tests.support import MIDNIGHT, at, append_rows, collect_sorted_rows


def append_view_messages(folder, views):
    """Append a view message for each (IP, seconds after midnight) pair."""
    append_rows(
        folder,
        "messages",
        [
            (0, MIDNIGHT + second, 1, ip, "view", "p", at(second))
            for ip, second in views
        ],
    )


def test_distinct_ip_estimates_are_within_five_percent(spark, tmp_path):
    views = [
        (str(host), 60 * minute)
        for minute in range(12)
        for host in range(minute**3, 12 * minute**3 + 1)
    ]
    views += [("", -3600)] * 9000
    append_view_messages(tmp_path, [*views, (None, 0)])
    ips_by_window = defaultdict(list)
    for ip, second in views:
        for minute_offset in range(10):
            ips_by_window[second - 60 * minute_offset].append(ip)
    estimates = collect_sorted_rows(
        estimate_active_addresses(
            build_minute_sketches(read_events(spark, str(tmp_path)))
        )
    )
    for (window_start, event_count, estimate), (second, ips) in zip(
        estimates, sorted(ips_by_window.items()), strict=True
    ):
        assert (window_start, event_count) == (at(second), len(ips))
        assert abs(estimate - len(set(ips))) <= 0.05 * len(set(ips))


def test_bloom_filter_is_small_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    ips_df = spark.range(60_000).select("id", concat(lit("host"), "id").alias("ip"))
    listed_df = ips_df.filter("id < 10000")
    write_bloom_filter(listed_df.union(listed_df), str(tmp_path / "filter"))
    membership_groups = with_bloom_membership(ips_df, str(tmp_path / "filter")).groupBy(
        expr("id < 10000"), "maybe_listed"
    )
    counts = {
        (is_listed, maybe_listed): count
        for is_listed, maybe_listed, count in collect_sorted_rows(
            membership_groups.count()
        )
    }
    assert counts[True, True] == 10_000
    assert counts[False, False] >= 0.99 * 50_000
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        <= 4 * 10_000
    )


def test_detects_heavy_hitters_among_rare_ips_across_batches(spark, tmp_path):
    heavy_hitters = HeavyHitters(spark, str(tmp_path / "hitters"))
    exact_counts = Counter()
    for batch_id, frequent_counts in enumerate(
        [{"hot": 9000, "": 1, "modest": 149}, {"hot": 1000, "": 299}]
    ):
        ips = [
            *Counter(frequent_counts).elements(),
            *(
                f"{batch_id}.{host}"
                for host in range(15_000 - sum(frequent_counts.values()))
            ),
        ]
        exact_counts.update(ips)
        append_view_messages(tmp_path, [(ip, 10) for ip in ips])
        query = heavy_hitters.job(stream_events(spark, str(tmp_path))).catch_up()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    actual = collect_sorted_rows(heavy_hitters.read())
    assert [(hour, ip, total) for hour, ip, _, total in actual] == [
        (at(0), "", 30_000),
        (at(0), "hot", 30_000),
    ]
    assert all(abs(estimate - exact_counts[ip]) <= 150 for _, ip, estimate, _ in actual)
