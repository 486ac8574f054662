"""DuckDB SQL reference queries for ``plans.tuning``."""

from clickguard.plans.shared_sql import (
    ARCHIVED_EVENTS,
    ARCHIVED_WINDOWS,
    BATCHED,
    VIOLATES_RULES,
    BY_RATIO,
    COUNTS,
    RUNNING_COUNTS,
)

# Each window's verdict, re-evaluated at every event arrival time.
_RUNNING_VERDICTS = f"""
moments AS (
    SELECT DISTINCT ip, w, arrived_at, {VIOLATES_RULES} AS bot
    FROM (SELECT ip, w, arrived_at, {RUNNING_COUNTS}
          FROM placed WINDOW so_far AS (PARTITION BY ip, w ORDER BY arrived_at)))"""


def _percentile_sql(percent: int) -> str:
    return f"list_sort(list(micros))[(count(micros) * {percent} + 99) // 100] / 1e6"


RULE_OVERLAP_REPORT = f"""
WITH {ARCHIVED_WINDOWS},
verdicts AS (
    SELECT ip, bool_or(clicks + views > 1000) AS by_rate, bool_or({BY_RATIO}) AS by_ratio,
        bool_or(n_categories > 5) AS by_categories
    FROM windows GROUP BY ip)
SELECT by_rate, by_ratio, by_categories, count(DISTINCT ip) AS ips, count(*) AS events,
    count(DISTINCT ip) FILTER (is_bot) AS labelled_bots, count(DISTINCT ip) FILTER (NOT is_bot) AS labelled_people
FROM verdicts JOIN ev USING (ip) LEFT JOIN ip_labels USING (ip) GROUP BY 1, 2, 3
"""

RULE_THRESHOLD_SWEEP = f"""
WITH {ARCHIVED_WINDOWS},
limits AS (
    FROM unnest([250, 500, 1000]) a(max_events), unnest([3, 4, 5]) b(max_ratio), unnest([5, 10, 20]) c(max_categories)),
verdicts AS (
    SELECT max_events, max_ratio, max_categories, ip, bool_or(
        clicks + views > max_events OR clicks // greatest(views, 1) > max_ratio OR n_categories > max_categories) AS bot
    FROM limits LEFT JOIN windows ON true GROUP BY ALL),
outcomes AS (
    SELECT max_events, max_ratio, max_categories, count(*) FILTER (bot) AS flagged_ips,
        count(*) FILTER (bot AND is_bot) AS true_positives, count(*) FILTER (bot AND NOT is_bot) AS false_positives,
        count(*) FILTER (NOT bot AND is_bot) AS false_negatives
    FROM verdicts LEFT JOIN ip_labels USING (ip) GROUP BY ALL)
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM outcomes
"""

WINDOW_LENGTH_SWEEP = f"""
WITH {ARCHIVED_EVENTS},
shifts AS (
    SELECT window_minutes, unnest(range(window_minutes)) AS back FROM unnest([1, 5, 10, 30, 60]) l(window_minutes)),
windows AS (SELECT window_minutes, ip, (t // 60 - back) * 60 AS w, {COUNTS} FROM ev, shifts GROUP BY 1, 2, 3)
SELECT window_minutes, ip, count(*) FILTER {VIOLATES_RULES} AS flagged_windows,
    to_timestamp(min(w + 60 * window_minutes) FILTER {VIOLATES_RULES}) AS first_window_end,
    max(clicks + views) AS peak_events, max(n_categories) AS peak_categories
FROM windows GROUP BY 1, 2 HAVING flagged_windows > 0
"""

DUPLICATE_MESSAGE_IMPACT = f"""
WITH {ARCHIVED_WINDOWS},
once AS (
    SELECT ip, w, {COUNTS}
    FROM (SELECT DISTINCT partner, ip, t, category_id, action_type, w FROM placed) GROUP BY ip, w),
without_copies AS (SELECT ip, w, clicks AS distinct_clicks, views AS distinct_views, {VIOLATES_RULES} AS bot FROM once)
SELECT ip, to_timestamp(w) AS window_start, clicks, views, distinct_clicks, distinct_views,
    {VIOLATES_RULES} AS flagged_with_copies
FROM windows JOIN without_copies USING (ip, w) WHERE {VIOLATES_RULES} <> bot
"""

WATERMARK_LATE_EVENTS = f"""
WITH {ARCHIVED_EVENTS}, {BATCHED}
SELECT msg_id, ip, partner, to_timestamp(t) AS event_time, to_timestamp(horizon - 1200) AS watermark,
    count(*)::INTEGER AS windows_lost
FROM batched, range(10) r(back) WHERE (t // 60 - back) * 60 + 600 <= horizon - 1200 GROUP BY ALL
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {ARCHIVED_WINDOWS}, {BATCHED},
delays AS (FROM unnest([0, 1, 5, 20, 60]) d(delay_minutes)),
tried AS (
    SELECT delay_minutes, msg_id, ip, category_id, action_type, (t // 60 - back) * 60 AS w,
        coalesce(w + 600 <= horizon - 60 * delay_minutes, false) AS dropped
    FROM batched, range(10) r(back), delays),
losses AS (SELECT delay_minutes, msg_id, count(*) AS lost FROM tried WHERE dropped GROUP BY ALL),
kept AS (FROM (SELECT delay_minutes, ip, w, {COUNTS} FROM tried WHERE NOT dropped GROUP BY 1, 2, 3) WHERE {VIOLATES_RULES}),
agreed AS (SELECT delay_minutes FROM kept JOIN flagged USING (ip, w))
SELECT delay_minutes,
    (SELECT count(*) FROM losses WHERE losses.delay_minutes = d.delay_minutes) AS events_hit,
    (SELECT count(*) FROM losses WHERE losses.delay_minutes = d.delay_minutes AND lost = 10) AS events_lost,
    (SELECT count(*) FROM flagged)
        - (SELECT count(*) FROM agreed WHERE agreed.delay_minutes = d.delay_minutes) AS flags_lost,
    (SELECT count(*) FROM kept WHERE kept.delay_minutes = d.delay_minutes)
        - (SELECT count(*) FROM agreed WHERE agreed.delay_minutes = d.delay_minutes) AS flags_gained
FROM delays d
"""

WINDOW_STATE_SIZE_TIMELINE = f"""
WITH {ARCHIVED_WINDOWS},
states AS (SELECT w, min(t) // 60 * 60 AS since FROM placed GROUP BY ip, w)
SELECT to_timestamp(m) AS minute_start, count(*) FILTER (m = since) AS opened, count(*) AS held
FROM (SELECT since, unnest(range(since, w + 600 + 1200, 60)) AS m FROM states) GROUP BY m
"""

TRANSIENT_RATIO_FLAGS = f"""
WITH {ARCHIVED_WINDOWS}, {_RUNNING_VERDICTS},
alarms AS (
    SELECT ip, w, min(arrived_at) AS flagged_at, max(arrived_at) AS last_alarm FROM moments WHERE bot GROUP BY ALL)
SELECT ip, to_timestamp(w) AS window_start, flagged_at, min(arrived_at) AS cleared_at, clicks, views
FROM alarms JOIN moments USING (ip, w) JOIN windows USING (ip, w) WHERE arrived_at > last_alarm GROUP BY ALL
"""

DETECTION_LATENCY_REPORT = f"""
WITH {ARCHIVED_WINDOWS}, {_RUNNING_VERDICTS},
ready AS (SELECT ip, min(arrived_at) AS ready_at FROM moments WHERE bot GROUP BY ip),
latencies AS (
    SELECT source_stream, ip, min(epoch_us(date_create) - epoch_us(ready_at)) AS micros
    FROM block_writes JOIN ready USING (ip) WHERE date_create >= ready_at GROUP BY ALL)
SELECT source_stream, (SELECT count(*) FROM ready) AS ready_ips, count(micros) AS registered_ips,
    count(*) FILTER (micros <= 60000000) AS within_sla,
    {_percentile_sql(50)} AS p50_seconds, {_percentile_sql(99)} AS p99_seconds, max(micros) / 1e6 AS max_seconds
FROM (SELECT DISTINCT source_stream FROM block_writes) LEFT JOIN latencies USING (source_stream) GROUP BY source_stream
"""

PARTNER_DELAY_REPORT = f"""
WITH {ARCHIVED_EVENTS},
delays AS (
    SELECT partner, epoch_us(arrived_at) - t * 1000000 AS micros, t < max(t) OVER (
        PARTITION BY ip ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM ev)
SELECT partner, count(*) AS events, count(*) FILTER (overtaken) AS out_of_order, count(*) FILTER (micros < 0) AS early,
    count(*) FILTER (micros > 60000000) AS over_minute,
    {_percentile_sql(50)} AS p50_seconds, {_percentile_sql(95)} AS p95_seconds, {_percentile_sql(99)} AS p99_seconds
FROM delays GROUP BY partner
"""
