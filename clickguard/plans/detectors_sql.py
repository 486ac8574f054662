"""DuckDB SQL equivalents of ``plans.detectors``, excluding results that depend on wall-clock time."""

from clickguard.plans.blocking_sql import LAST_WRITE_WINS
from clickguard.plans.shared_sql import (
    ARCHIVED_EVENTS,
    ARCHIVED_WINDOWS,
    BATCHED,
    VIOLATES_RULES,
    COUNTS,
    RUNNING_COUNTS,
    REJECT_REASON,
    TOPIC_EVENTS,
    WINDOWS,
    sessionize_sql,
)

# CTEs for the window detector's flagged windows, the minute-state detector's states and the block writes of both.
_FINDINGS = f"""{TOPIC_EVENTS}, {WINDOWS},
fanned AS (SELECT ev.*, (t // 60 - back) * 60 AS w FROM ev, range(11) r(back)),
states AS (
    SELECT ip, w, min(arrived_at) AS opened_at, max(arrived_at) AS last_arrival, {COUNTS}
    FROM ({sessionize_sql("fanned", "ip, w", "arrived_at")}) GROUP BY ip, w, session),
writes AS (
    SELECT ip, max(arrived_at) AS date_create, 'StructedStream' AS source_stream
    FROM placed JOIN flagged USING (ip, w) GROUP BY ip, w
    UNION ALL SELECT ip, last_arrival, 'DStream' FROM states WHERE {VIOLATES_RULES})"""


def _block_list_sql(source_stream: str) -> str:
    return f"""
    WITH {_FINDINGS}
    SELECT ip, max(date_create) AS date_create, source_stream, max(date_create) + INTERVAL 600 SECOND AS expires_at
    FROM writes WHERE source_stream = '{source_stream}' GROUP BY ip, source_stream"""


def _profiles_sql(duration_key: str, slide_key: str, ttl_key: str) -> str:
    return f"""
    entries AS (
        SELECT profile, trim(split_part(line, '=', 1), ' ') AS name,
            arg_max(trim(substr(line, strpos(line, '=') + 1), ' '), line_no) AS content
        FROM detector_settings WHERE contains(line, '=') GROUP BY 1, 2),
    profiles AS (
        SELECT profile, max(number) FILTER (name = '{duration_key}') * 60 AS span,
            max(number) FILTER (name = '{slide_key}') AS slide, max(number) FILTER (name = '{ttl_key}') AS ttl
        FROM (SELECT *, TRY_CAST(content AS BIGINT) AS number FROM entries WHERE regexp_full_match(content, '[0-9]+'))
        GROUP BY profile HAVING span > 0 AND slide > 0 AND ttl > 0)"""


STREAM_WINDOW_DETECTOR = _block_list_sql("StructedStream")

STREAM_MINUTE_STATE_DETECTOR = _block_list_sql("DStream")

BOTH_DETECTORS_SHARED_BLOCK_LIST = f"""
WITH {_FINDINGS} SELECT * FROM (FROM block_list UNION ALL FROM writes) {LAST_WRITE_WINS}
"""

COMPARE_DETECTORS = f"""
WITH {_FINDINGS}, marked AS (SELECT *, source_stream = 'DStream' AS by_minute FROM writes)
SELECT ip, CASE WHEN bool_and(by_minute) THEN 'only_dstream' WHEN bool_or(by_minute) THEN 'both'
        ELSE 'only_structured' END AS status,
    count(*) FILTER (NOT by_minute) AS structured_flags, count(*) FILTER (by_minute) AS dstream_flags,
    min(date_create) FILTER (NOT by_minute) AS structured_first, min(date_create) FILTER (by_minute) AS dstream_first
FROM marked GROUP BY ip
"""

EXPLAIN_DETECTOR_DISAGREEMENTS = f"""
WITH {_FINDINGS},
whole AS (SELECT ip FROM (SELECT ip, {COUNTS} FROM fanned GROUP BY ip, w) WHERE {VIOLATES_RULES}),
lone AS (SELECT ip, bool_or(source_stream = 'DStream') AS by_minute FROM writes
    GROUP BY ip HAVING count(DISTINCT source_stream) = 1)
SELECT ip, if(by_minute, 'only_dstream', 'only_structured') AS status,
    if(by_minute = (ip IN (FROM whole)), 'longer_window', 'idle_timeout') AS cause
FROM lone
"""

RUN_WINDOW_DETECTOR_FROM_SETTINGS = f"""
WITH {TOPIC_EVENTS},
{_profiles_sql("sstreaming.window.duration.min", "sstreaming.slide.duration.sec", "sstreaming.cassandra.ttl")},
placed AS (SELECT *, unnest(range(t // slide * slide, t - span, -slide)) AS w FROM ev, profiles),
windows AS (SELECT profile, ttl, ip, w, max(arrived_at) AS last_arrival, {COUNTS} FROM placed GROUP BY 1, 2, 3, 4)
SELECT profile, ip, count(*) AS flagged_windows, max(last_arrival) + to_seconds(ttl) AS expires_at
FROM windows WHERE {VIOLATES_RULES} GROUP BY profile, ttl, ip
"""

RUN_MINUTE_DETECTOR_FROM_SETTINGS = f"""
WITH {TOPIC_EVENTS},
{_profiles_sql("dstreaming.window.duration.min", "dstreaming.window.slide.min", "dstreaming.cassandra.ttl")},
placed AS (
    SELECT profile, ttl, span, ip, arrived_at, category_id, action_type,
        t // 3600 * 60 + (t // 60 % 60 // slide + unnest(range(span // 60 // slide + 1))) * slide AS w
    FROM ev, profiles),
states AS (
    SELECT profile, ttl, ip, max(arrived_at) AS last_arrival, {COUNTS}
    FROM ({sessionize_sql("placed", "profile, ip, w", "arrived_at", "span")}) GROUP BY profile, ttl, ip, w, session)
SELECT profile, ip, count(*) AS flagged_states, max(last_arrival) + to_seconds(ttl) AS expires_at
FROM states WHERE {VIOLATES_RULES} GROUP BY profile, ttl, ip
"""

STREAM_CLOSED_WINDOW_DETECTIONS = f"""
WITH {TOPIC_EVENTS}, {WINDOWS}
SELECT ip, to_timestamp(w) AS window_start, to_timestamp(w + 600) AS window_end, clicks, views, n_categories
FROM flagged WHERE w + 600 <= (SELECT max(t) FROM ev) - 1200
"""

STREAM_DETECT_FROM_SAVED_STATE = f"""
WITH {ARCHIVED_WINDOWS},
parts AS (
    SELECT ip, wind.win_start AS window_start, wind.win_end AS window_end, 'saved' AS side, clicks, views, categories
    FROM window_partials WHERE ip IS NOT NULL AND wind.win_start IS NOT NULL AND wind.win_end IS NOT NULL
    UNION ALL
    SELECT ip, to_timestamp(w), to_timestamp(w + 600), 'streamed', count(*) FILTER (action_type = 'click'),
        count(*) FILTER (action_type = 'view'), list(DISTINCT category_id)
    FROM placed GROUP BY ip, w),
totals AS (
    SELECT ip, window_start, window_end, side, sum(clicks)::BIGINT AS clicks, sum(views)::BIGINT AS views,
        len(list_distinct(flatten(list(categories)))) AS n_categories
    FROM parts GROUP BY ip, window_start, window_end, ROLLUP (side))
SELECT * EXCLUDE (side),
    NOT bool_or(side IS NOT NULL AND {VIOLATES_RULES}) OVER (PARTITION BY ip, window_start, window_end) AS needs_both
FROM totals QUALIFY side IS NULL AND {VIOLATES_RULES}
"""

STREAM_TRIGGERED_BLOCK_WRITES = f"""
WITH {ARCHIVED_EVENTS}, {BATCHED},
placed AS (
    SELECT batched.*, (t // 60 - back) * 60 AS w FROM batched, range(10) r(back)
    WHERE horizon IS NULL OR w + 600 > horizon - 1200),
moments AS (SELECT ip, w, slot, {RUNNING_COUNTS} FROM placed WINDOW so_far AS (PARTITION BY ip, w ORDER BY slot))
SELECT ip, to_timestamp((slot + 1) * 11) AS date_create, 'StructedStream' AS source_stream,
    count(DISTINCT w) AS flagged_windows
FROM moments WHERE {VIOLATES_RULES} GROUP BY ip, slot
"""

STREAM_RUNNING_STATE_UPDATES = f"""
WITH {_FINDINGS},
slotted AS (SELECT *, to_timestamp((epoch_us(arrived_at) // 5000000 + 1) * 5) AS batch_time FROM fanned),
moments AS (
    SELECT ip, to_timestamp(w) AS window_start, batch_time, {RUNNING_COUNTS}
    FROM ({sessionize_sql("slotted", "ip, w", "batch_time")})
    WINDOW so_far AS (PARTITION BY ip, w, session ORDER BY batch_time))
SELECT DISTINCT * FROM moments WHERE {VIOLATES_RULES}
"""

STREAM_IDLE_STATE_EVICTION = f"""
WITH {_FINDINGS}
SELECT ip, to_timestamp(w) AS window_start, opened_at, last_arrival + INTERVAL 600 SECOND AS evicted_at,
    clicks, views, n_categories
FROM states
"""

STREAM_TIMEOUT_REWRITES = f"""
WITH {_FINDINGS}
SELECT ip, last_arrival + to_seconds(shift) AS date_create, cause, count(*) AS states,
    last_arrival + to_seconds(shift + 600) AS expires_at
FROM states, (VALUES ('update', 0), ('timeout', 600)) v(cause, shift) WHERE {VIOLATES_RULES}
GROUP BY ip, last_arrival, cause, shift
"""

LIVE_REJECT_ALERTS = f"""
WITH {TOPIC_EVENTS},
judged AS (
    SELECT arrived_at, coalesce(
        {REJECT_REASON},
        if(unix_time::HUGEINT * 1000000 - epoch_us(arrived_at) > 600000000, 'future_time', 'accepted')) AS reason
    FROM parsed)
SELECT to_timestamp(epoch_us(arrived_at) // 60000000 * 60) AS minute_start, count(*) AS records,
    count(*) FILTER (reason = 'accepted') AS accepted, count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'unrecognized_action') AS unrecognized_action,
    count(*) FILTER (reason = 'bad_time') AS bad_time, count(*) FILTER (reason = 'future_time') AS future_time,
    10 * (records - accepted) > records AS alert
FROM judged GROUP BY 1
"""
