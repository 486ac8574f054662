"""DuckDB SQL reference queries for the exact results of ``plans.streams``."""

from clickguard.plans.blocking_sql import MATCHED_MESSAGES, PERIODS
from clickguard.plans.shared_sql import (
    ARCHIVED_EVENTS,
    VIOLATES_RULES,
    COUNTS,
    REJECT_REASON,
    TOPIC_EVENTS,
    sessionize_sql,
)

QUARANTINE_REJECTED_RECORDS = f"""
WITH {TOPIC_EVENTS}
SELECT partition_id, record_offset, value, {REJECT_REASON} AS reason FROM parsed WHERE reason IS NOT NULL
"""

# Deduplication keeps an arbitrary row, so msg_id is non-deterministic and is excluded.
DISTINCT_EVENTS = f"""
WITH {ARCHIVED_EVENTS} SELECT DISTINCT partner, ip, to_timestamp(t) AS event_time, category_id, action_type FROM ev
"""

STREAM_BLOCK_CHANGE_FEED = f"""
WITH {PERIODS}
SELECT ip, blocked_from AS notice_at, 'block' AS notice FROM periods
UNION ALL
SELECT ip, blocked_until, 'release' FROM periods WHERE blocked_until <= (SELECT max(date_create) FROM block_writes)
"""

STREAM_ENFORCE_BLOCK_LIST = f"""
WITH {MATCHED_MESSAGES}
SELECT partner, to_timestamp(epoch_us(arrived_at) // 60000000 * 60) AS minute_start,
    count(*) FILTER (NOT is_blocked) AS admitted, count(*) FILTER (is_blocked) AS blocked,
    count(*) FILTER (is_blocked AND action_type = 'click') AS blocked_clicks
FROM matched GROUP BY 1, 2
"""

STREAM_LIVE_CLICK_RATE = f"""
WITH {ARCHIVED_EVENTS},
recent AS (
    SELECT *, category_id <> lag(category_id) OVER (PARTITION BY ip ORDER BY t, msg_id) AS moved
    FROM ev WHERE t > (SELECT max(t) FROM ev) - 600)
SELECT ip, {COUNTS}, count(*) FILTER (moved) AS transitions, clicks / 10 AS clicks_per_minute FROM recent GROUP BY ip
"""

STREAM_IP_SESSIONS = f"""
WITH {ARCHIVED_EVENTS},
visits AS (
    SELECT ip, to_timestamp(min(t)) AS session_start, to_timestamp(max(t)) AS session_end, {COUNTS}
    FROM ({sessionize_sql("ev", "ip", "to_timestamp(t)")}) GROUP BY ip, session)
SELECT *, {VIOLATES_RULES} AS flagged FROM visits
"""

STREAM_PARTNER_SILENCES = """
WITH pauses AS (
    SELECT partner, arrived_at AS silent_from,
        lead(arrived_at) OVER (PARTITION BY partner ORDER BY arrived_at) AS resumed_at
    FROM (SELECT DISTINCT partner, arrived_at FROM messages)),
measured AS (
    SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM messages))) - epoch_us(silent_from)) / 1e6
        AS silent_seconds
    FROM pauses)
SELECT * FROM measured WHERE silent_seconds > 600
"""
