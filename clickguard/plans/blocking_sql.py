"""DuckDB SQL reference queries for ``plans.blocking``."""

from clickguard.plans.shared_sql import ARCHIVED_WINDOWS, sessionize_sql

_COMBINED_WRITES = "pooled AS (FROM block_list UNION ALL FROM block_writes)"

LAST_WRITE_WINS = """QUALIFY row_number() OVER (
    PARTITION BY ip ORDER BY date_create DESC NULLS LAST, source_stream DESC NULLS LAST) = 1"""

PERIODS = f"""
periods AS (
    SELECT ip, session AS period_no, min(date_create) AS blocked_from,
        max(date_create) + INTERVAL 600 SECOND AS blocked_until, count(*) AS writes
    FROM ({sessionize_sql("(SELECT DISTINCT * FROM block_writes)", "ip", "date_create")}) GROUP BY ip, session)"""

# As-of join of each message to the latest block write for its IP, with that write's age in microseconds.
MATCHED_MESSAGES = """
matched AS (
    SELECT m.*, date_create, source_stream, epoch_us(arrived_at) - epoch_us(date_create) AS age,
        coalesce(age < 600000000, false) AS is_blocked
    FROM messages m
    ASOF LEFT JOIN (SELECT ip, date_create, max(source_stream) AS source_stream FROM block_writes GROUP BY ALL) b
        ON m.ip = b.ip AND arrived_at >= date_create)"""

BLOCK_LIST_UPSERT = f"""
WITH {_COMBINED_WRITES}, merged AS (SELECT * FROM pooled {LAST_WRITE_WINS})
SELECT merged.*, CASE
    WHEN stored.ip IS NULL THEN 'inserted'
    WHEN stored.date_create IS NOT DISTINCT FROM merged.date_create
        AND stored.source_stream IS NOT DISTINCT FROM merged.source_stream THEN 'unchanged'
    ELSE 'updated' END AS change
FROM merged LEFT JOIN block_list stored ON stored.ip = merged.ip
"""

BLOCK_LIST_ACTIVE = f"""
WITH {_COMBINED_WRITES},
winners AS (SELECT * FROM pooled WHERE date_create <= TIMESTAMPTZ '2025-03-09 00:10:00+00' {LAST_WRITE_WINS})
SELECT *, date_create + INTERVAL 600 SECOND AS expires_at FROM winners
WHERE expires_at > TIMESTAMPTZ '2025-03-09 00:10:00+00'
"""

PURGE_EXPIRED_BLOCKS = f"""
WITH {_COMBINED_WRITES},
entries AS (SELECT ip, max(date_create) + INTERVAL 600 SECOND AS expires_at, count(*) AS n FROM pooled GROUP BY ip),
judged AS (SELECT *, coalesce(expires_at > (SELECT max(date_create) FROM pooled), false) AS kept FROM entries)
SELECT ip, expires_at, if(kept, 'kept', 'released') AS status, n - kept::BIGINT AS rows_removed FROM judged
"""

BLOCK_PERIODS = f"""
WITH {PERIODS}
SELECT *, (epoch_us(blocked_from) - epoch_us(lag(blocked_until) OVER (PARTITION BY ip ORDER BY period_no))) / 1e6
    AS free_seconds_before
FROM periods
"""

BLOCK_LIST_SIZE_TIMELINE = """
WITH blocked AS (
    SELECT DISTINCT ip, epoch_us(date_create) // 60000000 + step AS m FROM block_writes, range(11) r(step)
    WHERE m * 60000000 - epoch_us(date_create) BETWEEN 0 AND 599999999)
SELECT to_timestamp(coalesce(present.m, earlier.m + 1) * 60) AS minute_start, count(present.ip) AS blocked_ips,
    count(*) FILTER (earlier.ip IS NULL) AS added, count(*) FILTER (present.ip IS NULL) AS released
FROM blocked present FULL JOIN blocked earlier ON present.ip = earlier.ip AND present.m = earlier.m + 1 GROUP BY 1
"""

FILTER_BLOCKED_TRAFFIC = f"""
WITH {MATCHED_MESSAGES}
SELECT msg_id, ip, is_blocked AS blocked, if(is_blocked, date_create, NULL) AS date_create,
    if(is_blocked, source_stream, NULL) AS source_stream
FROM matched
"""

BLOCK_TTL_SWEEP = f"""
WITH {MATCHED_MESSAGES},
ttls AS (FROM unnest([60, 300, 600, 1800, 3600]) l(ttl_seconds)),
periods AS (
    SELECT ttl_seconds,
        epoch_us(max(date_create)) - epoch_us(min(date_create)) + ttl_seconds * 1000000::BIGINT AS micros
    FROM ({sessionize_sql("block_writes, ttls", "ttl_seconds, ip", "date_create", "ttl_seconds")})
    GROUP BY ttl_seconds, ip, session)
SELECT ttl_seconds, count(msg_id) AS blocked_messages, count(*) FILTER (is_bot) AS bot_messages,
    count(*) FILTER (NOT is_bot) AS people_messages,
    (SELECT coalesce(sum(micros), 0) / 1e6 FROM periods WHERE periods.ttl_seconds = ttls.ttl_seconds)
        AS blocked_ip_seconds
FROM ttls LEFT JOIN matched ON age < ttl_seconds * 1000000::BIGINT LEFT JOIN ip_labels USING (ip) GROUP BY ttl_seconds
"""

COMPARE_LOGGED_DETECTORS = """
WITH changes AS (
    SELECT ip, source_stream = 'DStream' AS by_minute, epoch_us(date_create) + shift AS moment, change
    FROM block_writes, (VALUES (0, 1), (600000000, -1)) v(shift, change)
    WHERE source_stream IN ('DStream', 'StructedStream')),
stretches AS (
    SELECT *, lead(moment) OVER so_far - moment AS micros,
        sum(if(by_minute, 0, change)) OVER so_far > 0 AS a, sum(if(by_minute, change, 0)) OVER so_far > 0 AS b
    FROM changes WINDOW so_far AS (PARTITION BY ip ORDER BY moment))
SELECT ip, CASE WHEN bool_and(by_minute) THEN 'only_dstream' WHEN bool_or(by_minute) THEN 'both'
        ELSE 'only_structured' END AS status,
    sum(if(a AND b, micros, 0)) / 1e6 AS both_seconds,
    sum(if(a AND NOT b, micros, 0)) / 1e6 AS only_structured_seconds,
    sum(if(b AND NOT a, micros, 0)) / 1e6 AS only_dstream_seconds,
    (min(moment) FILTER (by_minute) - min(moment) FILTER (NOT by_minute)) / 1e6 AS lead_seconds
FROM stretches GROUP BY ip
"""

BLOCK_LOG_AUDIT = f"""
WITH {ARCHIVED_WINDOWS},
written AS (SELECT DISTINCT *, epoch_us(date_create) // 1000000 AS t FROM block_writes),
items AS (
    SELECT ip, true AS is_flag, EXISTS (FROM written WHERE written.ip = f.ip AND t >= w AND t < w + 1800) AS matched
    FROM flagged f
    UNION ALL
    SELECT ip, false, EXISTS (FROM flagged WHERE flagged.ip = b.ip AND t >= w AND t < w + 1800) FROM written b)
SELECT ip, count(*) FILTER (is_flag) AS flagged_windows, count(*) FILTER (is_flag AND NOT matched) AS missed_windows,
    count(*) FILTER (NOT is_flag) AS writes, count(*) FILTER (NOT is_flag AND NOT matched) AS unfounded_writes
FROM items GROUP BY ip
"""
