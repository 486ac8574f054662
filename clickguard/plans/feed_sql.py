"""DuckDB SQL equivalents of ``plans.feed``."""

from clickguard.plans.shared_sql import (
    FILE_EVENTS,
    IS_VALID_EVENT,
    REJECT_REASON,
    TOPIC_EVENTS,
    json_integer,
    json_object,
)

DECODE_TOPIC_RECORDS = f"""
WITH {TOPIC_EVENTS}
SELECT partition_id, record_offset, to_timestamp(t) AS event_time, to_timestamp(t // 60 * 60) AS event_minute,
    category_id, ip, (action_type = 'click')::BIGINT AS click_event, (action_type = 'view')::BIGINT AS view_event
FROM ev
"""

RECOVER_REJECTED_RECORDS = f"""
WITH {TOPIC_EVENTS},
payloads AS (
    SELECT *, if(json_type(doc, '$.payload') = 'VARCHAR', json_extract_string(doc, '$.payload'), NULL) AS payload
    FROM docs),
opened AS (
    SELECT partition_id, record_offset, {json_object("payload")} AS inner_doc, inner_doc IS NOT NULL AS unwrapped,
        coalesce(inner_doc, doc) AS message, coalesce(json_type(message, '$.unixTime'), 'NULL') = 'NULL' AS renamed
    FROM payloads),
fields AS (
    SELECT *, json_extract_string(message, '$.ip') AS ip,
        if(renamed, {json_integer("message", "unix_time", "BIGINT")},
            {json_integer("message", "unixTime", "BIGINT")}) AS given_time,
        if(renamed, {json_integer("message", "category_id", "INTEGER")},
            {json_integer("message", "categoryId", "INTEGER")}) AS category_id,
        json_extract_string(message, if(renamed, '$.types', '$.actionType')) AS action_type,
        given_time > 4102444799 AS rescaled, if(rescaled, given_time // 1000, given_time) AS unix_time
    FROM opened)
SELECT partition_id, record_offset, to_timestamp(unix_time) AS event_time, category_id, ip, action_type,
    unwrapped, renamed, rescaled
FROM fields WHERE (unwrapped OR renamed OR rescaled) AND {IS_VALID_EVENT}
"""

RELAY_GROWING_FILES_WITH_ENVELOPE = """
SELECT file_name, line_no, if(written_at < TIMESTAMPTZ '2025-03-08 20:00:00+00', 1, 2) AS run,
    '{"schema":{"type":"string","optional":false},"payload":' || to_json(line)::VARCHAR || '}' AS value, line AS payload
FROM partner_lines
QUALIFY run = 1 OR coalesce(line_no > max(line_no) FILTER (run = 1) OVER (PARTITION BY file_name), true)
"""

RESUME_TOPIC_FROM_OFFSETS = """
WITH ends AS (SELECT partition_id, max(record_offset) + 1 AS log_end FROM topic_records GROUP BY ALL),
saved AS (
    SELECT consumer_group, partition_id, arg_max(next_offset, batch_no) AS position FROM offset_commits GROUP BY ALL),
starts AS (
    SELECT consumer_group, partition_id, log_end, coalesce(position, log_end) AS start_offset
    FROM (FROM (SELECT DISTINCT consumer_group FROM offset_commits), ends)
    LEFT JOIN saved USING (consumer_group, partition_id))
SELECT consumer_group, partition_id, start_offset, count(*) FILTER (record_offset >= start_offset) AS records_read,
    coalesce(sum(octet_length(value)) FILTER (record_offset >= start_offset), 0)::BIGINT AS bytes_read,
    greatest(start_offset, max(log_end)) AS next_offset
FROM starts JOIN topic_records USING (partition_id) GROUP BY 1, 2, 3
"""

CONSUMER_LAG_HISTORY = """
WITH ends AS (
    SELECT DISTINCT partition_id, arrived_at,
        max(record_offset) OVER (PARTITION BY partition_id ORDER BY arrived_at) + 1 AS log_end
    FROM topic_records)
SELECT consumer_group, c.partition_id, batch_no, committed_at, log_end, greatest(log_end - next_offset, 0) AS lag
FROM (SELECT DISTINCT * FROM offset_commits) c
ASOF LEFT JOIN ends ON c.partition_id = ends.partition_id AND committed_at >= arrived_at
"""

RELAY_DELIVERY_AUDIT = """
WITH contents AS (
    SELECT encode(line) AS content, file_name FROM partner_lines
    UNION ALL SELECT value, NULL FROM topic_records WHERE value IS NOT NULL)
SELECT sha256(content) AS digest, count(file_name) AS in_files, count(*) - count(file_name) AS in_topic,
    CASE WHEN in_topic < in_files THEN 'lost' WHEN in_files = 0 THEN 'foreign' ELSE 'repeated' END AS status,
    min(file_name) AS first_file
FROM contents GROUP BY content HAVING in_files <> in_topic
"""

PARTNER_FILE_QUALITY = f"""
WITH {FILE_EVENTS}, judged AS (SELECT *, if({IS_VALID_EVENT}, unix_time, NULL) AS t FROM parsed)
SELECT partner, file_name, count(*) AS n_lines, count(t) AS events, count(*) - count(t) AS rejected,
    count(*) - count(DISTINCT line) AS repeated_lines, (count(*) - count(t)) / count(*) AS reject_share,
    to_timestamp(min(t)) AS first_event, to_timestamp(max(t)) AS last_event
FROM judged GROUP BY partner, file_name
"""

REJECT_REASONS_BY_HOUR = f"""
WITH {FILE_EVENTS}
SELECT partner, to_timestamp(epoch_us(written_at) // 3600000000 * 3600) AS hour_start, {REJECT_REASON} AS reason,
    count(*) AS n_lines, n_lines / sum(n_lines) OVER (PARTITION BY partner, hour_start) AS share
FROM parsed GROUP BY 1, 2, 3 QUALIFY reason IS NOT NULL
"""

ARCHIVE_EVENTS_BY_HOUR = f"""
WITH {TOPIC_EVENTS}
SELECT DATE '1970-01-01' + (t // 86400)::INTEGER AS event_date, (t // 3600 % 24)::INTEGER AS event_hour,
    count(*) AS events, count(*) FILTER (action_type = 'click') AS clicks, count(DISTINCT ip) AS ips,
    count(*) FILTER (arrived_at >= TIMESTAMPTZ '2025-03-09 00:00:00+00') AS second_load_events
FROM ev GROUP BY 1, 2
"""
