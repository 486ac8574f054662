"""DuckDB SQL equivalents of ``plans.detection``."""

from clickguard.plans.shared_sql import (
    ARCHIVED_WINDOWS,
    VIOLATES_RULES,
    BY_RATIO,
    COUNTS,
    FILE_EVENTS,
    HAS_REQUIRED_FIELDS,
    WINDOWS,
    json_integer,
    json_object,
    sessionize_sql,
)

DETECT_BOT_WINDOWS = f"""
WITH {ARCHIVED_WINDOWS}
SELECT ip, to_timestamp(w) AS window_start, clicks, views, n_categories, to_timestamp(last_t) AS last_event,
    clicks + views > 1000 AS by_rate, {BY_RATIO} AS by_ratio, n_categories > 5 AS by_categories
FROM flagged
"""

DETECT_WITH_MILLISECOND_TIMES = f"""
WITH windows AS (
    SELECT ip, to_timestamp((unix_time // 60000 - back) * 60) AS window_start, {COUNTS},
        make_timestamptz(max(unix_time) * 1000) AS last_event
    FROM messages, range(10) r(back)
    WHERE {HAS_REQUIRED_FIELDS} AND unix_time BETWEEN 0 AND 4102444799999
    GROUP BY 1, 2)
SELECT * FROM windows WHERE {VIOLATES_RULES}
"""

DETECT_BOTS_IN_SITE_EVENTS = f"""
WITH docs AS (SELECT *, event_type AS action_type, {json_object("props")} AS doc FROM events),
visits AS (SELECT *, {json_integer("doc", "k", "INTEGER")} AS category_id FROM docs),
windows AS (
    SELECT user_id, (ts::DATE - back::INTEGER)::TIMESTAMP AS window_start, {COUNTS}
    FROM visits, range(7) r(back)
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND category_id IS NOT NULL AND action_type IN ('click', 'view')
    GROUP BY 1, 2)
SELECT *, clicks + views > 10 AS by_rate, {BY_RATIO} AS by_ratio, n_categories > 5 AS by_categories
FROM windows WHERE by_rate OR by_ratio OR by_categories
"""

RULE_EVENT_RATE = f"""
WITH {ARCHIVED_WINDOWS}
SELECT ip, count(*) AS broken_windows, to_timestamp(min(w)) AS first_window_start, max(clicks + views) AS peak_events,
    to_timestamp(first(w ORDER BY clicks + views DESC, w)) AS peak_window_start
FROM windows WHERE clicks + views > 1000 GROUP BY ip
"""

RULE_CLICK_VIEW_RATIO = f"""
WITH {ARCHIVED_WINDOWS}
SELECT ip, count(*) OVER address AS broken_windows, count(*) FILTER (views = 0) OVER address AS viewless_windows,
    clicks // greatest(views, 1) AS peak_ratio, to_timestamp(w) AS peak_window_start, clicks, views
FROM windows WHERE {BY_RATIO}
WINDOW address AS (PARTITION BY ip)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY peak_ratio DESC, w) = 1
"""

RULE_CATEGORY_SPREAD = f"""
WITH {ARCHIVED_WINDOWS},
sets AS (SELECT ip, w, list_sort(list(DISTINCT category_id)) AS categories FROM placed GROUP BY ip, w)
SELECT ip, count(*) OVER (PARTITION BY ip) AS broken_windows, len(categories) AS peak_categories,
    to_timestamp(w) AS peak_window_start, categories
FROM sets WHERE len(categories) > 5
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY len(categories) DESC, w) = 1
"""

BOT_EPISODES = f"""
WITH {ARCHIVED_WINDOWS},
episodes AS (
    SELECT ip, min(w) AS since, max(w) + 600 AS until, count(*) AS flagged_windows
    FROM ({sessionize_sql("flagged", "ip", "to_timestamp(w)")}) GROUP BY ip, session)
SELECT ip, to_timestamp(since) AS episode_start, to_timestamp(until) AS episode_end, flagged_windows, {COUNTS},
    to_timestamp(min(t)) AS first_event, to_timestamp(max(t)) AS last_event
FROM episodes JOIN ev USING (ip) WHERE t >= since AND t < until
GROUP BY ip, since, until, flagged_windows
"""

SUBNET_DISTRIBUTED_ATTACKS = f"""
WITH {ARCHIVED_WINDOWS},
pooled AS (
    SELECT regexp_replace(ip, '[.][0-9]+$', '') AS subnet, to_timestamp(w) AS window_start, count(*) AS ips,
        sum(clicks)::BIGINT AS clicks, sum(views)::BIGINT AS views
    FROM (SELECT *, {VIOLATES_RULES} AS bot FROM windows)
    WHERE regexp_full_match(ip, '([0-9][0-9]?[0-9]?[.]){{3}}[0-9][0-9]?[0-9]?')
    GROUP BY 1, 2 HAVING NOT bool_or(bot))
SELECT * FROM pooled WHERE clicks + views > 1000 OR {BY_RATIO}
"""

INCREMENTAL_REDETECTION = f"""
WITH {ARCHIVED_WINDOWS},
early AS (SELECT ip, w, {COUNTS} FROM placed WHERE arrived_at < TIMESTAMPTZ '2025-03-09 00:00:00+00' GROUP BY ip, w),
stored AS (SELECT ip, w, clicks + views AS stored_events FROM early WHERE {VIOLATES_RULES})
SELECT ip, to_timestamp(w) AS window_start,
    CASE WHEN stored_events IS NULL THEN 'insert' WHEN {VIOLATES_RULES} THEN 'update' ELSE 'delete' END AS change,
    clicks, views, n_categories
FROM windows LEFT JOIN stored USING (ip, w)
WHERE CASE WHEN stored_events IS NULL THEN {VIOLATES_RULES} ELSE clicks + views > stored_events END
"""

FILES_TO_BLOCK_LIST_BACKFILL = f"""
WITH {FILE_EVENTS}, {WINDOWS}
SELECT ip, count(DISTINCT w) AS flagged_windows, to_timestamp(min(w)) AS first_window_start,
    max(written_at) AS date_create, max(written_at) + INTERVAL 600 SECOND AS expires_at
FROM flagged JOIN placed USING (ip, w) GROUP BY ip
"""
