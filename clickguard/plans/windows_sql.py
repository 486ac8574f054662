"""DuckDB SQL reference queries for ``plans.windows``."""

from clickguard.plans.shared_sql import (
    ARCHIVED_EVENTS,
    ARCHIVED_WINDOWS,
    VIOLATES_RULES,
    COUNTS,
    RUNNING_COUNTS,
)

_ACTIVITY = """count(*) FILTER (action_type = 'click') AS clicks, count(*) FILTER (action_type = 'view') AS views,
    list_sort(list(DISTINCT category_id)) AS categories, to_timestamp(max(t)) AS last_event"""

SLIDING_WINDOW_ACTIVITY = f"""
WITH {ARCHIVED_WINDOWS}
SELECT ip, to_timestamp(w) AS window_start, to_timestamp(w + 600) AS window_end, {_ACTIVITY}
FROM placed GROUP BY ip, w
"""

MINUTE_FANOUT_ACTIVITY = f"""
WITH {ARCHIVED_EVENTS}, placed AS (SELECT ev.*, (t // 60 - back) * 60 AS w FROM ev, range(11) r(back))
SELECT ip, to_timestamp(w) AS window_start, to_timestamp(w - 599990 * 60) AS label_start,
    to_timestamp(w - 599980 * 60) AS label_end, {COUNTS}
FROM placed GROUP BY ip, w
"""

HOUR_ALIGNED_WINDOW_ACTIVITY = f"""
WITH {ARCHIVED_EVENTS}
SELECT ip, to_timestamp(t // 3600 * 3600 + (t % 3600 // 420 + step) * 420) AS window_key, {COUNTS}
FROM ev, range(3) r(step) GROUP BY 1, 2
"""

TRAILING_TEN_MINUTE_COUNTS = f"""
WITH {ARCHIVED_EVENTS},
judged AS (
    SELECT msg_id, ip, to_timestamp(t) AS event_time, {RUNNING_COUNTS}
    FROM ev WINDOW so_far AS (PARTITION BY ip ORDER BY t RANGE BETWEEN 599 PRECEDING AND CURRENT ROW))
SELECT *, {VIOLATES_RULES} AS flagged FROM judged
"""

MERGE_WINDOW_PARTIALS = f"""
WITH totals AS (
    SELECT ip, wind.win_start AS window_start, wind.win_end AS window_end, count(*) AS partials,
        sum(clicks)::BIGINT AS clicks, sum(views)::BIGINT AS views,
        list_sort(list_distinct(flatten(list(categories)))) AS categories,
        CASE WHEN count(event_time) = count(*) THEN max(event_time) END AS last_event
    FROM window_partials
    WHERE ip IS NOT NULL AND wind.win_start IS NOT NULL AND wind.win_end IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT * EXCLUDE (n_categories), {VIOLATES_RULES} AS flagged FROM (SELECT *, len(categories) AS n_categories FROM totals)
"""

MINUTE_PANE_ROLLUP = f"""
WITH {ARCHIVED_EVENTS}
SELECT ip, to_timestamp(t // 60 * 60) AS minute_start, {_ACTIVITY} FROM ev GROUP BY 1, 2
"""

WINDOWS_FROM_MINUTE_TABLE = f"""
WITH {ARCHIVED_WINDOWS}
SELECT ip, to_timestamp(w) AS window_start, clicks, views, n_categories, to_timestamp(last_t) AS last_event FROM windows
"""
