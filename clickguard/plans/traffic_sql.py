"""DuckDB SQL reference queries for the exact results of ``plans.traffic``."""

from clickguard.plans.shared_sql import (
    ARCHIVED_EVENTS,
    ARCHIVED_WINDOWS,
    IS_VALID_EVENT,
    TRANSITIONS,
)

_LOCKSTEP = f"""{ARCHIVED_EVENTS},
scripts AS (
    SELECT ip, t // 60 AS m, list_sort(list(DISTINCT [t, category_id])) AS script
    FROM ev GROUP BY 1, 2 HAVING len(script) >= 3),
links AS (
    SELECT DISTINCT a.ip, b.ip AS other FROM scripts a JOIN scripts b ON a.script = b.script AND a.ip <> b.ip),
reach(ip, origin, hops) USING KEY (ip, origin) AS (
    SELECT DISTINCT ip, ip, 0 FROM links
    UNION ALL
    SELECT DISTINCT other, origin, hops + 1 FROM reach JOIN links USING (ip)
    WHERE NOT EXISTS (FROM recurring.reach known WHERE known.ip = other AND known.origin = reach.origin))"""

VOLUME_PER_MINUTE = f"""
WITH arrivals AS (
    SELECT *, epoch_us(arrived_at) // 60000000 AS m, {IS_VALID_EVENT} AS usable,
        count(*) OVER (PARTITION BY epoch_us(arrived_at) // 1000000) AS in_second
    FROM messages)
SELECT to_timestamp(m * 60) AS minute_start, count(*) AS received, count(*) FILTER (usable) AS events,
    count(*) FILTER (usable AND action_type = 'click') AS clicks,
    count(*) FILTER (usable AND action_type = 'view') AS views,
    count(DISTINCT ip) FILTER (usable) AS ips, max(in_second) AS peak_second,
    (sum(count(*)) OVER (ORDER BY m RANGE 9 PRECEDING))::BIGINT AS received_last_ten, count(*) / 200000 AS load_share
FROM arrivals GROUP BY m
"""

TOP_IPS_PER_WINDOW = f"""
WITH {ARCHIVED_WINDOWS}
SELECT to_timestamp(w) AS window_start,
    (row_number() OVER (PARTITION BY w ORDER BY clicks + views DESC, ip))::INTEGER AS position,
    ip, clicks + views AS events, clicks, (clicks + views) / sum(clicks + views) OVER (PARTITION BY w) AS share
FROM windows QUALIFY position <= 10
"""

BOT_TRAFFIC_SHARE = f"""
WITH {ARCHIVED_WINDOWS},
marked AS (
    SELECT *, action_type = 'click' AS click, msg_id IN (SELECT msg_id FROM placed JOIN flagged USING (ip, w)) AS bot
    FROM ev)
SELECT ['partner_category', 'partner', 'category', 'total'][grouping(partner, category_id) + 1] AS level,
    partner, category_id, count(*) FILTER (click) AS clicks, count(*) FILTER (NOT click) AS views,
    count(*) FILTER (bot AND click) AS bot_clicks, count(*) FILTER (bot AND NOT click) AS bot_views,
    count(DISTINCT ip) FILTER (bot) AS bot_ips, bot_clicks / nullif(clicks, 0) AS bot_click_share
FROM marked GROUP BY CUBE (partner, category_id) HAVING count(*) > 0
"""

CATEGORY_TRANSITIONS = f"""
WITH {ARCHIVED_WINDOWS}, {TRANSITIONS}, marked AS (SELECT *, ip IN (SELECT ip FROM flagged) AS bot FROM moves)
SELECT bot AS flagged, from_category, to_category, count(*) AS transitions, count(DISTINCT ip) AS ips,
    count(*) / sum(count(*)) OVER (PARTITION BY bot, from_category) AS share
FROM marked GROUP BY bot, from_category, to_category
"""

LOCKSTEP_IP_GROUPS = f"""
WITH RECURSIVE {_LOCKSTEP}
SELECT to_timestamp(m * 60) AS minute_start, ip, min(ip) OVER alike AS leader, count(*) OVER alike AS group_size,
    len(script) AS script_size
FROM scripts WINDOW alike AS (PARTITION BY script) QUALIFY group_size > 1
"""

BOTNET_COMPONENTS = f"""
WITH RECURSIVE {_LOCKSTEP}
SELECT ip, min(origin) AS botnet, count(*) AS members,
    count(*) FILTER (origin IN (SELECT ip FROM block_writes)) AS blocked_members
FROM reach GROUP BY ip
"""

HOPS_TO_BLOCKED_IPS = f"""
WITH RECURSIVE {_LOCKSTEP}
SELECT ip, min(hops) AS hops, first(origin ORDER BY hops, origin) AS nearest_known
FROM reach WHERE origin IN (SELECT ip FROM block_writes) GROUP BY ip HAVING min(hops) > 0
"""

APPROX_RULE_METRIC_QUANTILES = f"""
WITH {ARCHIVED_WINDOWS},
measures AS (
    SELECT 'events' AS metric, clicks + views AS measure FROM windows
    UNION ALL SELECT 'ratio', clicks // greatest(views, 1) FROM windows
    UNION ALL SELECT 'categories', n_categories FROM windows),
sorted AS (SELECT metric, list_sort(list(measure)) AS ascending, count(*) AS n_windows FROM measures GROUP BY metric)
SELECT metric, per_mille, ascending[(n_windows * per_mille + 999) // 1000] AS estimate, n_windows
FROM sorted, unnest([500, 900, 990, 999]) p(per_mille)
"""
