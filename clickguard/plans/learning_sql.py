"""DuckDB SQL equivalents of the ``plans.learning`` results that can be reproduced exactly."""

from clickguard.plans.shared_sql import ARCHIVED_EVENTS, TRANSITIONS

IP_BEHAVIOUR_PROFILES = f"""
WITH {ARCHIVED_EVENTS},
described AS (
    SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS pause, if(pause <= 600, pause, NULL) AS gap,
        count(*) OVER (PARTITION BY ip, t // 60) AS in_minute,
        count(*) OVER (PARTITION BY ip) / count(*) OVER (PARTITION BY ip, category_id) AS rarity
    FROM ev)
SELECT ip, count(*) AS events, count(*) FILTER (action_type = 'click') / count(*) AS click_share,
    count(DISTINCT category_id) AS n_categories, count(DISTINCT t // 60) AS active_minutes,
    max(in_minute) AS peak_minute,
    list_sort(list(gap))[(count(gap) + 1) // 2] AS median_gap, stddev_pop(gap) AS gap_stddev,
    avg(log2(rarity)) AS category_entropy
FROM described GROUP BY ip
"""

TRANSITION_MODEL_SURPRISE = f"""
WITH {ARCHIVED_EVENTS}, {TRANSITIONS},
model AS (
    SELECT from_category, to_category, (count(DISTINCT ip) + 1) / (
        sum(count(DISTINCT ip)) OVER (PARTITION BY from_category) + (SELECT count(DISTINCT category_id) FROM ev)) AS p
    FROM moves GROUP BY from_category, to_category)
SELECT ip, count(*) AS transitions, avg(-log2(p)) AS surprise
FROM moves JOIN model USING (from_category, to_category) GROUP BY ip
"""
