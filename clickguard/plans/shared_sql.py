"""DuckDB fragments shared by the ``*_sql`` modules. ``t`` is event time and ``w`` is window start, in epoch seconds."""

BY_RATIO = "clicks >= 6 * greatest(views, 1)"
VIOLATES_RULES = f"(clicks + views > 1000 OR {BY_RATIO} OR n_categories > 5)"

COUNTS = """count(*) FILTER (action_type = 'click') AS clicks, count(*) FILTER (action_type = 'view') AS views,
    count(DISTINCT category_id) AS n_categories"""

# COUNTS as window functions. The enclosing query must define a window named so_far.
RUNNING_COUNTS = """count(*) FILTER (action_type = 'click') OVER so_far AS clicks,
    count(*) FILTER (action_type = 'view') OVER so_far AS views,
    count(DISTINCT category_id) OVER so_far AS n_categories"""

HAS_REQUIRED_FIELDS = (
    "ip IS NOT NULL AND category_id IS NOT NULL AND action_type IN ('click', 'view')"
)
IS_VALID_EVENT = f"{HAS_REQUIRED_FIELDS} AND unix_time BETWEEN 0 AND 4102444799"

ARCHIVED_EVENTS = (
    f"ev AS (SELECT *, unix_time AS t FROM messages WHERE {IS_VALID_EVENT})"
)


def json_object(text_expr: str) -> str:
    """Build a SQL expression that returns the text if it is a JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({text_expr}) THEN CASE WHEN json_type({text_expr}) = 'OBJECT' THEN {text_expr} END END"


def json_integer(json_expr: str, field: str, sql_type: str) -> str:
    """Build a SQL expression that extracts a JSON field if it is an integer that fits ``sql_type``, or null otherwise."""
    is_integer = f"json_type({json_expr}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({json_expr}, '$.{field}') AS {sql_type}) END"


def decoded(table: str, column: str, text_expr: str) -> str:
    """Build CTEs over ``table``: ``docs`` adds the JSON, ``parsed`` adds message fields and ``ev`` keeps valid events."""
    return f"""
    bodies AS (SELECT *, {column} IS NULL AS is_absent, {text_expr} AS body FROM {table}),
    docs AS (SELECT *, {json_object("body")} AS doc FROM bodies),
    parsed AS (
        SELECT *, {json_integer("doc", "unixTime", "BIGINT")} AS unix_time,
            {json_integer("doc", "categoryId", "INTEGER")} AS category_id,
            json_extract_string(doc, '$.ip') AS ip, json_extract_string(doc, '$.actionType') AS action_type
        FROM docs),
    ev AS (SELECT *, unix_time AS t FROM parsed WHERE {IS_VALID_EVENT})"""


TOPIC_EVENTS = decoded("topic_records", "value", "try(decode(value))")
FILE_EVENTS = decoded("partner_lines", "line", "line")

# Reject reason for a row of ``parsed``; null for valid events.
REJECT_REASON = """CASE
    WHEN is_absent OR regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'missing_field'
    WHEN doc IS NULL
        OR (unix_time IS NULL AND json_type(doc, '$.unixTime') <> 'NULL')
        OR (category_id IS NULL AND json_type(doc, '$.categoryId') <> 'NULL') THEN 'malformed'
    WHEN unix_time IS NULL OR category_id IS NULL OR ip IS NULL OR action_type IS NULL THEN 'missing_field'
    WHEN action_type NOT IN ('click', 'view') THEN 'unrecognized_action'
    WHEN unix_time NOT BETWEEN 0 AND 4102444799 THEN 'bad_time' END"""

# Assign each event to its ten sliding windows, aggregate by IP and window, and filter for rule violations.
WINDOWS = f"""
    placed AS (SELECT ev.*, (t // 60 - back) * 60 AS w FROM ev, range(10) r(back)),
    windows AS (SELECT ip, w, {COUNTS}, max(t) AS last_t FROM placed GROUP BY ip, w),
    flagged AS (SELECT * FROM windows WHERE {VIOLATES_RULES})"""

ARCHIVED_WINDOWS = f"{ARCHIVED_EVENTS}, {WINDOWS}"

# Add each event's 11-second micro-batch and the maximum event time across all earlier batches.
BATCHED = """
    slotted AS (SELECT *, epoch_us(arrived_at) // 11000000 AS slot FROM ev),
    horizons AS (
        SELECT slot, max(max(t)) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
        FROM slotted GROUP BY slot),
    batched AS (SELECT * FROM slotted JOIN horizons USING (slot))"""

# Category transitions between consecutive events in the same session.
TRANSITIONS = """
    moves AS (
        SELECT ip, lag(category_id) OVER visit AS from_category, category_id AS to_category
        FROM ev WINDOW visit AS (PARTITION BY ip ORDER BY t, msg_id) QUALIFY t - lag(t) OVER visit < 600)"""


def sessionize_sql(
    table: str, partition_keys: str, time_expr: str, gap_seconds: str = "600"
) -> str:
    """Build a query that adds ``session`` to ``table``; a gap longer than ``gap_seconds`` starts a new session."""
    window_spec = f"PARTITION BY {partition_keys} ORDER BY {time_expr}"
    elapsed_us = (
        f"epoch_us({time_expr}) - epoch_us(lag({time_expr}) OVER ({window_spec}))"
    )
    return f"""
        SELECT *, count(*) FILTER (opens) OVER ({window_spec}) AS session
        FROM (SELECT *, coalesce({elapsed_us} > {gap_seconds} * 1000000::BIGINT, true) AS opens FROM {table})"""
