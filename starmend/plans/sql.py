"""DuckDB SQL stating what each query returns, used to check the Spark jobs.

The SQL is written from the rules of each query, not from the Spark plans:
the replay picks, per key, the last file touching it and then the best action
in that file; time text is parsed with ``strptime`` and shifted by its offset;
Eastern time comes from DuckDB's own time-zone database. The tables are
expected as views named after them (``interactions``, ``interaction_changes``
and so on).

Each ``*_SQL`` constant is one complete query; ``REFERENCE_SQL`` maps query
names to them. Queries whose result is approximate or has no fixed form have
no entry.
"""

from __future__ import annotations

# --- building blocks ------------------------------------------------------------------

_BLANKS = r"[ \t\r\n\f\v]"


def _norm(expr: str) -> str:
    """Action lower-cased with outer white space removed."""
    return f"lower(regexp_replace({expr}, '^{_BLANKS}+|{_BLANKS}+$', '', 'g'))"


def _instant(t: str) -> str:
    """ISO text to a naive UTC TIMESTAMP, or NULL when it is not an instant."""
    return (
        f"(CASE WHEN regexp_full_match({t}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?') "
        f"AND (length({t}) <= 20 OR (substr({t}, 21, 5) <= '18:00' AND CAST(substr({t}, 24, 2) AS INT) < 60)) "
        f"THEN try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S') "
        f"- to_minutes(CASE WHEN length({t}) > 20 THEN "
        f"(CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST(substr({t}, 21, 2) AS INT) * 60 + CAST(substr({t}, 24, 2) AS INT)) ELSE 0 END) END)"
    )


def _eastern(u: str) -> str:
    """Naive UTC TIMESTAMP to naive America/New_York wall clock."""
    return f"timezone('America/New_York', timezone('UTC', {u}))"


def _offset(u: str) -> str:
    return f"date_diff('minute', {u}, {_eastern(u)})"


def _label(u: str) -> str:
    """Eastern wall clock text followed by the offset then in force."""
    off = _offset(u)
    return (
        f"(strftime({_eastern(u)}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE WHEN {off} < 0 THEN '-' ELSE '+' END || "
        f"lpad(CAST(abs({off}) // 60 AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST(abs({off}) % 60 AS VARCHAR), 2, '0'))"
    )


def _batch_month(f: str) -> str:
    last = f"string_split(regexp_replace({f}, '\\.[^.]*$', ''), '_')[-1]"
    return f"(CASE WHEN regexp_full_match({last}, '[0-9]{{6}}') THEN {last} END)"


def _q(c: str) -> str:
    return f'"{c}"'


FACT_COLUMNS = [
    "interaction_id",
    "timestamp",
    "channel",
    "category_id",
    "agent_id",
    "contact_center_id",
    "interaction_start",
    "agent_resolution_timestamp",
    "interaction_end",
    "call_duration_minutes",
    "satisfaction_rating",
]
TIME_COLUMNS = ["timestamp", "interaction_start", "agent_resolution_timestamp", "interaction_end"]

# table -> (change log, key, columns, text columns the fill touches)
TABLES = {
    "interactions": (
        "interaction_changes",
        "interaction_id",
        FACT_COLUMNS,
        ["interaction_id", "channel", "category_id", "agent_id", "contact_center_id"],
    ),
    "agents": (
        "agent_changes",
        "agent_id",
        ["agent_id", "full_name", "contact_center_id", "hire_date", "category_id"],
        ["agent_id", "full_name", "contact_center_id", "category_id"],
    ),
    "contact_centers": (
        "contact_center_changes",
        "contact_center_id",
        ["contact_center_id", "contact_center_name", "location"],
        ["contact_center_id", "contact_center_name", "location"],
    ),
    "service_categories": (
        "service_category_changes",
        "category_id",
        ["category_id", "category_name", "department"],
        ["category_id", "category_name", "department"],
    ),
}


def _replay_ctes(table: str, source_filter: str = "TRUE") -> str:
    """CTEs ending in ``<table>_replayed``: the table after its selected change files."""
    changes, key, cols, fill = TABLES[table]
    k = _q(key)
    col_list = ", ".join(_q(c) for c in cols)
    c_list = ", ".join(f"c.{_q(c)}" for c in cols)
    filled = ", ".join(
        f"CASE WHEN (SELECT f FROM {table}_fill) THEN coalesce({_q(c)}, 'Unknown') ELSE {_q(c)} END AS {_q(c)}"
        if c in fill
        else _q(c)
        for c in cols
    )
    act = _norm("action")
    return f"""{table}_ch AS (
  SELECT *, {act} AS _act,
         CASE {act} WHEN 'add' THEN 3 WHEN 'update' THEN 2 WHEN 'delete' THEN 1 END AS _pri
  FROM {changes} WHERE {source_filter}
),
{table}_last AS (SELECT {k} AS _k, max(source_file) AS _f FROM {table}_ch GROUP BY {k}),
{table}_best AS (
  SELECT c.{k} AS _k, max(c._pri) AS _p
  FROM {table}_ch c JOIN {table}_last l ON c.{k} IS NOT DISTINCT FROM l._k AND c.source_file = l._f
  GROUP BY c.{k}
),
{table}_rows AS (
  SELECT {col_list} FROM {table} s
  WHERE NOT EXISTS (SELECT 1 FROM {table}_last l WHERE l._k IS NOT DISTINCT FROM s.{k})
  UNION ALL
  SELECT {c_list}
  FROM {table}_ch c
  JOIN {table}_last l ON c.{k} IS NOT DISTINCT FROM l._k AND c.source_file = l._f
  JOIN {table}_best b ON c.{k} IS NOT DISTINCT FROM b._k AND c._pri = b._p
  WHERE c._act <> 'delete'
),
{table}_fill AS (SELECT EXISTS (SELECT 1 FROM {table}_ch WHERE _act IN ('add', 'update')) AS f),
{table}_replayed AS (SELECT {filled} FROM {table}_rows)"""


def _star_ctes(source_filter: str = "TRUE") -> str:
    """Replayed tables, repaired fact (raw time text) and final (localized) fact."""
    parts = [_replay_ctes(t, source_filter) for t in ("agents", "contact_centers", "service_categories", "interactions")]
    repaired = ", ".join(
        {
            "agent_id": "CASE WHEN agent_id IN (SELECT agent_id FROM agents_replayed WHERE agent_id IS NOT NULL) "
            "THEN agent_id ELSE 'Unknown' END AS agent_id",
            "contact_center_id": "CASE WHEN contact_center_id IN (SELECT contact_center_id FROM contact_centers_replayed "
            "WHERE contact_center_id IS NOT NULL) THEN contact_center_id ELSE 'Unknown' END AS contact_center_id",
            "category_id": "CASE WHEN category_id IN (SELECT category_id FROM service_categories_replayed "
            "WHERE category_id IS NOT NULL) THEN category_id ELSE 'Unknown' END AS category_id",
        }.get(c, _q(c))
        for c in FACT_COLUMNS
    )
    final = ", ".join(
        f"{_label(_instant(_q(c)))} AS {_q(c)}" if c in TIME_COLUMNS else _q(c) for c in FACT_COLUMNS
    )
    instants = ", ".join(
        f"{_instant(_q(c))} AS {_q(c)}" if c in TIME_COLUMNS else _q(c) for c in FACT_COLUMNS
    )
    parts.append(f"repaired AS (SELECT {repaired} FROM interactions_replayed)")
    parts.append(f"repaired_instants AS (SELECT {instants} FROM repaired)")
    parts.append(f"final_fact AS (SELECT {final} FROM repaired)")
    return ",\n".join(parts)


def _months_filter(months: list[str]) -> str:
    items = ", ".join(f"'{m}'" for m in months)
    return f"coalesce({_batch_month('source_file')} IN ({items}), FALSE)"


_REPORT_CTE = """report AS (
  SELECT substr(f.interaction_end, 1, 7) AS month, c.contact_center_name, s.department,
         CAST(count(f.interaction_id) AS BIGINT) AS total_interactions,
         CAST(sum(CASE WHEN lower(f.channel) = 'phone' THEN 1 ELSE 0 END) AS BIGINT) AS total_calls,
         coalesce(sum(f.call_duration_minutes), 0.0) AS total_call_duration
  FROM final_fact f
  LEFT JOIN contact_centers_replayed c ON f.contact_center_id = c.contact_center_id
  LEFT JOIN service_categories_replayed s ON f.category_id = s.category_id
  GROUP BY 1, 2, 3
)"""

_REPORT_ORDER = "ORDER BY month ASC NULLS LAST, contact_center_name ASC NULLS LAST, department ASC NULLS LAST"

_CALL_TOTALS_CTE = """call_totals AS (
  SELECT contact_center_name, sum(total_call_duration) AS total_call_duration,
         CAST(sum(total_calls) AS BIGINT) AS total_calls,
         CASE WHEN sum(total_calls) <> 0 THEN sum(total_call_duration) / sum(total_calls) END AS avg_call_duration
  FROM report WHERE contact_center_name IS NOT NULL GROUP BY contact_center_name
)"""

_BY_MONTH_CTE = """by_month AS (
  SELECT month, CAST(sum(total_interactions) AS BIGINT) AS total_interactions
  FROM report WHERE month IS NOT NULL GROUP BY month
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


STAR = _star_ctes()

# --- replay and its single steps --------------------------------------------------------

REPLAY_INTERACTIONS_SQL = _with(_replay_ctes("interactions")) + "SELECT " + ", ".join(
    f"{_instant(_q(c))} AS {_q(c)}" if c in TIME_COLUMNS else _q(c) for c in FACT_COLUMNS
) + " FROM interactions_replayed"

FINAL_AGENTS_SQL = _with(_replay_ctes("agents")) + "SELECT * FROM agents_replayed"
FINAL_CONTACT_CENTERS_SQL = _with(_replay_ctes("contact_centers")) + "SELECT * FROM contact_centers_replayed"
FINAL_SERVICE_CATEGORIES_SQL = _with(_replay_ctes("service_categories")) + "SELECT * FROM service_categories_replayed"

_JANUARY = "source_file = 'interactions_delta_202601.csv'"

APPLY_DELTA_ONE_FILE_SQL = _with(_replay_ctes("interactions", _JANUARY)) + "SELECT " + ", ".join(
    f"{_instant(_q(c))} AS {_q(c)}" if c in TIME_COLUMNS else _q(c) for c in FACT_COLUMNS
) + " FROM interactions_replayed"

DELTA_DELETE_SQL = f"""SELECT * FROM interactions s
WHERE NOT EXISTS (
  SELECT 1 FROM interaction_changes c
  WHERE {_JANUARY} AND {_norm('c.action')} = 'delete' AND c.interaction_id IS NOT DISTINCT FROM s.interaction_id
)"""


def _upsert_sql(action: str) -> str:
    fill = TABLES["interactions"][3]
    cols = ", ".join(f"coalesce({_q(c)}, 'Unknown') AS {_q(c)}" if c in fill else _q(c) for c in FACT_COLUMNS)
    plain = ", ".join(_q(c) for c in FACT_COLUMNS)
    return f"""WITH rows AS (SELECT {plain} FROM interaction_changes WHERE {_JANUARY} AND {_norm('action')} = '{action}'),
merged AS (
  SELECT {plain} FROM interactions s
  WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.interaction_id IS NOT DISTINCT FROM s.interaction_id)
  UNION ALL SELECT {plain} FROM rows
)
SELECT {cols} FROM merged"""


DELTA_UPDATE_SQL = _upsert_sql("update")
DELTA_ADD_SQL = _upsert_sql("add")

FILL_UNKNOWN_SQL = """SELECT coalesce(agent_id, 'Unknown') AS agent_id, coalesce(full_name, 'Unknown') AS full_name,
  coalesce(contact_center_id, 'Unknown') AS contact_center_id, hire_date,
  coalesce(category_id, 'Unknown') AS category_id
FROM agents"""

# --- repair, joins, final fact ------------------------------------------------------------

REPAIR_FOREIGN_KEYS_SQL = _with(STAR) + "SELECT * FROM repaired_instants"

ORPHAN_FOREIGN_KEYS_SQL = _with(STAR) + """
SELECT 'agent_id' AS fk_column, agent_id AS missing_value, count(*) AS rows FROM interactions_replayed f
WHERE NOT EXISTS (SELECT 1 FROM agents_replayed d WHERE d.agent_id = f.agent_id) GROUP BY agent_id
UNION ALL
SELECT 'contact_center_id', contact_center_id, count(*) FROM interactions_replayed f
WHERE NOT EXISTS (SELECT 1 FROM contact_centers_replayed d WHERE d.contact_center_id = f.contact_center_id)
GROUP BY contact_center_id
UNION ALL
SELECT 'category_id', category_id, count(*) FROM interactions_replayed f
WHERE NOT EXISTS (SELECT 1 FROM service_categories_replayed d WHERE d.category_id = f.category_id)
GROUP BY category_id"""

JOIN_CONTACT_CENTER_SQL = _with(STAR) + """
SELECT f.interaction_id, f.contact_center_id, c.contact_center_name
FROM repaired f LEFT JOIN contact_centers_replayed c ON f.contact_center_id = c.contact_center_id"""

JOIN_DEPARTMENT_SQL = _with(STAR) + """
SELECT f.interaction_id, f.category_id, s.department
FROM repaired f LEFT JOIN service_categories_replayed s ON f.category_id = s.category_id"""

REFRESH_STAR_SCHEMA_SQL = _with(STAR) + "SELECT * FROM final_fact"

WITHDRAW_CHANGE_FILE_SQL = _with(_star_ctes("source_file <> 'interactions_delta_202602.csv'")) + "SELECT * FROM final_fact"

REFRESH_SELECTED_MONTHS_SQL = _with(_star_ctes(_months_filter(["202601", "202603"]))) + "SELECT * FROM final_fact"

PUBLISH_TABLES_CSV_SQL = _with(STAR) + "SELECT " + ", ".join(
    f"CAST({_q(c)} AS VARCHAR) AS {_q(c)}" for c in FACT_COLUMNS
) + " FROM final_fact"

MONTH_BUCKET_SQL = _with(STAR) + """
SELECT interaction_id, substr(""" + _label(_instant("interaction_end")) + """, 1, 7) AS month,
       strftime(""" + _instant("interaction_end") + """, '%Y-%m') AS utc_month
FROM repaired"""

UTC_EASTERN_MONTH_SHIFT_SQL = (
    "WITH mb AS (" + MONTH_BUCKET_SQL + ")\n"
    "SELECT utc_month, month, count(*) AS rows FROM mb\n"
    "WHERE month IS NOT NULL AND utc_month IS NOT NULL AND month <> utc_month GROUP BY utc_month, month"
)

CLOCK_CHANGE_CALLS_SQL = _with(
    STAR,
    "spans AS (SELECT interaction_id, "
    + _instant("interaction_start") + " AS us, "
    + _instant("interaction_end") + " AS ue FROM repaired)",
    "labelled AS (SELECT interaction_id, us, ue, " + _label("us") + " AS ls, " + _label("ue") + " AS le FROM spans)",
) + """
SELECT interaction_id, ls AS interaction_start, le AS interaction_end,
       date_diff('second', us, ue) / 60.0 AS minutes
FROM labelled WHERE ls IS NOT NULL AND le IS NOT NULL AND right(ls, 6) <> right(le, 6)"""

FLAG_CALLS_SQL = _with(STAR) + """
SELECT channel, CASE WHEN lower(channel) = 'phone' THEN 1 ELSE 0 END AS is_call, count(*) AS rows
FROM final_fact GROUP BY channel"""

OPEN_INTERACTIONS_SQL = _with(STAR) + """
SELECT interaction_id, contact_center_id, agent_id, channel, interaction_start
FROM final_fact WHERE interaction_end IS NULL"""

REPAIRED_SHARE_BY_MONTH_SQL = _with(STAR) + """
SELECT substr(interaction_end, 1, 7) AS month, count(*) AS rows,
       count(*) FILTER (WHERE agent_id = 'Unknown') AS unknown_agent,
       count(*) FILTER (WHERE contact_center_id = 'Unknown') AS unknown_center,
       count(*) FILTER (WHERE category_id = 'Unknown') AS unknown_category
FROM final_fact GROUP BY 1"""

AGENT_MONTHLY_WORKLOAD_SQL = _with(STAR) + """
SELECT substr(interaction_end, 1, 7) AS month, agent_id,
       count(interaction_id) AS interactions,
       CAST(sum(CASE WHEN lower(channel) = 'phone' THEN 1 ELSE 0 END) AS BIGINT) AS calls,
       coalesce(sum(call_duration_minutes), 0.0) AS call_minutes
FROM final_fact GROUP BY 1, 2"""

AGENT_CENTER_MISMATCH_SQL = _with(STAR) + """,
marked AS (
  SELECT f.agent_id,
         NOT EXISTS (SELECT 1 FROM agents_replayed a
                     WHERE a.agent_id = f.agent_id AND a.contact_center_id = f.contact_center_id) AS mismatched
  FROM final_fact f WHERE f.agent_id <> 'Unknown'
)
SELECT agent_id, count(*) AS fact_rows, count(*) FILTER (WHERE mismatched) AS mismatched_rows
FROM marked GROUP BY agent_id HAVING count(*) FILTER (WHERE mismatched) > 0"""

SATISFACTION_BY_CENTER_MONTH_SQL = _with(STAR) + """
SELECT substr(f.interaction_end, 1, 7) AS month, c.contact_center_name,
       count(*) AS rated_interactions, avg(f.satisfaction_rating) AS avg_rating,
       count(*) FILTER (WHERE f.satisfaction_rating <= 2) AS low_ratings
FROM final_fact f LEFT JOIN contact_centers_replayed c ON f.contact_center_id = c.contact_center_id
WHERE f.satisfaction_rating IS NOT NULL
GROUP BY 1, 2"""

# --- report and questions --------------------------------------------------------------------

SUPPORT_REPORT_SQL = _with(STAR, _REPORT_CTE) + "SELECT * FROM report " + _REPORT_ORDER

REPORT_SELECTED_MONTHS_SQL = (
    _with(_star_ctes(_months_filter(["202602"])), _REPORT_CTE) + "SELECT * FROM report " + _REPORT_ORDER
)

REPORT_FORMAT_ROUND_TRIP_SQL = _with(STAR, _REPORT_CTE) + """
SELECT fmt AS format, report.* FROM report, (VALUES ('csv'), ('json'), ('parquet')) v(fmt)"""

INTERACTIONS_BY_CENTER_SQL = _with(STAR, _REPORT_CTE) + """
SELECT contact_center_name, CAST(sum(total_interactions) AS BIGINT) AS total_interactions
FROM report WHERE contact_center_name IS NOT NULL GROUP BY contact_center_name"""

INTERACTIONS_BY_MONTH_SQL = _with(STAR, _REPORT_CTE, _BY_MONTH_CTE) + "SELECT * FROM by_month"

BUSIEST_MONTH_SQL = (
    _with(STAR, _REPORT_CTE, _BY_MONTH_CTE)
    + "SELECT * FROM by_month ORDER BY total_interactions DESC, month ASC LIMIT 1"
)

CALL_TOTALS_BY_CENTER_SQL = _with(STAR, _REPORT_CTE, _CALL_TOTALS_CTE) + "SELECT * FROM call_totals"

LONGEST_AVG_CALL_SQL = (
    _with(STAR, _REPORT_CTE, _CALL_TOTALS_CTE)
    + "SELECT * FROM call_totals ORDER BY avg_call_duration DESC NULLS LAST, contact_center_name ASC LIMIT 1"
)

AVG_CALL_RANKING_SQL = _with(STAR, _REPORT_CTE, _CALL_TOTALS_CTE) + """
SELECT contact_center_name, avg_call_duration, total_calls,
       CAST(row_number() OVER (ORDER BY avg_call_duration DESC NULLS LAST, contact_center_name ASC) AS INT) AS position
FROM call_totals"""

DEPARTMENT_MONTHLY_VOLUME_SQL = _with(STAR, _REPORT_CTE) + """
SELECT month, department, CAST(sum(total_interactions) AS BIGINT) AS total_interactions,
       CAST(sum(total_calls) AS BIGINT) AS total_calls, sum(total_call_duration) AS total_call_duration
FROM report GROUP BY month, department"""

BUSINESS_ANSWERS_SQL = _with(STAR, _REPORT_CTE, _CALL_TOTALS_CTE, _BY_MONTH_CTE) + """
SELECT 1 AS question, contact_center_name AS answer_key, CAST(sum(total_interactions) AS BIGINT) AS total_interactions,
       CAST(NULL AS DOUBLE) AS total_call_duration, CAST(NULL AS BIGINT) AS total_calls,
       CAST(NULL AS DOUBLE) AS avg_call_duration
FROM report WHERE contact_center_name IS NOT NULL GROUP BY contact_center_name
UNION ALL
SELECT * FROM (SELECT 2, month, total_interactions, NULL, NULL, NULL FROM by_month
               ORDER BY total_interactions DESC, month ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 3, contact_center_name, NULL, total_call_duration, total_calls, avg_call_duration
               FROM call_totals ORDER BY avg_call_duration DESC NULLS LAST, contact_center_name ASC LIMIT 1)"""

_NAMED_CALLS = """named_calls AS (
  SELECT c.contact_center_name, f.*
  FROM repaired_instants f JOIN contact_centers_replayed c ON f.contact_center_id = c.contact_center_id
  WHERE c.contact_center_name IS NOT NULL AND lower(f.channel) = 'phone'
)"""

WRAP_UP_DELAY_SQL = _with(STAR, _NAMED_CALLS) + """
SELECT contact_center_name, count(*) AS phone_calls,
       count(*) FILTER (WHERE interaction_end > agent_resolution_timestamp) AS delayed_calls,
       sum(date_diff('second', agent_resolution_timestamp, interaction_end) / 60.0) AS total_delay_minutes,
       sum(date_diff('second', agent_resolution_timestamp, interaction_end) / 60.0) / count(*) AS avg_delay_minutes
FROM named_calls
WHERE agent_resolution_timestamp IS NOT NULL AND interaction_end IS NOT NULL
GROUP BY contact_center_name"""

AGENT_WORK_TIME_SQL = _with(STAR, _NAMED_CALLS) + """
SELECT contact_center_name, count(*) AS phone_calls,
       sum(date_diff('second', interaction_start, agent_resolution_timestamp) / 60.0) AS total_work_minutes,
       sum(date_diff('second', interaction_start, agent_resolution_timestamp) / 60.0) / count(*) AS avg_work_minutes
FROM named_calls
WHERE interaction_start IS NOT NULL AND agent_resolution_timestamp IS NOT NULL
GROUP BY contact_center_name"""

CALL_LENGTH_DRIVERS_SQL = _with(STAR, _NAMED_CALLS) + """, calls AS (
  SELECT contact_center_name, category_id,
         date_diff('second', interaction_start, agent_resolution_timestamp) / 60.0 AS work,
         date_diff('second', agent_resolution_timestamp, interaction_end) / 60.0 AS delay
  FROM named_calls
  WHERE interaction_start IS NOT NULL AND agent_resolution_timestamp IS NOT NULL AND interaction_end IS NOT NULL
), usual AS (SELECT category_id, avg(work) AS category_work FROM calls GROUP BY 1),
overall AS (SELECT avg(work) AS all_work, avg(delay) AS all_delay FROM calls)
SELECT contact_center_name, count(*) AS phone_calls, avg(work + delay) AS avg_minutes,
       any_value(all_work + all_delay) AS overall_minutes, avg(delay) - any_value(all_delay) AS delay_effect,
       avg(category_work) - any_value(all_work) AS mix_effect, avg(work) - avg(category_work) AS work_effect
FROM calls JOIN usual ON calls.category_id IS NOT DISTINCT FROM usual.category_id CROSS JOIN overall
GROUP BY contact_center_name"""

CHANNEL_MIX_BY_CENTER_SQL = _with(STAR) + """
SELECT c.contact_center_name, lower(f.channel) AS channel, count(*) AS rows
FROM repaired f LEFT JOIN contact_centers_replayed c ON f.contact_center_id = c.contact_center_id
GROUP BY 1, 2"""

# --- time texts of the snapshot -------------------------------------------------------------------

_TEXTS = """texts AS (
  SELECT DISTINCT raw_text FROM (
    SELECT "timestamp" AS raw_text FROM interactions UNION ALL SELECT interaction_start FROM interactions
    UNION ALL SELECT agent_resolution_timestamp FROM interactions UNION ALL SELECT interaction_end FROM interactions
  ) WHERE raw_text IS NOT NULL
)"""

PARSE_UTC_SQL = _with(_TEXTS) + (
    f"SELECT raw_text, strftime({_instant('raw_text')}, '%Y-%m-%d %H:%M:%S') AS utc_text FROM texts"
)

TO_EASTERN_SQL = _with(_TEXTS, f"p AS (SELECT raw_text, {_instant('raw_text')} AS u FROM texts)") + (
    f"SELECT raw_text, strftime({_eastern('u')}, '%Y-%m-%d %H:%M:%S') AS eastern_text, "
    f"CAST({_offset('u')} AS INT) AS offset_minutes, {_label('u')} AS label FROM p"
)

LOCALIZE_TIMESTAMPS_SQL = "SELECT " + ", ".join(
    f"{_label(_instant(_q(c)))} AS {_q(c)}" if c in TIME_COLUMNS else _q(c) for c in FACT_COLUMNS
) + " FROM interactions"

# --- audits of the change logs -------------------------------------------------------------------------


def _each_log(template: str) -> str:
    """``template`` once per change log, with {log} {key} {table} filled in, glued by UNION ALL."""
    parts = []
    for table, (log, key, _, _) in TABLES.items():
        parts.append(template.replace("{log}", log).replace("{key}", _q(key)).replace("{table}", table))
    return "\nUNION ALL\n".join(parts)


NORMALIZE_ACTION_SQL = _each_log(
    "SELECT '{log}' AS \"table\", action AS raw_action, " + _norm("action") + " AS action, count(*) AS rows "
    "FROM {log} GROUP BY action"
)

INVALID_ACTIONS_SQL = _each_log(
    "SELECT '{log}' AS \"table\", source_file, action AS raw_action, count(*) AS rows FROM {log} "
    "WHERE coalesce(" + _norm("action") + " NOT IN ('add', 'update', 'delete'), TRUE) "
    "GROUP BY source_file, action"
)

DELTA_BATCH_MONTH_SQL = _each_log(
    "SELECT '{log}' AS \"table\", source_file, " + _batch_month("source_file") + " AS batch_month, "
    "CAST(row_number() OVER (ORDER BY source_file) AS INT) AS batch_order, count(*) AS rows "
    "FROM {log} GROUP BY source_file"
)

DELTA_MONTH_FILTER_SQL = _each_log(
    "SELECT '{log}' AS \"table\", source_file, " + _batch_month("source_file") + " AS batch_month, count(*) AS rows "
    "FROM {log} WHERE " + _months_filter(["202601", "202603"]) + " GROUP BY source_file"
)

CHANGE_BATCH_SUMMARY_SQL = _each_log(
    "SELECT * FROM (SELECT '{log}' AS \"table\", source_file, " + _norm("action") + " AS action, count(*) AS rows, "
    "count(DISTINCT {key}) AS distinct_keys, count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows, "
    "bool_or(" + _norm("action") + " IN ('add', 'update')) OVER (PARTITION BY source_file) AS fills "
    "FROM {log} GROUP BY source_file, " + _norm("action") + ")"
)

CONFLICTING_CHANGES_SQL = _each_log(
    "SELECT \"table\", source_file, key_value, "
    "list_filter(['add', 'update', 'delete'], lambda a: list_contains(acts, a)) AS actions, "
    "CASE WHEN list_contains(acts, 'add') THEN 'add' WHEN list_contains(acts, 'update') THEN 'update' "
    "ELSE 'delete' END AS winner, rows FROM ("
    "SELECT '{log}' AS \"table\", source_file, CAST({key} AS VARCHAR) AS key_value, "
    "list(DISTINCT " + _norm("action") + ") AS acts, count(*) AS rows "
    "FROM {log} GROUP BY source_file, {key}) WHERE len(acts) >= 2"
)

DUPLICATE_SNAPSHOT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS \"table\", CAST({_q(key)} AS VARCHAR) AS key_value, count(*) AS rows, "
    f"count(DISTINCT ({', '.join(_q(c) for c in cols)})) AS distinct_rows "
    f"FROM {table} GROUP BY {_q(key)} HAVING count(*) >= 2"
    for table, (_, key, cols, _) in TABLES.items()
)


def _absent_sql(table: str) -> str:
    log, key, _, _ = TABLES[table]
    k = _q(key)
    return f"""SELECT '{table}' AS "table", c.source_file, c._act AS action, count(*) AS rows,
  count(*) FILTER (WHERE NOT (CASE
    WHEN EXISTS (SELECT 1 FROM {log} e WHERE e.{k} IS NOT DISTINCT FROM c.{k} AND e.source_file < c.source_file)
    THEN (SELECT max(CASE {_norm('e.action')} WHEN 'add' THEN 3 WHEN 'update' THEN 2 ELSE 1 END) >= 2 FROM {log} e
          WHERE e.{k} IS NOT DISTINCT FROM c.{k}
            AND e.source_file = (SELECT max(g.source_file) FROM {log} g
                                 WHERE g.{k} IS NOT DISTINCT FROM c.{k} AND g.source_file < c.source_file))
    ELSE EXISTS (SELECT 1 FROM {table} s WHERE s.{k} IS NOT DISTINCT FROM c.{k}) END)) AS absent_rows
FROM (SELECT *, {_norm('action')} AS _act FROM {log}) c
GROUP BY c.source_file, c._act"""


CHANGES_FOR_ABSENT_KEYS_SQL = "\nUNION ALL\n".join(_absent_sql(t) for t in TABLES)

LATE_CHANGES_SQL = f"""WITH r AS (
  SELECT source_file, {_norm('action')} AS action,
         strftime({_eastern(_instant('interaction_end'))}, '%Y-%m') AS restated_month,
         CASE WHEN {_batch_month('source_file')} IS NOT NULL
              THEN substr({_batch_month('source_file')}, 1, 4) || '-' || substr({_batch_month('source_file')}, 5, 2) END
           AS file_month
  FROM interaction_changes WHERE {_norm('action')} IN ('add', 'update')
)
SELECT source_file, action, restated_month, file_month, restated_month < file_month AS is_late, count(*) AS rows
FROM r GROUP BY source_file, action, restated_month, file_month"""

_BAD_TIME = "\nUNION ALL\n".join(
    f"SELECT '<table>' AS \"table\", <src> AS source_file, interaction_id, '{c}' AS column_name, "
    f"{_q(c)} AS raw_value FROM <table> WHERE {_q(c)} IS NOT NULL AND {_instant(_q(c))} IS NULL"
    for c in TIME_COLUMNS
)

MALFORMED_TIMESTAMPS_SQL = (
    _BAD_TIME.replace("<table>", "interactions").replace("<src>", "CAST(NULL AS VARCHAR)")
    + "\nUNION ALL\n"
    + _BAD_TIME.replace("<table>", "interaction_changes").replace("<src>", "source_file")
)

REQUIRE_COLUMNS_SQL = """SELECT v.t AS "table", v.c AS required_column,
  EXISTS (SELECT 1 FROM information_schema.columns i WHERE i.table_name = v.t AND i.column_name = v.c) AS present
FROM (VALUES ('interactions', 'interaction_id'), ('agents', 'agent_id'),
             ('contact_centers', 'contact_center_id'), ('service_categories', 'category_id'),
             ('interaction_changes', 'action'), ('agent_changes', 'action'),
             ('contact_center_changes', 'action'), ('service_category_changes', 'action'),
             ('interactions', 'interaction_end')) v(t, c)"""

# --- file round trips --------------------------------------------------------------------------------------

SCAN_CHANGE_FILES_SQL = "SELECT " + ", ".join(
    [f"nullif({_q(c)}, '') AS {_q(c)}" if c not in ("call_duration_minutes", "satisfaction_rating") else _q(c)
     for c in FACT_COLUMNS]
    + ["nullif(action, '') AS action", "source_file"]
) + " FROM interaction_changes"

LOAD_SNAPSHOT_CSV_SQL = "SELECT " + ", ".join(
    f"nullif({_q(c)}, '') AS {_q(c)}" if c not in ("call_duration_minutes", "satisfaction_rating") else _q(c)
    for c in FACT_COLUMNS
) + " FROM interactions"

# --- staffing, history and feeds ---------------------------------------------------------------------------


def _midnight(day: str) -> str:
    """Naive UTC TIMESTAMP at which a day begins in America/New_York."""
    return f"timezone('UTC', timezone('America/New_York', CAST({day} AS TIMESTAMP)))"


def _day_slices(table: str, key: str, end: str, condition: str) -> str:
    """CTEs ending in ``slices``: the time from interaction_start to ``end``, cut at Eastern midnight."""
    return f"""spans AS (
  SELECT {key} AS k, {_instant('interaction_start')} AS s, {_instant(end)} AS e FROM interactions_replayed
  WHERE {key} IN (SELECT {key} FROM {table}_replayed) AND {condition}
),
days AS (
  SELECT k, s, e, CAST(unnest(generate_series(date_trunc('day', {_eastern('s')}),
                                              date_trunc('day', {_eastern("e - INTERVAL 1 MICROSECOND")}), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE e > s
),
slices AS (SELECT k, day, greatest(s, {_midnight('day')}) AS s, least(e, {_midnight('day + 1')}) AS e FROM days)"""


PEAK_CONCURRENT_CALLS_SQL = _with(
    _replay_ctes("interactions"),
    _replay_ctes("contact_centers"),
    _day_slices("contact_centers", "contact_center_id", "interaction_end", "lower(channel) = 'phone'"),
    "starts AS (SELECT DISTINCT k, day, s FROM slices)",
    "counts AS (SELECT a.k, a.day, a.s, count(*) AS n FROM starts a JOIN slices b "
    "ON a.k = b.k AND a.day = b.day AND b.s <= a.s AND b.e > a.s GROUP BY a.k, a.day, a.s)",
) + """SELECT k AS contact_center_id, day, n AS peak_calls, s AS peak_start FROM counts
QUALIFY row_number() OVER (PARTITION BY k, day ORDER BY n DESC, s) = 1"""

# Handled time: each slice adds what lies behind the latest end before it.
AGENT_UTILIZATION_SQL = _with(
    _replay_ctes("interactions"),
    _replay_ctes("agents"),
    _day_slices("agents", "agent_id", "agent_resolution_timestamp", "TRUE"),
    "covered AS (SELECT k, day, s, e, max(e) OVER (PARTITION BY k, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
    "AS before FROM slices)",
    "totals AS (SELECT k, day, count(*) AS n, sum(greatest(date_diff('microsecond', greatest(s, coalesce(before, s)), e), 0)) / 60e6 AS busy, "
    "date_diff('microsecond', min(s), max(e)) / 60e6 AS whole FROM covered GROUP BY k, day)",
) + """SELECT k AS agent_id, day, n AS interactions, busy AS handled_minutes, whole AS working_minutes, busy / whole AS utilization
FROM totals"""


def _history_sql(table: str, column: str) -> str:
    """Versions found state by state: every member's values after every file."""
    log, key, _, _ = TABLES[table]
    act = _norm("action")
    month = "substr({m}, 1, 4) || '-' || substr({m}, 5, 2)"
    return f"""(WITH files AS (
  SELECT CAST(NULL AS VARCHAR) AS file, 0 AS i
  UNION ALL SELECT source_file, row_number() OVER (ORDER BY source_file) FROM (SELECT DISTINCT source_file FROM {log})
),
touched AS (
  SELECT {key} AS k, i, source_file, max(CASE {act} WHEN 'add' THEN 3 WHEN 'update' THEN 2 ELSE 1 END) AS p
  FROM {log} JOIN files ON file = source_file GROUP BY ALL
),
members AS (SELECT {key} AS k FROM {table} UNION SELECT k FROM touched),
latest AS (
  SELECT m.k, f.i, max(t.i) AS at FROM members m CROSS JOIN files f
  LEFT JOIN touched t ON t.k IS NOT DISTINCT FROM m.k AND t.i <= f.i GROUP BY m.k, f.i
),
present AS (
  SELECT DISTINCT l.k, l.i, coalesce(s.{column}, 'Unknown') AS v
  FROM latest l JOIN {table} s ON s.{key} IS NOT DISTINCT FROM l.k WHERE l.at IS NULL
  UNION
  SELECT l.k, l.i, coalesce(c.{column}, 'Unknown')
  FROM latest l JOIN touched t ON t.k IS NOT DISTINCT FROM l.k AND t.i = l.at
  JOIN {log} c ON c.{key} IS NOT DISTINCT FROM t.k AND c.source_file = t.source_file
    AND CASE {_norm('c.action')} WHEN 'add' THEN 3 WHEN 'update' THEN 2 ELSE 1 END = t.p
  WHERE t.p > 1
),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY k, v ORDER BY i) AS run FROM present),
versions AS (SELECT k, v, min(i) AS first, max(i) + 1 AS behind FROM runs GROUP BY k, v, run)
SELECT '{table}' AS dimension, k AS member_id, v AS value, a.file AS from_file, b.file AS to_file,
       {month.replace('{m}', _batch_month('a.file'))} AS from_month, {month.replace('{m}', _batch_month('b.file'))} AS to_month
FROM versions JOIN files a ON a.i = first LEFT JOIN files b ON b.i = behind)"""


DIMENSION_HISTORY_SQL = (
    _history_sql("agents", "contact_center_id") + "\nUNION ALL\n" + _history_sql("contact_centers", "contact_center_name")
)

_STAR_BEFORE = _with(_star_ctes(_months_filter(["202601", "202602"]))) + "SELECT * FROM final_fact"
_STAR_NOW = _with(STAR) + "SELECT * FROM final_fact"

_REFERENCES = {"agent_id": "agents", "contact_center_id": "contact_centers", "category_id": "service_categories"}


def _folded(c: str) -> str:
    return f"trim(lower({c}), ' ' || chr(9) || chr(10) || chr(13))"


def _meant(c: str) -> str:
    """The key that a misspelt reference means, else NULL."""
    return f"(SELECT k FROM {c}_keys WHERE folded = {_folded('r.' + c)} AND k <> r.{c} AND r.{c} <> 'Unknown')"


RESTORE_MISSPELT_KEYS_SQL = _with(
    STAR,
    *(
        f"{c}_keys AS (SELECT {_folded(c)} AS folded, min({c}) AS k FROM {t}_replayed WHERE {c} IS NOT NULL "
        f"GROUP BY 1 HAVING count(DISTINCT {c}) = 1)"
        for c, t in _REFERENCES.items()
    ),
    "spelt AS (SELECT r.*, " + ", ".join(f"{_meant(c)} AS {c}_meant" for c in _REFERENCES) + " FROM interactions_replayed r)",
) + "SELECT " + ", ".join(
    f"coalesce({c}_meant, {c})" if c in _REFERENCES else _instant(_q(c)) if c in TIME_COLUMNS else _q(c) for c in FACT_COLUMNS
) + """, 'update' FROM spelt
WHERE interaction_id <> 'Unknown' AND interaction_id IN (
  SELECT interaction_id FROM spelt WHERE coalesce(agent_id_meant, contact_center_id_meant, category_id_meant) IS NOT NULL)"""

EXPORT_FACT_CHANGES_SQL = f"""WITH was AS MATERIALIZED ({_STAR_BEFORE}),
now AS MATERIALIZED ({_STAR_NOW}),
ids AS (SELECT DISTINCT interaction_id AS id FROM (SELECT * FROM was EXCEPT ALL SELECT * FROM now)
        UNION SELECT interaction_id FROM (SELECT * FROM now EXCEPT ALL SELECT * FROM was))
SELECT now.*, CASE WHEN EXISTS (SELECT 1 FROM was WHERE was.interaction_id IS NOT DISTINCT FROM now.interaction_id)
                   THEN 'update' ELSE 'add' END AS action
FROM now JOIN ids ON now.interaction_id IS NOT DISTINCT FROM id
UNION ALL
SELECT id, {', '.join('NULL' for _ in FACT_COLUMNS[1:])}, 'delete' FROM ids
WHERE NOT EXISTS (SELECT 1 FROM now WHERE now.interaction_id IS NOT DISTINCT FROM id)"""

REFERENCE_SQL = {
    "peak_concurrent_calls": PEAK_CONCURRENT_CALLS_SQL,
    "agent_utilization": AGENT_UTILIZATION_SQL,
    "dimension_history": DIMENSION_HISTORY_SQL,
    "export_fact_changes": EXPORT_FACT_CHANGES_SQL,
    "call_length_drivers": CALL_LENGTH_DRIVERS_SQL,
    "withdraw_change_file": WITHDRAW_CHANGE_FILE_SQL,
    "restore_misspelt_keys": RESTORE_MISSPELT_KEYS_SQL,
    "replay_interactions": REPLAY_INTERACTIONS_SQL,
    "stream_interaction_changes": REPLAY_INTERACTIONS_SQL,
    "final_agents": FINAL_AGENTS_SQL,
    "scan_json_tables": FINAL_AGENTS_SQL,
    "final_contact_centers": FINAL_CONTACT_CENTERS_SQL,
    "final_service_categories": FINAL_SERVICE_CATEGORIES_SQL,
    "apply_delta_one_file": APPLY_DELTA_ONE_FILE_SQL,
    "delta_delete": DELTA_DELETE_SQL,
    "delta_update": DELTA_UPDATE_SQL,
    "delta_add": DELTA_ADD_SQL,
    "fill_unknown": FILL_UNKNOWN_SQL,
    "repair_foreign_keys": REPAIR_FOREIGN_KEYS_SQL,
    "orphan_foreign_keys": ORPHAN_FOREIGN_KEYS_SQL,
    "join_contact_center": JOIN_CONTACT_CENTER_SQL,
    "join_department": JOIN_DEPARTMENT_SQL,
    "refresh_star_schema": REFRESH_STAR_SCHEMA_SQL,
    "incremental_refresh": REFRESH_STAR_SCHEMA_SQL,
    "publish_tables_parquet": REFRESH_STAR_SCHEMA_SQL,
    "publish_tables_json": REFRESH_STAR_SCHEMA_SQL,
    "publish_tables_csv": PUBLISH_TABLES_CSV_SQL,
    "refresh_selected_months": REFRESH_SELECTED_MONTHS_SQL,
    "month_bucket": MONTH_BUCKET_SQL,
    "utc_eastern_month_shift": UTC_EASTERN_MONTH_SHIFT_SQL,
    "clock_change_calls": CLOCK_CHANGE_CALLS_SQL,
    "flag_calls": FLAG_CALLS_SQL,
    "open_interactions": OPEN_INTERACTIONS_SQL,
    "repaired_share_by_month": REPAIRED_SHARE_BY_MONTH_SQL,
    "agent_monthly_workload": AGENT_MONTHLY_WORKLOAD_SQL,
    "agent_center_mismatch": AGENT_CENTER_MISMATCH_SQL,
    "support_report": SUPPORT_REPORT_SQL,
    "satisfaction_by_center_month": SATISFACTION_BY_CENTER_MONTH_SQL,
    "stream_support_report": SUPPORT_REPORT_SQL,
    "report_selected_months": REPORT_SELECTED_MONTHS_SQL,
    "report_format_round_trip": REPORT_FORMAT_ROUND_TRIP_SQL,
    "business_answers": BUSINESS_ANSWERS_SQL,
    "interactions_by_center": INTERACTIONS_BY_CENTER_SQL,
    "interactions_by_month": INTERACTIONS_BY_MONTH_SQL,
    "busiest_month": BUSIEST_MONTH_SQL,
    "call_totals_by_center": CALL_TOTALS_BY_CENTER_SQL,
    "longest_avg_call": LONGEST_AVG_CALL_SQL,
    "avg_call_ranking": AVG_CALL_RANKING_SQL,
    "department_monthly_volume": DEPARTMENT_MONTHLY_VOLUME_SQL,
    "wrap_up_delay": WRAP_UP_DELAY_SQL,
    "agent_work_time": AGENT_WORK_TIME_SQL,
    "channel_mix_by_center": CHANNEL_MIX_BY_CENTER_SQL,
    "parse_utc": PARSE_UTC_SQL,
    "to_eastern": TO_EASTERN_SQL,
    "localize_timestamps": LOCALIZE_TIMESTAMPS_SQL,
    "normalize_action": NORMALIZE_ACTION_SQL,
    "invalid_actions": INVALID_ACTIONS_SQL,
    "delta_batch_month": DELTA_BATCH_MONTH_SQL,
    "delta_month_filter": DELTA_MONTH_FILTER_SQL,
    "change_batch_summary": CHANGE_BATCH_SUMMARY_SQL,
    "conflicting_changes": CONFLICTING_CHANGES_SQL,
    "duplicate_snapshot_keys": DUPLICATE_SNAPSHOT_KEYS_SQL,
    "changes_for_absent_keys": CHANGES_FOR_ABSENT_KEYS_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "malformed_timestamps": MALFORMED_TIMESTAMPS_SQL,
    "require_columns": REQUIRE_COLUMNS_SQL,
}
