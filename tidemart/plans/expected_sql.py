"""SQL (DuckDB dialect) stating what the queries return.

These statements are written independently of the Spark operators, row by
row and with plain window functions, and are used by the tests to check the
Spark results on small tables.  Each one reads the raw tables registered as
views under their own names.  Days and windows are computed from epoch
milliseconds so no session time zone is involved.
"""

from __future__ import annotations

# Clean logs: distinct messages, Java-style URL decoding ('+' is a space, a
# '%' without two hex digits fails), one JSON object, device and numeric time.
_LOGS = r"""
raw_lines AS (SELECT DISTINCT seq, line FROM app_log),
decoded AS (
  SELECT seq, line,
         CASE WHEN contains(regexp_replace(line, '%[0-9A-Fa-f]{2}', '', 'g'), '%') THEN NULL
              ELSE url_decode(replace(line, '+', ' ')) END AS txt
  FROM raw_lines),
parsed AS (
  SELECT seq, line, txt,
         CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(TRY_CAST(txt AS JSON)) = 'OBJECT'
              THEN TRY_CAST(txt AS JSON) END AS j
  FROM decoded),
fields AS (
  SELECT seq, line, txt, j,
         json_extract_string(j, '$.common.mid') AS mid,
         json_extract_string(j, '$.common.uid') AS uid,
         json_extract_string(j, '$.common.vc') AS vc,
         json_extract_string(j, '$.common.ch') AS ch,
         json_extract_string(j, '$.common.ar') AS ar,
         json_extract_string(j, '$.common.is_new') AS claim,
         CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT')
              THEN TRY_CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts,
         CASE WHEN json_type(j, '$.start') = 'OBJECT' AND len(json_keys(j, '$.start')) > 0
              THEN 'start' ELSE 'page' END AS kind,
         json_extract_string(j, '$.page.page_id') AS page_id,
         json_extract_string(j, '$.page.last_page_id') AS last_page_id,
         json_extract_string(j, '$.page.item') AS item,
         json_extract_string(j, '$.page.item_type') AS item_type,
         TRY_CAST(json_extract_string(j, '$.page.during_time') AS BIGINT) AS during_time,
         json_extract_string(j, '$.start.entry') AS entry,
         TRY_CAST(json_extract_string(j, '$.start.loading_time') AS BIGINT) AS loading_time,
         TRY_CAST(json_extract_string(j, '$.start.open_ad_id') AS BIGINT) AS open_ad_id,
         TRY_CAST(json_extract_string(j, '$.start.open_ad_ms') AS BIGINT) AS open_ad_ms,
         TRY_CAST(json_extract_string(j, '$.start.open_ad_skip_ms') AS BIGINT) AS open_ad_skip_ms,
         CASE WHEN json_type(j, '$.display') = 'ARRAY' THEN CAST(json_array_length(j, '$.display') AS INTEGER)
              ELSE 0 END AS n_display
  FROM parsed),
graded AS (
  SELECT *, CASE WHEN txt IS NULL THEN 'decode' WHEN j IS NULL THEN 'parse'
                 WHEN mid IS NULL THEN 'no_mid' WHEN ts IS NULL THEN 'no_ts' END AS reason,
         CAST(floor(ts / 86400000) AS BIGINT) AS day_n
  FROM fields),
first_claims AS (
  SELECT mid, min(day_n) AS first_day FROM graded WHERE reason IS NULL AND claim = '1' GROUP BY mid),
clean AS (
  SELECT g.*, CASE WHEN g.claim = '1' AND g.day_n <> f.first_day THEN '0' ELSE g.claim END AS is_new
  FROM graded g LEFT JOIN first_claims f USING (mid) WHERE g.reason IS NULL),
pages AS (
  SELECT seq, mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type, during_time, ts,
         make_timestamp(ts * 1000) AS event_time, day_n, j
  FROM clean WHERE kind = 'page'),
entries AS (SELECT * FROM pages WHERE last_page_id IS NULL OR last_page_id = ''),
visits AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mid, day_n ORDER BY ts, seq) AS rn FROM entries) WHERE rn = 1),
nexts AS (
  SELECT *, lead(seq) OVER w AS n_seq, lead(ts) OVER w AS n_ts, lead(page_id) OVER w AS n_page
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)),
entry_next AS (SELECT * FROM nexts WHERE last_page_id IS NULL OR last_page_id = ''),
bounce_rows AS (SELECT * FROM entry_next WHERE n_seq IS NULL OR n_ts - ts >= 10000)
"""

_WINDOW = "make_timestamp(({t} - (({t}) % 10000 + 10000) % 10000) * 1000)"


def _win(t: str) -> str:
    return _WINDOW.format(t=t)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n"


# The stream keeps, per device, the day of its first claim in arrival (seq)
# order rather than the least claiming day.
_STREAM_LOGS = _LOGS.replace("min(day_n) AS first_day", "arg_min(day_n, seq) AS first_day")

LOG_REJECTS_SQL = _with(_LOGS) + "SELECT seq, line, reason FROM graded WHERE reason IS NOT NULL"

LOG_CLEANING_SQL = _with(_LOGS) + """
SELECT seq, mid, uid, vc, ch, ar, is_new, kind, page_id, last_page_id, item, item_type, during_time, ts, n_display
FROM clean"""

STREAM_LOG_CLEANING_SQL = _with(_STREAM_LOGS) + """
SELECT seq, mid, uid, vc, ch, ar, is_new, kind, page_id, last_page_id, item, item_type, during_time, ts, n_display
FROM clean"""

RESTART_LOG_CLEANING_SQL = _with(_STREAM_LOGS) + "SELECT seq, mid, is_new, kind, page_id, ts FROM clean"

START_LOGS_SQL = _with(_LOGS) + """
SELECT seq, mid, uid, vc, ch, ar, is_new, entry, loading_time, open_ad_id, open_ad_ms, open_ad_skip_ms, ts
FROM clean WHERE kind = 'start'"""

PAGE_LOGS_SQL = _with(_LOGS) + """
SELECT seq, mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type, during_time, ts, event_time
FROM pages"""

SESSION_ENTRIES_SQL = _with(_LOGS) + """
SELECT seq, mid, uid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type, during_time, ts, event_time
FROM entries"""

DISPLAY_LOGS_SQL = _with(_LOGS) + """
SELECT p.seq, CAST(d.k AS INTEGER) AS pos, p.page_id, p.mid, p.is_new,
       json_extract_string(d.v, '$.item') AS item, json_extract_string(d.v, '$.item_type') AS item_type,
       json_extract_string(d.v, '$.display_type') AS display_type,
       TRY_CAST(json_extract_string(d.v, '$.order') AS BIGINT) AS display_order,
       TRY_CAST(json_extract_string(d.v, '$.pos_id') AS BIGINT) AS pos_id, p.ts
FROM pages p, LATERAL (SELECT CAST(key AS BIGINT) AS k, value AS v FROM json_each(p.j, '$.display')) d
WHERE json_type(p.j, '$.display') = 'ARRAY'"""

REPAIR_NEW_FLAG_SQL = _with(_LOGS) + """
SELECT mid, DATE '1970-01-01' + CAST(min(day_n) AS INTEGER) AS first_new_day, count(*) AS claims,
       count(*) FILTER (WHERE day_n <> (SELECT first_day FROM first_claims f WHERE f.mid = graded.mid)) AS repaired
FROM graded WHERE reason IS NULL AND claim = '1' GROUP BY mid"""

UNIQUE_VISITS_SQL = _with(_LOGS) + """
SELECT seq, mid, DATE '1970-01-01' + CAST(day_n AS INTEGER) AS day, uid, vc, ch, ar, is_new, page_id, ts, event_time
FROM visits"""

BOUNCES_SQL = _with(_LOGS) + """
SELECT seq, mid, uid, vc, ch, ar, is_new, page_id, ts, event_time FROM bounce_rows"""

SECOND_PAGES_SQL = _with(_LOGS) + """
SELECT seq AS entry_seq, n_seq AS seq, mid, n_page AS page_id, n_ts AS ts FROM entry_next
WHERE n_seq IS NOT NULL AND n_ts - ts < 10000 AND n_page IS NOT NULL AND n_page <> ''"""

LATE_LOG_ROWS_SQL = _with(_LOGS) + """
SELECT seq, mid, ts, newest - ts AS behind_ms FROM (
  SELECT seq, mid, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM pages) WHERE newest - ts > 1000"""

_VISITOR_EVENTS = f"""
vis_events AS (
  SELECT ts, vc, ch, ar, is_new, 1 AS uv, 0 AS pv, 0 AS sv, 0 AS uj, 0 AS dur FROM visits
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 1, 0, 0, coalesce(during_time, 0) FROM pages
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 1, 0, 0 FROM entries
  UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM bounce_rows),
vstats AS (
  SELECT {_win('ts')} AS stt, {_win('ts')} + INTERVAL 10 SECOND AS edt, vc, ch, ar, is_new,
         CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct, CAST(sum(sv) AS BIGINT) AS sv_ct,
         CAST(sum(uj) AS BIGINT) AS uj_ct, CAST(sum(dur) AS BIGINT) AS dur_sum
  FROM vis_events GROUP BY ALL)
"""

VISITOR_STATS_SQL = _with(_LOGS, _VISITOR_EVENTS) + "SELECT * FROM vstats"

PAGE_STATS_SQL = _with(_LOGS) + f"""
SELECT {_win('ts')} AS stt, {_win('ts')} + INTERVAL 10 SECOND AS edt, page_id, is_new, count(*) AS pv_ct,
       CAST(CASE WHEN count(during_time) > 0 THEN floor(sum(during_time) / count(during_time)) END AS BIGINT) AS dur_avg
FROM pages GROUP BY ALL"""

WINDOW_VIEWS_SQL = _with(_LOGS) + f"""
SELECT {_win('ts')} AS stt, {_win('ts')} + INTERVAL 10 SECOND AS edt, vc, ch, ar, is_new, count(*) AS pv_ct,
       CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum,
       CAST(sum(coalesce(during_time, 0)) AS DOUBLE) / count(*) AS dur_avg
FROM pages GROUP BY ALL"""

TOTAL_PV_SQL = _with(_LOGS, _VISITOR_EVENTS) + """
SELECT CAST(coalesce(sum(pv_ct), 0) AS BIGINT) AS pv_ct FROM vstats
WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'"""

TOTAL_UV_SQL = _with(_LOGS, _VISITOR_EVENTS) + """
SELECT CAST(coalesce(sum(uv_ct), 0) AS BIGINT) AS uv_ct FROM vstats
WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'"""

HOURLY_TRAFFIC_SQL = _with(_LOGS, _VISITOR_EVENTS) + """
SELECT CAST(hour(stt) AS INTEGER) AS hr, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
       CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0) AS BIGINT) AS new_uv
FROM vstats WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
GROUP BY 1"""

VISITORS_BY_TYPE_SQL = _with(_LOGS, _VISITOR_EVENTS) + """
SELECT is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
       CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct, CAST(sum(dur_sum) AS BIGINT) AS dur_sum
FROM vstats WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
GROUP BY is_new"""

WINDOW_VISITS_SQL = _with(_LOGS) + f"""
SELECT {_win('ts')} AS stt, {_win('ts')} + INTERVAL 10 SECOND AS edt, vc, ch, ar, is_new, count(*) AS uv_ct
FROM visits GROUP BY ALL"""

WINDOW_BOUNCES_SQL = _with(_LOGS) + f"""
SELECT {_win('ts')} AS stt, {_win('ts')} + INTERVAL 10 SECOND AS edt, vc, ch, ar, is_new, count(*) AS uj_ct
FROM bounce_rows GROUP BY ALL"""

VISITOR_STATS_AVG_SQL = _with(_LOGS, _VISITOR_EVENTS) + f"""
SELECT stt, edt, vc, ch, ar, is_new, uv_ct, pv_ct, uj_ct, dur_sum,
       CAST(CASE WHEN pv_ct > 0 THEN floor(dur_sum / pv_ct) END AS BIGINT) AS dur_avg
FROM (SELECT {_win('ts')} AS stt, {_win('ts')} + INTERVAL 10 SECOND AS edt, vc, ch, ar, is_new,
             CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct, CAST(sum(uj) AS BIGINT) AS uj_ct,
             CAST(sum(dur) AS BIGINT) AS dur_sum
      FROM vis_events WHERE sv = 0 GROUP BY ALL)"""

# The three separate aggregates and their join on window and dimensions (nulls match nulls).
_METRIC_VIEWS = f"""
wv AS (SELECT {_win('ts')} AS stt, vc, ch, ar, is_new, count(*) AS uv_ct FROM visits GROUP BY ALL),
wp AS (SELECT {_win('ts')} AS stt, vc, ch, ar, is_new, count(*) AS pv_ct,
              CAST(sum(coalesce(during_time, 0)) AS BIGINT) AS dur_sum FROM pages GROUP BY ALL),
wb AS (SELECT {_win('ts')} AS stt, vc, ch, ar, is_new, count(*) AS uj_ct FROM bounce_rows GROUP BY ALL)
"""


def _same(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in ("stt", "vc", "ch", "ar", "is_new"))


def _metrics_sql(keys: str) -> str:
    return _with(_LOGS, _METRIC_VIEWS, f"mkeys AS ({keys})") + f"""
SELECT k.stt, k.stt + INTERVAL 10 SECOND AS edt, k.vc, k.ch, k.ar, k.is_new,
       coalesce(wv.uv_ct, 0) AS uv_ct, coalesce(wp.pv_ct, 0) AS pv_ct, coalesce(wb.uj_ct, 0) AS uj_ct,
       coalesce(wp.dur_sum, 0) AS dur_sum
FROM mkeys k LEFT JOIN wv ON {_same('k', 'wv')} LEFT JOIN wp ON {_same('k', 'wp')} LEFT JOIN wb ON {_same('k', 'wb')}"""


VISITOR_METRICS_FULL_JOIN_SQL = _metrics_sql(
    "SELECT stt, vc, ch, ar, is_new FROM wv UNION SELECT stt, vc, ch, ar, is_new FROM wp "
    "UNION SELECT stt, vc, ch, ar, is_new FROM wb")
VISITOR_METRICS_INNER_JOIN_SQL = _metrics_sql(
    f"SELECT wv.stt, wv.vc, wv.ch, wv.ar, wv.is_new FROM wv JOIN wp ON {_same('wv', 'wp')} "
    f"JOIN wb ON {_same('wv', 'wb')}")
VISITOR_METRICS_LEFT_JOIN_SQL = _metrics_sql("SELECT stt, vc, ch, ar, is_new FROM wp")

HOURLY_TRAFFIC_FILLED_SQL = _with(_LOGS, _VISITOR_EVENTS) + """
SELECT lpad(CAST(h.hr AS VARCHAR), 2, '0') AS hr, coalesce(t.uv_ct, 0) AS uv_ct, coalesce(t.pv_ct, 0) AS pv_ct,
       coalesce(t.new_uv, 0) AS new_uv
FROM (SELECT CAST(range AS INTEGER) AS hr FROM range(24)) h LEFT JOIN (
  SELECT CAST(hour(stt) AS INTEGER) AS hr, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
         CAST(coalesce(sum(uv_ct) FILTER (WHERE is_new = '1'), 0) AS BIGINT) AS new_uv
  FROM vstats WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
  GROUP BY 1) t USING (hr)"""

# Half-up rounding with integer arithmetic: round(a / b, k) = (2 * a * 10^k + b) // (2 * b).
VISITOR_RATIOS_SQL = _with(_LOGS, _VISITOR_EVENTS) + """
SELECT is_new, uv_ct, pv_ct,
  CAST(CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0 ELSE (2 * uj_ct * 100 * 100 + sv_ct) // (2 * sv_ct) END / 100
       AS DECIMAL(20,2)) AS bounce_rate,
  CAST(CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0
            ELSE (2 * ((2 * dur_sum + sv_ct) // (2 * sv_ct)) * 10 + 1000) // 2000 END / 10 AS DECIMAL(20,1)) AS avg_seconds,
  CAST(CASE WHEN uv_ct = 0 OR sv_ct = 0 THEN 0 ELSE (2 * pv_ct * 100 + sv_ct) // (2 * sv_ct) END / 100
       AS DECIMAL(20,2)) AS pages_per_visit
FROM (SELECT is_new, CAST(sum(uv_ct) AS BIGINT) AS uv_ct, CAST(sum(pv_ct) AS BIGINT) AS pv_ct,
             CAST(sum(sv_ct) AS BIGINT) AS sv_ct, CAST(sum(uj_ct) AS BIGINT) AS uj_ct,
             CAST(sum(dur_sum) AS BIGINT) AS dur_sum
      FROM vstats WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
      GROUP BY is_new)"""

# Change feed: distinct records, one JSON object with a table and a data object of 3+ fields.
_ACTIVE_DAYS = """
active AS (SELECT DISTINCT mid, DATE '1970-01-01' + CAST(day_n AS INTEGER) AS day FROM clean),
firsts AS (SELECT mid, min(day) AS first_day FROM active GROUP BY mid),
sizes AS (SELECT first_day, count(*) AS devices FROM firsts GROUP BY first_day)"""

DEVICE_RETENTION_SQL = _with(_LOGS, _ACTIVE_DAYS) + """
SELECT first_day, date_diff('day', first_day, day) AS days_after, devices, count(*) AS active, count(*) / devices AS rate
FROM active JOIN firsts USING (mid) JOIN sizes USING (first_day) GROUP BY first_day, day, devices"""

VISIT_SUMMARY_SQL = _with(_LOGS) + """
SELECT first(seq ORDER BY ts, seq) AS visit_seq, mid, first(ch ORDER BY ts, seq) AS ch, first(vc ORDER BY ts, seq) AS vc,
       first(ar ORDER BY ts, seq) AS ar, n > 0 AS has_entry, make_timestamp(min(ts) * 1000) AS start_time, count(*) AS pages,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dwell_ms, first(page_id ORDER BY ts, seq) AS first_page,
       last(page_id ORDER BY ts, seq) AS last_page, count(DISTINCT item) FILTER (WHERE page_id = 'good_detail') AS skus,
       coalesce(bool_or(page_id = 'payment'), false) AS reached_payment
FROM (SELECT *, count(*) FILTER (WHERE coalesce(last_page_id, '') = '') OVER (PARTITION BY mid ORDER BY ts, seq) AS n
      FROM clean WHERE kind = 'page') GROUP BY mid, n"""

# Each visit's pages as letters in order, so that a step is reached where a pattern matches.
PURCHASE_FUNNEL_SQL = _with(_LOGS) + """
SELECT day, ch, count(*) AS visits, count(*) FILTER (WHERE way LIKE '%v%') AS viewed,
       count(*) FILTER (WHERE way LIKE '%v%c%') AS carted, count(*) FILTER (WHERE way LIKE '%v%c%t%') AS checked_out,
       count(*) FILTER (WHERE way LIKE '%v%c%t%p%') AS paid, paid / visits AS paid_rate
FROM (SELECT CAST(make_timestamp(min(ts) * 1000) AS DATE) AS day, first(ch ORDER BY ts, seq) AS ch,
             string_agg(CASE page_id WHEN 'good_detail' THEN 'v' WHEN 'cart' THEN 'c' WHEN 'trade' THEN 't'
                                     WHEN 'payment' THEN 'p' ELSE '-' END, '' ORDER BY ts, seq) AS way
      FROM (SELECT *, count(*) FILTER (WHERE coalesce(last_page_id, '') = '') OVER (PARTITION BY mid ORDER BY ts, seq) AS n
            FROM clean WHERE kind = 'page') GROUP BY mid, n) GROUP BY day, ch"""

_CHANGES = r"""
records AS (SELECT DISTINCT seq, value FROM db_changes),
cparsed AS (
  SELECT seq, value,
         CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
              THEN TRY_CAST(value AS JSON) END AS j
  FROM records),
cfields AS (
  SELECT seq, value, j, json_extract_string(j, '$.table') AS tbl,
         CASE WHEN json_extract_string(j, '$.type') = 'bootstrap-insert' THEN 'insert'
              ELSE json_extract_string(j, '$.type') END AS op,
         CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN len(json_keys(j, '$.data')) END AS n_fields
  FROM cparsed),
cgraded AS (
  SELECT *, CASE WHEN j IS NULL THEN 'parse' WHEN tbl IS NULL THEN 'no_table'
                 WHEN n_fields IS NULL OR n_fields < 3 THEN 'small_data' END AS reason
  FROM cfields),
rules AS (SELECT DISTINCT * FROM table_process),
rule_keys AS (
  SELECT source_table, operate_type, count(*) AS n_rules, any_value(sink_type) AS sink_type,
         any_value(sink_table) AS sink_table, any_value(sink_columns) AS sink_columns,
         coalesce(any_value(sink_pk), 'id') AS pk
  FROM rules GROUP BY source_table, operate_type),
usable AS (
  SELECT *, CASE upper(sink_type) WHEN 'KAFKA' THEN 'fact' WHEN 'HBASE' THEN 'dim' END AS kind
  FROM rule_keys WHERE n_rules = 1 AND upper(sink_type) IN ('KAFKA', 'HBASE')),
routed AS (
  SELECT c.seq, c.tbl AS source_table, c.op, u.kind, u.sink_table, u.pk, c.j
  FROM cgraded c JOIN usable u ON c.tbl = u.source_table AND c.op = u.operate_type
  WHERE c.reason IS NULL)
"""

CHANGE_REJECTS_SQL = _with(_CHANGES) + "SELECT seq, value, reason FROM cgraded WHERE reason IS NOT NULL"

UNROUTED_CHANGES_SQL = _with(_CHANGES) + """
SELECT c.tbl AS source_table, c.op, count(DISTINCT c.seq) AS changes,
       CASE WHEN r.n_rules IS NULL THEN 'no_rule' WHEN r.n_rules > 1 THEN 'conflict' ELSE 'sink_type' END AS reason
FROM cgraded c LEFT JOIN rule_keys r ON c.tbl = r.source_table AND c.op = r.operate_type
WHERE c.reason IS NULL AND (r.n_rules IS NULL OR r.n_rules > 1 OR upper(r.sink_type) NOT IN ('KAFKA', 'HBASE'))
GROUP BY ALL"""

ENSURE_DIM_TABLES_SQL = _with(_CHANGES) + """
SELECT sink_table, pk,
       CASE WHEN sink_columns IS NULL OR sink_columns = '' THEN [pk] ELSE string_split(sink_columns, ',') END AS columns
FROM usable WHERE operate_type = 'insert' AND kind = 'dim'"""

DIM_TABLE_CREATION_SQL = _with(_CHANGES) + """
SELECT sink_table, name AS column_name, 'string' AS column_type, bool_or(name = pk) AS is_key
FROM (SELECT sink_table, pk, unnest(string_split(coalesce(sink_columns, ''), ',') || [pk]) AS name
      FROM usable WHERE operate_type = 'insert' AND kind = 'dim')
WHERE name <> '' GROUP BY ALL"""


def _num(field: str, dtype: str) -> str:
    return f"TRY_CAST(json_extract_string(j, '$.data.{field}') AS {dtype}) AS {field}"


def _txt(field: str) -> str:
    return f"json_extract_string(j, '$.data.{field}') AS {field}"


def _time(field: str) -> str:
    return f"TRY_STRPTIME(json_extract_string(j, '$.data.{field}'), '%Y-%m-%d %H:%M:%S') AS {field}"


def _fact_sql(sink: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in cols:
        if kind == "string":
            parts.append(_txt(name))
        elif kind == "timestamp":
            parts.append(_time(name))
        else:
            parts.append(_num(name, kind))
    return f"SELECT seq, {', '.join(parts)} FROM routed WHERE kind = 'fact' AND sink_table = '{sink}'"


_M = "DECIMAL(16,2)"
_FACTS = {
    "dwd_order_info": [("id", "BIGINT"), ("user_id", "BIGINT"), ("province_id", "BIGINT"), ("order_status", "string"),
                       ("total_amount", _M), ("activity_reduce_amount", _M), ("coupon_reduce_amount", _M),
                       ("original_total_amount", _M), ("feight_fee", _M), ("create_time", "timestamp"),
                       ("operate_time", "timestamp"), ("expire_time", "timestamp")],
    "dwd_order_detail": [("id", "BIGINT"), ("order_id", "BIGINT"), ("sku_id", "BIGINT"), ("sku_name", "string"),
                         ("order_price", _M), ("sku_num", "BIGINT"), ("split_total_amount", _M),
                         ("split_activity_amount", _M), ("split_coupon_amount", _M), ("create_time", "timestamp")],
    "dwd_payment_info": [("id", "BIGINT"), ("order_id", "BIGINT"), ("user_id", "BIGINT"), ("total_amount", _M),
                         ("subject", "string"), ("payment_type", "string"), ("payment_time", "timestamp")],
    "dwd_cart_info": [("id", "BIGINT"), ("user_id", "BIGINT"), ("sku_id", "BIGINT"), ("sku_num", "BIGINT"),
                      ("create_time", "timestamp")],
    "dwd_order_refund_info": [("id", "BIGINT"), ("user_id", "BIGINT"), ("order_id", "BIGINT"), ("sku_id", "BIGINT"),
                              ("refund_type", "string"), ("refund_num", "BIGINT"), ("refund_amount", _M),
                              ("refund_reason_type", "string"), ("create_time", "timestamp")],
    "dwd_comment_info": [("id", "BIGINT"), ("user_id", "BIGINT"), ("sku_id", "BIGINT"), ("spu_id", "BIGINT"),
                         ("order_id", "BIGINT"), ("appraise", "string"), ("create_time", "timestamp")],
    "dwd_order_detail_activity": [("id", "BIGINT"), ("order_id", "BIGINT"), ("order_detail_id", "BIGINT"),
                                  ("activity_id", "BIGINT"), ("activity_rule_id", "BIGINT"), ("sku_id", "BIGINT"),
                                  ("create_time", "timestamp")],
    "dwd_order_detail_coupon": [("id", "BIGINT"), ("order_id", "BIGINT"), ("order_detail_id", "BIGINT"),
                                ("coupon_id", "BIGINT"), ("coupon_use_id", "BIGINT"), ("sku_id", "BIGINT"),
                                ("create_time", "timestamp")],
}

_TYPED = f"""
t_orders AS ({_fact_sql('dwd_order_info', _FACTS['dwd_order_info'])}),
t_lines AS ({_fact_sql('dwd_order_detail', _FACTS['dwd_order_detail'])}),
t_payments AS ({_fact_sql('dwd_payment_info', _FACTS['dwd_payment_info'])}),
wide AS (
  SELECT h.seq AS order_seq, l.seq AS line_seq, l.id AS detail_id, h.id AS order_id, l.sku_id, l.sku_name,
         l.order_price, l.sku_num, l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
         h.user_id, h.province_id, h.order_status, h.total_amount, h.activity_reduce_amount,
         h.coupon_reduce_amount, h.original_total_amount, h.feight_fee, h.create_time, h.operate_time,
         h.expire_time, CAST(h.create_time AS DATE) AS create_date, strftime(h.create_time, '%H') AS create_hour
  FROM t_orders h JOIN t_lines l ON h.id = l.order_id
   AND l.create_time BETWEEN h.create_time - INTERVAL 5 SECOND AND h.create_time + INTERVAL 5 SECOND)
"""

LATE_ORDER_ROWS_SQL = _with(_CHANGES, _TYPED) + """
SELECT seq, order_id, ts, newest - ts AS behind_ms FROM (
  SELECT seq, id AS order_id, epoch_ms(create_time) AS ts,
         max(epoch_ms(create_time)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM t_orders WHERE create_time IS NOT NULL) WHERE newest - ts > 0"""

LATE_CHANGE_ROWS_SQL = _with(_CHANGES) + """
SELECT seq, tbl AS source_table, op, ts, newest - ts AS behind_s FROM (
  SELECT *, max(ts) OVER (PARTITION BY tbl ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT seq, tbl, op, CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
                                  THEN TRY_CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts
        FROM cgraded WHERE reason IS NULL) WHERE ts IS NOT NULL) WHERE newest > ts"""

_LATEST = """
orders1 AS (SELECT * FROM t_orders WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
lines1 AS (SELECT *, coalesce(order_price * sku_num, 0) AS weight FROM t_lines WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
payments1 AS (SELECT * FROM t_payments WHERE id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)"""

# The last line of an order gets what the others leave.
ORDER_FREIGHT_SPLIT_SQL = _with(_CHANGES, _TYPED, _LATEST) + """
SELECT id AS detail_id, order_id, sku_id, split_total_amount, share AS split_feight_fee,
       split_total_amount + share AS line_amount
FROM (SELECT *, CAST(CASE WHEN id = last_id THEN fee - coalesce(sum(part) FILTER (WHERE id <> last_id)
                                                                OVER (PARTITION BY order_id), 0)
                          ELSE part END AS DECIMAL(16,2)) AS share
      FROM (SELECT l.*, o.feight_fee AS fee, max(l.id) OVER (PARTITION BY l.order_id) AS last_id,
                   CASE WHEN sum(weight) OVER (PARTITION BY l.order_id) = 0 THEN 0 ELSE
                     CAST(CAST(o.feight_fee * 100 AS HUGEINT) * CAST(weight * 100 AS HUGEINT)
                          // CAST(sum(weight) OVER (PARTITION BY l.order_id) * 100 AS HUGEINT) AS DECIMAL(18,2)) / 100 END
                     ::DECIMAL(16,2) AS part
            FROM lines1 l LEFT JOIN orders1 o ON l.order_id = o.id))"""

ORDER_SETTLEMENT_SQL = _with(_CHANGES, _TYPED, _LATEST) + """
SELECT coalesce(o.id, p.order_id) AS order_id, o.total_amount AS order_amount, coalesce(paid, 0) AS paid_amount,
       coalesce(n, 0) AS payments, first_paid,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'unpaid'
            WHEN paid IS DISTINCT FROM o.total_amount THEN 'wrong_amount'
            WHEN first_paid > o.expire_time THEN 'late' ELSE 'settled' END AS state
FROM orders1 o FULL JOIN (
  SELECT order_id, sum(coalesce(total_amount, 0)) AS paid, count(*) AS n, min(payment_time) AS first_paid
  FROM payments1 WHERE order_id IS NOT NULL GROUP BY order_id) p ON o.id = p.order_id"""

# A buyer's visit starts up to the order, the oldest and the newest of them.
ORDER_ATTRIBUTION_SQL = _with(_LOGS, _CHANGES, _TYPED, _LATEST, """
starts AS (SELECT uid, ch, seq, make_timestamp(ts * 1000) AS at FROM clean
           WHERE kind = 'page' AND coalesce(last_page_id, '') = '' AND uid IS NOT NULL)""") + """
SELECT o.id AS order_id, any_value(o.user_id) AS user_id, any_value(o.create_time) AS create_time,
       any_value(o.total_amount) AS total_amount, first(s.ch ORDER BY s.at, s.seq) AS first_ch,
       first(s.ch ORDER BY s.at DESC, s.seq) AS last_ch, first(s.seq ORDER BY s.at DESC, s.seq) AS entry_seq, max(s.at) AS entry_time
FROM orders1 o LEFT JOIN starts s ON s.uid = CAST(o.user_id AS VARCHAR) AND s.at <= o.create_time GROUP BY o.id"""

CART_OUTCOMES_SQL = _with(_CHANGES, _TYPED, r"""
edits AS (SELECT seq, op, TRY_CAST(json_extract_string(j, '$.data.id') AS BIGINT) AS cart_id, json_extract(j, '$.data') AS d,
                 CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.ts') AS BIGINT) END AS ts
          FROM cgraded WHERE reason IS NULL AND tbl = 'cart_info'),
carts AS (SELECT cart_id, TRY_CAST(d->>'user_id' AS BIGINT) AS user_id, TRY_CAST(d->>'sku_id' AS BIGINT) AS sku_id,
                 TRY_CAST(d->>'sku_num' AS BIGINT) AS sku_num, TRY_CAST(d->>'cart_price' AS DECIMAL(16,2)) AS cart_price,
                 TRY_CAST(d->>'create_time' AS TIMESTAMP) AS added_time,
                 CASE WHEN op = 'delete' THEN make_timestamp(ts * 1000000) END AS removed_time
          FROM edits WHERE ts IS NOT NULL AND cart_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY ts DESC, seq DESC) = 1),
bought AS (SELECT o.id, o.user_id, l.sku_id, o.create_time FROM t_orders o JOIN t_lines l ON l.order_id = o.id)""") + """
SELECT carts.*, order_id, CASE WHEN order_id IS NOT NULL THEN 'bought' WHEN removed_time IS NOT NULL THEN 'removed' ELSE 'left' END AS state
FROM carts LEFT JOIN (
  SELECT cart_id, first(b.id ORDER BY b.create_time, b.id) AS order_id
  FROM carts c JOIN bought b ON b.user_id = c.user_id AND b.sku_id = c.sku_id AND b.create_time >= added_time
       AND (removed_time IS NULL OR b.create_time <= removed_time) GROUP BY cart_id) USING (cart_id)"""

CUSTOMER_SEGMENTS_SQL = _with(_CHANGES, _TYPED, _LATEST, """
people AS (SELECT user_id, first(id ORDER BY create_time, id) AS first_order_id, min(create_time) AS first_time,
                  max(create_time) AS last_time, count(*) AS orders, sum(coalesce(total_amount, 0)) AS amount
           FROM orders1 WHERE user_id IS NOT NULL AND create_time IS NOT NULL GROUP BY user_id)""") + """
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_time) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS monetary FROM people"""

_BASKETS = """
items AS (SELECT DISTINCT order_id, sku_id FROM t_lines WHERE order_id IS NOT NULL AND sku_id IS NOT NULL),
sold AS (SELECT sku_id, count(*) AS n FROM items GROUP BY sku_id)"""

BOUGHT_TOGETHER_SQL = _with(_CHANGES, _TYPED, _BASKETS) + """
SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS orders_both, a.n AS orders_a, b.n AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.n::DOUBLE * b.n) AS lift
FROM items x JOIN items y ON x.order_id = y.order_id AND x.sku_id < y.sku_id
JOIN sold a ON a.sku_id = x.sku_id JOIN sold b ON b.sku_id = y.sku_id GROUP BY x.sku_id, y.sku_id, a.n, b.n"""

TYPED_ORDERS_SQL = _with(_CHANGES, _TYPED) + """
SELECT *, CAST(create_time AS DATE) AS create_date, strftime(create_time, '%H') AS create_hour FROM t_orders"""
TYPED_ORDER_LINES_SQL = _with(_CHANGES, _TYPED) + "SELECT * FROM t_lines"
TYPED_PAYMENTS_SQL = _with(_CHANGES, _TYPED) + "SELECT * FROM t_payments"
TYPED_CARTS_SQL = _with(_CHANGES) + _fact_sql("dwd_cart_info", _FACTS["dwd_cart_info"])
TYPED_REFUNDS_SQL = _with(_CHANGES) + _fact_sql("dwd_order_refund_info", _FACTS["dwd_order_refund_info"])
TYPED_COMMENTS_SQL = _with(_CHANGES) + _fact_sql("dwd_comment_info", _FACTS["dwd_comment_info"])
TYPED_LINE_ACTIVITIES_SQL = _with(_CHANGES) + _fact_sql("dwd_order_detail_activity",
                                                        _FACTS["dwd_order_detail_activity"])
TYPED_LINE_COUPONS_SQL = _with(_CHANGES) + _fact_sql("dwd_order_detail_coupon", _FACTS["dwd_order_detail_coupon"])

ORDER_WIDE_SQL = _with(_CHANGES, _TYPED) + "SELECT * FROM wide"

PAYMENT_WIDE_SQL = _with(_CHANGES, _TYPED) + """
SELECT p.seq AS payment_seq, w.order_seq, w.line_seq, p.id, p.order_id, p.user_id, p.total_amount, p.subject,
       p.payment_type, p.payment_time, w.detail_id, w.sku_id, w.sku_name, w.order_price, w.sku_num,
       w.split_total_amount, w.province_id, w.order_status, w.original_total_amount, w.feight_fee, w.create_time,
       w.operate_time, w.expire_time, w.create_date, w.create_hour
FROM t_payments p JOIN wide w ON p.order_id = w.order_id"""

UNMATCHED_PAYMENTS_SQL = _with(_CHANGES, _TYPED) + """
SELECT * FROM t_payments p WHERE p.order_id IS NULL OR p.order_id NOT IN (
  SELECT order_id FROM wide WHERE order_id IS NOT NULL)"""

ORDER_WIDE_STORE_SQL = _with(_CHANGES, _TYPED) + """
SELECT detail_id, order_seq, line_seq, order_id, sku_id, sku_num, split_total_amount, province_id, user_id,
       create_time, create_date
FROM (SELECT *, row_number() OVER (PARTITION BY detail_id ORDER BY line_seq DESC, order_seq DESC) AS rn
      FROM wide WHERE detail_id IS NOT NULL) WHERE rn = 1"""

# The province dimension after the feed: landed rows as seq -1, then routed
# changes (payload keys limited to sink_columns); per column the latest value
# after the key's last delete wins; a key whose last change is a delete is gone.
_PROVINCES = r"""
prov_events AS (
  SELECT id AS key, -1 AS seq, 'insert' AS op,
         map(['id', 'name', 'region_id', 'area_code', 'iso_code', 'iso_3166_2'],
             [id, name, region_id, area_code, iso_code, iso_3166_2]) AS cells
  FROM dim_base_province
  UNION ALL
  SELECT json_extract_string(r.j, '$.data.' || r.pk), r.seq, r.op,
         map_from_entries(list_filter(
           [struct_pack(k := e.key, v := CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$')
                                               WHEN json_type(e.value) = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END)
            FOR e IN json_each_list],
           lambda x: u.sink_columns IS NULL OR u.sink_columns = '' OR list_contains(string_split(u.sink_columns, ','), x.k)))
  FROM (SELECT routed.*, (SELECT list(struct_pack(key := key, value := value)) FROM json_each(routed.j, '$.data'))
               AS json_each_list FROM routed) r
  JOIN usable u ON u.source_table = r.source_table AND u.operate_type = r.op
  WHERE r.kind = 'dim' AND r.sink_table = 'dim_base_province'
    AND json_extract_string(r.j, '$.data.' || r.pk) IS NOT NULL),
prov_keys AS (
  SELECT key, max(seq) FILTER (WHERE op = 'delete') AS del_seq, max(seq) FILTER (WHERE op <> 'delete') AS up_seq
  FROM prov_events GROUP BY key),
prov_cells AS (
  SELECT e.key, e.seq, c.k AS col, c.v AS val
  FROM prov_events e JOIN prov_keys k USING (key),
       LATERAL (SELECT unnest(map_keys(e.cells)) AS k, unnest(map_values(e.cells)) AS v) c
  WHERE e.op <> 'delete' AND k.up_seq IS NOT NULL AND (k.del_seq IS NULL OR k.up_seq > k.del_seq)
    AND (k.del_seq IS NULL OR e.seq > k.del_seq)),
prov_latest AS (SELECT key, col, arg_max(val, seq) AS val FROM prov_cells GROUP BY key, col),
prov_rows AS (
  SELECT key, max(val) FILTER (WHERE col = 'id') AS id, max(val) FILTER (WHERE col = 'name') AS name,
         max(val) FILTER (WHERE col = 'area_code') AS area_code, max(val) FILTER (WHERE col = 'iso_code') AS iso_code,
         max(val) FILTER (WHERE col = 'iso_3166_2') AS iso_3166_2
  FROM prov_latest GROUP BY key),
provinces AS (
  SELECT TRY_CAST(id AS BIGINT) AS province_id, arg_min(name, id) AS province_name,
         arg_min(area_code, id) AS area_code, arg_min(iso_code, id) AS iso_code, arg_min(iso_3166_2, id) AS iso_3166_2
  FROM prov_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1),
prov_orders AS (
  SELECT make_timestamp((epoch_us(create_time) // 10000000) * 10000000) AS stt, province_id, order_id,
         sum(coalesce(split_total_amount, 0)) AS amt
  FROM wide WHERE province_id IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL),
pstats AS (
  SELECT o.stt, o.stt + INTERVAL 10 SECOND AS edt, o.province_id, p.province_name, p.area_code, p.iso_code,
         p.iso_3166_2, CAST(sum(o.amt) AS DECIMAL(26,2)) AS order_amount, count(order_id) AS order_count
  FROM prov_orders o LEFT JOIN provinces p USING (province_id) GROUP BY ALL)
"""

PROVINCE_STATS_SQL = _with(_CHANGES, _TYPED, _PROVINCES) + "SELECT * FROM pstats"

SALES_BY_PROVINCE_SQL = _with(_CHANGES, _TYPED, _PROVINCES) + """
SELECT province_id, province_name, CAST(sum(order_amount) AS DECIMAL(38,2)) AS order_amount FROM pstats
WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
GROUP BY province_id, province_name"""

def _dim_sql(table: str, columns: list[str]) -> str:
    """CTE ``<table>_rows``: one text row per key of ``table`` after the feed, as for provinces."""
    t = table
    cells = ", ".join(columns)
    pivot = ",\n         ".join(f"max(val) FILTER (WHERE col = '{c}') AS {c}" for c in columns)
    return f"""
{t}_events AS (
  SELECT {columns[0]} AS key, -1 AS seq, 'insert' AS op, map({columns!r}, [{cells}]) AS cells FROM {t}
  UNION ALL
  SELECT json_extract_string(r.j, '$.data.' || r.pk), r.seq, r.op,
         map_from_entries(list_filter(
           [struct_pack(k := e.key, v := CASE WHEN json_type(e.value) = 'VARCHAR' THEN json_extract_string(e.value, '$')
                                               WHEN json_type(e.value) = 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END)
            FOR e IN r.entries],
           lambda x: u.sink_columns IS NULL OR u.sink_columns = '' OR list_contains(string_split(u.sink_columns, ','), x.k)))
  FROM (SELECT routed.*, (SELECT list(struct_pack(key := key, value := value)) FROM json_each(routed.j, '$.data'))
               AS entries FROM routed) r
  JOIN usable u ON u.source_table = r.source_table AND u.operate_type = r.op
  WHERE r.kind = 'dim' AND r.sink_table = '{t}' AND json_extract_string(r.j, '$.data.' || r.pk) IS NOT NULL),
{t}_keys AS (
  SELECT key, max(seq) FILTER (WHERE op = 'delete') AS del_seq, max(seq) FILTER (WHERE op <> 'delete') AS up_seq
  FROM {t}_events GROUP BY key),
{t}_latest AS (
  SELECT e.key, c.k AS col, arg_max(c.v, e.seq) AS val
  FROM {t}_events e JOIN {t}_keys k USING (key),
       LATERAL (SELECT unnest(map_keys(e.cells)) AS k, unnest(map_values(e.cells)) AS v) c
  WHERE e.op <> 'delete' AND k.up_seq IS NOT NULL AND (k.del_seq IS NULL OR k.up_seq > k.del_seq)
    AND (k.del_seq IS NULL OR e.seq > k.del_seq)
  GROUP BY e.key, c.k),
{t}_rows AS (
  SELECT key, {pivot}
  FROM {t}_latest GROUP BY key)
"""


# Typed lookups: numeric ids, one row per id (the least text id wins).
_PRODUCT_DIMS = (_dim_sql("dim_sku_info", ["id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id",
                                           "category3_id", "create_time"])
                 + "," + _dim_sql("dim_spu_info", ["id", "spu_name", "description", "category3_id", "tm_id"])
                 + "," + _dim_sql("dim_base_trademark", ["id", "tm_name", "logo_url"])
                 + "," + _dim_sql("dim_base_category3", ["id", "name", "category2_id"]) + """,
skus AS (SELECT TRY_CAST(id AS BIGINT) AS sku_id, TRY_CAST(arg_min(spu_id, id) AS BIGINT) AS spu_id,
                TRY_CAST(arg_min(tm_id, id) AS BIGINT) AS tm_id, TRY_CAST(arg_min(category3_id, id) AS BIGINT) AS category3_id
         FROM dim_sku_info_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1),
spus AS (SELECT TRY_CAST(id AS BIGINT) AS spu_id, arg_min(spu_name, id) AS spu_name
         FROM dim_spu_info_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1),
brands AS (SELECT TRY_CAST(id AS BIGINT) AS tm_id, arg_min(tm_name, id) AS tm_name
           FROM dim_base_trademark_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1),
cats AS (SELECT TRY_CAST(id AS BIGINT) AS category3_id, arg_min(name, id) AS category3_name
         FROM dim_base_category3_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1),
day_orders AS (
  SELECT w.sku_id, w.order_id, make_timestamp((epoch_us(w.create_time) // 10000000) * 10000000) AS stt,
         coalesce(w.split_total_amount, 0) AS amt, s.spu_id, s.tm_id, s.category3_id
  FROM wide w LEFT JOIN skus s USING (sku_id)
  WHERE w.sku_id IS NOT NULL AND w.create_time >= TIMESTAMP '2024-03-06 00:00:00'
    AND w.create_time < TIMESTAMP '2024-03-07 00:00:00')
""")


def _top_sql(id_col: str, name_col: str, dim: str, n: int, extra: str = "") -> str:
    return _with(_CHANGES, _TYPED, _PRODUCT_DIMS) + f"""
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC, {id_col} ASC NULLS LAST) AS INTEGER) AS rank,
       {id_col}, {name_col}, order_amount{extra and ', ' + extra.split(' AS ')[-1]}
FROM (SELECT o.{id_col}, d.{name_col}, CAST(sum(o.amt) AS DECIMAL(38,2)) AS order_amount{extra and ', ' + extra}
      FROM day_orders o LEFT JOIN {dim} d USING ({id_col}) GROUP BY o.{id_col}, d.{name_col})
WHERE order_amount > 0
ORDER BY order_amount DESC, {id_col} ASC NULLS LAST LIMIT {n}"""


GMV_FOR_DAY_SQL = _with(_CHANGES, _TYPED, _PRODUCT_DIMS) + """
SELECT CAST(coalesce(sum(amt), 0) AS DECIMAL(38,2)) AS gmv FROM day_orders"""

TOP_BRANDS_SQL = _top_sql("tm_id", "tm_name", "brands", 20)
CURRENT_SKU_DIM_SQL = _with(_CHANGES, _dim_sql("dim_sku_info", [
    "id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id", "category3_id", "create_time"])) + """
SELECT TRY_CAST(id AS BIGINT) AS id, TRY_CAST(arg_min(spu_id, id) AS BIGINT) AS spu_id,
       TRY_CAST(arg_min(price, id) AS DECIMAL(16,2)) AS price, arg_min(sku_name, id) AS sku_name,
       arg_min(sku_desc, id) AS sku_desc, TRY_CAST(arg_min(weight, id) AS DECIMAL(16,2)) AS weight,
       TRY_CAST(arg_min(tm_id, id) AS BIGINT) AS tm_id, TRY_CAST(arg_min(category3_id, id) AS BIGINT) AS category3_id,
       TRY_STRPTIME(arg_min(create_time, id), '%Y-%m-%d %H:%M:%S') AS create_time
FROM dim_sku_info_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1"""

ORDERS_OVER_SPANS_SQL = _with(_CHANGES, _TYPED, _dim_sql("dim_sku_info", ["id", "spu_id"]), """
families AS (SELECT TRY_CAST(id AS BIGINT) AS id, TRY_CAST(min_by(spu_id, id) AS BIGINT) AS spu_id
             FROM dim_sku_info_rows WHERE TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1),
ordered AS (SELECT create_date, spu_id, order_id, user_id FROM wide LEFT JOIN families ON sku_id = id WHERE sku_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(create_date), max(create_date), INTERVAL 1 DAY)) AS DATE) AS day FROM ordered),
spans AS (SELECT unnest([1, 3, 7]) AS span_days)""") + """
SELECT day, span_days, spu_id, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM days CROSS JOIN spans JOIN ordered ON create_date <= day AND create_date > day - span_days GROUP BY ALL"""

# The raw slice ranks brands straight from the wide rows: the same statement.
BRAND_SALES_FROM_RAW_SQL = TOP_BRANDS_SQL
TOP_CATEGORIES_SQL = _top_sql("category3_id", "category3_name", "cats", 4)
# order_ct adds each SKU's distinct orders per window.
TOP_SPUS_SQL = _top_sql("spu_id", "spu_name", "spus", 10,
                        "CAST(count(DISTINCT (o.stt, o.sku_id, o.order_id)) FILTER (WHERE o.order_id IS NOT NULL) "
                        "AS BIGINT) AS order_ct")

# Every statement by the query it states.
BY_QUERY = {
    "orders_over_spans": ORDERS_OVER_SPANS_SQL,
    "log_rejects": LOG_REJECTS_SQL,
    "log_cleaning": LOG_CLEANING_SQL,
    "stream_log_cleaning": STREAM_LOG_CLEANING_SQL,
    "restart_log_cleaning": RESTART_LOG_CLEANING_SQL,
    "start_logs": START_LOGS_SQL,
    "page_logs": PAGE_LOGS_SQL,
    "session_entries": SESSION_ENTRIES_SQL,
    "display_logs": DISPLAY_LOGS_SQL,
    "repair_new_flag": REPAIR_NEW_FLAG_SQL,
    "unique_visits": UNIQUE_VISITS_SQL,
    "bounces": BOUNCES_SQL,
    "second_pages": SECOND_PAGES_SQL,
    "late_log_rows": LATE_LOG_ROWS_SQL,
    "late_order_rows": LATE_ORDER_ROWS_SQL,
    "visitor_stats": VISITOR_STATS_SQL,
    "page_stats": PAGE_STATS_SQL,
    "window_views": WINDOW_VIEWS_SQL,
    "window_visits": WINDOW_VISITS_SQL,
    "window_bounces": WINDOW_BOUNCES_SQL,
    "visitor_stats_avg": VISITOR_STATS_AVG_SQL,
    "visitor_metrics_full_join": VISITOR_METRICS_FULL_JOIN_SQL,
    "visitor_metrics_inner_join": VISITOR_METRICS_INNER_JOIN_SQL,
    "visitor_metrics_left_join": VISITOR_METRICS_LEFT_JOIN_SQL,
    "hourly_traffic_filled": HOURLY_TRAFFIC_FILLED_SQL,
    "total_pv": TOTAL_PV_SQL,
    "total_uv": TOTAL_UV_SQL,
    "hourly_traffic": HOURLY_TRAFFIC_SQL,
    "visitors_by_type": VISITORS_BY_TYPE_SQL,
    "visitor_ratios": VISITOR_RATIOS_SQL,
    "change_rejects": CHANGE_REJECTS_SQL,
    "unrouted_changes": UNROUTED_CHANGES_SQL,
    "ensure_dim_tables": ENSURE_DIM_TABLES_SQL,
    "dim_table_creation": DIM_TABLE_CREATION_SQL,
    "typed_orders": TYPED_ORDERS_SQL,
    "typed_order_lines": TYPED_ORDER_LINES_SQL,
    "typed_payments": TYPED_PAYMENTS_SQL,
    "typed_carts": TYPED_CARTS_SQL,
    "typed_refunds": TYPED_REFUNDS_SQL,
    "typed_comments": TYPED_COMMENTS_SQL,
    "typed_line_activities": TYPED_LINE_ACTIVITIES_SQL,
    "typed_line_coupons": TYPED_LINE_COUPONS_SQL,
    "order_wide": ORDER_WIDE_SQL,
    "payment_wide": PAYMENT_WIDE_SQL,
    "unmatched_payments": UNMATCHED_PAYMENTS_SQL,
    "order_wide_store": ORDER_WIDE_STORE_SQL,
    "province_stats": PROVINCE_STATS_SQL,
    "sales_by_province": SALES_BY_PROVINCE_SQL,
    "gmv_for_day": GMV_FOR_DAY_SQL,
    "current_sku_dim": CURRENT_SKU_DIM_SQL,
    "top_brands": TOP_BRANDS_SQL,
    "brand_sales_from_raw": BRAND_SALES_FROM_RAW_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "top_spus": TOP_SPUS_SQL,
    "device_retention": DEVICE_RETENTION_SQL,
    "visit_summary": VISIT_SUMMARY_SQL,
    "purchase_funnel": PURCHASE_FUNNEL_SQL,
    "late_change_rows": LATE_CHANGE_ROWS_SQL,
    "order_freight_split": ORDER_FREIGHT_SPLIT_SQL,
    "order_settlement": ORDER_SETTLEMENT_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "order_attribution": ORDER_ATTRIBUTION_SQL,
    "cart_outcomes": CART_OUTCOMES_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
}
