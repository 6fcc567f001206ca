"""DuckDB SQL equivalents of ``queries.delivery``."""

from rosterflow.queries.shared_sql import (
    ATTEMPTS,
    FIELDS,
    FIELDS_FROM_LISTS,
    render_per_field,
)
from rosterflow.schemas import STAGED_FIELDS

_WHITESPACE = r"[ \t\r\n]*"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[[:xdigit:]]{4})*"'
_JSON_ENTRY = f"{_WHITESPACE}{_JSON_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_JSON_STRING}|null){_WHITESPACE}"
_ESCAPE = r"\\(?:x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U[[:xdigit:]]{8}|[^xuUN0-7])"
_LITERAL_STRING = rf"""(?:''(?:[^''\\\r\n]|{_ESCAPE})*''|"(?:[^"\\\r\n]|{_ESCAPE})*")"""
_LITERAL_ENTRY = f"{_WHITESPACE}{_LITERAL_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_LITERAL_STRING}|None){_WHITESPACE}"

_DECODED_OUTCOMES = rf"""
    SELECT *,
           CASE WHEN regexp_full_match(payload, '{_WHITESPACE}\{{(?:{_JSON_ENTRY}(?:,{_JSON_ENTRY})*)?{_WHITESPACE}\}}{_WHITESPACE}')
                THEN 'json'
                WHEN regexp_full_match(payload, '{_WHITESPACE}\{{(?:{_LITERAL_ENTRY}(?:,{_LITERAL_ENTRY})*,?)?{_WHITESPACE}\}}{_WHITESPACE}')
                THEN 'literal' ELSE 'unreadable' END AS payload_format,
           list_reverse(CASE payload_format
               WHEN 'json' THEN list_transform(regexp_extract_all(payload, '{_JSON_STRING}|null'), lambda t: t ->> '$')
               WHEN 'literal' THEN list_transform(
                   regexp_extract_all(payload, '{_LITERAL_STRING}|None'),
                   lambda t: CASE WHEN t <> 'None' THEN coalesce(array_to_string(list_transform(
                       regexp_extract_all(t[2:-2], '[^\\]+|{_ESCAPE}'),
                       lambda p: CASE WHEN p[1] <> '\' THEN p
                                      WHEN p[2] IN ('x', 'u', 'U') THEN chr(('0x' || p[3:])::INTEGER)
                                      WHEN p[2] IN ('\', '''', '"') THEN p[2]
                                      WHEN contains('abtnvfr', p[2]) THEN chr(6 + strpos('abtnvfr', p[2])::INTEGER)
                                      ELSE p END
                   ), ''), '') END
               )
           END) AS tokens,
           list_filter(tokens, lambda t, i: i % 2 = 0) AS names,
           list_filter(tokens, lambda t, i: i % 2 = 1) AS texts
    FROM delivery_outcomes
"""

SENT_CUSTOMERS = f"""
    SELECT outcome_id, status, {FIELDS_FROM_LISTS}
    FROM ({_DECODED_OUTCOMES}) WHERE payload_format <> 'unreadable'
"""

STAGED_PAYLOADS = (
    "SELECT row_id, run_id, to_json(s)::VARCHAR AS payload FROM staged_customers s"
)

CLASSIFIED_ATTEMPTS = f"""
    SELECT attempt_id, row_id, CASE WHEN failed THEN 'failed' ELSE 'success' END AS status,
           coalesce(error_text, http_status::VARCHAR) AS status_code
    FROM ({ATTEMPTS})
"""

OUTCOME_COUNTS = """
    SELECT count(*) FILTER (status = 'success') AS success_count, count(*) FILTER (status = 'failed') AS failure_count,
           count(*) AS TotalCount
    FROM delivery_outcomes
"""

TYPED_OUTCOMES = f"""
    SELECT outcome_id, CASE status WHEN 'failure' THEN 'failed' ELSE status END AS status,
           CASE WHEN regexp_matches(status_code, '^[0-9]{{3}}( |$)') THEN status_code[1:3]::INTEGER END AS http_status,
           CASE WHEN NOT regexp_full_match(status_code, '[0-9]{{3}}') THEN status_code END AS error_text,
           payload_format, {render_per_field("texts[list_position(names, '{f}')] AS {f}", STAGED_FIELDS)}
    FROM ({_DECODED_OUTCOMES})
"""

FAILURE_REASONS = """
    SELECT run_id, reason, count(*) AS failure_count, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
    FROM (
        SELECT run_id,
               CASE WHEN coalesce(status_code, '') = '' THEN 'unknown'
                    WHEN regexp_matches(status_code, '^[0-9]{3}( |$)') THEN 'http_' || status_code[1:3]
                    WHEN regexp_matches(status_code, '(?i)timed out') THEN 'timeout'
                    ELSE 'transport' END AS reason
        FROM delivery_outcomes WHERE status IN ('failed', 'failure')
    ) GROUP BY run_id, reason
"""

STORE_RECONCILIATION = f"""
    SELECT min(outcome_id) AS first_outcome_id, count(outcome_id) AS sent_count,
           count(*) FILTER (status = 'success') AS success_count, count(id) AS stored_count,
           CASE WHEN stored_count < success_count THEN 'lost' WHEN stored_count = success_count THEN 'matched'
                WHEN stored_count <= sent_count THEN 'stored_despite_failure' ELSE 'surplus' END AS verdict
    FROM (SELECT * FROM ({SENT_CUSTOMERS}) UNION ALL BY NAME SELECT * FROM stored_customers)
    GROUP BY {FIELDS} HAVING sent_count > 0
"""

RUN_REPORT = f"""
    SELECT run_id, count(*) FILTER (NOT failed) AS success_count, count(*) FILTER (failed) AS failure_count,
           count(DISTINCT row_id) AS row_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
           avg(latency_ms) AS mean_latency_ms, first(sent_in ORDER BY crowd DESC, sent_in) AS peak_minute,
           max(crowd) AS peak_attempts
    FROM (
        SELECT *, date_trunc('minute', sent_at) AS sent_in, count(*) OVER (PARTITION BY run_id, sent_in) AS crowd
        FROM ({ATTEMPTS})
    ) GROUP BY run_id
"""

ROW_STATES = f"""
    SELECT row_id,
           CASE WHEN NOT is_staged THEN 'unknown_row' WHEN attempt_count = 0 THEN 'unsent'
                WHEN success_count = 0 THEN 'failed' WHEN success_count = 1 THEN 'delivered'
                ELSE 'duplicated' END AS row_state,
           attempt_count, success_count, first_success_at, last_http_status
    FROM (
        SELECT row_id, count(s.run_id) > 0 AS is_staged, count(attempt_id) AS attempt_count,
               count(*) FILTER (NOT failed) AS success_count, min(sent_at) FILTER (NOT failed) AS first_success_at,
               last(http_status ORDER BY sent_at, attempt_id) AS last_http_status
        FROM staged_customers s FULL JOIN ({ATTEMPTS}) USING (row_id) GROUP BY row_id
    )
"""

RETRY_YIELD = f"""
    SELECT attempt_no, count(*) AS tried_rows, count(*) FILTER (NOT failed) AS delivered_rows,
           delivered_rows / tried_rows AS delivered_share
    FROM (
        FROM (
            SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY sent_at, attempt_id) AS attempt_no
            FROM ({ATTEMPTS})
        ) QUALIFY coalesce(attempt_no <= min(attempt_no) FILTER (NOT failed) OVER (PARTITION BY row_id), true)
    ) GROUP BY attempt_no
"""

OUTAGES = f"""
    SELECT run_id, first(attempt_id ORDER BY sent_at, attempt_id) AS first_attempt_id, min(sent_at) AS started_at,
           max(sent_at) AS ended_at, last(next_at ORDER BY sent_at, attempt_id) AS recovered_at,
           count(*) AS attempt_count, count(DISTINCT row_id) AS row_count
    FROM (
        SELECT *, count(*) FILTER (NOT failed) OVER run AS successes, lead(sent_at) OVER run AS next_at
        FROM ({ATTEMPTS}) WINDOW run AS (PARTITION BY run_id ORDER BY sent_at, attempt_id)
    ) WHERE failed GROUP BY run_id, successes HAVING count(*) >= 5
"""
