"""DuckDB SQL equivalents of ``queries.ingestion``."""

from rosterflow.queries.shared_sql import (
    ACCEPTED_REQUESTS,
    EMAIL_KEY,
    FIELDS,
    render_per_field,
    is_json_object,
    is_strict_json,
    json_members,
)
from rosterflow.queries.staging_sql import CONTACT_CHECKS

_BODY_MEMBERS = json_members("api_requests", "request_id", "body")

BODY_ENTRIES = f"""
    SELECT request_id, name AS json_key, value AS json_value FROM api_requests JOIN ({_BODY_MEMBERS}) USING (request_id)
"""

REQUESTED_CUSTOMERS = f"SELECT request_id, {FIELDS} FROM ({ACCEPTED_REQUESTS})"

REQUESTS_AS_JSON = """
    SELECT request_id, to_json(struct_pack(request_id, sender_id, cross_origin, languages, body))::VARCHAR AS payload
    FROM api_requests
"""

ACKNOWLEDGEMENTS = """
    SELECT id, 200 AS statusCode, to_json({'message': 'Customer created', 'item': s})::VARCHAR AS response_body
    FROM stored_customers s
"""

REQUEST_VERDICTS = rf"""
    SELECT DISTINCT request_id,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'missing'
                WHEN NOT {is_strict_json("body")} THEN 'malformed'
                WHEN NOT {is_json_object("body")} THEN 'not_object' ELSE 'accepted' END AS verdict,
           CASE verdict WHEN 'accepted' THEN 200 ELSE 400 END AS statusCode
    FROM api_requests
"""

RECORDS_WITH_DERIVED_IDS = rf"""
    SELECT DISTINCT regexp_replace(md5(request_id::VARCHAR), '(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '\1-\2-\3-\4-') AS id,
           request_id, {FIELDS}
    FROM ({ACCEPTED_REQUESTS})
"""

MERGED_BY_EMAIL_WITHOUT_IDS = f"""
    WITH winners AS (
        SELECT *, {EMAIL_KEY} AS match_key FROM ({ACCEPTED_REQUESTS}) WHERE match_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY received_at DESC, request_id DESC) = 1
    )
    SELECT s.id AS stored_id, request_id, {render_per_field("CASE WHEN request_id IS NULL THEN s.{f} ELSE w.{f} END AS {f}")}
    FROM (SELECT *, {EMAIL_KEY} AS match_key FROM stored_customers) s FULL JOIN winners w USING (match_key)
"""

KEY_USAGE = f"""
    SELECT name AS json_key, kind AS value_kind, name IN ({render_per_field("'{f}'")}) AS is_stored,
           count(*) AS request_count, count(DISTINCT sender_id) AS sender_count,
           min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
    FROM (SELECT DISTINCT * FROM api_requests) JOIN ({_BODY_MEMBERS}) USING (request_id)
    GROUP BY name, kind
"""

RESENDS = """
    WITH gaps AS (
        SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER same_body AS gap_us
        FROM (SELECT DISTINCT * FROM api_requests WHERE sender_id IS NOT NULL AND body IS NOT NULL)
        WINDOW same_body AS (PARTITION BY sender_id, body ORDER BY received_at, request_id)
    ), chains AS (
        SELECT *, count(*) FILTER (gap_us > 600000000) OVER same_body AS chain_no FROM gaps
        WINDOW same_body AS (PARTITION BY sender_id, body ORDER BY received_at, request_id)
    )
    SELECT request_id, sender_id, first(request_id) OVER chain AS original_request_id,
           row_number() OVER chain - 1 AS resend_no, gap_us // 1000 AS gap_ms
    FROM chains WINDOW chain AS (PARTITION BY sender_id, body, chain_no ORDER BY received_at, request_id)
    QUALIFY resend_no > 0
"""

SENDER_QUALITY = f"""
    WITH staged_customers AS (SELECT DISTINCT request_id AS row_id, {FIELDS} FROM ({ACCEPTED_REQUESTS}))
    SELECT sender_id, count(*) AS request_count, count(*) - count(row_id) AS rejected_count,
           count(*) FILTER (email_check = 'missing') AS no_email_count,
           count(*) FILTER (NOT is_sendable) AS invalid_contact_count
    FROM (SELECT DISTINCT request_id, sender_id FROM api_requests) LEFT JOIN ({CONTACT_CHECKS}) ON row_id = request_id
    GROUP BY sender_id
"""

HEAVY_SENDERS = """
    SELECT sender_id, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM api_requests WHERE sender_id IS NOT NULL GROUP BY sender_id
    QUALIFY row_estimate * 200 >= total_rows
"""
