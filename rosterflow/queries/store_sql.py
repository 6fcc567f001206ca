"""DuckDB SQL equivalents of the queries in ``queries.store``."""

from rosterflow.queries.delivery_sql import SENT_CUSTOMERS
from rosterflow.queries.shared_sql import (
    EMAIL_KEY,
    FIELDS,
    render_per_field,
    json_members,
)

# The state of each record after each event. A put or delete starts a new epoch. Within an epoch, fields that an update
# leaves null are forward-filled.
RECORD_STATES = f"""
    WITH events AS (
        SELECT DISTINCT * FROM store_writes WHERE write_kind IN ('put', 'update', 'delete')
        UNION ALL BY NAME SELECT *, 'put' AS write_kind FROM stored_customers
    ), epochs AS (
        SELECT *, row_number() OVER life AS event_no, count(*) FILTER (write_kind <> 'update') OVER life AS epoch_no
        FROM events WINDOW life AS (PARTITION BY id ORDER BY written_at NULLS FIRST, write_id)
    )
    SELECT id, event_no, written_at, write_kind <> 'delete' AS is_alive,
           {render_per_field("last_value(CASE WHEN write_kind <> 'delete' THEN {f} END IGNORE NULLS) OVER so_far AS {f}")}
    FROM epochs WINDOW so_far AS (PARTITION BY id, epoch_no ORDER BY event_no)
"""

FINAL_STATES = f"""
    SELECT id, {FIELDS}, written_at AS last_written_at FROM ({RECORD_STATES})
    QUALIFY event_no = max(event_no) OVER (PARTITION BY id) AND is_alive
"""

STORED_RECORDS = "SELECT * FROM stored_customers"

TABLE_AFTER_PUTS = f"""
    SELECT id, {FIELDS}
    FROM (SELECT * FROM store_writes WHERE write_kind = 'put' UNION ALL BY NAME SELECT * FROM stored_customers)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC NULLS LAST, write_id DESC) = 1
"""

TABLE_AFTER_WRITES = f"SELECT id, {FIELDS} FROM ({FINAL_STATES})"

RECORD_VERSIONS = f"""
    WITH changes AS (
        SELECT *, struct_pack(is_alive, {FIELDS}) AS content FROM ({RECORD_STATES})
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY event_no)
    ), periods AS (
        SELECT *, lead(written_at) OVER (PARTITION BY id ORDER BY event_no) AS valid_to FROM changes
    )
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY event_no) AS version_no, {FIELDS},
           written_at AS valid_from, valid_to
    FROM periods WHERE is_alive
"""

TABLE_A_WEEK_EARLIER = f"""
    SELECT id, {FIELDS} FROM ({RECORD_STATES})
    WHERE written_at IS NULL OR written_at <= (SELECT max(written_at) - INTERVAL 7 DAYS FROM store_writes)
    QUALIFY event_no = max(event_no) OVER (PARTITION BY id) AND is_alive
"""

DISCOVERED_SCHEMA = f"""
    SELECT name AS attribute, count(*) AS item_count, count(*) FILTER (kind = 'null') AS null_count,
           coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind <> 'null'), '') AS kinds
    FROM ({json_members("store_export", "id", "item_json")}) GROUP BY name
"""

DEDUPLICATED_RECORDS = f"SELECT min(id) AS id, {FIELDS}, count(*) AS copy_count FROM stored_customers GROUP BY {FIELDS}"

ERASURE_RECEIPTS = f"""
    WITH erased AS (
        SELECT id, written_at AS deleted_at FROM store_writes WHERE write_kind IN ('put', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) = 1
            AND write_kind = 'delete'
    ), mentions AS (
        SELECT id, {EMAIL_KEY} AS key FROM (
            SELECT id, email FROM store_writes UNION ALL SELECT id, email FROM stored_customers
            UNION ALL SELECT id, email FROM warehouse_customers)
    ), keys AS (
        SELECT DISTINCT id, key FROM mentions ANTI JOIN (FROM mentions ANTI JOIN erased USING (id)) USING (key)
    ), requests AS (
        SELECT {EMAIL_KEY} AS key FROM api_requests JOIN (
            SELECT request_id, value AS email FROM ({json_members("api_requests", "request_id", "body")})
            WHERE name = 'email' AND kind = 'string') USING (request_id)
    ), outcomes AS (SELECT {EMAIL_KEY} AS key FROM ({SENT_CUSTOMERS}))
    SELECT id, deleted_at, (SELECT count(*) FROM mentions WHERE mentions.id = erased.id) AS removed_rows,
           (SELECT count(*) FROM keys JOIN requests USING (key) WHERE keys.id = erased.id) AS blanked_requests,
           (SELECT count(*) FROM keys JOIN outcomes USING (key) WHERE keys.id = erased.id) AS blanked_outcomes
    FROM erased
"""
