"""DuckDB SQL equivalents of ``queries.identity``."""

from rosterflow.queries.shared_sql import EMAIL_KEY, render_per_field

CONTACT_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT id, {EMAIL_KEY} AS contact FROM stored_customers
        UNION ALL
        SELECT id, regexp_replace(phone, '(?s)[xX].*|[^0-9]', '', 'g') AS contact FROM stored_customers
        WHERE length(contact) >= 7
    ), links AS (
        SELECT id, min(id) OVER (PARTITION BY contact) AS other FROM contacts WHERE contact IS NOT NULL
    ), edges AS (
        SELECT id, other FROM links UNION SELECT other, id FROM links
    ), reached (id, origin) AS (
        SELECT id, id FROM stored_customers WHERE id NOT IN (SELECT id FROM links WHERE other < id)
        UNION
        SELECT other, origin FROM reached JOIN edges USING (id) WHERE origin < other
    )
    SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
"""

GOLDEN_RECORDS = f"""
    SELECT cluster_id, {render_per_field("first({f} ORDER BY {f}_votes DESC, {f}) FILTER ({f} <> '') AS {f}")},
           count(*) AS record_count
    FROM (
        SELECT *, {render_per_field("count(*) OVER (PARTITION BY cluster_id, {f}) AS {f}_votes")}
        FROM stored_customers JOIN ({CONTACT_CLUSTERS}) USING (id)
    ) GROUP BY cluster_id
"""
