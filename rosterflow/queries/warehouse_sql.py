"""DuckDB SQL equivalents of the queries in ``queries.warehouse``."""

from rosterflow.queries.shared_sql import (
    CURRENT_WAREHOUSE,
    FIELDS,
    render_per_field,
    json_members,
)

_DIFFERING_FIELDS = f"""concat_ws(',', {render_per_field("CASE WHEN s.{f} IS DISTINCT FROM w.{f} THEN '{f}' END")})"""

FIRST_LOAD = "SELECT * FROM stored_customers"

TABLE_AFTER_APPEND = f"SELECT id, {FIELDS} FROM warehouse_customers UNION ALL SELECT * FROM stored_customers"

TABLE_AFTER_MERGE = f"""
    SELECT id, {render_per_field("CASE WHEN s.id IS NULL THEN w.{f} ELSE s.{f} END AS {f}")},
           CASE WHEN w.id IS NULL THEN 'inserted' WHEN s.id IS NULL THEN 'retained'
                WHEN {_DIFFERING_FIELDS} = '' THEN 'unchanged' ELSE 'updated' END AS merge_action
    FROM stored_customers s FULL JOIN ({CURRENT_WAREHOUSE}) w USING (id)
"""

TABLE_AFTER_REPLACE = f"SELECT * FROM stored_customers WHERE greatest(strlen(id), {render_per_field('strlen({f})')}) <= 256"

ATTRIBUTE_CELLS = f"""
    SELECT id, name AS attribute, value AS cell_value FROM ({json_members("store_export", "id", "item_json")})
    WHERE name <> 'id' AND value IS NOT NULL
"""

LATEST_ROWS = f"""
    SELECT id, {FIELDS}, min(loaded_at) OVER same_id AS first_loaded_at, loaded_at AS last_loaded_at,
           count(*) OVER same_id - 1 AS removed_rows
    FROM warehouse_customers WINDOW same_id AS (PARTITION BY id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""

RECONCILIATION_FINDINGS = f"""
    SELECT id,
           CASE WHEN w.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'orphan'
                WHEN {_DIFFERING_FIELDS} <> '' THEN 'stale' WHEN removed_rows > 0 THEN 'duplicated' END AS finding,
           CASE WHEN finding = 'stale' THEN {_DIFFERING_FIELDS} ELSE '' END AS differing_fields,
           coalesce(removed_rows + 1, 0) AS warehouse_rows
    FROM stored_customers s FULL JOIN ({LATEST_ROWS}) w USING (id)
    WHERE finding IS NOT NULL
"""

LOAD_CHANGES = f"""
    WITH loaded AS (
        SELECT *, dense_rank() OVER (ORDER BY loaded_at) AS load_no
        FROM (SELECT *, count(*) AS copies FROM warehouse_customers GROUP BY ALL)
    )
    SELECT s.loaded_at, sum(s.copies)::BIGINT AS row_count, count(*) - count(w.id) AS added_ids,
           lag(count(*), 1, 0) OVER (ORDER BY s.loaded_at) - count(w.id) AS dropped_ids,
           count(w.id) FILTER ({_DIFFERING_FIELDS} <> '') AS changed_ids,
           count(w.id) FILTER ({_DIFFERING_FIELDS} = '') AS unchanged_ids
    FROM loaded s LEFT JOIN loaded w ON w.id = s.id AND w.load_no = s.load_no - 1
    GROUP BY s.loaded_at
"""

CUSTOMER_LOCATIONS = f"""
    SELECT id, dense_rank() OVER (ORDER BY country NULLS FIRST, state NULLS FIRST, city NULLS FIRST) AS location_id,
           dense_rank() OVER (ORDER BY country NULLS FIRST) AS country_id, country, state, city
    FROM ({CURRENT_WAREHOUSE})
"""

GEO_ROLLUP = f"""
    SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
                ELSE 'total' END AS geo_level,
           country, state, city, count(*) AS customer_count,
           count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS email_count
    FROM ({CURRENT_WAREHOUSE}) GROUP BY ROLLUP (country, state, city)
"""

TOP_CITIES = f"""
    SELECT country, city, (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, city))::INTEGER AS city_rank,
           count(*) AS customer_count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
    FROM ({CURRENT_WAREHOUSE}) WHERE country <> '' AND city <> ''
    GROUP BY country, city QUALIFY city_rank <= 5
"""
