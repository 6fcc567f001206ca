"""DuckDB SQL equivalents of the queries in ``queries.staging``."""

from rosterflow.queries.shared_sql import FIELDS, render_per_field
from rosterflow.schemas import STAGED_FIELDS

_CSV_FIELD = r'"(?:[^"\\]|\\.)*"|[^",]*'
SPLIT_LINES = rf"""
    split AS (
        SELECT *, trim(line_text, ' ') = '' AS is_blank,
               CASE WHEN regexp_full_match(line_text, '(?s)(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*') THEN list_transform(
                   regexp_extract_all(line_text || ',', '(?s)({_CSV_FIELD}),', 1),
                   lambda f: CASE WHEN f LIKE '"%' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END
               ) END AS fields
        FROM staged_lines
    ), headers AS (
        SELECT file_id, line_no AS header_no, line_text AS header_text, fields AS header FROM split WHERE NOT is_blank
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1
    ), lines AS (
        SELECT *, NOT is_blank AND line_text <> header_text AS is_data FROM split LEFT JOIN headers USING (file_id)
    )
"""

RANKED_NEW_CUSTOMERS = (
    "SELECT *, dense_rank() OVER (ORDER BY country) AS country_id FROM new_customers"
)

RANKED_NEW_CUSTOMERS_AS_TEXT = (
    f"SELECT COLUMNS(*)::VARCHAR FROM ({RANKED_NEW_CUSTOMERS})"
)

STORED_CUSTOMERS = "SELECT * FROM stored_customers"

STAGED_CUSTOMERS = "SELECT * FROM staged_customers"

STAGED_ROW_COUNT = "SELECT count(*) AS row_count FROM staged_customers"

VALID_LINES = f"""
    WITH {SPLIT_LINES}
    SELECT file_id, line_no, {render_per_field("nullif(fields[list_position(header, '{f}')], '') AS {f}", STAGED_FIELDS)}
    FROM lines WHERE is_data AND fields IS NOT NULL AND header IS NOT NULL
"""

FILE_AUDIT = f"""
    WITH {SPLIT_LINES}
    SELECT file_id,
           coalesce(bool_or(header = {list(STAGED_FIELDS)}), false) AS header_ok,
           count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (is_blank) AS blank_lines,
           count(*) FILTER (line_text = header_text AND line_no > header_no) AS repeated_headers,
           count(*) FILTER (is_data AND fields IS NULL) AS broken_lines,
           count(*) FILTER (is_data AND len(fields) < 9) AS short_lines,
           count(*) FILTER (is_data AND len(fields) > 9) AS long_lines,
           header_ok AND broken_lines + short_lines + long_lines = 0 AS is_ready
    FROM lines GROUP BY file_id
"""

TYPED_ROWS = f"""
    SELECT *, concat_ws(',', {render_per_field("CASE WHEN {f} IS NULL THEN '{f}' END", STAGED_FIELDS)}) AS violations
    FROM (
        SELECT row_id, {FIELDS},
               CASE WHEN regexp_full_match(country_id, ' *[+-]?[0-9]+ *')
                    THEN try_cast(country_id AS INTEGER) END AS country_id
        FROM staged_customers
    )
"""

CONTACT_CHECKS = r"""
    SELECT row_id,
           CASE WHEN e = '' THEN 'missing'
                WHEN regexp_full_match(e, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') THEN 'valid'
                ELSE 'invalid' END AS email_check,
           CASE WHEN p = '' THEN 'missing'
                WHEN regexp_full_match(p, '[0-9 +.()-]+([xX][0-9]+)?')
                     AND length(regexp_replace(p, '[xX].*|[^0-9]', '', 'g')) BETWEEN 7 AND 15 THEN 'valid'
                ELSE 'invalid' END AS phone_check,
           CASE WHEN z = '' THEN 'missing'
                WHEN regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN 'valid'
                ELSE 'invalid' END AS zipcode_check,
           'invalid' NOT IN (email_check, phone_check, zipcode_check) AS is_sendable
    FROM (
        SELECT row_id, coalesce(trim(email, ' '), '') AS e, coalesce(trim(phone, ' '), '') AS p,
               coalesce(trim(zipcode, ' '), '') AS z
        FROM staged_customers
    )
"""

COUNTRY_RANKS = """
    SELECT id, country, dense_rank() OVER (ORDER BY country NULLS FIRST) AS country_id FROM stored_customers
"""

EMAIL_RANKS = "SELECT row_id, email, dense_rank() OVER (ORDER BY email) AS email_id FROM new_customers"

EXTENDED_REGISTRY = """
    SELECT country, row_number() OVER (ORDER BY is_new, country) AS country_id, is_new
    FROM (
        SELECT country, bool_and(is_stored) AS is_new
        FROM (
            SELECT country, false AS is_stored FROM new_customers UNION ALL SELECT country, true FROM stored_customers
        ) WHERE country IS NOT NULL GROUP BY country
    )
"""

COUNTRY_ID_CONFLICTS = """
    SELECT country, country_id, count(*) AS row_count, count(DISTINCT run_id) AS run_count, min(run_id) AS first_run_id,
           count(*) OVER (PARTITION BY country) AS ids_for_country,
           count(*) OVER (PARTITION BY country_id) AS countries_for_id
    FROM staged_customers WHERE country IS NOT NULL AND country_id IS NOT NULL
    GROUP BY country, country_id
    QUALIFY ids_for_country > 1 OR countries_for_id > 1
"""

_FIELD_PROFILE_TEMPLATE = """
    SELECT '{f}' AS field_name, count(*) - count({f}) AS null_count, count(*) FILTER ({f} = '') AS empty_count,
           count(*) FILTER ({f} LIKE ' %' OR {f} LIKE '% ') AS padded_count,
           count(DISTINCT nullif({f}, '')) AS distinct_count, max(strlen({f})) AS max_bytes,
           first({f} ORDER BY frequency DESC, {f}) FILTER ({f} <> '') AS top_value,
           coalesce(max(frequency) FILTER ({f} <> ''), 0) AS top_count
    FROM (SELECT {f}, count(*) OVER (PARTITION BY {f}) AS frequency FROM stored_customers)
"""
FIELD_PROFILE = render_per_field(_FIELD_PROFILE_TEMPLATE, separator=" UNION ALL ")
