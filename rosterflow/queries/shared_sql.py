"""DuckDB SQL fragments shared by multiple queries."""

from rosterflow.schemas import CUSTOMER_FIELDS


def render_per_field(
    template: str, fields: tuple[str, ...] = CUSTOMER_FIELDS, separator: str = ", "
) -> str:
    """Render the template for each field, replacing ``{f}`` with the field name, and join the results."""
    return separator.join(template.replace("{f}", field) for field in fields)


def is_strict_json(column: str) -> str:
    """Build a predicate that checks whether the column is strictly valid JSON.

    DuckDB's ``json_valid`` accepts trailing commas, NaN and Infinity, so a regex rejects them outside string literals.
    """
    outside_strings = rf"""regexp_replace({column}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"coalesce(json_valid({column}) AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf'), false)"


def is_json_object(column: str) -> str:
    """Build a predicate that checks whether the column is exactly one strictly valid JSON object."""
    return rf"({is_strict_json(column)} AND regexp_matches({column}, '^\s*\{{'))"


def json_members(table: str, key: str, column: str) -> str:
    """Build a query for the ``name``, ``kind`` and ``value`` of the last occurrence of each top-level JSON key."""
    return f"""
    SELECT o.{key}, e.key AS name, e.value ->> '$' AS value,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS kind
    FROM (SELECT DISTINCT {key}, CASE WHEN {is_json_object(column)} THEN {column} END AS object FROM {table}) o,
         json_each(o.object) e
    QUALIFY row_number() OVER (PARTITION BY o.{key}, e.key ORDER BY e.id DESC) = 1
    """


FIELDS = render_per_field("{f}")

FIELDS_FROM_LISTS = render_per_field(
    "if(list_contains(names, '{f}'), texts[list_position(names, '{f}')], '') AS {f}"
)

ATTEMPTS = """
    SELECT DISTINCT *, error_text IS NOT NULL OR http_status IS NULL OR http_status BETWEEN 400 AND 599 AS failed
    FROM send_attempts
"""

ACCEPTED_REQUESTS = f"""
    SELECT request_id, received_at, {FIELDS_FROM_LISTS}
    FROM api_requests LEFT JOIN (
        SELECT request_id, list(name ORDER BY name) AS names, list(value ORDER BY name) AS texts
        FROM ({json_members("api_requests", "request_id", "body")}) GROUP BY request_id
    ) USING (request_id)
    WHERE {is_json_object("body")}
"""

CURRENT_WAREHOUSE = """
    SELECT * FROM warehouse_customers QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""

EMAIL_KEY = "CASE WHEN trim(email, ' ') LIKE '_%@%_' THEN lower(trim(email, ' ')) END"
