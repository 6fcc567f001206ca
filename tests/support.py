"""Shared assertion helpers and test data builders."""

import re
from collections import Counter
from pathlib import Path

import duckdb

from rosterflow.schemas import CUSTOMER_FIELDS, TABLE_SCHEMAS

UUID4 = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or iterable of rows to a multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(sql: str, data_dir: str):
    """Execute the SQL in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(sql)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    columns = [
        (name, _DUCKDB_TYPES.get(data_type, data_type.upper()))
        for name, data_type in df.dtypes
    ]
    assert columns == [
        (name, str(data_type)) for name, data_type, *_ in expected.description
    ]
    actual_rows = to_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        actual_rows == expected_rows
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"


def assert_random_ids(df) -> None:
    """Assert that every ``id`` is a unique version-4 UUID in canonical form."""
    ids = [row.id for row in df.select("id").collect()]
    assert all(re.fullmatch(UUID4, value) for value in ids)
    assert len(set(ids)) == len(ids)


def customer(**fields) -> tuple:
    """Build a tuple of the eight customer fields, defaulting missing fields to null."""
    return tuple(fields.get(field) for field in CUSTOMER_FIELDS)


def table(spark, name: str, rows):
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def physical_plan(df) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(edges) -> set[frozenset]:
    """Compute the connected components of an edge list by brute force."""
    components = {}
    for left, right in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def list_csv_files(directory) -> list:
    """Recursively list the CSV part files under a directory, sorted by path."""
    return sorted(directory.rglob("part-*.csv"))
