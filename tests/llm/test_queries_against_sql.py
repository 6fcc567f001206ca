"""Test the predefined queries on the sample tables against brute-force DuckDB references."""

import html
import re

import duckdb
import pytest

from rosterflow.llm import queries, queries_sql
from rosterflow.llm.tables import TABLE_SCHEMAS
from tests.support import to_multiset


@pytest.fixture
def database(sample_dir):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    return connection


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_bytes, queries_sql.REPEATED_BYTES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, database, query, sql):
    result = query(spark, sample_dir)
    expected = database.sql(sql)
    assert result.columns == expected.columns
    assert to_multiset(result) == to_multiset(expected.fetchall())


def test_page_texts_match_article_element_blocks(spark, sample_dir, database):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = [
        (page_id, url, extract_article(markup))
        for page_id, url, markup in database.sql("FROM pages").fetchall()
    ]
    assert to_multiset(queries.page_texts(spark, sample_dir)) == to_multiset(
        (*page, len(page[-1])) for page in pages
    )
