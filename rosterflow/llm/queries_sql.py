"""Brute-force DuckDB SQL reference implementations of the predefined queries that have exactly one correct result."""

_NON_SPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _build_words_sql(
    table: str, key_col: str, text_expr: str, pattern: str, width: int
) -> str:
    """Build SQL that returns one row per word.

    Each row has the word's 1-based position (``place``), the text's word count (``size``) and the n-gram of up to
    ``width`` words starting at that position (``run``).
    """
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key_col} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
    FROM (SELECT {key_col}, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key_col}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table}))"""


BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_WORD_PATTERN, 10)}),
grams AS (
    SELECT item_id, run, least(size, 10) AS width
    FROM ({_build_words_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_WORD_PATTERN, 10)}) WHERE place <= greatest(size - 9, 1)),
widths AS (SELECT list(DISTINCT width) AS widths FROM grams),
windows AS (SELECT doc_id, place, run, unnest((SELECT widths FROM widths)) AS width FROM words),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + g.width)) AS place
    FROM windows w JOIN grams g
      ON w.width = g.width AND array_to_string(string_split(w.run, ' ')[1:w.width], ' ') = g.run),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN})) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN found USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_build_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_SPACE_WORD_PATTERN, 4)})
    WHERE place <= greatest(size - 3, 1)),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""

REPEATED_BYTES = """
WITH bytes AS (
    SELECT doc_id, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)),
runs AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS run
    FROM bytes),
judged AS (
    SELECT doc_id, place, byte,
           length(run) = 200 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM runs),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS is_removed FROM judged),
edged AS (SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removed FROM marked)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN edged USING (doc_id) GROUP BY doc_id"""

REPEATED_PASSAGES = f"""
WITH judged AS (
    SELECT *, place <= size - 19 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM ({_build_words_sql("documents", "doc_id", "text", _NON_SPACE_WORD_PATTERN, 20)})),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
