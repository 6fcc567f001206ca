"""Fuzz tests comparing the JVM-side decoders with Python's parsers on randomly corrupted synthetic input."""

import ast
import json
import random
import warnings
from types import NoneType

from pyspark.sql import functions as F

from rosterflow.functions.json_text import (
    deduplicate_members,
    to_json_object,
    get_tagged_type,
    parse_tagged_members,
    get_tagged_key,
)
from rosterflow.functions.payloads import payload_format, parse_payload_members
from rosterflow.operators.requests import decode_bodies
from tests.awkward_tables import BODIES, TEXTS


class FloatLiteral(str):
    """The original text of a JSON number with a fraction or an exponent."""


KINDS = {
    list: "array",
    bool: "boolean",
    NoneType: "null",
    int: "number",
    FloatLiteral: "number",
    dict: "object",
    str: "string",
}


def generate_corrupted_texts(texts, fragments, count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(0, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *fragments])
                + text[offset + rng.randint(0, 2) :]
            )
        yield text


def reference_decode(body):
    if not (body or "").strip(" \t\r\n"):
        return "missing", None
    try:
        value = json.loads(body, parse_constant=int, parse_float=FloatLiteral)
    except ValueError:
        return "malformed", None
    return ("accepted", value) if isinstance(value, dict) else ("not_object", None)


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value
        if isinstance(value, FloatLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def test_verdicts_values_and_types_match_json_module(spark):
    fragments = [
        *"{}[],:\"'\\ \n\x0c0-+.e/#",
        "null",
        "//",
        "/**/",
        "\\u0022",
        "\\\\",
        "]}",
        '"a":1,',
        "Infinity",
    ]
    decimal_bodies = [
        '{"a":9991234567.0,"b":[1.50, -1e400,{"c":2E-7}],"d":"x\\":1.5"}',
        '{"a":0.5,1.5:2}',
        '{"a":1.5}',
    ]
    seed_bodies = [
        *filter(None, BODIES),
        '{}],"corrupt":null,"x":[{}',
        *decimal_bodies * 4,
    ]
    bodies = [
        *BODIES,
        *seed_bodies,
        *generate_corrupted_texts(seed_bodies, fragments, 10_000),
    ]
    decoded_df = decode_bodies(
        spark.createDataFrame([(body,) for body in bodies], "body string")
    )
    tagged_members = deduplicate_members(parse_tagged_members(F.col("body")))
    json_types = F.transform(
        tagged_members,
        lambda entry: F.array(
            get_tagged_key(entry["name"]), get_tagged_type(entry["value"])
        ),
    )
    rows = decoded_df.select(
        "body", "verdict", deduplicate_members(F.col("members")), json_types
    ).collect()

    assert {row.verdict for row in rows} == {
        "accepted",
        "missing",
        "malformed",
        "not_object",
    }
    for body, verdict, values, json_types in rows:
        expected_verdict, expected = reference_decode(body)
        assert verdict == expected_verdict, body
        if expected is None:
            assert values is None and json_types is None, body
        else:
            assert sorted(map(tuple, values)) == sorted(
                (key, as_text(value)) for key, value in expected.items()
            ), body
            assert dict(json_types) == {
                key: KINDS[type(value)] for key, value in expected.items()
            }, body


def test_decodes_long_strings_without_truncation(spark):
    value = "\\\"é'\n" * 100_000
    bodies_df = spark.createDataFrame(
        [(json.dumps({"city": value}),), (repr({"city": value}),)], "body string"
    )
    members = parse_payload_members(F.col("body"), payload_format(F.col("body")))
    assert [
        row[0] == [value] for row in bodies_df.select(members["values"]).collect()
    ] == [True, True]
    assert decode_bodies(bodies_df).where("verdict = 'accepted'").first().members[
        "values"
    ] == [value]


def test_python_literal_parsing_matches_ast_module(spark):
    rng = random.Random(2)
    values = [*TEXTS, None, "\x00\x7f\U000e0001\N{BYTE ORDER MARK}", "'\"", "\\'"]
    literals = [
        repr({rng.choice(TEXTS): rng.choice(values) for _ in range(3)})
        for _ in range(500)
    ]
    literals += [
        r"{'a': '\101\0\a\b\f\v\d\8'}",
        "{ 'a' : 'b\\\nc' ,\n}",
        "{'a': 'raw\ttab', 'a': \"\",}",
    ]
    members = parse_payload_members(F.col("text"), payload_format(F.col("text")))
    parsed_df = spark.createDataFrame(zip(literals), "text string").select(
        "text", deduplicate_members(members)
    )
    with warnings.catch_warnings(action="ignore"):
        for text, entries in parsed_df.collect():
            assert dict(entries) == ast.literal_eval(text), text


def test_truncated_payloads_are_unreadable(spark):
    row = {"city": "it's \"}\\", "state": None}
    truncated_payloads = [
        (text[:length],)
        for text in (repr(row), json.dumps(row))
        for length in range(len(text))
    ]
    formats_df = (
        spark.createDataFrame(truncated_payloads, "text string")
        .select(payload_format(F.col("text")))
        .distinct()
    )
    assert [row[0] for row in formats_df.collect()] == ["unreadable"]


def test_encoding_preserves_nulls_types_and_column_order(spark):
    schema = (
        "name string, age int, enrolled boolean, courses array<string>, note string"
    )
    df = spark.createDataFrame(
        [('é"\\/\x1f\x7f\n🌿', 30, False, ["a", None], None)], schema
    )
    expected = '{"name":"é\\"\\\\/\\u001F\x7f\\n🌿","age":30,"enrolled":false,"courses":["a",null],"note":null}'
    assert df.select(to_json_object(df.columns)).first()[0] == expected
