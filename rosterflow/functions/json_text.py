"""Strict JSON parsing and deterministic JSON serialization.

A parsed object is a *members* struct with two parallel arrays, ``names`` and ``values``. Both are in reverse document
order, so a lookup finds the last occurrence of a duplicate key. Unlike a struct parsed with a fixed schema, it
distinguishes missing keys from null values and preserves undeclared keys.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import let

JSON_WHITE_SPACE = " \t\r\n"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(("maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
# Randomized so that input cannot spoof the wrapper added by _parse_strict_json.
_SENTINEL_KEY = f"m{uuid.uuid4().hex}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":null}}'
_OBJECT_START_PATTERN = rf"\A[{JSON_WHITE_SPACE}]*+\{{"

# The parser converts numbers with a fraction or exponent to doubles and reformats them, e.g. 9991234567.0 becomes
# 9.991234567E9. To preserve the original text, they are parsed as strings wrapped in sentinel markers.
_DECIMAL_PRECHECK_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
_BEFORE_DECIMAL_PATTERN = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
)
_DECIMAL_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"


def _parse_strict_json(
    text: Column, value_type: str, extract: Callable[[Column, Column], Column]
) -> Column:
    """Return ``extract(value, next_element)`` if the text starts with a strict JSON value, otherwise null.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text as the first of two array
    elements forces it to keep parsing. The next element is the sentinel only if there was no trailing content.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f",{_SENTINEL_OBJECT}]}}")
    )

    def unwrap(wrapper: Column) -> Column:
        elements = wrapper[_SENTINEL_KEY]
        return F.when(
            F.isnull(wrapper["corrupt"]),
            extract(F.get(elements, 0), F.get(elements, 1)),
        )

    return let(
        F.from_json(
            wrapped,
            f"{_SENTINEL_KEY} array<{value_type}>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def is_non_object_json(text: Column) -> Column:
    """Return whether the text is exactly one strict JSON value other than an object. Treat null as false."""
    return _parse_strict_json(
        F.when(~text.rlike(_OBJECT_START_PATTERN), text),
        "string",
        lambda _, next_element: next_element == _SENTINEL_OBJECT,
    )


def json_members(text: Column) -> Column:
    """Parse the text into a members struct, or return null unless it is exactly one strict JSON object.

    Strings are unescaped, nulls are preserved and other values become compact JSON. Numbers keep their original format.
    """
    marked = F.regexp_replace(
        text,
        _BEFORE_DECIMAL_PATTERN + _DECIMAL_PATTERN,
        f'$1"{_SENTINEL_KEY}$2{_SENTINEL_KEY}"',
    )
    prepared = F.when(text.rlike(_DECIMAL_PRECHECK_PATTERN), marked).otherwise(text)

    def extract_members(entries: Column, next_element: Column) -> Column:
        values = F.reverse(F.map_values(entries))
        unmarked = F.transform(
            values, lambda value: F.regexp_replace(value, f'"?{_SENTINEL_KEY}"?', "")
        )
        restored = F.when(
            F.array_join(values, "").contains(_SENTINEL_KEY), unmarked
        ).otherwise(values)
        return F.when(
            F.map_contains_key(next_element, _SENTINEL_KEY),
            build_members_struct(F.reverse(F.map_keys(entries)), restored),
        )

    return _parse_strict_json(
        F.when(text.rlike(_OBJECT_START_PATTERN), prepared),
        "map<string,string>",
        extract_members,
    )


def parse_tagged_members(text: Column) -> Column:
    """Parse like ``json_members``, tagging strings for use with ``get_tagged_key`` and ``get_tagged_type``.

    ``12`` and ``"12"`` are indistinguishable when parsed as strings. Adding a space after every quote keeps the JSON
    valid and gives only strings, including keys, a leading space. Escapes are normalized first so no quote is missed.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '" ')):
        text = F.replace(text, F.lit(old), F.lit(new))
    return let(text, json_members)


def get_tagged_key(tagged_key: Column) -> Column:
    """Restore the original text of a key from ``parse_tagged_members``."""
    return F.replace(F.substr(tagged_key, F.lit(2)), F.lit('" '), F.lit('"'))


def get_tagged_type(tagged_value: Column) -> Column:
    """Return the JSON type of a value from ``parse_tagged_members``: array, boolean, null, number, object or string."""
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char == " ", "string")
        .when(F.isnull(tagged_value), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def get_string_member(text: Column, key: str) -> Column:
    """Return the last value for a plain top-level key of a strict JSON object, or null if it is not a string."""
    value = let(
        parse_tagged_members(text),
        lambda members: get_member_values(members, [f" {key}"])[f" {key}"],
    )
    return let(
        value,
        lambda tagged: F.when(
            get_tagged_type(tagged) == "string", get_tagged_key(tagged)
        ),
    )


def build_members_struct(names: Column, values: Column) -> Column:
    """Build a members struct from two parallel arrays that are in reverse document order."""
    return F.struct(names.alias("names"), values.alias("values"))


def get_member_values(
    members: Column, keys: Iterable[str], absent: str | None = None
) -> dict[str, Column]:
    """Look up each key by exact match, defaulting to ``absent`` for missing keys. Null values are preserved."""
    names = members["names"]
    values = members["values"]
    lookups = {
        key: F.element_at(values, F.array_position(names, key).cast("int"))
        for key in keys
    }
    return {
        key: F.when(F.array_contains(names, key), value).otherwise(absent)
        for key, value in lookups.items()
    }


def deduplicate_members(members: Column) -> Column:
    """Return an array of ``(name, value)`` structs, keeping the last value for each key."""
    names = members["names"]
    entries = F.arrays_zip(names, members["values"]).cast(
        "array<struct<name:string,value:string>>"
    )
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(names, entry["name"]) == index + 1,
    )
    return F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(
        deduplicated
    )


def to_json_object(columns: Iterable[str | Column]) -> Column:
    """Serialize the columns in order as compact single-line JSON, including nulls, so equal rows give equal output."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
