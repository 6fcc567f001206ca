"""Parse the payloads in delivery result files: flat JSON objects, or Python dict literals in legacy files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import let
from rosterflow.functions.json_text import build_members_struct

_SPACE = r"[ \t\r\n]*+"
_HEX = "[0-9a-fA-F]"
_JSON_STRING = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u{_HEX}{{4}})*+"'
_ESCAPE = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[0-7]{{1,3}}|[^xuUN])"
_LITERAL_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\r\n]++|{_ESCAPE})*+{quote}" for quote in "'\""
)
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
}

# Maps the character after a backslash in a Python string literal to its unescaped value.
_SIMPLE_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
    "\n": "",
}


def _build_flat_object_pattern(
    string_pattern: str, null_literal: str, trailing_comma: bool
) -> str:
    """Build a regex that fully matches a flat object with string keys and string or null values."""
    entry = f"(?:{string_pattern}){_SPACE}:{_SPACE}(?:{string_pattern}|{null_literal}){_SPACE}"
    optional_comma = f"(?:,{_SPACE})?" if trailing_comma else ""
    return rf"\A{_SPACE}\{{{_SPACE}(?:{entry}(?:,{_SPACE}{entry})*+{optional_comma})?\}}{_SPACE}\z"


_FLAT_JSON = _build_flat_object_pattern(_JSON_STRING, "null", trailing_comma=False)
_FLAT_LITERAL = _build_flat_object_pattern(_LITERAL_STRING, "None", trailing_comma=True)


def payload_format(payload: Column) -> Column:
    """Return ``json`` or ``literal`` for an object containing only strings and nulls, otherwise ``unreadable``."""
    return (
        F.when(payload.rlike(_FLAT_JSON), "json")
        .when(payload.rlike(_FLAT_LITERAL), "literal")
        .otherwise("unreadable")
    )


def parse_payload_members(payload: Column, format_name: Column) -> Column:
    """Parse a payload into a members struct given its ``payload_format``, or return null if it is unreadable.

    Most literals differ from JSON only in quote style, and the JSON parser handles those faster than a regex.
    """
    is_json_compatible = (format_name == "json") | ~(
        payload.contains("\\") | payload.contains("None")
    )
    entries = F.from_json(
        F.when(is_json_compatible, payload), "map<string,string>", _LENIENT_JSON_OPTIONS
    )
    return F.when(
        format_name != "unreadable",
        F.coalesce(let(entries, _map_to_members), _parse_literal_members(payload)),
    )


def _map_to_members(entries: Column) -> Column:
    """Convert a map to a members struct. Maps from ``from_json`` retain duplicate keys in document order."""
    return F.when(
        F.isnotnull(entries),
        build_members_struct(
            F.reverse(F.map_keys(entries)), F.reverse(F.map_values(entries))
        ),
    )


def _parse_literal_members(payload: Column) -> Column:
    tokens = F.regexp_extract_all(payload, F.lit(f"{_LITERAL_STRING}|None"), 0)
    return let(
        F.reverse(F.transform(tokens, _parse_literal_value)),
        lambda items: build_members_struct(
            F.filter(items, lambda _, index: index % 2 == 1),
            F.filter(items, lambda _, index: index % 2 == 0),
        ),
    )


def _parse_literal_value(token: Column) -> Column:
    inner = F.substr(token, F.lit(2), F.length(token) - 2)
    pieces = F.regexp_extract_all(inner, F.lit(rf"[^\\]++|{_ESCAPE}"), 0)
    return F.when(
        token.contains("\\"), F.array_join(F.transform(pieces, _unescape), "")
    ).when(token != "None", inner)


def _unescape(piece: Column) -> Column:
    """Decode one escape sequence, leaving plain text unchanged. As in Python, unknown escapes keep their backslash."""
    escape_code = F.substring(piece, 2, 1)
    escape_map = F.create_map(
        *[F.lit(text) for pair in _SIMPLE_ESCAPES.items() for text in pair]
    )
    return (
        F.when(~piece.startswith("\\"), piece)
        .when(
            escape_code.isin("x", "u", "U"),
            _code_point_to_char(F.conv(F.substr(piece, F.lit(3)), 16, 10)),
        )
        .when(
            escape_code.between("0", "7"),
            _code_point_to_char(F.conv(F.substr(piece, F.lit(2)), 8, 10)),
        )
        .otherwise(F.coalesce(F.try_element_at(escape_map, escape_code), piece))
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a decimal code point to its character.

    Two cases need special handling: surrogates have no UTF-8 encoding, and the decoder would strip a byte order mark.
    """
    code_point_int = code_point.cast("int")
    encoded = F.unhex(F.lpad(F.hex(code_point_int), 8, "0"))
    return (
        F.when(code_point_int.between(0xD800, 0xDFFF), "\N{REPLACEMENT CHARACTER}")
        .when(code_point_int == 0xFEFF, "\N{BYTE ORDER MARK}")
        .otherwise(F.decode(encoded, "UTF-32"))
    )
