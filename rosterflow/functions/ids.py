"""Record IDs in canonical lowercase UUID format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.records import fingerprint

# Start position and length of the five hyphen-separated groups in a UUID's 32 hex digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def random_id() -> Column:
    """Generate a random UUIDv4. Materialize it before reuse, since recomputing a row may produce a different ID."""
    return F.expr("uuid()")


def derived_id(key: Column) -> Column:
    """Format the MD5 hash of the key's string value as a UUID, so IDs are stable across replays."""
    return _format_uuid(F.md5(key.cast("string")))


def content_id(fields: tuple[str, ...]) -> Column:
    """Derive a deterministic UUID from the values of ``fields``, with UUIDv4 version and variant digits."""
    hex_digits = F.lower(F.hex(fingerprint(fields)))
    return _format_uuid(
        F.overlay(F.overlay(hex_digits, F.lit("4"), 13), F.lit("8"), 17)
    )


def _format_uuid(hex_digits: Column) -> Column:
    return F.concat_ws(
        "-", *[F.substring(hex_digits, start, length) for start, length in _UUID_GROUPS]
    )
