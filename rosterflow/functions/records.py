"""Column expressions that combine multiple fields of a record."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions.json_text import to_json_object


def fingerprint(fields: Iterable[str]) -> Column:
    """Hash the exact values of ``fields`` into a 32-byte shuffle key. Null and ``''`` hash differently."""
    return digest(to_json_object(fields))


def digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of the full text."""
    return F.unhex(F.sha2(text, 256))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order, or ``''`` if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
