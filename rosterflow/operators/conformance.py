"""Schema and contact format validation for staged rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from rosterflow.functions.contacts import CONTACT_PATTERNS, validate_contact
from rosterflow.functions.records import join_matching_names

CONTACT_CHECKS = tuple(f"{field}_check" for field in CONTACT_PATTERNS)


def violations(schema: StructType) -> Column:
    """Return the comma-separated names of required columns that are null or fail to cast; ``''`` for a valid row."""
    return join_matching_names(
        {
            field.name: _try_cast_column(field).isNull()
            for field in schema
            if not field.nullable
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their schema types, setting invalid values to null, and add a ``violations`` column."""
    return df.withColumns(
        {
            **{field.name: _try_cast_column(field) for field in schema},
            "violations": violations(schema),
        }
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their schema types. A null or invalid required value fails the job that reads it."""

    def cast_and_validate(field: StructField) -> Column:
        error = F.raise_error(
            f"required column {field.name} is missing or not of type {field.dataType.typeName()}"
        )
        return (
            _try_cast_column(field)
            if field.nullable
            else F.coalesce(_try_cast_column(field), error)
        )

    return df.withColumns({field.name: cast_and_validate(field) for field in schema})


def validate_contacts(df: DataFrame) -> DataFrame:
    """Add the ``CONTACT_CHECKS`` columns and ``is_sendable``. Missing values are allowed; invalid values are not."""
    validated = df.withColumns(
        {f"{field}_check": validate_contact(field) for field in CONTACT_PATTERNS}
    )
    return validated.withColumn(
        "is_sendable", ~F.lit("invalid").isin(*map(F.col, CONTACT_CHECKS))
    )


def _try_cast_column(field: StructField) -> Column:
    value = F.col(field.name).try_cast(field.dataType)
    if not isinstance(field.dataType, IntegralType):
        return value
    # try_cast alone would also accept tabs and other control characters around the digits.
    return F.when(
        F.col(field.name).cast("string").rlike(r"\A *+[+-]?[0-9]++ *+\z"), value
    )
