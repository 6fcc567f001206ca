"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.evaluation import evaluate_once

# In Spark regular expressions, whitespace means the ASCII characters 9 to 13 and 32.
WORD_PATTERN = r"\S+"


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of ``text`` as an array. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once and add its fields as columns, replacing any columns with the same names."""
    temp_col = get_unused_column_name(df, "results")
    struct_df = df.withColumn(temp_col, evaluate_once(struct_expr))
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
