"""Document identity and ordering that tolerate null and duplicate ids."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.columns import get_unused_column_name
from rosterflow.operators.partitioning import repartition_small_input
from rosterflow.operators.ranking import rank_distinct_values


@dataclass(frozen=True)
class Corpus:
    """Rows with an integer ``doc_id``, a ``text`` and a surrogate key (``serial``) that identifies and orders documents.

    Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are distinct documents, ordered by
    their SHA-256. Rows with the same id and text are one document. If all ids are unique and non-null, the id itself
    is the surrogate key, so assigning keys requires no shuffle.
    """

    rows: DataFrame
    serial: str
    has_unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        serial_col = get_unused_column_name(docs, "serial")
        if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
            return cls(
                docs.withColumn(serial_col, F.col("doc_id").cast("bigint")),
                serial_col,
                True,
            )
        join_key = get_unused_column_name(docs, "identity")
        identity = F.struct(
            F.isnull("doc_id").alias("lacks_id"),
            "doc_id",
            F.sha2("text", 256).alias("digest"),
        )
        ranks_df = rank_distinct_values(
            docs.select(identity.alias("identity")), ["identity"], "number"
        ).toDF(join_key, serial_col)
        return cls(
            docs.withColumn(join_key, identity).join(ranks_df, join_key).drop(join_key),
            serial_col,
            False,
        )

    def where(self, condition: Column) -> Self:
        """Return the corpus filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def one_row_each(self) -> Self:
        """Deduplicate to one row per document, chosen deterministically from the row values."""
        if self.has_unique_ids:
            return self
        row_number_col = get_unused_column_name(self.rows, "turn")
        dedup_window = Window.partitionBy(self.serial).orderBy(
            F.xxhash64(F.struct("*").cast("string"))
        )
        ranked_df = self.rows.withColumn(
            row_number_col, F.row_number().over(dedup_window)
        )
        return replace(
            self, rows=ranked_df.where(F.col(row_number_col) == 1).drop(row_number_col)
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Return one row per document, with its ``serial`` and the given columns."""
        return repartition_small_input(self.one_row_each().rows).select(
            F.col(self.serial).alias("serial"), *columns
        )

    def text_bytes(self) -> int:
        """Return the total size of all texts in UTF-8 bytes."""
        return self.rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def attach(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``results_df`` to the corpus rows on ``serial``, replacing any columns with the same names."""
        right_df = results_df.withColumnRenamed("serial", self.serial)
        left_df = self.rows.drop(*results_df.drop("serial").columns)
        return left_df.join(right_df, self.serial, how).drop(self.serial)
