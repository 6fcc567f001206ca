"""Streaming delivery of the CSV files that arrive in a staging folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.operators.outcomes import summarize_outcomes
from rosterflow.plans.delivery import post_rows
from rosterflow.schemas import STAGED_FIELDS
from rosterflow.sources.csv_folder import read_csv
from rosterflow.sources.endpoint import Endpoint
from rosterflow.sources.keyed_table import BatchId, KeyedTable
from rosterflow.streaming.runner import FileStreamConfig

STAGED_COLUMNS = ("row_id", "run_id", *STAGED_FIELDS)


def deliver_continuously(
    spark: SparkSession,
    feed: FileStreamConfig,
    endpoint: Endpoint,
    output_folder: str,
    columns: Sequence[str] = STAGED_COLUMNS,
    escape: str | None = None,
) -> StreamingQuery:
    """Post each row of each new file once, and maintain the ``outcomes`` and ``counts`` keyed tables.

    A batch whose outcomes were committed is never resent. Counts are updated incrementally, without rereading earlier
    outcomes. The stream contains only file paths; each micro-batch loads its files with ``read_csv``.
    """
    outcomes_table = KeyedTable(spark, f"{output_folder}/outcomes", key=["row_id"])
    counts_table = KeyedTable(spark, f"{output_folder}/counts", key=[])

    def deliver_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        staged_df = read_csv(
            spark,
            feed.folder,
            columns,
            escape,
            [file.path for file in batch_df.collect()],
        )
        totals_df = summarize_outcomes(
            outcomes_table.append(post_rows(staged_df, endpoint), batch_id)
        )
        if counts_table.exists():
            totals_df = totals_df.unionByName(counts_table.read()).agg(
                *[F.sum(c).alias(c) for c in totals_df.columns]
            )
        counts_table.replace(totals_df, batch_id)

    return feed.start(feed.read_paths(spark), deliver_batch)
