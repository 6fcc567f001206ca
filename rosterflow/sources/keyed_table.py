"""A versioned Parquet table that supports upserts and deletes by key."""

import itertools
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow import folders
from rosterflow.operators.keys import null_safe_join, null_safe_anti_join
from rosterflow.operators.writes import DELETE, PUT, UPDATE, build_net_write_aggregates

# Compact change folders once there are this many, provided that none is larger than the others combined.
MAX_PUT_FOLDERS = 16

# Folder types: base rows, puts and deletes, or changes that may also include partial updates.
_ROWS, _PUTS, _WRITES = "rows", "puts", "writes"
# Metadata columns: the commit version that wrote a row (from its partition path) and the change type.
_TURN, _KIND = "_turn", "_kind"


class BatchId(NamedTuple):
    """Idempotency key for a writer's batch. A table commits each batch ID once, so a replayed batch is a no-op."""

    writer: str
    batch_no: int


@dataclass(frozen=True)
class _Version:
    key: list[str]
    number: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    columns: list[dict] = field(default_factory=list)
    last_batches: dict[str, dict] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.columns})

    def holds(self, batch_id: BatchId | None) -> bool:
        last_batch = self.last_batches.get(batch_id.writer) if batch_id else None
        return last_batch is not None and batch_id.batch_no <= last_batch["batch_no"]


def _kind(part: str) -> str:
    return part.rpartition("=")[2].partition("-")[0]


class KeyedTable:
    """A merge-on-read table. Each write adds a Parquet folder and commits it by listing it in a version manifest.

    Write cost scales with the size of the change rather than the table, and an interrupted job leaves the previous
    version intact. Reads merge the changes from all commits at once, until ``compact`` rewrites the table as one
    folder. Files are never deleted. Only one job may write at a time.

    ``key`` applies when the table is created. An existing table keeps the key it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ("id",)):
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest = _Version(list(key))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._version().number > 0

    def read(self) -> DataFrame:
        """Return the current snapshot with the merged schema. Later commits do not affect the result."""
        return self._records(self._version())

    def unknown(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        version = self._version()
        return (
            null_safe_anti_join(rows, self._records(version), version.key)
            if version.number
            else rows
        )

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Append rows without checking for existing keys. Intended for newly generated IDs.

        Returns the stored rows. For a replayed batch, these are the rows from the original commit.
        """
        version = self._version()
        if version.holds(batch_id):
            return self._read_part(
                version.last_batches[batch_id.writer]["part"], rows.schema
            )
        schema = _merge_schemas(version.schema, rows.schema)
        part = self._write(version, _ROWS, rows)
        self._commit(version, version.parts, part, schema, batch_id)
        return self._read_part(part, rows.schema)

    def put(self, rows: DataFrame, deleted: str | None = None) -> None:
        """Upsert rows, replacing any record with the same key. Expects one row per key.

        ``deleted`` names a boolean column that flags the keys to delete. The column itself is not stored.
        """
        puts_df = rows.withColumn(
            _KIND,
            F.when(F.col(deleted), DELETE).otherwise(PUT) if deleted else F.lit(PUT),
        )
        self._change(_PUTS, puts_df.drop(deleted) if deleted else puts_df)

    def apply(self, writes_df: DataFrame) -> None:
        """Apply one write per key without reading the table. Any ``write_kind`` other than update or delete is a put.

        An update sets only its non-null values, and inserts the record if it does not exist.
        """
        self._change(_WRITES, writes_df.withColumnRenamed("write_kind", _KIND))

    def replace(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        expected_count: int | None = None,
    ) -> None:
        """Overwrite the table with ``rows``. Fails without committing if the count differs from ``expected_count``."""
        version = self._version()
        if version.holds(batch_id):
            return
        part = self._write(version, _ROWS, rows)
        if (
            expected_count is not None
            and (count := self._read_part(part, rows.schema).count()) != expected_count
        ):
            raise RuntimeError(
                f"wrote {count} rows instead of {expected_count}; {self.path} is unchanged"
            )
        self._commit(version, {}, part, rows.schema, batch_id)

    def compact(self) -> None:
        """Rewrite the table as one folder, after which reads are plain scans. Fails if another job commits first."""
        version = self._version()
        self._commit(
            version,
            {},
            self._write(version, _ROWS, self._records(version)),
            version.schema,
        )

    def live_folders(self) -> list[str]:
        """Return the current version's data folders. Others can be expired once no job reads an older version."""
        return [f"{self.path}/{part}" for part in self._version().parts]

    def _version(self) -> _Version:
        """Return the latest version. Lists the manifests once, then only probes for the next version number."""
        path = (
            None
            if self._latest.number
            else folders.find_last_glob_match(
                self.spark, f"{self.path}/_versions/*.json"
            )
        )
        while path or folders.exists(
            self.spark, path := self._version_path(self._latest.number + 1)
        ):
            self._latest, path = (
                _Version(**json.loads(folders.read_text(self.spark, path))),
                None,
            )
        return self._latest

    def _version_path(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012d}.json"

    def _change(self, kind: str, changes_df: DataFrame) -> None:
        version = self._version()
        schema = _merge_schemas(version.schema, changes_df.drop(_KIND).schema)
        version = self._commit(
            version, version.parts, self._write(version, kind, changes_df), schema
        )
        if parts_to_compact := _select_folders_to_compact(version.parts):
            compacted_df = self._net_changes(parts_to_compact, version).select(
                *_quote_columns(schema.names), _KIND
            )
            part = self._write(
                version,
                _WRITES if _WRITES in map(_kind, parts_to_compact) else _PUTS,
                compacted_df,
            )
            self._commit(
                version,
                dict(list(version.parts.items())[: -len(parts_to_compact)]),
                part,
                schema,
            )

    def _records(self, version: _Version) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"there is no keyed table at {self.path}")
        columns = _quote_columns(version.schema.names)
        key = version.key
        base_parts = [part for part in version.parts if _kind(part) == _ROWS]
        change_parts = [part for part in version.parts if _kind(part) != _ROWS]
        if not change_parts:
            return self._scan(base_parts, version.schema).select(*columns)
        changes_df = self._net_changes(change_parts, version)
        upserts_df = changes_df.where(F.col(_KIND) != DELETE)
        if not base_parts:
            return upserts_df.select(*columns)

        last_change = F.struct(_TURN, "_replaced_at", *columns).alias("_change")
        change = F.col("_change")
        df = null_safe_join(
            self._scan(base_parts, version.schema),
            changes_df.select(*key, last_change),
            key,
            "left",
        )
        df = df.where(F.col(_TURN) > F.zeroifnull(change["_replaced_at"]))
        if _WRITES in map(_kind, change_parts):
            is_updated = change[_TURN] > F.col(_TURN)
            upserts_df = null_safe_anti_join(upserts_df, df.where(is_updated), key)
            new_values = {
                name: F.when(is_updated, change[name])
                for name in version.schema.names
                if name not in key
            }
            df = df.withColumns(
                {
                    name: F.coalesce(value, f"`{name}`")
                    for name, value in new_values.items()
                }
            )
        return df.select(*columns).union(upserts_df.select(*columns))

    def _net_changes(self, parts: Sequence[str], version: _Version) -> DataFrame:
        """Return the net change per key, with the commit versions of its last change and its last put or delete."""
        changes_df = self._scan(parts, version.schema.add(_KIND, "string"))
        replaced_at = F.when(F.col(_KIND) != UPDATE, F.col(_TURN))
        if len(parts) == 1:
            return changes_df.withColumn("_replaced_at", replaced_at)
        value_cols = [name for name in version.schema.names if name not in version.key]
        version_aggs = F.max(_TURN).alias(_TURN), F.max(replaced_at).alias(
            "_replaced_at"
        )
        return changes_df.groupBy(*version.key).agg(
            *build_net_write_aggregates(_KIND, F.col(_TURN), value_cols), *version_aggs
        )

    def _write(self, base: _Version, kind: str, rows: DataFrame) -> str:
        part = f"{_TURN}={base.number + 1}/_part={kind}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{part}")
        return part

    def _commit(
        self,
        base: _Version,
        kept: dict[str, int],
        part: str,
        schema: StructType,
        batch_id: BatchId | None = None,
    ) -> _Version:
        parts = kept | {
            part: folders.get_folder_size(self.spark, f"{self.path}/{part}")
        }
        batch_entry = (
            {batch_id.writer: {"batch_no": batch_id.batch_no, "part": part}}
            if batch_id
            else {}
        )
        version = _Version(
            base.key,
            base.number + 1,
            parts,
            schema.jsonValue()["fields"],
            base.last_batches | batch_entry,
        )
        folders.write_text_atomically(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        return version

    def _read_part(self, part: str, schema: StructType) -> DataFrame:
        return self._scan([part], schema).drop(_TURN)

    def _scan(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*schema]).add(_TURN, "long").add("_part", "string")
        )
        return (
            reader.option("basePath", self.path)
            .parquet(*[f"{self.path}/{part}" for part in parts])
            .drop("_part")
        )


def _quote_columns(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{name}`") for name in names]


def _select_folders_to_compact(part_sizes: dict[str, int]) -> list[str]:
    """Return the latest change folders due for compaction. Rows are rewritten only to at least double their folder."""
    candidates = list(
        itertools.takewhile(lambda part: _kind(part) != _ROWS, reversed(part_sizes))
    )
    while len(candidates) >= MAX_PUT_FOLDERS:
        if 2 * max(map(part_sizes.get, candidates)) <= sum(
            map(part_sizes.get, candidates)
        ):
            return candidates
        candidates.pop()
    return []


def _merge_schemas(current: StructType, incoming: StructType) -> StructType:
    """Append new columns to the current schema. Raises ``TypeError`` if an existing column changes type."""
    for column in incoming:
        if (
            column.name in current.names
            and column.dataType.simpleString()
            != current[column.name].dataType.simpleString()
        ):
            raise TypeError(
                f"column {column.name} is {current[column.name].dataType}, not {column.dataType}"
            )
    return StructType(
        [*current, *(column for column in incoming if column.name not in current.names)]
    )
