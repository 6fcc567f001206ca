"""Skew-tolerant running aggregates over ordered groups, including groups too large for one task.

A window function sends each group to a single task. Here, groups with hot keys are first range-partitioned into
consecutive slices. Windows run within each slice, and a one-row partial aggregate per slice propagates the running
value to subsequent slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterflow.operators.partitioning import get_shuffle_partitions
from rosterflow.operators.skew import get_salt_bucket_count, build_hot_key_predicate
from rosterflow.scratch import materialize

# A range partition of hot-key rows can span several groups, so a slice is identified by both columns.
_RANGE, _GROUP = _SLICE = ["_range", "_group"]


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Scan(ABC):
    """A running aggregate of ``value`` that can be merged across consecutive slices."""

    value: Column

    @abstractmethod
    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the running aggregate within each window partition."""

    @abstractmethod
    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate for a whole slice."""

    def combine(self, local_value: Column, carried_value: Column) -> Column:
        """Merge the slice-local value with the value carried from other slices to get the group-wide running value."""
        return F.coalesce(local_value, carried_value)


class Previous(Scan):
    """The nearest non-null ``value`` on an earlier row of the group."""

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, order_by)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


class Next(Scan):
    """The nearest non-null ``value`` on a later row of the group."""

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, [F.desc(name) for name in order_by])
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.min_by(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))


class SumBefore(Scan):
    """The sum of ``value`` over the earlier rows of the group; 0 on its first row."""

    def within(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return F.zeroifnull(
            F.sum(self.value).over(_preceding_rows_window(partition_by, order_by))
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        return F.sum(self.value)

    def combine(self, local_value: Column, carried_value: Column) -> Column:
        return local_value + F.zeroifnull(carried_value)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole_groups: DataFrame
    slices: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        probe: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect hot keys and split their groups into slices. Other groups cost no more than a plain window.

        ``probe`` is an optional DataFrame with the same keys as ``df`` that is cheaper to scan for hot keys.
        """
        is_hot = build_hot_key_predicate(df if probe is None else probe, keys)
        if is_hot is None:
            return cls(keys, order_by, df)
        ranges = df.where(is_hot).repartitionByRange(
            get_salt_bucket_count(df.sparkSession), *keys, *order_by
        )
        # Materialize the slices because range boundaries are nondeterministic across evaluations.
        slices = materialize(ranges.withColumn(_RANGE, F.spark_partition_id()))
        # Set an explicit partition count: rows of one key compress so well that Spark would coalesce the slices.
        repartitioned = slices.withColumn(_GROUP, F.struct(*keys)).repartition(
            get_shuffle_partitions(df.sparkSession), *_SLICE
        )
        return cls(keys, order_by, df.where(~is_hot), repartitioned)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.whole_groups
            if self.slices is None
            else self.whole_groups.unionByName(self.slices.drop(*_SLICE))
        )

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation that adds columns or filters rows between two scans."""
        slices = None if self.slices is None else transform(self.slices)
        return replace(self, whole_groups=transform(self.whole_groups), slices=slices)

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one running aggregate column per keyword argument."""
        running_columns = {
            name: scan.within(self.keys, self.order) for name, scan in scans.items()
        }
        slices = (
            None
            if self.slices is None
            else _scan_slices(self.slices, self.order, scans)
        )
        return replace(
            self,
            whole_groups=self.whole_groups.withColumns(running_columns),
            slices=slices,
        )


def _scan_slices(
    slices: DataFrame, order_by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Compute running aggregates across slices. The join reuses the windows' partitioning to avoid another shuffle."""
    summaries = slices.groupBy(*_SLICE).agg(
        *[scan.summary(order_by).alias(name) for name, scan in scans.items()]
    )
    carried_columns = {
        f"_carried_{name}": replace(scan, value=F.col(name)).within([_GROUP], [_RANGE])
        for name, scan in scans.items()
    }
    return (
        slices.withColumns(
            {name: scan.within(_SLICE, order_by) for name, scan in scans.items()}
        )
        .join(summaries.withColumns(carried_columns).drop(*scans), _SLICE, "left")
        .withColumns(
            {
                name: scan.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, scan in scans.items()
            }
        )
        .drop(*carried_columns)
    )
