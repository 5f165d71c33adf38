"""Running aggregates over groups of any size.

A standard window sends a whole group to one task. Here the rows are split into range partitions of
similar size, each partition runs its own window, and partial aggregates are carried across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ledgerspark.operators.joins import lookup
from ledgerspark.runtime import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_cols))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, looks_ahead=True)


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by (group, order), which must be unique. Group keys must not be null."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> RangePartitionedRows:
        """Range-partition `df`. Spark samples the boundaries, so materialize the result to keep them stable."""
        partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
        return cls(materialize(partitioned), group_cols, order_cols)

    def running(self, **aggregates: RunningAggregate) -> RangePartitionedRows:
        """Add one column for each running aggregate."""
        partition_cols = [_RANGE_COLUMN, *self.group]
        partials = self.rows.withColumns(
            {
                name: agg.over(agg.value, partition_cols, self.order)
                for name, agg in aggregates.items()
            }
        )
        # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
        joined = partials.join(
            broadcast(self._carried(aggregates)), partition_cols, "left"
        )
        combined = joined.withColumns(
            {
                name: agg.combine(col(name), col(_carry_column_name(name)))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, rows=combined.drop(*map(_carry_column_name, aggregates)))

    def where(self, condition: Column) -> RangePartitionedRows:
        """Filter the rows, preserving their range assignments for further aggregates."""
        return replace(self, rows=materialize(self.rows.where(condition)))

    def frame(self) -> DataFrame:
        return self.rows.drop(_RANGE_COLUMN)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry-over from other partitions for the first and last group of each partition."""
        boundary_rows = self.rows
        if self.group:
            key = struct(*self.group)
            bounds = boundary_rows.groupBy(_RANGE_COLUMN).agg(
                F.min(key).alias("_first"), F.max(key).alias("_last")
            )
            is_boundary = (key == col("_first")) | (key == col("_last"))
            boundary_rows = boundary_rows.join(broadcast(bounds), _RANGE_COLUMN).where(
                is_boundary
            )
        totals = boundary_rows.groupBy(_RANGE_COLUMN, *self.group).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        carry_cols = [
            agg.over(col(name), self.group, [_RANGE_COLUMN]).alias(
                _carry_column_name(name)
            )
            for name, agg in aggregates.items()
        ]
        return totals.select(_RANGE_COLUMN, *self.group, *carry_cols)


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact `median` of a non-null column, averaging the middle two values for even counts."""
    counts = RangePartitionedRows.of(
        df.groupBy(*keys, value_col).agg(count("*").alias("_n")), keys, [value_col]
    )
    group_sizes = counts.rows.groupBy(*keys).agg(F.sum("_n").alias("_size"))
    cumulative = lookup(
        counts.running(_before=sum_before(col("_n"))).frame(),
        group_sizes,
        keys,
        "inner",
    )
    is_middle = col("_size").between(
        2 * col("_before"), 2 * (col("_before") + col("_n"))
    )
    return (
        cumulative.where(is_middle).groupBy(*keys).agg(avg(value_col).alias("median"))
    )


def _carry_column_name(name: str) -> str:
    return f"_far_{name}"
