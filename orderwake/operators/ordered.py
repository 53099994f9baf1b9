"""Skew-resistant window functions for data where one key holds a large share of the rows.

A standard window sorts all rows of a key in one task. Given a *block* (any value that is
non-decreasing in the sort order, such as the minute of a timestamp), an `Ordering` works in two
phases instead: first within each block, then across only the blocks' boundary rows. No window
partition holds more than one block of a key, or two rows for each of its blocks. The input is read
once and the result is identical to that of the standard window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from orderwake.functions.times import floor_div
from orderwake.operators.frames import union_all
from orderwake.session import checkpoint

# Row count above which splitting a key is worth the extra shuffles.
HOT_KEY_ROWS = 100_000


def get_max_group_size(*key_dfs: DataFrame) -> int:
    """Return the row count of the most frequent non-null key across single-column DataFrames."""
    keys = union_all(df.toDF("key") for df in key_dfs)
    group_sizes = keys.dropna().groupBy(xxhash64("key")).count()
    return group_sizes.agg(F.max("count")).first()[0] or 0


def is_hot_key(group_size: int) -> bool:
    return group_size > HOT_KEY_ROWS


def choose_block_width(group_size: int, width_at_billion_rows: int) -> int | None:
    """Return the block width for a key with `group_size` rows, or None if it needs no splitting.

    The two phases stay balanced if the block count grows with the square root of the row count.
    """
    if not is_hot_key(group_size):
        return None
    return math.ceil(width_at_billion_rows * math.sqrt(1e9 / group_size))


def blocks(number: Column, width: int | None) -> Column | None:
    """Bucket `number` by `width` for use as `Ordering.block`; return None if `width` is None."""
    return None if width is None else floor_div(number, width)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of `value`; `combine` merges an earlier partial result with a later one."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def last_non_null(value: Column) -> RunningAggregate:
    """Return a running aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda acc, x: coalesce(x, acc),
    )


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by `keys` and sorted by `order`, which must have no ties.

    Without `block`, this is a standard Spark window.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column | None = None

    def balanced(
        self, rows: DataFrame, split: bool = True
    ) -> tuple[DataFrame, "Ordering"]:
        """Range-partition `rows` and return them with an ordering that has one block per partition.

        The partition id is added as `_range`. Blocks are evenly sized even if most of a key's rows
        share a timestamp, as in a flash sale or a bulk load. Without `split`, the rows and the
        ordering are returned unchanged.
        """
        if not split:
            return rows, self
        partitioned = rows.repartitionByRange(*self.keys, *self.order)
        checkpointed = checkpoint(
            partitioned.withColumn("_range", spark_partition_id())
        )
        return checkpointed, replace(self, block=col("_range"))

    def previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add `values` from the key's previous row (lag); null for its first row."""
        return self._neighbour(rows, lag, "_opens", values)

    def following(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add `values` from the key's next row (lead); null for its last row."""
        return self._neighbour(rows, lead, "_closes", values)

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per key, up to and including the current row."""

        def build_running_columns(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in aggregates.items()
            }

        if self.block is None:
            return rows.withColumns(build_running_columns(self._window()))

        # A block's last row holds the block total. Aggregate these rows over all preceding
        # blocks, then propagate the result to every row of the current block.
        is_block_end = col("_closes")
        preceding_blocks = self._across_blocks(is_block_end).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_totals = struct(
            *[
                agg.aggregate(when(is_block_end, col(name)))
                .over(preceding_blocks)
                .alias(name)
                for name, agg in aggregates.items()
            ]
        )
        block_window = Window.partitionBy(*self.keys, "_block")
        carry = col("_carry")
        return (
            self._within_blocks(rows, build_running_columns)
            .withColumn("_carry", when(is_block_end, prefix_totals))
            .withColumn("_carry", first(carry, ignorenulls=True).over(block_window))
            .withColumns(
                {
                    name: agg.combine(carry[name], col(name))
                    for name, agg in aggregates.items()
                }
            )
            .drop("_block", "_opens", "_closes", "_carry")
        )

    def _neighbour(
        self,
        rows: DataFrame,
        shift: Callable[[Column], Column],
        boundary_flag: str,
        values: dict[str, Column],
    ) -> DataFrame:
        def shift_columns(window: WindowSpec) -> dict[str, Column]:
            return {name: shift(value).over(window) for name, value in values.items()}

        if self.block is None:
            return rows.withColumns(shift_columns(self._window()))

        # Among boundary rows, a block's first row directly follows the previous block's last row.
        cross_block = shift_columns(self._across_blocks(col("_opens") | col("_closes")))
        corrected = {
            name: when(col(boundary_flag), cross_block[name]).otherwise(col(name))
            for name in values
        }
        block_results = self._within_blocks(rows, shift_columns)
        return block_results.withColumns(corrected).drop("_block", "_opens", "_closes")

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _within_blocks(
        self, rows: DataFrame, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        window = self._window("_block")
        boundary_flags = {
            "_opens": lag(lit(False), default=True).over(window),
            "_closes": lead(lit(False), default=True).over(window),
        }
        return rows.withColumn("_block", self.block).withColumns(
            {**build_columns(window), **boundary_flags}
        )

    def _across_blocks(self, is_boundary: Column) -> WindowSpec:
        """Return a window that groups a key's boundary rows and partitions the rest by block."""
        return self._window(when(~is_boundary, col("_block")))
