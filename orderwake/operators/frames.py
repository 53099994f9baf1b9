"""Small general-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row. Each may reference the ones before it.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    predicate, which would parse the same JSON repeatedly. It can't push down a filter on a
    generator's output, so the columns pass through a one-row generator. Filters on the other
    columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    for name, value in columns.items():
        rows = rows.withColumn(name, value)
    return rows.select(*passthrough_columns, inline(array(struct(*columns))))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union `dfs` by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_raw_records(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames whose `value` column has not been parsed yet.

    A generator stops Catalyst from pushing the parsing below the union, where it would be planned
    and compiled separately for each input.
    """
    return with_columns_once(union_all(dfs, fill_missing=True), value=col("value"))
