"""Helpers to process each distinct text once and join the results back to the input rows.

Results are joined on content rather than id, so null and duplicate ids need no special handling. An
added column replaces a column of the same name; all other columns pass through unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from orderwake.functions.columns import digest
from orderwake.llm.workspace import Workspace


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def text_digest() -> Column:
    return digest(text_or_empty())


def deduplicate_texts(
    workspace: Workspace, documents: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per distinct `text`, with its `text_no`, `digest`, `copies` count and `aggregates`."""
    distinct_texts = documents.groupBy(text_or_empty().alias("text")).agg(
        count("*").alias("copies"), *aggregates
    )
    return workspace.store(
        distinct_texts.withColumns(
            {"text_no": monotonically_increasing_id(), "digest": text_digest()}
        )
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns.

    The struct is exploded from a single-element array so that downstream filters do not recompute it.
    """
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, explode(array(struct_col)))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_lookup_fields(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join the materialized `lookup_df` on its first column and add `build_result(match)`'s fields.

    The match is a struct of the other lookup columns, or null if `join_key` is not found. Neither side
    is pre-partitioned, so adaptive query execution can split a skewed key across several tasks.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, name) for name in ("_wanted", "_offered", "_match")
    )
    key_col, *value_cols = lookup_df.columns
    right_df = lookup_df.select(
        col(key_col).alias(right_key), struct(*value_cols).alias(match_col)
    )
    joined_df = df.withColumn(left_key, join_key).join(
        right_df, col(left_key) == col(right_key), "left"
    )
    return with_struct_fields(joined_df, build_result(col(match_col))).drop(
        left_key, right_key, match_col
    )


def filter_preserving_schema(
    df: DataFrame,
    required_columns: list[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter `df` with `filter_func` and return only the original columns, dropping any it adds."""
    return filter_func(df.select(*required_columns, struct("*").alias("_row"))).select(
        "_row.*"
    )
