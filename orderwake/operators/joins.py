"""Skew-resistant joins that scale linearly and keep tasks balanced on hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from orderwake.functions.columns import sum_or_zero
from orderwake.operators.ordered import Ordering, last_non_null, running_sum
from orderwake.session import checkpoint

# Maximum size of a DataFrame to broadcast, including hash table overhead.
BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 64


def _reset_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Recompute the string column `key` so Spark no longer treats `rows` as partitioned by it.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle
    and no downstream operator relies on the join's output partitioning.
    """
    return rows.withColumn(key, concat(key, lit("")))


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `facts` to `dimension`, which must be unique on the string column `key`.

    Spark broadcasts the dimension if it is small enough, and otherwise splits the fact rows of a
    hot key across several tasks.
    """
    return _reset_partitioning(
        facts.join(_reset_partitioning(dimension, key), key, how), key
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of `rows` is within `BROADCAST_BYTES`.

    `rows` should be materialized and have no nested columns. Without the hint, Spark would learn
    the size only after shuffling the other side of the join.
    """
    entry_bytes = octet_length(concat_ws("", *rows.columns)) + _BYTES_PER_ENTRY
    total_bytes = rows.agg(sum_or_zero(entry_bytes)).first()[0]
    return broadcast(rows) if total_bytes <= BROADCAST_BYTES else rows


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to `keys` on all columns of `keys`.

    A small key set is broadcast, so a large table is filtered at the scan without a shuffle.
    """
    distinct_keys = broadcast_if_small(checkpoint(keys.dropna().distinct()))
    return rows.join(distinct_keys, keys.columns, "left_semi")


def as_of_join(
    probes: DataFrame, versions: DataFrame, key: str, at: Column, split: bool = False
) -> DataFrame:
    """Join each probe row to the latest version of its key at or before the numeric time `at`.

    `versions` has one row per `key` and time, with the time in a column named `at`. Both sides are
    unioned and scanned in one window, which avoids a many-to-many join. With `split`, a key's
    window is distributed across tasks, even if all of its probes have the same time.
    """
    value_columns = [name for name in versions.columns if name not in (key, "at")]
    version_rows = versions.dropna(subset=[key, "at"]).select(
        key, "at", struct(*value_columns).alias("version")
    )
    probe_rows = probes.select(
        key, at.alias("at"), struct(*probes.columns).alias("probe")
    )

    # Salt probes that can't match anything to avoid skew on nulls.
    is_unmatchable = col(key).isNull() | col("at").isNull()
    combined = version_rows.unionByName(
        probe_rows, allowMissingColumns=True
    ).withColumn("scatter", when(is_unmatchable, xxhash64("probe")))
    ordering = Ordering(
        [key, "scatter"], ["at", col("probe").isNotNull(), xxhash64("probe")]
    )
    combined, ordering = ordering.balanced(combined, split)
    return (
        ordering.running(combined, in_force=last_non_null(col("version")))
        .filter(col("probe").isNotNull())
        .select("probe.*", "in_force.*")
    )


def split_by_intervals(
    spans: DataFrame, intervals: DataFrame, key: str, *extra_keys: str
) -> DataFrame:
    """Join spans to overlapping intervals with the same keys, clipping each span to the overlap.

    Both sides are half-open ranges [`at`, `until`). Unmatched spans keep their bounds. Each span is
    compared with every interval that shares its keys, so if there can be many, call
    `index_intervals` first and use `number` as an extra join key.
    """
    join_keys, suffixed_key = ["slot", *extra_keys], concat(key, lit("#"))
    # Salt null span keys with values that can't match any interval, to avoid skew.
    left = spans.withColumn(
        "slot", coalesce(suffixed_key, F.hex(xxhash64(*spans.columns)))
    )
    aliases = {name: f"_{name}" for name in (*join_keys, "at", "until")}
    right = (
        intervals.withColumn("slot", suffixed_key).drop(key).withColumnsRenamed(aliases)
    )

    key_conditions = [col(name) == col(aliases[name]) for name in join_keys]
    return (
        left.join(right, [*key_conditions, expr("_at < until AND at < _until")], "left")
        .withColumns({"at": greatest("at", "_at"), "until": least("until", "_until")})
        .drop("slot", *aliases.values())
    )


def index_intervals(
    spans: DataFrame, intervals: DataFrame, key: str, split: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Give each key's intervals a 1-based `number`, and each span the `first` and `last` it overlaps.

    A key's intervals must cover all time without overlap. `first` and `last` are 0 if the key has
    no intervals. All three columns are running counts of interval starts, so they share one
    shuffle. With `split`, a key's count is distributed across tasks. Both results are checkpointed.
    """
    start = col("at")
    is_span = col("span").isNotNull()

    def pack_with_bounds(rows: DataFrame, name: str, end: Column) -> DataFrame:
        return rows.select(
            key, start, end.alias("ends"), struct(*rows.columns).alias(name)
        )

    combined = (
        pack_with_bounds(intervals, "interval", start)
        .unionByName(
            pack_with_bounds(spans, "span", col("until") - 1), allowMissingColumns=True
        )
        .withColumn("scatter", when(col(key).isNull(), xxhash64("span")))
    )
    for name, time_column in (("first", "at"), ("last", "ends")):
        ordering = Ordering([key, "scatter"], [time_column, is_span, xxhash64("span")])
        combined, ordering = ordering.balanced(combined, split)
        combined = ordering.running(
            combined, **{name: running_sum((~is_span).cast("int"))}
        )
    indexed = checkpoint(combined.select("span", "interval", "first", "last"))
    return (
        indexed.filter(is_span).select("span.*", "first", "last"),
        indexed.filter(~is_span).select("interval.*", col("first").alias("number")),
    )
