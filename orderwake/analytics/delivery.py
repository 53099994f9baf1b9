"""Change log delivery metrics: volume, offset gaps, duplicates, out-of-order records and lag.

A log partition can be far too large for one task, so ordered scans split it into offset blocks.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    octet_length,
    size,
    split,
    try_subtract,
    when,
)

from orderwake.functions.columns import digest, sum_or_zero
from orderwake.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    epoch_millis,
    floor_div,
    from_epoch_millis,
    lag_millis,
    timestamp_literal,
)
from orderwake.operators.events import with_header
from orderwake.operators.ordered import Ordering, last_non_null, running_max
from orderwake.operators.ranking import quantile_sketch, quantile_from_sketch
from orderwake.schemas import DATABASES, LOG_PARTITION, LOG_POSITION, get_topics
from orderwake.session import checkpoint
from orderwake.sources.change_log import with_start_offsets

OFFSETS_PER_BLOCK = 100_000

# The top-k sketch uses this many counters for each key that could reach the requested share,
# which keeps its error below 5% of that share. Spark allows at most a million counters.
_COUNTERS_PER_KEY = 100
_MAX_COUNTERS = 1_000_000

# A gap counts as a stall only if the probability that normal lateness explains it is below this.
_SIGNIFICANCE_LEVEL = 1e-6


def _offset_ordering(block_width: int) -> Ordering:
    return Ordering(
        LOG_PARTITION, ["offset_no"], floor_div(col("offset_no"), block_width)
    )


def summarize_topics(records: DataFrame) -> DataFrame:
    """Return each topic's parsed name, its volume, and whether it is captured and ingested."""
    topic_parts = split("topic", r"\.")
    name_columns = [
        when(size(topic_parts) == 3, topic_parts[i]).alias(name)
        for i, name in enumerate(("db_name", "schema_name", "table_name"))
    ]
    topic_stats = records.groupBy("topic").agg(
        count_distinct("partition_no").alias("partition_count"),
        F.count("*").alias("records"),
        count_if(col("value").isNull()).alias("null_values"),
        sum_or_zero(octet_length("value")).alias("value_bytes"),
    )
    return topic_stats.select(
        "topic",
        *name_columns,
        col("topic").isin(*get_topics(databases=DATABASES)).alias("included"),
        col("topic").isin(*get_topics()).alias("subscribed"),
        *topic_stats.columns[1:],
    )


def compute_backfill_range(records: DataFrame, since: datetime) -> DataFrame:
    """Return each partition's offset range and record counts for a backfill from `since`."""
    in_range = col("offset_no") >= col("start_offset")
    return (
        with_start_offsets(records, since)
        .groupBy(*LOG_PARTITION, "start_offset")
        .agg(
            F.max("offset_no").alias("last_offset"),
            count_if(in_range).alias("records_to_read"),
            count_if(in_range & (col("record_ts") < timestamp_literal(since))).alias(
                "older_records"
            ),
        )
    )


def find_offset_gaps(
    records: DataFrame, block_width: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the adjacent records."""
    with_previous = _offset_ordering(block_width).previous(
        records.select(*LOG_POSITION, "record_ts"),
        previous_offset=col("offset_no"),
        before_ts=col("record_ts"),
    )
    first_missing = col("previous_offset") + 1
    return with_previous.filter(first_missing < col("offset_no")).select(
        *LOG_PARTITION,
        first_missing.alias("first_missing"),
        (col("offset_no") - 1).alias("last_missing"),
        (col("offset_no") - first_missing).alias("missing_offsets"),
        "before_ts",
        col("record_ts").alias("after_ts"),
    )


def compute_out_of_order_stats(
    records: DataFrame, block_width: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report per-partition redeliveries and first-delivery lag behind the max event time so far."""
    # Null values are not duplicates of each other, so group each one by its own offset.
    null_value_offset = when(col("value").isNull(), col("offset_no"))
    first_deliveries = (
        with_header(records)
        .groupBy(*LOG_PARTITION, digest(col("value")), null_value_offset)
        .agg(
            F.min("offset_no").alias("offset_no"),
            F.min("ts_ms").alias("ts_ms"),
            F.count("*").alias("deliveries"),
        )
        .select(*LOG_POSITION, "ts_ms", "deliveries")
    )
    delay_ms = try_subtract("newest_ms", "ts_ms")
    return (
        _offset_ordering(block_width)
        .running(first_deliveries, newest_ms=running_max(col("ts_ms")))
        .groupBy(*LOG_PARTITION)
        .agg(
            F.sum("deliveries").alias("records"),
            F.sum(col("deliveries") - 1).alias("redelivered"),
            F.count("ts_ms").alias("timed_records"),
            count_if(delay_ms > 0).alias("out_of_order"),
            count_if(delay_ms > HOUR_MS).alias("over_one_hour"),
            coalesce(F.max(delay_ms), lit(0)).alias("max_delay_ms"),
        )
    )


def compute_lag_percentiles(records: DataFrame) -> DataFrame:
    """Compute approximate lag percentiles of non-snapshot changes per topic and UTC day."""
    lags = (
        with_header(records)
        .filter(col("op").isin("c", "u", "d"))
        .withColumn("lag_ms", lag_millis(col("ts_ms")))
        .filter("lag_ms IS NOT NULL")
    )
    daily_stats = lags.groupBy(
        "topic", col("record_ts").cast("date").alias("record_day")
    ).agg(
        F.count("*").alias("records"),
        F.max("lag_ms").alias("max_lag_ms"),
        quantile_sketch(col("lag_ms")).alias("sketch"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return daily_stats.withColumns(
        {
            name: quantile_from_sketch("sketch", quantile)
            for name, quantile in quantiles.items()
        }
    ).drop("sketch")


def detect_connector_stalls(
    records: DataFrame, min_minutes: int, recovery_minutes: int = 30
) -> DataFrame:
    """Find gaps of at least `min_minutes` clock minutes in which a topic's connector stalled.

    `held_records` counts the backlog of changes made during the gap, and `released_records` those
    that arrived within `recovery_minutes` of its end. Low-traffic periods also have a few late
    records, so a gap is a stall only if at least half the backlog arrived in that window, and more
    than the topic's baseline late rate can explain. The scan runs on one row per topic and minute.
    """
    event_minute = col("made")
    arrival_minute = col("arrived")
    count = col("count")
    minute_counts = checkpoint(
        with_header(records)
        .groupBy(
            "topic",
            floor_div(col("ts_ms"), MINUTE_MS).alias("made"),
            floor_div(epoch_millis(col("record_ts")), MINUTE_MS).alias("arrived"),
        )
        .count()
    )
    late_share = (sum_or_zero(when(arrival_minute > event_minute + 1, count)) + 1) / (
        F.sum(count) + 2
    )
    baseline = minute_counts.groupBy("topic").agg(late_share.alias("late_share"))

    activity = minute_counts.selectExpr(
        "topic", "stack(2, made, NULL, arrived, arrived) AS (minute, alive)"
    )
    timeline = activity.groupBy("topic", "minute").agg(F.max("alive").alias("alive"))
    for end, order in (("last_alive", asc("minute")), ("next_alive", desc("minute"))):
        timeline = Ordering(["topic"], [order]).running(
            timeline, **{end: last_non_null(col("alive"))}
        )
    start = col("last_alive") + 1
    end = col("next_alive")
    gap_minutes = timeline.filter(col("alive").isNull() & (end - start >= min_minutes))

    released_records = col("released_records")
    recovery_count = when(
        arrival_minute.between(end, end + recovery_minutes - 1), count
    )
    return (
        minute_counts.join(
            gap_minutes.withColumnRenamed("minute", "made"), ["topic", "made"]
        )
        .groupBy(
            "topic",
            from_epoch_millis(start * MINUTE_MS).alias("silent_from"),
            from_epoch_millis(end * MINUTE_MS).alias("silent_until"),
            (end - start).alias("silent_minutes"),
        )
        .agg(
            F.sum(count).alias("held_records"),
            sum_or_zero(recovery_count).alias("released_records"),
        )
        .join(baseline, "topic")
        .filter(2 * released_records >= col("held_records"))
        .filter(F.pow("late_share", released_records) < _SIGNIFICANCE_LEVEL)
        .drop("late_share")
    )


def find_hot_keys(records: DataFrame, min_share: float) -> DataFrame:
    """Find keys with at least `min_share` of their topic's records, using a top-k sketch.

    The sketch is sized for `min_share`. Counts are approximate, so keys down to 75% of that share
    are also returned. Shares below 0.002% are too small for the largest sketch to resolve.
    """
    if not 20 / _MAX_COUNTERS <= min_share <= 1:
        raise ValueError(f"The share must lie between {20 / _MAX_COUNTERS} and 1")
    threshold = 0.75 * min_share
    num_counters = min(math.ceil(_COUNTERS_PER_KEY / min_share), _MAX_COUNTERS)
    top_keys = call_function(
        "approx_top_k", col("record_key"), lit(int(2 / threshold)), lit(num_counters)
    )
    return (
        records.filter("record_key IS NOT NULL")
        .groupBy("topic")
        .agg(top_keys.alias("frequent"), F.count("*").alias("topic_records"))
        .select(
            "topic",
            inline("frequent").alias("record_key", "estimated_records"),
            "topic_records",
        )
        .filter(col("estimated_records") >= col("topic_records") * threshold)
    )
