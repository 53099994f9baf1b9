"""Dense integer series, such as hours or ranks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

_RUN_LENGTH = 4096


def explode_range(rows: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, in column `name`.

    Ranges are split into chunks and repartitioned before being expanded, so a long range produces
    neither a huge array nor a straggler task.
    """
    chunk_start = col("_run")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.filter(start <= end)
        .withColumn("_run", explode(sequence(start, end, lit(_RUN_LENGTH))))
        .repartition(num_partitions)
        .withColumn(
            name,
            explode(sequence(chunk_start, least(chunk_start + _RUN_LENGTH - 1, end))),
        )
        .drop("_run")
    )


def fill_gaps(totals: DataFrame, step: str) -> DataFrame:
    """Add a zero-filled row to `totals` for every missing `step` between its minimum and maximum."""
    bounds = totals.agg(F.min(step).alias("first"), F.max(step).alias("last"))
    all_steps = explode_range(bounds, step, col("first"), col("last")).select(step)
    filled_columns = [
        coalesce(name, lit(0)).alias(name) for name in totals.columns if name != step
    ]
    return all_steps.join(totals, step, "left").select(step, *filled_columns)
