"""Ranks, shares and quantiles within groups."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
    when,
)

from orderwake.functions.money import safe_divide
from orderwake.operators.ordered import Ordering, blocks, running_sum

# Sketch size for estimated quantiles; its rank error stays near 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Each group's first `size` rows with `rank_no`. Tasks cut their share before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= size)


def share_of_total(whole: DataFrame, measure: str) -> Column:
    """A row's `measure` over its sum in `whole`, which is read again and so should be stored."""
    return safe_divide(col(measure), whole.agg(F.sum(measure)).scalar())


def quantile_sketch(value: Column) -> Column:
    """Aggregate: a mergeable summary of whole numbers, whose estimates are values that occurred."""
    return kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE)


def quantile_from_sketch(sketch: str, fraction: float) -> Column:
    return kll_sketch_get_quantile_bigint(sketch, lit(fraction))


def exact_quantiles(
    rows: DataFrame,
    group: str,
    value: str,
    block_width: int | None,
    **fractions: Fraction
) -> DataFrame:
    """Per `group`, the value at position ceil(n * fraction) of its n non-null values.

    `rows` is read twice. With `block_width`, a group is split into ranges of values that wide.
    """
    known = rows.filter(col(value).isNotNull())
    sizes = known.groupBy(group).agg(count("*").alias("size"))
    counted = Ordering([group], [value], blocks(col(value), block_width)).running(
        known.groupBy(group, value).count(), reached=running_sum(col("count"))
    )

    def at(fraction: Fraction) -> Column:
        far_enough = (
            col("reached") * fraction.denominator >= col("size") * fraction.numerator
        )
        return F.min(when(far_enough, col(value)))

    quantiles = [at(fraction).alias(name) for name, fraction in fractions.items()]
    return counted.join(sizes, group).groupBy(group).agg(*quantiles)
