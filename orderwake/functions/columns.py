"""Small general-purpose column helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    sha2,
    transform,
    unhex,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def case_of(selector: Column, cases: Mapping[str, Column | str | int]) -> Column:
    """Return the value in `cases` whose key equals `selector`, or null if none matches."""
    (key, value), *remaining_cases = cases.items()
    result = when(selector == key, value)
    for key, value in remaining_cases:
        result = result.when(selector == key, value)
    return result


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest to use in place of a long string in shuffles or state."""
    return unhex(sha2(text, 256))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
