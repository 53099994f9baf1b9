"""Parsing and arithmetic for amounts and quantities, which the source stores as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, when

from orderwake.functions.columns import sum_or_zero

AMOUNT_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Accepted number formats. A plain cast would also accept `+5`, `5e2` and padded strings.
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
QUANTITY_PATTERN = r"\A-?[0-9]{1,9}\z"


def parse_amount(text: Column) -> Column:
    return when(text.rlike(AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def parse_quantity(text: Column) -> Column:
    return when(text.rlike(QUANTITY_PATTERN), text.try_cast("int"))


def gross_value() -> Column:
    """Return an order's merchandise value before discount, from its typed quantity and price."""
    return col("quantity") * col("item_price")


def sum_money(value: Column | str) -> Column:
    """Sum the non-null amounts exactly, returning 0 if there are none."""
    return sum_or_zero(value).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if `denominator` is 0. Decimal division would keep six digits."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
