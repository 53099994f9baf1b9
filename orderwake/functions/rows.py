"""Conversions between the stored, JSON row image and typed representations of a bronze row."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, struct, unix_date

from orderwake.functions.columns import case_of
from orderwake.functions.dates import business_day, parse_day, parse_timestamp
from orderwake.functions.json import JsonSchema
from orderwake.functions.money import parse_amount, parse_quantity
from orderwake.functions.times import epoch_micros, from_epoch_days, from_epoch_micros
from orderwake.schemas import ENTITIES, Entity

NUMBER_PARSERS: dict[str, Callable[[Column], Column]] = {
    "quantity": parse_quantity,
    "item_price": parse_amount,
    "subtotal": parse_amount,
    "discount": parse_amount,
    "total_amount": parse_amount,
    "amount": parse_amount,
    "base_price": parse_amount,
    "shipping_cost": parse_amount,
}
PARSERS = {
    "date": business_day,
    "date_of_birth": parse_day,
    "registration": parse_timestamp,
    **NUMBER_PARSERS,
}

# Non-string columns in a row image. Timestamps are epoch microseconds and dates are epoch days.
_IMAGE_TYPES = {
    "_is_deleted": "boolean",
    "_ingestion_time": "bigint",
    "_load_date": "bigint",
}
_TO_IMAGE = {"_ingestion_time": epoch_micros, "_load_date": unix_date}
_FROM_IMAGE = {"_ingestion_time": from_epoch_micros, "_load_date": from_epoch_days}


def parse_column(name: str, text: Column | None = None) -> Column:
    """Parse the bronze column `name` to its typed value, returning null if parsing fails."""
    text = col(name) if text is None else text
    return PARSERS[name](text) if name in PARSERS else text


def is_unparseable(name: str) -> Column:
    """Check whether the bronze column `name` is non-null but cannot be parsed."""
    return col(name).isNotNull() & parse_column(name).isNull()


def row_hash(entity: Entity) -> Column:
    """Compute the shop's row checksum: SHA-256 of `|`-joined business values, null as `None`."""
    values = [coalesce(name, lit("None")) for name in entity.business_columns]
    return sha2(concat_ws("|", *values), 256)


def to_image(entity: Entity) -> Column:
    """Convert the stored row to a struct that serializes to its row image."""
    return struct(
        *[
            _TO_IMAGE[name](col(name)).alias(name) if name in _TO_IMAGE else name
            for name in entity.columns
        ]
    )


def from_image(image: Column, entity: Entity) -> list[Column]:
    """Convert a parsed row image to the stored columns."""
    return [
        (_FROM_IMAGE[name](image[name]) if name in _FROM_IMAGE else image[name]).alias(
            name
        )
        for name in entity.columns
    ]


def image_schema(entities: Iterable[Entity], columns: Iterable[str]) -> JsonSchema:
    """Build the schema for parsing `columns` and the ID columns of `entities` from a row image."""
    names = [*(entity.id_column for entity in entities), *columns]
    return {name: _IMAGE_TYPES.get(name, "string") for name in names}


def extract_row_id(
    image: Column, entity_name: Column, entities: Iterable[Entity] = ENTITIES
) -> Column:
    """Extract the named entity's ID from a parsed row image, as a string."""
    return case_of(
        entity_name, {entity.name: image[entity.id_column] for entity in entities}
    )


def id_column_name(entity_name: Column, entities: Iterable[Entity]) -> Column:
    return case_of(entity_name, {entity.name: entity.id_column for entity in entities})
