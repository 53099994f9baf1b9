"""Schemas for the shop's five source tables and their CDC change log."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LIVE_DATABASE = "data_lake"
STAGING_DATABASE = "data_staging"
DATABASES = (LIVE_DATABASE, STAGING_DATABASE)
SOURCE_SCHEMA = "public"

# Leading metadata columns shared by all bronze tables.
METADATA_FIELDS = (
    StructField("_op_type", StringType()),
    StructField("_is_deleted", BooleanType()),
    StructField("_source_system", StringType()),
    StructField("_topic_name", StringType()),
    StructField("_ingestion_time", TimestampNTZType()),
    StructField("_load_date", DateType()),
    StructField("_row_hash", StringType()),
)

LOG_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_no", LongType()),
        StructField("offset_no", LongType()),
        StructField("record_ts", TimestampNTZType()),
        StructField("record_key", StringType()),
        StructField("value", StringType()),
    ]
)
LOG_PARTITION = ("topic", "partition_no")
LOG_POSITION = (*LOG_PARTITION, "offset_no")


class SchemaMismatchError(ValueError):
    """Raised when an input does not match the expected table schema."""


@dataclass(frozen=True)
class Entity:
    """A source table definition. All business columns are strings; the first is the ID column."""

    name: str
    business_columns: tuple[str, ...]

    @property
    def id_column(self) -> str:
        return self.business_columns[0]

    @property
    def table(self) -> str:
        return f"bronze_{self.name}_raw"

    @property
    def schema(self) -> StructType:
        business_fields = [
            StructField(name, StringType()) for name in self.business_columns
        ]
        return StructType([*METADATA_FIELDS, *business_fields])

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def topic(self, database: str = LIVE_DATABASE) -> str:
        return f"{database}.{SOURCE_SCHEMA}.{self.table}"

    def check(self, df: DataFrame) -> DataFrame:
        """Return `df` with columns in schema order; raise on missing, extra or mistyped columns."""
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        actual = set(df.dtypes)
        if actual != expected:
            raise SchemaMismatchError(
                f"{self.table}: missing {sorted(expected - actual)}, "
                f"unexpected {sorted(actual - expected)}"
            )
        return df.select(*self.columns)


# Business columns of each source table, in schema order.
CUSTOMER = Entity(
    "customer",
    (
        "customer_id",
        "date",
        "full_name",
        "name_id",
        "place_of_birth",
        "date_of_birth",
        "gender",
        "email",
        "phone",
        "address",
        "city",
        "postal_code",
        "registration",
    ),
)
ORDERS = Entity(
    "orders",
    (
        "order_id",
        "date",
        "customer_id",
        "shipping_id",
        "payment_id",
        "product_id",
        "quantity",
        "item_price",
        "subtotal",
        "discount",
        "total_amount",
    ),
)
PAYMENTS = Entity(
    "payments",
    ("payment_id", "date", "order_id", "payment_method", "payment_status", "amount"),
)
PRODUCT = Entity(
    "product", ("product_id", "date", "product_name", "category", "brand", "base_price")
)
SHIPPING = Entity(
    "shipping",
    (
        "shipping_id",
        "date",
        "courier",
        "pick_up",
        "delivery",
        "shipping_status",
        "shipping_cost",
    ),
)

ENTITIES = (CUSTOMER, ORDERS, PAYMENTS, PRODUCT, SHIPPING)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}


def get_topics(
    entities: Iterable[Entity] = ENTITIES, databases: Iterable[str] = (LIVE_DATABASE,)
) -> tuple[str, ...]:
    """Return the CDC topic names for `entities` in `databases`."""
    return tuple(
        entity.topic(database) for database in databases for entity in entities
    )


def get_distinct_columns(entities: Iterable[Entity]) -> list[str]:
    """Return the distinct column names across `entities`, in first-seen order."""
    return list(dict.fromkeys(name for entity in entities for name in entity.columns))
