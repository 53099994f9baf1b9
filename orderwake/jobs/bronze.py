"""Create the bronze tables in the Spark catalog and insert rows using the shop's conventions."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, forall, inline, lit, struct
from pyspark.sql.types import StructField

from orderwake.functions.columns import is_true
from orderwake.functions.rows import row_hash
from orderwake.schemas import ENTITIES, ORDERS, Entity
from orderwake.session import run_concurrently
from orderwake.sources.files import Location
from orderwake.sources.shop import ShopData
from orderwake.sources.synthetic import generate_shop_activity

# Defaults for columns omitted from an insert. Explicit nulls are preserved.
_UTC_NOW = "convert_timezone('UTC', localtimestamp())"
COLUMN_DEFAULTS = {
    "_is_deleted": "false",
    "_ingestion_time": _UTC_NOW,
    "_load_date": f"CAST({_UTC_NOW} AS DATE)",
}

# `_topic_name` is this prefix plus the entity name. It is a label, not the change log's topic.
TOPIC_LABEL_PREFIX = "bronze_topic"

_WHOLE_NUMBER = r"\A[0-9]{1,9}\z"
_NUMERIC_REQUEST_COLUMNS = ("quantity", "item_price", "discount")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_definition(field: StructField) -> str:
    default = (
        f" DEFAULT {COLUMN_DEFAULTS[field.name]}"
        if field.name in COLUMN_DEFAULTS
        else ""
    )
    return f"{_quote_identifier(field.name)} {field.dataType.simpleString()}{default}"


@dataclass(frozen=True)
class BronzeDatabase:
    """The five bronze tables in the catalog namespace `name`; `location` is a `ShopData` folder."""

    spark: SparkSession
    name: str
    location: str

    def table(self, entity: Entity) -> str:
        return f"{_quote_identifier(self.name)}.{entity.table}"

    def create(self) -> None:
        """Create the database and tables if they do not exist. Existing data is preserved."""
        # The catalog would resolve a relative path against its warehouse directory.
        base_path = Location(self.spark, self.location).absolute()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {_quote_literal(base_path)}"
        )
        for entity in ENTITIES:
            columns = ", ".join(map(_column_definition, entity.schema))
            path = ShopData(self.spark, base_path).path(entity.table)
            Location(self.spark, path).make_folder()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.table(entity)} ({columns}) USING parquet "
                f"LOCATION {_quote_literal(path)}"
            )

    def read(self, entity: Entity) -> DataFrame:
        return self.spark.table(self.table(entity))

    def insert(self, entity: Entity, df: DataFrame) -> None:
        """Append rows by column name, filling missing columns with the table defaults."""
        statement = f"INSERT INTO {self.table(entity)} BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df)

    def load(self, entity: Entity, raw_df: DataFrame) -> None:
        """Append complete bronze rows unchanged."""
        entity.check(raw_df).write.insertInto(self.table(entity))

    def profile(self, entity: Entity) -> DataFrame:
        """Return each column's position, data type, default flag, row count and null count."""
        df = self.read(entity)
        column_stats = [
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                    "data_kind"
                ),
                lit("CURRENT_DEFAULT" in field.metadata).alias("has_default"),
                count("*").alias("row_count"),
                (count("*") - count(field.name)).alias("null_count"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(entity.table).alias("table_name"), inline("columns")
        )


def with_insert_metadata(
    df: DataFrame, entity: Entity, source_system: str
) -> DataFrame:
    """Select the business columns and add the shop's insert metadata; defaults fill the rest."""
    return df.select(
        *entity.business_columns,
        lit("I").alias("_op_type"),
        lit(source_system).alias("_source_system"),
        lit(f"{TOPIC_LABEL_PREFIX}.{entity.name}").alias("_topic_name"),
        row_hash(entity).alias("_row_hash"),
    )


def with_order_amounts(requests_df: DataFrame) -> DataFrame:
    """Derive `subtotal` and `total_amount` as strings from the requests' integer fields."""
    quantity, price, discount = (
        col(name).try_cast("bigint") for name in _NUMERIC_REQUEST_COLUMNS
    )
    subtotal = quantity * price
    return requests_df.withColumns(
        {
            "subtotal": subtotal.cast("string"),
            "total_amount": (subtotal - discount).cast("string"),
        }
    )


def _is_valid_request() -> Column:
    return forall(
        array(*_NUMERIC_REQUEST_COLUMNS),
        lambda text: is_true(text.rlike(_WHOLE_NUMBER)),
    )


def insert_orders(
    database: BronzeDatabase, requests_df: DataFrame, source_system: str
) -> DataFrame:
    """Insert requests whose numeric fields are non-negative integers; return the rejected ones."""
    valid_df = with_order_amounts(requests_df.filter(_is_valid_request()))
    database.insert(ORDERS, with_insert_metadata(valid_df, ORDERS, source_system))
    return requests_df.filter(~_is_valid_request())


def insert_synthetic_orders(
    database: BronzeDatabase, ids_df: DataFrame, now: Column, seed: int
) -> None:
    """Insert a synthetic order with its customer, product, shipment and payment for each `id`."""
    inserts = [
        partial(database.insert, entity, with_insert_metadata(df, entity, "generator"))
        for entity, df in generate_shop_activity(ids_df, now, seed).items()
    ]
    run_concurrently(database.spark, inserts)
