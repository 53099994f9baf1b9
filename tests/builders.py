"""Builders for small test tables. All names, ids and malformed records are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderwake.functions.times import to_epoch_millis
from orderwake.schemas import (
    ENTITIES,
    LOG_SCHEMA,
    ORDERS,
    PAYMENTS,
    PRODUCT,
    SHIPPING,
    Entity,
)

START = datetime(2026, 3, 1)
EPOCH = datetime(1970, 1, 1)

SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    "staging_orders_raw": ORDERS.schema,
    "change_log": LOG_SCHEMA,
    "lake_lines": (
        StructType()
        .add("file_path", "string")
        .add("line_no", "long")
        .add("line", "string")
    ),
}


def after_minutes(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_bronze_row(
    entity: Entity, row_id: str | None, ingested_at: datetime | None = START, **values
) -> dict:
    """Build a bronze row. Unspecified columns are null."""
    return {entity.id_column: row_id, "_ingestion_time": ingested_at, **values}


def make_change_record(
    entity: Entity, op: str, row_id: str, minute: float = 0, lsn: int = 1, **values
) -> dict:
    """Build a log record, without an offset, for a change made `minute` minutes after `START`."""
    image = {entity.id_column: row_id, **values}
    payload = {
        "before": image if op == "d" else None,
        "after": None if op == "d" else image,
        "source": {
            "db": "data_lake",
            "schema": "public",
            "table": entity.table,
            "lsn": lsn,
        },
        "op": op,
        "ts_ms": to_epoch_millis(after_minutes(minute)),
    }
    return record(json.dumps({"payload": payload}), entity, after_minutes(minute))


def make_order_insert(order_id: str, minute: float, price: int, **values) -> dict:
    amounts = {"quantity": "1", "item_price": str(price), "total_amount": str(price)}
    return make_change_record(
        ORDERS, "c", order_id, minute, _op_type="I", **amounts, **values
    )


def make_order_lifecycle(order_number: int) -> list[dict]:
    """Build one order's events. Orders are hourly and share a product, repriced before each one."""
    id_str = str(order_number)
    minute = 60 * order_number
    return [
        make_change_record(PRODUCT, "u", "hot", minute, base_price=id_str),
        make_order_insert(
            id_str,
            minute + 1,
            price=1,
            product_id="hot",
            customer_id=id_str,
            shipping_id=id_str,
        ),
        make_change_record(
            PAYMENTS, "c", id_str, minute + 2, order_id=id_str, payment_status="PAID"
        ),
        make_change_record(
            SHIPPING, "c", id_str, minute + 3, shipping_status="IN_TRANSIT"
        ),
    ]


def record(
    value: str | None, entity: Entity = ORDERS, arrived: datetime = START
) -> dict:
    return {
        "topic": entity.topic(),
        "partition_no": 0,
        "record_ts": arrived,
        "value": value,
    }


def assign_offsets(records: Iterable[dict], first_offset: int = 0) -> list[dict]:
    return [
        {"offset_no": offset, **rec} for offset, rec in enumerate(records, first_offset)
    ]


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    row_dicts = (dict(zip(struct_type.names, row)) for row in rows)
    return spark.createDataFrame(_to_arrow_table(row_dicts, struct_type), struct_type)


def create_bronze_df(
    spark: SparkSession, entity: Entity, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, entity.schema), entity.schema)


def create_log_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(assign_offsets(records), LOG_SCHEMA), LOG_SCHEMA
    )


def append_log_file(log_dir: Path, records: Iterable[dict]) -> None:
    """Add one file to a log directory. Missing offsets are assigned after earlier files' ones."""
    log_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(log_dir.glob("*.parquet")))
    pq.write_table(
        _to_arrow_table(assign_offsets(records, 1000 * file_index), LOG_SCHEMA),
        log_dir / ".incoming",
    )
    (log_dir / ".incoming").rename(log_dir / f"{file_index:04d}.parquet")


def write_dataset(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset to `data_dir` and return its path. Tables not given are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class EdgeCaseDataset:
    """Generates data with few distinct ids and timestamps, so version ties, foreign key changes,
    deletes and reinserts are frequent. About 10% of values are null, empty or malformed.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        tables = {entity.table: self._bronze(entity, 250) for entity in ENTITIES}
        return tables | {
            "staging_orders_raw": tables[ORDERS.table][::2] + self._bronze(ORDERS, 20),
            "change_log": self.change_log(),
            "lake_lines": self._lake_lines(tables),
        }

    def change_log(self, num_events: int = 1200) -> list[dict]:
        choice = self.random.choice
        records = []
        last_offsets = {}
        for _ in range(num_events):
            entity = choice(ENTITIES)
            days = choice(range(0, 14, 2))
            minutes = choice([0, 5, 61, 1020, 1440])
            event_time = START + timedelta(days=days, minutes=minutes)
            other_topics = [entity.topic("data_staging"), "beat", "a.b.c.d"]
            topic = self._mostly([entity.topic()], other_topics)
            value = self._envelope(entity, event_time)
            for _ in range(self._mostly([1], [2, 3])):
                delay = timedelta(minutes=self._mostly([0, 1, 60], [-5, 61, 20_000]))
                metadata = {
                    "topic": topic,
                    "partition_no": choice([0, 1]),
                    "record_ts": event_time + delay,
                }
                key = self._id(entity.id_column)
                records.append({**metadata, "record_key": key, "value": value})
        records.sort(
            key=lambda rec: rec["record_ts"] + timedelta(days=self._mostly([0], [3]))
        )
        for rec in records:
            topic_partition = (rec["topic"], rec["partition_no"])
            step = self._mostly([1], [2, 300_000])
            rec["offset_no"] = last_offsets[topic_partition] = (
                last_offsets.get(topic_partition, 99_950) + step
            )
        return records

    def _mostly(self, common_values: list, edge_cases: list):
        return self.random.choice(
            common_values if self.random.random() < 0.9 else edge_cases
        )

    def _id(self, column: str) -> str | None:
        return self._mostly(
            [f"{column[:2]}{n}" for n in range(25)], [None, "", "7", "é😀", "￮"]
        )

    def _text(self, column: str) -> str | None:
        if column.endswith("_id") and column != "name_id":
            return self._id(column)
        amounts = (
            ["100", "2500", "19.5", "0", "-40", "500"],
            ["5e2", "+5", " 5", "1.234", "7\n", "9" * 17],
        )
        common_values, edge_cases = {
            "date": (
                ["2026-01-05", "2026-02-23", "2026-03-03"]
                + ["2026-03-02T17", "2026-03-10 16:59:59.999+07:00"],
                ["2026-02-30", "2026-1-1", "2026-03-03Z", "2026-03-03T24:00"]
                + ["0000-01-01", "0001-01-01"],
            ),
            "date_of_birth": (["1990-02-28"], ["1990-02-29", "1990-02-28 00:00:00"]),
            "registration": (
                ["2025-03-09 02:30:00"],
                ["2025-03-09T02:30:00", "2025-03-09 02:30:60"],
            ),
            "quantity": (["1", "2", "5"], ["-1", "1.0", "1234567890", "٣"]),
            "payment_method": (["COD", "QR", "TRANSFER"], ["cod"]),
            "payment_status": (["PAID", "PAID", "PENDING"], ["paid", "PAID "]),
            "shipping_status": (
                ["CREATED", "IN_TRANSIT", "DELIVERED"],
                ["RETURNED", "delivered"],
            ),
            **dict.fromkeys(
                ("item_price", "subtotal", "discount", "total_amount"), amounts
            ),
            **dict.fromkeys(("amount", "base_price", "shipping_cost"), amounts),
            **dict.fromkeys(
                ("email", "phone", "name_id"),
                ([f"m{n}" for n in range(60)], [" M1 ", " m1", "É"]),
            ),
        }.get(
            column, (["north", "south", "east"], ["North", 'a|"b"\\\n', "None", "{}"])
        )
        return self._mostly(common_values, [None, "", *edge_cases])

    def _row(self, entity: Entity) -> dict:
        day_offset = self.random.choice([-40, 0, 3, 20, 39, 45, 52, 55, 58, 70])
        seconds = self.random.choice([0, 1.5, 7200, 86_399.999999])
        ingested_at = datetime(2026, 1, 1) + timedelta(days=day_offset, seconds=seconds)
        return {
            "_op_type": self._mostly(["I", "I", "U"], ["D", "i", None]),
            "_is_deleted": self._mostly([False], [True, True, None]),
            "_source_system": self._mostly(["web"], [None]),
            "_topic_name": f"bronze_topic.{entity.name}",
            "_ingestion_time": self._mostly([ingested_at], [None, ingested_at]),
            "_load_date": self._mostly([ingested_at.date()], [None]),
            "_row_hash": self._mostly(["aa", "bb"], [None]),
            **{column: self._text(column) for column in entity.business_columns},
        }

    def _bronze(self, entity: Entity, num_rows: int) -> list[dict]:
        rows = [self._row(entity) for _ in range(num_rows)]
        return rows + rows[:10]

    def _image(self, row: dict) -> dict:
        image = dict(row)
        if row["_ingestion_time"]:
            image["_ingestion_time"] = (row["_ingestion_time"] - EPOCH) // timedelta(
                microseconds=1
            )
        if row["_load_date"]:
            image["_load_date"] = (row["_load_date"] - date(1970, 1, 1)).days
        business_columns = [name for name in row if not name.startswith("_")]
        for name in self._mostly([[]], [[name] for name in row]):
            del image[name]
        nested_field = {"extra": {"date": "soon", "n": [1, True]}}
        extra_fields = [{"op": "x"}, {"db": None}, nested_field, {"Date": 1}]
        return image | self._mostly(
            [{}], extra_fields + [{self.random.choice(business_columns): 7}] * 4
        )

    def _envelope(self, entity: Entity, event_time: datetime) -> str | None:
        new_row = self._row(entity)
        old_row = {**self._row(entity), entity.id_column: new_row[entity.id_column]}
        table = self._mostly(
            [entity.table], [entity.table, ORDERS.table, "other", None]
        )
        source = {
            "db": "data_lake",
            "table": table,
            "lsn": self._mostly([1, 2, 3], [None]),
        }
        op = self._mostly(["c", "c", "u", "u", "r", "d"], ["c", "t", "C", None])
        after = None if op == "d" else self._image(new_row)
        payload = {
            "before": self.random.choice(
                [None, self._image(old_row), self._image(old_row)]
            ),
            "after": self._mostly(
                [after], [after, after, {}, "x", [1], 0, json.dumps(after)]
            ),
            "source": self._mostly([source], [source, {}, None, "x"]),
            "op": op,
            "ts_ms": self._mostly(
                [to_epoch_millis(event_time)], [None, to_epoch_millis(event_time) + 1]
            ),
        }
        indent = self._mostly([None], [1])
        text = json.dumps({"payload": payload}, indent=indent, ensure_ascii=False)
        malformed_values = [None, "", text[:-9], text + "}", json.dumps(payload)]
        return self._mostly([text], [text, text, *malformed_values])

    def _lake_lines(self, tables: dict[str, list[dict]]) -> list[dict]:
        lines = []
        for entity in ENTITIES:
            for row in tables[entity.table][100:] + self._bronze(entity, 10):
                line = json.dumps({"op": "c", **self._image(row)})
                entity_dir = self._mostly([entity.name], [entity.name, "other"])
                day = self.random.choice(["2026-02-22", "2026-02-27"])
                for _ in range(self._mostly([1], [2])):
                    uncommitted_files = [".a.json", ".b.json.inprogress.1", "c.txt"]
                    file_name = self._mostly(["a.json", "b.json"], uncommitted_files)
                    text = self._mostly([line], ["", line[:20], "[]", "7", f" {line} "])
                    path = f"{entity_dir}/{day}/{day}--01/{file_name}"
                    lines.append(
                        {"file_path": path, "line_no": len(lines) + 1, "line": text}
                    )
        return lines
