"""Stream committed lake files into a live dashboard table of orders by day and stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from orderwake.analytics.timeline import STAGE_INPUTS
from orderwake.functions import json
from orderwake.functions.columns import is_true
from orderwake.functions.dates import parse_day
from orderwake.functions.money import sum_money
from orderwake.functions.rows import parse_column
from orderwake.jobs.lake_maintenance import with_parsed_records
from orderwake.session import checkpoint
from orderwake.sources.store import Table, Transaction, sum_by_key, distinct_rows
from orderwake.streaming.orders import OrderStages, compute_current_stages
from orderwake.streaming.state import batch_time, histories


class LakeOrderBoard(OrderStages):
    """Aggregate order count and GMV by business day and stage from a stream of numbered lake lines.

    Start it with `start_on(stream_line_tree(spark, lake))`. Lines that are not JSON objects are
    quarantined in `corrupt_lines`. Routed versions carry their batch timestamp, so each batch can
    compare the before and after state of every affected order and apply the delta to the totals.
    """

    results = Table("order_board", merge=sum_by_key("sales_day", "stage"))
    corrupt_lines = Table("corrupt_lines", merge=distinct_rows)

    def versions(self, records: DataFrame) -> DataFrame:
        stage_columns = [name for inputs in STAGE_INPUTS.values() for name in inputs]
        fields = [
            "_ingestion_time",
            "_is_deleted",
            "date",
            "quantity",
            "item_price",
            *stage_columns,
        ]
        record = col("record")
        gross = parse_column("quantity", record["quantity"]) * parse_column(
            "item_price", record["item_price"]
        )
        version = struct(
            "record._ingestion_time",
            "file_path",
            "line_no",
            is_true(record["_is_deleted"]).alias("gone"),
            *[record[name].alias(name) for name in stage_columns],
            parse_day(record["date"]).alias("sales_day"),
            gross.alias("gross"),
        )
        entity_records = records.filter(
            col("folder").isin([entity.name for entity in self.entities])
        )
        lines = with_parsed_records(entity_records, self.entities, fields).filter(
            "row_id IS NOT NULL"
        )
        return lines.select(
            col("folder").alias("entity"), "row_id", version.alias("version")
        )

    def gather(self, records: DataFrame) -> DataFrame:
        corrupt_rows = records.filter(~json.is_object(col("line")))
        corrupt_structs = corrupt_rows.select(
            struct("file_path", "line_no", "line").alias("corrupt")
        )
        return (
            super()
            .gather(records)
            .unionByName(corrupt_structs, allowMissingColumns=True)
        )

    def route(self, batch: DataFrame) -> DataFrame:
        corrupt_rows = batch.select("corrupt").dropna()
        return super().route(batch).unionByName(corrupt_rows, allowMissingColumns=True)

    def prepare(self, records: DataFrame) -> DataFrame:
        routed = (
            records.filter("corrupt IS NULL")
            .drop("corrupt")
            .withColumn("seen", batch_time())
        )
        history = histories(routed, ["addressee"], self.lanes)
        flagged_history = history.withColumn("is_new", col("seen") == batch_time())
        return flagged_history.unionByName(
            records.select("corrupt").dropna(), allowMissingColumns=True
        )

    def merge(self, batch: DataFrame, transaction: Transaction) -> None:
        rows, sign = checkpoint(batch), col("sign")
        signs = when(col("is_new"), lit([1])).otherwise(lit([-1, 1]))
        signed_versions = rows.filter("corrupt IS NULL").withColumn(
            "sign", explode(signs)
        )
        deltas = (
            compute_current_stages(signed_versions, "sign")
            .filter("NOT version.gone")
            .groupBy(col("version.sales_day").alias("sales_day"), "stage")
            .agg(
                F.sum(sign).alias("orders"),
                sum_money(sign.cast("tinyint") * col("version.gross")).alias("gmv"),
            )
        )
        corrupt_rows = rows.select("corrupt").dropna().select("corrupt.*").distinct()
        transaction.append_all({self.results: deltas, self.corrupt_lines: corrupt_rows})

    def result(self) -> DataFrame:
        return self.store.read(self.results).filter("orders > 0")
