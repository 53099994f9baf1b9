"""Load generator that streams synthetic orders into the bronze tables of a test environment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from orderwake.functions.times import from_instant
from orderwake.jobs.bronze import BronzeDatabase, insert_synthetic_orders
from orderwake.streaming.runtime import start_query


def start_order_generator(
    database: BronzeDatabase,
    orders_per_batch: int,
    checkpoint_folder: str,
    seed: int = 0,
) -> StreamingQuery:
    """Insert orders until stopped. A retried batch inserts its rows again with the same ids."""

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        insert_synthetic_orders(database, batch_df, col("now"), seed)

    reader = database.spark.readStream.format("rate-micro-batch")
    ids_df = reader.load(rowsPerBatch=orders_per_batch).select(
        col("value").alias("id"), from_instant(current_timestamp()).alias("now")
    )
    return start_query(
        ids_df.writeStream.foreachBatch(insert_batch), checkpoint_folder, follow=True
    )
