"""Customer history with validity intervals (a type 2 slowly changing dimension).

Loads may contain late-arriving rows that predate the stored history. Such a row can split a version
and turn an apparent duplicate into a real change, so all observations are retained. History is
rebuilt from those observations for the customers in each load. Other customers are unaffected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from orderwake.functions.columns import digest
from orderwake.operators.joins import semi_join
from orderwake.operators.ordered import (
    Ordering,
    is_hot_key,
    get_max_group_size,
    running_sum,
)
from orderwake.operators.versions import is_deleted, get_latest_versions
from orderwake.schemas import CUSTOMER
from orderwake.sources.store import Store, Table, replace_by_key

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = (
    "full_name",
    "email",
    "phone",
    "address",
    "city",
    "postal_code",
    "deleted",
)


def _deduplicate_versions(rows: DataFrame) -> DataFrame:
    timestamped_df = rows.filter("_ingestion_time IS NOT NULL")
    return get_latest_versions(
        timestamped_df, CUSTOMER, CUSTOMER.columns, per=["_ingestion_time"]
    )


OBSERVATIONS = Table("customer_observations", merge=_deduplicate_versions)
HISTORY = Table("customer_history", merge=replace_by_key("customer_id"))


def build_history(raw_df: DataFrame, split: bool = False) -> DataFrame:
    """Build SCD2 versions from raw customer rows. `split` spreads hot keys across tasks."""
    valid_from = col("valid_from")
    states_df = (
        _deduplicate_versions(raw_df)
        .withColumn("deleted", is_deleted())
        .select(
            "customer_id", col("_ingestion_time").alias("valid_from"), *TRACKED_COLUMNS
        )
        .withColumn("state", digest(to_json(struct(*TRACKED_COLUMNS))))
    )
    states_df, ordering = Ordering(["customer_id"], [valid_from]).balanced(
        states_df, split
    )
    changes_df = ordering.previous(states_df, earlier=col("state")).filter(
        "NOT state <=> earlier"
    )
    versions_df = ordering.running(
        ordering.following(changes_df, valid_to=valid_from),
        version_no=running_sum(lit(1)),
    )
    return versions_df.select(
        "customer_id",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        *TRACKED_COLUMNS
    )


def merge_customer_load(store: Store, raw_df: DataFrame) -> None:
    """Merge raw customer rows into the history. Idempotent and independent of load order."""
    with store.transaction() as transaction:
        observations_df = transaction.append(
            OBSERVATIONS, _deduplicate_versions(raw_df)
        )
        if store.has(OBSERVATIONS):
            existing_df = semi_join(
                store.unmerged(OBSERVATIONS), observations_df.select("customer_id")
            )
            observations_df = observations_df.unionByName(existing_df)
        split = is_hot_key(get_max_group_size(observations_df.select("customer_id")))
        transaction.append(HISTORY, build_history(observations_df, split))
