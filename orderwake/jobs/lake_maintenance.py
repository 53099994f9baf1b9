"""Jobs to read, compact and purge deleted records from a data lake.

The input is the lake as numbered lines (see `sources.lake`) and is never modified. The jobs publish
a new directory tree that readers can be switched to, and write quarantined data to a store.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from orderwake.functions import json
from orderwake.functions.columns import is_true, sum_or_zero
from orderwake.functions.dates import parse_day
from orderwake.functions.rows import (
    from_image,
    id_column_name,
    extract_row_id,
    image_schema,
)
from orderwake.operators.events import EVENT_ORDER, parse_change_events
from orderwake.operators.frames import union_all, with_columns_once
from orderwake.operators.versions import get_latest_per_key, cast_columns
from orderwake.schemas import ENTITIES, Entity, get_distinct_columns
from orderwake.session import checkpoint
from orderwake.sources.lake import LAYOUT, publishing_tree
from orderwake.sources.store import Store, Table, Transaction

CORRUPT_LINES = Table("corrupt_lines")
ERASED_IDS = Table("erased_ids")


def with_parsed_records(
    lines: DataFrame, entities: Sequence[Entity], columns: Sequence[str]
) -> DataFrame:
    """Add a `record` struct of the parsed `columns` (null for corrupt lines) and its `row_id`."""
    line, folder = col("line"), col("folder")
    raw_id = extract_row_id(col("record"), folder, entities)
    return with_columns_once(
        lines,
        record=json.parse_object(line, image_schema(entities, columns)),
        row_id=json.string_only(raw_id, line, [id_column_name(folder, entities)]),
    )


def read_folder(store: Store, lines: DataFrame, entity: Entity) -> DataFrame:
    """Read an entity's folder as typed rows with `ingest_date` and `op`; quarantine corrupt lines."""
    record = col("record")
    schema = image_schema([entity], ["op", *entity.columns])
    corrupt_line = when(record.isNull(), struct("file_path", "line_no", "line")).alias(
        "corrupt"
    )
    parsed_df = checkpoint(
        lines.filter(col("folder") == entity.name)
        .withColumn("record", json.parse_object(col("line"), schema))
        .select("ingest_date", record, corrupt_line)
    )
    store.replace(CORRUPT_LINES, parsed_df.filter(record.isNull()).select("corrupt.*"))
    valid_df = parsed_df.filter(record.isNotNull())
    entity_df = valid_df.select("ingest_date", "record.op", *from_image(record, entity))
    # The ingest job already converted the date to the business day, so only date-only values are valid.
    return cast_columns(
        entity_df.withColumn("date", parse_day(col("date")).cast("string"))
    )


def _build_count_report(
    *count_specs: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate each DataFrame's named counts by folder and ingest date; missing counts are 0."""
    count_dfs = [
        lines.groupBy(*LAYOUT).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
        for lines, counts in count_specs
    ]
    combined_df = union_all(count_dfs, fill_missing=True)
    sums = [sum_or_zero(name).alias(name) for name in combined_df.drop(*LAYOUT).columns]
    return checkpoint(combined_df.groupBy(*LAYOUT).agg(*sums))


def _quarantine(transaction: Transaction, lines: DataFrame) -> DataFrame:
    return transaction.replace(
        CORRUPT_LINES, lines.select("file_path", "line_no", "line", *LAYOUT)
    )


def compact(
    store: Store, lines: DataFrame, cutoff_date: date, target: str
) -> DataFrame:
    """Publish partitions ingested before `cutoff_date` to `target`, without duplicate or corrupt lines.

    Returns the file and line counts before and after compaction.
    """
    closed_df = lines.filter(col("ingest_date") < cutoff_date.isoformat())
    flagged_df = checkpoint(
        closed_df.withColumn("corrupt", ~json.is_object(col("line")))
    )
    deduped_df = flagged_df.filter("NOT corrupt").select("line", *LAYOUT).distinct()

    n_files = count_distinct("file_path")
    n_lines = F.count("*")
    input_counts = {
        "files_before": n_files,
        "lines_before": n_lines,
        "corrupt_lines": count_if("corrupt"),
    }
    with publishing_tree(
        deduped_df, target
    ) as written_df, store.transaction() as transaction:
        _quarantine(transaction, flagged_df.filter("corrupt"))
        report = _build_count_report(
            (flagged_df, input_counts),
            (written_df, {"lines_after": n_lines, "files_after": n_files}),
        )
    n_duplicates = expr("lines_before - corrupt_lines - lines_after").alias(
        "repeated_lines"
    )
    return report.select(
        *LAYOUT, *input_counts, n_duplicates, "lines_after", "files_after"
    )


def current_table(entity: Entity) -> Table:
    return Table(entity.name, partition_by=("business_day",))


def build_current_tables(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the five entity tables with the latest record for each non-deleted id.

    Tables are partitioned by business day. Returns each id with its latest `record` and `lines` count.
    """
    record = col("record")
    latest_record = max_by(
        record, struct(record["_ingestion_time"], "file_path", "line_no")
    )
    active_df = checkpoint(
        with_parsed_records(lines, ENTITIES, get_distinct_columns(ENTITIES))
        .filter("row_id IS NOT NULL")
        .groupBy("folder", "row_id")
        .agg(latest_record.alias("record"), F.count("*").alias("lines"))
        .filter(~is_true(record["_is_deleted"]))
    )

    def select_entity_rows(entity: Entity) -> DataFrame:
        return active_df.filter(col("folder") == entity.name).select(
            *from_image(record, entity), parse_day(record["date"]).alias("business_day")
        )

    with store.transaction() as transaction:
        transaction.replace_all(
            {current_table(entity): select_entity_rows(entity) for entity in ENTITIES}
        )
    return active_df


def _flag_lines_for_erasure(
    transaction: Transaction, lines: DataFrame, records: DataFrame
) -> DataFrame:
    """Store the deleted ids and add `corrupt` and `erased` flags to each line.

    The change log takes precedence. Ids with no change events fall back to their latest lake record.
    """
    record = col("record")
    parsed_df = checkpoint(
        with_parsed_records(lines, ENTITIES, ["_ingestion_time", "_is_deleted"]).select(
            *lines.columns,
            "row_id",
            "record._ingestion_time",
            is_true(record["_is_deleted"]).alias("gone"),
            record.isNull().alias("corrupt"),
        )
    )
    lake_states = parsed_df.dropna(subset="row_id").select(
        "folder", "row_id", "_ingestion_time", "gone"
    )
    log_states = parse_change_events(records, ENTITIES).select(
        col("entity").alias("folder"), "row_id", *EVENT_ORDER, "gone"
    )
    latest_states = get_latest_per_key(
        union_all([lake_states, log_states], fill_missing=True),
        ["folder", "row_id"],
        [*EVENT_ORDER, "_ingestion_time", "gone"],
    )
    erased_ids = transaction.replace(
        ERASED_IDS, latest_states.filter("gone").select("folder", "row_id")
    )

    # Exclude null ids from the join to avoid skew: they would all be shuffled to one task.
    erasure_flags = erased_ids.withColumn("erased", lit(True))
    joined_df = parsed_df.dropna(subset="row_id").join(
        erasure_flags, ["folder", "row_id"], "left"
    )
    combined_df = union_all(
        [joined_df, parsed_df.filter("row_id IS NULL")], fill_missing=True
    )
    return combined_df.select(
        *lines.columns, "corrupt", is_true(col("erased")).alias("erased")
    )


def erase_deleted(
    store: Store, lines: DataFrame, records: DataFrame, target: str
) -> DataFrame:
    """Publish the lake to `target` without the lines of deleted ids, and return the line counts."""
    n_lines = F.count("*")
    with store.transaction() as transaction:
        flagged_df = _flag_lines_for_erasure(transaction, lines, records)
    with publishing_tree(flagged_df.filter("NOT erased"), target) as written_df:
        report = _build_count_report(
            (lines, {"lines_before": n_lines}), (written_df, {"lines_after": n_lines})
        )
    n_removed = (col("lines_before") - col("lines_after")).alias("lines_removed")
    return report.select(*LAYOUT, "lines_before", n_removed, "lines_after")


def publish_replacement(
    store: Store, lines: DataFrame, records: DataFrame, cutoff_date: date, target: str
) -> DataFrame:
    """Publish the full lake to `target`, erasing deleted ids and compacting dates before `cutoff_date`.

    Returns line counts by outcome for each folder and ingest date. Nothing is published unless the
    lines read back plus the removed lines reconcile with the input count.
    """
    is_closed = is_true(col("ingest_date") < cutoff_date.isoformat())
    with store.transaction() as transaction:
        flagged_df = _flag_lines_for_erasure(transaction, lines, records)
        corrupt_df = _quarantine(
            transaction, flagged_df.filter(is_closed & col("corrupt"))
        )
    deduped_df = checkpoint(
        flagged_df.filter(~(is_closed & col("corrupt")))
        .groupBy("line", *LAYOUT, "erased")
        .count()
    )
    output_df = union_all(
        df.filter("NOT erased").select("line", *LAYOUT)
        for df in (deduped_df.filter(is_closed), flagged_df.filter(~is_closed))
    )

    n_lines, n_copies = F.count("*"), col("count")
    removed_counts = {
        "erased": F.sum(when(col("erased"), n_copies)),
        "repeated": F.sum(when(is_closed & ~col("erased"), n_copies - 1)),
    }
    with publishing_tree(output_df, target) as written_df:
        report = _build_count_report(
            (lines, {"committed": n_lines}),
            (deduped_df, removed_counts),
            (corrupt_df, {"corrupt": n_lines}),
            (written_df, {"published": n_lines}),
        )
        if mismatch := report.filter(
            "committed <> erased + repeated + corrupt + published"
        ).first():
            raise RuntimeError(
                f"The new lake's lines don't add up: {mismatch.asDict()}"
            )
    return report
