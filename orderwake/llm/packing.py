"""Packing document chunks into training sequences with hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed using best-fit
decreasing (Ding et al., 2024). Nearly full bins are final. The rest are repacked as single items at
successive levels with progressively fewer groups. Packing uses only IDs and lengths; the tokens
are shuffled once, when they are joined with the final layout.
"""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from orderwake.llm.frames import unique_column_name, with_lookup_fields
from orderwake.llm.workspace import Workspace


def pack(
    chunks: DataFrame, capacity: int, full_share: float = 0.99, group_size: int = 32_768
) -> DataFrame:
    """Pack rows by `length` into sequences of size `capacity`, adding `sequence_id` and `offset`.

    Chunks in a sequence are contiguous from offset 0. A bin is final once its fill ratio reaches
    `full_share`, and each task packs about `group_size` items at a time. Levels are added until
    all open bins fit in one group, or until a level closes or merges fewer than 10% of its items.

    All rows are returned, and duplicate rows are packed separately. Rows with a null, negative or
    over-capacity length get nulls. Ties in length are broken by read order. Existing columns with
    the added names are overwritten.
    """
    id_col = unique_column_name(chunks, "_item")
    with Workspace(chunks.sparkSession, "packing") as work:
        indexed = work.store(
            chunks.withColumn(id_col, monotonically_increasing_id()), keep=True
        )
        items = indexed.select(col(id_col).alias("item"), col("length").cast("long"))
        items = items.filter(col("length").between(0, capacity))

        levels, n_items = [], items.count()
        while True:
            # Use a power of two so each group is a union of whole groups from the previous level.
            n_groups = 1 << (max(n_items - 1, 0) // group_size).bit_length()
            levels.append(work.store(_pack_in_groups(items, n_groups, capacity)))
            is_open_bin = (col("item") == col("bin")) & (
                col("fill") < full_share * capacity
            )
            items = (
                levels[-1]
                .filter(is_open_bin)
                .select("item", col("fill").alias("length"))
            )
            if n_groups == 1 or (n_open := items.count()) > 0.9 * n_items:
                break
            n_items = n_open

        layout = levels.pop().drop("fill")
        for level in reversed(levels):
            layout = level.join(
                layout.toDF("bin", "outer", "shift"), "bin", "left"
            ).select(
                "item",
                coalesce("outer", "bin").alias("bin"),
                (col("offset") + nvl("shift", lit(0))).alias("offset"),
            )
        layout = work.store(layout.toDF("item", "sequence_id", "offset"), keep=True)
    return with_lookup_fields(indexed, col(id_col), layout, lambda fields: fields).drop(
        id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its ordered token `ids`, total `length` and `pieces`.

    Each piece keeps its `offset`, `doc_id`, `piece` and `length` for building an attention mask.
    """
    members = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(members.alias("members"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            "length",
            transform("members", lambda member: member.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _pack_in_groups(items: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    def pack_group(group: pa.Table) -> pa.Table:
        return pack_best_fit(
            group["item"].to_numpy(), group["length"].to_numpy(), capacity
        )

    assigned = items.withColumn(
        "group", pmod(xxhash64("item"), lit(n_groups)).cast("int")
    )
    return (
        assigned.repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "item long, bin long, offset long, fill long")
    )


def pack_best_fit(items: np.ndarray, lengths: np.ndarray, capacity: int) -> pa.Table:
    """Pack items using best-fit decreasing: longest first, each into the fullest bin it fits.

    Returns each `item` with its `bin` (the ID of the bin's first item), its `offset` in that bin,
    and the bin's final `fill`.
    """
    order = np.lexsort((items, -lengths))
    bins_by_space: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item, length in zip(items[order].tolist(), lengths[order].tolist()):
        idx = bisect_left(bins_by_space, (length,))
        remaining, bin_id = (
            bins_by_space.pop(idx) if idx < len(bins_by_space) else (capacity, item)
        )
        insort(bins_by_space, (remaining - length, bin_id))
        bins.append(bin_id)
        offsets.append(capacity - remaining)
    fills = {bin_id: capacity - remaining for remaining, bin_id in bins_by_space}
    return pa.table(
        {
            "item": items[order],
            "bin": bins,
            "offset": offsets,
            "fill": [fills[b] for b in bins],
        }
    )
