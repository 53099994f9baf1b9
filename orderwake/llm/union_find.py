"""Distributed union-find for graphs too large to fit in a single task's memory."""

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from orderwake.llm.workspace import Workspace

EDGE_SCHEMA = "node long, root long"

# A task flushes its forest and starts a new one once it reaches this many nodes.
_MAX_FOREST_NODES = 500_000


def find_connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Label each `node` in the materialized `edges` with `group`, its component's minimum node id.

    Each task runs union-find on its own partition. When tasks assign different roots to a node,
    edges between those roots form a much smaller graph for the next iteration. Edges are
    range-partitioned and sorted to colocate neighbors while spreading high-degree nodes across
    partitions.
    """
    mappings = []
    for iteration in count():
        node_has_lower_hash = xxhash64("node", lit(iteration)) < xxhash64(
            "root", lit(iteration)
        )
        partition_keys = (
            when(node_has_lower_hash, col("node")).otherwise(col("root")),
            "node",
            "root",
        )
        partitioned = edges.repartitionByRange(*partition_keys).sortWithinPartitions(
            *partition_keys
        )
        forests = workspace.store(
            partitioned.mapInArrow(_build_spanning_forests, EDGE_SCHEMA)
        )
        mappings.append(
            workspace.store(forests.groupBy("node").agg(F.min("root").alias("group")))
        )
        root_conflicts = forests.join(mappings[-1], "node").filter("root <> group")
        edges = workspace.store(
            root_conflicts.select("root", "group").distinct().toDF("node", "root")
        )
        if edges.isEmpty():
            break

    groups = mappings.pop()
    for mapping in reversed(mappings):
        groups = workspace.store(remap_groups(mapping, groups))
    return groups


def remap_groups(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap the `group` column using a node-to-group `mapping`, keeping unmatched values."""
    joined = df.join(mapping.toDF("group", "merged_into"), "group", "left")
    return joined.withColumn("group", coalesce("merged_into", "group")).select(
        df.columns
    )


def build_edge_batch(nodes: list[int], roots: list[int]) -> pa.RecordBatch:
    arrays = [pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())]
    return pa.record_batch(arrays, ["node", "root"])


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    def build_forest_batch() -> pa.RecordBatch:
        return build_edge_batch(list(parents), [find(node) for node in parents])

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            parents[max_root] = min_root
        if len(parents) >= _MAX_FOREST_NODES:
            yield build_forest_batch()
            parents.clear()
    yield build_forest_batch()
