"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification, and union-find.

Texts whose signatures match in a band share an LSH *bucket* and are candidates. Candidate pairs
are never materialized. Instead, candidates are partitioned into blocks of bounded size, and a task
merges the similar texts within a *tile* of one or two blocks. There are two passes:

1. Each text is assigned to a block by its *pivot*, the lowest-numbered text it shares a bucket
   with. The pivot is replicated to all of its blocks, so a group of duplicates of any size is
   merged in linear work.
2. If a bucket still contains several groups, the blocks with its *residual* texts (those outside
   its lowest group) are compared with the bucket's other blocks. Every candidate pair is therefore
   either verified or already transitively connected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    nvl,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderwake.llm.batches import split_batches, make_text_udf, to_utf8_bytes
from orderwake.llm.frames import (
    deduplicate_texts,
    text_digest,
    filter_preserving_schema,
    with_struct_fields,
    with_lookup_fields,
)
from orderwake.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from orderwake.llm.union_find import (
    EDGE_SCHEMA,
    find_connected_components,
    build_edge_batch,
    remap_groups,
)
from orderwake.llm.workspace import Workspace

# Per-row overhead added to each text's size, which bounds the number of texts in a block.
_ROW_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: texts match if their shingles' Jaccard similarity is at least `percent`.

    With the default bands, the false negative rate is 1 in 190,000 at exactly 80% similarity and
    1 in 170 million at 85%. `block_bytes` bounds the work per task without affecting the results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    block_bytes: int = 1 << 20


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of near duplicates.

    Adds `n_shingles`, `component_id` (the group's lowest `doc_id`), `kept` (true for that document)
    and `group_no`, which identifies a group even if IDs repeat but is not stable across runs.

    All rows are returned. Texts that are null or have no words never match and are kept. A null ID
    is the lowest only in a group with no other IDs. Duplicate rows get the same result. Existing
    columns with the added names are overwritten. Task memory grows only with the longest text.
    """
    with Workspace(documents.sparkSession, "near_duplicates") as work:
        texts = deduplicate_texts(work, documents, F.min("doc_id").alias("lowest_id"))
        sketch_udf = make_text_udf(
            partial(_compute_sketches, similarity=similarity),
            "struct<n_shingles: long, buckets: array<long>>",
        )
        weighted = texts.withColumn(
            "weight", octet_length("text").cast("long") + _ROW_BYTES
        )
        sketches = work.store(
            with_struct_fields(weighted, sketch_udf("text")).drop("text")
        )

        members = _find_shared_buckets(work, sketches)
        pivots = members.groupBy("text_no", "weight").agg(F.min("pivot").alias("home"))
        blocks = _assign_blocks(work, pivots, similarity)

        # The candidate set grows with the corpus, so always use a single sort-merge join.
        filtered = texts.select("text_no", "text").join(
            blocks.hint("merge"), "text_no", "left_semi"
        )
        candidates = work.store(filtered)
        work.release(texts)
        initial_groups = _merge_groups(
            work, _build_pivot_tiles(blocks), candidates, similarity
        )

        assignments = remap_groups(
            blocks.withColumn("group", col("text_no")), initial_groups
        )
        residual_tiles = _build_residual_tiles(work, members, assignments, similarity)
        merged_groups = _merge_groups(work, residual_tiles, candidates, similarity)

        grouped = sketches.selectExpr(
            "digest", "n_shingles", "lowest_id", "text_no AS group"
        )
        grouped = work.store(
            remap_groups(remap_groups(grouped, initial_groups), merged_groups)
        )
        component_ids = work.store(
            grouped.groupBy("group").agg(F.min("lowest_id").alias("name"))
        )
        lookup = grouped.join(component_ids, "group").select(
            "digest", "n_shingles", "group", "name"
        )
        return with_lookup_fields(
            documents, text_digest(), work.store(lookup, keep=True), _membership_struct
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` per near-duplicate group, breaking ties arbitrarily."""

    def select_representatives(df: DataFrame) -> DataFrame:
        grouped = group_near_duplicates(df, similarity)
        return (
            grouped.filter("kept")
            .select("doc_id", "group_no", "_row")
            .dropDuplicates(["doc_id", "group_no"])
        )

    return filter_preserving_schema(
        documents, ["doc_id", "text"], select_representatives
    )


def _membership_struct(found: Column) -> Column:
    component_id = when(found["n_shingles"] > 0, found["name"]).otherwise(col("doc_id"))
    return struct(
        found["n_shingles"].alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        found["group"].alias("group_no"),
    )


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingle_sets = build_shingle_sets(to_utf8_bytes(texts), similarity.shingle_words)
    keys = compute_band_keys(
        compute_signatures(shingle_sets, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    offsets = np.arange(0, keys.size + 1, similarity.bands, dtype=np.int32)
    return pa.StructArray.from_arrays(
        [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.ListArray.from_arrays(offsets, keys.ravel()),
        ],
        ["n_shingles", "buckets"],
    )


def _find_shared_buckets(work: Workspace, sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-text bucket, with its lowest `text_no` as `pivot`."""
    members = sketches.filter("n_shingles > 0").select(
        "text_no", "weight", explode("buckets").alias("bucket")
    )
    sizes = members.groupBy("bucket").agg(
        F.min("text_no").alias("pivot"), count("*").alias("n")
    )
    return work.store(
        members.join(work.store(sizes.filter("n > 1").drop("n")), "bucket")
    )


def _assign_blocks(
    work: Workspace, df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each text a `block` by its `home` key, salting keys that exceed `block_bytes`."""
    df = work.store(df)
    n_blocks = ceil(F.sum("weight") / similarity.block_bytes).alias("blocks")
    block_counts = work.store(df.groupBy("home").agg(n_blocks).filter("blocks > 1"))
    salt = pmod(xxhash64("text_no"), nvl("blocks", lit(1)))
    block_id = xxhash64("home", salt).alias("block")
    return work.store(
        df.join(block_counts, "home", "left").select(*df.columns, block_id)
    )


def _build_pivot_tiles(blocks: DataFrame) -> DataFrame:
    members = blocks.select("block", explode(array("text_no", "home")).alias("seated"))
    return members.distinct().selectExpr(
        "block AS tile", "seated AS text_no", "seated AS group"
    )


def _build_residual_tiles(
    work: Workspace,
    members: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles covering all cross-group candidate pairs that have not been compared yet.

    A bucket's residual texts are those outside its lowest group. They get separate blocks so that
    the many blocks of a large group do not have to be compared with each other.
    """
    members = work.store(
        members.select("bucket", "text_no").join(assignments, "text_no")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("group").alias("lead"),
        F.min("home").alias("lowest_home"),
        expr("min(group) < max(group) AND min(block) < max(block)").alias("open"),
    )
    members = work.store(members.join(work.store(buckets.filter("open")), "bucket"))

    blocking_key = xxhash64(F.min("lowest_home"), col("group") == F.min("lead")).alias(
        "home"
    )
    blocks = _assign_blocks(
        work,
        members.groupBy("text_no", "weight", "group").agg(blocking_key),
        similarity,
    )
    bucket_blocks = work.store(
        members.select("bucket", "text_no", "lead")
        .join(blocks, "text_no")
        .groupBy("bucket", "block")
        .agg(bool_or(col("group") != col("lead")).alias("has_strays"))
    )
    residual_blocks = bucket_blocks.filter("has_strays").selectExpr(
        "bucket", "block AS visitor"
    )
    block_pair = sort_array(array_distinct(array("block", "visitor"))).alias("both")
    pairs = bucket_blocks.join(residual_blocks, "bucket").select(block_pair).distinct()
    tile_blocks = pairs.select(
        xxhash64("both").alias("tile"), explode("both").alias("block")
    )
    return tile_blocks.join(blocks, "block").select("tile", "text_no", "group")


def _merge_groups(
    work: Workspace, tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify matches within `tiles` and map each merged group to its final group."""
    tile_texts = tiles.join(texts, "text_no").select("tile", "group", "text")
    # Range partitioning avoids skew; hashing would sometimes send several full tiles to one task.
    ordered = tile_texts.repartitionByRange("tile").sortWithinPartitions("tile")
    return find_connected_components(
        work,
        work.store(
            ordered.mapInArrow(partial(_find_tile_links, rule=rule), EDGE_SCHEMA)
        ),
    )


def _find_tile_links(
    batches: Iterable[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(
                to_utf8_bytes(batch["text"]), rule.shingle_words
            )
            yield from zip(
                batch["tile"].to_pylist(), batch["group"].to_pylist(), shingle_sets
            )

    nodes, roots = [], []
    for _, tile_rows in groupby(iter_rows(), itemgetter(0)):
        _, groups, shingle_sets = zip(*tile_rows)
        old_groups = np.array(groups)
        new_groups = merge_similar_groups(shingle_sets, old_groups, rule.percent)
        nodes += old_groups[old_groups != new_groups].tolist()
        roots += new_groups[old_groups != new_groups].tolist()
        if len(nodes) >= 10_000:
            yield build_edge_batch(nodes, roots)
            nodes, roots = [], []
    yield build_edge_batch(nodes, roots)


def merge_similar_groups(
    sets: tuple[np.ndarray, ...], groups: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge `groups` that contain similar sets and return each set's lowest merged group ID.

    Intersections are counted using bitsets with one bit per element that occurs in multiple sets.
    Sets that are already in the same group are not compared.
    """
    groups = groups.copy()
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    bit_idx = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    bitsets = np.zeros((len(sets), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    word_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared] * bitsets.shape[1] + (
        bit_idx >> 6
    )
    np.add.at(bitsets.reshape(-1), word_idx, 1 << (bit_idx & 63).view(np.uint64))

    for i in range(len(sets) - 1):
        candidates = i + np.flatnonzero(groups[i:] != groups[i])
        if not len(candidates):
            break
        nonzero = np.flatnonzero(bitsets[i])
        overlap = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero)] & bitsets[i, nonzero]
        ).sum(1, np.int64)
        matches = candidates[
            100 * overlap >= min_percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            groups_to_merge = groups[np.append(matches, i)]
            groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    return groups
