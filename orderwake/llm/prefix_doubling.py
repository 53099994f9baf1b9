"""Byte-level substring deduplication using prefix doubling over a sparse suffix array.

One row per byte would be tens of times larger than the corpus, so only suffixes at *anchors* are
ranked. As in minimizer sampling, an anchor is picked from a sliding range of positions: the one
whose next eight bytes have the highest hash. Identical strings have anchors at identical offsets,
so no duplicates are missed.

Each suffix is initially ranked by a hash of its prefix and points to a *partner* anchor within that
prefix. Each pass pairs its rank with the partner's, sorts the pairs to assign new ranks, and copies
the partner's pointer, doubling the offset (Manber and Myers, 1993). A suffix is discarded once its
rank is unique (Dementiev et al., 2008), or finished once it is tied past the length threshold,
which confirms a duplicate. Duplicates start and end between anchors, so their boundaries are then
verified at byte level.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    nvl,
    when,
    xxhash64,
)

from orderwake.llm.batches import GOLDEN_GAMMA, TextBuffer, split_batches, to_utf8_bytes
from orderwake.llm.frames import deduplicate_texts
from orderwake.llm.repeats import (
    ARROW_SPANS,
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    slice_outside_spans,
    find_duplicate_spans,
)
from orderwake.llm.workspace import Workspace
from orderwake.operators.frames import union_all

MIN_WIDTH = 16

_HASHED_BYTES = 8
_BLOCK_SIZE = 1 << 15
_MAX_PASSES = 8

_RESULT_SCHEMA = (
    f"struct<n_bytes: long, n_removed: long, spans: {SPANS_TYPE},"
    " kept_bytes: binary, kept_text: string>"
)
_ARROW_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": ARROW_SPANS,
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)


@dataclass(frozen=True)
class _SamplingConfig:
    """Sizes chosen so that a window contains its anchor's whole ranked prefix after one pass."""

    width: int

    @property
    def stretch(self) -> int:
        """Number of leading positions in a window from which its anchor is selected."""
        return max(1, 3 * (self.width - MIN_WIDTH) // 10)

    @property
    def seed(self) -> int:
        """Length in bytes of the prefix hashed for a suffix's initial rank."""
        return (self.width - self.stretch + 1 + _HASHED_BYTES) // 2

    @property
    def last_stretch(self) -> int:
        """Offset of the last sampling range whose anchor is determined by the seed prefix."""
        return self.seed - self.stretch - _HASHED_BYTES + 1


def remove_repeated_bytes(documents: DataFrame, width: int = 400) -> DataFrame:
    """Remove from each `text` all substrings of `width` bytes that occur more than once.

    Texts are compared as UTF-8, and matches never cross document boundaries. All occurrences are
    removed, including overlapping ones and those within a single document. Adds `n_bytes`,
    `n_removed`, the maximal removed `spans` (zero-based, end-exclusive), the remaining
    `kept_bytes`, and `kept_text`, which also omits any character that was partially removed.

    All rows are returned. Null text is treated as empty, and texts shorter than `width` are
    unchanged. Duplicate rows match each other. Other columns are not read, and existing columns
    with the added names are overwritten. Task memory grows only with the longest text.
    """
    if width < MIN_WIDTH:
        raise ValueError(f"Repeats must be at least {MIN_WIDTH} bytes long")
    sampling = _SamplingConfig(width)
    meets_width = col("end") - col("start") >= width

    with Workspace(documents.sparkSession, "prefix_doubling") as work:
        texts = deduplicate_texts(work, documents)
        passes = [
            _double_prefixes(work, _find_tied_suffixes(work, texts, sampling), [])
        ]
        while not (active := passes[-1].filter(~meets_width)).isEmpty():
            finished = [tied.filter(meets_width) for tied in passes]
            passes.append(
                _double_prefixes(work, active.drop("first", "last"), finished)
            )

        confirmed = _merge_spans(
            union_all(_select_spans(tied.filter(meets_width)) for tied in passes)
        )
        confirmed = work.store(confirmed)
        boundary_windows = _find_boundary_windows(work, passes[0], confirmed, width)
        boundary_spans = find_duplicate_spans(
            work, texts, boundary_windows, width, sampling.stretch, _byte_layout
        )

        # Merge first: a span may start at every byte, and a text's collected spans cannot spill.
        spans = _merge_spans(confirmed.union(boundary_spans))
        return remove_spans(
            work,
            documents,
            texts,
            spans,
            partial(_remove_spans, width=width),
            _RESULT_SCHEMA,
        )


def _find_tied_suffixes(
    work: Workspace, texts: DataFrame, sampling: _SamplingConfig
) -> DataFrame:
    """Return the sampled suffixes whose initial `rank`, covering bytes `start:end`, is not unique.

    Each row includes the position of its `partner` and the `first` and `last` window it anchors.
    """
    suffixes = work.store(
        texts.select("text_no", "text")
        .mapInArrow(
            partial(_sample_suffixes, sampling=sampling),
            "text_no long, start long, before long, after long, hop long, seed binary",
        )
        .withColumn("rank", xxhash64("seed"))
        .drop("seed")
    )
    tied_ranks = work.store(
        suffixes.groupBy("rank").count().filter("count > 1").select("rank")
    )
    start = col("start")
    tied = work.store(
        suffixes.join(tied_ranks, "rank", "left_semi").select(
            "text_no",
            "start",
            "rank",
            (start + sampling.seed).alias("end"),
            (start + col("hop")).alias("partner"),
            (start - col("before")).alias("first"),
            (start + col("after")).alias("last"),
        )
    )
    work.release(suffixes, tied_ranks)
    return tied


def _double_prefixes(
    work: Workspace, active: DataFrame, finished: list[DataFrame]
) -> DataFrame:
    """Extend each `active` suffix's prefix with its partner's and return those still tied.

    A suffix whose partner was discarded as unique is also unique. Rank pairs are aggregated before
    sorting, so a passage shared by millions of documents is sorted only once.
    """
    partners = union_all(
        suffixes.selectExpr(
            "text_no", "start AS at", "rank AS second", "end", "partner"
        )
        for suffixes in (active, *finished)
    )
    keyed_by_partner = active.drop("end").withColumnRenamed("partner", "at")
    pairs = work.store(keyed_by_partner.join(partners, ["text_no", "at"]).drop("at"))

    # Finished suffixes keep their ranks, so each pass uses disjoint values to avoid collisions.
    new_rank = monotonically_increasing_id() * _MAX_PASSES + len(finished)
    ties = pairs.groupBy("rank", "second").count().filter("count > 1").drop("count")
    ranks = work.store(ties.orderBy("rank", "second").withColumn("new_rank", new_rank))
    reranked = pairs.join(ranks, ["rank", "second"]).drop("rank", "second")
    tied = work.store(reranked.withColumnRenamed("new_rank", "rank"))
    work.release(pairs, ranks)
    return tied


def _select_spans(df: DataFrame) -> DataFrame:
    return df.select("text_no", "start", "end")


def _merge_spans(spans: DataFrame) -> DataFrame:
    text_window = Window.partitionBy("text_no").orderBy("start")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", when(col("start") > nvl(prev_max_end, lit(-1)), 1)
    )
    islands = flagged.withColumn("island", count("opens").over(text_window))
    return _select_spans(
        islands.groupBy("text_no", "island").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
    )


def _find_boundary_windows(
    work: Workspace, tied: DataFrame, confirmed: DataFrame, width: int
) -> DataFrame:
    """Return window runs extending beyond the `confirmed` spans, plus all runs of the same rank."""
    runs = tied.filter("first <= last").selectExpr(
        "text_no", "start AS anchor", "first", "last", "rank AS group"
    )
    combined = runs.unionByName(
        confirmed.withColumnRenamed("start", "first"), allowMissingColumns=True
    )
    max_end = F.max("end").over(Window.partitionBy("text_no").orderBy("first"))
    uncovered = combined.withColumn("reached", nvl(max_end, lit(0))).filter(
        col("last") + width > col("reached")
    )
    return runs.join(
        work.store(uncovered.select("group").distinct()), "group", "left_semi"
    )


def _select_anchors(
    texts: TextBuffer, range_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max-hash positions of sliding ranges, and where each one's first range starts."""
    eight_bytes = texts.eight_bytes()
    offsets = np.arange(_BLOCK_SIZE + range_size, dtype=np.uint64)
    anchors, first_windows, prev_anchor = [], [], -1
    for block_start in range(0, len(eight_bytes) - range_size + 1, _BLOCK_SIZE):
        maxima = (
            eight_bytes[block_start : block_start + _BLOCK_SIZE + range_size - 1]
            * GOLDEN_GAMMA
        )
        maxima &= 0xFFFFFFFF00000000
        maxima |= offsets[: len(maxima)]
        n_covered = 1
        while n_covered < range_size:
            shift = min(n_covered, range_size - n_covered)
            maxima = np.maximum(maxima[:-shift], maxima[shift:])
            n_covered += shift
        argmax = (maxima & 0xFFFFFFFF).view(np.int64)
        changed = np.flatnonzero(
            np.append(block_start + argmax[0] != prev_anchor, maxima[1:] != maxima[:-1])
        )
        anchors.append(block_start + argmax[changed])
        first_windows.append(block_start + changed)
        prev_anchor = block_start + argmax[-1]
    return np.concatenate(anchors), np.concatenate(first_windows)


def _sample_suffixes(
    batches: Iterable[pa.RecordBatch], sampling: _SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield anchors with their seed prefixes. Other positions are anchor-relative to save space."""
    for batch in split_batches(batches):
        texts = TextBuffer(to_utf8_bytes(batch["text"]))
        if len(texts.raw) < sampling.width:
            continue
        anchors, first_windows = _select_anchors(texts, sampling.stretch)
        last_windows = np.append(first_windows[1:] - 1, anchors[-1])
        anchor_to_text = np.searchsorted(texts.starts, anchors, "right") - 1
        in_bounds = np.flatnonzero(
            anchors + sampling.seed <= texts.ends[anchor_to_text]
        )

        # Periodic text has an anchor in every period, so copy seeds in blocks to bound memory.
        for indices in np.split(
            in_bounds, range(_BLOCK_SIZE, len(in_bounds), _BLOCK_SIZE)
        ):
            anchor = anchors[indices]
            text_idx = anchor_to_text[indices]
            partner = anchors[
                np.searchsorted(first_windows, anchor + sampling.last_stretch, "right")
                - 1
            ]
            yield pa.record_batch(
                {
                    "text_no": batch["text_no"].take(text_idx),
                    "start": anchor - texts.starts[text_idx],
                    "before": anchor
                    - np.maximum(first_windows[indices], texts.starts[text_idx]),
                    "after": np.minimum(
                        last_windows[indices], texts.ends[text_idx] - sampling.width
                    )
                    - anchor,
                    "hop": partner - anchor,
                    "seed": _extract_substrings(texts, anchor, sampling.seed),
                }
            )


def _extract_substrings(texts: TextBuffer, starts: np.ndarray, size: int) -> pa.Array:
    substrings = np.lib.stride_tricks.sliding_window_view(texts.data, size)[starts]
    buffers = [None, pa.py_buffer(substrings.tobytes())]
    return pa.Array.from_buffers(pa.binary(size), len(starts), buffers).cast(
        pa.binary()
    )


def _byte_layout(contents: list[bytes]) -> tuple[bytes, Callable]:
    texts = TextBuffer(contents)
    return texts.raw, lambda text_idx, offset: texts.starts[text_idx] + offset


def _remove_spans(
    texts: pa.Array, copied: pa.Array, spans: pa.Array, width: int
) -> pa.Array:
    contents = to_utf8_bytes(texts)
    merged_spans = merge_spans(map(len, contents), copied, spans, width)
    results = []
    for content, removed in zip(contents, merged_spans):
        segments = slice_outside_spans(content, removed)
        kept_bytes = b"".join(segments)
        text = "".join(segment.decode(errors="ignore") for segment in segments)
        results.append(
            (len(content), len(content) - len(kept_bytes), removed, kept_bytes, text)
        )
    return pa.array(results, _ARROW_RESULT_TYPE)
