"""Final stages shared by both substring deduplicators: candidate verification and span removal.

A *window* is a fixed number of consecutive units (bytes or words). A deduplicator assigns each
window an *anchor*, a position inside it that depends only on its content, and a `group` key shared
by identical windows. Adjacent windows usually share an anchor, so they are stored as one *run*:
the windows of text `text_no` with start positions from `first` to `last`, inclusive.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    sort_array,
    struct,
)

from orderwake.llm.batches import (
    concat_ranges,
    mix64,
    split_batches,
    make_text_udf,
    to_utf8_bytes,
)
from orderwake.llm.frames import text_digest, text_or_empty, with_lookup_fields
from orderwake.llm.workspace import Workspace
from orderwake.operators.frames import union_all

RUN_SCHEMA = "text_no long, anchor long, first long, last long, group long"
SPANS_TYPE = "array<struct<start: long, end: long>>"
ARROW_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# Maximum runs collected into one row. The runs of a very long text span multiple rows.
_RUNS_PER_ROW = 1 << 19

Span = tuple[int, int]

# Maps a batch of texts to the bytes to compare and a function from (text, unit) to byte offset.
Layout = Callable[
    [list[bytes]], tuple[bytes, Callable[[np.ndarray, np.ndarray], np.ndarray]]
]


def find_duplicate_spans(
    workspace: Workspace,
    texts: DataFrame,
    runs: DataFrame,
    width: int,
    max_run_length: int,
    layout: Layout,
) -> DataFrame:
    """Return the spans (`text_no`, `start`, `end`) covered by windows duplicated within `runs`.

    Whole runs are first compared by 128-bit content digests, which resolves the interior of a
    duplicate span. Where a group's runs differ, one run per variant is split and compared again,
    down to single windows. Only span boundaries therefore need fine-grained comparison, and
    groups of any size are only counted, never compared pairwise.
    """
    spans = []
    for step in sorted({max_run_length, isqrt(max_run_length), 1}, reverse=True):
        runs_by_text = runs.groupBy("text_no", floor(col("first") / _RUNS_PER_ROW)).agg(
            collect_list(struct("anchor", "first", "last", "group")).alias("runs")
        )
        hashed_runs = workspace.store(
            runs_by_text.join(texts.select("text_no", "text"), "text_no").mapInArrow(
                partial(_split_and_hash_runs, width=width, step=step, layout=layout),
                f"{RUN_SCHEMA}, high long, low long",
            )
        )
        variants = hashed_runs.groupBy("high", "low", "group").agg(
            count("*").alias("copies"),
            *[
                F.first(name).alias(name)
                for name in ("text_no", "anchor", "first", "last")
            ],
        )
        if step > 1:
            variants = workspace.store(variants)
            groups = variants.groupBy("group").agg(
                ((count("*") > 1) & (F.min("copies") == 1)).alias("undecided")
            )
            runs = variants.join(
                workspace.store(groups.filter("undecided")), "group", "left_semi"
            )
        duplicate_digests = workspace.store(
            variants.filter("copies > 1").select("high", "low")
        )
        duplicate_runs = hashed_runs.join(
            duplicate_digests, ["high", "low"], "left_semi"
        )
        spans.append(runs_to_spans(duplicate_runs, width))
    return union_all(spans)


def runs_to_spans(runs: DataFrame, width: int) -> DataFrame:
    return runs.select(
        "text_no", col("first").alias("start"), (col("last") + width).alias("end")
    )


def _split_and_hash_runs(
    batches: Iterable[pa.RecordBatch], width: int, step: int, layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Split runs into anchor-aligned buckets of `step` windows, so identical windows stay together.

    Each sub-run is hashed, and its new group key includes the text shared by its bucket's windows.
    """
    for batch in split_batches(batches):
        content, get_offset = layout(to_utf8_bytes(batch["text"]))
        anchor, first, last, group = (
            f.to_numpy() for f in batch["runs"].flatten().flatten()
        )
        text_idx = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
        )

        min_bucket = (anchor - last) // step
        n_buckets = (anchor - first) // step - min_bucket + 1
        bucket = np.repeat(min_bucket, n_buckets) + concat_ranges(n_buckets)
        text_idx, anchor, first, last, group = (
            np.repeat(column, n_buckets)
            for column in (text_idx, anchor, first, last, group)
        )
        bucket_last = anchor - bucket * step
        bucket_first = bucket_last - step + 1
        first, last = np.maximum(first, bucket_first), np.minimum(last, bucket_last)

        run_digests = _compute_digests(
            content, get_offset(text_idx, first), get_offset(text_idx, last + width)
        )
        overlap_digests = (
            _compute_digests(
                content,
                get_offset(text_idx, bucket_last),
                get_offset(text_idx, bucket_first + width),
            )
            if step > 1
            else run_digests
        )
        yield pa.record_batch(
            {
                "text_no": batch["text_no"].take(text_idx),
                "anchor": anchor,
                "first": first,
                "last": last,
                "group": mix64((group + bucket).view(np.uint64)).view(np.int64)
                ^ overlap_digests[:, 0],
                "high": run_digests[:, 0],
                "low": run_digests[:, 1],
            }
        )


def _compute_digests(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    hash_fn = xxhash.xxh3_128_digest
    digests = [
        hash_fn(content[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def remove_spans(
    workspace: Workspace,
    documents: DataFrame,
    texts: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.Array, pa.Array, pa.Array], pa.Array],
    result_type: str,
) -> DataFrame:
    """Add the fields returned by `remove_fn(text, has_duplicates, spans)` to each document."""
    spans_by_text = spans.groupBy("text_no").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    duplicates = (
        texts.join(spans_by_text, "text_no", "left")
        .select("digest", (col("copies") > 1).alias("copied"), "spans")
        .filter("copied OR spans IS NOT NULL")
    )

    def build_result(lookup_row: Column) -> Column:
        text_spans = coalesce(lookup_row["spans"], array().cast(SPANS_TYPE))
        return make_text_udf(remove_fn, result_type)(
            text_or_empty(), lookup_row["copied"], text_spans
        )

    return with_lookup_fields(
        documents, text_digest(), workspace.store(duplicates, keep=True), build_result
    )


def merge_spans(
    text_lengths: Iterable[int], copied: pa.Array, spans: pa.Array, width: int
) -> Iterator[list[Span]]:
    """Merge each text's sorted `spans` if they overlap or touch. Duplicate texts get one full span."""
    span_iter = zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    for length, is_duplicate, n_spans in zip(
        text_lengths, copied.to_pylist(), spans.value_lengths().to_pylist()
    ):
        merged = [(0, length)] if is_duplicate and length >= width else []
        for _, (start, end) in zip(range(n_spans), span_iter):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        yield merged


def slice_outside_spans(content: bytes, spans: Iterable[Span]) -> list[bytes]:
    """Return the slices of `content` before, between and after the sorted byte `spans`."""
    bounds = [0, *(offset for span in spans for offset in span), len(content)]
    return [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
