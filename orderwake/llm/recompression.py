"""Word-level substring deduplication using recompression (Jeż, 2015).

Recompression rewrites a text level by level: each run of one symbol, and each pair of a "left" and
a "right" symbol, becomes a new symbol. A merge depends only on the two adjacent symbols, so
identical passages produce identical symbols except near their boundaries. A window's anchor is its
longest symbol that is fully determined by the window's content. If that symbol is unique in the
corpus, so is the window; Spark counts the symbols and verifies the remaining windows.

A symbol is identified by a hash of its children's hashes, one bit of which selects its side. Tasks
thus agree on every level without a shared dictionary, and only anchors are shuffled, not words.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderwake.llm.batches import (
    GOLDEN_GAMMA,
    TextBuffer,
    WordSpans,
    mix64,
    split_batches,
    to_utf8_bytes,
)
from orderwake.llm.frames import deduplicate_texts
from orderwake.llm.repeats import (
    ARROW_SPANS,
    RUN_SCHEMA,
    SPANS_TYPE,
    runs_to_spans,
    remove_spans,
    merge_spans,
    slice_outside_spans,
    find_duplicate_spans,
)
from orderwake.llm.workspace import Workspace

_RESULT_SCHEMA = (
    f"struct<n_words: long, n_removed: long, spans: {SPANS_TYPE}, kept_text: string>"
)
_ARROW_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": ARROW_SPANS,
        "kept_text": pa.string(),
    }
)


def remove_repeated_words(documents: DataFrame, width: int = 35) -> DataFrame:
    """Remove from each `text` all words covered by a `width`-word window that occurs elsewhere.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document. Adds `n_words`, `n_removed`, the maximal removed `spans` (0-based word
    offsets, end exclusive) and `kept_text`, which preserves the remaining words' whitespace.

    All rows are preserved. Null text is treated as empty, and texts shorter than a window are left
    unchanged. Duplicate rows count as repeats. Other columns are not read, and output columns
    overwrite existing columns of the same name. Task memory scales only with the longest text.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    with Workspace(documents.sparkSession, "recompression") as workspace:
        texts = deduplicate_texts(workspace, documents)
        runs = workspace.store(
            texts.select("text_no", "text").mapInArrow(
                partial(_generate_anchored_runs, width=width),
                f"{RUN_SCHEMA}, counts boolean",
            )
        )
        symbol_counts = runs.filter("counts").groupBy("group").count()
        duplicate_groups = workspace.store(
            symbol_counts.filter("count > 1").select("group")
        )
        candidates = workspace.store(runs.join(duplicate_groups, "group", "left_semi"))
        same_word_spans = workspace.store(
            runs_to_spans(runs.filter("group IS NULL"), width)
        )
        workspace.release(runs, duplicate_groups)
        spans = find_duplicate_spans(
            workspace, texts, candidates, width, width, _build_word_layout
        ).union(same_word_spans)
        return remove_spans(
            workspace,
            documents,
            texts,
            spans,
            partial(_remove_word_spans, width=width),
            _RESULT_SCHEMA,
        )


class SymbolSpans(NamedTuple):
    """Symbols with hash `name` that cover words `start:end` and depend only on words `low:high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(word_hashes: np.ndarray, width: int) -> SymbolSpans:
    """Return the run and pair symbols from all levels that depend on at most `width` words."""
    hashes, levels = word_hashes, []
    bounds = low = high = np.arange(len(word_hashes) + 1)
    while True:
        is_left = hashes >= 1 << 63
        keep_mask = np.ones(len(bounds), bool)
        keep_mask[1:-1] = (hashes[:-1] != hashes[1:]) & (is_left[:-1] <= is_left[1:])
        kept_idx = np.flatnonzero(keep_mask)

        # A run inherits its symbol's side, so a merged symbol is a left run, a right run, or one
        # of each. The sum of its children's hashes is therefore enough to identify it.
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))[kept_idx]
        hashes = mix64(np.diff(prefix_sums) + GOLDEN_GAMMA)

        # A retained boundary now depends on the context of the symbols on both sides of it.
        bounds = bounds[kept_idx]
        low = np.append(-width, low)[kept_idx]
        high = np.append(high, len(word_hashes) + width)[kept_idx + 1]

        fits_window = high[1:] - low[:-1] <= width
        new_idx = np.flatnonzero(fits_window & (np.diff(kept_idx) > 1))
        levels.append(
            (
                hashes[new_idx],
                bounds[new_idx],
                bounds[new_idx + 1],
                low[new_idx],
                high[new_idx + 1],
            )
        )
        if not fits_window.any():
            return SymbolSpans(*map(np.concatenate, zip(*levels)))


def _find_longest_symbols(symbols: SymbolSpans, n_words: int, width: int) -> np.ndarray:
    """Return the index of the longest symbol fully determined by each window, or -1 if none."""
    size = np.minimum(symbols.end - symbols.start, 0x7FFF)
    priority = size << 48 | (symbols.name & 0xFFFF).view(np.int64) << 32
    priority |= np.arange(1, len(size) + 1)

    # Cover each symbol's windows with two power-of-two ranges, as in a sparse table.
    first = np.maximum(symbols.high - width, 0)
    stop = symbols.low + 1
    log2_length = np.frexp(stop - first)[1] - 1
    max_priority = np.zeros(n_words, np.int64)
    for exponent in reversed(range(width.bit_length())):
        length = 1 << exponent
        symbol_idx = np.flatnonzero(log2_length == exponent)
        max_priority[length:] = np.maximum(
            max_priority[length:], max_priority[:-length]
        )
        np.maximum.at(max_priority, first[symbol_idx], priority[symbol_idx])
        np.maximum.at(max_priority, stop[symbol_idx] - length, priority[symbol_idx])
    return (max_priority & 0xFFFFFFFF) - 1


def _generate_anchored_runs(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor. `counts` is true for only one run per anchor.

    A window that determines no symbol is anchored at the last consecutive repeat of its first word.
    Same-word sequences longer than a window duplicate themselves and get a run with a null group.
    """
    for batch in split_batches(batches):
        words = WordSpans(TextBuffer(to_utf8_bytes(batch["text"])))
        hashes, bounds = words.hashes(), words.bounds
        if len(hashes) < width:
            continue
        symbols = recompress(hashes, width)

        is_boundary = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
        is_boundary[bounds] = True
        same_word_bounds = np.flatnonzero(is_boundary)
        anchor_ids = _find_longest_symbols(symbols, len(hashes), width)
        unanchored_idx = np.flatnonzero(anchor_ids < 0)
        anchor_ids[unanchored_idx] = (
            len(symbols.name)
            + np.searchsorted(same_word_bounds, unanchored_idx, "right")
            - 1
        )

        run_bounds = np.flatnonzero(np.diff(anchor_ids, prepend=-1, append=-1))
        anchor_ids = anchor_ids[run_bounds[:-1]]
        anchor = np.append(symbols.start, same_word_bounds[1:] - 1)[anchor_ids]
        group = np.append(symbols.name, hashes[same_word_bounds[:-1]])[anchor_ids].view(
            np.int64
        )
        text_idx = np.searchsorted(bounds, anchor, "right") - 1
        first = np.maximum(
            run_bounds[:-1], np.maximum(bounds[text_idx], anchor - width + 1)
        )
        last = np.minimum(run_bounds[1:] - 1, bounds[text_idx + 1] - width)

        valid_idx = np.flatnonzero(first <= last)
        is_counted = np.zeros(len(valid_idx), bool)
        is_counted[np.unique(anchor_ids[valid_idx], return_index=True)[1]] = True
        yield _build_run_batch(
            batch,
            bounds,
            anchor[valid_idx],
            first[valid_idx],
            last[valid_idx],
            group[valid_idx],
            is_counted,
        )

        long_idx = np.flatnonzero(np.diff(same_word_bounds) > width)
        first = same_word_bounds[long_idx]
        last = same_word_bounds[long_idx + 1] - width
        null_group = pa.nulls(len(long_idx), pa.int64())
        yield _build_run_batch(
            batch, bounds, last, first, last, null_group, np.zeros(len(long_idx), bool)
        )


def _build_run_batch(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    anchor: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    group: np.ndarray | pa.Array,
    is_counted: np.ndarray,
) -> pa.RecordBatch:
    text_idx = np.searchsorted(bounds, anchor, "right") - 1
    offsets = [position - bounds[text_idx] for position in (anchor, first, last)]
    return pa.record_batch(
        [batch["text_no"].take(text_idx), *offsets, group, is_counted],
        ["text_no", "anchor", "first", "last", "group", "counts"],
    )


def _build_word_layout(texts: list[bytes]) -> tuple[bytes, Callable]:
    words = WordSpans(TextBuffer(texts))
    content, offsets = words.spaced()
    return (
        content,
        lambda text_idx, word_idx: offsets[words.bounds[text_idx] + word_idx],
    )


def _remove_word_spans(
    texts: pa.Array, copied: pa.Array, spans: pa.Array, width: int
) -> pa.Array:
    contents = to_utf8_bytes(texts)
    buffer = TextBuffer(contents)
    words = WordSpans(buffer)
    word_counts = np.diff(words.bounds).tolist()

    results = []
    for text_idx, removed_spans in enumerate(
        merge_spans(word_counts, copied, spans, width)
    ):
        kept_text = contents[text_idx]
        if removed_spans:
            starts = (
                words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]]
                - buffer.starts[text_idx]
            )
            kept_text = b"".join(
                slice_outside_spans(
                    kept_text,
                    np.append(starts, len(kept_text))[np.array(removed_spans)],
                )
            )
        results.append(
            (
                word_counts[text_idx],
                sum(end - start for start, end in removed_spans),
                removed_spans,
                kept_text,
            )
        )
    return pa.array(results, _ARROW_RESULT)
