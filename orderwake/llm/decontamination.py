"""Finding and removing benchmark passages in training text, with built-in functions only.

Both sides are normalised alike: A-Z is lower-cased, and words are what lies between ASCII
characters other than letters and digits. A *window* is a number of consecutive words of a
benchmark item, or all words of a shorter item.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from orderwake.functions.columns import let
from orderwake.llm.frames import (
    text_digest,
    text_or_empty,
    filter_preserving_schema,
    with_lookup_fields,
)
from orderwake.llm.workspace import Workspace
from orderwake.operators.frames import with_columns_once
from orderwake.operators.joins import broadcast_if_small

# ASCII without its letters and digits, listed one by one. Java looks single characters up in a
# table, but tries ranges through a chain of calls, which is many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

# A position is looked up by its first few words, which rules most out before a window is hashed.
_PREFIX_WORDS = 3


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Mark the words of each `text` that lie in a window of a `benchmark` (`item_id`, `text`).

    Adds `n_words`, `n_hit`, the maximal hit `spans` (word numbers from 0, end excluded), the sorted
    `item_ids` whose windows occur, and `contaminated`.

    The windows' hashes are broadcast after their size is measured, and each hit is verified on the
    words themselves, so only true hits are shuffled. Too large a benchmark is joined by shuffle.

    Every row comes back. A null text has no words, on either side. An item with a null id causes
    hits but is not listed, and a repeated item is listed once. Repeated documents get the same
    answer, and long ones take linear time. Columns named like an added one are replaced.
    """
    with Workspace(documents.sparkSession, "decontamination") as work:
        hits = _find_ngram_matches(
            work,
            documents,
            work.store(_build_benchmark_ngrams(benchmark, width)),
            width,
        )
        hit_words = sequence("start", col("start") + col("size") - 1)
        by_text = hits.groupBy("digest").agg(
            _sorted_union(hit_words).alias("hit"),
            _sorted_union(col("item_ids")).alias("items"),
        )
        findings = by_text.select(
            "digest",
            size("hit").alias("n"),
            let(col("hit"), _positions_to_spans).alias("spans"),
            "items",
        )
        findings = work.store(findings, keep=True)

    def record(found: Column) -> Column:
        return struct(
            coalesce(found["n"], lit(0)).cast("long").alias("n_hit"),
            coalesce(found["spans"], array()).alias("spans"),
            coalesce(found["items"], array()).alias("item_ids"),
            found["n"].isNotNull().alias("contaminated"),
        )

    n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    return with_lookup_fields(
        documents.withColumn("n_words", n_words), text_digest(), findings, record
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """The documents in which no window of the benchmark occurs."""
    return filter_preserving_schema(
        documents,
        ["text"],
        lambda rows: find_contamination(rows, benchmark, width).filter(
            "NOT contaminated"
        ),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """`find_contamination`, plus `kept_text`: the text without hit words and their separators."""
    spans = col("spans")

    def remaining(pieces: Column) -> Column:
        # The first piece is what precedes the first word, so word n is the piece at n + 2.
        starts = array_prepend(transform(spans, lambda span: span["end"] + 2), 1)
        ends = array_append(
            transform(spans, lambda s: s["start"] + 2), size(pieces) + 1
        )
        kept = zip_with(
            starts, ends, lambda start, end: F.slice(pieces, start, end - start)
        )
        return array_join(flatten(kept), "")

    pieces = array_prepend(
        regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATORS}]*"), 0),
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
    )
    kept_text = when(col("contaminated"), let(pieces, remaining)).otherwise(col("text"))
    return find_contamination(documents, benchmark, width).withColumn(
        "kept_text", kept_text
    )


def _extract_words() -> Column:
    lowered = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _explode_word_positions(rows: DataFrame, key: Column, width: int) -> DataFrame:
    """For every word: its row's `key`, its number `start`, and the `width` words `ahead` of it.

    Past the end of the text those are null. No row carries the text's whole list of words.
    """
    words = col("words")
    shifted = [
        F.slice(words, at + 1, size(words)).alias(f"w{at}") for at in range(width)
    ]
    return (
        with_columns_once(
            rows.select(key.alias("key"), "text"),
            key=col("key"),
            words=_extract_words(),
        )
        .select("key", posexplode(arrays_zip(*shifted)).alias("start", "ahead"))
        .withColumn("ahead", array(*[col("ahead")[f"w{at}"] for at in range(width)]))
    )


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct `window` with the `item_ids` that have it."""
    positions = _explode_word_positions(benchmark, col("item_id"), width)
    return (
        positions.filter((col("start") == 0) | col("ahead")[width - 1].isNotNull())
        .groupBy(array_compact("ahead").alias("window"))
        .agg(collect_set("key").alias("item_ids"))
    )


def _find_ngram_matches(
    work: Workspace, documents: DataFrame, windows: DataFrame, width: int
) -> DataFrame:
    """Each occurrence of a window: the text's `digest`, `start`, `size` and `item_ids`."""
    shortest = windows.agg(F.min(size("window"))).first()[0] or width

    def opening(words: str) -> Column:
        return xxhash64(F.slice(words, 1, min(shortest, _PREFIX_WORDS))).alias(
            "opening"
        )

    openings = windows.select(
        opening("window"), size("window").alias("size")
    ).distinct()
    hashed = windows.withColumn("hash", xxhash64("window"))
    return (
        _explode_word_positions(documents, text_digest(), width)
        .select("*", opening("ahead"))
        .join(broadcast_if_small(work.store(openings)), "opening")
        .withColumn("words", F.slice("ahead", 1, col("size")))
        .withColumn("hash", xxhash64("words"))
        .join(broadcast_if_small(hashed), "hash")
        .filter(col("words") == col("window"))
        .select(col("key").alias("digest"), "start", "size", "item_ids")
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _positions_to_spans(hit: Column) -> Column:
    """Sorted word numbers as their maximal consecutive ranges."""
    firsts = F.filter(hit, lambda word, at: ~get(hit, at - 1).eqNullSafe(word - 1))
    lasts = F.filter(hit, lambda word, at: ~get(hit, at + 1).eqNullSafe(word + 1))
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
