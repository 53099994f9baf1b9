"""Rejecting text that is unlike its language, with built-in functions only.

Two histograms describe a text: its characters by class, and its words over the language's most
common words and "all others". Each is compared with the language's typical histogram by the
Jensen-Shannon distance, which runs from 0 to 1. Shouting and symbol noise show in the first, and
keyword lists and menus, which lack function words, in the second.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    find_in_set,
    first,
    flatten,
    get,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orderwake.functions.columns import is_true, let
from orderwake.llm.frames import (
    text_digest,
    text_or_empty,
    filter_preserving_schema,
    with_lookup_fields,
)
from orderwake.llm.workspace import Workspace
from orderwake.operators.frames import with_columns_once
from orderwake.operators.joins import broadcast_if_small
from orderwake.operators.ranking import top_per_group

# ASCII white space other than the space itself.
_WHITESPACE_CONTROL_CHARS = "\t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

# Function words are short and consist of letters.
_FUNCTION_WORD_LENGTH = 5

# Small or caseless letters, capitals, punctuation of prose, and digits. White space comes before
# these classes, and all other characters form a last one.
_CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r".,;:?!'\"()\p{Pd}\p{Pi}\p{Pf}¿¡、。，",
    r"\p{N}",
)

# Shares are aggregated as whole numbers of these parts: exactly, and in bounded memory.
_SHARE_SCALE = 10_000


@dataclass(frozen=True)
class QualityRules:
    """The limits that a text must keep.

    A short text strays from its language by chance. Its squared distance may therefore exceed the
    squared limit by `chance_allowance` times what sampling alone would cause on average.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.2
    chance_allowance: float = 2.0
    common_words: int = 20
    min_texts_per_language: int = 10


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure each document (`text`, `lang`) and decide whether it is `kept`.

    Adds `n_words` (between ASCII white space), `word_chars`, `n_symbols`, `n_dup_lines` (lines
    with a word that equal an earlier line), `n_repeat_words` (words in a 3-word sequence that the
    text has twice), `base_failed` (too few or too many repeated words), `character_distance`,
    `word_distance`, the first `reason` for rejecting the text, and `kept`.

    Typical histograms come from all distinct texts that pass the base rules. A null or rare
    language is held against the characters of all languages together, and has no word distance.

    Every row comes back. A null text is empty, and fails. Repeated rows get the same answer. Common
    words that tie are taken in alphabetical order. Columns named like an added one are replaced.
    A text of n words takes time n log n.
    """
    key = concat(text_digest(), text_or_empty("lang").cast("binary"))
    texts = documents.select(
        key.alias("key"),
        text_or_empty("lang").alias("lang"),
        text_or_empty().alias("text"),
    )
    with Workspace(documents.sparkSession, "quality_rules") as work:
        vocabularies = broadcast_if_small(
            work.store(_find_common_words(texts, rules.common_words))
        )
        profiles = work.store(
            _profile_texts(texts.join(vocabularies, "lang", "left"), rules).distinct()
        )
        typical = work.store(_compute_baseline_histograms(profiles, rules))
        verdicts = work.store(_apply_rules(profiles, typical, rules), keep=True)
    return with_lookup_fields(documents, key, verdicts, lambda verdict: verdict)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that `judge_quality` keeps."""
    return filter_preserving_schema(
        documents,
        ["text", "lang"],
        lambda rows: evaluate_quality(rows, rules).filter("kept"),
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """The distance, in base 2, of two histograms of any scale; null if either is empty or null."""

    def against_middle(share: Column, other: Column) -> Column:
        return when(share == 0, 0.0).otherwise(
            share * log2(2 * share / (share + other))
        )

    terms = zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: (against_middle(p, q) + against_middle(q, p)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda total, number: total + number)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda n: try_divide(n, total)),
    )


def _normalize_whitespace() -> Column:
    """`text` with spaces for all white space. Plain replacing and splitting beat a pattern."""
    return reduce(
        lambda text, it: replace(text, lit(it), lit(" ")),
        _WHITESPACE_CONTROL_CHARS,
        col("text"),
    )


def _find_common_words(texts: DataFrame, size: int) -> DataFrame:
    """Per language, the `vocabulary` of the most widely used function words, joined by commas."""
    used = texts.select(
        "lang",
        explode(array_distinct(split(_normalize_whitespace(), " "))).alias("word"),
    )
    short = used.filter(length("word") <= _FUNCTION_WORD_LENGTH)
    counts = (
        short.filter(col("word").rlike(r"\A\p{L}+\z")).groupBy("lang", "word").count()
    )
    top = top_per_group(counts, ["lang"], [desc("count"), "word"], size)
    ranked = sort_array(collect_list(struct("rank_no", "word")))
    return top.groupBy("lang").agg(array_join(ranked["word"], ",").alias("vocabulary"))


def _profile_texts(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """The base counts of each text, and its `characters` and `common` words as histograms."""
    # Each class is counted by taking it out, so later ones search ever less text.
    rests = {"rest0": _normalize_whitespace(), "rest1": replace("rest0", lit(" "))}
    for at, members in enumerate(_CHARACTER_CLASSES, start=1):
        rests[f"rest{at + 1}"] = regexp_replace(f"rest{at}", f"[{members}]+", "")
    left = [*map(length, rests), lit(0)]
    unclassified = list(rests)[-1]

    places = transform("words", lambda word: find_in_set(word, "vocabulary"))
    parsed = with_columns_once(
        with_columns_once(texts, **rests, words=array_remove(split("rest0", " "), "")),
        places=array_remove(places, 0),
        triples=_hash_trigrams(col("words")),
    )

    n_words = F.size("words")
    n_common = F.size("places")
    ranks = range(1, rules.common_words + 1)
    common = [n_common - F.size(array_remove("places", rank)) for rank in ranks]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": n_words,
        "word_chars": left[1],
        "n_symbols": length(unclassified)
        - length(translate(unclassified, _SYMBOLS, "")),
        "n_dup_lines": let(
            lines, lambda found: F.size(found) - F.size(array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(col("words"), col("triples")),
    }
    measures = {
        **{name: count.cast("long") for name, count in counts.items()},
        "characters": array(*[more - fewer for more, fewer in zip(left, left[1:])]),
        "common": array(*common, n_words - n_common),
    }
    repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    return (
        with_columns_once(parsed, **measures)
        .select("key", "lang", *measures)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | repetitive)
    )


def _trigram_at(words: Column, at: Column) -> list[Column]:
    return [words[at], words[at + 1], words[at + 2]]


def _hash_trigrams(words: Column) -> Column:
    """Sorted numbers with a 3-word sequence's hash in their high half, and its place in the low."""

    def packed(at: Column) -> Column:
        return shiftleft(xxhash64(*_trigram_at(words, at)), 32).bitwiseOR(at)

    places = when(F.size(words) > 2, sequence(lit(0), F.size(words) - 3)).otherwise(
        array()
    )
    return sort_array(transform(places, packed))


def _count_repeated_words(words: Column, hashed_triples: Column) -> Column:
    """The number of words in any 3-word sequence that occurs twice.

    Only the few sequences that share their hash are sorted and compared by their words.
    """

    def twins(ordered: Column, key: Callable[[Column], Column]) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return key(one).isin(key(get(ordered, at - 1)), key(get(ordered, at + 1)))

        return F.filter(ordered, has_twin)

    def spelled(packed: Column) -> Column:
        at = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", *_trigram_at(words, at))
        return struct(text.alias("text"), array(at, at + 1, at + 2).alias("places"))

    suspects = transform(twins(hashed_triples, lambda it: shiftright(it, 32)), spelled)
    repeated = let(
        sort_array(suspects), lambda ordered: twins(ordered, lambda it: it["text"])
    )
    return F.size(array_distinct(flatten(repeated["places"])))


def _compute_baseline_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Per language, and under null for all: median character shares and mean word shares.

    Junk that passes the base rules is rich in rare characters, and would pull a mean towards it.
    """

    def parts(histogram: str, bins: int) -> list[Column]:
        return [
            F.round(col(histogram)[at] * _SHARE_SCALE).cast("long")
            for at in range(bins)
        ]

    shares = with_columns_once(
        profiles.filter("NOT base_failed"),
        characters=_normalize_counts(col("characters")),
        common=_normalize_counts(col("common")),
    )
    characters = map(median, parts("characters", len(_CHARACTER_CLASSES) + 2))
    typical = shares.rollup("lang").agg(
        F.count("*").alias("texts"),
        array(*characters).alias("typical_characters"),
        array(*map(F.sum, parts("common", rules.common_words + 1))).alias(
            "typical_common"
        ),
    )
    established = (col("lang") != "") & (col("texts") >= rules.min_texts_per_language)
    return typical.filter(col("lang").isNull() | established).drop("texts")


def _apply_rules(
    profiles: DataFrame, typical: DataFrame, rules: QualityRules
) -> DataFrame:
    overall = typical.filter("lang IS NULL").agg(first("typical_characters")).scalar()
    measured = with_columns_once(
        profiles.join(broadcast_if_small(typical), "lang", "left").withColumn(
            "typical_characters", coalesce("typical_characters", overall)
        ),
        typical_characters=col("typical_characters"),
    )
    measured = with_columns_once(
        measured,
        **{
            distance: jensen_shannon_distance(col(own), col(f"typical_{own}"))
            for distance, own in (
                ("character_distance", "characters"),
                ("word_distance", "common"),
            )
        },
    )

    def too_far(distance: str, histogram: str, limit: float) -> Column:
        by_chance = try_divide(
            F.size(histogram) - 1, 8 * math.log(2) * _array_sum(col(histogram))
        )
        return is_true(
            col(distance) ** 2 > limit**2 + rules.chance_allowance * by_chance
        )

    odd_characters = too_far(
        "character_distance", "characters", rules.max_character_distance
    )
    reason = (
        when(col("n_words") < rules.min_words, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(odd_characters, "unusual_characters")
        .when(
            too_far("word_distance", "common", rules.max_word_distance), "unusual_words"
        )
    )
    return (
        measured.withColumn("reason", reason)
        .withColumn("kept", col("reason").isNull())
        .drop("lang", "characters", "common", "typical_characters", "typical_common")
    )
