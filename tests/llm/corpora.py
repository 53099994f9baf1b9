"""Small test corpora. All words, languages and documents are synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Maps each synthetic language to its function words and the syllables used to build other words.
LANGUAGES = {
    "aa": (
        "the of and to in is it a on as".split(),
        "th er on an re he in ed nd ha at en".split(),
    ),
    "bb": (
        "der die und zu im ist das ein".split(),
        "sch ung ver ge be ä ü ö tz pf lich".split(),
    ),
    "cc": ("и в не на с что по".split(), "ка ло ми ра ст но ве ти по да".split()),
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "é😀\u00a0\u2028",
    "123 !!!",
]

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "digest",
        "text_no",
        "group",
        "key",
        "words",
        "count",
        "start",
        "item",
        "bin",
        "n",
        "row",
    ),
    *("_row", "_record", "_MATCH", "_wanted", "_offered", "_item", "a.b", "back`tick"),
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of function and synthetic words. Different seeds share no long passage."""
    rng, (function_words, syllables) = Random(seed), LANGUAGES[lang]
    words = [
        (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    for i in range(0, n_words, 12):
        words[i], words[i - 1] = words[i].capitalize(), words[i - 1] + "."
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    words = text.split(" ")
    for i in Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "aa"
) -> DataFrame:
    return create_df(
        spark,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, each holding its own name, and repartition."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    ).repartition(3)


def with_duplicate_and_null_ids(df: DataFrame) -> DataFrame:
    """Copy `doc_id` to `number`, then overwrite `doc_id` with duplicate and null values."""
    return df.withColumns(
        {"number": col("doc_id"), "doc_id": expr("nullif(doc_id % 5, 0)")}
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def find_repeated_positions(sequences: list, width: int) -> list[set[int]]:
    """Find the positions in each sequence that a repeated window covers, using brute force."""
    starts = [range(len(seq) - width + 1) for seq in sequences]
    counts = Counter(
        seq[i : i + width] for seq, offsets in zip(sequences, starts) for i in offsets
    )
    covered = []
    for sequence, offsets in zip(sequences, starts):
        positions, covered_end = set(), 0
        for i in offsets:
            if counts[sequence[i : i + width]] > 1:
                positions.update(range(max(i, covered_end), covered_end := i + width))
        covered.append(positions)
    return covered


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
