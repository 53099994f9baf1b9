"""Test decontamination against a brute-force reference. All items and documents are synthetic."""

import re

import pytest

from orderwake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from orderwake.operators import joins
from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    positions_to_spans,
    assert_columns_preserved,
    with_conflicting_columns,
    create_documents_df,
    generate_text,
    with_duplicate_and_null_ids,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(0, 30).split()
BENCHMARK_ITEMS = [
    *[(10, " ".join(QUESTION))] * 2,
    (9, " ".join(QUESTION[15:]) + " and more"),
    (3, "Short é item"),
    (4, "lonely"),
    (None, "item without id"),
    (5, None),
    (6, " ... "),
    (7, "la " * 12),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(size, 5)} {' '.join(QUESTION[8 : 8 + size])}"
        for size in (9, 10, 11, 22)
    ),
    "--".join(QUESTION).upper(),
    *(
        "SHORT, é-item!",
        "short É item",
        "short é",
        "a lonely_word",
        "an item without id",
    ),
    *["la " * 30_000] * 2,
    f"{generate_text(1, 100_000)} lonely",
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_overlap(text: str | None) -> tuple:
    ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        for i in range(max(len(item_words) - 9, 1) if item_words else 0):
            ids_by_ngram.setdefault(tuple(item_words[i : i + 10]), set()).add(item_id)
    words = tokenize(text)
    hits = set()
    item_ids = set()
    for size in set(map(len, ids_by_ngram)):
        for i in range(len(words) - size + 1):
            if matched_ids := ids_by_ngram.get(tuple(words[i : i + size])):
                hits.update(range(i, i + size))
                item_ids |= matched_ids
    return (
        len(words),
        len(hits),
        positions_to_spans(hits),
        sorted(item_ids - {None}),
        bool(hits),
    )


@pytest.mark.parametrize("fits_a_broadcast", [True, False])
def test_flags_exactly_the_words_in_benchmark_ngrams(
    spark, settings, monkeypatch, fits_a_broadcast
):
    if not fits_a_broadcast:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    df = with_conflicting_columns(
        with_duplicate_and_null_ids(create_documents_df(spark, TEXTS)),
        "n_hit",
        "item_ids",
    )
    rows = find_contamination(
        df,
        with_conflicting_columns(create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)),
    ).collect()
    assert_columns_preserved(rows)
    assert sorted(row.number for row in rows) == list(range(len(TEXTS)))
    for row in rows:
        actual = (row.n_words, row.n_hit, row.spans, row.item_ids, row.contaminated)
        assert actual == compute_expected_overlap(row.text)


def test_removes_contaminated_spans_or_whole_documents(spark):
    texts = {
        "  Before, SHORT é item; between\nlonely.": "  Before, between\n",
        "Lonely start": "start",
        " Clean,\ttext. ": " Clean,\ttext. ",
        None: None,
    }
    df = with_conflicting_columns(create_documents_df(spark, texts), "spans")
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert (
        dict(
            remove_contaminated_spans(df, benchmark_df)
            .select("text", "kept_text")
            .collect()
        )
        == texts
    )
    assert (
        sorted(drop_contaminated(df, benchmark_df).collect())
        == sorted(df.collect())[2:]
    )


def test_splits_on_every_ascii_separator_without_slow_regex_ranges(spark, capsys):
    texts = [f"lonely{chr(code)}x" for code in (*range(0x101), 0x212A, 0x1F600)]
    result_df = remove_contaminated_spans(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    assert {
        row.text: (row.n_words, row.n_hit, row.kept_text) for row in result_df.collect()
    } == {
        text: (2, 1, "x") if len(tokenize(text)) == 2 else (1, 0, text)
        for text in texts
    }

    result_df.explain()
    char_classes = re.findall(r"\[\^?\\x[^\]]*\]", capsys.readouterr().out)
    assert char_classes and not [
        char_class for char_class in char_classes if "-" in char_class
    ]


def test_handles_empty_benchmark_or_documents(spark):
    row = find_contamination(
        create_documents_df(spark, ["lonely"]), create_df(spark, [], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (1, 0, [], False)
    assert find_contamination(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    ).isEmpty()
