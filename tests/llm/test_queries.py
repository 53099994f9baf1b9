"""Test the built-in corpus reports on realistic tables using reference SQL or held-out accuracy."""

import math
import os
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from orderwake.llm import queries, statements
from tests.compare import assert_same_rows
from tests.llm.test_packing import validate_and_group_by_sequence

REFERENCE_SQL = {
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP,
    queries.repeated_words: statements.REPEATED_WORDS,
    queries.repeated_bytes: statements.REPEATED_BYTES,
    queries.quality_verdicts: statements.BASE_QUALITY_COUNTS,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS,
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


@pytest.fixture(scope="module")
def stated_results(spark, shops) -> Iterator[dict]:
    """Run the reports concurrently, since each one leaves most cores idle."""
    with ThreadPoolExecutor() as pool:
        yield {
            query: pool.submit(query, spark, shops["tiny"]) for query in REFERENCE_SQL
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(stated_results, shops, query):
    with connect_duckdb(shops["tiny"]) as connection:
        expected = connection.sql(REFERENCE_SQL[query])
        actual_df = stated_results[query].result()
        assert actual_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(actual_df.select(expected.columns), expected.fetchall())


@pytest.fixture
def measure(spark, shops):
    """Return a function that runs single-row SQL on the tables and a query's output (`report`)."""

    def compute_metrics(query, sql: str) -> tuple:
        with connect_duckdb(shops["small"]) as connection:
            connection.register("report", query(spark, shops["small"]).toArrow())
            return connection.sql(sql).fetchall()[0]

    return compute_metrics


def test_predicts_quality_of_held_out_documents(measure):
    n_held_out, recall, specificity = measure(
        queries.quality_scores,
        """SELECT count(*), avg(predicted) FILTER (quality = 1),
            1 - avg(predicted) FILTER (quality = 0)
        FROM report JOIN labels USING (doc_id) WHERE held_out""",
    )
    assert n_held_out > 50 and recall > 0.97 and specificity > 0.9


def test_predicts_language_of_held_out_documents(measure):
    held_out_ids, accuracy = measure(
        queries.predicted_languages,
        """SELECT list(doc_id ORDER BY doc_id), avg((lang = lang_pred)::INT)
        FROM report JOIN documents USING (doc_id) WHERE held_out""",
    )
    expected_ids = [
        i for i in range(held_out_ids[-1] + 1) if zlib.crc32(str(i).encode()) % 5 == 0
    ]
    assert held_out_ids == expected_ids and accuracy > 0.98


def test_classifies_every_page_and_spam_hosts_have_worst_reputation(measure):
    n_unclassified, min_spam_share, max_other_share = measure(
        queries.url_verdicts,
        """SELECT count(*) - count(verdict), min(bad_share) FILTER (host LIKE '%casino%'),
            max(bad_share) FILTER (host NOT LIKE '%-%')
        FROM pages LEFT JOIN report USING (page_id)""",
    )
    assert n_unclassified == 0 and min_spam_share > max_other_share


def test_packing_is_lossless_and_near_optimal(spark, shops):
    pieces = queries.packed_pieces(spark, shops["tiny"]).collect()
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )
    expected = []
    for row in queries.read_table(spark, shops["tiny"], "documents").collect():
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append(
                (row.doc_id, index, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len(validate_and_group_by_sequence(pieces, 2048)) <= lower_bound + 1
