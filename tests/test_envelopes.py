"""Tests for CDC envelope validation and flattening. All records, valid or not, are synthetic."""

import json
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import struct, when

from orderwake.analytics.changes import flatten_records
from orderwake.jobs.lake_maintenance import read_folder
from orderwake.operators.envelopes import (
    decode,
    is_valid,
    build_lake_line,
    wrap_bare_payloads,
)
from orderwake.operators.events import parse_change_events, with_images
from orderwake.schemas import ORDERS
from orderwake.sources.lake import to_lines
from tests.builders import create_log_df, record

SOURCE = '{"db":"data_lake","schema":"public","table":"bronze_orders_raw"}'
METADATA = {
    "op": "c",
    "db": "data_lake",
    "schema": "public",
    "table_name": "bronze_orders_raw",
    "_ingest_date": "2026-03-01",
}


def make_payload(
    after: str = '{"order_id":"o"}', op: str = '"c"', source: str = SOURCE
) -> str:
    return f'{{"after":{after},"source":{source},"op":{op}}}'


def wrapped(*parts: str, **named: str) -> str:
    return f'{{"schema":null,"payload":{make_payload(*parts, **named)}}}'


DATED_ROW_IMAGE = '{"order_id":"o","date":"2026-03-01"}'
FALSY_JSON_VALUES = ("null", "false", "0", "0.0", "-0", "0e5", '""', "[]", "{}", "{ }")

ENVELOPES_BY_OUTCOME = {
    "bad_json": [
        *(None, "", "junk", "[]", "null", '"s"', f"[{wrapped(DATED_ROW_IMAGE)}]"),
        *(
            wrapped(DATED_ROW_IMAGE)[:-1],
            wrapped(DATED_ROW_IMAGE) + "x",
            wrapped(DATED_ROW_IMAGE).replace('"', "'"),
        ),
    ],
    "no_payload": [
        "{}",
        make_payload(),
        *(f'{{"payload":{value}}}' for value in FALSY_JSON_VALUES),
    ],
    "bad_payload": [
        f'{{"payload":{value}}}'
        for value in ('"0"', "[1]", "true", json.dumps(make_payload()))
    ],
    "no_after": [
        *map(wrapped, FALSY_JSON_VALUES),
        wrapped("null", '"d"'),
        '{"payload":{"op":"x"}}',
    ],
    "op_filtered": [
        wrapped(DATED_ROW_IMAGE, op)
        for op in ('"d"', '"t"', '"C"', '"c "', "5", "null")
    ],
    "bad_after": [
        wrapped(value)
        for value in ('"x"', '"{}"', "[1]", "7", "true", json.dumps(DATED_ROW_IMAGE))
    ],
    "bad_date": [
        wrapped(f'{{"date":{value}}}')
        for value in ("null", "20260101", '"2026-02-30"', "{}")
    ],
    "no_source": [
        wrapped(DATED_ROW_IMAGE, source=value)
        for value in ("null", '"s"', "[]", json.dumps(SOURCE))
    ],
    "unrouted": [
        wrapped(DATED_ROW_IMAGE, source=value)
        for value in ("{}", '{"table":"BRONZE_ORDERS_RAW"}')
    ],
    "kept": [
        *(
            wrapped(DATED_ROW_IMAGE, op)
            for op in ('"c"', '"u"', '"r"', '"\\u0063"', '"d","op":"c"')
        ),
        wrapped('{"x":null}'),
        wrapped('{"Date":"bad","extra":{"date":"bad"}}'),
        wrapped('{"date":"bad","date":"2026-03-01"}'),
        wrapped(DATED_ROW_IMAGE, '"c","ts_ms":"soon"'),
        f'{{"payload":null,"payload":{make_payload(DATED_ROW_IMAGE)}}}',
        json.dumps(json.loads(wrapped(DATED_ROW_IMAGE)), indent=2),
    ],
}

# Maps each row image to its expected business date.
ROW_IMAGE_DATES = {
    DATED_ROW_IMAGE: "2026-03-01",
    '{"order_id":"o"}': None,
    '{ "date" : "2026-03-01T17:00:00+07:00" , "discount" : null }': "2026-03-02",
    '{"extra":{"date":"2026-03-01T20"},"date":"2026-03-01T20"}': "2026-03-02",
    '{"note":"\\"date\\":\\"2026-03-01T20\\"","date":"2026-03-01T20"}': "2026-03-02",
    '{"\\u0064ate":"2026-03-01 23:59"}': "2026-03-02",
    '{"op":"mine","date":"2026-03-01T18:00","db":null,"_ingest_date":7}': "2026-03-02",
    '{"table_name":"bronze_product_raw","schema":{"v":[1]}}': None,
    '{"name":"é😀\\n\\t\\\\\\u0001","big":12345678901234567890,"price":19.5,"on":true}': None,
}


def evaluate_column(spark, values, transform) -> list:
    rows = transform(create_log_df(spark, map(record, values))).collect()
    return [row[-1] for row in sorted(rows, key=lambda row: row.offset_no)]


@pytest.mark.parametrize("outcome", ENVELOPES_BY_OUTCOME)
def test_decode_assigns_expected_outcome(spark, outcome):
    values = ENVELOPES_BY_OUTCOME[outcome]
    actual = evaluate_column(
        spark, values, lambda df: decode(df).select("offset_no", "outcome")
    )
    assert dict(zip(values, actual, strict=True)) == dict.fromkeys(values, outcome)


def test_lake_line_merges_row_image_over_metadata(spark):
    line_col = build_lake_line(date(2026, 3, 1))
    actual = evaluate_column(
        spark,
        map(wrapped, ROW_IMAGE_DATES),
        lambda df: decode(df).select("offset_no", line_col),
    )
    for text, (image, day) in zip(actual, ROW_IMAGE_DATES.items(), strict=True):
        expected = METADATA | json.loads(image) | ({"date": day} if day else {})
        assert json.loads(text) == expected
        assert list(json.loads(text)) == list(expected)


@pytest.mark.parametrize("overriding", ["", ',"db":1.10'])
def test_lake_lines_preserve_numeric_literals(spark, store, overriding):
    amounts = {
        "12345678.50": Decimal("12345678.50"),
        "1234567890123456.78": Decimal("1234567890123456.78"),
        "5e2": None,
        "1e400": None,
        "-0": Decimal(0),
    }
    fragments = [
        f'"total_amount":{amount},"more":{{"n":[{amount},"{amount}"]}}'
        for amount in amounts
    ]
    values = [
        wrapped(f'{{"order_id":"{i}",{fragment}{overriding}}}')
        for i, fragment in enumerate(fragments)
    ]
    log_df = create_log_df(spark, map(record, values))
    ingest_date = date(2026, 3, 1)

    lines_df = to_lines(decode(log_df), ingest_date).selectExpr(
        "*", "'f' AS file_path", "1L AS line_no"
    )
    lines_df = lines_df.checkpoint()
    assert all(
        fragment in row.line
        for fragment, row in zip(fragments, sorted(lines_df.collect()), strict=True)
    )
    typed_rows = read_folder(store, lines_df, ORDERS).orderBy("order_id").collect()
    assert [row.total_amount for row in typed_rows] == list(amounts.values())
    assert flatten_records(log_df, ingest_date).first().db == (
        "1.10" if overriding else "data_lake"
    )


def test_routes_by_source_table_not_topic_or_row_image(spark):
    value = wrapped(
        '{"table_name":"bronze_product_raw"}', source='{"table":"bronze_payments_raw"}'
    )
    assert (
        decode(create_log_df(spark, [record(value, ORDERS)])).first().folder
        == "payments"
    )


def test_wraps_only_bare_json_objects(spark):
    values = [make_payload(), wrapped(), '{"payload":null}', make_payload() + "x", None]
    actual = evaluate_column(
        spark, values, lambda df: wrap_bare_payloads(df).select("offset_no", "value")
    )
    assert actual == [f'{{"payload":{make_payload()}}}', *values[1:]]


def test_change_events_require_known_operation_and_string_id(spark):
    ids = ['"o"', '"7"', '""', '"{}"', "7", "1.5", "true", "{}", "null"]
    values = [wrapped(f'{{"order_id":{order_id}}}') for order_id in ids]
    values += [wrapped(op='"t"'), wrapped("null", '"d","before":{"order_id":"old"}')]
    events_df = parse_change_events(create_log_df(spark, map(record, values)), [ORDERS])
    actual = dict(events_df.select("row_id", "gone").collect())
    assert actual == {"o": False, "7": False, "": False, "{}": False, "old": True}
    assert events_df.count() == len(actual)


def generate_corrupted_envelopes(count: int) -> dict[str, dict | None]:
    """Map randomly mutated envelopes to their `json.loads` result, or None if not a JSON object."""
    rng, documents = Random(0), {}
    tokens = [*'{}[]",:\\ \n\t0-.eE/\x00\x0bé', "", "null", "1.50", "\\u0022", '"op":']
    while len(documents) < count:
        text = wrapped(rng.choice(list(ROW_IMAGE_DATES)))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 4) :]
            )
        try:
            document = json.loads(text, parse_float=str)
        except ValueError:
            document = None
        documents[text] = document if isinstance(document, dict) else None
    return documents


def test_decode_matches_strict_parser_on_corrupted_envelopes(spark):
    documents = generate_corrupted_envelopes(5000)
    line = when(is_valid(), build_lake_line(date(2026, 3, 1)))
    result_col = struct("outcome", line)
    actual = evaluate_column(
        spark, documents, lambda df: decode(df).select("offset_no", result_col)
    )
    for (text, document), (outcome, line) in zip(
        documents.items(), actual, strict=True
    ):
        assert (outcome == "bad_json") == (document is None), text
        if line:
            image, lake_row = document["payload"]["after"], json.loads(
                line, parse_float=str
            )
            assert all(
                lake_row[name] == image[name] for name in image.keys() - {"date"}
            ), text


def test_row_id_matches_strict_parser_on_corrupted_envelopes(spark):
    def extract_order_id(node) -> str | None:
        for key in ("payload", "after", "order_id"):
            node = node.get(key) if isinstance(node, dict) else None
        return node if isinstance(node, str) else None

    documents = generate_corrupted_envelopes(5000)
    actual = evaluate_column(
        spark,
        documents,
        lambda df: with_images(df, [ORDERS]).select("offset_no", "row_id"),
    )
    assert dict(zip(documents, actual)) == {
        text: extract_order_id(doc) for text, doc in documents.items()
    }
