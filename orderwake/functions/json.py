"""Strict JSON parsing built on `from_json`.

By default, `from_json` accepts single quotes and trailing text, reformats floating-point numbers,
and does not distinguish the string `"0"` from the number `0`. These helpers address those
limitations. Documents are normally parsed once; only ambiguous cases require another pass.

A *schema* lists the fields to read, mapping each field name to a Spark type or a nested schema.
A *member* is one top-level field of an object: its `key`, its `value` as text, and its JSON type
in `kind`.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    exists,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from orderwake.functions.columns import let

JsonSchema = Mapping[str, "str | Shape"]
RestoreFn = Callable[[Column], Column]

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_MARKER = "__end_of_document__"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NON_STRING_VALUE = r"\A(?:[\[{]|(?:-?\d++(?:\.[\dE-]++)?|true|false)\z)"
_SERIALIZED_DOUBLE = r"\A-?\d+\.\d+(E-?\d+)?\z"
_UP_TO_FRACTION = rf'\G((?:"{_STRING_BODY}"|[^"\d-]|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*)'
_MAY_BE_REFORMATTED = r"[:,\[]\s*+(?:-?\d++[.eE]|-0)"
_UP_TO_REFORMATTED_NUMBER = (
    rf'\G((?:"{_STRING_BODY}"|[^"\d-]|(?!-0)-?\d++(?![.eE]))*+)'
    r"(?<number>-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
_UP_TO_REWRITTEN_ESCAPE = r"\G((?:[^\\]++|\\[^u/])*+)\\(?=[u/])"
_KEY_STRING_OR_NUMBER = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")|-?(\d)[\d.eE+-]*'


def to_struct_type(schema: JsonSchema) -> str:
    """Convert `schema` to a Spark struct type string."""
    fields = (
        f"`{name}`:{data_type if isinstance(data_type, str) else to_struct_type(data_type)}"
        for name, data_type in schema.items()
    )
    return f"struct<{','.join(fields)}>"


def _parse_with_end_marker(text: Column, schema: JsonSchema) -> Column:
    """Parse `text` with an end marker that is reached only if there is no trailing content."""
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END_MARKER}":""}}]}}'))
    item_type = to_struct_type({**schema, _END_MARKER: "string"})
    return from_json(
        wrapped, f"items array<{item_type}>, error string", _STRICT_OPTIONS
    )


def _extract_document(parsed: Column) -> Column:
    items = parsed["items"]
    is_complete = (size(items) == 2) & get(items, 1)[_END_MARKER].isNotNull()
    return when(is_complete, get(items, 0))


def parse_strict_object(text: Column, schema: JsonSchema) -> Column:
    """Parse a strict JSON object, returning null on invalid input or a field type mismatch."""
    return let(
        _parse_with_end_marker(text, schema),
        lambda parsed: when(parsed["error"].isNull(), _extract_document(parsed)),
    )


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one strict JSON object. Never returns null."""
    return parse_strict_object(text, {}).isNotNull()


def _text_fields(document: Column, schema: JsonSchema) -> Iterator[Column]:
    for name, data_type in schema.items():
        if data_type == "string":
            yield document[name]
        elif not isinstance(data_type, str):
            yield from _text_fields(document[name], data_type)


def parse_object(text: Column, schema: JsonSchema) -> Column:
    """Parse `text`, returning null if it is not a strict JSON object.

    A type mismatch nulls only the affected field. A number in a `string` field keeps its
    original digits, so quoted and unquoted amounts parse to the same value.
    """

    def extract_if_valid(parsed: Column) -> Column:
        return when(
            parsed["error"].isNull() | is_object(text), _extract_document(parsed)
        )

    def restore_numbers(document: Column) -> Column:
        may_be_reformatted = exists(
            array(*_text_fields(document, schema)),
            lambda field: field.contains(".") & field.rlike(_SERIALIZED_DOUBLE),
        )
        quoted = regexp_replace(text, _UP_TO_FRACTION, '$1"$2"')
        reparsed = get(_parse_with_end_marker(quoted, schema)["items"], 0)
        return when(may_be_reformatted, reparsed).otherwise(document)

    return let(
        let(_parse_with_end_marker(text, schema), extract_if_valid), restore_numbers
    )


def string_only(field: Column, text: Column, path: Sequence[Column | str]) -> Column:
    """Return `field`, read as text from `path` in `text`, if it is a JSON string, else null."""

    def get_child(parent: Column, key: Column) -> Column:
        return find_entry(parse_members(parent["value"]), key)

    root = struct(
        lit("").alias("key"), text.alias("value"), lit("object").alias("kind")
    )
    member = aggregate(array(*map(lit, path)), root, get_child)
    string_value = when(member["kind"] == "string", field)
    return when(field.rlike(_NON_STRING_VALUE), string_value).otherwise(field)


def preserve_numbers(
    text: Column, extract: Callable[[Column, RestoreFn], Column]
) -> Column:
    """Apply `extract(text, restore)`, where `restore` recovers the original numeric literals.

    The parser would round-trip fractional numbers through a double, so they are encoded as
    strings. The document's own hash is used as a marker to avoid collisions with its contents.
    """

    def extract_with_marker(marker: Column) -> Column:
        def restore(fragment: Column) -> Column:
            for pattern in ('"<%s', '%s>"', "<%s", "%s>"):
                fragment = replace(fragment, format_string(pattern, marker))
            return fragment

        replacement = concat(lit('$1"<'), marker, lit("${number}"), marker, lit('>"'))
        return extract(
            regexp_replace(text, lit(_UP_TO_REFORMATTED_NUMBER), replacement), restore
        )

    direct_result = extract(text, lambda fragment: fragment)
    return when(
        text.rlike(_MAY_BE_REFORMATTED), let(md5(text), extract_with_marker)
    ).otherwise(direct_result)


def preserve_escapes(
    text: Column, extract: Callable[[Column, RestoreFn], Column]
) -> Column:
    """Like `preserve_numbers`, but for string escapes that the parser would normalize."""

    def extract_with_marker(marker: Column) -> Column:
        marked = regexp_replace(
            text, lit(_UP_TO_REWRITTEN_ESCAPE), concat(lit("$1"), marker)
        )
        return let(
            marked,
            lambda marked_text: extract(
                marked_text, lambda fragment: replace(fragment, marker, lit("\\"))
            ),
        )

    return let(concat(lit("~"), md5(text)), extract_with_marker)


def entries(text: Column) -> Column:
    """Return top-level `(key, value)` pairs as text, in source order, including duplicate keys."""
    return map_entries(from_json(text, "map<string,string>"))


def exact_entries(text: Column) -> Column:
    """Like `entries`, but preserve the original numeric literals."""

    def extract(marked_text: Column, restore: RestoreFn) -> Column:
        pairs = entries(marked_text)
        return transform(
            pairs, lambda pair: pair.withField("value", restore(pair["value"]))
        )

    return let(text, lambda bound_text: preserve_numbers(bound_text, extract))


def schema_signature(text: Column) -> Column:
    """Reduce `text` to its keys and value types so that similar documents compare equal."""
    return regexp_replace(text, _KEY_STRING_OR_NUMBER, "$1$2$3$4")


def parse_members(
    text: Column, parse_entries: Callable[[Column], Column] = entries
) -> Column:
    """Return the entries from `parse_entries`, adding each value's JSON type as `kind`: string,
    number, boolean, null, object or array."""

    def add_json_type(entry: Column, signature_entry: Column) -> Column:
        token = signature_entry["value"]
        json_type = (
            when(token.isNull(), "null")
            .when(token == "", "string")
            .when(token.startswith("{"), "object")
            .when(token.startswith("["), "array")
            .when(token.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return entry.withField("kind", json_type)

    return zip_with(parse_entries(text), entries(schema_signature(text)), add_json_type)


def parse_raw_members(text: Column) -> Column:
    """Like `parse_members`, but keep non-string values verbatim, except for whitespace."""

    def extract_values(marked_text: Column, restore: RestoreFn) -> Column:
        return transform(
            exact_entries(marked_text)["value"], lambda value: restore(value)
        )

    def restore_member(decoded: Column, raw_value: Column) -> Column:
        return decoded.withField(
            "value", coalesce(value_if_type(decoded, "string"), raw_value)
        )

    def restore_escapes(members: Column) -> Column:
        raw_members = zip_with(
            members, preserve_escapes(text, extract_values), restore_member
        )
        return when(text.contains("\\"), raw_members).otherwise(members)

    return let(parse_members(text, exact_entries), restore_escapes)


def find_entry(pairs: Column, key: Column | str) -> Column:
    """Return the last entry or member matching `key`, or null if there is none."""
    return try_element_at(F.filter(pairs, lambda pair: pair["key"] == key), lit(-1))


def value_if_type(member: Column, json_type: str) -> Column:
    """Return the member's value if its type is `json_type`, otherwise null."""
    return when(member["kind"] == json_type, member["value"])


def deduplicate_keys(pairs: Column) -> Column:
    """Deduplicate entries or members, keeping each key's first position and last value."""

    def deduplicate(bound_pairs: Column) -> Column:
        keys = array_distinct(bound_pairs["key"])
        last_entries = transform(keys, lambda key: find_entry(bound_pairs, key))
        return when(size(keys) == size(bound_pairs), bound_pairs).otherwise(
            last_entries
        )

    return let(pairs, deduplicate)


def is_empty(member: Column) -> Column:
    """Check whether a member is missing or holds null, false, zero, `""`, `[]` or `{}`."""
    value = coalesce(member["value"], lit(""))
    is_falsy = value.isin("false", "[]", "{}") | value.try_cast("double").eqNullSafe(0)
    return (value == "") | ((member["kind"] != "string") & is_falsy)


def _quote_string(text: Column) -> Column:
    return to_json(text.cast("variant"))


def serialize_object(members: Column) -> Column:
    """Serialize `members` as a JSON object."""

    def serialize_member(member: Column) -> Column:
        token = coalesce(
            _quote_string(value_if_type(member, "string")), member["value"], lit("null")
        )
        return concat(_quote_string(member["key"]), lit(":"), token)

    return concat(
        lit("{"), array_join(transform(members, serialize_member), ","), lit("}")
    )
