"""Strict parsing of JSON objects, and serialization of objects with embedded raw JSON."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from zonemetrics.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# Tags text that this module inserts into a payload. Producers cannot guess it, and it never appears in results.
_RANDOM_MARKER = "x" + secrets.token_hex(12)
_SENTINEL_FIELD = "_seal"
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def parse_envelope(text: ColumnOrName, data_type: str) -> Column:
    """Parse ``text`` as a struct or map inside an envelope; use :func:`envelope_body` to extract the value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is placed in an array
    between two sentinels, which are its immediate neighbours only if it is exactly one value.
    """
    sentinel = f'{{"{_SENTINEL_FIELD}":"{_RANDOM_MARKER}"}}'
    envelope = concat(lit(f'{{"body":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    if data_type.startswith("STRUCT<"):
        data_type = f"{data_type[:-1]}, {_SENTINEL_FIELD} STRING>"
    return from_json(
        envelope, f"body ARRAY<{data_type}>, suspect STRING", _STRICT_JSON_OPTIONS
    )


def envelope_body(envelope: Column) -> Column:
    """Return the parsed object, or null if the input was not exactly one well-formed JSON object.

    The parser flags both type mismatches and malformed fields as corrupt records and continues. Only those
    few records are parsed again to distinguish the two cases.
    """
    body = envelope["body"]
    corrupt_record = envelope["suspect"]
    has_sentinels = (
        (size(body) == 3)
        & (get(body, 0)[_SENTINEL_FIELD] == _RANDOM_MARKER)
        & (get(body, 2)[_SENTINEL_FIELD] == _RANDOM_MARKER)
    )
    return when(
        has_sentinels
        & (corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()),
        get(body, 1),
    )


def quote_json_numbers(document: Column) -> Column:
    """Convert each number in well-formed JSON to a marker-prefixed string so it is not rounded to a double."""
    return regexp_replace(document, _NEXT_NUMBER, f'$1"{_RANDOM_MARKER}$2"')


def extract_exact_field(quoted_json: Column, field: str) -> Column:
    """Extract a field from :func:`quote_json_numbers` output as JSON text, preserving numeric literals.

    The parser strips the quotes from string values. Extracted text that starts like an object can only have
    been a string if the document contains an escape sequence.
    """
    text = from_json(quoted_json, f"`{field}` STRING")[field]
    variant = try_variant_get(try_parse_json(quoted_json), f"$.{field}", "variant")
    known_non_string = coalesce(
        text.startswith('{"') & ~quoted_json.contains("\\"), lit(True)
    )
    field_json = when(
        known_non_string | (schema_of_variant(variant) != "STRING"), text
    ).otherwise(to_json(variant))
    return regexp_replace(field_json, f'"{_RANDOM_MARKER}([^"]*)"', "$1")


def remove_line_breaks(json_text: ColumnOrName) -> Column:
    """Replace line breaks with spaces. Safe for well-formed JSON, where they only occur between tokens."""
    return regexp_replace(json_text, r"[\r\n]+", " ")


def json_object(
    values: dict[str, Column], raw_fields: dict[str, Column] | None = None
) -> Column:
    """Serialize ``values`` as a JSON object, including nulls, and append the pre-serialized ``raw_fields``."""
    fields = struct(*[value.alias(name) for name, value in values.items()])
    text = to_json(fields, {"ignoreNullFields": "false"})
    if not raw_fields:
        return text
    parts = [regexp_replace(text, r"\}\z", "")]
    for name, json_text in raw_fields.items():
        parts += [lit(f',"{name}":'), coalesce(json_text, lit("null"))]
    return concat(*parts, lit("}"))
