"""Encoders and decoders between the service's JSON wire format and typed columns.

Decoders take ``(record_id, ts, payload)`` rows and preserve those columns. Encoders return that schema.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from zonemetrics.functions import with_pushdown_barrier
from zonemetrics.functions.json_text import (
    envelope_body,
    extract_exact_field,
    json_object,
    parse_envelope,
    quote_json_numbers,
)
from zonemetrics.functions.times import from_epoch, to_exact_epoch
from zonemetrics.settings import AREA, COMPARE, COUNT, DENSITY, HISTOGRAM

# Type marker for fields kept as raw JSON text, regardless of the value's type.
JSON_TEXT = "JSON"


class Field(NamedTuple):
    """A top-level message field: its wire name, column name and data type."""

    wire: str
    column: str
    data_type: str


# Wire protocol field mappings. Numeric request fields are read as strings, since clients may quote them.
REQUEST_FIELDS = (
    Field("request_id", "request_id", "STRING"),
    Field("operacion", "op", "STRING"),
    Field("zona_id", "zone_id", "STRING"),
    Field("confidence_min", "confidence_min", "STRING"),
    Field("zona_id_a", "zone_a", "STRING"),
    Field("zona_id_b", "zone_b", "STRING"),
    Field("bins", "bins", "STRING"),
)
WORK_ITEM_FIELDS = (
    Field("key", "cache_key", "STRING"),
    Field("request", "request_json", JSON_TEXT),
    Field("retry_count", "retry_count", "INT"),
    Field("inicio", "started_epoch_s", "DOUBLE"),
)
RESPONSE_FIELDS = (
    Field("key", "cache_key", "STRING"),
    Field("resultado", "result_json", JSON_TEXT),
    Field("inicio", "started_epoch_s", "DOUBLE"),
    Field("retry_count", "retry_count", "INT"),
)
RESULT_FIELDS = (
    Field("conteo", "n", "BIGINT"),
    Field("promedio_area", "avg_area", "DOUBLE"),
    Field("total_area", "total_area", "DOUBLE"),
    Field("densidad", "density", "DOUBLE"),
    Field("zona_a", "density_a", "DOUBLE"),
    Field("zona_b", "density_b", "DOUBLE"),
    Field("ganador", "winner", "STRING"),
    Field("bins", "bins", "INT"),
    Field(
        "histograma", "histogram", "ARRAY<STRUCT<intervalo STRING, frecuencia BIGINT>>"
    ),
)
EVENT_FIELDS = (
    Field("timestamp", "epoch_s", "DOUBLE"),
    Field("tipo", "kind", "STRING"),
    Field("clave", "cache_key", "STRING"),
    Field("retry_count", "retry_count", "INT"),
    Field("latencia", "latency", "DOUBLE"),
    Field("service", "service", "STRING"),
)

# Result columns for each operation. The first is non-null whenever the request could be answered.
_RESULT_SHAPES = {
    COUNT: ("n",),
    AREA: ("avg_area", "total_area"),
    DENSITY: ("density",),
    COMPARE: ("density_a", "density_b", "winner"),
    HISTOGRAM: ("histogram", "bins"),
}


def with_parsed_json(
    rows: DataFrame, source: str, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``source`` into a struct or map column, which is null unless the input is a single JSON object."""
    parsed = rows.withColumn(
        output_col, with_pushdown_barrier(parse_envelope(source, data_type))
    )
    return parsed.withColumn(output_col, envelope_body(col(output_col)))


def decode_json(
    rows: DataFrame, fields: tuple[Field, ...], source: str = "payload"
) -> DataFrame:
    """Add one column per field, plus a ``readable`` flag indicating whether ``source`` is a JSON object.

    Missing, null or mistyped numeric fields become null without affecting other fields. Non-string values
    in string fields are read as their JSON text.
    """
    body = col("_body")
    columns = {"readable": body.isNotNull()}
    for field in fields:
        is_json = field.data_type == JSON_TEXT
        columns[field.column] = (
            extract_exact_field(col("_quoted"), field.wire)
            if is_json
            else body[field.wire]
        )
    parsed = with_parsed_json(rows, source, _build_struct_ddl(fields), "_body")
    quoted = parsed.withColumn(
        "_quoted", when(body.isNotNull(), quote_json_numbers(col(source)))
    )
    return quoted.withColumns(columns).drop("_body", "_quoted")


def decode_requests(rows: DataFrame, source: str = "payload") -> DataFrame:
    """Decode requests, leaving ``confidence_min`` and ``bins`` as strings."""
    return decode_json(rows, REQUEST_FIELDS, source)


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode metric events without applying defaults."""
    return decode_json(messages, EVENT_FIELDS)


def decode_work_items(messages: DataFrame) -> DataFrame:
    """Decode work items or dead letters, keeping the request as JSON text to preserve unknown fields."""
    return decode_json(messages, WORK_ITEM_FIELDS).withColumn(
        "started_at", from_epoch("started_epoch_s")
    )


def decode_responses(messages: DataFrame) -> DataFrame:
    """Decode responses, keeping the result as JSON text."""
    return decode_json(messages, RESPONSE_FIELDS).withColumn(
        "started_at", from_epoch("started_epoch_s")
    )


def decode_answers(messages: DataFrame) -> DataFrame:
    """Decode responses and flatten the result into typed answer columns."""
    result_field = Field("resultado", "result", _build_struct_ddl(RESULT_FIELDS))
    decoded = decode_json(
        messages,
        tuple(
            result_field if f.wire == result_field.wire else f for f in RESPONSE_FIELDS
        ),
    )
    answer_columns = {
        field.column: col("result")[field.wire] for field in RESULT_FIELDS
    }
    histogram = answer_columns["histogram"].cast(
        "ARRAY<STRUCT<label STRING, frequency BIGINT>>"
    )
    array_columns = {"histogram": histogram, "frequencies": histogram["frequency"]}
    return decoded.withColumns(
        {"started_at": from_epoch("started_epoch_s"), **answer_columns, **array_columns}
    ).drop("result")


def with_request_json(work_items: DataFrame) -> DataFrame:
    """Serialize the ``request`` struct to ``request_json`` if absent, to match work items decoded from a topic."""
    if "request_json" in work_items.columns:
        return work_items
    request_json = json_object(
        {field.wire: col("request")[field.column] for field in REQUEST_FIELDS}
    )
    return work_items.withColumn("request_json", request_json)


def with_request_columns(work_items: DataFrame) -> DataFrame:
    """Flatten each work item's request, either a struct or JSON text, into top-level columns."""
    if "request" in work_items.columns:
        return work_items.select("*", "request.*")
    return decode_requests(work_items, "request_json")


def encode_work_items(work_items: DataFrame) -> DataFrame:
    """Encode work items or dead letters as messages."""
    return _wrap_in_envelope(
        with_request_json(work_items), {"request": col("request_json")}
    )


def encode_responses(responses: DataFrame) -> DataFrame:
    """Encode responses as messages."""
    return _wrap_in_envelope(responses, {"resultado": col("result_json")})


def encode_events(events: DataFrame) -> DataFrame:
    """Encode metric events as messages."""
    payload = json_object({field.wire: col(field.column) for field in EVENT_FIELDS})
    return events.select("record_id", "ts", payload.alias("payload"))


def result_json() -> Column:
    """Serialize the answer columns to the JSON result object for each row's operation.

    Unknown operations produce an empty object. Requests with invalid parameters produce null.
    """
    result = lit("{}")
    for op, columns in _RESULT_SHAPES.items():
        fields = {
            f.wire: col(f.column).cast(f.data_type)
            for f in RESULT_FIELDS
            if f.column in columns
        }
        op_result = when(col(columns[0]).isNotNull(), json_object(fields))
        result = when(col("op") == op, op_result).otherwise(result)
    return result


def _build_struct_ddl(fields: tuple[Field, ...]) -> str:
    field_ddls = (
        f"`{field.wire}` {field.data_type}"
        for field in fields
        if field.data_type != JSON_TEXT
    )
    return f"STRUCT<{', '.join(field_ddls)}>"


def _wrap_in_envelope(rows: DataFrame, raw_json_fields: dict[str, Column]) -> DataFrame:
    header = {
        "key": col("cache_key"),
        "retry_count": col("retry_count"),
        "inicio": to_exact_epoch("started_at"),
    }
    return rows.select(
        "record_id", "ts", json_object(header, raw_json_fields).alias("payload")
    )
