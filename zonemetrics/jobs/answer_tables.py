"""Parse the response log into a typed table of answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    from_json,
    least,
    lit,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from zonemetrics.functions.keys import has_key
from zonemetrics.session import materialize
from zonemetrics.sources.results import ResultTable
from zonemetrics.sources.wire import JSON_TEXT, RESULT_FIELDS, decode_json

# Result columns for each operation, keyed by the operation's cache key prefix.
_COLUMNS = {
    "count": ("n",),
    "area": ("avg_area", "total_area"),
    "density": ("density",),
    "compare": ("density_a", "density_b", "winner"),
    "dist": ("bins", "histogram"),
}
_FIELDS = {field.column: field for field in RESULT_FIELDS}


def unpack_results(responses: DataFrame) -> DataFrame:
    """Add ``operation``, ``status`` and the typed result columns, which are null unless the status is ``ok``.

    The first failed check sets the status: ``no_key``, ``unknown_operation``, ``unreadable`` (the result is not a
    JSON object), then ``wrong_shape`` (a field required by the operation is missing or has the wrong type).
    """
    prefix = regexp_extract("cache_key", r"\A([^:]*):", 1)
    fields = {
        **_FIELDS,
        "histogram": _FIELDS["histogram"]._replace(data_type=JSON_TEXT),
    }
    bins = from_json("histogram", _FIELDS["histogram"].data_type)
    decoded = decode_json(responses, tuple(fields.values()), "result_json").withColumns(
        {
            "operation": when(prefix.isin(*_COLUMNS), prefix),
            "histogram": bins.cast("ARRAY<STRUCT<label STRING, frequency BIGINT>>"),
        }
    )
    operation = col("operation")
    is_valid = lit(False)
    for name, columns in _COLUMNS.items():
        is_valid = when(
            operation == name, least(*map(_is_valid_field, columns), lit(True))
        ).otherwise(is_valid)
    status = (
        when(~coalesce(has_key(), lit(False)), "no_key")
        .when(operation.isNull(), "unknown_operation")
        .when(~col("readable"), "unreadable")
        .when(is_valid, "ok")
        .otherwise("wrong_shape")
    )
    result_cols = [
        when((col("status") == "ok") & (operation == name), col(column)).alias(column)
        for name, columns in _COLUMNS.items()
        for column in columns
    ]
    return decoded.withColumn("status", status).select(
        *responses.columns, "operation", "status", *result_cols
    )


def publish_answers(responses: DataFrame, table: str, rejects: str) -> DataFrame:
    """Overwrite the typed answers and rejects tables, and return the status and results of every response."""
    unpacked = materialize(unpack_results(responses))
    common_cols = ["record_id", "ts", "cache_key", "operation", "status"]
    is_ok = col("status") == "ok"
    ResultTable(responses.sparkSession, table).replace(
        unpacked.filter(is_ok).select(*common_cols, *_FIELDS)
    )
    ResultTable(responses.sparkSession, rejects).replace(
        unpacked.filter(~is_ok).select(*common_cols, "result_json")
    )
    return unpacked.select("record_id", "operation", "status", *_FIELDS)


def _is_valid_field(column: str) -> Column:
    """Check that a result field is present and has the expected type.

    The decoder accepts any value as a string, so string fields are validated against the raw JSON.
    """

    def get_field_type(document: Column, field: str) -> Column:
        return schema_of_variant(try_variant_get(document, f"$.{field}", "variant"))

    result = try_parse_json("result_json")
    wire_name = _FIELDS[column].wire
    if column == "winner":
        is_valid = get_field_type(result, wire_name).isin("STRING", "VOID")
    elif column == "histogram":
        entries = try_variant_get(result, f"$.{wire_name}", "array<variant>")
        has_labels = forall(
            entries, lambda entry: get_field_type(entry, "intervalo") == "STRING"
        )
        is_valid = has_labels & forall(
            column, lambda entry: entry["frequency"].isNotNull()
        )
    else:
        is_valid = col(column).isNotNull()
    return coalesce(is_valid, lit(False))
