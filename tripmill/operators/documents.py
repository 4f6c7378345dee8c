"""Parse schemaless JSON documents, including those beyond the depth and size limits of Spark's parser."""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, when

from tripmill.schemas import DOUBLE, TRIP_FIELDS
from tripmill.workspace import stage

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
_TRIP_JSON_TYPES = {
    field.name: "number" if field.dataType == DOUBLE else "string"
    for field in TRIP_FIELDS
}
_ROOT_PATH = ""


def discover_fields(lines: DataFrame) -> DataFrame:
    """List each field `path` and `json_type` per file, with a `verdict` from validation against the trip schema.

    Paths are JSON Pointers into nested objects; arrays are not traversed. The verdict is 'expected', 'wrong_type'
    or 'unknown'. Lines that are not exactly one JSON object are skipped.
    """
    partial_counts = lines.select("file_name", "line_id", "line_text").mapInArrow(
        _count_fields,
        "file_name string, path string, json_type string, line_count long, first_line long",
    )
    fields = stage(
        partial_counts.groupBy("file_name", "path", "json_type").agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_line").alias("first_line"),
        )
    )
    is_field = col("path") != _ROOT_PATH
    file_counts = fields.filter(~is_field).selectExpr(
        "file_name", "line_count AS file_objects"
    )
    schema_type = coalesce(
        *(
            when(col("path") == f"/{name}", dtype)
            for name, dtype in _TRIP_JSON_TYPES.items()
        )
    )
    status = when(schema_type.isNull(), "unknown").when(
        col("json_type").isin("null", schema_type), "expected"
    )
    return (
        fields.filter(is_field)
        .join(file_counts, "file_name")
        .withColumn("verdict", status.otherwise("wrong_type"))
    )


def without_unknown_members(lines: DataFrame) -> DataFrame:
    """Keep only the trip fields of each JSON object in `line_text`. All other lines are left unchanged."""

    @arrow_udf("string")
    def project_fields(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_project_trip_fields(text) for text in texts.to_pylist()], pa.string()
        )

    return lines.withColumn("line_text", project_fields("line_text"))


def _parse_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        parsed = json.loads(text or "", parse_int=float, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _project_trip_fields(text: str | None) -> str | None:
    def serialize(value: object) -> str:
        if isinstance(value, float):
            return repr(value).replace("inf", "1e999")
        return "[]" if isinstance(value, dict | list) else json.dumps(value)

    if (document := _parse_object(text)) is None:
        return text
    return (
        "{"
        + ",".join(
            f'"{name}":{serialize(document.get(name))}' for name in _TRIP_JSON_TYPES
        )
        + "}"
    )


def _iter_json_fields(document: dict) -> Iterator[tuple[str, str]]:
    stack = [(_ROOT_PATH, document)]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += (
                (f"{path}/{name.replace('~', '~0').replace('/', '~1')}", child)
                for name, child in value.items()
            )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_ids_by_field: dict[tuple[str, str, str], list[int]] = {}
        for file_name, line_id, text in zip(*batch.to_pydict().values(), strict=True):
            if (document := _parse_object(text)) is not None:
                for path, json_type in _iter_json_fields(document):
                    line_ids_by_field.setdefault(
                        (file_name, path, json_type), []
                    ).append(line_id)
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        rows = [
            (
                file_name,
                path.encode(errors="replace").decode(),
                json_type,
                len(line_ids),
                min(line_ids),
            )
            for (file_name, path, json_type), line_ids in line_ids_by_field.items()
        ]
        if rows:
            column_names = [
                "file_name",
                "path",
                "json_type",
                "line_count",
                "first_line",
            ]
            yield pa.record_batch(list(zip(*rows, strict=True)), column_names)
