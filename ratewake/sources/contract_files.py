"""Load the contract registry from a directory with one YAML or JSON document per file."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    col,
    concat,
    exists,
    lit,
    map_keys,
    schema_of_variant,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ratewake.datasets import BOOLEAN, INT, TEXT
from ratewake.functions.arrays import or_empty
from ratewake.functions.documents import array_at, map_at, value_at, with_document
from ratewake.functions.verdicts import any_of, first_match
from ratewake.session import materialize
from ratewake.sources.files import Location, read_every_file
from ratewake.sources.inputs import INPUT_SCHEMAS

try:
    import yaml
except ImportError:
    yaml = None

# Name of the file-level error column, followed by its error codes.
FILE_FAULT = "file_fault"
UNREADABLE = "unreadable"
WRONG_TYPE = "wrong_type"

_CONTENT_SCHEMA = StructType(
    [
        f
        for f in INPUT_SCHEMAS["dataset_contracts"]
        if f.name not in ("file_name", "extra_keys")
    ]
)
_JSON_TYPES = {TEXT: "STRING", INT: "BIGINT", BOOLEAN: "BOOLEAN"}


def _yaml_as_json(content: str | None) -> str | None:
    """Convert YAML to JSON. Non-serializable values, such as dates, become empty objects so they fail type checks."""
    if content is None:
        return None
    if yaml is None:
        raise ImportError("reading YAML contracts needs PyYAML on the executors")
    try:
        return json.dumps(yaml.safe_load(content), default=lambda value: {})
    except (yaml.YAMLError, TypeError, ValueError):
        return None


def _has_type_mismatch(value: Column, expected_type: DataType) -> Column:
    """Recursively check whether a JSON value differs from the expected type, ignoring missing and null values."""
    actual_type = schema_of_variant(value)
    if isinstance(expected_type, StructType):
        field_mismatches = (
            _has_type_mismatch(value_at(value, f"$.{field.name}"), field.dataType)
            for field in expected_type
        )
        has_mismatch = ~actual_type.startswith("OBJECT") | any_of(field_mismatches)
    elif isinstance(expected_type, ArrayType):
        item_mismatch = exists(
            array_at(value, "$"),
            lambda item: _has_type_mismatch(item, expected_type.elementType),
        )
        has_mismatch = ~actual_type.startswith("ARRAY") | item_mismatch
    else:
        has_mismatch = (actual_type != _JSON_TYPES[expected_type]) | value.try_cast(
            expected_type
        ).isNull()
    return (actual_type != "VOID") & has_mismatch


def _unknown_keys(value: Column, schema: StructType) -> Column:
    extra_keys = array_except(or_empty(map_keys(map_at(value, "$"))), lit(schema.names))
    struct_fields = (
        field for field in schema if isinstance(field.dataType, StructType)
    )
    return concat(
        extra_keys,
        *(
            _unknown_keys(value_at(value, f"$.{field.name}"), field.dataType)
            for field in struct_fields
        ),
    )


def read_contract_files(folder: Location) -> DataFrame:
    """Parse each YAML or JSON file into an unvalidated registry row. A malformed file does not fail the read.

    ``file_fault`` flags files that are empty, are not a well-formed object, or contain a value of the wrong type.
    """

    @arrow_udf("string")
    def yaml_to_json_udf(contents: pa.Array) -> pa.Array:
        return pa.array(map(_yaml_as_json, contents.to_pylist()), contents.type)

    is_json = col("path").endswith(".json")
    content = col("content")
    document = col("document")
    json_text = when(is_json, content).otherwise(
        yaml_to_json_udf(when(~is_json, content))
    )
    files_df = read_every_file(folder, (".yaml", ".yml", ".json")).select(
        "path", json_text.alias("json")
    )
    error_conditions = {
        UNREADABLE: document.isNull(),
        WRONG_TYPE: _has_type_mismatch(document, _CONTENT_SCHEMA),
    }
    return materialize(
        with_document(files_df, "json").select(
            col("path").alias("file_name"),
            *(
                value_at(document, f"$.{field.name}")
                .try_cast(field.dataType)
                .alias(field.name)
                for field in _CONTENT_SCHEMA
            ),
            _unknown_keys(document, _CONTENT_SCHEMA).alias("extra_keys"),
            first_match(error_conditions).alias(FILE_FAULT),
        )
    )
