"""Strict parsing of untrusted JSON, and the canonical JSON serialization used for all digests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    json_object_keys,
    length,
    lit,
    lower,
    overlay,
    raise_error,
    replace,
    schema_of_variant,
    sha2,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ratewake.functions.arrays import let
from ratewake.functions.text import concat
from ratewake.operators.frames import evaluate_once

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}

# Serialized JSON never contains a raw control character, so one is a safe placeholder for an escaped backslash.
_BACKSLASH_PLACEHOLDER = "\x01"

# Spark's parser fails on a single string of 20 million characters or a parsed document of 128 MiB.
# Documents shorter than this cannot hit either limit.
_MAX_SAFE_PARSE_CHARS = 2**24


def _parse_document(text: Column) -> Column:
    """Parse a single JSON object, rejecting the trailing content that Spark's parsers silently ignore.

    The input is parsed as ``[text, hash]``: the hash is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)

    def extract_document(pair: Column) -> Column:
        is_too_large = (
            pair.isNull()
            & (length(text) > _MAX_SAFE_PARSE_CHARS)
            & json_object_keys(text).isNotNull()
        )
        size_error = raise_error(
            concat(
                "a JSON document is too large to be parsed; its SHA-256 is ",
                sha256(text),
            )
        )
        is_fully_parsed = try_variant_get(pair, "$[1]", "long") == sentinel
        return when(is_too_large, size_error).when(
            is_fully_parsed, value_at(pair, "$[0]")
        )

    document = let(
        try_parse_json(concat("[", text, ",", sentinel.cast("string"), "]")),
        extract_document,
    )
    return when(text.rlike(r"\A\s*\{"), document)


def with_document(df: DataFrame, json_column: str) -> DataFrame:
    """Parse ``json_column`` into a variant column ``document``, null unless the input is exactly one JSON object.

    Duplicate keys resolve to the last value. Spark only exposes this as a session setting, which is enabled here.
    A document that is too large for the parser fails the job instead of being treated as malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return evaluate_once(df, document=_parse_document(col(json_column)))


def value_at(document: Column, path: str) -> Column:
    return try_variant_get(document, path, "variant")


def array_at(document: Column, path: str) -> Column:
    """Return the JSON array at ``path`` as an array of variants, or null for any other type."""
    return try_variant_get(document, path, "array<variant>")


def map_at(document: Column, path: str) -> Column:
    """Return the JSON object at ``path`` as a map of variants, or null for any other type."""
    return try_variant_get(document, path, "map<string,variant>")


def cast_string_at(document: Column, path: str) -> Column:
    """Cast any value at ``path`` to a string. Cheaper than :func:`string_at` when comparing with a literal."""
    return try_variant_get(document, path, "string")


def string_at(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    return when(
        schema_of_variant(value_at(document, path)) == "STRING",
        cast_string_at(document, path),
    )


def is_number_at(document: Column, path: str) -> Column:
    type_name = schema_of_variant(value_at(document, path))
    return coalesce(type_name.rlike("^(BIGINT|DECIMAL|DOUBLE)"), lit(False))


def json_object(fields: Mapping[str, Column | str | bool]) -> Column:
    """Build a struct with fields sorted by name, as canonical JSON requires. Python values become literals."""
    return struct(*(lit(fields[name]).alias(name) for name in sorted(fields)))


def _normalize_escapes(text: Column) -> Column:
    """Lowercase Unicode escapes and escape DEL, since Spark writes uppercase escapes and leaves DEL unescaped."""
    text = replace(text, lit("\\\\"), lit(_BACKSLASH_PLACEHOLDER))
    text = replace(text, lit("\x7f"), lit("\\u007f"))
    parts = transform(
        split(text, r"\\u"),
        lambda part, index: when(index == 0, part).otherwise(
            overlay(part, lower(part.substr(1, 4)), 1)
        ),
    )
    return replace(array_join(parts, "\\u"), lit(_BACKSLASH_PLACEHOLDER), lit("\\\\"))


def canonical_json(fields: Mapping[str, Column | str | bool]) -> Column:
    """Serialize to ASCII JSON with sorted keys, no whitespace, explicit nulls and lowercase escapes.

    Build nested objects with :func:`json_object`. The result matches Python's
    ``json.dumps(value, sort_keys=True, separators=(",", ":"))``, so digests can be recomputed independently.
    """
    return let(
        to_json(json_object(fields), _WRITE_OPTIONS),
        lambda text: when(
            text.contains("\\u") | text.contains("\x7f"), _normalize_escapes(text)
        ).otherwise(text),
    )


def sha256(text: Column | str) -> Column:
    return sha2(text, 256)
