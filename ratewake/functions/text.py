"""String helpers for validating identifiers, paths and storage URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    split,
)

_S3_URI_PATTERN = r"(?s)\As3a?://([^/]++)/++(.+)\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches ``pattern``. False for null."""
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def is_empty(text: Column) -> Column:
    return coalesce(text, lit("")) == ""


def is_blank(text: Column) -> Column:
    """Check whether a string is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | matches(text, r"[ \t\r\n]*")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def is_path_segment(text: Column) -> Column:
    """Check whether an identifier is a single path segment: non-empty, with no slash or backslash."""
    return matches(text, r"[^/\\]+")


def is_path_traversal(path: Column) -> Column:
    """Check whether a path is absolute or contains a ``..`` segment."""
    return path.startswith("/") | array_contains(split(path, "/"), "..")


def parse_s3_uri(uri: Column) -> dict[str, Column]:
    """Extract ``bucket`` and ``object_path`` from an ``s3://`` or ``s3a://`` URI; both are null for anything else."""
    return {
        "bucket": empty_to_null(regexp_extract(uri, _S3_URI_PATTERN, 1)),
        "object_path": empty_to_null(regexp_extract(uri, _S3_URI_PATTERN, 2)),
    }


def snake_case(name: Column) -> Column:
    return replace(lower(name), lit(" "), lit("_"))


def concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; return null if any column is null."""
    return F.concat(*(lit(part) for part in parts))
