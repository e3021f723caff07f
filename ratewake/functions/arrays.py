"""Helpers for array columns. Null arrays are treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    exists,
    lit,
    sort_array,
    transform,
    try_element_at,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def or_empty(items: Column) -> Column:
    return coalesce(items, array())


def has_items(items: Column) -> Column:
    return coalesce(array_size(items), lit(0)) > 0


def has_null(items: Column) -> Column:
    return exists(or_empty(items), lambda item: item.isNull())


def has_duplicates(items: Column) -> Column:
    return array_size(or_empty(items)) > array_size(array_distinct(or_empty(items)))


def find_last(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element that satisfies ``predicate``, or null if none does."""
    return try_element_at(F.filter(items, predicate), lit(-1))


def join_sorted_names(names: Column) -> Column:
    """Return the distinct names as a comma-separated string, sorted by code point."""
    return array_join(sort_array(array_distinct(or_empty(names))), ",")
