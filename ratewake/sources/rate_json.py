"""Flatten SDMX-JSON rate documents, in which each observation references its date by index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    element_at,
    flatten,
    from_json,
    get,
    map_entries,
    posexplode_outer,
    reverse,
    struct,
    transform,
    try_element_at,
    when,
)

from ratewake.datasets import DOUBLE, TEXT, columns
from ratewake.functions.arrays import has_duplicates, let, or_empty
from ratewake.functions.documents import (
    array_at,
    map_at,
    cast_string_at,
    string_at,
    with_document,
)
from ratewake.functions.numbers import parse_number
from ratewake.functions.text import empty_to_null, matches
from ratewake.operators.frames import evaluate_once

RAW_SCHEMA = columns(observation_date=TEXT, rate_pct=DOUBLE)

# Keep values as variants so that an unexpected type only affects its own observation.
_SERIES_SCHEMA = "observations map<string,variant>"

_SERIES_PATH = "$.dataSets[0].series"
_PERIODS_PATH = "$.structure.dimensions.observation[0].values"
_INDEX_PATTERN = "0|[1-9][0-9]*"


def _deduplicate_map_entries(json_map: Column) -> Column:
    """Return the entries of a parsed JSON map. A duplicate key keeps its first position and its last value."""

    def deduplicate(entries: Column) -> Column:
        def get_last_entry(key: Column) -> Column:
            return element_at(
                entries, -array_position(reverse(entries["key"]), key).cast("int")
            )

        unique_entries = transform(array_distinct(entries["key"]), get_last_entry)
        return when(has_duplicates(entries["key"]), unique_entries).otherwise(entries)

    return let(or_empty(map_entries(json_map)), deduplicate)


def _parse_observations(series: Column, periods: Column) -> Column:
    """Parse the observations of one ``(key, JSON text)`` series and look up each one's period by index."""
    is_object = map_at(
        try_element_at("typed_series", series["key"]), "$.observations"
    ).isNotNull()
    return transform(
        _deduplicate_map_entries(
            when(is_object, from_json(series["value"], _SERIES_SCHEMA)["observations"])
        ),
        lambda entry: struct(
            series["key"].alias("series_key"),
            get(
                periods,
                when(
                    matches(entry["key"], _INDEX_PATTERN), entry["key"].try_cast("int")
                ),
            ).alias("period"),
            entry["value"].alias("values"),
        ),
    )


def flatten_rate_documents(documents: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per observation, with ``row_seq``, ``series_key`` and ``raw``.

    A malformed or empty document yields one row with a null ``row_seq``, so it still gets a validation result.
    Dates are looked up before the explode to avoid copying the periods array into every row.
    """
    passthrough_cols = [column for column in documents.columns if column != "content"]
    # Variants preserve value types but sort their keys; maps parsed by from_json preserve document order.
    dataset_json = get(from_json("content", "dataSets array<string>")["dataSets"], 0)
    documents = evaluate_once(
        with_document(documents, "content"),
        series=_deduplicate_map_entries(
            from_json(dataset_json, "series map<string,string>")["series"]
        ),
        typed_series=map_at(col("document"), _SERIES_PATH),
        periods=array_at(col("document"), _PERIODS_PATH),
    )
    observations = flatten(
        transform("series", lambda series: _parse_observations(series, col("periods")))
    )
    exploded_df = documents.select(
        *passthrough_cols, posexplode_outer(observations).alias("index", "observation")
    )
    # Casting a variant to a string is expensive, and the checks below reference each string several times.
    exploded_df = evaluate_once(
        exploded_df,
        day_text=string_at(col("observation.period"), "$.id"),
        rate_text=cast_string_at(col("observation.values"), "$[0]"),
    )
    raw = struct(empty_to_null(col("day_text")), parse_number(col("rate_text"))).cast(
        RAW_SCHEMA
    )
    return exploded_df.select(
        *passthrough_cols,
        (col("index") + 1).alias("row_seq"),
        "observation.series_key",
        raw.alias("raw")
    )
