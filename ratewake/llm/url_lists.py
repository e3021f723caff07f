"""Filtering captures by the URL lists as they stood when each was fetched, in built-in expressions only.

A list's history is a log of ``(list_name, action, pattern, changed_on, listed)``: from UTC day ``changed_on`` on,
the pattern is on the list, or no longer is. ``action`` is ``block`` or ``allow``. A pattern is a host, which also
covers its subdomains, with an optional path, which also covers everything below it. Scheme, user, port, query,
fragment and case play no part in patterns or URLs, and percent escapes are decoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    try_url_decode,
    when,
)

from ratewake.functions.dates import utc_day
from ratewake.operators.frames import named, unique_column_name
from ratewake.operators.lookup import Lookup

ACTIONS = ("allow", "block")

# Optional scheme and user, a host no longer than DNS allows (group 1), optional port, path (group 2).
_URL_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9a-f:.]+\]|[^\s/?#:@]{1,254})(?::\d*)?(/[^?#]*)?(?:[?#]|\z)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def _parse_url(url: Column) -> Column:
    """``(labels, segments)`` of a host and a path. An IP address is one label, and an unreadable URL has none."""

    def part(group: int) -> Column:
        raw = regexp_extract(
            lower(btrim(coalesce(url, lit("")), lit(" \t\r\n"))), _URL_PATTERN, group
        )
        return coalesce(lower(try_url_decode(replace(raw, lit("+"), lit("%2b")))), raw)

    labels = when(part(1).rlike(_IP_ADDRESS_PATTERN), array(part(1))).otherwise(
        split(part(1), r"\.")
    )
    segments = split(part(2), "/")
    return struct(
        array_remove(labels, "").alias("labels"),
        array_remove(segments, "").alias("segments"),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_patterns(
    address: Column, label_counts: list[int], segment_counts: list[int]
) -> Column:
    """Every pattern that covers an address and has one of these numbers of labels and of segments."""
    labels = address["labels"]
    segments = address["segments"]
    suffixes = F.filter(
        lit(label_counts).cast("array<int>"), lambda count: count <= size(labels)
    )
    prefixes = F.filter(
        lit(segment_counts).cast("array<int>"), lambda count: count <= size(segments)
    )

    def below(suffix: Column) -> Column:
        host = F.slice(labels, -suffix, suffix)
        return transform(
            prefixes, lambda prefix: _build_pattern(host, F.slice(segments, 1, prefix))
        )

    return flatten(transform(suffixes, below))


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list_name, action, pattern, labels, segments, valid_from, valid_to)`` for each stay of a pattern on a list.

    ``valid_to`` is exclusive, and null while the stay lasts. ``labels`` and ``segments`` count the pattern's parts.
    Changes are first reduced to one per entry and day, so the calendar bounds every window. Listing wins over
    delisting on the same day, and a change that changes nothing is ignored. So is one without a day, a readable
    pattern, a known action or a value for ``listed``. A list without a name is a list like any other.
    """
    address = col("address")
    entry = ["list_name", "action", "pattern", "labels", "segments"]
    history = Window.partitionBy(*entry).orderBy("valid_from")
    return (
        changes.select(
            "list_name",
            "action",
            "changed_on",
            "listed",
            _parse_url(col("pattern")).alias("address"),
        )
        .select(
            "list_name",
            "action",
            _build_pattern(address["labels"], address["segments"]).alias("pattern"),
            size(address["labels"]).alias("labels"),
            size(address["segments"]).alias("segments"),
            col("changed_on").alias("valid_from"),
            "listed",
        )
        .dropna(subset=["valid_from", "listed"])
        .filter(col("action").isin(*ACTIONS) & (col("labels") > 0))
        .groupBy(*entry, "valid_from")
        .agg(bool_or("listed").alias("listed"))
        .withColumn("was_listed", lag("listed", default=False).over(history))
        .filter(col("listed") != col("was_listed"))
        .withColumn("valid_to", lead("valid_from").over(history))
        .filter("listed")
        .select(*entry, "valid_from", "valid_to")
    )


def classify_captures(
    captures: DataFrame,
    changes: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at"
) -> DataFrame:
    """Add ``verdict``, ``kept`` and the deciding entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``.

    Each capture is joined with the timelines of the patterns that cover it, and looks up in each the last interval
    that began by the day of its fetch. Of the entries then active, the longest host decides, then the longest
    path, then a block before an allowance, then the first list by name. The verdict is ``blocked``, ``allowed``
    or ``unlisted``; a URL that is null or has no possible host is ``invalid``. Blocked and invalid ones are not kept.

    A capture without a time is judged by the entries that are still listed. Repeated rows get equal verdicts.
    Only the URLs and times of listed captures are shuffled, unless they are too many to broadcast; so pass narrow
    rows if most are listed. A frequent host is spread by its URLs.
    """
    timelines = Lookup.of(
        build_validity_intervals(changes)
        .groupBy("list_name", "action", "pattern", "labels", "segments")
        .agg(sort_array(collect_list(struct("valid_from", "valid_to"))).alias("stays")),
        labels=collect_set("labels"),
        segments=collect_set("segments"),
    )
    capture = unique_column_name("capture", captures)
    entry = unique_column_name("entry", captures)
    keyed = captures.withColumn(
        capture,
        struct(named(url).alias("url"), utc_day(named(fetched_at)).alias("day")),
    )
    address = _parse_url(col(capture)["url"])
    day = col(capture)["day"]
    lengths = sorted(timelines.measured["labels"]), sorted(
        timelines.measured["segments"]
    )
    probes = keyed.select(capture, explode(array(address)).alias("address")).select(
        capture, explode(_candidate_patterns(col("address"), *lengths)).alias("pattern")
    )
    begun = F.filter("stays", lambda stay: day.isNull() | (stay["valid_from"] <= day))
    precedence = struct(
        -col("labels"), -col("segments"), col("action") != "block"
    ).alias("precedence")
    first = F.min(struct(precedence, "list_name", "action", "pattern", "stay"))
    deciding = Lookup.of(
        timelines.join(probes, "pattern", "inner", spread_by=capture)
        .withColumn("stay", try_element_at(begun, lit(-1)))
        .filter(
            col("stay").isNotNull()
            & (col("stay.valid_to").isNull() | (day < col("stay.valid_to")))
        )
        .groupBy(capture)
        .agg(first.dropFields("precedence").alias(entry))
    )
    found = col(entry)
    verdict = (
        when(found["action"] == "block", "blocked")
        .when(found["action"] == "allow", "allowed")
        .when(size(address["labels"]) > 0, "unlisted")
        .otherwise("invalid")
    )
    return (
        deciding.join(keyed, capture, spread_by=named(fetched_at))
        .withColumn("verdict", verdict)
        .withColumn("kept", col("verdict").isin("allowed", "unlisted"))
        .withColumns({name: found[name] for name in ("list_name", "pattern")})
        .withColumns({name: found["stay"][name] for name in ("valid_from", "valid_to")})
        .drop(capture, entry)
    )
