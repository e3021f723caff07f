"""Secret detection by pattern matching and randomness testing, using only built-in expressions.

Every long token of key-like characters is run through the tests in :mod:`ratewake.llm.randomness`. Tokens for which
the null hypothesis of randomness is rejected are discarded, and all others are reported as ``random``. P-value
thresholds come from the Benjamini-Hochberg procedure over the whole corpus, so that at most about
``false_discovery_rate`` of the rejected tokens are truly random. Test power and the fraction of benign tokens
depend on encoding and length, so each combination of encoding and log2 length bucket has its own threshold.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    log10,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ratewake.functions.arrays import let
from ratewake.llm.corpus import read_repartitioned
from ratewake.llm.randomness import run_randomness_tests
from ratewake.llm.rows import text_or_empty, with_struct_fields

# Secret kinds, in the order used to break ties between spans with the same start.
SECRET_KINDS = ("assign", "access", "hex", "random")
PATTERN_KINDS = SECRET_KINDS[:3]

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"

MIN_TOKEN_CHARS = 20
FALSE_DISCOVERY_RATE = 0.01

_TOKEN_PATTERN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN_CHARS},}}"

# P-values are rounded up to 10 ** (-level / 20), so thresholds can be computed from counts without a global sort.
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-30
_SUMS_PER_BLOCK = 256


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty array. Appending copies the array, so long arrays are summed in blocks."""

    def accumulate(start: Column, terms: Column) -> Column:
        return aggregate(
            terms,
            array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SUMS_PER_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SUMS_PER_BLOCK))

    def accumulate_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(accumulate(lit(0), totals), 1, size(blocks))
        return zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                accumulate(offset, block), 2, _SUMS_PER_BLOCK
            ),
        )

    return flatten(let(let(values, split_into_blocks), accumulate_blocks))


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return ``(start, rank, end)`` for each leftmost, non-overlapping match that passes the optional ``predicate``.

    Spark returns the matches but not their offsets, so these are computed from cumulative gap and match lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        rank = lit(SECRET_KINDS.index(kind))
        span = struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        return when(predicate(match), span) if predicate else span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, array_compact(zip_with(matches, ends, build_span))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _score_token(token: Column) -> Column:
    """Return a token's test ``family`` (encoding and length bucket) and its ``level`` of evidence against randomness."""

    def build_score(result: Column) -> Column:
        length_bucket = length(F.bin(floor(length(token) / MIN_TOKEN_CHARS)))
        level = floor(
            -_LEVELS_PER_DECADE * log10(greatest(result["p_value"], lit(_MIN_P_VALUE)))
        )
        return struct(
            concat_ws(" ", result["encoding"], length_bucket).alias("family"),
            level.alias("level"),
        )

    return let(run_randomness_tests(token), build_score)


def compute_rejection_thresholds(
    df: DataFrame,
    *,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> dict[str, int]:
    """Return each family's minimum evidence level for rejecting randomness, omitting families with no rejections.

    Each distinct token counts as one hypothesis, regardless of its frequency. There are fewer than 200 families.
    """
    tokens_df = df.select(
        explode(regexp_extract_all(text_or_empty(text), lit(_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    scored_df = tokens_df.select(
        xxhash64("token"), inline(array(_score_token(col("token"))))
    ).distinct()
    family_window = Window.partitionBy("family")
    rank_fraction = F.sum("count").over(family_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(family_window)
    p_value = F.pow(10, -col("level") / _LEVELS_PER_DECADE)
    levels_df = (
        scored_df.groupBy("family", "level")
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
    )
    return dict(
        levels_df.filter(p_value <= col("allowed"))
        .groupBy("family")
        .agg(F.min("level"))
        .collect()
    )


def secret_spans(text: Column, thresholds: Mapping[str, int]) -> Column:
    """Return ``(kind, start, end)`` for each secret in a non-null text, given :func:`compute_rejection_thresholds` output."""
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"), lit(list(thresholds.values()))
    )

    def is_long_enough(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_random(score: Column) -> Column:
        return coalesce(
            score["level"] < try_element_at(threshold_map, score["family"]), lit(True)
        )

    def with_kind(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = concat(
        _match_spans(text, "assign", ASSIGNMENT_PATTERN, is_long_enough),
        _match_spans(text, "access", ACCESS_KEY_PATTERN),
        _match_spans(text, "hex", HEX_KEY_PATTERN),
        _match_spans(
            text,
            "random",
            _TOKEN_PATTERN,
            lambda token: let(_score_token(token), is_random),
        ),
    )
    return transform(sort_array(spans), with_kind)


def find_secrets(
    df: DataFrame,
    *,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)``, sorted by start. Texts are scanned twice and never shuffled.

    Offsets are zero-based code points with an exclusive end. An assignment's span includes the variable name. Spans
    of different kinds may overlap. Null and empty texts have no spans, and duplicate rows get identical results.
    """
    thresholds = compute_rejection_thresholds(
        df, text=text, false_discovery_rate=false_discovery_rate
    )
    secrets = let(
        text_or_empty(text), lambda full_text: secret_spans(full_text, thresholds)
    )
    return with_struct_fields(df, struct(secrets.alias("secrets")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_secrets(read_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )
