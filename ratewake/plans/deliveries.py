"""Source definitions and row validation rules for the two delivery types: price files and rate documents.

A deliveries DataFrame has ``delivery_id``, the source's series key columns, ``received_at``, ``forced`` and
``content``. Parsing and validation run within the task that holds the file.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    min_by,
    posexplode_outer,
    split,
    struct,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from ratewake.datasets import (
    BAR_VALUE_COLUMNS,
    BOOLEAN,
    BRONZE_BARS,
    BRONZE_RATES,
    INSTANT,
    LONG,
    Dataset,
    columns,
)
from ratewake.functions.dates import SECONDS_PER_MINUTE, parse_day, utc_day
from ratewake.functions.documents import sha256
from ratewake.functions.numbers import parse_number
from ratewake.functions.text import empty_to_null
from ratewake.functions.verdicts import first_match, joined_matches
from ratewake.operators.frames import evaluate_once, repartition_if_small, union_all
from ratewake.operators.ordered import running
from ratewake.operators.series import DATE_COLUMN
from ratewake.session import run_concurrently
from ratewake.sources.bar_csv import split_bar_files
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.landing import LandingFolder
from ratewake.sources.rate_json import flatten_rate_documents

# The plausible range of a policy rate, in percent. Both bounds are inclusive.
LOWEST_RATE, HIGHEST_RATE = -5, 20


def _date_rejection_conditions() -> dict[str, Column]:
    return {
        "bad_date": col(DATE_COLUMN).isNull(),
        "future_date": col(DATE_COLUMN) > utc_day("received_at"),
    }


def validate_bars(rows: DataFrame) -> DataFrame:
    """Parse ``raw`` into typed columns and add ``rejection_reason``, which is null for valid rows."""
    parsed = evaluate_once(
        rows,
        observation_date=parse_day(col("raw")[DATE_COLUMN]),
        **{name: parse_number(col("raw")[name]) for name in BAR_VALUE_COLUMNS},
    )
    field_errors = joined_matches(
        {
            **_date_rejection_conditions(),
            **{
                f"bad_{name.removesuffix('_price')}": col(name).isNull()
                for name in BAR_VALUE_COLUMNS
            },
            "open_not_positive": col("open_price") <= 0,
            "close_not_positive": col("close_price") <= 0,
        }
    )
    high_low_error = when(col("high_price") < col("low_price"), "high_below_low")
    return parsed.withColumn(
        "rejection_reason", coalesce(empty_to_null(field_errors), high_low_error)
    )


def validate_rates(rows: DataFrame) -> DataFrame:
    """Parse ``raw`` into typed columns and add ``rejection_reason``, which is null for valid rows."""
    parsed = evaluate_once(
        rows,
        observation_date=parse_day(col("raw")[DATE_COLUMN]),
        rate_pct=col("raw.rate_pct"),
    )
    rejection_conditions = {
        **_date_rejection_conditions(),
        "bad_rate": col("rate_pct").isNull(),
        "rate_out_of_range": ~col("rate_pct").between(LOWEST_RATE, HIGHEST_RATE),
    }
    return parsed.withColumn(
        "rejection_reason", empty_to_null(joined_matches(rejection_conditions))
    )


@dataclass(frozen=True)
class Source:
    """Storage, parsing and validation config for a delivery type. ``archive`` is the table of its deliveries."""

    name: str
    label: str
    bronze: Dataset
    series: tuple[str, ...]
    extension: str
    archive: str
    archive_id: str
    archive_content: str
    parse: Callable[[DataFrame], DataFrame]
    validate: Callable[[DataFrame], DataFrame]

    @property
    def delivery_schema(self) -> StructType:
        key_types = {name: self.bronze.schema[name].dataType for name in self.series}
        return columns(
            delivery_id=LONG, **key_types, received_at=INSTANT, forced=BOOLEAN
        )

    def rows(self, deliveries: DataFrame) -> DataFrame:
        """Parse and validate deliveries. An empty delivery yields one placeholder row with a null ``row_seq``."""
        return self.validate(self.parse(deliveries))

    def archived(self, spark: SparkSession, data_dir: str) -> DataFrame:
        renames = {self.archive_id: "delivery_id", self.archive_content: "content"}
        return read_input(spark, data_dir, self.archive).withColumnsRenamed(renames)

    def archived_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.rows(
            repartition_if_small(self.archived(spark, data_dir), "delivery_id")
        )

    def landing(self, root: Location) -> LandingFolder:
        return LandingFolder(root / self.name, self.extension, self.delivery_schema)

    def land_archive(self, data_dir: str, root: Location) -> LandingFolder:
        """Write every archived delivery to the landing folder under ``root``."""
        folder = self.landing(root)
        folder.land(self.archived(root.spark, data_dir))
        return folder


BARS = Source(
    name="bars",
    label="BAR_FEED",
    bronze=BRONZE_BARS,
    series=("instrument_id",),
    extension="csv",
    archive="bar_files",
    archive_id="file_id",
    archive_content="csv_text",
    parse=split_bar_files,
    validate=validate_bars,
)

RATES = Source(
    name="rates",
    label="RATE_FEED",
    bronze=BRONZE_RATES,
    series=("feed_id", "rate_type"),
    extension="json",
    archive="rate_payloads",
    archive_id="payload_id",
    archive_content="payload",
    parse=flatten_rate_documents,
    validate=validate_rates,
)

SOURCES = (BARS, RATES)


def is_data_row() -> Column:
    return col("row_seq").isNotNull()


def is_valid() -> Column:
    return is_data_row() & col("rejection_reason").isNull()


def is_rejected() -> Column:
    return is_data_row() & col("rejection_reason").isNotNull()


def _parse_landed(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    folder = source.land_archive(data_dir, Location.scratch(spark))
    rows = source.parse(folder.open(folder.receipts())).filter(is_data_row())
    return rows.withColumnRenamed("delivery_id", source.archive_id)


def _validate_archived(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    rows = source.archived_rows(spark, data_dir).filter(is_data_row())
    return rows.withColumnRenamed("delivery_id", source.archive_id)


def bar_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the price files and read them by header name, as untrimmed strings with Bronze column names."""
    return _parse_landed(spark, data_dir, BARS).select("file_id", "row_seq", "raw.*")


def rate_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the rate documents and flatten them to one row per observation, in document order."""
    return _parse_landed(spark, data_dir, RATES).select(
        "payload_id", "row_seq", "series_key", "raw.*"
    )


def bar_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered price row with its typed values and rejection reasons."""
    rows = _validate_archived(spark, data_dir, BARS)
    return rows.select(
        "file_id", "row_seq", DATE_COLUMN, *BAR_VALUE_COLUMNS, "rejection_reason"
    )


def rate_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered rate observation with its typed values and rejection reasons."""
    rows = _validate_archived(spark, data_dir, RATES)
    return rows.select(
        "payload_id", "row_seq", DATE_COLUMN, "rate_pct", "rejection_reason"
    )


def summarize_daily_rejections(rows: DataFrame) -> DataFrame:
    """Summarize delivery count, row count, rejection ratio and most frequent rejection code per day received."""
    rejection_codes = when(is_rejected(), split("rejection_reason", ";"))
    # Exploding repeats a row for each code, so count rows and deliveries only on the first occurrence.
    is_first_occurrence = coalesce("code_no", lit(0)) == 0
    counts_by_code = (
        rows.select(
            utc_day("received_at").alias("received_day"),
            "row_seq",
            posexplode_outer(rejection_codes).alias("code_no", "code"),
        )
        .groupBy("received_day", "code")
        .agg(
            count_if(is_first_occurrence & (coalesce("row_seq", lit(1)) == 1)).alias(
                "deliveries"
            ),
            count_if(is_first_occurrence & is_data_row()).alias("rows"),
            count_if(col("code_no") == 0).alias("rejected"),
            count("code").alias("mentions"),
        )
    )
    return counts_by_code.groupBy("received_day").agg(
        F.sum("deliveries").alias("delivery_count"),
        F.sum("rows").alias("row_count"),
        F.sum("rejected").alias("rejected_count"),
        try_divide(F.sum("rejected"), F.sum("rows")).alias("rejected_ratio"),
        min_by("code", struct(-col("mentions"), "code")).alias("top_reason"),
    )


def fingerprint_deliveries(
    deliveries: DataFrame, series_keys: tuple[str, ...]
) -> DataFrame:
    """Hash each delivery's content and classify it as its series' first of the day, a duplicate or a change."""
    digests = deliveries.select(
        "delivery_id",
        *series_keys,
        "received_at",
        utc_day("received_at").alias("received_day"),
        sha256(coalesce("content", lit(""))).alias("content_sha256"),
    )
    with_previous = running(
        digests,
        "previous",
        F.max,
        struct("received_at", "delivery_id", "content_sha256"),
        keys=[*series_keys, "received_day"],
        order=["received_at", "delivery_id"],
        block=floor(unix_seconds("received_at") / SECONDS_PER_MINUTE),
        inclusive=False,
    )
    previous_digest = col("previous.content_sha256")
    rules = {
        "first": previous_digest.isNull(),
        "skip": previous_digest == col("content_sha256"),
    }
    return with_previous.select(
        "delivery_id", "content_sha256", first_match(rules, "changed").alias("decision")
    )


def union_source_reports(
    spark: SparkSession, build_report: Callable[[Source], DataFrame]
) -> DataFrame:
    """Union the reports of both sources, adding a leading ``source`` column to identify each."""

    def build_labelled_report(source: Source) -> DataFrame:
        return build_report(source).select(lit(source.name).alias("source"), "*")

    return union_all(run_concurrently(spark, build_labelled_report, SOURCES))


def rejected_ratio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejection ratio and top rejection reason per source and day, to detect a degrading feed."""
    return union_source_reports(
        spark,
        lambda source: summarize_daily_rejections(
            source.archived_rows(spark, data_dir)
        ),
    )


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish same-day duplicate deliveries from same-day corrections by content hash."""
    return union_source_reports(
        spark,
        lambda source: fingerprint_deliveries(
            source.archived(spark, data_dir), source.series
        ),
    )
