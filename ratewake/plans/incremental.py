"""Update Silver and Gold with incremental merges instead of full rebuilds.

A merged Silver table stores each day's values with the load order of their source Bronze row.
This makes merges idempotent and independent of arrival order.
A merge writes only inserted or updated rows, as a new revision. Readers select the latest revision of each day.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lit,
    max_by,
    struct,
    trunc,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import StructType

from ratewake.datasets import (
    BRONZE_BARS,
    BRONZE_RATES,
    DATE,
    GOLD_FEATURES,
    INT,
    LONG,
    SILVER_BARS,
    SILVER_RATES,
    TEXT,
    Dataset,
    columns,
)
from ratewake.defaults import HALF_YEAR_CLOSE, THIRD_QUARTER_CLOSE
from ratewake.operators.frames import broadcast_if_small, size_in_bytes
from ratewake.operators.quality import with_quality_gate
from ratewake.operators.series import DATE_COLUMN, latest_per_day
from ratewake.plans import silver
from ratewake.plans.gold import event_features, gated_features
from ratewake.session import (
    run_concurrently,
    materialize_and_measure,
    create_small_dataframe,
)
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import (
    Partitioning,
    WriterProgress,
    Version,
    VersionedTable,
)
from ratewake.sources.warehouse import Warehouse

BY_QUARTER = Partitioning(
    "observation_quarter", DATE, lambda: trunc(DATE_COLUMN, "quarter")
)
BY_EVENT_YEAR = Partitioning("event_year", INT, lambda: year("event_date"))

GOLD_KEY = ["instrument_id", "event_date"]

# Compact a quarter's delta layers into one when their count exceeds this limit. The base layer is not rewritten.
MOST_LAYERS = 16

_EPOCH = datetime.fromtimestamp(0, UTC)
_MICROSECOND = timedelta(microseconds=1)
_MERGED_UNTIL_KEY = "bronze_merged_until_micros"
_MERGED_VERSION_KEY = "bronze_merged_version"


@dataclass(frozen=True)
class SeriesRules:
    """Rules for deriving a Silver series from Bronze.

    ``readings`` selects the key, date, deduplication ordering columns and value columns, in that order.
    ``derive`` adds the columns that depend on earlier dates. To recompute from a given date, the only
    history it needs is the seed row: the latest earlier row that satisfies ``is_seed``.
    """

    bronze: Dataset
    readings: Callable[[DataFrame], DataFrame]
    derive: Callable[[DataFrame], DataFrame]
    is_seed: Callable[[], Column]


BAR_RULES = SeriesRules(
    BRONZE_BARS, silver.bar_readings, silver.with_daily_return, lambda: lit(True)
)

RATE_RULES = SeriesRules(
    BRONZE_RATES,
    lambda bronze: silver.rate_readings(silver.filter_main_rates(bronze), ["feed_id"]),
    lambda rates: silver.with_rate_change(rates, ["feed_id"]),
    lambda: col("has_rate"),
)


class MergedSilver:
    """A merge-on-read Silver table, partitioned by quarter, that accepts Bronze rows in any order or batching."""

    def __init__(self, location: Location, rules: SeriesRules):
        self.rules = rules
        self.key = rules.bronze.key
        empty_df = rules.readings(
            create_small_dataframe(location.spark, [], rules.bronze.schema)
        )
        self._reading = empty_df.drop(self.key).columns
        self._stored = rules.derive(empty_df).schema.toNullable()
        table_schema = StructType([*self._stored]).add("revision", LONG)
        self.table = VersionedTable(
            location, table_schema, replace(BY_QUARTER, order=(self.key, DATE_COLUMN))
        )

    @classmethod
    def of(cls, warehouse: Warehouse, rules: SeriesRules) -> "MergedSilver":
        return cls(warehouse.root / "silver" / f"merged_{rules.bronze.subject}", rules)

    def _last_revisions(self, rows: DataFrame) -> DataFrame:
        return latest_per_day(rows, [self.key], ["revision"])

    def read(self) -> DataFrame:
        """Return the latest row per series and date. Single-layer quarters skip deduplication."""
        version = self.table.version()
        quarters_with_deltas = {
            quarter for quarter, folders in version.layers().items() if len(folders) > 1
        }
        base_only_rows = self.table.read_written(
            version.snapshot_id, version.layers().keys() - quarters_with_deltas
        )
        deduplicated_rows = self._last_revisions(
            self.table.read_written(version.snapshot_id, quarters_with_deltas)
        )
        return base_only_rows.unionByName(deduplicated_rows).select(*self._stored.names)

    def compact(self) -> None:
        """Compact each quarter into a single layer."""
        layers = self.table.version().layers().values()
        self.table.rewrite(
            [folder for folders in layers if len(folders) > 1 for folder in folders],
            self._last_revisions,
        )

    def _stored_context(self, incoming: DataFrame) -> DataFrame:
        """Read the stored rows needed to recompute each series from its earliest incoming date, ``start``.

        Quarters well before all incoming dates are scanned only for series with no seed row in recent quarters.
        """
        start_dates = incoming.groupBy(self.key).agg(F.min(DATE_COLUMN).alias("start"))
        quarters = self.table.partitions()
        if not quarters:
            return self.table.read_written().join(start_dates, self.key)
        start_dates, stats = materialize_and_measure(
            start_dates,
            first_quarter=trunc(add_months(F.min("start"), -1), "quarter").cast(
                "string"
            ),
            size=size_in_bytes(start_dates, *start_dates.columns),
            first_key=F.min(self.key),
            last_key=F.max(self.key),
        )

        def read_stored_rows(series: DataFrame, partitions: set[str]) -> DataFrame:
            # Files are sorted by series key, so the range filter lets the scan skip row groups.
            in_range = col(self.key).between(stats["first_key"], stats["last_key"])
            stored = self.table.read_written(partitions=partitions).filter(in_range)
            return stored.join(broadcast_if_small(series, stats["size"]), self.key)

        older_quarters = {
            quarter for quarter in quarters if quarter < (stats["first_quarter"] or "")
        }
        is_seed = (col(DATE_COLUMN) < col("start")) & self.rules.is_seed()
        recent_rows = read_stored_rows(start_dates, set(quarters) - older_quarters)
        context = recent_rows.filter((col(DATE_COLUMN) >= col("start")) | is_seed)
        if not older_quarters:
            return context
        unseeded, unseeded_stats = materialize_and_measure(
            start_dates.join(
                recent_rows.filter(is_seed).select(self.key).distinct(),
                self.key,
                "left_anti",
            ),
            series=count("*"),
        )
        return (
            context.unionByName(
                read_stored_rows(unseeded, older_quarters).filter(is_seed)
            )
            if unseeded_stats["series"]
            else context
        )

    def changes(self, bronze: DataFrame) -> DataFrame:
        """Return the rows that merging ``bronze`` would insert or update, with any existing row in ``before``."""
        self.table.create()
        incoming = self.rules.readings(bronze)
        reading = struct(*self._reading).alias("reading")
        # All candidate seed rows of a series have a null slot, so the aggregation also selects the latest seed.
        existing = self._stored_context(incoming).select(
            self.key,
            when(col(DATE_COLUMN) >= col("start"), col(DATE_COLUMN)).alias("slot"),
            reading,
            struct(*self._stored.names).alias("before"),
            "revision",
        )
        latest = (
            incoming.select(self.key, col(DATE_COLUMN).alias("slot"), reading)
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(self.key, "slot")
            .agg(
                F.max("reading").alias("reading"),
                max_by("before", "revision").alias("before"),
            )
            .select(self.key, "reading.*", "slot", "before")
        )
        is_changed = ~struct(*self._stored.names).eqNullSafe(col("before"))
        return (
            self.rules.derive(latest)
            .filter(col("slot").isNotNull() & is_changed)
            .drop("slot")
        )

    def apply(self, changes: DataFrame, progress: WriterProgress | None = None) -> None:
        if self.table.has_reached(progress):
            return
        revised_rows = changes.drop("before").withColumn(
            "revision", lit(self.table.create().number).cast(LONG)
        )
        layers = (
            self.table.commit(
                "merge", self.table.stage(revised_rows), progress=progress
            )
            .layers()
            .values()
        )
        folders_to_compact = [
            folder
            for _, *deltas in layers
            if len(deltas) > MOST_LAYERS
            for folder in deltas
        ]
        self.table.rewrite(folders_to_compact, self._last_revisions)

    def merge(self, bronze: DataFrame, progress: WriterProgress | None = None) -> None:
        """Merge Bronze rows. Write volume scales with the number of changed rows, not the table size."""
        if not self.table.has_reached(progress):
            self.apply(self.changes(bronze), progress)

    def follow(self, bronze: VersionedTable) -> None:
        """Merge the rows appended to a Bronze table since the last merged version."""
        version = bronze.version()
        appended_rows = bronze.read_appended(
            self.table.position_of(_MERGED_VERSION_KEY) or 0, version.number
        )
        self.merge(appended_rows, WriterProgress(_MERGED_VERSION_KEY, version.number))

    def catch_up(self, bronze: DataFrame, until: datetime | None = None) -> None:
        """Merge the rows ingested since the last high-water mark and, if given, before ``until``.

        The high-water mark is committed with the rows, so an interrupted call is safe to retry.
        Rows must not arrive in Bronze after their period was merged; :meth:`follow` supports such late data.
        """
        high_water_mark = self.table.position_of(_MERGED_UNTIL_KEY)
        if high_water_mark is not None:
            bronze = bronze.filter(
                col("ingested_at") >= _EPOCH + high_water_mark * _MICROSECOND
            )
        if until is None:
            end_micros = bronze.agg(unix_micros(F.max("ingested_at")) + 1).first()[0]
        else:
            end_micros = (until - _EPOCH) // _MICROSECOND
        self.table.create()
        if end_micros is not None:
            increment = bronze.filter(
                col("ingested_at") < _EPOCH + end_micros * _MICROSECOND
            )
            self.merge(increment, WriterProgress(_MERGED_UNTIL_KEY, end_micros))


def refresh_incrementally(
    warehouse: Warehouse, instruments: DataFrame, today: date
) -> Version:
    """Merge new Bronze rows into Silver and publish Gold from the result, applying the standard quality gates."""

    def merge_and_validate(spec: tuple[SeriesRules, Dataset]) -> DataFrame:
        rules, dataset = spec
        table = MergedSilver.of(warehouse, rules)
        table.follow(warehouse.tables[rules.bronze.name])
        return with_quality_gate(
            table.read().select(*dataset.schema.names),
            [dataset.key],
            dataset.rules,
            today,
        )

    bars, rates = run_concurrently(
        warehouse.spark,
        merge_and_validate,
        [(BAR_RULES, SILVER_BARS), (RATE_RULES, SILVER_RATES)],
    )
    return warehouse.gold_features.publish(
        gated_features(bars, rates, instruments, today)
    )


def _merge_by_period(
    spark: SparkSession, data_dir: str, rules: SeriesRules, cutoffs: Sequence[datetime]
) -> DataFrame:
    location = Location.scratch(spark) / f"silver_{rules.bronze.subject}"
    table = MergedSilver(location, rules)
    for until in (*cutoffs, None):
        table.catch_up(read_input(spark, data_dir, rules.bronze.name), until)
    return table.read()


def silver_bars_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (HALF_YEAR_CLOSE, THIRD_QUARTER_CLOSE),
) -> DataFrame:
    """Build Silver bars incrementally; ``last_increment`` is the ingestion period of each day's latest row."""
    period_index = sum(
        ((col("ingested_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    bars = _merge_by_period(spark, data_dir, BAR_RULES, cutoffs)
    return bars.select(*SILVER_BARS.schema.names, period_index.alias("last_increment"))


def silver_rates_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (HALF_YEAR_CLOSE, THIRD_QUARTER_CLOSE),
) -> DataFrame:
    """Build Silver rates incrementally; ``is_filled`` flags forward-filled rates."""
    is_filled = col("rate_pct").isNotNull() & ~col("has_rate")
    rates = _merge_by_period(spark, data_dir, RATE_RULES, cutoffs)
    return rates.select(*SILVER_RATES.schema.names, is_filled.alias("is_filled"))


def merged_gold_table(location: Location) -> VersionedTable:
    """Return a Gold table partitioned by event year. ``merge_action`` is ``retained`` until a row's key is upserted."""
    column_types = {field.name: field.dataType for field in GOLD_FEATURES.schema}
    return VersionedTable(
        location, columns(**column_types, merge_action=TEXT), BY_EVENT_YEAR
    )


def merge_gold(table: VersionedTable, features: DataFrame) -> None:
    """Upsert features by instrument and event date in a single commit. No rows are deleted."""
    existing_keys = table.read().select(*GOLD_KEY, lit("matched").alias("merge_action"))
    updates = features.join(existing_keys, GOLD_KEY, "left").fillna(
        "inserted", "merge_action"
    )
    table.upsert(updates, GOLD_KEY)


def gold_merge_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime = HALF_YEAR_CLOSE
) -> DataFrame:
    """Write Gold as of ``cutoff``, upsert the current features and return the merged rows."""

    def build_features(ingestion_filter: Column) -> DataFrame:
        return event_features(
            silver.clean_bars(
                read_input(spark, data_dir, "bronze_bars").filter(ingestion_filter)
            ),
            silver.clean_rates(
                read_input(spark, data_dir, "bronze_rates").filter(ingestion_filter)
            ),
            read_input(spark, data_dir, "instruments"),
        )

    table = merged_gold_table(Location.scratch(spark) / GOLD_FEATURES.name)
    table.overwrite(
        build_features(col("ingested_at") < cutoff).withColumn(
            "merge_action", lit("retained")
        )
    )
    merge_gold(table, build_features(lit(True)))
    return table.read().select(
        *GOLD_FEATURES.schema.names, "event_year", "merge_action"
    )
