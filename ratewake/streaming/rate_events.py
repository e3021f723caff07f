"""Publish rate change events as observations arrive, and correct or withdraw them when rates are revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from ratewake.datasets import DATE, DOUBLE, LONG, SILVER_RATES, TEXT, columns
from ratewake.functions.verdicts import first_match
from ratewake.operators.series import DATE_COLUMN
from ratewake.plans.gold import direction
from ratewake.plans.incremental import RATE_RULES, MergedSilver
from ratewake.session import materialize
from ratewake.sources.files import Location
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import WriterProgress, VersionedTable
from ratewake.streaming.replay import replay
from ratewake.streaming.sinks import foreach_batch_writer

RATE_CHANGELOG_SCHEMA = columns(
    sequence_no=LONG,
    action=TEXT,
    feed_id=LONG,
    event_date=DATE,
    rate_pct=DOUBLE,
    rate_change_bps=DOUBLE,
)


class RateChangePublisher:
    """Maintains the Silver rates table and an append-only changelog of rate change events."""

    def __init__(self, root: Location):
        self.rates = MergedSilver(root / SILVER_RATES.name, RATE_RULES)
        self.announcements = VersionedTable(
            root / "rate_announcements", RATE_CHANGELOG_SCHEMA
        )

    def take(self, bronze_df: DataFrame, progress: WriterProgress) -> None:
        """Merge observations and log the events that are ``new``, ``corrected`` or ``withdrawn``.

        The changelog is written first: until the rates are merged, a retried batch yields the same changes.
        """
        if self.rates.table.has_reached(progress):
            return
        changes_df = materialize(self.rates.changes(bronze_df))
        was_event = coalesce("before.rate_change_bps", lit(0)) != 0
        is_event = coalesce("rate_change_bps", lit(0)) != 0
        has_changed = struct("rate_pct", "rate_change_bps") != struct(
            "before.rate_pct", "before.rate_change_bps"
        )
        action = first_match(
            {
                "new": is_event & ~was_event,
                "withdrawn": was_event & ~is_event,
                "corrected": is_event & has_changed,
            }
        )
        sequence_no = lit(self.announcements.create().number)
        changelog_df = changes_df.withColumns(
            {
                "sequence_no": sequence_no,
                "action": action,
                "event_date": col(DATE_COLUMN),
            }
        )
        self.announcements.append(
            changelog_df.dropna(subset="action").to(RATE_CHANGELOG_SCHEMA), progress
        )
        self.rates.apply(changes_df, progress)

    def stream(self, bronze_df: DataFrame, checkpoint: Location) -> DataStreamWriter:
        return foreach_batch_writer(bronze_df, checkpoint, self.take)

    def standing_events(self) -> DataFrame:
        """Return the latest state of each event in the changelog, excluding withdrawn events."""
        latest = F.max(
            struct("sequence_no", "action", "rate_pct", "rate_change_bps")
        ).alias("latest")
        return (
            self.announcements.read()
            .groupBy("feed_id", "event_date")
            .agg(latest)
            .filter(col("latest.action") != "withdrawn")
            .select(
                "feed_id", "event_date", "latest.rate_pct", "latest.rate_change_bps"
            )
            .withColumn("direction", direction())
        )


def stream_rate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the Bronze rates through the publisher and return the final set of active events."""
    publisher = RateChangePublisher(Location.scratch(spark))
    replay(read_input(spark, data_dir, "bronze_rates"), "ingested_at", publisher.stream)
    return publisher.standing_events()
