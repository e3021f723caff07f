"""Warehouse layout: six tables across Bronze, Silver and Gold, plus the operations and audit tables."""

import logging
from collections.abc import Collection, Iterator
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from ratewake import datasets
from ratewake.datasets import BOOLEAN, DATE, Dataset
from ratewake.functions.dates import utc_day
from ratewake.operators.quality import GATE_COLUMN, require_schema
from ratewake.operators.series import days_since_previous
from ratewake.session import observe_metrics, create_small_dataframe, sql_with_views
from ratewake.sources.files import Location
from ratewake.sources.inputs import INPUT_SCHEMAS, input_path
from ratewake.sources.tables import Partitioning, StagedWrite, Version, VersionedTable

log = logging.getLogger(__name__)

BY_INGESTION_DAY = Partitioning("ingestion_day", DATE, lambda: utc_day("ingested_at"))


class GatedTable(VersionedTable):
    """A Silver or Gold table that publishes series passing the quality gate and withholds the rest.

    Passing and failing rows are written in one pass, to separate partitions, and committed as one version.
    """

    def __init__(self, location: Location, dataset: Dataset):
        super().__init__(
            location,
            dataset.schema,
            Partitioning(GATE_COLUMN, BOOLEAN, lambda: col(GATE_COLUMN)),
        )
        self.dataset = dataset

    def read(self, snapshot_id: str | None = None) -> DataFrame:
        """Read the rows of series that passed the quality gate."""
        return self.read_written(snapshot_id, ["true"]).drop(GATE_COLUMN)

    def read_held(self, snapshot_id: str | None = None) -> DataFrame:
        """Read the rows of series that failed the quality gate."""
        return self.read_written(snapshot_id, ["false"]).drop(GATE_COLUMN)

    def stage_with_report(
        self, gated_df: DataFrame
    ) -> tuple[StagedWrite, dict[str, Any]]:
        """Stage rows with their quality gate result, collecting profiling metrics during the write."""
        schema = self.schema()
        date_column = self.dataset.rules.date_column
        require_schema(
            schema, gated_df.drop(GATE_COLUMN).schema, f"a write to {self.name}"
        )
        observed_df, observation = observe_metrics(
            gated_df.withColumn(
                "_step", days_since_previous([self.dataset.key], date_column)
            ),
            {
                "row_count": count("*"),
                "published_count": count_if(GATE_COLUMN),
                "duplicate_count": count_if(col("_step") == 0),
                "first_date": F.min(date_column).cast("string"),
                "last_date": F.max(date_column).cast("string"),
                **{
                    f"null_{name}": count_if(col(name).isNull())
                    for name in schema.names
                },
            },
        )
        folders = self._write(observed_df.select(*schema.names, GATE_COLUMN))
        report = observation.get
        log.info("%s: %s", self.name, report)
        return StagedWrite(folders, report["published_count"]), report

    def publish(self, gated_df: DataFrame) -> Version:
        """Overwrite the table with ``gated_df`` and record its profiling report in the version's notes."""
        staged, report = self.stage_with_report(gated_df)
        return self.commit("overwrite", staged, notes={"report": report})


class Warehouse:
    """Catalog of the tables under ``root``. Constructing it performs no file I/O."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self.root = root
        self.bronze_bars = self._bronze(datasets.BRONZE_BARS)
        self.bronze_rates = self._bronze(datasets.BRONZE_RATES)
        self.quarantine = VersionedTable(
            root / "bronze" / "rejected_records", datasets.QUARANTINE_SCHEMA
        )
        self.silver_bars = self._gated(datasets.SILVER_BARS)
        self.silver_rates = self._gated(datasets.SILVER_RATES)
        self.gold_features = self._gated(datasets.GOLD_FEATURES)
        self.layers: dict[str, list[VersionedTable]] = {
            "bronze": [self.bronze_bars, self.bronze_rates, self.quarantine],
            "silver": [self.silver_bars, self.silver_rates],
            "gold": [self.gold_features],
        }
        self.tables = {
            table.name: table for tables in self.layers.values() for table in tables
        }

    def _bronze(self, dataset: Dataset) -> VersionedTable:
        return VersionedTable(
            self.root / dataset.layer / dataset.name, dataset.schema, BY_INGESTION_DAY
        )

    def _gated(self, dataset: Dataset) -> GatedTable:
        return GatedTable(self.root / dataset.layer / dataset.name, dataset)

    @classmethod
    def scratch(
        cls, spark: SparkSession, history_dir: str | None = None
    ) -> "Warehouse":
        """Create a temporary warehouse, seeded with the Bronze history in ``history_dir`` if given."""
        warehouse = cls(Location.scratch(spark))
        if history_dir:
            warehouse.adopt_history(history_dir)
        return warehouse

    @classmethod
    def given_or_scratch(
        cls, spark: SparkSession, warehouse_dir: str | None
    ) -> "Warehouse":
        return cls(Location.given_or_scratch(spark, warehouse_dir))

    def adopt_history(self, data_dir: str) -> None:
        """Register the existing Bronze data in ``data_dir`` without copying it."""
        for table in (self.bronze_bars, self.bronze_rates):
            table.adopt(input_path(data_dir, table.name))

    def bootstrap(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for table in self.tables.values():
            table.create()

    def operations(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> VersionedTable:
        """Return a table for jobs' operational metadata."""
        return VersionedTable(self.root / "operations" / name, schema, partitioning)

    def sql(
        self, statement: str, layers: Collection[str] = ("bronze", "silver", "gold")
    ) -> DataFrame:
        """Run a SQL statement with each table's current version available as the view ``<layer>_<name>``.

        Opening a table triggers a file listing, so omit layers that the statement does not need.
        """
        views = {
            f"{layer}_{table.name.removeprefix(layer + '_')}": table.read()
            for layer in layers
            for table in self.layers[layer]
        }
        return sql_with_views(self.spark, statement, views)

    def version_log(self) -> DataFrame:
        """Return the version history of the six tables in the ``table_snapshots`` schema used by reports."""
        entries = (
            entry
            for layer, tables in self.layers.items()
            for table in tables
            for entry in _log_entries(f"{datasets.PRODUCT}.{layer}.{table.name}", table)
        )
        return create_small_dataframe(
            self.spark, entries, INPUT_SCHEMAS["table_snapshots"]
        )


def _log_entries(table_id: str, table: VersionedTable) -> Iterator[dict[str, Any]]:
    """Yield one entry per version. The total row count is unknown after an adopt or merge, as neither computes it."""
    total_records: int | None = 0
    for version in table.history():
        if version.operation == "overwrite":
            total_records = version.rows_written
        elif version.operation in ("adopt", "merge"):
            total_records = None
        elif version.operation == "append" and total_records is not None:
            total_records += version.rows_written
        yield {
            "table_id": table_id,
            "snapshot_id": version.snapshot_id,
            "parent_id": version.parent_id,
            "committed_at": datetime.fromisoformat(version.committed_at),
            "write_mode": version.operation,
            "total_records": total_records,
            "metadata_location": table.version_file(version.number).qualified(),
            "table_columns": [
                {
                    "column_name": field.name,
                    "data_type": field.dataType.simpleString(),
                    "is_required": False,
                }
                for field in StructType.fromJson(version.schema)
            ],
        }
