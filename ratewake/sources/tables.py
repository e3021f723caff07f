"""Versioned Parquet tables with time travel.

Spark writes every change to a new folder, and a small JSON metadata file then lists the folders that
make up the new version::

    <table>/data/write=<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>.json

Readers resolve data only through version files, so they never see an uncommitted write. Nothing is
ever deleted. Only one application may write to a table at a time.
"""

import json
import posixpath
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any, Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, to_json
from pyspark.sql.types import DataType, StructField, StructType

from ratewake.operators.frames import broadcast_if_small, size_in_bytes
from ratewake.operators.quality import SchemaMismatchError, require_schema
from ratewake.session import (
    materialize_and_measure,
    observe_metrics,
    create_small_dataframe,
)
from ratewake.sources.files import Location

type Operation = Literal[
    "create", "adopt", "add_column", "append", "overwrite", "merge", "compact"
]

_COMMIT_LOCK = threading.RLock()


class VersionNotFoundError(LookupError):
    """The table has no versions, or the requested version does not exist."""


class ConcurrentModificationError(RuntimeError):
    """A rewrite conflicted with a concurrent one and must be retried."""


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: a derived partition column and the sort order within each file."""

    column: str
    data_type: DataType
    value: Callable[[], Column]
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class WriterProgress:
    """A named writer's position, committed atomically with the data to make writes idempotent."""

    writer: str
    position: int


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to a version."""

    folders: list[str] = field(default_factory=list)
    row_count: int = 0


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds commit metadata supplied by the writer."""

    number: int
    snapshot_id: str
    parent_id: str | None
    committed_at: str
    operation: Operation
    rows_written: int
    schema: dict[str, Any]
    partition_column: str | None
    folders: list[str]
    adopted: list[str]
    progress: dict[str, int]
    notes: dict[str, Any]

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partitions
        ]

    def layers(self) -> dict[str, list[str]]:
        """Group folders by partition, oldest first. An unpartitioned table counts as a single partition."""
        grouped: dict[str, list[str]] = {}
        for folder in self.folders:
            grouped.setdefault(
                _parse_partition_value(folder) if self.partition_column else "", []
            ).append(folder)
        return grouped


def _parse_partition_value(folder: str) -> str:
    return posixpath.basename(folder).partition("=")[2]


class VersionedTable:
    """A versioned Parquet table at ``location``. ``schema`` is used until the first commit persists it."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.name = location.name
        self._initial_schema = schema
        self._partitioning = partitioning
        self._last_seen: Version | None = None

    # Versions

    def version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _load(self, number: int) -> Version | None:
        file = self.version_file(number)
        return Version(**json.loads(file.read_text())) if file.exists() else None

    def latest(self) -> Version | None:
        """Return the current version. Versions are immutable, so only those after the cached one are read."""
        current = self._last_seen
        if current is None and (file_names := (self.location / "versions").children()):
            current = self._load(int(file_names[-1].removesuffix(".json")))
        while current and (next_version := self._load(current.number + 1)):
            current = next_version
        self._last_seen = current
        return current

    def newest_first(self) -> Iterator[Version]:
        current = self.latest()
        return map(self._load, range(current.number if current else 0, 0, -1))

    def history(self) -> list[Version]:
        return list(self.newest_first())[::-1]

    def version(self, snapshot_id: str | None = None) -> Version:
        """Return the version with the given snapshot ID, defaulting to the current one."""
        current = self.latest()
        if current is None:
            raise VersionNotFoundError(f"{self.name} has no version")
        if snapshot_id in (None, current.snapshot_id):
            return current
        number = snapshot_id.partition("-")[0]
        candidate = self._load(int(number)) if number.isdecimal() else None
        if candidate is None or candidate.snapshot_id != snapshot_id:
            raise VersionNotFoundError(f"{self.name} has no version {snapshot_id!r}")
        return candidate

    def schema(self) -> StructType:
        """Return the schema that writes must match."""
        current = self.latest()
        return StructType.fromJson(current.schema) if current else self._initial_schema

    def position_of(self, writer_id: str) -> int | None:
        current = self.latest()
        return current.progress.get(writer_id) if current else None

    def has_reached(self, progress: WriterProgress | None) -> bool:
        position = self.position_of(progress.writer) if progress else None
        return position is not None and position >= progress.position

    def partitions(self) -> list[str]:
        """Return the current version's partition values as strings."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.version().folders}
        )

    # Reading

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        spec = self._partitioning
        return (
            rows.withColumn(spec.column, spec.value().cast(spec.data_type))
            if spec
            else rows
        )

    def _read_adopted(self, version: Version, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )
        return self._with_partition(df)

    def _read_folders(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        data_dir = self.location / "data"
        if spec := self._partitioning:
            schema.add(spec.column, spec.data_type)
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", data_dir.uri)
        return reader.parquet(*((data_dir / folder).uri for folder in folders)).select(
            *schema.names
        )

    def _read(
        self, version: Version, adopted_paths: Sequence[str], folders: Sequence[str]
    ) -> DataFrame:
        written_df = self._read_folders(version, folders)
        return (
            self._read_adopted(version, adopted_paths).unionByName(written_df)
            if adopted_paths
            else written_df
        )

    def read(self, snapshot_id: str | None = None) -> DataFrame:
        """Read all rows of the given snapshot, defaulting to the current one."""
        version = self.version(snapshot_id)
        return self._read(version, version.adopted, version.folders)

    def read_adopted(self, snapshot_id: str | None = None) -> DataFrame:
        """Read only the external data registered with :meth:`adopt`."""
        version = self.version(snapshot_id)
        return self._read_adopted(version, version.adopted)

    def read_written(
        self, snapshot_id: str | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read only the rows written through this table, pruning to ``partitions`` before listing files."""
        version = self.version(snapshot_id)
        return self._read_folders(
            version,
            version.folders if partitions is None else version.folders_of(partitions),
        )

    def read_near(
        self, keys_df: DataFrame, snapshot_id: str | None = None
    ) -> DataFrame:
        """Read the partitions for the given keys, plus all adopted rows. The keys must determine the partition."""
        version = self.version(snapshot_id)
        if not self._partitioning or not version.folders:
            return self.read(version.snapshot_id)
        if version.partition_column != self._partitioning.column:
            raise SchemaMismatchError(
                f"{self.name} was not written with partitions by {self._partitioning.column}"
            )
        partitions_df = (
            self._with_partition(keys_df)
            .select(col(self._partitioning.column).cast("string"))
            .distinct()
        )
        return self._read(
            version,
            version.adopted,
            version.folders_of({value for (value,) in partitions_df.collect()}),
        )

    def read_appended(self, after_version: int, end_version: int) -> DataFrame:
        """Read rows appended or adopted in versions ``(after_version, end_version]``, ignoring compactions."""
        adopted_paths = []
        folders = []
        parent = self._load(after_version)
        for version in map(self._load, range(after_version + 1, end_version + 1)):
            if version.operation in ("overwrite", "merge"):
                raise ValueError(
                    f"version {version.snapshot_id} of {self.name} did more than append"
                )
            if version.operation != "compact":
                parent_paths = {*parent.adopted, *parent.folders} if parent else set()
                adopted_paths += [
                    path for path in version.adopted if path not in parent_paths
                ]
                folders += [
                    folder for folder in version.folders if folder not in parent_paths
                ]
            parent = version
        return self._read(parent, adopted_paths, folders)

    # Writing

    def _write(self, rows: DataFrame) -> list[str]:
        name = f"write=w{uuid4().hex}"
        target = self.location / "data" / name
        if not self._partitioning:
            rows.write.parquet(target.uri)
            return [name]
        rows.write.partitionBy(self._partitioning.column).parquet(target.uri)
        return [f"{name}/{child}" for child in target.children()]

    def stage(self, rows: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Write rows without committing them. Their columns and types must match the table's exactly.

        Rebalancing coalesces a small partition into few files and splits a large one across many tasks.
        """
        schema, spec = self.schema(), self._partitioning
        require_schema(
            schema,
            (rows.drop(spec.column) if spec else rows).schema,
            f"a write to {self.name}",
        )
        rows = self._with_partition(rows).select(
            *schema.names, *([spec.column] if spec else [])
        )
        if spec and rebalance:
            rows = rows.hint("rebalance", spec.column)
        rows, observation = observe_metrics(rows, {"rows": count("*")})
        folders = self._write(
            rows.sortWithinPartitions(spec.column, *spec.order)
            if spec and spec.order
            else rows
        )
        row_count = observation.get["rows"]
        return StagedWrite(folders if row_count else [], row_count)

    def commit(
        self,
        operation: Operation,
        staged: StagedWrite = StagedWrite(),
        *,
        progress: WriterProgress | None = None,
        notes: dict[str, Any] | None = None,
        schema: StructType | None = None,
        adopt: Sequence[str] = (),
        replaces: Collection[str] = (),
    ) -> Version:
        """Commit a staged write as a new version, unless its ``progress`` is already committed.

        ``overwrite`` replaces all rows. Other operations drop only the folders listed in ``replaces``,
        so rows appended concurrently with a rewrite are preserved.
        """
        with _COMMIT_LOCK:
            parent = self.latest()
            if self.has_reached(progress):
                return parent
            retained_folders, adopted_paths = (
                (parent.folders, parent.adopted) if parent else ([], [])
            )
            if operation == "overwrite":
                retained_folders, adopted_paths = [], []
            if not (replaced_folders := set(replaces)).issubset(retained_folders):
                raise ConcurrentModificationError(
                    f"another write has replaced rows of {self.name} that this one was based on"
                )
            retained_folders = [
                folder for folder in retained_folders if folder not in replaced_folders
            ]
            positions = dict(parent.progress) if parent else {}
            if progress:
                positions[progress.writer] = progress.position
            number = parent.number + 1 if parent else 1
            version = Version(
                number=number,
                snapshot_id=f"{number}-{uuid4().hex[:12]}",
                parent_id=parent.snapshot_id if parent else None,
                committed_at=datetime.now(UTC).isoformat(),
                operation=operation,
                rows_written=staged.row_count,
                schema=(schema or self.schema()).jsonValue(),
                partition_column=(
                    self._partitioning.column if self._partitioning else None
                ),
                folders=[*retained_folders, *staged.folders],
                adopted=[*adopted_paths, *adopt],
                progress=positions,
                notes=notes or {},
            )
            self.version_file(number).create_text(json.dumps(asdict(version)))
            return version

    def create(self) -> Version:
        """Create an empty table if it does not exist."""
        with _COMMIT_LOCK:
            return self.latest() or self.commit("create")

    def adopt(self, path: str) -> Version:
        """Register existing Parquet data in place, without copying it. No-op if the path is already registered."""
        qualified_path = Location(self.spark, path).qualified()
        current = self.latest()
        return (
            current
            if current and qualified_path in current.adopted
            else self.commit("adopt", adopt=[qualified_path])
        )

    def add_column(self, column: StructField) -> Version:
        """Add a nullable column. No data is rewritten: existing rows read as null in the new column."""
        schema = self.schema()
        if not column.nullable or column.name.lower() in map(str.lower, schema.names):
            raise SchemaMismatchError(
                f"{column.name} must be a new, nullable column of {self.name}"
            )
        return self.commit("add_column", schema=StructType([*schema, column]))

    def append(
        self, rows: DataFrame, progress: WriterProgress | None = None
    ) -> Version:
        """Append rows, creating the table if needed. An empty append to an existing table commits no version."""
        if self.has_reached(progress):
            return self.version()
        staged = self.stage(rows)
        return (
            self.commit("append", staged, progress=progress)
            if staged.row_count
            else self.create()
        )

    def append_missing(self, rows: DataFrame, key_columns: Sequence[str]) -> Version:
        """Append only rows whose key is not already in the table, dropping columns outside its schema.

        The keys must determine the partition, because only the matching partitions are scanned.
        """
        self.create()
        existing_df = self.read_near(rows.select(*key_columns))
        return self.append(
            rows.select(*self.schema().names).join(
                existing_df, list(key_columns), "left_anti"
            )
        )

    def rewrite(
        self,
        folders: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Version:
        """Compact the given folders of the current version into one per partition, applying ``transform``."""
        if not folders:
            return self.version()
        df = transform(self._read_folders(self.version(), folders))
        return self.commit("compact", self.stage(df), replaces=folders)

    def overwrite(self, rows: DataFrame) -> Version:
        """Commit a new version that replaces all rows."""
        return self.commit("overwrite", self.stage(rows))

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        progress: WriterProgress | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Version:
        """Upsert rows by key, rewriting only the affected partitions.

        Keys must be non-null, unique within the updates, and determine the partition. An update replaces
        the existing row, unless ``combine`` is given to reduce both to one row per key.
        """
        if not self._partitioning or self.create().adopted:
            raise ValueError(
                f"{self.name} must be partitioned and hold no adopted data to take upserts"
            )
        if self.has_reached(progress):
            return self.version()
        if not (base_version := self.version()).folders:
            return self.commit("merge", self.stage(updates_df), progress=progress)
        updates_df, metrics = materialize_and_measure(
            self._with_partition(updates_df),
            touched=to_json(
                collect_set(self._partitioning.column).cast("array<string>")
            ),
            key_bytes=size_in_bytes(updates_df, *key_columns),
        )
        affected_folders = base_version.folders_of(json.loads(metrics["touched"]))
        existing_df = self._read_folders(base_version, affected_folders)
        if combine:
            merged_df = combine(existing_df.unionByName(updates_df))
        else:
            updated_keys_df = broadcast_if_small(
                updates_df.select(*key_columns), metrics["key_bytes"]
            )
            merged_df = existing_df.join(
                updated_keys_df, list(key_columns), "left_anti"
            ).unionByName(updates_df)
        return self.commit(
            "merge", self.stage(merged_df), progress=progress, replaces=affected_folders
        )
