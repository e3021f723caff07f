"""Cluster file system I/O for small metadata files and single-file documents."""

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, make_valid_utf8, substring_index

from ratewake.functions.numbers import total
from ratewake.session import materialize_and_measure, shared_folder

_BYTES_PER_TASK = 16 * 2**20

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 16 * 2**10

# Hadoop fs.s3a.* setting -> Arrow S3FileSystem option.
_S3_SETTINGS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
}


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system that the session is configured for."""

    spark: SparkSession
    uri: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Location":
        """Create a directory in shared scratch storage that is deleted when the application exits."""
        folder = cls(spark, shared_folder(spark)) / f"scratch-{uuid4().hex}"
        folder.make_folder()
        fs, path = folder._resolve()
        fs.deleteOnExit(path)
        return folder

    @classmethod
    def given_or_scratch(cls, spark: SparkSession, uri: str | None) -> "Location":
        return cls(spark, uri) if uri else cls.scratch(spark)

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, posixpath.join(self.uri, child))

    @property
    def name(self) -> str:
        return posixpath.basename(self.uri)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def children(self, hidden: bool = False) -> list[str]:
        """Return sorted entry names, or ``[]`` if the directory is missing. Set ``hidden`` to include hidden entries."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(
            name for name in names if hidden or not name.startswith((".", "_"))
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename within the same file system. Never overwrites an existing target."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(target.uri)

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_file = (
            Location(self.spark, posixpath.dirname(self.uri)) / f".{uuid4().hex}"
        )
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def concatenate(self, parts: Sequence["Location | str"]) -> tuple[int, str]:
        """Create this file by streaming files and strings into it. Return its size in bytes and SHA-256 digest."""
        security, (fs, path) = self.spark._jvm.java.security, self._resolve()
        digest = security.MessageDigest.getInstance("SHA-256")
        with closing(
            security.DigestOutputStream(fs.create(path, False), digest)
        ) as target:
            for part in parts:
                if isinstance(part, str):
                    target.write(part.encode())
                    continue
                part_fs, part_path = part._resolve()
                with closing(part_fs.open(part_path)) as source:
                    source.transferTo(target)
        return fs.getFileStatus(path).getLen(), bytes(digest.digest()).hex()


def read_whole_files(
    spark: SparkSession, folders: Sequence[Location], **options: str
) -> DataFrame:
    """Read each non-empty, non-hidden file in ``folders`` as one ``(path, content)`` row of text."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**options)
        .load([folder.uri for folder in folders])
    )
    return files_df.select(
        "path", make_valid_utf8(col("content").cast("string")).alias("content")
    )


def s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return the session's endpoint and credentials for a bucket as Arrow ``S3FileSystem`` options."""
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_setting(name: str) -> str | None:
        return hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}") or hadoop_conf.get(
            f"fs.s3a.{name}"
        )

    scheme = "http" if get_setting("connection.ssl.enabled") == "false" else "https"
    return {"scheme": scheme} | {
        option: value
        for name, option in _S3_SETTINGS.items()
        if (value := get_setting(name))
    }


def _arrow_file_system(folder: Location) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and root path that tasks use to access an existing directory.

    Raises if Arrow cannot find the directory, which guards against Arrow and Hadoop using different stores.
    """
    uri = folder.qualified()
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        fs, root = arrow_fs.LocalFileSystem(), path
    elif scheme == "s3a":
        fs = arrow_fs.S3FileSystem(**s3_options(folder.spark, urlsplit(uri).netloc))
        root = path.lstrip("/")
    else:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
    if fs.get_file_info(root).type != arrow_fs.FileType.Directory:
        raise FileNotFoundError(uri)
    return fs, root


def supports_direct_file_access(folder: Location) -> bool:
    """Return whether :func:`write_named_files` and :func:`read_named_files` can access this existing directory."""
    try:
        _arrow_file_system(folder)
    except (pa.ArrowException, OSError):
        return False
    return True


def estimate_task_count(spark: SparkSession, files: int, size: int) -> int:
    """Estimate the number of read tasks from the file count and total size in bytes."""
    return max(
        spark.sparkContext.defaultParallelism,
        (size + files * _FILE_OPEN_COST_BYTES) // _BYTES_PER_TASK,
    )


def read_named_files(files: DataFrame, folder: Location) -> DataFrame:
    """Read the file at each row's ``path`` under ``folder`` into a ``content`` column (null if it is missing).

    Each task opens the files for its own rows, which avoids listing directories and shuffling file contents.
    """
    fs, root = _arrow_file_system(folder)

    def read_file(path: str) -> bytes | None:
        try:
            with fs.open_input_file(posixpath.join(root, path)) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(read_file(path))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BYTES_PER_TASK or end == batch.num_rows:
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    contents_df = files.mapInArrow(
        read_partition, f"{files.schema.toDDL()}, content binary"
    )
    return contents_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def read_every_file(folder: Location, suffixes: tuple[str, ...]) -> DataFrame:
    """Read files matching ``suffixes`` as ``(path, content)`` rows, including empty and hidden ones. Not recursive.

    If only Spark can access the directory, empty and hidden files cannot be read and their content is null.
    """
    spark = folder.spark
    if not supports_direct_file_access(folder):
        names = pa.array(
            [name for name in folder.children(hidden=True) if name.endswith(suffixes)],
            pa.string(),
        )
        contents_df = read_whole_files(spark, [folder]).withColumn(
            "path", substring_index("path", "/", -1)
        )
        return spark.createDataFrame(pa.table({"path": names})).join(
            contents_df, "path", "left"
        )
    fs, root = _arrow_file_system(folder)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = fs.get_file_info(arrow_fs.FileSelector(root))
        if matches := [
            entry
            for entry in entries
            if entry.is_file and entry.base_name.endswith(suffixes)
        ]:
            yield pa.RecordBatch.from_pylist(
                [{"path": entry.base_name, "size": entry.size} for entry in matches]
            )

    listing_df = spark.range(0, 1, numPartitions=1).mapInArrow(
        list_files, "path string, size long"
    )
    listing_df, totals = materialize_and_measure(
        listing_df, files=count("*"), size=total("size")
    )
    return read_named_files(
        listing_df.select("path").repartition(
            estimate_task_count(spark, **totals), "path"
        ),
        folder,
    )


def write_named_files(files: DataFrame, folder: Location) -> int:
    """Write each ``(path, content)`` row to its own file under ``folder``. Return the number written or skipped.

    Spark's writers generate their own file names, so executors write through Arrow instead. Writes are
    atomic and existing files are skipped, which makes task retries idempotent.
    """
    folder.make_folder()
    fs, root = _arrow_file_system(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"{path!r} leads out of the target folder")
                target_path = posixpath.join(root, path)
                if fs.get_file_info(target_path).type != arrow_fs.FileType.NotFound:
                    continue
                parent_dir = posixpath.dirname(target_path)
                temp_path = posixpath.join(parent_dir, f".{uuid4().hex}")
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path) as stream:
                    stream.write((content or "").encode())
                fs.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    # Creating a file costs far more than shuffling its content, so rebalance to spread writes evenly across tasks.
    rebalanced_df = files.select("path", "content").hint("rebalance", "path")
    return (
        rebalanced_df.mapInArrow(write_partition, "files long")
        .agg(total("files"))
        .first()[0]
    )
