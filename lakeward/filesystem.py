"""Lightweight metadata operations on any file system Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Larger backlogs are split into several micro-batches, so a failure reprocesses only one of them.
STREAM_BATCH_BYTES = 16 << 30


class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.uri}/{child}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.uri.rpartition("/")[0])

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """List entries sorted by name, skipping Spark's ``_`` and ``.`` files; empty if the folder is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def day_folders(self) -> dict[date, str]:
        """Map each partition date to its relative ``year=/month=/day=`` path, in date order."""
        fs, pattern = (self / "year=*/month=*/day=*")._resolve()
        paths = [
            status.getPath().toString().split("/")[-3:]
            for status in fs.globStatus(pattern) or []
        ]
        return dict(
            sorted(
                (date(*[int(part.partition("=")[2]) for part in path]), "/".join(path))
                for path in paths
            )
        )

    def days(self) -> list[date]:
        """Return the partition dates under this folder."""
        return list(self.day_folders())

    def read_rows(self, schema: str) -> DataFrame:
        """Read this folder as Parquet, returning an empty DataFrame if it does not exist."""
        return read_parquet(self.spark, schema, [self] if self.exists() else [])

    def stream_rows(self, schema: str, file_format: str = "parquet") -> DataFrame:
        """Stream this folder, raising ``maxFileAge`` so Spark does not skip files a week older than the newest."""
        options = {"maxFileAge": "36500d", "maxBytesPerTrigger": STREAM_BATCH_BYTES}
        return self.spark.readStream.load(self.uri, file_format, schema, **options)

    def append_rows(self, df: DataFrame) -> None:
        """Append ``df`` to this folder as Parquet."""
        df.write.mode("append").parquet(self.uri)

    def write_groups(self, df: DataFrame) -> dict[int, Location]:
        """Write ``df`` partitioned by its integer ``group`` column and return each partition's location."""
        df.hint("rebalance", "group").write.partitionBy("group").parquet(self.uri)
        return {
            int(child.name.removeprefix("group=")): child for child in self.children()
        }

    def read_text(self) -> str:
        """Read a small file as text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a small text file atomically."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self, replace)

    def rename(self, target: Location, replace: bool = False) -> None:
        """Rename this file to ``target``, which must not exist unless ``replace`` is set."""
        fs, source = self._resolve()
        destination = self._java("Path")(target.uri)
        if not fs.exists(destination):
            fs.mkdirs(destination.getParent())
            if not fs.rename(source, destination):
                raise OSError(f"could not rename {self} to {target}")
        elif replace:
            rename_enum = self._java("Options$Rename")
            rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = self._java("FileContext").getFileContext(
                fs.getUri(), fs.getConf()
            )
            context.rename(source, destination, rename_options)
        else:
            raise FileExistsError(target.uri)

    def hadoop_options(self, prefix: str) -> dict[str, str]:
        """Return the session's Hadoop configuration properties whose names start with ``prefix``."""
        properties = self.spark._jsc.hadoopConfiguration().getPropsWithPrefix(prefix)
        return {prefix + name: value for name, value in properties.items()}

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self):
        path = self._java("Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A folder with a unique generated name, which makes it the only kind the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete this folder recursively."""
        self._remove(self)

    def remove_day(self, day: date) -> None:
        """Delete the partition for ``day``."""
        self._remove(self / partition_path(day))

    def remove_file(self, name: str) -> None:
        """Delete a file from this folder."""
        self._remove(self / name)

    def remove_at_exit(self) -> None:
        """Create this folder and mark it for deletion when the application exits."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    @staticmethod
    def _remove(location: Location) -> None:
        fs, path = location._resolve()
        fs.delete(path, True)


def read_parquet(
    spark: SparkSession, schema: str, folders: Sequence[Location], **options: str
) -> DataFrame:
    """Read ``folders`` as Parquet. If there are none, return an empty DataFrame that the optimizer prunes."""
    if not folders:
        return spark.sql(
            f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
        )
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*[folder.uri for folder in folders])
    )


def partition_path(day: date) -> str:
    """Return the partition path for ``day`` as Spark writes it for integer columns (no zero padding)."""
    return f"year={day.year}/month={day.month}/day={day.day}"
