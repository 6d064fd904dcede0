"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeward.filesystem import Location, ManagedFolder
from lakeward.session import is_local_mode
from lakeward.settings import ConfigurationError

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_run_folders: dict[str, str] = {}


def shared_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local_mode(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="lakeward-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return Location(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique folder under the shared root, removed when its :func:`scope` or the application exits."""
    folder = ManagedFolder(_run_folder(spark), f"lakeward-{label}")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


def _run_folder(spark: SparkSession) -> Location:
    root = shared_root(spark)
    if root.uri not in _run_folders:
        folder = ManagedFolder(root, "lakeward-run")
        folder.remove_at_exit()
        _run_folders[root.uri] = folder.uri
    return Location(spark, _run_folders[root.uri])


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using the session ``spark`` if given.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    folder = new_folder(spark, "stage")
    df.write.parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.uri)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per day, without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def scope() -> Iterator[None]:
    """Remove scratch folders created in the block on exit. Results must be consumed inside the block."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
