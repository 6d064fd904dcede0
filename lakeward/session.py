"""Spark session configuration for the data lake."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lakeward.settings import DEFAULTS, Settings

# JSON objects may contain duplicate keys; the last value is used.
REQUIRED_OPTIONS = {"spark.sql.variant.allowDuplicateKeys": "true"}

TUNING_OPTIONS = {
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Records compress about 10x and are expensive to parse, so each byte takes
    # much more work than Spark's defaults assume.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile larger methods, so whole-stage codegen should avoid them for wide stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Several copies of each Arrow batch sent to Python are held in memory, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Late notifications are never dropped, so streaming state is unbounded and must be kept off-heap.
STREAM_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

START_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many steps generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own JARs, and per-session class loaders force each session to recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    **STREAM_STATE_OPTIONS,
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required options to a session, plus any tuning options it has not already set."""
    for name, value in REQUIRED_OPTIONS.items():
        spark.conf.set(name, value)
    for name, value in (TUNING_OPTIONS | _cluster_options(spark)).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def option_set(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session option, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def _cluster_options(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark):
        return {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            # Split large days into smaller partitions: with few cores, idle cores cost more than small files.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        }
    # Start with many shuffle partitions: AQE can coalesce small ones but cannot split them for an aggregation.
    return {
        "spark.sql.shuffle.partitions": str(max(200, 4 * cores)),
        **STREAM_STATE_OPTIONS,
    }


def session_options(settings: Settings = DEFAULTS) -> dict[str, str]:
    """Build the Spark options for ``settings``, including object store, metastore and catalog options."""
    options = START_OPTIONS | REQUIRED_OPTIONS
    options |= {
        f"spark.hadoop.{name}": value for name, value in settings.store_options.items()
    }
    if settings.metastore_uri:
        options["spark.sql.catalogImplementation"] = "hive"
        options["spark.hadoop.hive.metastore.uris"] = settings.metastore_uri
    if settings.table_format == "iceberg":
        options |= _iceberg_options(settings)
    return options


def _iceberg_options(settings: Settings) -> dict[str, str]:
    catalog_key = f"spark.sql.catalog.{settings.catalog}"
    catalog_class = (
        "SparkSessionCatalog" if settings.catalog == "spark_catalog" else "SparkCatalog"
    )
    options = {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        catalog_key: f"org.apache.iceberg.spark.{catalog_class}",
        f"{catalog_key}.type": "hive" if settings.metastore_uri else "hadoop",
        f"{catalog_key}.uri": settings.metastore_uri,
        f"{catalog_key}.warehouse": settings.warehouse,
    }
    return {name: value for name, value in options.items() if value}


def start_session(
    settings: Settings = DEFAULTS, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for ``settings``, with extra Spark options from ``overrides``."""
    options = session_options(settings) | dict(overrides or {})
    return configure(
        SparkSession.builder.appName("lakeward").config(map=options).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], threads: int = 16
) -> list:
    """Run independent actions concurrently and return their results, or raise the first failure."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
