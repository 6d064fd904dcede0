"""Type 2 slowly changing dimension (SCD2) that tracks each key's history as validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakeward.filesystem import Location
from lakeward.functions.sql_text import in_values
from lakeward.operators.bloom import split_by_bloom_filter
from lakeward.operators.partitioning import is_hot_key, task_count
from lakeward.scratch import scope, materialize
from lakeward.sources.commit_log import CommitLog
from lakeward.sources.keyed_table import DELETED, KeyedTable

RECORD_STATE_SCHEMA = (
    "record_id string, timestamp string, intrinsics string, results string"
)
# Larger key sets may be too big to broadcast, and joining them would shuffle every stored state.
SMALL_KEY_SET_LIMIT = 10_000


class History:
    """An SCD2 table stored in ``folder``. ``state`` is a DDL schema: the key, followed by the tracked columns."""

    def __init__(self, folder: Location, state: str = RECORD_STATE_SCHEMA):
        self._key, *self._values = StructType.fromDDL(state).names
        schema = f"{state}, version int, valid_from date, valid_to date"
        self._table = KeyedTable(folder / "versions", schema, [self._key, "version"])
        # Unchanged daily states, retained because late-arriving data for an earlier day can turn one into a version.
        self._days = KeyedTable(
            folder / "days", f"{state}, valid_from date", [self._key, "valid_from"]
        )
        self._merged = CommitLog(folder / "merged")

    def read(self) -> DataFrame:
        """Return all versions of every key. The current version has a null ``valid_to``."""
        is_current = col("valid_to").isNull().alias("is_current")
        return self._table.read().select(
            self._key, "version", *self._values, "valid_from", "valid_to", is_current
        )

    def merge(self, df: DataFrame) -> None:
        """Merge ``df`` into the history by ``lake_day``. Merges are idempotent and accept out-of-order data.

        A key's daily state is its greatest row for that day. A change in state closes the previous version
        and opens a new one. A key missing from a day keeps its version open. Days unchanged since the
        last merge are only scanned; versions are rebuilt for the keys in new or changed days.
        """
        valid_rows = df.dropna(subset=[self._key, "lake_day"])
        last_commit = self._merged.latest()
        digests = self._digests(valid_rows)
        changed_days = [
            day
            for day, digest in digests.items()
            if last_commit.get("days", {}).get(day) != digest
        ]
        if not changed_days:
            return
        incoming = valid_rows.where(in_values("string(lake_day)", changed_days))
        with scope():
            self._rebuild(
                incoming.select(
                    self._key, *self._values, col("lake_day").alias("valid_from")
                )
            )
        self._merged.append(last_commit, days=last_commit.get("days", {}) | digests)

    def _rebuild(self, incoming: DataFrame) -> None:
        """Recompute and upsert the versions of the keys in ``incoming``.

        Existing keys are identified from the key column alone. The stored values of unaffected
        keys are only scanned.
        """
        stored_keys = self._table.read().where(col("version") == 1).select(self._key)
        matched_keys = materialize(
            stored_keys.join(
                incoming.select(self._key).distinct(), self._key, "left_semi"
            )
        )
        old_versions = self._of_keys(self._table, matched_keys)
        unchanged_states = self._of_keys(self._days, matched_keys)
        existing = old_versions.select(incoming.columns).unionByName(unchanged_states)
        states = materialize(
            self._numbered(self._states(self._by_key(incoming, existing)))
        )

        versions = states.where(col("version").isNotNull()).withColumn(
            DELETED, lit(False)
        )
        obsolete = old_versions.select(self._key, "version").join(
            versions, [self._key, "version"], "left_anti"
        )
        self._days.upsert(
            states.where(col("version").isNull()).select(incoming.columns)
        )
        self._table.upsert(
            versions.unionByName(
                obsolete.withColumn(DELETED, lit(True)), allowMissingColumns=True
            )
        )

    def _by_key(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Repartition by key once for all later steps. Hot keys are pre-aggregated to one state per day."""
        num_partitions = task_count(incoming.unionByName(existing))
        is_hot = is_hot_key(incoming, self._key, num_partitions)
        preaggregated = incoming.where(~is_hot).unionByName(
            self._states(incoming.where(is_hot))
        )
        return preaggregated.unionByName(existing).repartition(
            num_partitions, self._key
        )

    def _digests(self, df: DataFrame) -> dict[str, str]:
        """Return a checksum of each day's rows for change detection."""
        digest = F.sum(
            xxhash64(to_json(struct(self._key, *self._values))).cast("decimal(38, 0)")
        )
        return dict(
            df.groupBy(col("lake_day").cast("string"))
            .agg(digest.cast("string"))
            .collect()
        )

    def _of_keys(self, table: KeyedTable, keys: DataFrame) -> DataFrame:
        candidates = (
            table.read()
            if keys.count() <= SMALL_KEY_SET_LIMIT
            else split_by_bloom_filter(table.read(), keys)[0]
        )
        return candidates.join(keys, self._key, "left_semi")

    def _states(self, df: DataFrame) -> DataFrame:
        daily_states = df.groupBy(self._key, "valid_from").agg(
            F.max(struct(*self._values)).alias("state")
        )
        return daily_states.select(self._key, "state.*", "valid_from")

    def _numbered(self, states: DataFrame) -> DataFrame:
        """Add ``valid_to`` and ``version``. The version is null where a state equals the previous one.

        The window holds one row per key and day, regardless of how many source rows a key has.
        """
        window = Window.partitionBy(self._key).orderBy("valid_from")
        state = struct(*self._values)
        change_date = when(
            ~state.eqNullSafe(lag(state).over(window)), col("valid_from")
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        version_columns = {
            "version": when(
                col("_opened").isNotNull(),
                count("_opened").over(running_window).cast("int"),
            ),
            "valid_to": expr("lead(_opened) IGNORE NULLS").over(window),
        }
        return (
            states.withColumn("_opened", change_date)
            .withColumns(version_columns)
            .drop("_opened")
        )
