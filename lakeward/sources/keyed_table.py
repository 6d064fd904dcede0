"""A merge-on-read Parquet table with upserts, for models and streaming results.

An upsert writes only the changed rows as a delta layer, so its cost scales with the change rather than the table.
Reads merge the deltas with the base, which is plain partitioned Parquet. Every few upserts, the deltas are
compacted into the affected partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from lakeward.filesystem import Location, ManagedFolder, read_parquet
from lakeward.operators.bloom import split_by_bloom_filter
from lakeward.sources.commit_log import CommitLog, Entry

DELETED = "_deleted"
BUCKETS = 64
# Larger deltas may have too many keys to broadcast, and joining them would shuffle the entire base.
SMALL_CHANGE_BYTES = 2 << 20


def bucket(column: str) -> Column:
    """Return a hash bucket expression for partitioning tables whose keys have no associated date."""
    return pmod(xxhash64(column), BUCKETS)


class KeyedTable:
    """A table under ``folder`` with one row per non-null ``key``. Upserts are atomic.

    ``partition`` is an integer expression whose value must never change for a given key.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
        fold_after: int = 8,
    ):
        self.spark = folder.spark
        self._folder = folder
        self._schema = f"{schema}, {DELETED} boolean"
        self._key = list(key)
        self._is_partitioned = partition is not None
        self._partition = partition if self._is_partitioned else lit(0)
        self._fold_after = fold_after
        self._log = CommitLog(folder / "log")
        self._written_here: dict[str, ManagedFolder] = {}

    def position(self) -> int | None:
        """Return the input offset recorded by the last upsert."""
        return self._log.latest().get("position")

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current row for each key. If ``partitions`` is given, all other partitions are pruned."""
        return self._merge(self._log.latest(), partitions)

    def upsert(self, changes: DataFrame, position: int | None = None) -> None:
        """Insert or replace one row per key, or delete it where the optional ``_deleted`` column is true.

        ``position`` is a monotonically increasing offset such as a streaming batch ID. It is committed
        with the changes so that a restarted writer can tell what it has already applied.
        """
        if not (current := self._log.latest()).get("base"):
            self._log.append(
                current, base=self._write_base(changes), layers=[], position=position
            )
            return
        layer = self._new_folder()
        self._conformed(changes).write.parquet(layer.uri)
        entry = self._log.append(
            current, layers=[*current["layers"], layer.name], position=position
        )
        if len(entry["layers"]) >= self._fold_after:
            self._fold(entry)

    def _new_folder(self) -> ManagedFolder:
        folder = ManagedFolder(self._folder, "layer")
        self._written_here[folder.name] = folder
        return folder

    def _conformed(self, rows: DataFrame) -> DataFrame:
        flagged_rows = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))
        )
        return flagged_rows.to(StructType.fromDDL(self._schema))

    def _write_base(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` as base files and return a mapping from partition to folder name."""
        folder = self._new_folder()
        rows = self._conformed(rows)
        if not self._is_partitioned:
            # A partitioned write would sort every task's rows, even for a constant partition value.
            rows.write.parquet((folder / "part=0").uri)
            return (
                {}
                if self._scan(f"{folder.name}/part=0").isEmpty()
                else {"0": folder.name}
            )
        rows.withColumn("part", self._partition).hint(
            "rebalance", "part"
        ).write.partitionBy("part").parquet(folder.uri)
        return {
            child.name.removeprefix("part="): folder.name for child in folder.children()
        }

    def _fold(self, entry: Entry) -> None:
        """Compact the affected partitions. Replaced files are kept until the next compaction for in-flight reads."""
        affected_partitions = self.partitions_of(self._scan(*entry["layers"]))
        unchanged_base = {
            part: name
            for part, name in entry["base"].items()
            if int(part) not in affected_partitions
        }
        base = unchanged_base | self._write_base(
            self._merge(entry, affected_partitions)
        )
        self._log.append(entry, base=base, layers=[])
        for name in self._written_here.keys() - {
            *base.values(),
            *entry["base"].values(),
            *entry["layers"],
        }:
            self._written_here.pop(name).remove()

    def _merge(self, entry: Entry, partitions: Collection[int] | None) -> DataFrame:
        """Merge the base with the latest change for each key."""
        parts = [
            part
            for part in entry.get("base", {})
            if partitions is None or int(part) in partitions
        ]
        rows = self._scan(*[f"{entry['base'][part]}/part={part}" for part in parts])
        if entry.get("layers"):
            partition_filter = (
                lit(True)
                if partitions is None
                else self._partition.isin(list(partitions))
            )
            changes = self._newest(entry["layers"]).where(partition_filter)
            rows = changes.unionByName(self._unchanged(rows, changes, entry["layers"]))
        return rows.where(~col(DELETED)).drop(DELETED)

    def _unchanged(
        self, rows: DataFrame, changes: DataFrame, layers: list[str]
    ) -> DataFrame:
        """Return the ``rows`` whose key does not appear in the ``changes`` read from ``layers``."""
        if sum((self._folder / layer).size() for layer in layers) <= SMALL_CHANGE_BYTES:
            return rows.join(changes, self._key, "left_anti")
        candidate_rows, unmatched_rows = split_by_bloom_filter(
            rows, self._scan(*layers).select(self._key)
        )
        return candidate_rows.join(changes, self._key, "left_anti").unionByName(
            unmatched_rows
        )

    def _newest(self, layers: list[str]) -> DataFrame:
        if len(layers) == 1:
            return self._scan(*layers)
        indexed_layers = [
            self._scan(layer).withColumn("_layer", lit(n))
            for n, layer in enumerate(layers)
        ]
        changes = reduce(DataFrame.unionByName, indexed_layers)
        latest_row = max_by(struct(changes.drop("_layer").columns), "_layer")
        return changes.groupBy(self._key).agg(latest_row.alias("row")).select("row.*")

    def _scan(self, *layers: str) -> DataFrame:
        return read_parquet(
            self.spark, self._schema, [self._folder / layer for layer in layers]
        )
