"""Move batches from the landing zone to date-partitioned bronze folders.

The plan for every file is written to the journal before anything is copied. If a run is interrupted
at any point, the next run resumes it with the same days and destinations, even if the marker files
that defined its batches have been deleted. Copy failures are isolated per batch: a failed batch keeps
its source files and its destination, and the next move that includes it completes the copy.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    left,
    lit,
    max_by,
    min_by,
    sha2,
    sort_array,
    struct,
    unix_micros,
    when,
)

from lakeward.filesystem import Location, ManagedFolder, read_parquet
from lakeward.functions import keys
from lakeward.functions.days import collect_distinct_days
from lakeward.lakehouse import Lakehouse
from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize
from lakeward.sources.commit_log import Entry, Journal

log = logging.getLogger(__name__)

MOVE_SCHEMA = (
    "source_prefix string, marker_time timestamp_ltz, bronze_day date, tick bigint, dest_prefix string, "
    "old_key string, new_key string, size bigint, last_modified timestamp_ltz"
)
FAILURE_SCHEMA = "source_prefix string, bronze_day date, dest_prefix string, old_key string, error string, move bigint"


@dataclass(frozen=True)
class Move:
    """A move's files (one ``MOVE_SCHEMA`` row each), target bronze days and journal entry (``None`` if no files).

    After execution, ``files`` contains the files that were moved, and ``failed`` has one ``FAILURE_SCHEMA`` row
    per failed batch, or is ``None`` if all succeeded. ``group`` is set if the store was prepared with ``arrange``.
    """

    files: DataFrame
    days: list[date]
    entry: Entry | None = None
    failed: DataFrame | None = None
    group: int | None = None

    def checked(self) -> Move:
        """Return this move, or raise ``MoveError`` if any batch failed."""
        if self.failed is not None:
            raise MoveError(self.failed)
        return self


class MoveError(RuntimeError):
    """Raised when the batches in ``failed`` could not be copied. Their source files remain; all others were moved."""

    def __init__(self, failed: DataFrame):
        self.failed = failed
        sample = "; ".join(
            f"{row.source_prefix} ({row.error})"
            for row in failed.orderBy("source_prefix").take(5)
        )
        super().__init__(
            f"{failed.count()} batches could not be copied and keep their originals: {sample}"
        )


def dest_stem(bronze_prefix: str) -> Column:
    """Build a batch's destination prefix without the UID: ``<bronze>/YYYY/MM/DD/<folder name>_``."""
    day_folder = keys.bronze_folder_col(bronze_prefix, "bronze_day")
    return concat(day_folder, keys.folder_name("source_prefix"), lit("_"))


class Mover:
    """Plans, executes and resumes a lake's moves, one at a time."""

    def __init__(self, lake: Lakehouse):
        self._lake = lake
        self._store = lake.store
        self._state = lake.state / "moves"
        self._plans = self._state / "plans"
        self._journal = Journal(self._state / "journal")

    def move(self, files: DataFrame, within: str) -> Move:
        """Move ``files``, which were listed under the ``within`` prefix.

        Each row must include its batch's ``source_prefix``, ``marker_time`` and ``bronze_day``, plus
        the ``tick`` if a watcher triggered the move.
        """
        return self.carry_out(self.begin(files, within))

    def begin(self, files: DataFrame, within: str) -> Move:
        """Assign destinations and write the plan to the journal, without copying any files."""
        if "tick" not in files.columns:
            files = files.withColumn("tick", lit(None).cast("long"))
        plan, days = self._plan(files)
        if not days:
            plan.remove()
            return Move(self._read(), days)
        return self._begin(plan, days, within)

    def begin_each_tick(self, files: DataFrame, within: str) -> Iterator[Move]:
        """Begin and yield one move per ``tick`` in ``files``, in order. Execute each before requesting the next.

        Work that scans the full backlog or the full store runs only once, so the cost of each move
        is independent of the backlog size.
        """
        plan, _ = self._plan(files)
        plan_df = self._read(plan)
        tick_plans = ManagedFolder(self._state, "ticks")
        try:
            days_by_tick = dict(
                plan_df.groupBy("tick")
                .agg(sort_array(collect_set("bronze_day")))
                .collect()
            )
            grouped_df = plan_df.withColumn("group", col("tick"))
            folders_by_tick = tick_plans.write_groups(grouped_df)
            self._store.arrange(grouped_df, within)
            for tick in sorted(days_by_tick):
                tick_plan = ManagedFolder(self._state, "plan")
                folders_by_tick[tick].rename(tick_plan)
                yield replace(
                    self._begin(tick_plan, days_by_tick[tick], within), group=tick
                )
        finally:
            plan.remove()
            tick_plans.remove()

    def carry_out(self, move: Move) -> Move:
        """Execute a journaled move: copy its files, then delete the source files of the successful batches."""
        with self._store.confined_to(move.group):
            return self._complete(move, move.files) if move.entry else move

    def next_number(self) -> int:
        """Return the journal sequence number of the next move."""
        return self._journal.latest().get("move", 0) + 1

    def unfinished(self) -> Move | None:
        """Return the move that an earlier run left incomplete, if any."""
        entry = self._journal.unfinished()
        return entry and self._journaled(entry)

    def resume(self) -> Move | None:
        """Resume the incomplete move, if any. Source files that were deleted or overwritten are not copied."""
        if not (move := self.unfinished()):
            return None
        listing_df = (
            self._store.files(move.entry["within"])
            .listing()
            .withColumnRenamed("object_key", "old_key")
        )
        return self._complete(
            move,
            materialize(move.files.join(listing_df, listing_df.columns, "left_semi")),
        )

    def failures(self) -> DataFrame:
        """Return one ``FAILURE_SCHEMA`` row for each batch whose latest move failed, with its first error."""
        return self._failures(self._journal.latest().get("failures"))

    def history(self) -> DataFrame:
        """Return the files of every move ever started, for auditing. Retried copies are deduplicated."""
        plans_df = self._plans.read_rows(f"{MOVE_SCHEMA}, move bigint")
        latest_attempt = max_by(struct(*self._read().columns), "move")
        return (
            plans_df.groupBy("new_key")
            .agg(latest_attempt.alias("file"))
            .select("file.*")
        )

    def _plan(self, files: DataFrame) -> tuple[ManagedFolder, list[date]]:
        """Write a plan with a unique destination for each batch. Returns the plan folder and its bronze days."""
        attempt = 0
        df = files.withColumnRenamed("object_key", "old_key").withColumn(
            "dest_prefix", self._destination(attempt)
        )
        plan = self._write_plan(self._with_earlier_destinations(df))
        days = collect_distinct_days(self._read(plan), "bronze_day")
        while (
            days
            and not (collisions_df := self._contested(self._read(plan), days)).isEmpty()
        ):
            attempt += 1
            previous_plan = plan
            plan = self._write_plan(
                self._redrawn(self._read(plan), collisions_df, attempt)
            )
            previous_plan.remove()
        return plan, days

    def _begin(self, plan: ManagedFolder, days: list[date], within: str) -> Move:
        move_id = self.next_number()
        return self._journaled(
            self._journal.begin(
                move=move_id, plan=plan.name, within=within, days=[*map(str, days)]
            )
        )

    def _journaled(self, entry: Entry) -> Move:
        """Load the move for a journal entry. Its plan is added to the history only after it has been journaled."""
        plan = self._plans / f"move={entry['move']}"
        if not plan.exists():
            (self._state / entry["plan"]).rename(plan)
        return Move(
            self._read(plan), [date.fromisoformat(day) for day in entry["days"]], entry
        )

    def _with_earlier_destinations(self, files: DataFrame) -> DataFrame:
        """Reuse the destinations of previously failed batches, which may already be partially copied."""
        previous_df = self.failures().select(
            "source_prefix", struct("bronze_day", "dest_prefix").alias("earlier")
        )
        overrides = {
            name: coalesce(f"earlier.{name}", name)
            for name in ("bronze_day", "dest_prefix")
        }
        return files.join(previous_df, "source_prefix", "left").withColumns(overrides)

    def _destination(self, attempt: int) -> Column:
        """Build the destination prefix. The UID is a deterministic hash, so a retried task gets the same folder."""
        seed = concat_ws("|", "source_prefix", unix_micros("marker_time"), lit(attempt))
        uid = left(sha2(seed, 256), lit(keys.UID_DIGITS))
        return concat(dest_stem(self._lake.settings.bronze_prefix), uid, lit("/"))

    def _contested(self, plan_df: DataFrame, days: list[date]) -> DataFrame:
        """Return destinations that are assigned to multiple batches or already exist, with each one's ``owner``.

        Six-digit hex UIDs start to collide once a few thousand folders on the same day share a name.
        """
        assigned_df = plan_df.select("dest_prefix", "source_prefix").distinct()
        day_folders = [
            keys.bronze_folder(self._lake.settings.bronze_prefix, day) for day in days
        ]
        existing_df = self._store.taken(
            assigned_df.select(col("dest_prefix").alias("folder")), day_folders
        )
        # Ownership priority: previously failed batches, then existing folders, then newly assigned batches.
        df = (
            self.failures()
            .select("dest_prefix", "source_prefix", lit(0).alias("rank"))
            .union(existing_df.select("folder", lit(""), lit(1)))
            .union(assigned_df.withColumn("rank", lit(2)))
        )
        candidate = when(col("rank") == 2, col("source_prefix"))
        owner = F.min(struct("rank", "source_prefix"))["source_prefix"]
        collides = (F.min(candidate) != owner) | (F.max(candidate) != owner)
        return (
            df.groupBy("dest_prefix")
            .agg(owner.alias("owner"), collides.alias("lost"))
            .where("lost")
            .drop("lost")
        )

    def _redrawn(
        self, plan_df: DataFrame, collisions_df: DataFrame, attempt: int
    ) -> DataFrame:
        """Assign a new destination to every colliding batch that does not own its current one."""
        needs_reassignment = col("owner") != col("source_prefix")
        destination = when(needs_reassignment, self._destination(attempt)).otherwise(
            col("dest_prefix")
        )
        return lookup_join(plan_df, collisions_df, "dest_prefix", "left").withColumn(
            "dest_prefix", destination
        )

    def _complete(self, move: Move, pending_df: DataFrame) -> Move:
        entry = move.entry
        results_df = self._store.copy(pending_df, entry["within"])
        failures_dir = None
        if entry.get("failures") or (
            results_df is not None
            and not self._errors(pending_df, results_df).isEmpty()
        ):
            failures_dir = self._note_failures(
                move, self._errors(pending_df, results_df)
            )
        if (
            failures_dir
            and not (
                failed := self._failures(failures_dir).where(
                    col("move") == entry["move"]
                )
            ).isEmpty()
        ):
            log.error("%s", MoveError(failed))
            moved_df = move.files.join(failed, "source_prefix", "left_anti")
            move = replace(
                move,
                files=moved_df,
                days=collect_distinct_days(moved_df, "bronze_day"),
                failed=failed,
            )
        self._store.delete(
            move.files.withColumnRenamed("old_key", "object_key"), entry["within"]
        )
        self._journal.finish(entry, failures=failures_dir)
        return move

    def _errors(self, files: DataFrame, results_df: DataFrame | None) -> DataFrame:
        """Return the ``files`` whose copy failed or was not confirmed by the store, each with its ``error``."""
        if results_df is None:
            return files.limit(0).withColumn("error", lit(None).cast("string"))
        joined_df = files.join(
            results_df.withColumn("answered", lit(True)), "old_key", "left"
        )
        error = when(col("answered"), col("error")).otherwise(
            "the store did not confirm the copy"
        )
        return joined_df.withColumn("error", error).dropna(subset="error")

    def _note_failures(self, move: Move, errors_df: DataFrame) -> str | None:
        """Write the failures still unresolved after ``move``. Returns the folder name, or ``None`` if none remain."""
        batches = errors_df.groupBy("source_prefix", "bronze_day", "dest_prefix")
        new_failures_df = batches.agg(
            F.min("old_key"), min_by("error", "old_key"), lit(move.entry["move"])
        )
        folder = ManagedFolder(self._state, "failures")
        self.failures().join(move.files, "source_prefix", "left_anti").union(
            new_failures_df
        ).write.parquet(folder.uri)
        return None if self._failures(folder.name).isEmpty() else folder.name

    def _failures(self, folder_name: str | None) -> DataFrame:
        return read_parquet(
            self._lake.spark,
            FAILURE_SCHEMA,
            [self._state / folder_name] if folder_name else [],
        )

    def _write_plan(self, files: DataFrame) -> ManagedFolder:
        new_key = concat("dest_prefix", keys.relative_to("source_prefix", "old_key"))
        plan = ManagedFolder(self._state, "plan")
        files.withColumn("new_key", new_key).select(self._read().columns).write.parquet(
            plan.uri
        )
        return plan

    def _read(self, *plans: Location) -> DataFrame:
        return read_parquet(self._lake.spark, MOVE_SCHEMA, plans)
