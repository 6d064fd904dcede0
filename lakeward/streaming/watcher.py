"""Watch the landing zone and move each complete folder exactly once."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from lakeward.filesystem import Location, ManagedFolder
from lakeward.functions import keys
from lakeward.jobs.moves import Move, MoveError, Mover
from lakeward.lakehouse import Lakehouse
from lakeward.operators.batches import batch_files, is_folder_marker
from lakeward.operators.running import with_running_aggregates
from lakeward.scratch import materialize
from lakeward.streaming.runner import start_stream

log = logging.getLogger(__name__)

Report = Callable[[list[DataFrame]], None]

LAUNCH_SCHEMA = "run_key string, move bigint, tick bigint"
# If markers span more top-level folders than this, list the whole landing zone once instead.
NARROW_LISTING_FOLDERS = 1000


class UploadWatcher:
    """Launches each folder's run key at most once, with up to ``folders_per_tick`` launches per tick.

    ``arrivals_df`` is a stream with the ``object_key`` of each new object; if omitted, the landing zone
    is listed on every tick. ``earlier_runs`` holds the ``run_key`` of launches by another scheduler.
    A folder that cannot be copied is logged and left in place for a later ingest or retry.
    """

    def __init__(
        self,
        lake: Lakehouse,
        arrivals_df: DataFrame | None = None,
        earlier_runs: DataFrame | None = None,
    ):
        self._lake = lake
        self._landing = lake.settings.required("landing_prefix")
        self._arrivals = arrivals_df
        self._earlier_runs = earlier_runs
        self._mover = Mover(lake)
        self._state = lake.state / "watcher"

    def drain(self) -> None:
        """Move all pending folders, then stop. Raise ``MoveError`` if any folder could not be copied."""
        if self._arrivals is None:
            failed_dfs = self._launch(None, pause=0)
        else:
            failed_dfs = []
            self._start(self._arrivals, None, failed_dfs.extend).awaitTermination()
        if failed_dfs:
            raise MoveError(reduce(DataFrame.union, failed_dfs))

    def start(self) -> StreamingQuery:
        """Poll every ``poll_seconds`` in the background."""
        rate_reader = self._lake.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        return self._start(
            rate_reader.load() if self._arrivals is None else self._arrivals,
            self._lake.settings.poll_seconds,
        )

    def watch(self) -> None:
        """Poll until stopped. A tick that fails, for example on a listing error, is logged and retried."""
        while True:
            try:
                return self.start().awaitTermination()
            except StreamingQueryException:
                log.exception("a tick failed; restarting from the checkpoint")
                time.sleep(self._lake.settings.poll_seconds)

    def launches(self) -> DataFrame:
        """Return every launched ``run_key`` with its ``move`` number and its ``tick`` within that backlog."""
        return (self._state / "launches").read_rows(LAUNCH_SCHEMA).distinct()

    def _start(
        self,
        stream_df: DataFrame,
        poll_seconds: int | None,
        report_failures: Report | None = None,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            failed_dfs = self._launch(
                None if self._arrivals is None else batch_df, pause=poll_seconds or 0
            )
            if report_failures:
                report_failures(failed_dfs)

        checkpoint = self._state / ("clock" if self._arrivals is None else "arrivals")
        return start_stream(stream_df, process_batch, checkpoint, poll_seconds)

    def _launch(self, arrivals_df: DataFrame | None, pause: int) -> list[DataFrame]:
        """Run one move per tick, ``pause`` seconds apart, and return the failed batches of each move that had any."""
        results = []
        if interrupted_move := self._mover.unfinished():
            self._remember(interrupted_move)
            results.append(self._mover.resume())
        for tick, (move, staged_run_keys) in enumerate(self._ticks(arrivals_df)):
            time.sleep(pause if tick else 0)
            self._remember(move, staged_run_keys)
            results.append(self._mover.carry_out(move))
        return [result.failed for result in results if result.failed is not None]

    def _ticks(
        self, arrivals_df: DataFrame | None
    ) -> Iterator[tuple[Move, Location | None]]:
        """Begin one move per tick for folders not yet launched, yielding each with its staged run keys, if any."""
        batches_df = (
            self._batches(self._landing)
            if arrivals_df is None
            else self._announced_batches(arrivals_df)
        )
        if batches_df is None:
            return
        files_df = materialize(batches_df)
        folders_df = materialize(self._never_launched(files_df))
        num_ticks = math.ceil(folders_df.count() / self._lake.settings.folders_per_tick)
        if num_ticks == 1:
            pending_df = files_df.join(folders_df, "source_prefix").withColumn(
                "tick", expr("0L")
            )
            yield self._mover.begin(pending_df, self._landing), None
        elif num_ticks:
            yield from self._backlog(
                files_df, materialize(self._cut_into_ticks(folders_df))
            )

    def _backlog(
        self, files_df: DataFrame, folders_df: DataFrame
    ) -> Iterator[tuple[Move, Location | None]]:
        """Stage all ticks' run keys in one write. A tick's keys are valid unless another move takes its number."""
        first_number = self._mover.next_number()
        staging = ManagedFolder(self._state, "run-keys")
        try:
            run_keys = staging.write_groups(
                _build_launch_rows(folders_df, col("tick") + first_number).withColumn(
                    "group", col("tick")
                )
            )
            for move in self._mover.begin_each_tick(
                files_df.join(folders_df, "source_prefix"), self._landing
            ):
                yield move, (
                    run_keys[move.group]
                    if move.entry["move"] == first_number + move.group
                    else None
                )
        finally:
            staging.remove()

    def _batches(self, *prefixes: str) -> DataFrame:
        return batch_files(
            self._lake.store.files(*prefixes).listing(), self._lake.settings
        )

    def _announced_batches(self, arrivals_df: DataFrame) -> DataFrame | None:
        """Return the files of batches whose marker is in ``arrivals_df``, or ``None`` if it has no markers.

        Batch membership comes from the store listing because arrivals can be out of order.
        Only top-level folders with a new marker are listed, so the cost scales with the arrivals.
        """
        markers_df = arrivals_df.where(is_folder_marker(self._lake.settings))
        top_folders = (
            markers_df.select(keys.child_folder(self._landing))
            .distinct()
            .take(NARROW_LISTING_FOLDERS + 1)
        )
        if not top_folders:
            return None
        prefixes = (
            [self._landing]
            if len(top_folders) > NARROW_LISTING_FOLDERS
            else [row[0] for row in top_folders]
        )
        marker_folders_df = markers_df.select(
            keys.parent_folder().alias("source_prefix")
        )
        return self._batches(*prefixes).join(
            marker_folders_df, "source_prefix", "left_semi"
        )

    def _never_launched(self, files_df: DataFrame) -> DataFrame:
        """Return the folders in ``files_df`` with an unused run key. With few folders, past keys are only scanned."""
        launched_df = (
            (self._state / "launches").read_rows(LAUNCH_SCHEMA).select("run_key")
        )
        if self._earlier_runs is not None:
            launched_df = launched_df.union(self._earlier_runs.select("run_key"))
        markers_df = files_df.where(col("object_key") == col("marker_key"))
        folders_df = markers_df.select(
            "source_prefix", keys.run_key("source_prefix").alias("run_key")
        )
        used_keys_df = launched_df.join(folders_df, "run_key", "left_semi").distinct()
        return folders_df.join(used_keys_df, "run_key", "left_anti").drop("run_key")

    def _cut_into_ticks(self, folders_df: DataFrame) -> DataFrame:
        """Assign each folder a zero-based ``tick`` in key order."""
        numbered_df = with_running_aggregates(
            folders_df, [], ["source_prefix"], {"place": ("sum", lit(1))}
        )
        tick = floor((col("place") - 1) / self._lake.settings.folders_per_tick)
        return numbered_df.select("source_prefix", tick.alias("tick"))

    def _remember(self, move: Move, staged_run_keys: Location | None = None) -> None:
        """Record run keys after their move is journaled, so every recorded folder is guaranteed an attempt."""
        launches_dir = self._state / "launches"
        move_number = move.entry["move"]
        if staged_run_keys is None:
            launches_dir.append_rows(_build_launch_rows(move.files, lit(move_number)))
            return
        for part_file in staged_run_keys.children():
            part_file.rename(launches_dir / f"move-{move_number}-{part_file.name}")


def _build_launch_rows(files_df: DataFrame, move_number: Column) -> DataFrame:
    """Return one ``LAUNCH_SCHEMA`` row for each folder in ``files_df``."""
    run_key = keys.run_key("source_prefix").alias("run_key")
    return files_df.select(
        run_key, move_number.cast("long").alias("move"), "tick"
    ).distinct()
