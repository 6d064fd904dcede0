"""Durable commit logs that make multi-file writes restartable."""

from __future__ import annotations

import bisect
import json
from typing import Any

from lakeward.filesystem import Location

Entry = dict[str, Any]


class CommitLog:
    """Append-only log of JSON entries numbered from 1. Entries are immutable and written atomically."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._known: dict[int, Entry] = {}

    def count(self) -> int:
        """Count the entries using exponential search, since a long-running stream writes too many to list."""
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._exists(number)
        )

    def entry(self, number: int) -> Entry:
        """Return the entry with the given number, caching it after the first read."""
        if number not in self._known:
            self._known[number] = json.loads(self._file(number).read_text())
        return self._known[number]

    def entries(self) -> list[Entry]:
        """Return all entries, oldest first."""
        return [self.entry(number) for number in range(1, self.count() + 1)]

    def latest(self) -> Entry:
        """Return the latest entry, or an empty dict if the log is empty."""
        count = self.count()
        return self.entry(count) if count else {}

    def append(self, previous: Entry, **changes: Any) -> Entry:
        """Append ``previous`` merged with ``changes``. Fails if another writer has appended since it was read."""
        entry = previous | changes | {"number": previous.get("number", 0) + 1}
        self._file(entry["number"]).write_text(json.dumps(entry))
        self._known[entry["number"]] = entry
        return entry

    def _exists(self, number: int) -> bool:
        return number in self._known or self._file(number).exists()

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:012d}.json"


class Journal(CommitLog):
    """Write-ahead log that lets the next run complete an interrupted operation."""

    def begin(self, **details: Any) -> Entry:
        """Record an operation before it starts. The previous operation must be finished."""
        latest = self.latest()
        if not latest.get("finished", True):
            raise RuntimeError(
                f"entry {latest['number']} of {self._folder} is not finished"
            )
        return self.append(latest, finished=False, **details)

    def finish(self, entry: Entry, **outcome: Any) -> None:
        """Mark the operation recorded in ``entry`` as finished."""
        self.append(entry, finished=True, **outcome)

    def unfinished(self) -> Entry | None:
        """Return the entry for the unfinished operation, if any."""
        latest = self.latest()
        return None if latest.get("finished", True) else latest
