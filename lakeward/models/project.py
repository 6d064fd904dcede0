"""Run SQL on the lake, as single statements or as projects of views, tests and snapshots.

A project is a folder of ``SELECT`` statements, one per file:

* ``views/NAME.sql`` becomes the view ``NAME`` in the lake's database,
* ``tests/NAME.sql`` selects failing rows and passes if there are none,
* ``snapshots/NAME.sql`` selects a key, its tracked columns and ``lake_day``, stored as SCD2 history.

Statements reference the lake table or another view as ``{{ ref('NAME') }}``, using ``lake`` for the
table. Functions defined by :func:`create_functions` are referenced the same way.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from functools import partial
from graphlib import TopologicalSorter
from importlib import resources
from importlib.resources.abc import Traversable
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from lakeward.functions.days import local_day_sql
from lakeward.functions.json_fields import parse_fields_sql
from lakeward.functions.records import JSON_COLUMNS, record_time_sql
from lakeward.lakehouse import Lakehouse
from lakeward.models.history import History
from lakeward.scratch import materialize
from lakeward.session import run_concurrently

log = logging.getLogger(__name__)

STANDARD_PROJECT = resources.files(__package__) / "standard"

_REF = re.compile(r"""\{\{\s*ref\(\s*['"](\w+)['"]\s*\)\s*\}\}""")


class NodeResult(NamedTuple):
    """A node's result. ``status`` is ``ok``, ``failed`` (test returned rows), ``error`` or ``skipped`` (upstream error)."""

    kind: str
    name: str
    status: str
    row_count: int | None = None


def run_sql(
    lake: Lakehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run one statement. ``parameters`` are bound to its ``:name`` markers, never interpolated as SQL text."""
    table = lake.table
    resolved_sql = _REF.sub(
        lambda ref: table.name if ref[1] == "lake" else table.sibling(ref[1]), statement
    )
    return lake.spark.sql(resolved_sql, dict(parameters) if parameters else None)


def create_functions(lake: Lakehouse) -> None:
    """Register SQL functions with the same strict timestamp and JSON parsing that the jobs use."""
    functions = {
        "record_time": ("written STRING", record_time_sql("written")),
        "local_day": (
            "instant TIMESTAMP_LTZ",
            local_day_sql("instant", lake.settings.time_zone),
        ),
        "read_intrinsics": (
            "written STRING",
            parse_fields_sql("written", JSON_COLUMNS["intrinsics"]),
        ),
        "read_results": (
            "written STRING",
            parse_fields_sql("written", JSON_COLUMNS["results"]),
        ),
    }
    lake.table.create_database()
    for name, (arguments, body) in functions.items():
        lake.spark.sql(
            f"CREATE OR REPLACE FUNCTION {lake.table.sibling(name)}({arguments}) RETURN {body}"
        )


class Project:
    """A SQL project loaded from ``folder`` and built against ``lake``."""

    def __init__(self, lake: Lakehouse, folder: Traversable = STANDARD_PROJECT):
        self._lake = lake
        self._views, self._tests, self._snapshots = (
            _load_statements(folder / kind) for kind in ("views", "tests", "snapshots")
        )

    def view(self, name: str) -> DataFrame:
        """Create or replace the view ``name`` and its dependencies, and return it as a DataFrame."""
        self._create_views([name])
        return self._lake.spark.table(self._lake.table.sibling(name))

    def create_views_for(self, statement: str) -> None:
        """Create or replace the views that ``statement`` depends on."""
        self._create_views(self._views_in(statement))

    def history(self, name: str) -> History:
        """Return the history table of the snapshot ``name``."""
        state_schema = (
            run_sql(self._lake, self._snapshots[name])
            .drop("lake_day")
            .schema.toNullable()
        )
        return History(self._lake.state / "snapshots" / name, state_schema.toDDL())

    def build(self) -> list[NodeResult]:
        """Create all views in dependency order, then run the tests and snapshots concurrently.

        An error skips only downstream nodes. Circular view dependencies raise ``CycleError``.
        """
        build_order = self._in_order(list(self._views))
        create_functions(self._lake)
        results, failed_views = [], set()
        for name in build_order:
            results.append(
                _run_node(
                    "view", name, self._views[name], failed_views, self._create_view
                )
            )
            if results[-1].status != "ok":
                failed_views.add(name)
        tests = [
            partial(_run_node, "test", *test, failed_views, self._test)
            for test in self._tests.items()
        ]
        snapshots = [
            partial(_run_node, "snapshot", *snapshot, failed_views, self._snap)
            for snapshot in self._snapshots.items()
        ]
        return results + run_concurrently(self._lake.spark, *tests, *snapshots)

    def _in_order(self, pending: list[str]) -> list[str]:
        dependencies: dict[str, list[str]] = {}
        while pending:
            name = pending.pop(0)
            if name not in dependencies:
                dependencies[name] = self._views_in(self._views[name])
                pending += dependencies[name]
        return list(TopologicalSorter(dependencies).static_order())

    def _views_in(self, statement: str) -> list[str]:
        return sorted(self._views.keys() & _REF.findall(statement))

    def _create_views(self, view_names: list[str]) -> None:
        create_functions(self._lake)
        for name in self._in_order(view_names):
            self._create_view(name)

    def _create_view(self, name: str) -> None:
        run_sql(
            self._lake,
            f"CREATE OR REPLACE VIEW {self._lake.table.sibling(name)} AS\n{self._views[name]}",
        )

    def _test(self, name: str) -> int:
        return run_sql(self._lake, self._tests[name]).count()

    def _snap(self, name: str) -> int:
        history = self.history(name)
        history.merge(materialize(run_sql(self._lake, self._snapshots[name])))
        return history.read().count()


def _run_node(
    kind: str,
    name: str,
    statement: str,
    broken: set[str],
    action: Callable[[str], int | None],
) -> NodeResult:
    if broken.intersection(_REF.findall(statement)):
        return NodeResult(kind, name, "skipped")
    try:
        row_count = action(name)
    except PySparkException as error:
        log.error("%s %s: %s", kind, name, error)
        return NodeResult(kind, name, "error")
    return NodeResult(
        kind, name, "failed" if kind == "test" and row_count else "ok", row_count
    )


def _load_statements(folder: Traversable) -> dict[str, str]:
    files = (
        sorted(folder.iterdir(), key=lambda file: file.name) if folder.is_dir() else []
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8-sig")
        for file in files
        if file.name.endswith(".sql")
    }
