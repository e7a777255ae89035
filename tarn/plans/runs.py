"""Orchestrate loads across a lake: Bronze for every table first, then Silver."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Literal

from tarn.errors import LakeError
from tarn.plans import bronze, silver
from tarn.session import run_concurrently
from tarn.sources import Source
from tarn.spec import TableSpec
from tarn.storage.lake import LAYERS, Lake
from tarn.storage.paths import Location
from tarn.storage.table import Snapshot, StoredTable
from tarn.tables import ADDRESS, CUSTOMER_ADDRESS, TABLES

log = logging.getLogger(__name__)

MODES = ("full", "incremental")

# Row limits for a cold start's full Bronze loads, so that it also exercises the incremental loads.
COLD_START_ROWS = {CUSTOMER_ADDRESS.name: 10, ADDRESS.name: 10}


@dataclass(frozen=True)
class TableLoad:
    """A full or incremental load of one table into one layer."""

    spec: TableSpec
    layer: Literal["bronze", "silver"]
    mode: Literal["full", "incremental"]
    max_rows: int | None = None

    def __post_init__(self) -> None:
        if self.layer not in LAYERS or self.mode not in MODES:
            raise ValueError(
                f"a load has a layer from {LAYERS} and a mode from {MODES}"
            )

    @property
    def name(self) -> str:
        return f"{self.layer}-{self.mode}-{self.spec.name}"

    def target(self, lake: Lake) -> StoredTable:
        return lake.layer(self.layer, self.spec)


def full_reload(specs: Sequence[TableSpec] = TABLES) -> list[TableLoad]:
    """Return loads that rebuild both layers from the source, dropping all history and propagating deletes to Bronze."""
    return [TableLoad(spec, layer, "full") for layer in LAYERS for spec in specs]


def incremental_run(specs: Sequence[TableSpec] = TABLES) -> list[TableLoad]:
    """Return the loads for a routine run: append new versions to Bronze, then merge them into Silver."""
    return [TableLoad(spec, layer, "incremental") for layer in LAYERS for spec in specs]


def cold_start(
    specs: Sequence[TableSpec] = TABLES, max_rows: Mapping[str, int] = COLD_START_ROWS
) -> list[TableLoad]:
    """Return the loads for the first run on an empty lake: full, then incremental, for each table and layer."""
    return [
        TableLoad(
            spec,
            layer,
            mode,
            max_rows.get(spec.name) if (layer, mode) == ("bronze", "full") else None,
        )
        for layer in LAYERS
        for spec in specs
        for mode in MODES
    ]


@dataclass(frozen=True)
class LoadRun:
    """A sequence of loads against one lake and one source.

    With a `run_id`, an interrupted run can be resumed. Its list of loads is stored under `<lake>/runs`,
    and each load publishes the run id atomically with its rows. On resume, completed loads are skipped
    and unpublished ones are rerun, so no load is applied partially or twice.

    `strict`, `feed` and `new_only` are passed to the Silver merges. `source` is needed only for Bronze loads.
    """

    lake: Lake
    source: Source | None
    loads: Sequence[TableLoad]
    run_id: str | None = None
    strict: bool = False
    feed: bool = False
    new_only: bool = True

    def execute(self, tables_at_once: int = 1) -> dict[str, Snapshot]:
        """Run the pending loads in order and return each load's published snapshot, keyed by load name.

        Tables are independent, so those in the same layer can be loaded concurrently to improve cluster
        utilisation. They still start in order, and each layer completes before the next one starts.
        """
        published = self.finished()
        pending_loads = [load for load in self.loads if load.name not in published]
        self._check_inputs(pending_loads)
        if self.run_id is not None:
            self._record_loads()
        for _, layer_loads in groupby(pending_loads, key=lambda load: load.layer):
            loads_by_table: dict[str, list[TableLoad]] = {}
            for load in layer_loads:
                loads_by_table.setdefault(load.spec.name, []).append(load)
            for table_snapshots in run_concurrently(
                self.lake.spark,
                self._execute_in_order,
                loads_by_table.values(),
                tables_at_once,
            ):
                published.update(table_snapshots)
        return published

    def finished(self) -> dict[str, Snapshot]:
        """Return the snapshots of the loads already completed under this run id, keyed by load name."""
        published = {}
        was_started = self.run_id is not None and (self._folder / "loads.json").exists()
        for load in self.loads if was_started else ():
            mark_key = self._mark(load)
            marked_snapshots = (
                load.target(self.lake).current(missing_ok=True).setters(mark_key)
            )
            if run_snapshot := next(
                (
                    snapshot
                    for snapshot in marked_snapshots
                    if snapshot.marks[mark_key] == self.run_id
                ),
                None,
            ):
                published[load.name] = run_snapshot
        return published

    def _execute_in_order(self, loads: Sequence[TableLoad]) -> dict[str, Snapshot]:
        return {load.name: self._execute(load) for load in loads}

    def _execute(self, load: TableLoad) -> Snapshot:
        log.info("starting %s", load.name)
        marks = None if self.run_id is None else {self._mark(load): self.run_id}
        match load.layer, load.mode:
            case "bronze", "full":
                return bronze.load_full(
                    self.lake, load.spec, self.source, load.max_rows, marks
                )
            case "bronze", "incremental":
                return bronze.load_incremental(
                    self.lake, load.spec, self.source, marks=marks
                )
            case "silver", "full":
                return silver.load_full(self.lake, load.spec, marks=marks)
            case _:
                return silver.load_incremental(
                    self.lake,
                    load.spec,
                    strict=self.strict,
                    feed=self.feed,
                    new_only=self.new_only,
                    marks=marks,
                )

    def _mark(self, load: TableLoad) -> str:
        """Return the mark key for the run id. Runs reuse the same key, so marks do not accumulate."""
        return f"{load.mode} run"

    @property
    def _folder(self) -> Location:
        return Location(self.lake.spark, self.lake.path("runs", self.run_id))

    def _check_inputs(self, loads: Sequence[TableLoad]) -> None:
        """Fail before any write if the source lacks a column, or a load needs a table that will not exist yet."""
        for spec in {
            load.spec.name: load.spec for load in loads if load.layer == "bronze"
        }.values():
            self.source.check(spec)
        available_paths = set()
        for load in loads:
            required_tables = (
                [self.lake.bronze(load.spec)] if load.layer == "silver" else []
            )
            required_tables += (
                [load.target(self.lake)] if load.mode == "incremental" else []
            )
            for table in required_tables:
                if table.path not in available_paths:
                    table.current()
            available_paths.add(load.target(self.lake).path)

    def _record_loads(self) -> None:
        folder = self._folder
        load_names = [load.name for load in self.loads]
        if not (folder / "loads.json").exists():
            folder.create_file("loads.json", json.dumps(load_names, indent=1))
        elif json.loads((folder / "loads.json").read_text()) != load_names:
            raise LakeError(
                f"run {self.run_id} was started with other loads; use a new run id"
            )
