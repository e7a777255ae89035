"""Keep a table's directory readable by external tools as standard partitioned Parquet.

Active files live in partition directories such as `<table>/territoryid=1/`. Staged and superseded files live under
`<table>/_data`, which readers skip. Publishing moves files between the two locations and never copies or deletes them.
Spark includes the write ID in every file name, which distinguishes writes that share a directory.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

from tarn.storage.paths import Location, escape_glob

# Placeholder write name for files that were written by an external tool.
ADOPTED_WRITE_NAME = "_write=found"
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


@dataclass(frozen=True)
class PlainFolder:
    """A table's directory and its `hidden` subdirectory. Entries have the form `<write>[/<partition directory>]`."""

    folder: Location
    hidden: Location

    def arrange(
        self, old_entries: Collection[str], new_entries: Collection[str]
    ) -> None:
        """Move files so that `new_entries` are visible instead of `old_entries`. Safe to retry if interrupted."""
        old_writes = _group_writes_by_partition(old_entries)
        new_writes = _group_writes_by_partition(new_entries)
        for partition, writes in old_writes.items():
            if partition and not writes <= new_writes.get(partition, set()):
                self._hide(partition, writes, new_writes.get(partition, set()))
        for partition in (
            set(self.folder.visible_names())
            .intersection(new_writes)
            .difference(old_writes)
        ):
            self._hide(partition, set(), new_writes[partition])
        if not old_entries or not set(old_entries) <= set(new_entries):
            self._hide(
                "", old_writes.get("", set()), new_writes.get("", set()), but=new_writes
            )
        for entry in set(new_entries).difference(old_entries):
            staging_dir = self.hidden / entry
            _move_files(staging_dir, self.folder / entry.partition("/")[2])

    def patterns(
        self, entries: Iterable[str], active_entries: Collection[str]
    ) -> Iterator[str]:
        """Yield glob patterns for a subset of the active entries, using a whole directory if all of it is requested."""
        active_writes = _group_writes_by_partition(active_entries)
        for partition, writes in _group_writes_by_partition(entries).items():
            partition_dir = self.folder / partition
            if writes == active_writes[partition]:
                yield escape_glob(str(partition_dir))
                continue
            yield from (
                f"{escape_glob(str(partition_dir))}/*{parse_write_id(write)}*"
                for write in sorted(writes - {ADOPTED_WRITE_NAME})
            )
            if ADOPTED_WRITE_NAME in writes:
                adopted_files = _group_files_by_write(
                    partition_dir.visible_names(), active_writes[partition]
                )[ADOPTED_WRITE_NAME]
                yield from (
                    escape_glob(str(partition_dir / name)) for name in adopted_files
                )

    def _hide(
        self,
        partition: str,
        old_writes: set[str],
        new_writes: set[str],
        but: Collection[str] = (),
    ) -> None:
        partition_dir = self.folder / partition
        files_by_write = _group_files_by_write(
            (name for name in partition_dir.visible_names() if name not in but),
            old_writes | new_writes,
        )
        for write in files_by_write.keys() - new_writes:
            target_dir = (
                self.hidden / write
                if write in old_writes
                else self.hidden.new_folder("replaced")
            )
            _move_files(
                partition_dir,
                target_dir / partition,
                (
                    None
                    if partition and len(files_by_write) == 1
                    else files_by_write[write]
                ),
            )


def parse_write_id(name: str) -> str | None:
    """Extract the write ID from a file or write directory name, or return None if it has none."""
    match = WRITE_ID_PATTERN.search(name)
    return match and match[0]


def _group_writes_by_partition(entries: Iterable[str]) -> dict[str, set[str]]:
    writes_by_partition: dict[str, set[str]] = {}
    for entry in entries:
        write, _, partition = entry.partition("/")
        writes_by_partition.setdefault(partition, set()).add(write)
    return writes_by_partition


def _group_files_by_write(
    file_names: Iterable[str], writes: Iterable[str]
) -> dict[str, list[str]]:
    writes_by_id = {parse_write_id(write): write for write in writes}
    files_by_write = defaultdict(list)
    for name in file_names:
        files_by_write[
            writes_by_id.get(parse_write_id(name), ADOPTED_WRITE_NAME)
        ].append(name)
    return files_by_write


def _move_files(
    source: Location, target: Location, file_names: Collection[str] | None = None
) -> None:
    """Move the named files, or all files by default. Moving all files to a new target is a single directory rename."""
    if file_names is None and not target.exists():
        source.move_to(target)
    else:
        for name in source.visible_names() if file_names is None else file_names:
            (source / name).move_to(target / name)
