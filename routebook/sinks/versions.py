"""Numbered manifest files that record which folders make up each version of a table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from routebook.folders import Folder
from routebook.sinks.parts import PartitionFilter

PartitionByFolder = dict[str, str]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, with its folder-to-partition mapping and the names of appended batches."""

    number: int
    schema: dict
    partition: str | None
    folders: PartitionByFolder = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)

    def only(self, include: PartitionFilter) -> TableVersion:
        return replace(
            self, folders={f: name for f, name in self.folders.items() if include(name)}
        )

    def without(self, exclude: PartitionFilter) -> TableVersion:
        return self.only(lambda name: not exclude(name))

    def plus(self, folders: PartitionByFolder) -> TableVersion:
        return replace(self, folders=self.folders | folders)


class VersionLog:
    """A table's commit log of immutable, consecutively numbered version files."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known: TableVersion | None = None

    def current(self) -> TableVersion | None:
        cached_number = self._known.number if self._known else 0
        latest_number = self._newest(since=cached_number)
        if latest_number > cached_number:
            self._known = TableVersion(
                **json.loads(self._folder.read_text(_file_name(latest_number)))
            )
        return self._known

    def commit(self, pending: TableVersion) -> None:
        """Commit ``pending`` as the next version. Fails if another writer has committed first."""
        version = replace(pending, number=pending.number + 1)
        self._folder.create_text(
            _file_name(version.number), json.dumps(asdict(version))
        )
        self._known = version

    def _newest(self, since: int) -> int:
        """Find the latest version number by exponential search from ``since``.

        A stream commits a version per micro-batch, so there are too many files to list each time.
        """
        number, step = since, 1
        while step:
            if self._folder.has(_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
