"""Table version metadata: the active data folders and the committed progress of each source."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Progress:
    """The position a named source has been applied up to, such as a stream's batch ID.

    Attributes:
        origin: Identifies what assigns the positions, such as the ID in a stream's checkpoint.
    """

    name: str
    position: int
    origin: str = ""


@dataclass(frozen=True)
class Version:
    """The contents of a version file. Progress is committed together with the rows it covers.

    Attributes:
        writer: The source that last added rows; empty if that write did not track progress.
    """

    number: int
    buckets: int
    folders: Sequence[str] = ()
    progress: Sequence[Progress] = ()
    writer: str = ""

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialize a version from the output of :meth:`to_json`."""
        fields = json.loads(text)
        return cls(
            **{
                **fields,
                "progress": [Progress(**entry) for entry in fields["progress"]],
            }
        )

    def to_json(self) -> str:
        """Serialize this version to JSON for the version file."""
        return json.dumps(asdict(self), indent=1)

    def after(
        self,
        added: Iterable[str],
        replaced: Iterable[str],
        progress: Progress | None,
        writer: str,
    ) -> Version:
        """Return the next version, with a write's folder changes and progress applied."""
        folders = sorted({*self.folders, *added}.difference(replaced))
        by_name = {entry.name: entry for entry in (*self.progress, progress) if entry}
        return Version(
            self.number + 1, self.buckets, folders, list(by_name.values()), writer
        )

    def progress_of(self, name: str) -> Progress | None:
        """Return the committed progress of the named source, or None if it has none."""
        return next((entry for entry in self.progress if entry.name == name), None)

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether the write with this progress has already been committed.

        Raises:
            ValueError: If the source was reset, since continuing would duplicate or lose rows.
        """
        committed = self.progress_of(progress.name) if progress else None
        if committed is None:
            return False
        if (
            committed.position > progress.position
            or committed.origin != progress.origin
        ):
            raise ValueError(
                f"{progress.name} is back at {progress.position} after {committed.position}; "
                "its checkpoint no longer belongs to this table"
            )
        return committed == progress

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the active folders in the given partitions (months or buckets)."""
        return [folder for folder in self.folders if partition_of(folder) in partitions]


def parse_load_number(folder: str) -> int:
    """Return the version that wrote a folder like ``load=00000003-5f2c1a9e/ym=202601``."""
    return int(folder.removeprefix("load=").partition("-")[0])


def partition_of(folder: str) -> str:
    """Return a folder's partition value (month or bucket); empty for unpartitioned tables."""
    return folder.partition("/")[2].partition("=")[2]
