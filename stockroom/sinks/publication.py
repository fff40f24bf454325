"""Atomic replacement of a job's outputs as a set.

A run writes each output once, in its final format, to a staging path. It then journals the planned swap,
archives the previous outputs, renames the staged outputs into place and writes a commit marker. An uncommitted
swap is rolled back: immediately if the run is still alive, otherwise by the next run.
Until then, ``Publication.current`` resolves each previous output to its actual location.

An edition is the set of outputs from one run. Archived editions stay readable and are restored by the same swap.

All previous outputs are archived before any staged output is moved in, so even the public paths never mix two runs.
Requires a file system with atomic directory renames, and a single writer per set of outputs.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from stockroom import storage

JOURNAL_DIR = "_publications"


class EditionNotFoundError(LookupError):
    """The edition was never published, or some of its outputs have been deleted."""


@dataclass(frozen=True)
class Edition:
    """The outputs of one run. Numbers increase with each run; edition 0 is any data that predates the first run."""

    number: int
    #: Current path of each output, keyed by name.
    paths: Mapping[str, str]
    is_current: bool


@dataclass(frozen=True)
class _EditionSwap:
    number: int
    run: str
    #: Names of the outputs being replaced, and of the outputs replacing them.
    earlier: Sequence[str]
    drafted: Sequence[str]
    #: For a restore, the edition number to restore and the ID of the run that archived it.
    restores: int | None = None
    retired_by: str | None = None


class Publication:
    """Publishes the files and directories listed in ``names`` under one base directory as an atomic set.

    The last name is archived first and published last, so its presence guarantees that the set is complete.
    Replaced outputs are retained; ``retired_folders`` lists them for the caller to delete.
    """

    def __init__(self, spark: SparkSession, base_dir: str, names: Sequence[str]):
        self.spark = spark
        self.folder = storage.qualify_path(spark, base_dir)
        self.names = tuple(names)
        self._journal = storage.join(self.folder, JOURNAL_DIR, self.names[0])

    def path(self, name: str) -> str:
        """Return the public path of an output."""
        return storage.join(self.folder, name)

    def current(self) -> dict[str, str]:
        """Return the current paths of the last committed outputs, keyed by name. Read-only."""
        swap = self._unfinished()
        if swap is None:
            return {
                name: self.path(name)
                for name in self.names
                if self._has(self.path(name))
            }
        archive_paths = {name: self._aside(swap.run, name) for name in swap.earlier}
        return {
            name: path if self._has(path) else self.path(name)
            for name, path in archive_paths.items()
        }

    @contextmanager
    def replacing(self) -> Iterator[dict[str, str]]:
        """Yield a staging path for each name, and publish the staged outputs if the block succeeds.

        An existing output with no staged replacement is archived with the rest of the previous edition.
        """
        with self._run() as run_id:
            yield {name: self._draft(run_id, name) for name in self.names}
            self._switch(
                run_id,
                [name for name in self.names if self._has(self._draft(run_id, name))],
            )

    def editions(self) -> list[Edition]:
        """List the editions whose outputs all still exist, oldest first. Read-only."""
        current_number, archiving_swaps = self._read_journal()
        pending_swap = self._unfinished()
        available = (
            [Edition(current_number, paths, True)] if (paths := self.current()) else []
        )
        for number, swap in archiving_swaps.items():
            paths = {name: self._aside(swap.run, name) for name in swap.earlier}
            if pending_swap and pending_swap.restores == number:
                paths = {
                    name: path if self._has(path) else self.path(name)
                    for name, path in paths.items()
                }
            if all(map(self._has, paths.values())):
                available.append(Edition(number, paths, False))
        return sorted(available, key=lambda edition: edition.number)

    def edition(self, number: int) -> Edition:
        """Return the given edition, or raise ``EditionNotFoundError`` if it is missing or incomplete."""
        editions = {edition.number: edition for edition in self.editions()}
        if number not in editions:
            raise EditionNotFoundError(
                f"{self.path(self.names[0])} has no whole edition {number}, only {[*editions]}"
            )
        return editions[number]

    def restore(self, number: int | None = None) -> int:
        """Restore an edition, by default the latest before the current one, and return its number.

        No data is copied or deleted, so the replaced edition can also be restored later.
        """
        with self._run() as run_id:
            current_number, archiving_swaps = self._read_journal()
            if number is None:
                number = max(
                    (
                        edition.number
                        for edition in self.editions()
                        if edition.number < current_number
                    ),
                    default=None,
                )
            if number is None:
                raise EditionNotFoundError(
                    f"{self.path(self.names[0])} has no whole edition before the current one"
                )
            if not self.edition(number).is_current:
                self._switch(
                    run_id,
                    archiving_swaps[number].earlier,
                    restores=number,
                    retired_by=archiving_swaps[number].run,
                )
        return number

    def recover(self) -> bool:
        """Roll back any uncommitted swap and return whether there was one. Safe to interrupt and retry."""
        swap = self._unfinished()
        if swap is None:
            return False
        for name in reversed(swap.drafted):
            if not self._has(self._origin(swap, name)):
                storage.rename(self.spark, self.path(name), self._origin(swap, name))
        for name in swap.earlier:
            if self._has(self._aside(swap.run, name)):
                storage.rename(self.spark, self._aside(swap.run, name), self.path(name))
        storage.publish_text(self.spark, self._note(swap.number, "ended"), "undone")
        return True

    def retired_folders(self) -> list[str]:
        """List archive directories and staging directories of crashed runs. Only use while no run is active."""
        swap = self._unfinished()
        run_dirs = storage.matches(
            self.spark,
            storage.join(storage.literal(self._journal), "{drafts,retired}", "*"),
        )
        protected_run_ids = (swap.run, swap.retired_by) if swap else ()
        return [
            run_dir
            for run_dir in run_dirs
            if run_dir.rpartition("/")[2] not in protected_run_ids
        ]

    @contextmanager
    def _run(self) -> Iterator[str]:
        """Yield a new run ID, and roll back the run's swap on exit if it is uncommitted."""
        self.recover()
        run_id = uuid.uuid4().hex
        try:
            yield run_id
        finally:
            if (pending_swap := self._unfinished()) and pending_swap.run == run_id:
                self.recover()
            storage.discard(self.spark, self._draft(run_id))

    def _switch(self, run_id: str, new_names: Sequence[str], **restore_kwargs) -> None:
        existing_names = [name for name in self.names if self._has(self.path(name))]
        swap = _EditionSwap(
            self._last_number() + 1, run_id, existing_names, new_names, **restore_kwargs
        )
        storage.publish_text(
            self.spark, self._note(swap.number, "begun"), json.dumps(asdict(swap))
        )
        for name in reversed(swap.earlier):
            storage.rename(self.spark, self.path(name), self._aside(run_id, name))
        for name in swap.drafted:
            storage.rename(self.spark, self._origin(swap, name), self.path(name))
        storage.publish_text(self.spark, self._note(swap.number, "ended"), "committed")

    def _unfinished(self) -> _EditionSwap | None:
        number = self._last_number()
        if number == 0 or self._has(self._note(number, "ended")):
            return None
        return self._begun(number)

    def _read_journal(self) -> tuple[int, dict[int, _EditionSwap]]:
        """Return the current edition number and a map from each other edition to the swap that last archived it."""
        current_number, archiving_swaps = 0, {}
        for number in range(1, self._last_number() + 1):
            end_marker = self._note(number, "ended")
            if (
                self._has(end_marker)
                and storage.read_text(self.spark, end_marker) == "committed"
            ):
                swap = self._begun(number)
                if swap.earlier:
                    archiving_swaps[current_number] = swap
                current_number = number if swap.restores is None else swap.restores
                archiving_swaps.pop(current_number, None)
        return current_number, archiving_swaps

    def _begun(self, number: int) -> _EditionSwap:
        return _EditionSwap(
            **json.loads(storage.read_text(self.spark, self._note(number, "begun")))
        )

    def _last_number(self) -> int:
        latest_marker = storage.find_last_name(
            self.spark, storage.join(storage.literal(self._journal), "[0-9]*.begun")
        )
        return int(latest_marker.removesuffix(".begun")) if latest_marker else 0

    def _note(self, number: int, suffix: str) -> str:
        return storage.join(self._journal, f"{number:012d}.{suffix}")

    def _draft(self, run_id: str, *path_parts: str) -> str:
        return storage.join(self._journal, "drafts", run_id, *path_parts)

    def _origin(self, swap: _EditionSwap, name: str) -> str:
        return (
            self._aside(swap.retired_by, name)
            if swap.retired_by
            else self._draft(swap.run, name)
        )

    def _aside(self, run_id: str, name: str) -> str:
        return storage.join(self._journal, "retired", run_id, name)

    def _has(self, path: str) -> bool:
        return storage.exists(self.spark, storage.literal(path))
