"""Tables that a stream writes batch by batch, and the log of what counts in them.

A micro-batch writes each table's rows to a new folder and then adds one entry to the
log that names them all.  Readers go by the log: they see a batch with all its
tables or not at all, and a replayed batch takes the place of its earlier
attempt only when it is complete.

Short triggers make many small folders.  Before a new batch, those of the batches before
it, which are never replayed, can be merged into one folder.  Folders that no
longer count are left for the storage's retention policy.

``<log>/merged`` has one entry for each merge, and ``<log>/after-<n>`` those of the
batches since the n-th one, so what is read stays small over a long run.  There
must be one writer at a time, as for a stream's checkpoint.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

_SCHEMA = "first_batch BIGINT, last_batch BIGINT, attempt INT, tables MAP<STRING, STRING>"


@dataclasses.dataclass(frozen=True)
class Entry:
    """Batches whose rows count, with the folder of each table that has any."""

    first_batch: int
    last_batch: int
    attempt: int
    tables: dict[str, str]


def new_folder(name: str) -> str:
    """A folder name that no other attempt has."""
    return f"write={name}-{uuid.uuid4().hex[:12]}"


def _read(spark: SparkSession, path: str) -> list[Entry]:
    try:
        rows = spark.read.schema(_SCHEMA).json(path).collect()
    except AnalysisException as exc:  # no entry yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return []
    return sorted((Entry(*row) for row in rows), key=lambda e: (e.last_batch, e.attempt))


class BatchLog:
    """The log in ``folder`` as it stands now; ``commit`` and ``merge`` carry it on."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.merged = _read(spark, f"{folder}/merged")
        self.recent = {e.last_batch: e for e in _read(spark, f"{folder}/after-{len(self.merged)}")}

    def folders(self, table: str) -> list[str]:
        """The folders that hold the table's rows."""
        return [e.tables[table] for e in (*self.merged, *self.recent.values()) if table in e.tables]

    def _add(self, entry: Entry, part: str) -> None:
        # One row in one file, which appears whole or not at all.
        row = self._spark.createDataFrame([dataclasses.astuple(entry)], _SCHEMA).coalesce(1)
        row.write.mode("append").json(f"{self._folder}/{part}")

    def commit(self, batch: int, tables: dict[str, str]) -> None:
        """Let the rows in ``tables`` count as those of ``batch``, in place of any earlier attempt."""
        if self.merged and batch <= self.merged[-1].last_batch:
            raise ValueError(f"batch {batch} is merged already; a new checkpoint needs a new output folder")
        earlier = self.recent.get(batch)
        entry = Entry(batch, batch, earlier.attempt + 1 if earlier else 0, tables)
        self._add(entry, f"after-{len(self.merged)}")
        self.recent[batch] = entry

    def merge(self, rewrite: dict[str, Callable[[list[str], str], None]]) -> None:
        """Merge the batches since the last merge; ``rewrite`` copies a table's folders into a new one."""
        first, last = min(self.recent), max(self.recent)
        tables = {}
        for table, copy in rewrite.items():
            folders = [e.tables[table] for e in self.recent.values() if table in e.tables]
            if folders:
                tables[table] = new_folder(f"{first}-{last}")
                copy(folders, tables[table])
        entry = Entry(first, last, 0, tables)
        self._add(entry, "merged")
        self.merged.append(entry)
        self.recent = {}
