"""The archive as its runs left it: each slot as the last run that covers it stored it.

Every run writes into a folder of its own and enters the log only when all of
it is stored. A rerun therefore replaces what it covers in one step: objects
that it no longer produces are out of the archive, a run that failed halfway
never shows, and results that still read an earlier run stay readable.
Folders of runs that no slot belongs to any more can be removed by whoever
keeps the store, once nothing reads them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventarc import storage
from eventarc.sinks import objects as sinks


@dataclass(frozen=True)
class Run:
    name: str
    first_slot: str | None  # None: the run covers every slot
    end_slot: str | None
    slot_seconds: int


class ArchiveRuns:
    """Runs of one archive job under ``root``."""

    LOG = "name string, first_slot string, end_slot string, slot_seconds int"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folder(self, name: str, table: str) -> str:
        return f"{self.root}/{name}/{table}"

    def live(self) -> list[Run]:
        """The last run over all slots and the range runs after it, oldest first."""
        log = storage.read_if_written(self.spark, self.root + "/log")
        runs = [] if log is None else [Run(**row.asDict()) for row in log.orderBy("name").collect()]
        whole = [number for number, run in enumerate(runs) if run.first_slot is None]
        return runs[whole[-1]:] if whole else runs

    def new_name(self) -> str:
        """A name that sorts after those of all earlier runs."""
        live = self.live()
        number = int(live[-1].name.split("-")[1]) + 1 if live else 0
        return f"run-{number:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, run: Run) -> None:
        """Let the archive show ``run``, whose output is stored."""
        self.spark.createDataFrame([(run.name, run.first_slot, run.end_slot, run.slot_seconds)], self.LOG).coalesce(
            1).write.mode("append").parquet(self.root + "/log")

    def new_revision(self) -> str:
        """A name for tables that will take the place of a run's own; later names sort after earlier ones."""
        return f"revision-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def revise(self, run: Run, revision: str) -> None:
        """Let the archive show the tables stored under ``revision`` in the place of the run's own."""
        self.spark.createDataFrame([(revision,)], "revision string").coalesce(1).write.mode("append").parquet(self.folder(run.name, "revisions"))

    def _rows(self, run: Run, table: str) -> DataFrame:
        """``table`` as the run's last revision gives it, or the run itself where no revision does."""
        revisions = storage.read_if_written(self.spark, self.folder(run.name, "revisions"))
        last = revisions and revisions.agg(F.max("revision")).first()[0]
        revised = last and storage.read_if_written(self.spark, self.folder(run.name, f"{last}/{table}"))
        return revised or self.spark.read.parquet(self.folder(run.name, table))

    def _parts(self, table: str) -> list[tuple[Run, DataFrame]]:
        """Each live run with its rows of ``table`` whose slot no later run covers."""
        runs = self.live()
        parts = []
        for number, run in enumerate(runs):
            rows = self._rows(run, table)
            for later in runs[number + 1:]:
                rows = rows.filter((F.col("slot") < later.first_slot) | (F.col("slot") >= later.end_slot))
            parts.append((run, rows))
        return parts

    def table(self, table: str) -> DataFrame:
        """Current rows of ``rejects``, ``batches``, ``manifest`` or ``receipts``."""
        return reduce(DataFrame.unionByName, [rows for _, rows in self._parts(table)])

    def contents(self) -> DataFrame:
        """The manifest's row of every object of the archive, with its text as ``content``."""
        return reduce(DataFrame.unionByName, [sinks.read_objects(rows, self.folder(run.name, "objects"))
                                              for run, rows in self._parts("manifest")])
