"""Weekly tables that change as a whole.

A table is a set of data folders that are never altered, and a log.  A change
first writes its rows to new folders.  One small file then lists the folders
that make up the table from now on.  So readers see a change completely or not
at all, a run that fails leaves the table as it was, and only the weeks of a
change are written.  A DataFrame of an earlier state stays readable.

The same file can hold notes, such as how far a job has come.  They move exactly
with the rows.  A table has one writer at a time.  Folders that no state needs any more stay
until the storage's own rules for old files remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import fs
from .tables import store_table

PARTITION = "week_number"
_CHANGE = "change"


class WeeklyTable:
    """The table at ``path`` with the columns of ``schema``, among them ``week_number``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _state(self) -> tuple[int, dict]:
        names = [n for n in fs.file_names(self.spark, f"{self.path}/log") if n.endswith(".json")]
        if not names:
            return 0, {"folders": [], "notes": {}}
        return int(names[-1].removesuffix(".json")), json.loads(fs.read_text(self.spark, f"{self.path}/log/{names[-1]}"))

    @property
    def notes(self) -> dict:
        return self._state()[1]["notes"]

    def folders(self) -> dict[str, list[str]]:
        """The data folders of each week, by the name of its partition."""
        found: dict[str, list[str]] = {}
        for folder in self._state()[1]["folders"]:
            found.setdefault(folder.rpartition("/")[2], []).append(folder)
        return found

    def rows(self, weeks: Iterable[str] | None = None) -> DataFrame:
        """The rows as they are now, of all weeks or of the given partitions."""
        found = self.folders()
        paths = [f"{self.path}/data/{folder}" for week in (found if weeks is None else weeks) for folder in found.get(week, [])]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return stored.select(*self.schema.names)

    def change(self, rows: DataFrame, replaced: Iterable[int | str] = (), notes: dict | None = None) -> None:
        """Add ``rows``.  The ``replaced`` weeks lose all that they held before, also if ``rows`` has none for them."""
        number, state = self._state()
        change = f"{_CHANGE}={uuid.uuid4().hex[:12]}"
        store_table(rows.select(*self.schema.names), f"{self.path}/data/{change}", partition_by=[PARTITION])
        gone = {week if isinstance(week, str) else f"{PARTITION}={week}" for week in replaced}
        folders = [f for f in state["folders"] if f.rpartition("/")[2] not in gone]
        folders += [f"{change}/{name}" for name in fs.folder_names(self.spark, f"{self.path}/data/{change}")]
        state = {"folders": folders, "notes": {**state["notes"], **(notes or {})}}
        fs.write_text(self.spark, f"{self.path}/log/{number + 1:010d}.json", json.dumps(state))

    def merge_small_files(self) -> list[str]:
        """Rewrite each week that several changes have added to; returns the partitions that were rewritten.

        Every week is a change of its own, so a failure loses no row and at most the work on one week.
        """
        scattered = [week for week, folders in self.folders().items() if len(folders) > 1]
        for week in scattered:
            self.change(self.rows([week]), replaced=[week])
        return scattered


class Snapshots:
    """A table or collection at ``path`` whose contents are replaced as a whole.

    A replacement is written to a folder of its own, and one small file then makes
    it the current one.  A run that fails leaves the contents as they were.
    There is one writer at a time, and old folders stay as in :class:`WeeklyTable`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _numbers(self) -> list[str]:
        return [n for n in fs.file_names(self.spark, f"{self.path}/log") if n.endswith(".txt")]

    def current(self) -> str | None:
        """The folder with the current contents, or None before the first."""
        names = self._numbers()
        return f"{self.path}/data/{fs.read_text(self.spark, f'{self.path}/log/{names[-1]}')}" if names else None

    def replace(self, write: Callable[[str], None]) -> None:
        """Let ``write`` fill a new folder, and make it the current one."""
        names, folder = self._numbers(), uuid.uuid4().hex
        write(f"{self.path}/data/{folder}")
        number = int(names[-1].removesuffix(".txt")) + 1 if names else 1
        fs.write_text(self.spark, f"{self.path}/log/{number:010d}.txt", folder)
