"""The landing folder, which holds one current Parquet snapshot per table.

Each export attempt writes a new folder, ``<folder>/<table>/run-<number>-<attempt>``. The current
snapshot is the completed one with the highest run number, so a failed export never corrupts the
previous snapshot and nothing is renamed or overwritten. A table with no completed export falls
back to ``<folder>/<table>.parquet``, where external tools deliver files.
"""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deckstrata.sources.filesystem import escape_glob, glob, resolve_path
from deckstrata.sources.parquet import parquet_writer

_RUN_FOLDER_PATTERN = re.compile(r"(?P<folder>.*/run-(?P<run>\d+)-\w+)(/_SUCCESS)?")
_STARTED_RUNS = "started_runs"


class SnapshotError(RuntimeError):
    """Raised when a table's snapshot is missing, ambiguous, unreadable or already written."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"the snapshot of {table} {reason}")
        self.table = table


class LandingFolder:
    """Reads and writes the snapshots under one folder. Table names are case-insensitive.

    ``delivered_as`` maps table names to file stems for tables delivered under a different name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delivered_as: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.delivered_as = dict(delivered_as or {})

    def path_of(self, table: str) -> str:
        """Return the path of a table's current snapshot."""
        runs = self.complete_runs(table)
        return runs[max(runs)] if runs else self._delivered_file(table)

    def read(self, table: str) -> DataFrame:
        """Read a table's current snapshot using the schema stored in its files."""
        path = self.path_of(table)
        try:
            return self.spark.read.parquet(escape_glob(path))
        except Exception as error:
            raise SnapshotError(table, f"at {path} cannot be read") from error

    def read_all_runs(self, table: str) -> DataFrame:
        """Read the union of a table's snapshots from all completed runs."""
        folders = self.complete_runs(table).values()
        if not folders:
            raise SnapshotError(table, f"is missing in {self.folder}")
        return self.spark.read.parquet(*map(escape_glob, folders))

    def start_run(self) -> int:
        """Allocate the next run number, creating a marker folder in case the run writes nothing."""
        run = max(self.started_runs(), default=0) + 1
        filesystem, path = resolve_path(
            self.spark, self._new_folder(_STARTED_RUNS, run)
        )
        filesystem.mkdirs(path)
        return run

    def write(self, table: str, df: DataFrame, run: int) -> int:
        """Write a table's snapshot for a run and return its row count.

        A failed write can be retried with the same run number; a completed write cannot.
        """
        if run in self.complete_runs(table):
            raise SnapshotError(table, f"for run {run} exists already")
        observation = Observation()
        (
            parquet_writer(df.observe(observation, F.count("*").alias("rows")))
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(self._new_folder(table, run))
        )
        return observation.get["rows"]

    def complete_runs(self, table: str) -> dict[int, str]:
        """Return the folders of the table's completed snapshots, keyed by run number."""
        return dict(self._run_folders(f"{escape_glob(table.lower())}/run-*/_SUCCESS"))

    def standing_run(self, table: str) -> int | None:
        """Return the table's latest completed run number, or ``None`` if there is none."""
        return max(self.complete_runs(table), default=None)

    def started_runs(self) -> set[int]:
        """Return the numbers of all started runs, whether or not they completed."""
        return {run for run, _ in self._run_folders("*/run-*")}

    def replaced_folders(self, table: str) -> list[str]:
        """List a table's complete and partial snapshot folders from runs before the current one."""
        current_run = self.standing_run(table) or 0
        attempts = self._run_folders(f"{escape_glob(table.lower())}/run-*")
        return [folder for run, folder in attempts if run < current_run]

    def _new_folder(self, table: str, run: int) -> str:
        return f"{self.folder}/{table.lower()}/run-{run:06d}-{uuid.uuid4().hex[:8]}"

    def _run_folders(self, pattern: str) -> list[tuple[int, str]]:
        matches = map(
            _RUN_FOLDER_PATTERN.fullmatch, glob(self.spark, self.folder, pattern)
        )
        return [(int(match["run"]), match["folder"]) for match in matches if match]

    def _delivered_file(self, table: str) -> str:
        case_insensitive_glob = "".join(
            f"[{char.lower()}{char.upper()}]" if char.isalpha() else escape_glob(char)
            for char in self.delivered_as.get(table.lower(), table)
        )
        paths = glob(self.spark, self.folder, f"{case_insensitive_glob}.parquet")
        if len(paths) != 1:
            reason = "is there under several names" if paths else "is missing"
            raise SnapshotError(table, f"{reason} in {self.folder}")
        return paths[0]
