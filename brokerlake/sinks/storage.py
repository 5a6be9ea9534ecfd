"""Where jobs write, and how stored tables are replaced safely.

Jobs write under a root folder passed by the caller, or else under the shared
folder the session names (see ``shared_folder``); nothing is written to a
machine-local temporary folder.

Stored tables are versioned snapshots on plain Parquet: each load writes a
complete new snapshot folder, then appends one small commit record naming
it. Readers take the latest committed snapshot, so a table is replaced as a
whole or not at all, and a run stopped midway leaves the previous snapshot
current. Nothing is ever deleted; old snapshots can be expired by retention
outside the jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or the one given to ``setCheckpointDir``.

    A local session without either uses its warehouse folder; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if own := spark.sparkContext.getCheckpointDir():
        return os.path.dirname(own)  # its last part is new in every application
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def storage_root(spark: SparkSession) -> str:
    """The folder that jobs write under when the caller names none."""
    folder = shared_folder(spark)
    return os.path.join(folder.replace("file:", "", 1) if folder.startswith("file:/") else folder, "brokerlake")


def new_run_id() -> str:
    """A sortable, unique name for one run's output."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write a small table as one CSV file with a header row (one part file in ``path``).

    Only for tables with a bounded size (such as the affiliate directory, one
    row per affiliate): all rows pass through one task.
    """
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .csv(path)
    )
    return path


# What a run makes visible, in order: (table, 'replace' or 'append', folder).
Entries = Sequence[tuple[str, str, str]]
COMMIT_SCHEMA = "run_id string, seq int, table string, kind string, path string, committed_at timestamp_ntz"


class TableStore:
    """Tables kept as committed Parquet folders under one root.

    A load first *stages* each table's new rows in a fresh folder, invisible
    to readers, then *commits* every staged folder of the run with one small
    commit file. A table reads as its latest ``replace`` folder plus every
    ``append`` folder committed after it. A run that stops before its commit
    leaves nothing visible, so rerunning it neither loses nor repeats rows;
    several tables (and the record of loaded files) change together or not
    at all.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def of_job(cls, spark: SparkSession, output_dir: str | None, job: str, data_dir: str) -> TableStore:
        """The store at ``output_dir``, or else the one that ``job`` always uses for the source ``data_dir``."""
        if output_dir:
            return cls(spark, output_dir)
        address = data_dir if ":" in data_dir else os.path.abspath(data_dir)
        return cls(spark, os.path.join(storage_root(spark), job, hashlib.sha1(address.encode()).hexdigest()[:12]))

    def stage(self, name: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write a table's new rows to a fresh folder, which is returned.

        Rows of a partition value are gathered first, large ones in several
        parts; otherwise every task would write a file for each value.
        """
        folder = os.path.join(self.root, name, f"run={run_id}")
        if partition_by:
            gathered = df.hint("rebalance", *(F.col(c) for c in partition_by))
            gathered.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        else:
            df.write.mode("errorifexists").parquet(folder)
        return folder

    def commit(self, run_id: str, entries: Entries) -> None:
        """Make staged folders visible: entries are (table, 'replace' or 'append', folder)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, i, table, kind, path, now) for i, (table, kind, path) in enumerate(entries)]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            os.path.join(self.root, COMMITS)
        )

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        run_id = new_run_id()
        folder = self.stage(name, df, run_id, partition_by)
        self.commit(run_id, [(name, "replace", folder)])
        return folder

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(os.path.join(self.root, COMMITS))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else must not pass for an empty store
                raise
            return None

    def run_ids(self) -> set[str]:
        """The runs that have committed."""
        commits = self._commits()
        return set() if commits is None else {row["run_id"] for row in commits.select("run_id").distinct().collect()}

    def folders(self, name: str, staged: Entries = ()) -> list[str]:
        """Committed folders that make up the table now (one small row per commit entry).

        With ``staged``, what a run is about to commit, the folders of the table after that commit.
        """
        commits = self._commits()
        entries = [] if commits is None else (
            commits.where(F.col("table") == name).orderBy("run_id", "seq").select("table", "kind", "path").collect()
        )
        current: list[str] = []
        for table, kind, path in [*entries, *staged]:
            if table == name:
                current = [path] if kind == "replace" else [*current, path]
        return current

    def superseded(self, name: str) -> list[str]:
        """Committed folders that the table no longer reads: what retention may delete."""
        commits, current = self._commits(), set(self.folders(name))
        paths = [] if commits is None else commits.where(F.col("table") == name).orderBy("run_id", "seq").select("path").collect()
        return [row["path"] for row in paths if row["path"] not in current]

    def exists(self, name: str) -> bool:
        return bool(self.folders(name))

    def read(self, name: str, schema: StructType | None = None, staged: Entries = ()) -> DataFrame | None:
        """The table as committed now, or after ``staged`` is committed too; each folder is read on its own (partition columns included).

        A committed folder without rows (an append of nothing) holds no data
        file and is skipped; a table with no rows at all comes back empty with
        ``schema``, or as None when no schema is given.
        """
        parts = []
        for folder in self.folders(name, staged):
            try:
                parts.append(self.spark.read.parquet(folder))
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a lost folder must not pass for an empty one
                    raise
        if not parts:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    For frames that are read many times, as by an iterative fit: later steps read
    files instead of repeating the work, and losing an executor costs none of it.
    """
    path = os.path.join(storage_root(df.sparkSession), "intermediate", new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
