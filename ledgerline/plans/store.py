"""Warehouse tables stored as Parquet snapshots with an atomic commit log.

Plain Parquet has no transactions, so a table is never written in place. Each
write goes to a fresh snapshot folder; a table becomes visible only when a commit
row naming that folder is appended to the warehouse's commit log. One commit may
name several tables, so a run that rebuilds many tables publishes them together
or not at all. A run that stops before its commit leaves the previous snapshots
readable and its own folder unreferenced.

The commit log is itself a Parquet dataset read with Spark, so the store works on
any file system Spark can read (HDFS, object stores, local disk). Each commit has a
folder of its own in it, so commits made at the same time do not disturb each other,
but two of them may get the same number: for tables that are replaced, the store
assumes one writer at a time. Older snapshots are kept, which also allows reading a
table as of an earlier commit. Only ``remove`` deletes folders, and only those that the
same store object has written.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType(
    [
        StructField("commit_id", LongType(), False),
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("committed_at", StringType(), False),
        StructField("tag", StringType(), True),
    ]
)


class TableNotFound(KeyError):
    pass


@dataclass(frozen=True)
class Snapshot:
    table_name: str
    path: str
    commit_id: int | None = None
    tag: str | None = None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local session without the setting gets a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named tables under ``root``, each read from its latest committed snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/commits"
        self._written: list[str] = []

    # -- commit log ---------------------------------------------------------
    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(self._log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def last_commit_id(self) -> int:
        row = self.log().agg(F.max("commit_id").alias("m")).first()
        return int(row["m"]) if row and row["m"] is not None else 0

    def snapshot(self, table_name: str, as_of_commit: int | None = None) -> Snapshot:
        log = self.log().where(F.col("table_name") == table_name)
        if as_of_commit is not None:
            log = log.where(F.col("commit_id") <= as_of_commit)
        row = log.orderBy(F.col("commit_id").desc()).select("path", "commit_id", "tag").first()
        if row is None:
            raise TableNotFound(table_name)
        return Snapshot(table_name, row["path"], row["commit_id"], row["tag"])

    def history(self, table_name: str, after_commit: int | None = None) -> list[Snapshot]:
        """Committed snapshots of ``table_name``, oldest first (for append-only tables)."""
        log = self.log().where(F.col("table_name") == table_name)
        if after_commit is not None:
            log = log.where(F.col("commit_id") > after_commit)
        rows = log.orderBy("commit_id").select("path", "commit_id").collect()
        return [Snapshot(table_name, r["path"], r["commit_id"]) for r in rows]

    def has_tag(self, tag: str) -> bool:
        return self.log().where(F.col("tag") == tag).limit(1).count() > 0

    def tags(self) -> list[str]:
        return [r["tag"] for r in self.log().select("tag").where(F.col("tag").isNotNull()).distinct().collect()]

    def exists(self, table_name: str) -> bool:
        try:
            self.snapshot(table_name)
            return True
        except TableNotFound:
            return False

    def read(self, table_name: str, as_of_commit: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.snapshot(table_name, as_of_commit).path)

    # -- writes -------------------------------------------------------------
    def stage(self, table_name: str, df: DataFrame, cluster_by: Sequence[str] = (), files: int | None = None) -> Snapshot:
        """Write ``df`` to a new snapshot folder; nothing reads it until it is committed."""
        path = self.new_folder(f"tables/{table_name}/")
        write_table(clustered(df, cluster_by, files) if cluster_by else df, path)
        return Snapshot(table_name, path)

    def new_folder(self, prefix: str) -> str:
        """The path of a new folder for this object to write; ``prefix`` says where under the root."""
        path = f"{self.root}/{prefix}{uuid.uuid4().hex}"
        self._written.append(path)
        return path

    def written(self, prefix: str) -> list[str]:
        """Folders under this prefix that this object has written and not removed."""
        return [path for path in self._written if path.startswith(f"{self.root}/{prefix}")]

    def remove(self, paths: Sequence[str]) -> list[str]:
        """Delete those of ``paths`` that this object has written itself, and return the others."""
        wanted = set(paths)
        own = [path for path in self._written if path in wanted]
        for path in own:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.remove(path)
        return sorted(wanted.difference(own))

    def commit(self, snapshots: Sequence[Snapshot], tag: str | None = None) -> int:
        """Publish staged snapshots together with one new entry in the commit log."""
        if not snapshots:
            return self.last_commit_id()
        commit_id = self.last_commit_id() + 1
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        rows = [(commit_id, s.table_name, s.path, now, tag) for s in snapshots]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.parquet(f"{self._log_path}/{uuid.uuid4().hex}")
        return commit_id

    def replace(self, tables: Mapping[str, DataFrame], cluster_by: Mapping[str, Sequence[str]] | None = None,
                tag: str | None = None) -> dict[str, Snapshot]:
        """Stage every table, then commit them all at once."""
        cluster_by = cluster_by or {}
        staged = {name: self.stage(name, df, cluster_by.get(name, ())) for name, df in tables.items()}
        self.commit(list(staged.values()), tag=tag)
        return staged

    def row_count(self, table_name: str) -> int:
        return self.read(table_name).count()


def clustered(df: DataFrame, cluster_by: Sequence[str], files: int | None = None) -> DataFrame:
    """The rows of ``df`` co-located by ``cluster_by``.

    Rows are range-partitioned on the keys and sorted within each file, so each
    file and row group covers a narrow key range and its min/max statistics let a
    filter on the leading key skip the rest. The last key should tell rows apart,
    so that no frequent value ends in one file. ``files`` is the number of files, by
    default ``spark.sql.shuffle.partitions``; choose it so that each gets about 1 GB.
    """
    keys = list(cluster_by)
    return (df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries started within it delete their shuffle files when they end.

    Otherwise these stay on disk until Spark's driver collects garbage, and a run of many large
    writes holds those of all of them at once. The session's own setting is restored afterwards.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, "false") == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet folder. Zstandard halves what hashed keys take on disk."""
    with brief_shuffles(df.sparkSession):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
