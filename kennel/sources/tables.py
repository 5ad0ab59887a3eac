"""Parquet table storage for the landing, warehouse and report namespaces.

A table is a Parquet folder ``<root>/<namespace>/<table>``. Every refresh
writes into a root of its own, so no run replaces files that another one, or a
reader, is using. Finished tables are published through a small pointer file
(``PublishedTables``), by which later sessions find and reuse them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LANDING = "landing"
WAREHOUSE = "dwh"
REPORTS = "reports"
CONTROL = "control"


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding a path, and the path as that system's object."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def source_state(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of the files under some paths, as text."""
    found = []
    for path in paths:
        fs, jpath = _filesystem(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            f = files.next()
            found.append([f.getPath().toString(), f.getLen(), f.getModificationTime()])
    return json.dumps(sorted(found))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path; none if it does not exist."""
    fs, jpath = _filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def put_record(spark: SparkSession, folder: str, content: dict) -> None:
    """Add a small JSON file to a folder, renamed into place in one step."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    fs, pending = _filesystem(spark, f"{folder}-pending/{name}")
    out = fs.create(pending)
    out.write(json.dumps(content).encode())
    out.close()
    _, parent = _filesystem(spark, folder)
    fs.mkdirs(parent)
    _, final = _filesystem(spark, f"{folder}/{name}")
    if not fs.rename(pending, final):
        raise OSError(f"could not write {final.toString()}")


def newest_record(spark: SparkSession, folder: str, accept: Callable[[dict], bool] = lambda record: True) -> dict | None:
    """Content of the newest accepted file that put_record added to a folder; None without any."""
    fs, parent = _filesystem(spark, folder)
    if not fs.exists(parent):
        return None
    for path in sorted((f.getPath() for f in fs.listStatus(parent)), key=lambda p: p.getName(), reverse=True):
        stream = fs.open(path)
        try:
            record = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        if accept(record):
            return record
    return None


def continued_folder(spark: SparkSession, root: str, sources: str) -> str:
    """The folder in which a job that keeps state between its runs goes on.

    sources is the source_state of the landed files. Files that landed since the
    last run leave the folder as it is; where one was replaced or removed, what
    was built from it no longer holds, and the job starts again in a new folder.
    """
    files = json.loads(sources)
    last = newest_record(spark, f"{root}/sources")
    if last and last["files"] == files:
        return last["folder"]
    goes_on = last and {tuple(f) for f in last["files"]} <= {tuple(f) for f in files}
    folder = last["folder"] if goes_on else f"{root}/state-{uuid.uuid4().hex[:12]}"
    put_record(spark, f"{root}/sources", {"files": files, "folder": folder})
    return folder


@dataclass(frozen=True)
class PublishedTables:
    """Pointers to the finished tables of a source.

    Publishing adds one small file naming every finished table, renamed into
    place in one step; readers take the newest. Neither pointers nor the tables
    they name are ever changed or deleted, so a reader keeps what it opened.
    """

    spark: SparkSession
    root: str

    def publish(self, sources: str, store: TableStore, finished: bool = False) -> None:
        """Make the store's complete tables the ones later sessions read; finished marks the end of a whole run."""
        tables = [[ns, t, store.path(ns, t), n] for (ns, t), n in sorted(store.written_rows.items())]
        put_record(self.spark, f"{self.root}/published", {"sources": sources, "tables": tables, "finished": finished})

    def adopt(self, sources: str, store: TableStore) -> None:
        """Let the store read the newest published tables, if they were built from these source files."""
        content = newest_record(self.spark, f"{self.root}/published")
        if content and content["sources"] == sources:
            self._read_from(content, store)

    def adopt_finished(self, sources: str, store: TableStore) -> bool:
        """Let the store read the last finished run of these source files; False if there is none."""
        content = newest_record(self.spark, f"{self.root}/published", lambda r: r.get("finished") and r["sources"] == sources)
        if content:
            self._read_from(content, store)
        return content is not None

    @staticmethod
    def _read_from(content: dict, store: TableStore) -> None:
        for namespace, table, path, rows in content["tables"]:
            store.adopted[(namespace, table)] = path
            store.written_rows[(namespace, table)] = rows


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str
    # Rows written per (namespace, table), observed by the write job itself.
    written_rows: dict = field(default_factory=dict, compare=False)
    # Finished tables of earlier runs that this store reads instead of building.
    adopted: dict = field(default_factory=dict, compare=False)

    def path(self, namespace: str, table: str) -> str:
        """Folder of a table."""
        return self.adopted.get((namespace, table)) or f"{self.root}/{namespace}/{table}"

    def has(self, namespace: str, *tables: str) -> bool:
        """Whether all these tables are complete, from this run or an adopted one."""
        return all((namespace, t) in self.written_rows for t in tables)

    def write(self, df: DataFrame, namespace: str, table: str) -> DataFrame:
        """Replace a table with df and return the stored table read back.

        The row count is collected as a metric of the write job, so audits need
        no second pass over the table.
        """
        self.adopted.pop((namespace, table), None)
        seen = Observation(f"rows-{namespace}-{table}-{uuid.uuid4().hex[:8]}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            self.path(namespace, table)
        )
        self.written_rows[(namespace, table)] = int(seen.get["rows"])
        return self.read(namespace, table)

    def row_count(self, namespace: str, table: str) -> int:
        """Rows of a table: as observed when this store wrote it, else counted."""
        if (namespace, table) not in self.written_rows:
            self.written_rows[(namespace, table)] = self.read(namespace, table).count()
        return self.written_rows[(namespace, table)]

    def read(self, namespace: str, table: str) -> DataFrame:
        """A stored table; column pruning and filters reach its Parquet scan."""
        return self.spark.read.parquet(self.path(namespace, table))

    def preview(self, namespace: str, table: str, rows: int = 5) -> DataFrame:
        """The first few rows of a stored table, for browsing results."""
        return self.read(namespace, table).limit(rows)

    def exists(self, namespace: str, table: str) -> bool:
        fs, jpath = _filesystem(self.spark, self.path(namespace, table))
        return fs.exists(jpath)

    def list_tables(self, namespace: str) -> list[str]:
        """Names of the tables stored in a namespace."""
        return list_folders(self.spark, f"{self.root}/{namespace}")
