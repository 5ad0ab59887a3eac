"""Incremental loading: new files into staging, stable customer keys, customer history.

``IncrementalLoader`` appends each newly landed file to an incremental
staging table exactly once. Every run writes its rows into a batch folder
named by the next batch number and only then appends the batch's files to a
commit log, in one file; readers see only committed batches. A run stopped before its
commit leaves an uncommitted folder that the next run, taking the same batch
number, overwrites, so a restart neither loses nor doubles a file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.operators.keys import dense_key
from kennel.operators.survivor import survivor_aggregates, survivor_columns
from kennel.plans import conform as C
from kennel.plans.warehouse import CUSTOMERS
from kennel.functions.dates import utc_date, utc_midnight
from kennel.schemas import STAGING_SCHEMA
from kennel.sources.tables import newest_record, put_record

_LOG_SCHEMA = "batch long, source_system string, source_file string, loaded_at timestamp, rows_staged long, rows_rejected long"


class IncrementalLoader:
    """Loads landed files into an incremental staging table, each file once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/loaded_files"
        self.batches_path = f"{self.root}/staging_batches"

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(jpath)

    def loaded_files(self) -> DataFrame:
        """The commit log: one row per loaded file with its batch and row counts."""
        if not self._fs_exists(self.log_path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.parquet(self.log_path)

    def staging(self) -> DataFrame:
        """Rows of committed batches only."""
        if not self._fs_exists(self.batches_path):
            return self.spark.createDataFrame([], STAGING_SCHEMA)
        committed = self.loaded_files().select("batch").distinct()
        rows = self.spark.read.parquet(self.batches_path)
        return C.staged_rows(rows.join(committed, "batch", "left_semi"))

    def batches(self, first: int, last: int) -> DataFrame:
        """Staged rows of some committed batches, by number."""
        return C.staged_rows(self.spark.read.parquet(self.batches_path).where(F.col("batch").between(first, last)))

    def run(self, typed: DataFrame, text: DataFrame, loaded_before=None) -> int:
        """Load every file not yet committed (optionally only files loaded before a time).

        Returns the number of files this run committed.
        """
        log = self.loaded_files()
        batch = int(log.agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]) + 1
        files = (
            typed.select(F.lit("typed").alias("source_system"), "source_file", "loaded_at")
            .unionByName(text.select(F.lit("text").alias("source_system"), "source_file", "loaded_at"))
            .groupBy("source_system", "source_file")
            .agg(F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("_last"))
            .join(log, ["source_system", "source_file"], "left_anti")
        )
        if loaded_before is not None:
            files = files.where(F.col("_last") < F.lit(loaded_before))
        files_dir = f"{self.root}/pending_files/batch={batch}"
        files.write.mode("overwrite").parquet(files_dir)
        files = self.spark.read.parquet(files_dir)
        n, first, last = files.agg(F.count(F.lit(1)), F.min("loaded_at"), F.max("_last")).first()
        if n == 0:
            return 0

        def new_rows(df: DataFrame, system: str) -> DataFrame:
            # The range of load times reaches the scan, which skips older row groups.
            names = files.where(F.col("source_system") == system).select("source_file")
            landed = F.col("loaded_at").isNull() | F.col("loaded_at").between(F.lit(first), F.lit(last))
            return df.where(landed).join(names, "source_file", "left_semi").select(*df.columns)

        batch_dir = f"{self.batches_path}/batch={batch}"
        C.convert_feeds(new_rows(typed, "typed"), new_rows(text, "text")).write.mode("overwrite").parquet(batch_dir)
        rejected = F.col(C.IS_REJECTED)
        counts = self.spark.read.parquet(batch_dir).groupBy("source_system", "source_file").agg(
            F.count_if(~rejected).alias("_staged"), F.count_if(rejected).alias("_rejected")
        )
        entries = files.join(counts, ["source_system", "source_file"], "left").select(
            F.lit(batch).cast(T.LongType()).alias("batch"),
            "source_system",
            "source_file",
            "loaded_at",
            F.coalesce("_staged", F.lit(0)).cast(T.LongType()).alias("rows_staged"),
            F.coalesce("_rejected", F.lit(0)).cast(T.LongType()).alias("rows_rejected"),
        )
        # One file, so that the append commits all of the batch's files or none of them.
        entries.coalesce(1).write.mode("append").parquet(self.log_path)
        return n

    def file_report(self) -> DataFrame:
        """Per loaded file: loaded_at, rows now in staging and rows quarantined."""
        return self.loaded_files().select(
            "source_system", "source_file", "loaded_at", "rows_staged", "rows_rejected"
        )


def load_cutoffs(typed: DataFrame, text: DataFrame, runs: int) -> list:
    """Load times that split the landed files into `runs` roughly equal waves."""
    times = (
        typed.select("loaded_at")
        .unionByName(text.select("loaded_at"))
        .agg(F.percentile_approx("loaded_at", [i / runs for i in range(1, runs)], 1000).alias("q"))
        .first()["q"]
    )
    return list(times or [])


def merge_customer_keys(keys: DataFrame, staging: DataFrame) -> DataFrame:
    """Keys of the staged e-mails that have none yet, numbered after the largest key.

    keys: (customer_email, customer_id, first_load_date). All pending load dates
    are merged at once: numbering by (first load date, e-mail) gives each e-mail
    the key that a merge per date would have given it.
    """
    first_seen = staging.groupBy("customer_email").agg(F.min(utc_date(F.col("loaded_at"))).alias("first_load_date"))
    new = first_seen.join(keys.select("customer_email"), "customer_email", "left_anti")
    start = int(keys.agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0])
    return dense_key(new, ["first_load_date", "customer_email"], "_n").select(
        "customer_email", (F.col("_n") + start).cast(T.LongType()).alias("customer_id"), "first_load_date"
    )


_HISTORY = ("customer_first_name", "customer_last_name", "customer_country", "customer_postal_code")


def merge_customer_history(history: DataFrame, staging: DataFrame, since: dt.date | None) -> DataFrame:
    """The history of customer names, country and postal code with the load days from `since` on merged in.

    Each (e-mail, day) takes its values by the customer dimension's survivor
    rule; a day whose values differ from the open version opens a new one.
    Versions opened before `since` (None: there are none) stay; later ones are
    derived again, as their day may have received more files. The windows run
    per e-mail over versions and new load days, never over raw rows.
    """
    day = utc_date(F.col("loaded_at"))
    pending = staging if since is None else staging.where(F.col("loaded_at") >= utc_midnight(since))
    daily = (
        pending.select("id", "customer_email", day.alias("day"), *CUSTOMERS.required, *CUSTOMERS.optional)
        .groupBy("customer_email", "day")
        .agg(*survivor_aggregates(CUSTOMERS.required, CUSTOMERS.optional))
        .select("customer_email", "day", *survivor_columns(CUSTOMERS.required, CUSTOMERS.optional))
        .select("customer_email", "day", *_HISTORY)
    )
    if since is not None:
        kept = history.where(F.col("valid_from") < F.lit(since))
        daily = daily.unionByName(kept.select("customer_email", F.col("valid_from").alias("day"), *_HISTORY))
    by_day = Window.partitionBy("customer_email").orderBy("day")
    values = F.struct(*_HISTORY)
    opens = ~F.lag(values).over(by_day).eqNullSafe(values)
    return (
        daily.withColumn("_opens", opens)
        .where("_opens")
        .select("customer_email", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to"), *_HISTORY)
        .withColumn("is_current", F.col("valid_to").isNull())
    )


class CustomerTables:
    """Stored customer keys and customer history, into which each run merges new loads.

    A merge writes new folders and then points to them by one small record, so a
    run that stops midway changes nothing and can simply be started again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _write(self, df: DataFrame, table: str) -> str:
        path = f"{self.root}/{table}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path

    def merge_keys(self, staging: DataFrame) -> DataFrame:
        """Give every new e-mail its key; returns all keys. Stored keys never change."""
        record = newest_record(self.spark, f"{self.root}/keys") or {"paths": []}
        if record["paths"]:
            keys = self.spark.read.parquet(*record["paths"])
        else:
            keys = self.spark.createDataFrame([], "customer_email string, customer_id long, first_load_date date")
        added = self._write(merge_customer_keys(keys, staging), "new-keys")
        if record["paths"] and self.spark.read.parquet(added).isEmpty():
            return keys
        paths = [*record["paths"], added]
        put_record(self.spark, f"{self.root}/keys", {"paths": paths})
        return self.spark.read.parquet(*paths)

    def merge_history(self, staging: DataFrame) -> DataFrame:
        """Merge the load days since the last merge into the history; returns all of it.

        The last merged day is merged again, as it may have received more files.
        If rows arrived for days before it, the history is derived anew.
        """
        record = newest_record(self.spark, f"{self.root}/history")
        history, since = None, None
        if record:
            history = self.spark.read.parquet(record["path"])
            since = dt.date.fromisoformat(record["last_day"])
            if _rows_before(staging, since) != record["rows_before"]:
                since = None
        last_day = staging.agg(utc_date(F.max("loaded_at"))).first()[0]
        path = self._write(merge_customer_history(history, staging, since), "history-table")
        if last_day is not None:
            state = {"path": path, "last_day": last_day.isoformat(), "rows_before": _rows_before(staging, last_day)}
            put_record(self.spark, f"{self.root}/history", state)
        return self.spark.read.parquet(path)


def _rows_before(staging: DataFrame, day: dt.date) -> int:
    return staging.where(F.col("loaded_at") < utc_midnight(day)).count()
