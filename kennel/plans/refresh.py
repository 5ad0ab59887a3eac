"""The batch refresh: land, validate, stage, build the warehouse, publish, audit.

``Refresh`` runs the steps in dependency order. Each refresh writes into a run
folder of its own and publishes its finished tables through a pointer file
(``kennel.sources.tables``), so refreshes of one source never disturb each
other or a reader, and a run stopped halfway leaves the published tables as
they were. A refresh opened with ``reuse`` reads the published tables instead
of building them, as long as the landed files they came from are unchanged.
Typed-feed validation runs before anything is written.

Both feeds are converted once, into one stored table from which every later step
reads staging or the quarantine.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.plans import conform as C
from kennel.plans import reports as R
from kennel.plans import warehouse as W
from kennel.plans.marts import MART_SECTIONS, build_mart
from kennel.plans.quality import resent_file_detection
from kennel.schemas import MART_TABLES, WAREHOUSE_TABLES, column_count
from kennel.session import output_root, scratch_scope
from kennel.sources.landing import read_feed_files, read_feed_text, read_feed_typed
from kennel.sources.tables import (
    CONTROL,
    LANDING,
    REPORTS,
    WAREHOUSE,
    PublishedTables,
    TableStore,
    source_state,
)


#: Stored table from which staging and the quarantine are read.
CONVERTED = "converted"


def run_concurrently(steps: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs; results by name.

    Each step submits its own jobs from its own thread; Spark schedules them
    side by side, so small jobs that would leave most cores idle overlap.
    The first failure is raised after all steps finish.
    """
    if len(steps) == 1:
        ((name, step),) = steps.items()
        return {name: step()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(copy_context().run, step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


class Refresh:
    """One refresh of the warehouse from the landed feeds in source_dir."""

    def __init__(
        self, spark: SparkSession, source_dir: str, root: str | None = None, reuse: bool = False, without: DataFrame | None = None
    ):
        """without lists landed files to leave out, as file_name and source_system; give such a refresh its own root."""
        self.spark = spark
        self.without = without
        self.source_dir = source_dir
        self.root = root or output_root(spark, source_dir)
        # Names this refresh's outputs that must not mix with another run's.
        self.run_id = uuid.uuid4().hex[:12]
        self.store = TableStore(spark, f"{self.root}/runs/{self.run_id}")
        self.published = PublishedTables(spark, self.root)
        self.sources = landed_state(spark, source_dir)
        self._memo: dict[str, object] = {}
        if reuse:
            self.published.adopt(self.sources, self.store)

    def _once(self, key: str, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _table(self, namespace: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A stored table: read when this run or an adopted one finished it, else written now."""
        return self._once(
            f"{namespace}.{name}",
            lambda: self.store.read(namespace, name)
            if self.store.has(namespace, name)
            else self.store.write(build(), namespace, name),
        )

    def publish(self, finished: bool = False) -> None:
        """Point later sessions at the tables complete so far; finished marks the end of a whole run."""
        self.published.publish(self.sources, self.store, finished)

    @classmethod
    def last_finished(cls, spark: SparkSession, source_dir: str, root: str | None = None, without: DataFrame | None = None) -> Refresh:
        """The last finished run over the landed files as they are now; one is run first if there is none."""
        refresh = cls(spark, source_dir, root, without=without)
        if not refresh.published.adopt_finished(refresh.sources, refresh.store):
            refresh.run()
        return refresh

    # ------------------------------------------------------------ landing

    def validated_typed(self) -> DataFrame:
        """The typed feed after its required-column check; fails before any write."""

        def build():
            typed = self._kept_files(read_feed_typed(self.spark, self.source_dir), "typed")
            C.validate_typed(typed)
            return typed

        return self._once("validated_typed", build)

    def feed_typed(self) -> DataFrame:
        """Validate the typed feed and write the typed landing table."""
        return self._table(LANDING, "feed_typed", self.validated_typed)

    def feed_text(self) -> DataFrame:
        """Write the text landing table, values untouched, once the typed feed is valid."""

        def build():
            self.validated_typed()
            return self._kept_files(read_feed_text(self.spark, self.source_dir), "text")

        return self._table(LANDING, "feed_text", build)

    def _kept_files(self, feed: DataFrame, system: str) -> DataFrame:
        if self.without is None:
            return feed
        names = self.without.where(F.col("source_system") == system).select(F.col("file_name").alias("source_file"))
        return feed.join(names, "source_file", "left_anti").select(*feed.columns)

    def landing(self) -> tuple[DataFrame, DataFrame]:
        """Both landing tables; the two writes run concurrently after validation."""
        if not self.store.has(LANDING, "feed_typed", "feed_text"):
            self.validated_typed()
        both = run_concurrently({"typed": self.feed_typed, "text": self.feed_text})
        return both["typed"], both["text"]

    def feed_files(self) -> DataFrame:
        return read_feed_files(self.spark, self.source_dir)

    # ------------------------------------------------------------ staging

    def converted(self) -> DataFrame:
        """Both feeds in staging form with the quarantine marked, written once and read as either."""
        return self._table(WAREHOUSE, CONVERTED, lambda: C.convert_feeds(*self.landing()))

    def text_rejected(self) -> DataFrame:
        """Quarantine of text rows that fail strict conversion."""
        return C.quarantined_rows(self.converted())

    def staging(self) -> DataFrame:
        return C.staged_rows(self.converted())

    def rejected_count(self) -> int:
        return self._once("rejected_count", lambda: self.converted().where(C.IS_REJECTED).count())

    def staged_count(self) -> int:
        self.converted()
        return self.store.row_count(WAREHOUSE, CONVERTED) - self.rejected_count()

    # ------------------------------------------------------------ warehouse

    def warehouse(self) -> dict[str, DataFrame]:
        """Write the six dimensions and the fact; staging is written first.

        Independent work runs as concurrent Spark jobs: all six dimensions are
        numbered at once; sellers, products and pets then look up their
        parents' keys; then the fact.
        """

        def build():
            staging = self.staging()
            if self.store.has(WAREHOUSE, *WAREHOUSE_TABLES):
                return {"staging": staging} | {n: self.store.read(WAREHOUSE, n) for n in WAREHOUSE_TABLES}
            with scratch_scope(self.spark):
                tables = fill(staging)
            self.publish()
            return tables

        def fill(staging: DataFrame) -> dict[str, DataFrame]:

            def write(df: DataFrame, name: str) -> DataFrame:
                return self.store.write(df, WAREHOUSE, name)

            t: dict[str, DataFrame] = {"staging": staging}
            # Six numbering jobs at once: children are numbered by their parents'
            # natural keys, so they need not wait for the parents' tables.
            stage_one = run_concurrently(
                {
                    "dim_suppliers": lambda: write(W.dim_suppliers(staging), "dim_suppliers"),
                    "dim_stores": lambda: write(W.dim_stores(staging), "dim_stores"),
                    "dim_customers": lambda: write(W.dim_customers(staging), "dim_customers"),
                    "sellers": lambda: W.sellers_keyed(staging),
                    "products": lambda: W.products_keyed(staging),
                    "pets": lambda: W.pets_keyed(staging),
                }
            )
            t.update({k: v for k, v in stage_one.items() if k.startswith("dim_")})
            t.update(
                run_concurrently(
                    {
                        "dim_sellers": lambda: write(W.attach_store(stage_one["sellers"], t["dim_stores"]), "dim_sellers"),
                        "dim_products": lambda: write(
                            W.attach_supplier(stage_one["products"], t["dim_suppliers"]), "dim_products"
                        ),
                        "dim_pets": lambda: write(W.attach_owner(stage_one["pets"], t["dim_customers"]), "dim_pets"),
                    }
                )
            )
            t["fact_sales"] = write(
                W.fact_sales(staging, t["dim_customers"], t["dim_sellers"], t["dim_products"], t["dim_stores"]),
                "fact_sales",
            )
            return t

        return self._once("warehouse", build)

    def build_warehouse(self) -> DataFrame:
        """Counts of the seven written warehouse tables."""
        self.warehouse()
        rows = [(n, self.store.row_count(WAREHOUSE, n)) for n in WAREHOUSE_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # ------------------------------------------------------------ reports

    def marts(self) -> dict[str, DataFrame]:
        def build():
            if self.store.has(REPORTS, *MART_TABLES):
                return {m: self.store.read(REPORTS, m) for m in MART_TABLES}
            tables = dict(self.warehouse())
            # One per-product aggregate of staging, shared by five sections.
            tables["product_stats"] = self.store.write(
                R.product_stats(R.product_sums(tables["staging"]), tables["dim_products"]), WAREHOUSE, "product_rating_stats"
            )
            marts = run_concurrently(
                {m: (lambda m=m: self.store.write(build_mart(m, tables), REPORTS, m)) for m in MART_TABLES}
            )
            self.publish()
            return marts

        return self._once("marts", build)

    def publish_report_marts(self) -> DataFrame:
        """Rows per (mart, section) of all nineteen sections, zero for an empty one."""
        marts = self.marts()
        sections = self.spark.createDataFrame(
            [(m, s) for m, specs in MART_SECTIONS.items() for s, _ in specs],
            "mart_name string, report_section string",
        )
        counted = None
        for m, df in marts.items():
            part = df.groupBy("report_section").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(m).alias("mart_name"), "report_section", "row_count"
            )
            counted = part if counted is None else counted.unionByName(part)
        return sections.join(counted, ["mart_name", "report_section"], "left").select(
            "mart_name", "report_section", F.coalesce("row_count", F.lit(0)).cast(T.LongType()).alias("row_count")
        )

    # ------------------------------------------------------------ checks

    def manifest_reconciliation(self) -> DataFrame:
        return self._table(
            CONTROL,
            "manifest_reconciliation",
            lambda: manifest_reconciliation(self.feed_files(), self.feed_typed(), self.feed_text()),
        )

    def resent_files(self) -> DataFrame:
        """Files of either feed that repeat an earlier one's rows under another name."""
        return self._table(CONTROL, "resent_files", lambda: resent_file_detection(self.feed_typed(), self.feed_text()))

    def load_audit(self) -> DataFrame:
        def build():
            self.warehouse()
            counts = {
                "feed_typed": self.store.row_count(LANDING, "feed_typed"),
                "feed_text": self.store.row_count(LANDING, "feed_text"),
                "text_rejected": self.rejected_count(),
                "staging": self.staged_count(),
                "fact_sales": self.store.row_count(WAREHOUSE, "fact_sales"),
            }
            return self.store.write(load_audit(self.spark, counts), CONTROL, "load_audit")

        return self._once("load_audit", build)

    def warehouse_catalog(self) -> DataFrame:
        """The warehouse and report tables with their column and row counts."""
        self.warehouse()
        self.marts()
        tables = [(WAREHOUSE, n) for n in WAREHOUSE_TABLES] + [(REPORTS, n) for n in MART_TABLES]
        rows = [("staging", column_count("staging"), self.staged_count())]
        rows += [(n, column_count(n), self.store.row_count(ns, n)) for ns, n in tables]
        return self.spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")

    def run(self) -> DataFrame:
        """The whole batch, in order; returns the audit rows.

        The typed feed is validated before anything else is written.
        """
        self.landing()
        self.warehouse()
        self.marts()
        self.manifest_reconciliation()
        audit = self.load_audit()
        self.publish(finished=True)
        return audit


def landed_state(spark: SparkSession, source_dir: str) -> str:
    """State of the landed files a refresh reads; changes when files arrive or are replaced."""
    return source_state(spark, [f"{source_dir.rstrip('/')}/{t}.parquet" for t in ("feed_typed", "feed_text", "feed_files")])


def register_views(refresh: Refresh) -> list[str]:
    """Make the published warehouse and report tables available to spark.sql by name."""
    tables = refresh.warehouse() | refresh.marts()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def load_audit(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Expected counts: staging = typed + text - rejected; fact = staging."""
    expected = {
        "feed_typed": None,
        "feed_text": None,
        "text_rejected": None,
        "staging": counts["feed_typed"] + counts["feed_text"] - counts["text_rejected"],
        "fact_sales": counts["staging"],
    }
    rows = [(n, counts[n], expected[n], expected[n] is None or expected[n] == counts[n]) for n in expected]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, expected_count bigint, consistent boolean")


def manifest_reconciliation(files: DataFrame, typed: DataFrame, text: DataFrame) -> DataFrame:
    """Manifest entries against the rows actually landed per file and source system."""
    landed = (
        typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("system", F.lit("typed"))
        .unionByName(
            text.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).withColumn("system", F.lit("text"))
        )
    )
    listed = files.select("file_name", "source_system", "declared_rows").join(
        landed,
        (F.col("file_name") == F.col("source_file")) & (F.col("source_system") == F.col("system")),
        "left",
    ).select(
        "file_name",
        "source_system",
        "declared_rows",
        F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("actual_rows"),
    )
    unlisted = (
        landed.join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_anti")
        .groupBy("source_file")
        .agg(F.max_by("system", F.col("system") == "typed").alias("system"), F.max_by("n", F.col("system") == "typed").alias("n"))
        .select(
            F.col("source_file").alias("file_name"),
            F.col("system").alias("source_system"),
            F.lit(None).cast(T.LongType()).alias("declared_rows"),
            F.col("n").cast(T.LongType()).alias("actual_rows"),
        )
    )
    status = (
        F.when(F.col("_listed") == 0, "unlisted")
        .when(F.col("declared_rows") == F.col("actual_rows"), "ok")
        .otherwise("mismatch")
    )
    return (
        listed.withColumn("_listed", F.lit(1))
        .unionByName(unlisted.withColumn("_listed", F.lit(0)))
        .select("file_name", "source_system", "declared_rows", "actual_rows", status.alias("status"))
    )
