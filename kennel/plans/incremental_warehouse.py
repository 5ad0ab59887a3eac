"""A warehouse kept up to date from newly landed files alone.

Every load converts the new files once, into a staging batch, and works out
only what that batch adds:

* **Dimensions** are kept as parts, one per load, that hold for each member in
  the load its surrogate key, its first load day and the smallest survivor rows
  seen. All of them merge by ``min``, so a member's attributes follow from its
  parts in any order, and its key, given once, never changes.
* **The fact** gets one more part with the batch's sales. Earlier parts are
  never read or written again.
* **The marts** are built from totals per product, customer, store and day,
  kept as parts that merge by addition.

A table's parts are merged into one when there are many. Everything a load
writes is new; one small record then names the parts that count. A load that
stops midway leaves that record as it was, and the next one does its work again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.dates import utc_date
from kennel.operators.keys import dense_key
from kennel.operators.survivor import survivor_aggregates, survivor_columns
from kennel.plans import reports as R
from kennel.plans import warehouse as W
from kennel.plans.incremental import IncrementalLoader
from kennel.plans.marts import build_mart
from kennel.plans.refresh import run_concurrently
from kennel.schemas import MART_TABLES
from kennel.session import scratch_scope
from kennel.sources.tables import newest_record, put_record

#: Parts of a table before they are merged into one.
MOST_PARTS = 12


@dataclass(frozen=True)
class Members:
    """How the members of a dimension are recognised, and which of their attributes stay."""

    key: str
    natural: tuple[str, ...]
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @classmethod
    def of(cls, spec: W.DimensionSpec) -> Members:
        return cls(spec.key_col, (spec.natural_key,), spec.required, spec.optional)


MEMBERS = {spec.table: Members.of(spec) for spec in (W.SUPPLIERS, W.STORES, W.CUSTOMERS, W.SELLERS, W.PRODUCTS)} | {
    "dim_pets": Members("pet_id", ("customer_email", "customer_pet_name"), ("customer_pet_type", "customer_pet_breed"))
}
#: Totals of the fact by the key that each mart groups by.
_MART_TOTALS = {
    "rpt_sales_by_product": "product_id",
    "rpt_sales_by_customer": "customer_id",
    "rpt_sales_by_time": "sale_date",
    "rpt_sales_by_store": "store_id",
    "rpt_sales_by_supplier": "product_id",
    "rpt_product_quality": "product_id",
}
_TOTAL_KEYS = sorted(set(_MART_TOTALS.values()))


class IncrementalWarehouse:
    """Dimensions, fact and marts of all files loaded so far, in a folder of their own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loader = IncrementalLoader(spark, f"{self.root}/staging")
        self.state = newest_record(spark, f"{self.root}/state") or {"batch": 0, "parts": {}, "last_key": {}, "marts": {}}

    # ------------------------------------------------------------ parts

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.root}/tables/{name}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path

    def _merged(self, state: dict, name: str, keys: Sequence[str], merge) -> DataFrame:
        """All parts of a table as one row per key; merge is F.min or F.sum."""
        parts = self.spark.read.parquet(*state["parts"][name])
        if len(state["parts"][name]) == 1:
            return parts
        return parts.groupBy(*keys).agg(*[merge(c).alias(c) for c in parts.columns if c not in keys])

    def _add_part(self, state: dict, name: str, part: str, keys: Sequence[str], merge) -> None:
        state["parts"][name] = [*state["parts"].get(name, []), part]
        if len(state["parts"][name]) > MOST_PARTS:
            state["parts"][name] = [self._write(self._merged(state, name, keys, merge), name)]

    # ------------------------------------------------------------ one load

    def load(self, typed: DataFrame, text: DataFrame, loaded_before=None) -> int:
        """Load the files not loaded yet (optionally only those before a time); returns their number.

        Batches that an earlier, stopped run staged but did not finish are
        loaded as well.
        """
        files = self.loader.run(typed, text, loaded_before)
        last = int(self.loader.loaded_files().agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0])
        if last > self.state["batch"]:
            staged = self.loader.batches(self.state["batch"] + 1, last)
            with scratch_scope(self.spark):
                state = self._apply(staged, last)
            self._commit(state)
        return files

    def _commit(self, state: dict) -> None:
        put_record(self.spark, f"{self.root}/state", state)
        self.state = state

    def _apply(self, staged: DataFrame, batch: int) -> dict:
        """The state after adding a staged batch; nothing of the current state is changed."""
        state = {
            "batch": batch,
            "parts": {name: list(parts) for name, parts in self.state["parts"].items()},
            "last_key": dict(self.state["last_key"]),
            "marts": {},
        }
        staged = staged.withColumn("load_date", utc_date(F.col("loaded_at")))
        added = run_concurrently({name: lambda name=name: self._write(self._members_of(staged, name), name) for name in MEMBERS})
        # A batch's own part names every member that its sales refer to.
        part = {name: self.spark.read.parquet(path) for name, path in added.items()}
        resolved = W.resolve_fact(staged, part["dim_customers"], part["dim_sellers"], part["dim_products"], part["dim_stores"])
        first = state["last_key"].get("fact_sales", 0)
        numbered = dense_key(resolved, [*W.FACT_ORDER, "_row_hash"], "sale_id").withColumn("sale_id", F.col("sale_id") + first)
        fact_path = self._write(W.as_fact(numbered), "fact_sales")
        fact = self.spark.read.parquet(fact_path)
        state["parts"]["fact_sales"] = [*state["parts"].get("fact_sales", []), fact_path]
        days = staged.groupBy("load_date").agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("sale_total_price").alias("revenue"))
        sums = {f"totals_{key}": (R.fact_totals(fact, key), key) for key in _TOTAL_KEYS}
        sums |= {"product_sums": (R.product_sums(staged), "product_name"), "load_days": (days, "load_date")}
        sum_paths = run_concurrently({name: lambda df=df, name=name: self._write(df, name) for name, (df, _) in sums.items()})

        for name, path in added.items():
            self._add_part(state, name, path, MEMBERS[name].natural, F.min)
            largest = part[name].agg(F.max(MEMBERS[name].key)).first()[0]
            state["last_key"][name] = max(state["last_key"].get(name, 0), largest or 0)
        for name, path in sum_paths.items():
            self._add_part(state, name, path, [sums[name][1]], F.sum)
        state["last_key"]["fact_sales"] = first + fact.count()
        return state

    def _members_of(self, staged: DataFrame, name: str) -> DataFrame:
        """Members in a batch with their survivor rows; new ones are numbered after the last key given."""
        m = MEMBERS[name]
        seen = staged.groupBy(*m.natural).agg(*survivor_aggregates(m.required, m.optional), F.min("load_date").alias("first_load"))
        if name in self.state["parts"]:
            known = self._merged(self.state, name, m.natural, F.min).select(*m.natural, m.key)
            seen = seen.join(known, list(m.natural), "left")
        else:
            seen = seen.withColumn(m.key, F.lit(None).cast(T.LongType()))
        # New members come first in this order, so that their numbers have no gaps.
        numbered = dense_key(seen.withColumn("_known", F.col(m.key).isNotNull()), ["_known", "first_load", *m.natural], "_n")
        key = F.coalesce(m.key, F.col("_n") + self.state["last_key"].get(name, 0))
        return numbered.withColumn(m.key, key).drop("_known", "_n")

    # ------------------------------------------------------------ tables

    def tables(self) -> dict[str, DataFrame]:
        """The six dimensions and the fact as of the last finished load."""
        if not self.state["parts"]:
            raise LookupError("no files have been loaded yet")

        def members(name: str) -> DataFrame:
            m = MEMBERS[name]
            rows = self._merged(self.state, name, m.natural, F.min)
            return rows.select(m.key, *m.natural, *survivor_columns(m.required, m.optional))

        suppliers, stores, customers = (W.as_dimension(members(n), n) for n in ("dim_suppliers", "dim_stores", "dim_customers"))
        pets = members("dim_pets").withColumnsRenamed({f"customer_{c}": c for c in ("pet_name", "pet_type", "pet_breed")})
        return {
            "dim_suppliers": suppliers,
            "dim_stores": stores,
            "dim_customers": customers,
            "dim_sellers": W.attach_store(members("dim_sellers"), stores),
            "dim_products": W.attach_supplier(W.with_price(members("dim_products")), suppliers),
            "dim_pets": W.attach_owner(pets, customers),
            "fact_sales": self.spark.read.parquet(*self.state["parts"]["fact_sales"]),
        }

    def marts(self) -> dict[str, DataFrame]:
        """The six report marts as of the last finished load, written anew where a load has changed them."""
        if not self.state["marts"]:
            tables = self.tables()
            totals = {key: self._merged(self.state, f"totals_{key}", [key], F.sum) for key in _TOTAL_KEYS}
            sums = self._merged(self.state, "product_sums", ["product_name"], F.sum)
            tables["product_stats"] = R.product_stats(sums, tables["dim_products"])
            tables["staging"] = None

            def write(mart: str) -> str:
                return self._write(build_mart(mart, tables | {"fact_sales": totals[_MART_TOTALS[mart]]}), mart)

            self._commit(self.state | {"marts": run_concurrently({mart: lambda mart=mart: write(mart) for mart in MART_TABLES})})
        return {mart: self.spark.read.parquet(path) for mart, path in self.state["marts"].items()}

    def load_report(self) -> DataFrame:
        """Per load day: its sales and revenue, and the members that no earlier day had."""
        report = self._merged(self.state, "load_days", ["load_date"], F.sum).select(
            "load_date", F.col("sale_rows").cast(T.LongType()).alias("sale_rows"), F.col("revenue").cast(T.DecimalType(18, 2)).alias("revenue")
        )
        for name in ("dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_suppliers", "dim_pets"):
            new = f"new_{name.removeprefix('dim_')}"
            first = self._merged(self.state, name, MEMBERS[name].natural, F.min).groupBy(F.col("first_load").alias("load_date"))
            report = report.join(first.agg(F.count(F.lit(1)).alias(new)), "load_date", "left")
        return report.fillna(0)
