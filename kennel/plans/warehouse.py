"""Snowflake warehouse: six dimensions and the sales fact, built from staging.

Each dimension groups staging by its natural key, keeps one surviving set of
attributes (``kennel.operators.survivor``) and numbers its members 1..N in
binary order of the natural key (``kennel.operators.keys.dense_key``).

Plan notes:

* Parent lookups (a seller's store, a product's supplier, a pet's owner) are
  joined after aggregation, on one row per member, instead of on every
  staging row. A parent's surrogate key rises with its natural key, so the
  survivor chosen by natural key equals the one chosen by surrogate key, and
  children can be numbered before (or while) their parents are.
* The fact resolves four natural keys with plain equi-joins. Catalyst and
  adaptive execution broadcast a dimension only when its measured size is
  under the broadcast threshold, and otherwise shuffle-join it, with skewed
  partitions split at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.operators.keys import dense_key
from kennel.operators.survivor import survivor_aggregates, survivor_columns
from kennel.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    natural_key: str
    key_col: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()


SUPPLIERS = DimensionSpec(
    "dim_suppliers",
    "supplier_name",
    "supplier_id",
    (
        "supplier_contact",
        "supplier_email",
        "supplier_phone",
        "supplier_address",
        "supplier_city",
        "supplier_country",
    ),
)
STORES = DimensionSpec(
    "dim_stores",
    "store_name",
    "store_id",
    ("store_location", "store_city", "store_country", "store_phone", "store_email"),
    ("store_state",),
)
CUSTOMERS = DimensionSpec(
    "dim_customers",
    "customer_email",
    "customer_id",
    ("customer_first_name", "customer_last_name", "customer_age", "customer_country"),
    ("customer_postal_code",),
)
# Sellers and products carry a parent's natural key in place of its surrogate key.
SELLERS = DimensionSpec(
    "dim_sellers", "seller_email", "seller_id", ("seller_first_name", "seller_last_name", "store_name")
)
PRODUCTS = DimensionSpec(
    "dim_products",
    "product_name",
    "product_id",
    ("product_category", "product_brand", "product_price", "supplier_name"),
)


def as_dimension(df: DataFrame, table: str) -> DataFrame:
    """The columns of a dimension table, in order and with their types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in DIMENSION_SCHEMAS[table]])


def survivors(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per natural key with its surviving attributes (no surrogate key yet)."""
    cols = ["id", spec.natural_key, *spec.required, *spec.optional]
    return (
        staging.select(*cols)
        .groupBy(spec.natural_key)
        .agg(*survivor_aggregates(spec.required, spec.optional))
        .select(spec.natural_key, *survivor_columns(spec.required, spec.optional))
    )


def _keyed(staging: DataFrame, spec: DimensionSpec) -> DataFrame:
    return dense_key(survivors(staging, spec), [spec.natural_key], spec.key_col)


def dim_suppliers(staging: DataFrame) -> DataFrame:
    """One row per supplier name with its surviving contact attributes, keyed in name order."""
    return as_dimension(_keyed(staging, SUPPLIERS), "dim_suppliers")


def dim_stores(staging: DataFrame) -> DataFrame:
    """One row per store name (same-named stores merge), keyed in name order."""
    return as_dimension(_keyed(staging, STORES), "dim_stores")


def dim_customers(staging: DataFrame) -> DataFrame:
    """One row per customer e-mail with names, age, country and postal code."""
    # Staging ages are whole decimals; the cast to int is exact.
    return as_dimension(_keyed(staging, CUSTOMERS), "dim_customers")


def sellers_keyed(staging: DataFrame) -> DataFrame:
    """Seller survivors numbered by e-mail, still carrying the store's natural key."""
    return _keyed(staging, SELLERS)


def attach_store(keyed: DataFrame, stores: DataFrame) -> DataFrame:
    return as_dimension(keyed.join(stores.select("store_name", "store_id"), "store_name"), "dim_sellers")


def dim_sellers(staging: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per seller e-mail; names and store come together from the surviving row."""
    return attach_store(sellers_keyed(staging), stores)


def products_keyed(staging: DataFrame) -> DataFrame:
    """Product survivors numbered by name, still carrying the supplier's natural key."""
    return with_price(_keyed(staging, PRODUCTS))


def with_price(products: DataFrame) -> DataFrame:
    """Product survivors with their price in whole cents."""
    return products.withColumn("product_price", F.round("product_price", 2))


def attach_supplier(keyed: DataFrame, suppliers: DataFrame) -> DataFrame:
    return as_dimension(keyed.join(suppliers.select("supplier_name", "supplier_id"), "supplier_name"), "dim_products")


def dim_products(staging: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per product name with one category, brand, price and supplier."""
    return attach_supplier(products_keyed(staging), suppliers)


def pets_keyed(staging: DataFrame) -> DataFrame:
    """One row per (owner e-mail, pet name), numbered in that order.

    Customer keys rise with the e-mail, so (e-mail, pet name) order is the
    (customer_id, pet_name) order the dimension requires.
    """
    pets = (
        staging.select(
            "id",
            "customer_email",
            F.col("customer_pet_name").alias("pet_name"),
            F.col("customer_pet_type").alias("pet_type"),
            F.col("customer_pet_breed").alias("pet_breed"),
        )
        .groupBy("customer_email", "pet_name")
        .agg(*survivor_aggregates(["pet_type", "pet_breed"]))
        .select("customer_email", "pet_name", *survivor_columns(["pet_type", "pet_breed"]))
    )
    return dense_key(pets, ["customer_email", "pet_name"], "pet_id")


def attach_owner(keyed: DataFrame, customers: DataFrame) -> DataFrame:
    return as_dimension(keyed.join(customers.select("customer_email", "customer_id"), "customer_email"), "dim_pets")


def dim_pets(staging: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (owner, pet name); type and breed from the row smallest by (id, type, breed)."""
    return attach_owner(pets_keyed(staging), customers)


FACT_ORDER = ["sale_date", "customer_id", "product_id", "store_id", "total_price", "seller_id", "quantity"]


def resolve_fact(
    staging: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Staging rows with surrogate keys, before sale numbering; one row per staging row."""
    return (
        staging.select(
            "sale_date",
            "customer_email",
            "seller_email",
            "product_name",
            "store_name",
            F.col("sale_quantity").cast(T.IntegerType()).alias("quantity"),
            F.round("sale_total_price", 2).cast(T.DecimalType(18, 2)).alias("total_price"),
            # Distinguishes staging rows that resolve to equal fact rows, so a
            # large group of ties can still be split across range partitions.
            # (source_file, id) identifies a landed row up to exact copies within
            # one file, and reading two narrow columns keeps the scan pruned.
            F.xxhash64("source_file", "id").alias("_row_hash"),
        )
        # Small dimensions first, so that the large joins shuffle keys instead of names.
        .join(products.select("product_name", "product_id"), "product_name")
        .join(stores.select("store_name", "store_id"), "store_name")
        .join(customers.select("customer_email", "customer_id"), "customer_email")
        .join(sellers.select("seller_email", "seller_id"), "seller_email")
    )


def fact_sales(
    staging: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Every staging row resolved to surrogate keys and numbered by FACT_ORDER."""
    resolved = resolve_fact(staging, customers, sellers, products, stores)
    return as_fact(dense_key(resolved, [*FACT_ORDER, "_row_hash"], "sale_id"))


def as_fact(numbered: DataFrame) -> DataFrame:
    """The columns of the fact, in order and with their types."""
    return numbered.select(*[F.col(n).cast(t).alias(n) for n, t in FACT_SCHEMA])
