"""Deliveries of sales to people outside: without personal data for analysts, and as CSV files for suppliers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kennel.functions.numbers import money_sum

#: Customers who must share a country and age before an export shows both.
FEWEST_ALIKE = 10
#: Sales of one supplier that a task writes together, about.
FILE_ROWS = 1_000_000
_SHA256_BLOCK = 64


def _token_keys(customers: DataFrame, secret: str) -> DataFrame:
    """One row with the inner and outer key of HMAC-SHA256. As a table they stay out of query plans and logs."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK else key).ljust(_SHA256_BLOCK, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    return customers.sparkSession.createDataFrame(pads, "_inner binary, _outer binary")


def _token(value: str) -> Column:
    """HMAC-SHA256 of a text column, in lowercase hex, by the keys in _inner and _outer."""
    inner = F.unhex(F.sha2(F.concat("_inner", F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat("_outer", inner), 256)


def pseudonymous_customers(customers: DataFrame, secret: str, fewest: int = FEWEST_ALIKE) -> DataFrame:
    """(customer_id, customer_token, customer_country, age_from) without rare combinations.

    age_from is the age rounded down to tens. It is NULL where fewer than
    `fewest` customers share it and the country. Where then fewer of a country
    have no age_from, these lose their country as well.
    """
    aged = customers.withColumn("_decade", (F.floor(F.col("customer_age") / 10) * 10).cast("int"))
    # One row for each country and decade, so that no large country gathers in one task.
    alike = aged.groupBy(F.col("customer_country").alias("_country"), F.col("_decade").alias("_age")).agg(F.count(F.lit(1)).alias("_n"))
    alike = alike.withColumn("age_from", F.when(F.col("_n") >= fewest, F.col("_age")))
    ageless = alike.where("age_from IS NULL").groupBy(F.col("_country").alias("_of")).agg(F.sum("_n").alias("_ageless"))
    shown = F.col("age_from").isNotNull() | (F.col("_ageless") >= fewest)
    groups = alike.join(ageless, F.col("_country").eqNullSafe(F.col("_of")), "left").select(
        "_country", "_age", "age_from", F.when(shown, F.col("_country")).alias("_shown")
    )
    same = F.col("customer_country").eqNullSafe(F.col("_country")) & F.col("_decade").eqNullSafe(F.col("_age"))
    return (
        aged.join(groups, same)
        .crossJoin(F.broadcast(_token_keys(customers, secret)))
        .select("customer_id", _token("customer_email").alias("customer_token"), F.col("_shown").alias("customer_country"), "age_from")
    )


def export_pseudonymised_sales(
    fact: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, secret: str, path: str
) -> DataFrame:
    """Write every sale without personal data to a new folder, and return it.

    A customer has the same token in all exports with the same secret. Rows are
    put in the order of tokens, as the fact's own order follows the e-mails.
    """
    sales = (
        fact.join(products.select("product_id", "product_name", "product_category"), "product_id")
        .join(stores.select("store_id", "store_name"), "store_id")
        .join(pseudonymous_customers(customers, secret), "customer_id")
        .select(
            "customer_token", "customer_country", "age_from", "sale_date",
            "product_name", "product_category", "store_name", "quantity", "total_price",
        )
    )
    sales.repartition("sale_date", "customer_token").sortWithinPartitions("sale_date", "customer_token").write.parquet(path)
    return fact.sparkSession.read.parquet(path)


def _folder_name(name: str) -> Column:
    """A readable folder name of plain characters, made different for every name by a digest."""
    readable = F.substring(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-"), 1, 40)
    return F.concat_ws("-", readable, F.substring(F.sha2(F.encode(name, "UTF-8"), 256), 1, 20))


def write_supplier_files(
    fact: DataFrame, products: DataFrame, suppliers: DataFrame, stores: DataFrame, path: str, file_rows: int = FILE_ROWS
) -> DataFrame:
    """Write each supplier's sales as CSV files in a folder of its own, then the manifest, which is returned.

    path is a new folder. All values are quoted, with quotes inside doubled, so
    that commas, line breaks and outer white space are kept. Sales of a large
    supplier are dealt out to tasks in portions of about file_rows rows. A
    delivery without manifest is unfinished.
    """
    spark = fact.sparkSession
    supplied = products.select("product_id", "product_name", "supplier_id")
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("revenue"))
    totals = per_product.join(supplied, "product_id").groupBy("supplier_id").agg(
        F.sum("n").alias("sale_rows"), money_sum("revenue").alias("revenue")
    )
    delivered = totals.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id").withColumn("folder", _folder_name("supplier_name"))
    portions = F.ceil(F.col("sale_rows") / file_rows)
    sales = (
        fact.join(supplied, "product_id")
        .join(delivered.select("supplier_id", "folder", portions.alias("_portions")), "supplier_id")
        .join(stores.select("store_id", "store_name"), "store_id")
        .withColumn("_portion", F.pmod(F.xxhash64("sale_id"), F.col("_portions")))
        .repartition("folder", "_portion")
        .select(F.date_format("sale_date", "yyyy-MM-dd").alias("sale_date"), "product_name", "store_name", "quantity", "total_price", "folder")
    )
    sales.write.partitionBy("folder").csv(
        f"{path}/files", header=True, quoteAll=True, escape='"', encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    folder = F.concat(F.lit(f"{path}/files/folder="), "folder").alias("folder")
    delivered.select("supplier_name", folder, "sale_rows", "revenue").write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")
