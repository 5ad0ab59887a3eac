"""Dimensions, fact and reports do not depend on partition count or input order."""

from __future__ import annotations

import os

from kennel.plans import conform as C
from kennel.plans import reports as R
from kennel.plans import warehouse as W
from kennel.sources.landing import read_feed_text, read_feed_typed


def _build(spark, folder, partitions, shuffle_input):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    typed, text = read_feed_typed(spark, folder), read_feed_text(spark, folder)
    if shuffle_input:
        typed, text = typed.repartition(partitions), text.repartition(partitions)
    staging = C.stage_conformed_feed(typed, text).cache()
    customers = W.dim_customers(staging).cache()
    stores = W.dim_stores(staging).cache()
    suppliers = W.dim_suppliers(staging).cache()
    sellers = W.dim_sellers(staging, stores).cache()
    products = W.dim_products(staging, suppliers).cache()
    fact = W.fact_sales(staging, customers, sellers, products, stores).cache()
    return {
        "customers": sorted(customers.collect()),
        "products": sorted(products.collect()),
        "fact": sorted(fact.collect()),
        "top": R.product_top10_units(fact, products).orderBy("rank_in_section").collect(),
    }


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        a = _build(spark, folder, 3, False)
        b = _build(spark, folder, 11, True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
