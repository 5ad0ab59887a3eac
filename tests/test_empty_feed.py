"""An empty feed: every section is empty except the two that always return one row."""

from __future__ import annotations

from kennel.plans import conform as C
from kennel.plans import reports as R
from kennel.plans import warehouse as W
from kennel.schemas import TEXT_LANDING_SCHEMA, TYPED_LANDING_SCHEMA


def test_empty_feed(spark):
    typed = spark.createDataFrame([], TYPED_LANDING_SCHEMA)
    text = spark.createDataFrame([], TEXT_LANDING_SCHEMA)
    staging = C.stage_conformed_feed(typed, text)
    customers = W.dim_customers(staging)
    stores = W.dim_stores(staging)
    suppliers = W.dim_suppliers(staging)
    sellers = W.dim_sellers(staging, stores)
    products = W.dim_products(staging, suppliers)
    fact = W.fact_sales(staging, customers, sellers, products, stores)
    assert fact.count() == 0 and customers.count() == 0
    assert R.product_top10_units(fact, products).count() == 0
    assert R.time_monthly_trend(fact).count() == 0
    assert R.customer_country_share(customers).count() == 0
    assert R.quality_quadrants(staging).count() == 0
    assert R.quality_rating_extremes(staging).count() == 0
    (row,) = R.time_first_last_year(fact).collect()
    assert all(v is None for v in row)
    (corr,) = R.quality_rating_volume_corr(staging).collect()
    assert corr.corr_rating_vs_units is None
