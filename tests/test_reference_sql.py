"""Jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from kennel import jobs
from kennel.plans import reference_sql as S
from kennel.plans import sales_reference_sql as X

CASES = {
    "conform_text_feed": S.CONFORMED_TEXT_FEED,
    "stage_conformed_feed": S.STAGING_SNAPSHOT,
    "dim_suppliers": S.DIMENSION_SUPPLIERS,
    "dim_stores": S.DIMENSION_STORES,
    "dim_customers": S.DIMENSION_CUSTOMERS,
    "dim_sellers": S.DIMENSION_SELLERS,
    "dim_products": S.DIMENSION_PRODUCTS,
    "dim_pets": S.DIMENSION_PETS,
    "fact_sales": S.SALES_FACT,
    "product_top10_units": S.TOP10_PRODUCTS_BY_UNITS,
    "product_category_revenue": S.REVENUE_BY_PRODUCT_CATEGORY,
    "product_rating_reviews": S.PRODUCT_RATING_AND_REVIEWS,
    "customer_avg_check": S.CUSTOMER_AVERAGE_CHECK,
    "customer_top10_spend": S.TOP10_CUSTOMERS_BY_SPEND,
    "customer_country_share": S.CUSTOMERS_BY_COUNTRY,
    "time_monthly_trend": S.MONTHLY_SALES_TREND,
    "time_yearly_trend": S.YEARLY_SALES_TREND,
    "time_first_last_year": S.FIRST_VERSUS_LAST_YEAR,
    "store_avg_check": S.STORE_AVERAGE_CHECK,
    "store_top5_revenue": S.TOP5_STORES_BY_REVENUE,
    "store_geo_sales": S.SALES_BY_STORE_CITY,
    "supplier_top5_revenue": S.TOP5_SUPPLIERS_BY_REVENUE,
    "supplier_catalog_price": S.SUPPLIER_CATALOG_PRICE,
    "supplier_country_mix": S.REVENUE_BY_SUPPLIER_COUNTRY,
    "quality_rating_extremes": S.PRODUCT_RATING_EXTREMES,
    "quality_rating_volume_corr": S.RATING_VOLUME_CORRELATION,
    "quality_top10_reviews": S.TOP10_PRODUCTS_BY_REVIEWS,
    "quality_quadrants": S.RATING_POPULARITY_QUADRANTS,
}
CASES.update(getattr(S, "MORE_REFERENCE_SQL", {}))
CASES |= {
    "warehouse_sales_view": X.SALES_WITH_NAMES,
    "incremental_warehouse_refresh": X.LOAD_DAYS,
    "resend_corrected_warehouse": X.MONTHS_WITHOUT_RESENT_FILES,
    "sales_with_last_known_price": X.LAST_KNOWN_PRICES,
    "customer_product_recommendations": X.PRODUCT_RECOMMENDATIONS,
    "revenue_change_drivers": X.REVENUE_CHANGE_DRIVERS,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("feed_typed", "feed_text", "feed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    result = con.execute(CASES[name])
    assert df.columns == [d[0] for d in result.description]
    assert _bag(df.collect()) == _bag(result.fetchall())
