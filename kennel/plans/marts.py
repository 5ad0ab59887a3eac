"""The six report marts: each one union of its sections, padded with NULLs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from kennel.operators.marts import union_sections
from kennel.plans import reports as R
from kennel.schemas import MART_SCHEMAS

# mart -> [(report_section, section builder over the warehouse tables)]
Tables = dict[str, DataFrame]
MART_SECTIONS: dict[str, list[tuple[str, Callable[[Tables], DataFrame]]]] = {
    "rpt_sales_by_product": [
        ("top10_by_units", lambda t: R.product_top10_units(t["fact_sales"], t["dim_products"])),
        ("revenue_by_category", lambda t: R.product_category_revenue(t["fact_sales"], t["dim_products"])),
        ("product_avg_rating_and_reviews", lambda t: R.product_rating_reviews(t["staging"], t.get("product_stats"))),
    ],
    "rpt_sales_by_customer": [
        ("top10_by_spend", lambda t: R.customer_top10_spend(t["fact_sales"], t["dim_customers"])),
        ("customer_distribution_by_country", lambda t: R.customer_country_share(t["dim_customers"])),
        ("avg_check_per_customer", lambda t: R.customer_avg_check(t["fact_sales"], t["dim_customers"])),
    ],
    "rpt_sales_by_time": [
        ("monthly_trend", lambda t: R.time_monthly_trend(t["fact_sales"])),
        ("yearly_trend", lambda t: R.time_yearly_trend(t["fact_sales"])),
        ("compare_min_vs_max_year_revenue", lambda t: R.time_first_last_year(t["fact_sales"])),
    ],
    "rpt_sales_by_store": [
        ("top5_by_revenue", lambda t: R.store_top5_revenue(t["fact_sales"], t["dim_stores"])),
        ("sales_geo_by_city", lambda t: R.store_geo_sales(t["fact_sales"], t["dim_stores"])),
        ("avg_check_per_store", lambda t: R.store_avg_check(t["fact_sales"], t["dim_stores"])),
    ],
    "rpt_sales_by_supplier": [
        (
            "top5_by_revenue",
            lambda t: R.supplier_top5_revenue(t["fact_sales"], t["dim_products"], t["dim_suppliers"]),
        ),
        ("avg_catalog_price", lambda t: R.supplier_catalog_price(t["dim_products"], t["dim_suppliers"])),
        (
            "revenue_mix_by_supplier_country",
            lambda t: R.supplier_country_mix(t["fact_sales"], t["dim_products"], t["dim_suppliers"]),
        ),
    ],
    "rpt_product_quality": [
        ("extreme_avg_rating", lambda t: R.quality_rating_extremes(t["staging"], t.get("product_stats"))),
        ("rating_vs_volume_correlation", lambda t: R.quality_rating_volume_corr(t["staging"], t.get("product_stats"))),
        ("top_by_review_count", lambda t: R.quality_top10_reviews(t["staging"], t.get("product_stats"))),
        ("rating_popularity_quadrants", lambda t: R.quality_quadrants(t["staging"], t.get("product_stats"))),
    ],
}


def build_mart(mart: str, tables: Tables) -> DataFrame:
    """One mart as the union of its sections over staging, dimensions and fact.

    ``tables`` may carry a precomputed ``product_stats`` aggregate, which the
    staging-based product sections then share instead of recomputing.
    """
    sections = [(name, build(tables)) for name, build in MART_SECTIONS[mart]]
    return union_sections(sections, MART_SCHEMAS[mart])
