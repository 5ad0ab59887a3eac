"""Schemas of the sales feed, staging, warehouse and report marts.

Every cast, padding and column order elsewhere in the package is derived from
the declarations here, so a column is described exactly once.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
WIDE_WHOLE = T.DecimalType(38, 0)
WIDE_MONEY = T.DecimalType(38, 2)

# The 50 feed columns in declared order, with their type in the typed source.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DecimalType(10, 2)),
    ("product_reviews", T.LongType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

FEED_NAMES: list[str] = [name for name, _ in FEED_COLUMNS]

# Landing columns that follow the feed columns in both landing tables.
LANDING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampType()),
]
LANDING_NAMES = [name for name, _ in LANDING_COLUMNS]

# The only feed columns allowed to be missing.
NULLABLE_COLUMNS = ("customer_postal_code", "seller_postal_code", "store_state")

# Text-source columns converted to whole numbers, to 2-place amounts and to dates.
WHOLE_NUMBER_COLUMNS = (
    "id",
    "customer_age",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_reviews",
)
AMOUNT_COLUMNS = ("product_price", "sale_total_price", "product_weight", "product_rating")
DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")
CONVERTED_COLUMNS = WHOLE_NUMBER_COLUMNS + AMOUNT_COLUMNS + DATE_COLUMNS


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TYPED_LANDING_SCHEMA = _struct(FEED_COLUMNS + LANDING_COLUMNS)
TEXT_LANDING_SCHEMA = _struct([(n, T.StringType()) for n in FEED_NAMES] + LANDING_COLUMNS)


def staging_type(name: str) -> T.DataType:
    """Type of a feed column in staging: whole numbers widen, amounts widen."""
    if name in WHOLE_NUMBER_COLUMNS:
        return WIDE_WHOLE
    if name in AMOUNT_COLUMNS:
        return WIDE_MONEY
    return dict(FEED_COLUMNS)[name]


STAGING_FIELDS = [(n, staging_type(n)) for n in FEED_NAMES] + LANDING_COLUMNS
STAGING_SCHEMA = _struct(STAGING_FIELDS)
STAGING_NAMES = [n for n, _ in STAGING_FIELDS]

# Warehouse tables: (name, columns).
DIMENSION_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "dim_suppliers": [
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("supplier_contact", T.StringType()),
        ("supplier_email", T.StringType()),
        ("supplier_phone", T.StringType()),
        ("supplier_address", T.StringType()),
        ("supplier_city", T.StringType()),
        ("supplier_country", T.StringType()),
    ],
    "dim_stores": [
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("store_location", T.StringType()),
        ("store_city", T.StringType()),
        ("store_state", T.StringType()),
        ("store_country", T.StringType()),
        ("store_phone", T.StringType()),
        ("store_email", T.StringType()),
    ],
    "dim_customers": [
        ("customer_id", T.LongType()),
        ("customer_first_name", T.StringType()),
        ("customer_last_name", T.StringType()),
        ("customer_email", T.StringType()),
        ("customer_age", T.IntegerType()),
        ("customer_country", T.StringType()),
        ("customer_postal_code", T.StringType()),
    ],
    "dim_sellers": [
        ("seller_id", T.LongType()),
        ("seller_first_name", T.StringType()),
        ("seller_last_name", T.StringType()),
        ("seller_email", T.StringType()),
        ("store_id", T.LongType()),
    ],
    "dim_products": [
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("product_category", T.StringType()),
        ("product_brand", T.StringType()),
        ("product_price", MONEY),
        ("supplier_id", T.LongType()),
    ],
    "dim_pets": [
        ("pet_id", T.LongType()),
        ("pet_name", T.StringType()),
        ("pet_type", T.StringType()),
        ("pet_breed", T.StringType()),
        ("customer_id", T.LongType()),
    ],
}

FACT_SCHEMA: list[tuple[str, T.DataType]] = [
    ("sale_id", T.LongType()),
    ("sale_date", T.DateType()),
    ("customer_id", T.LongType()),
    ("seller_id", T.LongType()),
    ("product_id", T.LongType()),
    ("store_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("total_price", MONEY),
]

# Report marts: every mart starts with report_section.
MART_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "rpt_sales_by_product": [
        ("report_section", T.StringType()),
        ("rank_in_section", T.IntegerType()),
        ("product_name", T.StringType()),
        ("product_category", T.StringType()),
        ("total_quantity", T.LongType()),
        ("revenue", MONEY),
        ("avg_product_rating", T.DoubleType()),
        ("total_reviews", T.LongType()),
    ],
    "rpt_sales_by_customer": [
        ("report_section", T.StringType()),
        ("rank_in_section", T.IntegerType()),
        ("customer_email", T.StringType()),
        ("customer_first_name", T.StringType()),
        ("customer_last_name", T.StringType()),
        ("customer_country", T.StringType()),
        ("country_customer_count", T.LongType()),
        ("country_share_pct", T.DoubleType()),
        ("total_revenue", MONEY),
        ("order_count", T.LongType()),
        ("avg_check", MONEY),
    ],
    "rpt_sales_by_time": [
        ("report_section", T.StringType()),
        ("cal_year", T.IntegerType()),
        ("cal_month", T.IntegerType()),
        ("revenue", MONEY),
        ("order_count", T.LongType()),
        ("avg_order_value", MONEY),
        ("compare_year_low", T.IntegerType()),
        ("compare_year_high", T.IntegerType()),
        ("revenue_year_low", MONEY),
        ("revenue_year_high", MONEY),
        ("revenue_change_pct", T.DoubleType()),
    ],
    "rpt_sales_by_store": [
        ("report_section", T.StringType()),
        ("rank_in_section", T.IntegerType()),
        ("store_name", T.StringType()),
        ("store_city", T.StringType()),
        ("store_country", T.StringType()),
        ("geo_city", T.StringType()),
        ("geo_country", T.StringType()),
        ("revenue", MONEY),
        ("order_count", T.LongType()),
        ("avg_check", MONEY),
    ],
    "rpt_sales_by_supplier": [
        ("report_section", T.StringType()),
        ("rank_in_section", T.IntegerType()),
        ("supplier_name", T.StringType()),
        ("supplier_country", T.StringType()),
        ("revenue", MONEY),
        ("avg_product_price", MONEY),
        ("revenue_share_in_country_pct", T.DoubleType()),
    ],
    "rpt_product_quality": [
        ("report_section", T.StringType()),
        ("rank_in_section", T.IntegerType()),
        ("product_name", T.StringType()),
        ("product_category", T.StringType()),
        ("extreme_kind", T.StringType()),
        ("avg_rating", T.DoubleType()),
        ("total_reviews", T.LongType()),
        ("total_units_sold", T.LongType()),
        ("corr_rating_vs_units", T.DoubleType()),
        ("rating_popularity_bucket", T.StringType()),
    ],
}

WAREHOUSE_TABLES = [
    "dim_suppliers",
    "dim_stores",
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "dim_pets",
    "fact_sales",
]
MART_TABLES = list(MART_SCHEMAS)


def column_count(table: str) -> int:
    """Number of columns a stored table declares."""
    if table == "staging":
        return len(STAGING_FIELDS)
    if table == "fact_sales":
        return len(FACT_SCHEMA)
    if table in DIMENSION_SCHEMAS:
        return len(DIMENSION_SCHEMAS[table])
    return len(MART_SCHEMAS[table])
