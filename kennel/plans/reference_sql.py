"""Reference SQL (DuckDB dialect) for the warehouse and its reports.

Each constant states one job's result as plain SQL over the landed tables
``feed_typed``, ``feed_text`` and ``feed_files``, written straight from the
rules: row_number for surrogate keys, join-then-aggregate for reports. Tests
run these in DuckDB and compare with the Spark jobs, which compute the same
results with a distributed plan.
"""

from __future__ import annotations

from kennel.schemas import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    FEED_NAMES,
    NULLABLE_COLUMNS,
    WHOLE_NUMBER_COLUMNS,
)

_NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_MDY = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def _strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _convert(col: str) -> str:
    s = _strip(col)
    if col in WHOLE_NUMBER_COLUMNS:
        return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN try_cast({s} AS DECIMAL(38,0)) END"
    if col in AMOUNT_COLUMNS:
        return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN try_cast({s} AS DECIMAL(38,2)) END"
    if col in DATE_COLUMNS:
        return f"CASE WHEN regexp_full_match({s}, '{_MDY}') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END"
    if col in NULLABLE_COLUMNS:
        return f"NULLIF({s}, '')"
    return col


def _typed(col: str) -> str:
    if col in WHOLE_NUMBER_COLUMNS:
        return f"CAST({col} AS DECIMAL(38,0)) AS {col}"
    if col in AMOUNT_COLUMNS:
        return f"CAST({col} AS DECIMAL(38,2)) AS {col}"
    return col


_CONVERTED = WHOLE_NUMBER_COLUMNS + AMOUNT_COLUMNS + DATE_COLUMNS
_ALL = ", ".join(FEED_NAMES + ["source_file", "loaded_at"])

TEXT_CONVERTED_CTE = (
    "text_converted AS (SELECT "
    + ", ".join(f"{_convert(c)} AS {c}" for c in FEED_NAMES)
    + ", source_file, loaded_at, ("
    + " AND ".join(f"({_convert(c)}) IS NOT NULL" for c in _CONVERTED)
    + ") AS _ok FROM feed_text)"
)
STAGING_CTE = (
    "staging AS (SELECT "
    + ", ".join(_typed(c) for c in FEED_NAMES)
    + ", source_file, loaded_at FROM feed_typed UNION ALL SELECT "
    + _ALL
    + " FROM text_converted WHERE _ok)"
)

DIM_SUPPLIERS_CTE = """dim_suppliers AS (
  SELECT row_number() OVER (ORDER BY supplier_name) AS supplier_id, supplier_name,
         s.r.supplier_contact AS supplier_contact, s.r.supplier_email AS supplier_email,
         s.r.supplier_phone AS supplier_phone, s.r.supplier_address AS supplier_address,
         s.r.supplier_city AS supplier_city, s.r.supplier_country AS supplier_country
  FROM (SELECT supplier_name,
               min({'id': id, 'supplier_contact': supplier_contact, 'supplier_email': supplier_email,
                    'supplier_phone': supplier_phone, 'supplier_address': supplier_address,
                    'supplier_city': supplier_city, 'supplier_country': supplier_country}) AS r
        FROM staging GROUP BY supplier_name) s)"""

DIM_STORES_CTE = """dim_stores AS (
  SELECT row_number() OVER (ORDER BY store_name) AS store_id, store_name,
         s.r.store_location AS store_location, s.r.store_city AS store_city,
         s.st.store_state AS store_state, s.r.store_country AS store_country,
         s.r.store_phone AS store_phone, s.r.store_email AS store_email
  FROM (SELECT store_name,
               min({'id': id, 'store_location': store_location, 'store_city': store_city,
                    'store_country': store_country, 'store_phone': store_phone,
                    'store_email': store_email}) AS r,
               min(CASE WHEN store_state IS NOT NULL
                        THEN {'id': id, 'store_state': store_state} END) AS st
        FROM staging GROUP BY store_name) s)"""

DIM_CUSTOMERS_CTE = """dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_email) AS customer_id,
         s.r.customer_first_name AS customer_first_name, s.r.customer_last_name AS customer_last_name,
         customer_email, CAST(s.r.customer_age AS INTEGER) AS customer_age,
         s.r.customer_country AS customer_country, s.pc.customer_postal_code AS customer_postal_code
  FROM (SELECT customer_email,
               min({'id': id, 'customer_first_name': customer_first_name,
                    'customer_last_name': customer_last_name, 'customer_age': customer_age,
                    'customer_country': customer_country}) AS r,
               min(CASE WHEN customer_postal_code IS NOT NULL
                        THEN {'id': id, 'customer_postal_code': customer_postal_code} END) AS pc
        FROM staging GROUP BY customer_email) s)"""

DIM_SELLERS_CTE = """dim_sellers AS (
  SELECT row_number() OVER (ORDER BY seller_email) AS seller_id,
         s.r.seller_first_name AS seller_first_name, s.r.seller_last_name AS seller_last_name,
         seller_email, s.r.store_id AS store_id
  FROM (SELECT st.seller_email,
               min({'id': st.id, 'seller_first_name': st.seller_first_name,
                    'seller_last_name': st.seller_last_name, 'store_id': d.store_id}) AS r
        FROM staging st JOIN dim_stores d ON st.store_name = d.store_name
        GROUP BY st.seller_email) s)"""

DIM_PRODUCTS_CTE = """dim_products AS (
  SELECT row_number() OVER (ORDER BY product_name) AS product_id, product_name,
         s.r.product_category AS product_category, s.r.product_brand AS product_brand,
         CAST(round(s.r.product_price, 2) AS DECIMAL(18,2)) AS product_price,
         s.r.supplier_id AS supplier_id
  FROM (SELECT st.product_name,
               min({'id': st.id, 'product_category': st.product_category,
                    'product_brand': st.product_brand, 'product_price': st.product_price,
                    'supplier_id': d.supplier_id}) AS r
        FROM staging st JOIN dim_suppliers d ON st.supplier_name = d.supplier_name
        GROUP BY st.product_name) s)"""

DIM_PETS_CTE = """dim_pets AS (
  SELECT row_number() OVER (ORDER BY customer_id, pet_name) AS pet_id, pet_name,
         s.r.pet_type AS pet_type, s.r.pet_breed AS pet_breed, customer_id
  FROM (SELECT c.customer_id, st.customer_pet_name AS pet_name,
               min({'id': st.id, 'pet_type': st.customer_pet_type,
                    'pet_breed': st.customer_pet_breed}) AS r
        FROM staging st JOIN dim_customers c ON st.customer_email = c.customer_email
        GROUP BY c.customer_id, st.customer_pet_name) s)"""

FACT_SALES_CTE = """fact_sales AS (
  SELECT row_number() OVER (ORDER BY sale_date, customer_id, product_id, store_id,
                                     total_price, seller_id, quantity) AS sale_id,
         sale_date, customer_id, seller_id, product_id, store_id, quantity, total_price
  FROM (SELECT st.sale_date, c.customer_id, se.seller_id, p.product_id, so.store_id,
               CAST(st.sale_quantity AS INTEGER) AS quantity,
               CAST(round(st.sale_total_price, 2) AS DECIMAL(18,2)) AS total_price
        FROM staging st
        JOIN dim_customers c ON st.customer_email = c.customer_email
        JOIN dim_sellers se ON st.seller_email = se.seller_email
        JOIN dim_products p ON st.product_name = p.product_name
        JOIN dim_stores so ON st.store_name = so.store_name) f)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (TEXT_CONVERTED_CTE, STAGING_CTE)
_DIMS = _BASE + (DIM_SUPPLIERS_CTE, DIM_STORES_CTE, DIM_CUSTOMERS_CTE)
_WAREHOUSE = _DIMS + (DIM_SELLERS_CTE, DIM_PRODUCTS_CTE, DIM_PETS_CTE, FACT_SALES_CTE)


def _mean_money(total: str, count: str) -> str:
    """Exact mean of a money sum over a count, rounded once half away from zero."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({count})) // (2 * ({count}))) AS DOUBLE) / 100"
        f" AS DECIMAL(18,2))"
    )


_RATING = "CAST(sum(CAST(product_rating * 100 AS BIGINT)) AS DOUBLE) / CAST(100 * count(product_rating) AS DOUBLE)"

# Per product name in staging: surviving category, exact mean rating, reviews, units.
PRODUCT_STATS_CTE = f"""product_stats AS (
  SELECT product_name,
         min({{'id': id, 'product_category': product_category, 'product_brand': product_brand,
               'product_price': product_price, 'supplier_name': supplier_name}}).product_category
           AS product_category,
         {_RATING} AS avg_rating,
         sum(CAST(product_rating * 100 AS BIGINT)) AS rating_hundredths,
         count(product_rating) AS rating_count,
         CAST(sum(product_reviews) AS BIGINT) AS total_reviews,
         CAST(sum(sale_quantity) AS BIGINT) AS total_units_sold
  FROM staging GROUP BY product_name)"""

STAGING_SNAPSHOT = _with(*_BASE) + "SELECT * FROM staging"
CONFORMED_TEXT_FEED = _with(TEXT_CONVERTED_CTE) + f"SELECT {_ALL} FROM text_converted WHERE _ok"
DIMENSION_SUPPLIERS = _with(*_WAREHOUSE) + "SELECT * FROM dim_suppliers"
DIMENSION_STORES = _with(*_WAREHOUSE) + "SELECT * FROM dim_stores"
DIMENSION_CUSTOMERS = _with(*_WAREHOUSE) + "SELECT * FROM dim_customers"
DIMENSION_SELLERS = _with(*_WAREHOUSE) + "SELECT * FROM dim_sellers"
DIMENSION_PRODUCTS = _with(*_WAREHOUSE) + "SELECT * FROM dim_products"
DIMENSION_PETS = _with(*_WAREHOUSE) + "SELECT * FROM dim_pets"
SALES_FACT = _with(*_WAREHOUSE) + "SELECT * FROM fact_sales"

TOP10_PRODUCTS_BY_UNITS = _with(*_WAREHOUSE) + """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product_name) AS INTEGER) AS rank_in_section,
       product_name, product_category, total_quantity, revenue
FROM (SELECT p.product_name, p.product_category, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
             CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue
      FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
      GROUP BY p.product_name, p.product_category)
ORDER BY total_quantity DESC, product_name LIMIT 10"""

REVENUE_BY_PRODUCT_CATEGORY = _with(*_WAREHOUSE) + """
SELECT p.product_category, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.product_category"""

PRODUCT_RATING_AND_REVIEWS = _with(*_BASE, PRODUCT_STATS_CTE) + """
SELECT product_name, product_category, avg_rating AS avg_product_rating, total_reviews FROM product_stats"""

CUSTOMER_AVERAGE_CHECK_CTE = f"""customer_checks AS (
  SELECT c.customer_email, c.customer_first_name, c.customer_last_name, c.customer_country,
         CAST(sum(f.total_price) AS DECIMAL(18,2)) AS total_revenue, count(*) AS order_count,
         {_mean_money('sum(f.total_price)', 'count(*)')} AS avg_check
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY c.customer_email, c.customer_first_name, c.customer_last_name, c.customer_country)"""

CUSTOMER_AVERAGE_CHECK = _with(*_WAREHOUSE, CUSTOMER_AVERAGE_CHECK_CTE) + "SELECT * FROM customer_checks"
TOP10_CUSTOMERS_BY_SPEND = _with(*_WAREHOUSE, CUSTOMER_AVERAGE_CHECK_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_email) AS INTEGER) AS rank_in_section, *
FROM customer_checks ORDER BY total_revenue DESC, customer_email LIMIT 10"""

CUSTOMERS_BY_COUNTRY = _with(*_WAREHOUSE) + """
SELECT customer_country, count(*) AS country_customer_count,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS country_share_pct
FROM dim_customers GROUP BY customer_country"""

MONTHLY_SALES_TREND = _with(*_WAREHOUSE) + f"""
SELECT CAST(year(sale_date) AS INTEGER) AS cal_year, CAST(month(sale_date) AS INTEGER) AS cal_month,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
       {_mean_money('sum(total_price)', 'count(*)')} AS avg_order_value
FROM fact_sales GROUP BY 1, 2"""

YEARLY_SALES_TREND_CTE = f"""yearly AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS cal_year,
         CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
         {_mean_money('sum(total_price)', 'count(*)')} AS avg_order_value
  FROM fact_sales GROUP BY 1)"""
YEARLY_SALES_TREND = _with(*_WAREHOUSE, YEARLY_SALES_TREND_CTE) + "SELECT * FROM yearly"

FIRST_VERSUS_LAST_YEAR = _with(*_WAREHOUSE, YEARLY_SALES_TREND_CTE) + """
SELECT lo AS compare_year_low, hi AS compare_year_high, r_lo AS revenue_year_low, r_hi AS revenue_year_high,
       CASE WHEN r_lo <> 0 THEN CAST(r_hi - r_lo AS DOUBLE) / CAST(r_lo AS DOUBLE) * 100 END AS revenue_change_pct
FROM (SELECT (SELECT min(cal_year) FROM yearly) AS lo, (SELECT max(cal_year) FROM yearly) AS hi,
             (SELECT revenue FROM yearly WHERE cal_year = (SELECT min(cal_year) FROM yearly)) AS r_lo,
             (SELECT revenue FROM yearly WHERE cal_year = (SELECT max(cal_year) FROM yearly)) AS r_hi)"""

STORE_AVERAGE_CHECK_CTE = f"""store_checks AS (
  SELECT s.store_name, s.store_city, s.store_country,
         CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
         {_mean_money('sum(f.total_price)', 'count(*)')} AS avg_check
  FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id
  GROUP BY s.store_name, s.store_city, s.store_country)"""
STORE_AVERAGE_CHECK = _with(*_WAREHOUSE, STORE_AVERAGE_CHECK_CTE) + "SELECT * FROM store_checks"
TOP5_STORES_BY_REVENUE = _with(*_WAREHOUSE, STORE_AVERAGE_CHECK_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, store_name) AS INTEGER) AS rank_in_section, *
FROM store_checks ORDER BY revenue DESC, store_name LIMIT 5"""

SALES_BY_STORE_CITY = _with(*_WAREHOUSE) + f"""
SELECT s.store_city AS geo_city, s.store_country AS geo_country,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
       {_mean_money('sum(f.total_price)', 'count(*)')} AS avg_check
FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY s.store_city, s.store_country"""

TOP5_SUPPLIERS_BY_REVENUE = _with(*_WAREHOUSE) + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, supplier_name) AS INTEGER) AS rank_in_section, *
FROM (SELECT su.supplier_name, su.supplier_country,
             CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue,
             {_mean_money('sum(p.product_price)', 'count(*)')} AS avg_product_price
      FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
      JOIN dim_suppliers su ON p.supplier_id = su.supplier_id
      GROUP BY su.supplier_name, su.supplier_country)
ORDER BY revenue DESC, supplier_name LIMIT 5"""

SUPPLIER_CATALOG_PRICE = _with(*_WAREHOUSE) + f"""
SELECT su.supplier_name, su.supplier_country,
       {_mean_money('sum(p.product_price)', 'count(*)')} AS avg_product_price
FROM dim_products p JOIN dim_suppliers su ON p.supplier_id = su.supplier_id
GROUP BY su.supplier_name, su.supplier_country"""

REVENUE_BY_SUPPLIER_COUNTRY = _with(*_WAREHOUSE) + """
SELECT supplier_country, revenue,
       CASE WHEN sum(revenue) OVER () <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100 END
         AS revenue_share_in_country_pct
FROM (SELECT su.supplier_country, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue
      FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
      JOIN dim_suppliers su ON p.supplier_id = su.supplier_id
      GROUP BY su.supplier_country)"""

PRODUCT_RATING_EXTREMES = _with(*_BASE, PRODUCT_STATS_CTE) + """
SELECT product_name, product_category, avg_rating,
       CASE WHEN avg_rating = (SELECT max(avg_rating) FROM product_stats) THEN 'highest_avg_rating'
            ELSE 'lowest_avg_rating' END AS extreme_kind
FROM product_stats
WHERE avg_rating = (SELECT max(avg_rating) FROM product_stats)
   OR avg_rating = (SELECT min(avg_rating) FROM product_stats)"""

RATING_VOLUME_CORRELATION = _with(*_BASE, PRODUCT_STATS_CTE) + """
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(avg_rating) > 0 AND stddev_samp(total_units_sold) > 0
            THEN covar_samp(avg_rating, total_units_sold)
                 / (stddev_samp(avg_rating) * stddev_samp(total_units_sold)) END AS corr_rating_vs_units
FROM product_stats"""

TOP10_PRODUCTS_BY_REVIEWS = _with(*_BASE, PRODUCT_STATS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, product_name) AS INTEGER) AS rank_in_section,
       product_name, product_category, total_reviews
FROM product_stats ORDER BY total_reviews DESC, product_name LIMIT 10"""

# Ratings are compared as whole numbers of 1e-12, rounded half up from the exact mean.
RATING_POPULARITY_QUADRANTS = _with(*_BASE, PRODUCT_STATS_CTE) + """,
scaled AS (
  SELECT *, (CAST(rating_hundredths AS HUGEINT) * 2000000000000 + 100 * rating_count)
            // (200 * rating_count) AS r12
  FROM product_stats),
totals AS (SELECT sum(r12) AS r_sum, sum(total_units_sold) AS u_sum, count(*) AS n FROM scaled)
SELECT product_name, CAST(NULL AS VARCHAR) AS product_category, avg_rating, total_units_sold,
       CASE WHEN (r12 + 1) * n >= r_sum AND total_units_sold * n >= u_sum THEN 'high_rating_high_volume'
            WHEN (r12 + 1) * n >= r_sum THEN 'high_rating_low_volume'
            WHEN total_units_sold * n >= u_sum THEN 'low_rating_high_volume'
            ELSE 'low_rating_low_volume' END AS rating_popularity_bucket
FROM scaled, totals"""

# ---------------------------------------------------------------- landing checks

_TYPED_CHECK_COLUMNS = ", ".join(f"count(*) - count({c}) AS {c}" for c in FEED_NAMES)
REQUIRED_COLUMN_NULLS = f"""
WITH c AS (SELECT {_TYPED_CHECK_COLUMNS} FROM feed_typed)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       column_name NOT IN ({", ".join(f"'{c}'" for c in NULLABLE_COLUMNS)}) AS required
FROM (UNPIVOT c ON {", ".join(FEED_NAMES)} INTO NAME column_name VALUE null_count)"""

TEXT_CONVERSION_ERRORS = (
    "WITH cells AS ("
    + " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS column_name, {c} AS raw_value FROM feed_text WHERE ({_convert(c)}) IS NULL"
        for c in FEED_NAMES
        if c in _CONVERTED
    )
    + ")\nSELECT source_file, column_name, raw_value, count(*) AS bad_rows FROM cells GROUP BY ALL"
)

MANIFEST_RECONCILIATION = """
WITH landed AS (
  SELECT source_file, 'typed' AS system, count(*) AS n FROM feed_typed GROUP BY ALL
  UNION ALL SELECT source_file, 'text', count(*) FROM feed_text GROUP BY ALL)
SELECT f.file_name, f.source_system, f.declared_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN f.declared_rows = coalesce(l.n, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM feed_files f LEFT JOIN landed l ON l.source_file = f.file_name AND l.system = f.source_system
UNION ALL
SELECT l.source_file, l.system, CAST(NULL AS BIGINT), CAST(l.n AS BIGINT), 'unlisted'
FROM landed l WHERE l.source_file NOT IN (SELECT file_name FROM feed_files)"""

_ALL_LANDING = ", ".join(FEED_NAMES + ["source_file", "loaded_at"])
EXACT_DUPLICATE_ROWS = f"""
SELECT 'typed' AS source_system, source_file, CAST(id AS VARCHAR) AS id, count(*) AS copies
FROM feed_typed GROUP BY {_ALL_LANDING} HAVING count(*) >= 2
UNION ALL
SELECT 'text', source_file, id, count(*) FROM feed_text GROUP BY {_ALL_LANDING} HAVING count(*) >= 2"""

# ---------------------------------------------------------------- staging checks

LATE_SALES_BY_MONTH = _with(*_BASE) + """
SELECT CAST(year(sale_date) AS INTEGER) AS cal_year, CAST(month(sale_date) AS INTEGER) AS cal_month,
       count(*) AS staged_rows,
       count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - sale_date > 30) AS late_rows,
       CAST(coalesce(sum(sale_total_price) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - sale_date > 30), 0)
            AS DECIMAL(18,2)) AS late_revenue,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - sale_date > 30) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS late_share
FROM staging GROUP BY 1, 2"""

EMAIL_CASE_COLLISIONS = _with(*_BASE) + r"""
SELECT lower(regexp_replace(customer_email, '^\s+|\s+$', '', 'g')) AS folded_email,
       count(DISTINCT customer_email) AS variants, count(*) AS rows
FROM staging GROUP BY 1 HAVING count(DISTINCT customer_email) >= 2"""

PRODUCT_PRICE_HISTORY = _with(*_BASE) + """
SELECT product_name, CAST(product_price AS DECIMAL(18,2)) AS product_price, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, count(*) AS sale_rows
FROM staging GROUP BY 1, 2"""

PRODUCT_RETURN_RATE = _with(*_BASE) + """
SELECT product_name, count(*) AS sale_rows, count(*) FILTER (WHERE sale_quantity < 0) AS return_rows,
       CAST(coalesce(sum(-sale_quantity) FILTER (WHERE sale_quantity < 0), 0) AS BIGINT) AS returned_units,
       CAST(count(*) FILTER (WHERE sale_quantity < 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS return_rate
FROM staging GROUP BY 1"""

PET_TYPE_CATEGORY_MIX = _with(*_BASE) + """
SELECT customer_pet_type, product_category, CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN sum(sum(sale_total_price)) OVER (PARTITION BY customer_pet_type) <> 0
            THEN CAST(CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS DOUBLE)
                 / CAST(sum(CAST(sum(sale_total_price) AS DECIMAL(18,2))) OVER (PARTITION BY customer_pet_type) AS DOUBLE)
       END AS revenue_share
FROM staging GROUP BY 1, 2"""

MONTHLY_REVENUE_RESTATEMENT = _with(*_BASE) + """
SELECT sale_month, load_month,
       CAST(sum(rev) OVER (PARTITION BY sale_month ORDER BY load_month) AS DECIMAL(18,2)) AS revenue_as_of,
       CAST(sum(n) OVER (PARTITION BY sale_month ORDER BY load_month) AS BIGINT) AS rows_as_of
FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
             CAST(date_trunc('month', CAST(timezone('UTC', loaded_at) AS DATE)) AS DATE) AS load_month,
             sum(sale_total_price) AS rev, count(*) AS n
      FROM staging GROUP BY 1, 2)"""

# ---------------------------------------------------------------- warehouse analytics

CUSTOMER_RFM = _with(*_WAREHOUSE) + """
SELECT c.customer_email, max(f.sale_date) AS last_sale_date,
       CAST((SELECT max(sale_date) FROM fact_sales) - max(f.sale_date) AS INTEGER) AS recency_days,
       count(DISTINCT f.sale_date) AS purchase_days, count(*) AS sale_lines,
       CAST(sum(f.total_price) AS DECIMAL(18,2)) AS monetary
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY c.customer_email"""

STORE_MONTHLY_REVENUE_RANK = _with(*_WAREHOUSE) + """
SELECT cal_year, cal_month, store_name, revenue,
       CAST(rank() OVER (PARTITION BY cal_year, cal_month ORDER BY revenue DESC) AS INTEGER) AS store_rank
FROM (SELECT CAST(year(f.sale_date) AS INTEGER) AS cal_year, CAST(month(f.sale_date) AS INTEGER) AS cal_month,
             s.store_name, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue
      FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id GROUP BY 1, 2, 3)"""

STORE_YOY_GROWTH = _with(*_WAREHOUSE) + """,
yearly AS (SELECT s.store_name, CAST(year(f.sale_date) AS INTEGER) AS cal_year,
                  CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue
           FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id GROUP BY 1, 2)
SELECT y.store_name, y.cal_year, y.revenue, p.revenue AS prev_year_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 END
         AS yoy_change_pct
FROM yearly y LEFT JOIN yearly p ON p.store_name = y.store_name AND p.cal_year = y.cal_year - 1"""

SELLER_TOP3_PER_STORE = _with(*_WAREHOUSE) + """
SELECT store_name, seller_rank, seller_email, revenue, order_count FROM (
  SELECT s.store_name, se.seller_email, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS order_count,
         CAST(row_number() OVER (PARTITION BY s.store_name ORDER BY sum(f.total_price) DESC, se.seller_email)
              AS INTEGER) AS seller_rank
  FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id JOIN dim_sellers se ON f.seller_id = se.seller_id
  GROUP BY s.store_name, se.seller_email)
WHERE seller_rank <= 3"""

CUSTOMER_REPEAT_RATE_BY_COUNTRY = _with(*_WAREHOUSE) + """
SELECT customer_country, count(*) AS customers, count(*) FILTER (WHERE days >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE days >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM (SELECT c.customer_country, f.customer_id, count(DISTINCT f.sale_date) AS days
      FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY 1, 2)
GROUP BY 1"""

ROLLING_28_DAY_STORE_REVENUE = _with(*_WAREHOUSE) + """
SELECT store_name, sale_date, CAST(day_revenue AS DECIMAL(18,2)) AS day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY store_name ORDER BY sale_date
                                   RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(18,2))
         AS revenue_28d
FROM (SELECT s.store_name, f.sale_date, sum(f.total_price) AS day_revenue
      FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id GROUP BY 1, 2)"""

SUPPLIER_CATEGORY_SHARE = _with(*_WAREHOUSE) + """
SELECT supplier_name, product_category, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY supplier_name) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY supplier_name) AS DOUBLE) END AS share
FROM (SELECT su.supplier_name, p.product_category, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS revenue
      FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
      JOIN dim_suppliers su ON p.supplier_id = su.supplier_id GROUP BY 1, 2)"""

BASKET_PAIRS = _with(*_WAREHOUSE) + """,
items AS (SELECT DISTINCT f.customer_id, f.sale_date, p.product_name
          FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id),
multi AS (SELECT count(*) AS n FROM (SELECT customer_id, sale_date FROM items GROUP BY 1, 2 HAVING count(*) >= 2))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets,
       CAST(count(*) AS DOUBLE) / CAST((SELECT n FROM multi) AS DOUBLE) AS support
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date
     AND a.product_name < b.product_name
GROUP BY 1, 2 HAVING count(*) >= 3"""

CUSTOMER_COHORT_RETENTION = _with(*_WAREHOUSE) + """,
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM fact_sales),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
         AS month_offset,
       s.cohort_customers, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / CAST(s.cohort_customers AS DOUBLE) AS retention
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 3"""

CATEGORY_COUNTRY_YEAR_ROLLUP = _with(*_WAREHOUSE) + """,
base AS (SELECT p.product_category, c.customer_country, CAST(year(f.sale_date) AS INTEGER) AS cal_year, f.total_price
         FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
         JOIN dim_customers c ON f.customer_id = c.customer_id)
SELECT product_category, customer_country, cal_year, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue,
       count(*) AS order_count
FROM base GROUP BY GROUPING SETS ((product_category, customer_country, cal_year),
                                   (product_category, customer_country), (product_category))
UNION ALL
SELECT NULL, NULL, NULL, CAST(sum(total_price) AS DECIMAL(18,2)), count(*) FROM base"""

CUSTOMER_KEY_UPSERT = _with(*_BASE) + """
SELECT customer_email,
       row_number() OVER (ORDER BY first_load_date, customer_email) AS customer_id, first_load_date
FROM (SELECT customer_email, min(CAST(timezone('UTC', loaded_at) AS DATE)) AS first_load_date
      FROM staging GROUP BY 1)"""

NATURAL_KEY_CONFLICTS = _with(*_BASE) + ",\ncells AS (" + " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, CAST({key} AS VARCHAR) AS natural_key, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM staging"
    for entity, key, attrs in [
        ("supplier", "supplier_name", ["supplier_contact", "supplier_email", "supplier_phone", "supplier_address", "supplier_city", "supplier_country"]),
        ("store", "store_name", ["store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]),
        ("customer", "customer_email", ["customer_first_name", "customer_last_name", "customer_age", "customer_country", "customer_postal_code"]),
        ("seller", "seller_email", ["seller_first_name", "seller_last_name", "store_name"]),
        ("product", "product_name", ["product_category", "product_brand", "product_price", "supplier_name"]),
    ]
    for a in attrs
) + """),
keys AS (SELECT entity, natural_key, count(*) AS key_rows FROM cells GROUP BY 1, 2, attribute)
SELECT c.entity, c.natural_key, c.attribute, count(DISTINCT c.value) AS distinct_values, max(k.key_rows) AS key_rows
FROM cells c JOIN (SELECT DISTINCT entity, natural_key, key_rows FROM keys) k USING (entity, natural_key)
GROUP BY 1, 2, 3 HAVING count(DISTINCT c.value) >= 2"""

# Jobs beyond the warehouse and marts whose result SQL states exactly.
MORE_REFERENCE_SQL = {
    "required_column_null_counts": REQUIRED_COLUMN_NULLS,
    "text_conversion_errors": TEXT_CONVERSION_ERRORS,
    "manifest_reconciliation": MANIFEST_RECONCILIATION,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "late_sales_by_month": LATE_SALES_BY_MONTH,
    "email_case_collisions": EMAIL_CASE_COLLISIONS,
    "product_price_history": PRODUCT_PRICE_HISTORY,
    "product_return_rate": PRODUCT_RETURN_RATE,
    "pet_type_category_mix": PET_TYPE_CATEGORY_MIX,
    "monthly_revenue_restatement": MONTHLY_REVENUE_RESTATEMENT,
    "customer_rfm": CUSTOMER_RFM,
    "store_monthly_revenue_rank": STORE_MONTHLY_REVENUE_RANK,
    "store_yoy_growth": STORE_YOY_GROWTH,
    "seller_top3_per_store": SELLER_TOP3_PER_STORE,
    "customer_repeat_rate_by_country": CUSTOMER_REPEAT_RATE_BY_COUNTRY,
    "rolling_28_day_store_revenue": ROLLING_28_DAY_STORE_REVENUE,
    "supplier_category_share": SUPPLIER_CATEGORY_SHARE,
    "basket_pairs": BASKET_PAIRS,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "category_country_year_rollup": CATEGORY_COUNTRY_YEAR_ROLLUP,
    "customer_key_upsert": CUSTOMER_KEY_UPSERT,
    "natural_key_conflicts": NATURAL_KEY_CONFLICTS,
}

# ---------------------------------------------------------------- marts and landing copies

_DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "decimal(18,2)": "DECIMAL(18,2)"}

# mart -> [(report_section, section SQL)], in the order the mart lists its sections.
_MART_SECTION_SQL = {
    "rpt_sales_by_product": [
        ("top10_by_units", TOP10_PRODUCTS_BY_UNITS),
        ("revenue_by_category", REVENUE_BY_PRODUCT_CATEGORY),
        ("product_avg_rating_and_reviews", PRODUCT_RATING_AND_REVIEWS),
    ],
    "rpt_sales_by_customer": [
        ("top10_by_spend", TOP10_CUSTOMERS_BY_SPEND),
        ("customer_distribution_by_country", CUSTOMERS_BY_COUNTRY),
        ("avg_check_per_customer", CUSTOMER_AVERAGE_CHECK),
    ],
    "rpt_sales_by_time": [
        ("monthly_trend", MONTHLY_SALES_TREND),
        ("yearly_trend", YEARLY_SALES_TREND),
        ("compare_min_vs_max_year_revenue", FIRST_VERSUS_LAST_YEAR),
    ],
    "rpt_sales_by_store": [
        ("top5_by_revenue", TOP5_STORES_BY_REVENUE),
        ("sales_geo_by_city", SALES_BY_STORE_CITY),
        ("avg_check_per_store", STORE_AVERAGE_CHECK),
    ],
    "rpt_sales_by_supplier": [
        ("top5_by_revenue", TOP5_SUPPLIERS_BY_REVENUE),
        ("avg_catalog_price", SUPPLIER_CATALOG_PRICE),
        ("revenue_mix_by_supplier_country", REVENUE_BY_SUPPLIER_COUNTRY),
    ],
    "rpt_product_quality": [
        ("extreme_avg_rating", PRODUCT_RATING_EXTREMES),
        ("rating_vs_volume_correlation", RATING_VOLUME_CORRELATION),
        ("top_by_review_count", TOP10_PRODUCTS_BY_REVIEWS),
        ("rating_popularity_quadrants", RATING_POPULARITY_QUADRANTS),
    ],
}

# Columns each section fills (the rest of the mart is NULL in its rows).
_SECTION_COLUMNS = {
    "top10_by_units": ["rank_in_section", "product_name", "product_category", "total_quantity", "revenue"],
    "revenue_by_category": ["product_category", "total_quantity", "revenue"],
    "product_avg_rating_and_reviews": ["product_name", "product_category", "avg_product_rating", "total_reviews"],
    "top10_by_spend": ["rank_in_section", "customer_email", "customer_first_name", "customer_last_name",
                       "customer_country", "total_revenue", "order_count", "avg_check"],
    "customer_distribution_by_country": ["customer_country", "country_customer_count", "country_share_pct"],
    "avg_check_per_customer": ["customer_email", "customer_first_name", "customer_last_name", "customer_country",
                               "total_revenue", "order_count", "avg_check"],
    "monthly_trend": ["cal_year", "cal_month", "revenue", "order_count", "avg_order_value"],
    "yearly_trend": ["cal_year", "revenue", "order_count", "avg_order_value"],
    "compare_min_vs_max_year_revenue": ["compare_year_low", "compare_year_high", "revenue_year_low",
                                        "revenue_year_high", "revenue_change_pct"],
    "sales_geo_by_city": ["geo_city", "geo_country", "revenue", "order_count", "avg_check"],
    "avg_check_per_store": ["store_name", "store_city", "store_country", "revenue", "order_count", "avg_check"],
    "avg_catalog_price": ["supplier_name", "supplier_country", "avg_product_price"],
    "revenue_mix_by_supplier_country": ["supplier_country", "revenue", "revenue_share_in_country_pct"],
    "extreme_avg_rating": ["product_name", "product_category", "avg_rating", "extreme_kind"],
    "rating_vs_volume_correlation": ["corr_rating_vs_units"],
    "top_by_review_count": ["rank_in_section", "product_name", "product_category", "total_reviews"],
    "rating_popularity_quadrants": ["product_name", "product_category", "avg_rating", "total_units_sold",
                                    "rating_popularity_bucket"],
}
_SECTION_COLUMNS_BY_MART = {
    ("rpt_sales_by_store", "top5_by_revenue"): ["rank_in_section", "store_name", "store_city", "store_country",
                                                "revenue", "order_count", "avg_check"],
    ("rpt_sales_by_supplier", "top5_by_revenue"): ["rank_in_section", "supplier_name", "supplier_country",
                                                   "revenue", "avg_product_price"],
}


def _mart_sql(mart: str) -> str:
    from kennel.schemas import MART_SCHEMAS

    parts = []
    for section, sql in _MART_SECTION_SQL[mart]:
        filled = _SECTION_COLUMNS_BY_MART.get((mart, section)) or _SECTION_COLUMNS[section]
        cols = []
        for name, dtype in MART_SCHEMAS[mart]:
            if name == "report_section":
                cols.append(f"'{section}' AS report_section")
            elif name in filled:
                cols.append(f"CAST(s.{name} AS {_DUCK_TYPES[dtype.simpleString()]}) AS {name}")
            else:
                cols.append(f"CAST(NULL AS {_DUCK_TYPES[dtype.simpleString()]}) AS {name}")
        parts.append(f"SELECT {', '.join(cols)} FROM ({sql}) s")
    return "\nUNION ALL\n".join(parts)


PRODUCT_MART = _mart_sql("rpt_sales_by_product")
CUSTOMER_MART = _mart_sql("rpt_sales_by_customer")
TIME_MART = _mart_sql("rpt_sales_by_time")
STORE_MART = _mart_sql("rpt_sales_by_store")
SUPPLIER_MART = _mart_sql("rpt_sales_by_supplier")
PRODUCT_QUALITY_MART = _mart_sql("rpt_product_quality")

TYPED_LANDING_COPY = "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM feed_typed"
TEXT_LANDING_COPY = "SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM feed_text"

MORE_REFERENCE_SQL.update(
    {
        "rpt_sales_by_product": PRODUCT_MART,
        "rpt_sales_by_customer": CUSTOMER_MART,
        "rpt_sales_by_time": TIME_MART,
        "rpt_sales_by_store": STORE_MART,
        "rpt_sales_by_supplier": SUPPLIER_MART,
        "rpt_product_quality": PRODUCT_QUALITY_MART,
        "ingest_typed_feed": TYPED_LANDING_COPY,
        "ingest_text_feed": TEXT_LANDING_COPY,
    }
)

# ---------------------------------------------------------------- refresh bookkeeping

_REJECTED_TEXT_CTE = "text_rejected AS (SELECT * FROM text_converted WHERE NOT _ok)"
_WAREHOUSE_TABLES = ["dim_suppliers", "dim_stores", "dim_customers", "dim_sellers", "dim_products", "dim_pets", "fact_sales"]

WAREHOUSE_TABLE_COUNTS = _with(*_WAREHOUSE) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _WAREHOUSE_TABLES
)

LOAD_AUDIT_COUNTS = _with(*_WAREHOUSE, _REJECTED_TEXT_CTE) + """,
c AS (SELECT (SELECT count(*) FROM feed_typed) AS typed, (SELECT count(*) FROM feed_text) AS text,
             (SELECT count(*) FROM text_rejected) AS rejected, (SELECT count(*) FROM staging) AS staged,
             (SELECT count(*) FROM fact_sales) AS fact)
SELECT 'feed_typed' AS table_name, typed AS row_count, CAST(NULL AS BIGINT) AS expected_count, true AS consistent FROM c
UNION ALL SELECT 'feed_text', text, NULL, true FROM c
UNION ALL SELECT 'text_rejected', rejected, NULL, true FROM c
UNION ALL SELECT 'staging', staged, typed + text - rejected, staged = typed + text - rejected FROM c
UNION ALL SELECT 'fact_sales', fact, staged, fact = staged FROM c"""

PUBLISHED_SECTION_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS mart_name, '{section}' AS report_section, count(*) AS row_count FROM ({sql}) s"
    for mart, sections in _MART_SECTION_SQL.items()
    for section, sql in sections
)


def _catalog_sql() -> str:
    from kennel.schemas import MART_TABLES, column_count

    marts = {m: _mart_sql(m) for m in MART_TABLES}
    parts = [f"SELECT 'staging' AS table_name, {column_count('staging')} AS column_count, count(*) AS row_count FROM staging"]
    parts += [f"SELECT '{t}', {column_count(t)}, count(*) FROM {t}" for t in _WAREHOUSE_TABLES]
    parts += [f"SELECT '{m}', {column_count(m)}, count(*) FROM ({sql}) m" for m, sql in marts.items()]
    return _with(*_WAREHOUSE) + "SELECT table_name, CAST(column_count AS INTEGER) AS column_count, row_count FROM (" + "\nUNION ALL\n".join(parts) + ")"


WAREHOUSE_CATALOG = _catalog_sql()

_FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customers"),
    ("fact_sales", "seller_id", "dim_sellers"),
    ("fact_sales", "product_id", "dim_products"),
    ("fact_sales", "store_id", "dim_stores"),
    ("dim_sellers", "store_id", "dim_stores"),
    ("dim_products", "supplier_id", "dim_suppliers"),
    ("dim_pets", "customer_id", "dim_customers"),
]
_SURROGATE_KEYS = [
    ("dim_suppliers", "supplier_id"), ("dim_stores", "store_id"), ("dim_customers", "customer_id"),
    ("dim_sellers", "seller_id"), ("dim_products", "product_id"), ("dim_pets", "pet_id"), ("fact_sales", "sale_id"),
]
REFERENTIAL_INTEGRITY = _with(*_WAREHOUSE) + "\nUNION ALL\n".join(
    [
        f"SELECT 'orphan:{c}.{k}' AS check_name, count(*) AS violations FROM {c} "
        f"WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{k} = {c}.{k})"
        for c, k, p in _FOREIGN_KEYS
    ]
    + [
        f"SELECT 'key:{t}.{k}', CAST((SELECT count(*) FROM {t}) - (SELECT count(DISTINCT {k}) FROM {t} "
        f"WHERE {k} BETWEEN 1 AND (SELECT count(*) FROM {t})) + (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS BIGINT)"
        for t, k in _SURROGATE_KEYS
    ]
)

REVENUE_RECONCILIATION = _with(*_WAREHOUSE) + """,
totals AS (
  SELECT 'staging' AS source, CAST(sum(round(sale_total_price, 2)) AS DECIMAL(18,2)) AS revenue FROM staging
  UNION ALL SELECT 'fact_sales', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'product_category_revenue', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'customer_avg_check', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'time_monthly_trend', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'time_yearly_trend', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'store_geo_sales', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'store_avg_check', CAST(sum(total_price) AS DECIMAL(18,2)) FROM fact_sales
  UNION ALL SELECT 'supplier_country_mix', CAST(sum(f.total_price) AS DECIMAL(18,2))
            FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
            JOIN dim_suppliers s ON p.supplier_id = s.supplier_id)
SELECT source, revenue, revenue = (SELECT revenue FROM totals WHERE source = 'fact_sales') AS matches_fact FROM totals"""


def _profile_sql() -> str:
    from kennel.schemas import FEED_COLUMNS

    parts = []
    for system, table in (("typed", "feed_typed"), ("text", "feed_text")):
        for name, dtype in FEED_COLUMNS:
            is_string = system == "text" or dtype.simpleString() == "string"
            missing = f"{_strip(name)} = ''" if system == "text" else f"{name} IS NULL"
            present = f"NOT coalesce({missing}, true)"
            length = f"CAST(max(length({name})) FILTER (WHERE {present}) AS INTEGER)" if is_string else "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{system}' AS source_system, '{name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE coalesce({missing}, true)) AS missing, "
                f"count(DISTINCT CAST({name} AS VARCHAR)) FILTER (WHERE {present}) AS distinct_values, "
                f"{length} AS max_length FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


FEED_COLUMN_PROFILE = _profile_sql()


def _resent_sql() -> str:
    row = "CAST(ROW(" + ", ".join(FEED_NAMES) + ") AS VARCHAR)"
    parts = []
    for system, table in (("typed", "feed_typed"), ("text", "feed_text")):
        parts.append(f"""SELECT r.source_file AS file_name, o.source_file AS original_file, '{system}' AS source_system,
       r.n AS row_count, CAST(floor(epoch_us(r.la - o.la) / 3600000000) AS BIGINT) AS delay_hours
FROM (SELECT source_file, min(loaded_at) AS la, count(*) AS n, list({row} ORDER BY {row}) AS content
      FROM {table} GROUP BY source_file) r
JOIN (SELECT source_file, min(loaded_at) AS la, list({row} ORDER BY {row}) AS content
      FROM {table} GROUP BY source_file) o
  ON r.content = o.content AND (o.la, o.source_file) < (r.la, r.source_file)
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT source_file, min(loaded_at) AS la, list({row} ORDER BY {row}) AS content
                 FROM {table} GROUP BY source_file) e
  WHERE e.content = o.content AND (e.la, e.source_file) < (o.la, o.source_file))""")
    return "\nUNION ALL\n".join(parts)


RESENT_FILES = _resent_sql()

# ---------------------------------------------------------------- stream results

STREAM_STORE_DAILY_REVENUE = _with(*_BASE) + """
SELECT store_name, sale_date, CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue, count(*) AS rows
FROM staging WHERE timezone('UTC', loaded_at) < CAST(sale_date + 8 AS TIMESTAMP)
GROUP BY 1, 2"""

STREAM_LATE_ROWS = _with(*_BASE) + """
SELECT source_file, id, store_name, sale_date, timezone('UTC', loaded_at) AS loaded_at, sale_total_price,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date AS INTEGER) AS lateness_days
FROM staging WHERE timezone('UTC', loaded_at) >= CAST(sale_date + 8 AS TIMESTAMP)"""

STREAM_DEDUP_ROWS = _with(*_BASE) + f"""
SELECT {", ".join(FEED_NAMES)}, first.source_file AS source_file, timezone('UTC', first.loaded_at) AS loaded_at
FROM (SELECT {", ".join(FEED_NAMES)}, min({{'loaded_at': loaded_at, 'source_file': source_file}}) AS first
      FROM staging GROUP BY ALL)"""

STREAM_MONTHLY_TREND = MONTHLY_SALES_TREND

MORE_REFERENCE_SQL.update(
    {
        "build_warehouse": WAREHOUSE_TABLE_COUNTS,
        "load_audit": LOAD_AUDIT_COUNTS,
        "full_refresh_run": LOAD_AUDIT_COUNTS,
        "publish_report_marts": PUBLISHED_SECTION_COUNTS,
        "warehouse_catalog": WAREHOUSE_CATALOG,
        "referential_integrity_check": REFERENTIAL_INTEGRITY,
        "revenue_reconciliation": REVENUE_RECONCILIATION,
        "feed_column_profile": FEED_COLUMN_PROFILE,
        "resent_file_detection": RESENT_FILES,
        "stream_ingest_to_staging": STAGING_SNAPSHOT,
        "stream_monthly_trend": STREAM_MONTHLY_TREND,
        "stream_store_daily_revenue": STREAM_STORE_DAILY_REVENUE,
        "stream_late_rows": STREAM_LATE_ROWS,
        "stream_dedup_rows": STREAM_DEDUP_ROWS,
    }
)

# ---------------------------------------------------------------- incremental results

INCREMENTAL_FILE_REPORT = _with(TEXT_CONVERTED_CTE) + """
SELECT 'typed' AS source_system, source_file, timezone('UTC', min(loaded_at)) AS loaded_at,
       count(*) AS rows_staged, CAST(0 AS BIGINT) AS rows_rejected
FROM feed_typed GROUP BY source_file
UNION ALL
SELECT 'text', source_file, timezone('UTC', min(loaded_at)), count(*) FILTER (WHERE _ok), count(*) FILTER (WHERE NOT _ok)
FROM text_converted GROUP BY source_file"""

CUSTOMER_HISTORY = _with(*_BASE) + """,
daily AS (
  SELECT customer_email, CAST(timezone('UTC', loaded_at) AS DATE) AS day,
         min({'id': id, 'customer_first_name': customer_first_name, 'customer_last_name': customer_last_name,
              'customer_age': customer_age, 'customer_country': customer_country}) AS r,
         min(CASE WHEN customer_postal_code IS NOT NULL
                  THEN {'id': id, 'customer_postal_code': customer_postal_code} END) AS pc
  FROM staging GROUP BY 1, 2),
vals AS (SELECT customer_email, day, r.customer_first_name AS f, r.customer_last_name AS l,
                r.customer_country AS c, pc.customer_postal_code AS p FROM daily),
flagged AS (SELECT *, lag({'f': f, 'l': l, 'c': c, 'p': p}) OVER (PARTITION BY customer_email ORDER BY day) AS prev
            FROM vals),
versions AS (SELECT * FROM flagged WHERE prev IS NULL OR prev IS DISTINCT FROM {'f': f, 'l': l, 'c': c, 'p': p})
SELECT customer_email, day AS valid_from, lead(day) OVER (PARTITION BY customer_email ORDER BY day) AS valid_to,
       f AS customer_first_name, l AS customer_last_name, c AS customer_country, p AS customer_postal_code,
       lead(day) OVER (PARTITION BY customer_email ORDER BY day) IS NULL AS is_current
FROM versions"""

MORE_REFERENCE_SQL.update(
    {"incremental_file_load": INCREMENTAL_FILE_REPORT, "customer_history_scd2": CUSTOMER_HISTORY}
)
