"""Reference SQL (DuckDB dialect) for jobs that follow sales, products and loads.

Written straight from the rules over the landed tables, like
``kennel.plans.reference_sql``, from which it takes staging and the warehouse.
"""

from __future__ import annotations

from kennel.plans.reference_sql import _BASE, _WAREHOUSE, RESENT_FILES, _with

SALES_WITH_NAMES = _with(*_WAREHOUSE) + """
SELECT f.sale_id, f.sale_date, f.quantity, f.total_price, c.customer_email, c.customer_country,
       p.product_name, p.product_category, p.product_brand, u.supplier_name, u.supplier_country,
       s.store_name, s.store_city, s.store_country, e.seller_email, o.store_name AS seller_store_name
FROM fact_sales f JOIN dim_customers c USING (customer_id) JOIN dim_products p USING (product_id)
JOIN dim_suppliers u ON u.supplier_id = p.supplier_id JOIN dim_stores s ON s.store_id = f.store_id
JOIN dim_sellers e ON e.seller_id = f.seller_id JOIN dim_stores o ON o.store_id = e.store_id"""

_NEW_MEMBERS = {
    "new_customers": "customer_email",
    "new_sellers": "seller_email",
    "new_products": "product_name",
    "new_stores": "store_name",
    "new_suppliers": "supplier_name",
    "new_pets": "(customer_email, customer_pet_name)",
}
LOAD_DAYS = (
    _with(*_BASE, "loads AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, * FROM staging)")
    + "SELECT load_date, count(*) AS sale_rows, CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS revenue, "
    + ", ".join(
        f"(SELECT count(*) FROM (SELECT min(load_date) AS d FROM loads GROUP BY {key}) WHERE d = l.load_date) AS {name}"
        for name, key in _NEW_MEMBERS.items()
    )
    + " FROM loads l GROUP BY load_date"
)

LAST_KNOWN_PRICES = _with(*_BASE) + """
SELECT source_file, id, product_name, sale_date, CAST(product_price AS DECIMAL(18,2)) AS product_price,
       (SELECT max(e.sale_date) FROM staging e WHERE e.product_name = s.product_name AND e.sale_date < s.sale_date) AS last_price_date,
       CAST((SELECT min_by(e.product_price, (-datediff('day', DATE '1970-01-01', e.sale_date), e.product_price)) FROM staging e
             WHERE e.product_name = s.product_name AND e.sale_date < s.sale_date) AS DECIMAL(18,2)) AS last_price
FROM staging s"""

PRODUCT_RECOMMENDATIONS = _with(*_WAREHOUSE) + """,
bought AS (SELECT DISTINCT customer_email, product_name FROM fact_sales JOIN dim_customers USING (customer_id)
           JOIN dim_products USING (product_id) WHERE quantity > 0),
buyers AS (SELECT product_name, count(*) AS n FROM bought GROUP BY 1),
alike AS (SELECT a.product_name AS a, b.product_name AS b, count(*) / sqrt(CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS s
          FROM bought a JOIN bought b USING (customer_email) JOIN buyers x ON x.product_name = a.product_name
          JOIN buyers y ON y.product_name = b.product_name WHERE a.product_name != b.product_name GROUP BY 1, 2),
scored AS (SELECT customer_email, alike.b AS product_name, round(sum(s), 9) AS score FROM bought JOIN alike ON a = product_name
           WHERE (customer_email, alike.b) NOT IN (SELECT (customer_email, product_name) FROM bought) GROUP BY 1, 2)
SELECT customer_email, CAST(row_number() OVER (PARTITION BY customer_email ORDER BY score DESC, product_name) AS INTEGER) AS rank_in_customer,
       product_name, score
FROM scored WHERE score > 0 QUALIFY rank_in_customer <= 10"""

_SALE = "sale_date, sale_total_price, source_file"
MONTHS_WITHOUT_RESENT_FILES = _with(*_BASE, f"resent AS ({RESENT_FILES})") + f""",
sales AS (SELECT 'typed' AS source_system, {_SALE} FROM feed_typed UNION ALL SELECT 'text', {_SALE} FROM text_converted WHERE _ok),
marked AS (SELECT *, (source_system, source_file) IN (SELECT (source_system, file_name) FROM resent) AS again FROM sales)
SELECT CAST(year(sale_date) AS INTEGER) AS cal_year, CAST(month(sale_date) AS INTEGER) AS cal_month,
       count(*) AS staged_rows, CAST(sum(sale_total_price) AS DECIMAL(18,2)) AS staged_revenue,
       count(*) FILTER (NOT again) AS corrected_rows,
       CAST(sum(sale_total_price) FILTER (NOT again) AS DECIMAL(18,2)) AS corrected_revenue
FROM marked GROUP BY 1, 2"""


REVENUE_CHANGE_DRIVERS = _with(*_WAREHOUSE) + """,
years AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS y FROM fact_sales),
sold AS (SELECT product_id, CAST(year(sale_date) AS INTEGER) AS y, sum(quantity) AS u, sum(total_price) AS r FROM fact_sales GROUP BY 1, 2),
spans AS (SELECT unnest(range((SELECT min(y) FROM years) + 1, (SELECT max(y) FROM years) + 1)) AS y),
compared AS (SELECT s.y, p.product_category, coalesce(a.u, 0) AS u, coalesce(b.u, 0) AS u0, coalesce(a.r, 0) AS r, coalesce(b.r, 0) AS r0
             FROM spans s CROSS JOIN dim_products p LEFT JOIN sold a ON a.product_id = p.product_id AND a.y = s.y
             LEFT JOIN sold b ON b.product_id = p.product_id AND b.y = s.y - 1 WHERE a.y IS NOT NULL OR b.y IS NOT NULL)
SELECT CAST(y AS INTEGER) AS cal_year, product_category, CAST(sum(r0) AS DECIMAL(18,2)) AS revenue_before, CAST(sum(r) AS DECIMAL(18,2)) AS revenue,
       sum(CASE WHEN u > 0 AND u0 > 0 THEN (u - u0) * (CAST(r0 AS DOUBLE) / u0) ELSE 0 END) AS volume_effect,
       sum(CASE WHEN u > 0 AND u0 > 0 THEN (CAST(r AS DOUBLE) / u - CAST(r0 AS DOUBLE) / u0) * u ELSE 0 END) AS price_effect,
       sum(CASE WHEN u > 0 AND u0 > 0 THEN 0 ELSE CAST(r - r0 AS DOUBLE) END) AS range_effect
FROM compared GROUP BY 1, 2"""
