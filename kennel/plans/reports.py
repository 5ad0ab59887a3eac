"""The nineteen report sections.

Fact-based sections aggregate the fact by surrogate key first and join the
dimension afterwards, on one row per member: the dimension keys are unique,
so the result equals join-then-aggregate while the join sees far fewer rows.
Staging-based sections share one per-product aggregate.

Money means are exact: sums are kept in cents and the quotient rounded once,
half away from zero. Rating means are exact sums of hundredths over counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.numbers import exact_ratio, guarded_corr, mean_money, money_sum
from kennel.operators.ranking import top_n
from kennel.plans.warehouse import PRODUCTS, survivors

# ---------------------------------------------------------------- fact grains


def line_count(fact: DataFrame) -> Column:
    """Aggregate: sale lines of the fact, or of totals it was summed up to by ``fact_totals``."""
    return F.sum("sale_lines") if "sale_lines" in fact.columns else F.count(F.lit(1))


def fact_totals(fact: DataFrame, key: str) -> DataFrame:
    """The fact summed up per key. Sections that group by this key give the same from these totals."""
    return fact.groupBy(key).agg(
        F.sum("quantity").alias("quantity"), F.sum("total_price").alias("total_price"), line_count(fact).alias("sale_lines")
    )


def sales_by(fact: DataFrame, key: str) -> DataFrame:
    """Per surrogate key: units, revenue, sale lines."""
    return fact.groupBy(key).agg(
        F.sum("quantity").cast(T.LongType()).alias("total_quantity"),
        money_sum("total_price").alias("revenue"),
        line_count(fact).alias("order_count"),
    )


def _with_check(df: DataFrame, revenue: str, count: str, out: str) -> DataFrame:
    return df.withColumn(out, mean_money(F.col(revenue), F.col(count)))


# ---------------------------------------------------------------- products


def product_top10_units(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Ten products with the largest summed quantity (returns subtract), ties by name; rank 1..10."""
    per_product = sales_by(fact, "product_id").join(
        products.select("product_id", "product_name", "product_category"), "product_id"
    )
    ranked = top_n(per_product, "total_quantity", "product_name", 10)
    return ranked.select("rank_in_section", "product_name", "product_category", "total_quantity", "revenue")


def product_category_revenue(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per category of the product dimension (not the category on the sale row)."""
    return (
        sales_by(fact, "product_id")
        .join(products.select("product_id", "product_category"), "product_id")
        .groupBy("product_category")
        .agg(
            F.sum("total_quantity").cast(T.LongType()).alias("total_quantity"),
            money_sum("revenue").alias("revenue"),
        )
    )


def product_sums(staging: DataFrame) -> DataFrame:
    """Per product name of staging: rating in hundredths, ratings, reviews and units, summed over its rows."""
    return staging.groupBy("product_name").agg(
        F.sum((F.col("product_rating") * 100).cast(T.LongType())).alias("rating_hundredths"),
        F.count("product_rating").alias("rating_count"),
        F.sum("product_reviews").cast(T.LongType()).alias("total_reviews"),
        F.sum("sale_quantity").cast(T.LongType()).alias("total_units_sold"),
    )


def product_stats(sums: DataFrame, products: DataFrame) -> DataFrame:
    """The sums of ``product_sums`` with each product's category and exact mean rating."""
    rating = F.try_divide(F.col("rating_hundredths").cast(T.DoubleType()), (F.col("rating_count") * 100).cast(T.DoubleType()))
    return sums.join(products.select("product_name", "product_category"), "product_name").withColumn("avg_rating", rating)


def _stats(staging: DataFrame, stats: DataFrame | None) -> DataFrame:
    """The per-product aggregate, computed from staging alone unless the caller already has it."""
    return stats if stats is not None else product_stats(product_sums(staging), survivors(staging, PRODUCTS))


def product_rating_reviews(staging: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per product name: surviving category, exact mean rating, reviews summed over sale rows."""
    return _stats(staging, stats).select(
        "product_name",
        "product_category",
        F.col("avg_rating").alias("avg_product_rating"),
        "total_reviews",
    )


# ---------------------------------------------------------------- customers


def customer_avg_check(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer: names, country, revenue, sale lines and the exact average check."""
    per_customer = sales_by(fact, "customer_id").join(
        customers.select(
            "customer_id", "customer_email", "customer_first_name", "customer_last_name", "customer_country"
        ),
        "customer_id",
    )
    return _with_check(per_customer, "revenue", "order_count", "avg_check").select(
        "customer_email",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
        F.col("revenue").alias("total_revenue"),
        "order_count",
        "avg_check",
    )


def customer_top10_spend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Ten customers with the largest revenue, ties by e-mail; rank 1..10."""
    ranked = top_n(customer_avg_check(fact, customers), "total_revenue", "customer_email", 10)
    return ranked.select(
        "rank_in_section",
        "customer_email",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
        "total_revenue",
        "order_count",
        "avg_check",
    )


def customer_country_share(customers: DataFrame) -> DataFrame:
    """Customers per country and the fraction of all customers (0..1).

    The total is a scalar subquery over the dimension, so the division runs
    in parallel on the per-country rows with no single-partition window.
    """
    per_country = customers.groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("country_customer_count")
    )
    total = customers.agg(F.count(F.lit(1))).scalar()
    return per_country.select(
        "customer_country",
        "country_customer_count",
        exact_ratio(F.col("country_customer_count"), total).alias("country_share_pct"),
    )


# ---------------------------------------------------------------- time


def time_monthly_trend(fact: DataFrame) -> DataFrame:
    """Revenue, sale lines and exact average sale value per calendar month with sales."""
    monthly = fact.groupBy(
        F.year("sale_date").alias("cal_year"), F.month("sale_date").alias("cal_month")
    ).agg(money_sum("total_price").alias("revenue"), line_count(fact).alias("order_count"))
    return _with_check(monthly, "revenue", "order_count", "avg_order_value")


def time_yearly_trend(fact: DataFrame) -> DataFrame:
    """Revenue, sale lines and exact average sale value per calendar year with sales."""
    yearly = fact.groupBy(F.year("sale_date").alias("cal_year")).agg(
        money_sum("total_price").alias("revenue"), line_count(fact).alias("order_count")
    )
    return _with_check(yearly, "revenue", "order_count", "avg_order_value")


def time_first_last_year(fact: DataFrame) -> DataFrame:
    """One row comparing the first and last calendar years; NULLs for an empty fact."""
    yearly = time_yearly_trend(fact)
    row = yearly.agg(
        F.min("cal_year").alias("compare_year_low"),
        F.max("cal_year").alias("compare_year_high"),
        F.min_by("revenue", "cal_year").alias("revenue_year_low"),
        F.max_by("revenue", "cal_year").alias("revenue_year_high"),
    )
    low = F.col("revenue_year_low")
    high = F.col("revenue_year_high")
    change = F.try_divide((high - low).cast(T.DoubleType()), low.cast(T.DoubleType())) * 100
    return row.select(
        F.col("compare_year_low").cast(T.IntegerType()),
        F.col("compare_year_high").cast(T.IntegerType()),
        low.cast(T.DecimalType(18, 2)).alias("revenue_year_low"),
        high.cast(T.DecimalType(18, 2)).alias("revenue_year_high"),
        F.when(low != 0, change).alias("revenue_change_pct"),
    )


# ---------------------------------------------------------------- stores


def store_avg_check(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store (the sale's store): city, country, revenue, sale lines, exact average check."""
    per_store = sales_by(fact, "store_id").join(
        stores.select("store_id", "store_name", "store_city", "store_country"), "store_id"
    )
    return _with_check(per_store, "revenue", "order_count", "avg_check").select(
        "store_name", "store_city", "store_country", "revenue", "order_count", "avg_check"
    )


def store_top5_revenue(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Five stores with the largest revenue, ties by store name; rank 1..5."""
    ranked = top_n(store_avg_check(fact, stores), "revenue", "store_name", 5)
    return ranked.select(
        "rank_in_section", "store_name", "store_city", "store_country", "revenue", "order_count", "avg_check"
    )


def store_geo_sales(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, sale lines and average check per surviving (city, country) of the store dimension."""
    geo = (
        sales_by(fact, "store_id")
        .join(stores.select("store_id", "store_city", "store_country"), "store_id")
        .groupBy(F.col("store_city").alias("geo_city"), F.col("store_country").alias("geo_country"))
        .agg(money_sum("revenue").alias("revenue"), F.sum("order_count").cast(T.LongType()).alias("order_count"))
    )
    return _with_check(geo, "revenue", "order_count", "avg_check")


# ---------------------------------------------------------------- suppliers


def supplier_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier id: revenue, sale lines and the catalogue price summed over sale lines."""
    return (
        sales_by(fact, "product_id")
        .join(products.select("product_id", "supplier_id", "product_price"), "product_id")
        .groupBy("supplier_id")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("order_count").cast(T.LongType()).alias("order_count"),
            F.sum(F.col("product_price") * F.col("order_count")).alias("price_x_lines"),
        )
    )


def supplier_top5_revenue(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Five suppliers by revenue through each product's surviving supplier; mean price over sale lines."""
    per_supplier = supplier_sales(fact, products).join(
        suppliers.select("supplier_id", "supplier_name", "supplier_country"), "supplier_id"
    )
    per_supplier = per_supplier.withColumn(
        "avg_product_price", mean_money(F.col("price_x_lines"), F.col("order_count"))
    )
    ranked = top_n(per_supplier, "revenue", "supplier_name", 5)
    return ranked.select("rank_in_section", "supplier_name", "supplier_country", "revenue", "avg_product_price")


def supplier_catalog_price(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Mean catalogue price per supplier, each product counted once."""
    per_supplier = products.groupBy("supplier_id").agg(
        F.sum("product_price").alias("price_sum"), F.count(F.lit(1)).alias("product_count")
    )
    return per_supplier.join(
        suppliers.select("supplier_id", "supplier_name", "supplier_country"), "supplier_id"
    ).select(
        "supplier_name",
        "supplier_country",
        mean_money(F.col("price_sum"), F.col("product_count")).alias("avg_product_price"),
    )


def supplier_country_mix(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Revenue per supplier country and its percentage of the grand total (a scalar subquery)."""
    per_country = (
        supplier_sales(fact, products)
        .join(suppliers.select("supplier_id", "supplier_country"), "supplier_id")
        .groupBy("supplier_country")
        .agg(money_sum("revenue").alias("revenue"))
    )
    grand_total = fact.agg(F.sum("total_price")).scalar()
    return per_country.select(
        "supplier_country",
        "revenue",
        (exact_ratio(F.col("revenue"), F.when(grand_total != 0, grand_total)) * 100).alias(
            "revenue_share_in_country_pct"
        ),
    )


# ---------------------------------------------------------------- quality


def quality_rating_extremes(staging: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Every product whose exact mean rating equals the highest or the lowest.

    The extremes come from scalar subqueries over the per-product aggregate, so
    no cross join is planned; equal means are equal doubles because every mean
    is computed by the same exact formula.
    """
    stats = _stats(staging, stats)
    hi = stats.agg(F.max("avg_rating")).scalar()
    lo = stats.agg(F.min("avg_rating")).scalar()
    kind = F.when(F.col("avg_rating") == hi, F.lit("highest_avg_rating")).when(
        F.col("avg_rating") == lo, F.lit("lowest_avg_rating")
    )
    return (
        stats.select("product_name", "product_category", "avg_rating", kind.alias("extreme_kind"))
        .where(F.col("extreme_kind").isNotNull())
    )


def quality_rating_volume_corr(staging: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Exactly one row: correlation across products of mean rating and units."""
    return _stats(staging, stats).agg(
        guarded_corr(F.col("avg_rating"), F.col("total_units_sold")).alias("corr_rating_vs_units")
    )


def quality_top10_reviews(staging: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Ten products with the most reviews summed over sale rows, ties by name; rank 1..10."""
    ranked = top_n(_stats(staging, stats), "total_reviews", "product_name", 10)
    return ranked.select("rank_in_section", "product_name", "product_category", "total_reviews")


# Mean ratings compared in units of 1e-12, rounded half up from the exact quotient.
_RATING_SCALE = 10**12


def _scaled_rating() -> F.Column:
    """Exact mean rating x 1e12, rounded half up, as a whole decimal."""
    num = F.col("rating_hundredths").cast(T.DecimalType(38, 0)) * F.lit(2 * _RATING_SCALE) + (
        F.col("rating_count") * 100
    )
    den = (F.col("rating_count") * 200).cast(T.DecimalType(38, 0))
    return ((num - F.pmod(num, den)) / den).cast(T.DecimalType(38, 0))


def quality_quadrants(staging: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Rating-versus-volume quadrant of every product against the means over products.

    "x >= mean" is tested as "x * n >= sum(x)" on whole numbers, which is exact;
    comparing with a floating-point mean would misplace products whose values
    all equal the mean. Mean ratings are scaled and rounded first, each by half a
    unit at most, so a difference of up to one unit per product counts as equal.
    """
    stats = _stats(staging, stats).withColumn("_rating_scaled", _scaled_rating())
    totals = stats.agg(
        F.sum("_rating_scaled").alias("_rating_sum"),
        F.sum("total_units_sold").alias("_units_sum"),
        F.count(F.lit(1)).alias("_products"),
    )
    rating_sum = totals.select("_rating_sum").scalar()
    units_sum = totals.select("_units_sum").scalar()
    products = totals.select("_products").scalar()
    high_rating = (F.col("_rating_scaled") + 1) * products >= rating_sum
    high_volume = F.col("total_units_sold").cast(T.DecimalType(38, 0)) * products >= units_sum
    bucket = (
        F.when(high_rating & high_volume, "high_rating_high_volume")
        .when(high_rating, "high_rating_low_volume")
        .when(high_volume, "low_rating_high_volume")
        .otherwise("low_rating_low_volume")
    )
    return stats.select(
        "product_name",
        F.lit(None).cast(T.StringType()).alias("product_category"),
        "avg_rating",
        "total_units_sold",
        bucket.alias("rating_popularity_bucket"),
    )
