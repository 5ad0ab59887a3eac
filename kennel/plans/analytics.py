"""Analytics over the warehouse: customers, stores, products and time.

Every job aggregates the fact (or staging) to its grain before joining a
dimension or opening a window, so windows run over small per-group series
(days of one store, versions of one customer) rather than raw sale rows, and
a hot store or customer never sends its raw rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.dates import month_start, utc_date, utc_month_start
from kennel.functions.numbers import exact_ratio, money_sum
from kennel.operators.ranking import top_n_per_group


def customer_rfm(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency (distinct sale days, sale lines) and monetary value per customer."""
    daily = fact.groupBy("customer_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("total_price").alias("_money")
    )
    latest = fact.agg(F.max("sale_date")).scalar()
    per_customer = daily.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.sum("_lines").cast(T.LongType()).alias("sale_lines"),
        money_sum("_money").alias("monetary"),
    )
    return per_customer.join(customers.select("customer_id", "customer_email"), "customer_id").select(
        "customer_email",
        "last_sale_date",
        F.datediff(latest, F.col("last_sale_date")).cast(T.IntegerType()).alias("recency_days"),
        "purchase_days",
        "sale_lines",
        "monetary",
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many buy in each later month."""
    active = fact.select("customer_id", month_start(F.col("sale_date")).alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    offsets = active.join(cohorts, "customer_id").select(
        "cohort_month",
        (
            (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
        ).cast(T.IntegerType()).alias("month_offset"),
    )
    return (
        offsets.groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_customers",
            "active_customers",
            exact_ratio(F.col("active_customers"), F.col("cohort_customers")).alias("retention"),
        )
    )


def store_monthly_revenue_rank(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month; ties share a rank."""
    monthly = fact.groupBy(
        "store_id",
        F.year("sale_date").cast(T.IntegerType()).alias("cal_year"),
        F.month("sale_date").cast(T.IntegerType()).alias("cal_month"),
    ).agg(money_sum("total_price").alias("revenue"))
    w = Window.partitionBy("cal_year", "cal_month").orderBy(F.col("revenue").desc())
    return (
        monthly.join(stores.select("store_id", "store_name"), "store_id")
        .withColumn("store_rank", F.rank().over(w).cast(T.IntegerType()))
        .select("cal_year", "cal_month", "store_name", "revenue", "store_rank")
    )


def store_yoy_growth(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Yearly revenue per store against the store's previous calendar year."""
    yearly = fact.groupBy("store_id", F.year("sale_date").cast(T.IntegerType()).alias("cal_year")).agg(
        money_sum("total_price").alias("revenue")
    )
    previous = yearly.select(
        "store_id", (F.col("cal_year") + 1).alias("cal_year"), F.col("revenue").alias("prev_year_revenue")
    )
    prev = F.col("prev_year_revenue")
    change = F.try_divide((F.col("revenue") - prev).cast(T.DoubleType()), prev.cast(T.DoubleType())) * 100
    return (
        yearly.join(previous, ["store_id", "cal_year"], "left")
        .join(stores.select("store_id", "store_name"), "store_id")
        .select(
            "store_name",
            "cal_year",
            "revenue",
            "prev_year_revenue",
            F.when(prev != 0, change).alias("yoy_change_pct"),
        )
    )


def category_country_year_rollup(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by category, customer country and year, with subtotals and one grand total."""
    # The finest level has few rows, which both the subtotals and the total then add up.
    base = (
        fact.join(products.select("product_id", "product_category"), "product_id")
        .join(customers.select("customer_id", "customer_country"), "customer_id")
        .groupBy("product_category", "customer_country", F.year("sale_date").cast(T.IntegerType()).alias("cal_year"))
        .agg(F.sum("total_price").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    )
    levels = (
        base.rollup("product_category", "customer_country", "cal_year")
        .agg(money_sum("_rev").alias("revenue"), F.sum("_n").cast(T.LongType()).alias("order_count"),
             F.grouping_id().alias("_level"))
        .where(F.col("_level") != 7)
        .drop("_level")
    )
    total = base.agg(money_sum("_rev").alias("revenue"), F.sum("_n").cast(T.LongType()).alias("order_count")).select(
        F.lit(None).cast(T.StringType()).alias("product_category"),
        F.lit(None).cast(T.StringType()).alias("customer_country"),
        F.lit(None).cast(T.IntegerType()).alias("cal_year"),
        "revenue",
        F.coalesce("order_count", F.lit(0)).cast(T.LongType()).alias("order_count"),
    )
    return levels.unionByName(total)


def pet_type_category_mix(staging: DataFrame) -> DataFrame:
    """Units and revenue per (pet type, product category) and share of the pet type's revenue."""
    mix = staging.groupBy("customer_pet_type", "product_category").agg(
        F.sum("sale_quantity").cast(T.LongType()).alias("units"),
        money_sum("sale_total_price").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy("customer_pet_type"))
    return mix.withColumn("revenue_share", exact_ratio(F.col("revenue"), F.when(total != 0, total)))


def seller_top3_per_store(fact: DataFrame, sellers: DataFrame, stores: DataFrame) -> DataFrame:
    """The three sellers with the highest revenue in each store, by sales made there."""
    per_seller = (
        fact.groupBy("store_id", "seller_id")
        .agg(money_sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
        .join(sellers.select("seller_id", "seller_email"), "seller_id")
    )
    ranked = top_n_per_group(per_seller, ["store_id"], "revenue", "seller_email", 3, "seller_rank")
    return ranked.join(stores.select("store_id", "store_name"), "store_id").select(
        "store_name", "seller_rank", "seller_email", "revenue", "order_count"
    )


def product_price_history(staging: DataFrame) -> DataFrame:
    """Every distinct price of each product with its first and last sale date."""
    return staging.groupBy("product_name", F.col("product_price").cast(T.DecimalType(18, 2)).alias("product_price")).agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def customer_repeat_rate_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of buying customers per country who bought on two or more days."""
    days = (
        fact.select("customer_id", "sale_date")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    return (
        days.join(customers.select("customer_id", "customer_country"), "customer_id")
        .groupBy("customer_country")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_days") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate", exact_ratio(F.col("repeat_customers"), F.col("customers")))
    )


def rolling_28_day_store_revenue(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily revenue and trailing 28-day revenue for each store and day it sold."""
    daily = fact.groupBy("store_id", "sale_date").agg(F.sum("total_price").alias("_day"))
    day_number = F.unix_date(F.col("sale_date"))
    w = Window.partitionBy("store_id").orderBy(day_number).rangeBetween(-27, 0)
    return (
        daily.withColumn("revenue_28d", F.sum("_day").over(w).cast(T.DecimalType(18, 2)))
        .join(stores.select("store_id", "store_name"), "store_id")
        .select(
            "store_name",
            "sale_date",
            F.col("_day").cast(T.DecimalType(18, 2)).alias("day_revenue"),
            "revenue_28d",
        )
    )


def basket_products(fact: DataFrame) -> DataFrame:
    """Distinct products of each basket (one customer on one day)."""
    return fact.select("customer_id", "sale_date", "product_id").distinct()


def product_pairs(fact: DataFrame) -> DataFrame:
    """(product_a_id, product_b_id, baskets) for products bought together, a < b.

    Pairs are formed inside a basket, whose distinct products are bounded by
    the product catalogue; identical baskets are not merged, but each pair is
    counted with a partial aggregation before the shuffle.
    """
    items = basket_products(fact)
    a = items.select("customer_id", "sale_date", F.col("product_id").alias("a"))
    b = items.select("customer_id", "sale_date", F.col("product_id").alias("b"))
    return (
        a.join(b, ["customer_id", "sale_date"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


def basket_pairs(fact: DataFrame, products: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Product pairs sharing at least min_baskets baskets, with support over multi-product baskets."""
    multi = (
        basket_products(fact)
        .groupBy("customer_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("_k"))
        .where(F.col("_k") >= 2)
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    names = products.select("product_id", "product_name")
    pairs = (
        product_pairs(fact)
        .where(F.col("baskets") >= min_baskets)
        .join(names.withColumnRenamed("product_id", "a").withColumnRenamed("product_name", "name_a"), "a")
        .join(names.withColumnRenamed("product_id", "b").withColumnRenamed("product_name", "name_b"), "b")
    )
    # Surrogate order equals name order, but name the pair by binary name order explicitly.
    return pairs.select(
        F.least("name_a", "name_b").alias("product_a"),
        F.greatest("name_a", "name_b").alias("product_b"),
        "baskets",
        exact_ratio(F.col("baskets"), multi).alias("support"),
    )


def supplier_category_share(fact: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Revenue per (supplier, category) and its share of the supplier's revenue."""
    per_product = fact.groupBy("product_id").agg(F.sum("total_price").alias("_rev"))
    mix = (
        per_product.join(products.select("product_id", "supplier_id", "product_category"), "product_id")
        .groupBy("supplier_id", "product_category")
        .agg(money_sum("_rev").alias("revenue"))
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    )
    total = F.sum("revenue").over(Window.partitionBy("supplier_id"))
    return mix.select(
        "supplier_name", "product_category", "revenue", exact_ratio(F.col("revenue"), F.when(total != 0, total)).alias("share")
    )


def product_return_rate(staging: DataFrame) -> DataFrame:
    """Per product: sale lines, return lines, returned units and the return rate."""
    is_return = F.col("sale_quantity") < 0
    return staging.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_if(is_return).alias("return_rows"),
        F.coalesce(F.sum(F.when(is_return, -F.col("sale_quantity"))), F.lit(0)).cast(T.LongType()).alias("returned_units"),
    ).withColumn("return_rate", exact_ratio(F.col("return_rows"), F.col("sale_rows")))


def monthly_revenue_restatement(staging: DataFrame) -> DataFrame:
    """Revenue of each sale month as known after each later load month."""
    per_load = staging.groupBy(
        month_start(F.col("sale_date")).alias("sale_month"), utc_month_start(F.col("loaded_at")).alias("load_month")
    ).agg(F.sum("sale_total_price").alias("_rev"), F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("sale_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        "sale_month",
        "load_month",
        F.sum("_rev").over(w).cast(T.DecimalType(18, 2)).alias("revenue_as_of"),
        F.sum("_rows").over(w).cast(T.LongType()).alias("rows_as_of"),
    )


def revenue_change_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue change against the previous year, by its causes.

    Of a product sold in both years, the change in units at the old price is the
    volume effect, and the change in price on the new units the price effect. The
    whole change of any other product is the range effect. A product whose returns
    outweigh its sales in a year has no price then, and counts as not sold.
    """
    year = F.year("sale_date").cast("int")
    sold = fact.groupBy("product_id", year.alias("year")).agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    # Every year of a product is the current one of a row, and the one before of the next row.
    roles = F.explode(F.array(F.struct(F.col("year").alias("cal_year"), F.lit(True).alias("now")), F.struct((F.col("year") + 1).alias("cal_year"), F.lit(False).alias("now"))))
    of = lambda value, now: F.coalesce(F.sum(F.when(F.col("role.now") == now, F.col(value))), F.lit(0))
    compared = (
        sold.select("product_id", "units", "revenue", roles.alias("role"))
        .groupBy("product_id", F.col("role.cal_year").alias("cal_year"))
        .agg(of("units", True).alias("u"), of("units", False).alias("u0"), of("revenue", True).alias("r"), of("revenue", False).alias("r0"))
    )
    span = fact.agg(F.min(year).alias("first"), F.max(year).alias("last")).first()
    both = (F.col("u") > 0) & (F.col("u0") > 0)
    now, before = F.col("r").cast("double"), F.col("r0").cast("double")
    price, price_before = now / F.col("u"), before / F.col("u0")
    effect = lambda where, value, name: F.sum(F.when(where, value).otherwise(F.lit(0.0))).alias(name)
    return (
        compared.where((F.col("cal_year") > F.lit(span["first"])) & (F.col("cal_year") <= F.lit(span["last"])))
        .join(products.select("product_id", "product_category"), "product_id")
        .groupBy("cal_year", "product_category")
        .agg(
            money_sum("r0").alias("revenue_before"),
            money_sum("r").alias("revenue"),
            effect(both, (F.col("u") - F.col("u0")) * price_before, "volume_effect"),
            effect(both, (price - price_before) * F.col("u"), "price_effect"),
            effect(~both, (F.col("r") - F.col("r0")).cast("double"), "range_effect"),
        )
    )
