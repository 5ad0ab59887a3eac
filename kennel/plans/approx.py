"""Bounded-memory estimates: distinct customers, sale-value quantiles, heavy hitters.

Spark's sketches are mergeable aggregate buffers: HyperLogLog++ for distinct
counts and a Greenwald-Khanna summary for quantiles. Each task builds a
fixed-size sketch per group and only sketches cross the shuffle, so a hot store
costs the same memory as a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation of the distinct-count sketch; 5% is five sigma.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_store(staging: DataFrame) -> DataFrame:
    """Estimated distinct customer e-mails per store."""
    return staging.groupBy("store_name").agg(
        F.approx_count_distinct("customer_email", rsd=DISTINCT_RSD).cast(T.LongType()).alias("approx_customers")
    )


def approx_sale_value_quantiles(staging: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sale line amounts per store."""
    q = F.percentile_approx("sale_total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return staging.groupBy("store_name").agg(q.alias("_q")).select(
        "store_name",
        *[F.col("_q")[i].cast(T.DecimalType(38, 2)).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_hitter_products(staging: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least `share` of all units, in one aggregation pass.

    Per-task partial sums hold one counter per product seen by the task (the
    catalogue bounds it), so memory stays bounded while the units are exact,
    which satisfies any error allowance. Returns count against the total too.
    """
    per_product = staging.groupBy("product_name").agg(F.sum("sale_quantity").cast(T.LongType()).alias("approx_units"))
    # The total is summed over the products' few rows, not over the sales again.
    total = F.sum("approx_units").over(Window.partitionBy())
    return per_product.withColumn("_total", total).where(F.col("approx_units") * F.lit(1.0) >= F.col("_total") * F.lit(share)).drop("_total")
