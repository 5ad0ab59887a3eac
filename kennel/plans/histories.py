"""Jobs that follow products, customers and stores through time.

Sales are first summed up by day or month, so that the windows run over short
histories and a product or customer with very many sales is summed up in
parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.dates import month_start


def sales_with_last_known_price(staging: DataFrame) -> DataFrame:
    """Every staged sale with the price of its product on the last earlier day with a sale.

    The lowest price counts where that day had several. Both new columns are
    NULL on a product's first day.
    """
    daily = staging.groupBy("product_name", "sale_date").agg(F.min("product_price").alias("_price"))
    by_day = Window.partitionBy("product_name").orderBy("sale_date")
    before = daily.select(
        "product_name",
        "sale_date",
        F.lag("sale_date").over(by_day).alias("last_price_date"),
        F.lag("_price").over(by_day).cast(T.DecimalType(18, 2)).alias("last_price"),
    )
    sales = staging.select("source_file", "id", "product_name", "sale_date", F.col("product_price").cast(T.DecimalType(18, 2)).alias("product_price"))
    return sales.join(before, ["product_name", "sale_date"]).select(*sales.columns, "last_price_date", "last_price")


def returns_matched_to_purchases(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Returned units of each customer and product by the day they were bought, first in, first out.

    Purchased units stand in a line in order of date. Up to any day, as many are
    given back as were returned, but never more than had been bought by some
    earlier return day and returned since; so running sums place every return
    in the line, and its stretches are cut where a purchase or a return ends.
    Returned units without a purchase have purchase_date NULL.
    """
    group = ["customer_id", "product_id"]
    units = F.col("quantity").cast(T.LongType())
    days = (
        fact.groupBy(*group, "sale_date")
        .agg(F.sum(F.greatest(units, F.lit(0))).alias("bought"), F.sum(F.greatest(-units, F.lit(0))).alias("returned"))
        .withColumn("_any", F.sum("returned").over(Window.partitionBy(*group)))
        .where("_any > 0")
    )
    by_day = Window.partitionBy(*group).orderBy("sale_date")
    days = days.withColumns({"bought_end": F.sum("bought").over(by_day), "_returned": F.sum("returned").over(by_day)})
    short = F.least(F.lit(0), F.min(F.col("bought_end") - F.col("_returned")).over(by_day))
    days = days.withColumn("given_end", F.col("_returned") + short)
    days = days.withColumn("given", F.col("given_end") - F.lag("given_end", 1, 0).over(by_day))

    ends = [
        F.when(F.col("bought") > 0, F.struct(F.col("bought_end").alias("end"), F.col("sale_date").alias("purchase_date"), F.lit(None).cast("date").alias("return_date"))),
        F.when(F.col("given") > 0, F.struct(F.col("given_end").alias("end"), F.lit(None).cast("date").alias("purchase_date"), F.col("sale_date").alias("return_date"))),
    ]
    cuts = (
        days.select(*group, F.inline(F.array_compact(F.array(*ends))))
        .groupBy(*group, "end")
        .agg(F.max("purchase_date").alias("purchase_date"), F.max("return_date").alias("return_date"))
    )
    in_line = Window.partitionBy(*group).orderBy("end")
    onward = in_line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    matched = cuts.select(
        *group,
        F.first("return_date", ignorenulls=True).over(onward).alias("return_date"),
        F.first("purchase_date", ignorenulls=True).over(onward).alias("purchase_date"),
        (F.col("end") - F.lag("end", 1, 0).over(in_line)).alias("units"),
    ).where("return_date IS NOT NULL")
    unmatched = days.where("returned > given").select(
        *group, F.col("sale_date").alias("return_date"), F.lit(None).cast("date").alias("purchase_date"), (F.col("returned") - F.col("given")).alias("units")
    )
    return (
        matched.unionByName(unmatched)
        .join(products.select("product_id", "product_name"), "product_id")
        .join(customers.select("customer_id", "customer_email"), "customer_id")
        .select("customer_email", "product_name", "return_date", "purchase_date", "units")
    )


def level_breaks(series: Sequence[int]) -> list[int]:
    """Where to cut a series into stretches of steady level: the position of the first value after each cut.

    Minimises the squared distances from each stretch's mean plus a penalty per
    cut, 4 ln(n) times half the mean squared difference between neighbours. Of
    equal totals, the fewest and then the earliest cuts win. Distances are exact
    fractions, so that ties are real ones.
    """
    n = len(series)
    noise = sum((b - a) ** 2 for a, b in zip(series, series[1:]))
    if not noise:
        return []
    penalty = 4 * math.log(n) * noise / (2 * (n - 1))
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    best: list[tuple[Fraction, tuple[int, ...]]] = [(Fraction(0), ())]
    for end in range(1, n + 1):
        found = None
        for start in range(end):
            spread = squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)
            before, cuts = best[start]
            new = (before + spread, (*cuts, start) if start else cuts)
            if found is None or _less(new, found, penalty):
                found = new
        best.append(found)
    return list(best[n][1])


def _less(a: tuple[Fraction, tuple[int, ...]], b: tuple[Fraction, tuple[int, ...]], penalty: float) -> bool:
    if len(a[1]) == len(b[1]):
        return a < b
    return float(a[0]) + penalty * len(a[1]) < float(b[0]) + penalty * len(b[1])


def _store_breaks(months: pa.Table) -> pa.Table:
    months = months.sort_by("month")
    cents = [int(x * 100) for x in months["revenue"].to_pylist()]
    cuts = level_breaks(cents)
    edges = [0, *cuts, len(cents)]
    means = [sum(cents[a:b]) / (b - a) / 100 for a, b in zip(edges, edges[1:])]
    return pa.table(
        {
            "store_id": pa.array([months["store_id"][0].as_py()] * len(cuts), pa.int64()),
            "break_month": pa.array([months["month"][c].as_py() for c in cuts], pa.date32()),
            "revenue_before": pa.array(means[:-1], pa.float64()),
            "revenue_after": pa.array(means[1:], pa.float64()),
        }
    )


def store_revenue_breaks(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Months in which a store's monthly revenue moved to a lasting new level, with the levels before and after.

    A store's series runs from its first month with sales to the fact's last;
    months without sales count as zero. A task sees the months of one store.
    """
    monthly = fact.groupBy("store_id", month_start(F.col("sale_date")).alias("month")).agg(F.sum("total_price").alias("revenue"))
    last = fact.agg(F.max(month_start(F.col("sale_date")))).scalar()
    calendar = monthly.groupBy("store_id").agg(F.min("month").alias("first")).select(
        "store_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    series = calendar.join(monthly, ["store_id", "month"], "left").fillna({"revenue": 0})
    breaks = series.groupBy("store_id").applyInArrow(
        _store_breaks, "store_id bigint, break_month date, revenue_before double, revenue_after double"
    )
    return breaks.join(stores.select("store_id", "store_name"), "store_id").select(
        "store_name", "break_month", "revenue_before", "revenue_after"
    )


def purchase_sequences(fact: DataFrame, products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Orders of product categories that at least min_share of all buying customers follow over their days.

    follow_rate is the share of those who follow a sequence without its last
    category that go on to the last one. A customer's history is one category
    set per day.
    """
    days = (
        fact.where("quantity > 0")
        .join(products.select("product_id", "product_category"), "product_id")
        .groupBy("customer_id", "sale_date")
        .agg(F.array_sort(F.collect_set("product_category")).alias("categories"))
    )
    visits = F.array_sort(F.collect_list(F.struct("sale_date", "categories")))
    histories = days.groupBy("customer_id").agg(visits["categories"].alias("sequence"))
    buyers = histories.count()
    schema = "categories array<string>, customers bigint, follow_rate double"
    if not buyers:
        return fact.sparkSession.createDataFrame([], schema)
    # Slightly less than the share, as it is rounded up to whole customers; the exact rule follows.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=1_000, sequenceCol="sequence")
    found = (
        miner.findFrequentSequentialPatterns(histories.select("sequence"))
        .where(F.forall("sequence", lambda day: F.size(day) == 1))
        .select(F.flatten("sequence").alias("categories"), F.col("freq").alias("customers"))
    )
    shorter = found.select(F.col("categories").alias("_start"), F.col("customers").alias("_n"))
    start = F.slice("categories", F.lit(1), F.size("categories") - 1)
    return (
        found.where((F.size("categories") > 1) & (F.col("customers") >= F.lit(min_share) * buyers - 1e-6))
        .join(shorter, start == F.col("_start"))
        .select("categories", "customers", (F.col("customers") / F.col("_n")).alias("follow_rate"))
    )
