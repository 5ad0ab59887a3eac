"""Data-quality checks over the landed feeds, staging and the warehouse.

All checks are aggregations. Where a check needs counts per (column, value)
the rows are unpivoted into (name, value) pairs and aggregated in two stages,
so partial aggregation on the map side collapses hot values before the
shuffle and no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.functions.dates import utc_date
from kennel.functions.numbers import exact_ratio, money_sum
from kennel.functions.text import fold_email
from kennel.schemas import FEED_COLUMNS, FEED_NAMES, LANDING_NAMES

# entity -> (natural key, attributes the dimension keeps one value of)
ENTITY_ATTRIBUTES: dict[str, tuple[str, tuple[str, ...]]] = {
    "supplier": (
        "supplier_name",
        (
            "supplier_contact",
            "supplier_email",
            "supplier_phone",
            "supplier_address",
            "supplier_city",
            "supplier_country",
        ),
    ),
    "store": (
        "store_name",
        ("store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"),
    ),
    "customer": (
        "customer_email",
        ("customer_first_name", "customer_last_name", "customer_age", "customer_country", "customer_postal_code"),
    ),
    "seller": ("seller_email", ("seller_first_name", "seller_last_name", "store_name")),
    "product": ("product_name", ("product_category", "product_brand", "product_price", "supplier_name")),
}


def natural_key_conflicts(staging: DataFrame) -> DataFrame:
    """(entity, key, attribute) whose non-NULL values over the key's rows are two or more."""
    cells = []
    keys = []
    for entity, (key, attrs) in ENTITY_ATTRIBUTES.items():
        keys.append(f"named_struct('entity', '{entity}', 'natural_key', CAST(`{key}` AS STRING))")
        for a in attrs:
            cells.append(
                f"named_struct('entity', '{entity}', 'natural_key', CAST(`{key}` AS STRING), "
                f"'attribute', '{a}', 'value', CAST(`{a}` AS STRING))"
            )
    values = (
        staging.selectExpr(f"explode(array({', '.join(cells)})) AS c")
        .select("c.entity", "c.natural_key", "c.attribute", "c.value")
        .where(F.col("value").isNotNull())
        .groupBy("entity", "natural_key", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("entity", "natural_key", "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("distinct_values") >= 2)
    )
    key_rows = (
        staging.selectExpr(f"explode(array({', '.join(keys)})) AS k")
        .select("k.entity", "k.natural_key")
        .groupBy("entity", "natural_key")
        .agg(F.count(F.lit(1)).alias("key_rows"))
    )
    return values.join(key_rows, ["entity", "natural_key"]).select(
        "entity", "natural_key", "attribute", "distinct_values", "key_rows"
    )


def exact_duplicate_rows(typed: DataFrame, text: DataFrame) -> DataFrame:
    """Groups of rows identical in all 52 landing columns, per landing table.

    A 128-bit hash of each row is counted first (a narrow, partially
    aggregated shuffle); only rows whose hash occurs twice or more are then
    grouped on their full contents, so whole rows cross the network only for
    candidate copies. The full grouping keeps the result exact under hash
    collisions.
    """

    def dupes(df: DataFrame, system: str) -> DataFrame:
        cols = [*FEED_NAMES, *LANDING_NAMES]
        hashed = df.withColumn("_h1", F.xxhash64(*cols)).withColumn("_h2", F.hash(*cols))
        candidates = hashed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
        return (
            hashed.join(candidates.select("_h1", "_h2"), ["_h1", "_h2"], "left_semi")
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(
                F.lit(system).alias("source_system"),
                "source_file",
                F.col("id").cast(T.StringType()).alias("id"),
                "copies",
            )
        )

    return dupes(typed, "typed").unionByName(dupes(text, "text"))


def _file_contents(df: DataFrame) -> DataFrame:
    """Per file: loaded_at, row count and an order-independent fingerprint of its rows."""
    row = F.struct(*[F.col(c) for c in FEED_NAMES])
    return (
        df.select(
            "source_file",
            "loaded_at",
            F.xxhash64(row).alias("_h1"),
            F.hash(row).cast(T.LongType()).alias("_h2"),
        )
        .groupBy("source_file")
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            F.count(F.lit(1)).alias("row_count"),
            # Sums of two independent row hashes identify the multiset of rows.
            F.sum(F.col("_h1").cast(T.DecimalType(38, 0))).alias("_s1"),
            F.sum(F.col("_h2").cast(T.DecimalType(38, 0))).alias("_s2"),
        )
    )


def _resends(df: DataFrame, system: str) -> DataFrame:
    files = _file_contents(df)
    w = F.struct("loaded_at", "source_file")
    originals = files.groupBy("row_count", "_s1", "_s2").agg(F.min(w).alias("_orig"))
    candidates = (
        files.join(originals, ["row_count", "_s1", "_s2"])
        .where(F.col("source_file") != F.col("_orig.source_file"))
        .select(
            F.col("source_file").alias("file_name"),
            F.col("_orig.source_file").alias("original_file"),
            "row_count",
            F.col("loaded_at").alias("_resent_at"),
            F.col("_orig.loaded_at").alias("_original_at"),
        )
    )
    # Confirm each candidate exactly: the two files' row multisets must match.
    involved = candidates.select(F.explode(F.array("file_name", "original_file")).alias("source_file")).distinct()
    counted = df.join(involved, "source_file", "left_semi").groupBy("source_file", *FEED_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    resent_rows = counted.withColumnRenamed("source_file", "file_name").join(
        candidates.select("file_name", "original_file"), "file_name"
    )
    original_rows = counted.withColumnRenamed("source_file", "original_file").withColumnRenamed("_n", "_m")
    a = resent_rows.alias("a")
    b = original_rows.alias("b")
    # NULL-safe equality on every feed column: NULL postal codes match NULL.
    same = [F.col("a.original_file") == F.col("b.original_file")] + [
        F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FEED_NAMES
    ]
    matched = (
        a.join(b, same, "left")
        .select(F.col("a.file_name").alias("file_name"), F.col("a._n").alias("_n"), F.col("b._m").alias("_m"))
        .groupBy("file_name")
        .agg(F.count_if(F.col("_m").isNull() | (F.col("_m") != F.col("_n"))).alias("_bad"))
        .where(F.col("_bad") == 0)
        .select("file_name")
    )
    hours = F.floor((F.unix_micros("_resent_at") - F.unix_micros("_original_at")) / F.lit(3_600_000_000))
    return candidates.join(matched, "file_name").select(
        "file_name",
        "original_file",
        F.lit(system).alias("source_system"),
        "row_count",
        hours.cast(T.LongType()).alias("delay_hours"),
    )


def resent_file_detection(typed: DataFrame, text: DataFrame) -> DataFrame:
    """Files whose rows repeat an earlier file of the same table exactly."""
    return _resends(typed, "typed").unionByName(_resends(text, "text"))


def monthly_correction(staging: DataFrame, corrected: DataFrame) -> DataFrame:
    """Per calendar month of staging: its rows and revenue, and those of the corrected staging."""

    def months(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.year("sale_date").alias("cal_year"), F.month("sale_date").alias("cal_month")).agg(
            F.count(F.lit(1)).alias(f"{name}_rows"), money_sum("sale_total_price").alias(f"{name}_revenue")
        )

    return months(staging, "staged").join(months(corrected, "corrected"), ["cal_year", "cal_month"])


def late_sales_by_month(staging: DataFrame) -> DataFrame:
    """Per sale month: rows, rows loaded more than 30 days after the sale, their revenue."""
    late = F.datediff(utc_date(F.col("loaded_at")), F.col("sale_date")) > 30
    return (
        staging.groupBy(
            F.year("sale_date").cast(T.IntegerType()).alias("cal_year"),
            F.month("sale_date").cast(T.IntegerType()).alias("cal_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(late).alias("late_rows"),
            F.coalesce(F.sum(F.when(late, F.col("sale_total_price"))), F.lit(0)).cast(T.DecimalType(18, 2)).alias(
                "late_revenue"
            ),
        )
        .withColumn("late_share", exact_ratio(F.col("late_rows"), F.col("staged_rows")))
    )


def feed_column_profile(typed: DataFrame, text: DataFrame) -> DataFrame:
    """Missing values, distinct values and longest text per feed column of both feeds."""
    typed_types = dict(FEED_COLUMNS)

    def profile(df: DataFrame, system: str) -> DataFrame:
        cells = []
        for c in FEED_NAMES:
            is_string = system == "text" or isinstance(typed_types[c], T.StringType)
            missing = (
                f"regexp_replace(`{c}`, '^\\\\s+|\\\\s+$', '') = ''" if system == "text" else f"`{c}` IS NULL"
            )
            cells.append(
                f"named_struct('column_name', '{c}', 'value', CAST(`{c}` AS STRING), "
                f"'missing', coalesce({missing}, true), 'is_string', {str(is_string).lower()})"
            )
        per_value = (
            df.selectExpr(f"explode(array({', '.join(cells)})) AS c")
            .select("c.column_name", "c.value", "c.missing", "c.is_string")
            .groupBy("column_name", "value", "missing", "is_string")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        present = ~F.col("missing")
        return per_value.groupBy("column_name").agg(
            F.sum("_n").cast(T.LongType()).alias("rows"),
            F.sum(F.when(F.col("missing"), F.col("_n")).otherwise(0)).cast(T.LongType()).alias("missing"),
            F.count_if(present).alias("distinct_values"),
            F.max(F.when(present & F.col("is_string"), F.length("value"))).cast(T.IntegerType()).alias("max_length"),
        ).select(F.lit(system).alias("source_system"), "column_name", "rows", "missing", "distinct_values", "max_length")

    return profile(typed, "typed").unionByName(profile(text, "text"))


def email_case_collisions(staging: DataFrame) -> DataFrame:
    """Folded e-mails with two or more distinct raw spellings."""
    return (
        staging.groupBy(fold_email(F.col("customer_email")).alias("folded_email"), "customer_email")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("folded_email")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast(T.LongType()).alias("rows"))
        .where(F.col("variants") >= 2)
    )


_FOREIGN_KEYS = [
    ("fact_sales", "customer_id", "dim_customers"),
    ("fact_sales", "seller_id", "dim_sellers"),
    ("fact_sales", "product_id", "dim_products"),
    ("fact_sales", "store_id", "dim_stores"),
    ("dim_sellers", "store_id", "dim_stores"),
    ("dim_products", "supplier_id", "dim_suppliers"),
    ("dim_pets", "customer_id", "dim_customers"),
]
_KEYS = [
    ("dim_suppliers", "supplier_id"),
    ("dim_stores", "store_id"),
    ("dim_customers", "customer_id"),
    ("dim_sellers", "seller_id"),
    ("dim_products", "product_id"),
    ("dim_pets", "pet_id"),
    ("fact_sales", "sale_id"),
]


def referential_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan foreign keys and gaps or NULLs in surrogate keys; zero everywhere when sound."""
    parts = []
    for child, col, parent in _FOREIGN_KEYS:
        keys = tables[child].groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        orphans = keys.join(tables[parent].select(col), col, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        parts.append(orphans.select(F.lit(f"orphan:{child}.{col}").alias("check_name"), "violations"))
    for table, key in _KEYS:
        df = tables[table]
        n = df.agg(F.count(F.lit(1))).scalar()
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_key.agg(
            F.count_if(F.col(key).between(F.lit(1), n)).alias("_in_range"),
            F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("_nulls"),
        )
        parts.append(stats.select(
            F.lit(f"key:{table}.{key}").alias("check_name"),
            (F.lit(n) - F.col("_in_range") + F.coalesce(F.col("_nulls"), F.lit(0))).cast(T.LongType()).alias("violations"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_reconciliation(staging: DataFrame, fact: DataFrame, sections: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Total revenue of staging, the fact and each revenue-splitting section, against the fact."""
    parts = [
        staging.agg(money_sum(F.round("sale_total_price", 2)).alias("revenue")).select(
            F.lit("staging").alias("source"), "revenue"
        ),
        fact.agg(money_sum("total_price").alias("revenue")).select(F.lit("fact_sales").alias("source"), "revenue"),
    ]
    for name, (df, col) in sections.items():
        parts.append(df.agg(money_sum(col).alias("revenue")).select(F.lit(name).alias("source"), "revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    fact_total = fact.agg(money_sum("total_price")).scalar()
    return out.select(
        "source", "revenue", F.coalesce(F.col("revenue") == fact_total, F.col("revenue").isNull() & fact_total.isNull()).alias("matches_fact")
    )
