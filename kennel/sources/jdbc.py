"""Parallel extracts of the sales feed from the two source databases over JDBC.

The typed table has a numeric ``id``, so its scan is split into id ranges; the
text table exposes every value as text, so its scan is split by predicates the
database evaluates (for example a hash of the id modulo the partition count).
Each split is one task reading its own slice; no slice passes through the
driver. Both return the landing shapes of ``kennel.sources.landing``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kennel.schemas import TEXT_LANDING_SCHEMA, TYPED_LANDING_SCHEMA


def _landing(df: DataFrame, schema) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    return df.selectExpr(
        *[f"CAST(`{present.get(f.name, f.name)}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields]
    )


def extract_typed_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Full scan of the typed sales table, split into id ranges.

    The id bounds come from one aggregate query the database answers itself.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) AS b", properties=properties
    ).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties={**properties, "fetchsize": str(fetch_size)},
    )
    return _landing(df, TYPED_LANDING_SCHEMA)


def hash_split_predicates(column: str, num_partitions: int, hash_function: str = "cityHash64") -> list[str]:
    """WHERE clauses splitting a table into num_partitions slices by a hash of a column."""
    return [f"{hash_function}({column}) % {num_partitions} = {i}" for i in range(num_partitions)]


def extract_text_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    predicates: Sequence[str],
    fetch_size: int = 10_000,
) -> DataFrame:
    """Full scan of the all-text sales table, one task per predicate; values stay text."""
    df = spark.read.jdbc(url, table, predicates=list(predicates), properties={**properties, "fetchsize": str(fetch_size)})
    return _landing(df, TEXT_LANDING_SCHEMA)
