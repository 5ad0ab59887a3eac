"""Readers for landed sales-feed files.

Landed feeds arrive either as Parquet landing tables (one row per landed CSV
row, tagged with source_file and loaded_at) or as the raw CSV files themselves.
Both paths produce the same two shapes: the typed feed (declared types, bound
by position) and the text feed (50 string columns, bound by header name).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.schemas import (
    FEED_COLUMNS,
    FEED_NAMES,
    LANDING_NAMES,
    TEXT_LANDING_SCHEMA,
    TYPED_LANDING_SCHEMA,
)


def table_path(source_dir: str, name: str) -> str:
    """Path of a landed table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def conform_landed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def read_feed_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed landing table: 50 typed feed columns, source_file, loaded_at."""
    return conform_landed(spark.read.parquet(table_path(source_dir, "feed_typed")), TYPED_LANDING_SCHEMA)


def read_feed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text landing table: 50 string feed columns, source_file, loaded_at."""
    return conform_landed(spark.read.parquet(table_path(source_dir, "feed_text")), TEXT_LANDING_SCHEMA)


def read_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The manifest of landed files."""
    return spark.read.parquet(table_path(source_dir, "feed_files")).select(
        "file_name", "source_system", "landed_at", "declared_rows", "byte_size", "checksum"
    )


def _relative(path_col, base_dir: str | None):
    """A file path relative to base_dir, ignoring a local-file scheme on either side."""
    if not base_dir:
        return path_col
    bare = F.regexp_replace(path_col, r"^file:(//)?", "")
    prefix = base_dir.rstrip("/") + "/"
    if prefix.startswith("file:"):
        prefix = prefix[len("file:") :].lstrip("/")
        prefix = "/" + prefix
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(path_col)


_CSV_OPTIONS = {"multiLine": "true", "escape": '"', "quote": '"', "sep": ","}


def read_typed_csv(
    spark: SparkSession,
    paths: Sequence[str],
    base_dir: str | None = None,
    date_format: str = "M/d/yyyy",
) -> DataFrame:
    """Load typed CSV files by column position, skipping each header.

    Quoted commas, doubled quotes and line breaks inside fields are kept
    (multi-line parsing, so each file is read by one task; parallelism comes
    from the number of files). A malformed value fails the load.
    """
    feed_schema = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])
    df = (
        spark.read.schema(feed_schema)
        .options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("nullValue", "\\N")  # an empty field is NULL, a quoted empty one an empty string
        .option("dateFormat", date_format)
        .option("mode", "FAILFAST")
        .csv(list(paths))
    )
    return df.select(
        *FEED_NAMES,
        _relative(F.col("_metadata.file_path"), base_dir).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_text_csv(spark: SparkSession, paths: Sequence[str], base_dir: str | None = None) -> DataFrame:
    """Load text CSV files binding columns by header name; every value stays text.

    Files may order their columns differently. Each file's header line is found
    with a distributed text scan, and each parsed row picks its values by the
    position of the column name in its own file's header; a file without one
    fails the load. Missing values stay empty strings, never NULL.
    """
    path_list = list(paths)
    name_set = F.array_sort(F.array(*[F.lit(n) for n in FEED_NAMES]))
    headers = (
        spark.read.text(path_list)
        .select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("_header"))
        # Nearly all lines fail this short test and are not split.
        .where(F.regexp_extract("_header", '^"?([a-z_]+)"?,', 1).isin(FEED_NAMES))
        .where(F.array_sort(F.split(F.regexp_replace("_header", r'\r$|"', ""), ",")) == name_set)
        .select("_file", F.split(F.regexp_replace("_header", r'\r$|"', ""), ",").alias("_names"))
        .dropDuplicates(["_file"])
        # Looked up once per file, not per row.
        .select("*", F.array(*[F.array_position("_names", F.lit(n)).cast("int") for n in FEED_NAMES]).alias("_places"))
    )
    positional = [f"_c{i}" for i in range(len(FEED_NAMES))]
    rows = (
        spark.read.schema(T.StructType([T.StructField(c, T.StringType(), True) for c in positional]))
        .options(**_CSV_OPTIONS)
        .option("header", "false")
        .option("emptyValue", "")
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path_list)
        .select(
            F.array(*positional).alias("_values"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        )
    )
    missing = F.raise_error(F.concat(F.lit("no header with the feed's columns in "), "_file")).cast("array<string>")
    # One short row per file; without the hint all rows would be shuffled to meet them.
    bound = (
        rows.join(F.broadcast(headers), "_file", "left")
        .withColumn("_names", F.coalesce("_names", missing))
        .where(F.col("_values") != F.col("_names"))
    )
    return bound.select(
        *[F.coalesce(F.element_at("_values", F.col("_places")[i]), F.lit("")).alias(n) for i, n in enumerate(FEED_NAMES)],
        _relative(F.col("_file"), base_dir).alias("source_file"),
        "loaded_at",
    ).select(*FEED_NAMES, *LANDING_NAMES)
