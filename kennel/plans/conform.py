"""Conform the two landed feeds into one staging snapshot.

The typed feed is validated (required columns non-NULL) and widened to the
staging types. The text feed is converted strictly: whole numbers and amounts
are parsed as plain decimals and rounded half away from zero, dates as
month/day/four-digit year, and three optional text columns are stripped with
blanks turned into NULL. A row holding any value that does not convert is
quarantined with the failing columns and raw values instead of being staged.

Everything is one narrow projection per row, so it runs inside whole-stage code
generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.schemas import (
    AMOUNT_COLUMNS,
    CONVERTED_COLUMNS,
    DATE_COLUMNS,
    FEED_NAMES,
    LANDING_NAMES,
    NULLABLE_COLUMNS,
    STAGING_FIELDS,
    STAGING_NAMES,
    TEXT_LANDING_SCHEMA,
    WHOLE_NUMBER_COLUMNS,
)

REJECTED = "rejected_columns"


class FeedValidationError(ValueError):
    """A landed feed breaks a rule that must hold before anything is written."""


def required_column_null_counts(typed: DataFrame) -> DataFrame:
    """NULL count per feed column of the typed feed, in one aggregation pass.

    Columns: column_name, null_count, required (false only for the three
    optional text columns).
    """
    counts = typed.selectExpr(*[f"count_if(`{c}` IS NULL) AS `{c}`" for c in FEED_NAMES])
    stacked = counts.unpivot([], FEED_NAMES, "column_name", "null_count")
    optional = ", ".join(f"'{c}'" for c in NULLABLE_COLUMNS)
    return stacked.selectExpr(
        "column_name",
        "CAST(null_count AS BIGINT) AS null_count",
        f"column_name NOT IN ({optional}) AS required",
    )


def validate_typed(typed: DataFrame) -> None:
    """Fail when any required column of the typed feed holds a NULL."""
    bad = (
        required_column_null_counts(typed)
        .where(F.col("required") & (F.col("null_count") > 0))
        .collect()
    )
    if bad:
        detail = ", ".join(f"{r.column_name}={r.null_count}" for r in bad)
        raise FeedValidationError(f"typed feed has NULL in required columns: {detail}")


def typed_to_staging(typed: DataFrame) -> DataFrame:
    """Widen typed feed rows to the staging types; values are unchanged."""
    return typed.selectExpr(*[f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`" for n, t in STAGING_FIELDS])


# White space stripped from both ends (space, tab, line breaks, form feed, vertical tab);
# a plain decimal number; month/day/four-digit year.
_WHITE_SPACE_SQL = r"' \u0009\u000A\u000B\u000C\u000D'"
_NUMBER_SQL = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"
_MDY_SQL = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'"


def _parse_sql(name: str) -> str:
    s = f"`_s_{name}`"
    if name in WHOLE_NUMBER_COLUMNS:
        return f"try_cast({s} AS DECIMAL(38,0))"
    if name in AMOUNT_COLUMNS:
        return f"try_cast({s} AS DECIMAL(38,2))"
    return f"try_to_date({s}, 'M/d/yyyy')"


def _ok_sql(name: str) -> str:
    pattern = _MDY_SQL if name in DATE_COLUMNS else _NUMBER_SQL
    return f"coalesce(`_s_{name}` RLIKE {pattern} AND `_v_{name}` IS NOT NULL, false)"


def _parsed(text: DataFrame) -> DataFrame:
    """Raw columns plus, per converted column, its stripped text and parsed value."""
    stripped = text.selectExpr(
        "*", *[f"btrim(`{c}`, {_WHITE_SPACE_SQL}) AS `_s_{c}`" for c in CONVERTED_COLUMNS]
    )
    return stripped.selectExpr("*", *[f"{_parse_sql(c)} AS `_v_{c}`" for c in CONVERTED_COLUMNS])


def _rejected_sql() -> str:
    cells = ", ".join(
        f"CASE WHEN NOT {_ok_sql(c)} THEN named_struct('column_name', '{c}', 'raw_value', `{c}`) END"
        for c in FEED_NAMES
        if c in CONVERTED_COLUMNS
    )
    return f"filter(array({cells}), x -> x IS NOT NULL) AS {REJECTED}"


def _value_sql(name: str) -> str:
    if name in CONVERTED_COLUMNS:
        return f"CASE WHEN {_ok_sql(name)} THEN `_v_{name}` END AS `{name}`"
    if name in NULLABLE_COLUMNS:
        return f"nullif(btrim(`{name}`, {_WHITE_SPACE_SQL}), '') AS `{name}`"
    return f"`{name}`"


def convert_text(text: DataFrame) -> DataFrame:
    """Convert every text row; failing cells are listed in rejected_columns.

    Output: the staging columns (converted values, NULL where a cell failed),
    plus rejected_columns, an array of (column_name, raw_value) structs that is
    empty for a row that converted completely. Built from SQL expression text,
    so the 50-column projection is planned in one call.
    """
    return _parsed(text).selectExpr(
        *[_value_sql(n) for n in FEED_NAMES], *[f"`{n}`" for n in LANDING_NAMES], _rejected_sql()
    )


def conform_text_feed(text: DataFrame) -> DataFrame:
    """Text rows whose conversions all succeed, in staging form."""
    return (
        convert_text(text)
        .where(F.size(REJECTED) == 0)
        .selectExpr(*[f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`" for n, t in STAGING_FIELDS])
    )


def quarantine_text_feed(text: DataFrame) -> DataFrame:
    """Raw text rows that failed conversion, with the failing columns and raw values."""
    return (
        _parsed(text)
        .selectExpr(*[f"`{f.name}`" for f in TEXT_LANDING_SCHEMA.fields], _rejected_sql())
        .where(F.size(REJECTED) > 0)
    )


def text_conversion_errors(text: DataFrame) -> DataFrame:
    """Failing cells per (source_file, column_name, raw_value), counting rows.

    A row failing in two columns counts once under each column. The counts are
    pre-aggregated per task before the shuffle, so a hot file or value costs no
    more than a cold one.
    """
    return (
        quarantine_text_feed(text)
        .select("source_file", F.explode(REJECTED).alias("cell"))
        .groupBy("source_file", F.col("cell.column_name").alias("column_name"), F.col("cell.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("bad_rows"))
    )


def stage_conformed_feed(typed: DataFrame, text: DataFrame) -> DataFrame:
    """All typed rows plus all converted text rows, with no deduplication."""
    return typed_to_staging(typed).unionByName(conform_text_feed(text)).select(*STAGING_NAMES)


#: Column of ``convert_feeds`` that tells quarantined rows from staged ones.
IS_REJECTED = "is_rejected"


def convert_feeds(typed: DataFrame, text: DataFrame) -> DataFrame:
    """Both feeds in staging form in one pass, rows for the quarantine included.

    is_rejected marks text rows with a value that does not convert; only these
    carry their raw row and their failing cells. Stored, this one table serves
    both staging and the quarantine, so no text is converted twice.
    """
    raw = ", ".join(f"`{f.name}`" for f in TEXT_LANDING_SCHEMA.fields)
    columns = [*STAGING_NAMES, "source_system", IS_REJECTED, REJECTED, "raw"]
    staged = [f"CAST({_value_sql(n).rsplit(' AS ', 1)[0] if n in FEED_NAMES else f'`{n}`'} AS {t.simpleString()}) AS `{n}`" for n, t in STAGING_FIELDS]
    converted = _parsed(text).selectExpr(*staged, _rejected_sql(), f"struct({raw}) AS raw")
    converted = converted.withColumn(IS_REJECTED, F.size(REJECTED) > 0)
    converted = converted.withColumns({c: F.when(F.col(IS_REJECTED), F.col(c)) for c in (REJECTED, "raw")})
    plain = typed_to_staging(typed).withColumns({IS_REJECTED: F.lit(False), "source_system": F.lit("typed")})
    return plain.unionByName(converted.withColumn("source_system", F.lit("text")), allowMissingColumns=True).select(*columns)


def staged_rows(converted: DataFrame) -> DataFrame:
    """The staging rows of ``convert_feeds``."""
    return converted.where(~F.col(IS_REJECTED)).select(*STAGING_NAMES)


def quarantined_rows(converted: DataFrame) -> DataFrame:
    """The raw rows of ``convert_feeds`` that did not convert, with their failing cells."""
    return converted.where(IS_REJECTED).select("raw.*", REJECTED)
