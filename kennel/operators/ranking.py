"""Top-k reports and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, measure: str, tie_key: str, n: int, rank_col: str = "rank_in_section") -> DataFrame:
    """The n rows with the largest measure, ties by tie_key ascending, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own n best rows and only those reach the final merge, so the input
    never gathers in one place. The rank is then numbered over at most n rows.
    """
    order = [F.col(measure).desc_nulls_last(), F.col(tie_key).asc_nulls_last()]
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tie_key: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """The n best rows of every group, ranked 1..n; the window is partitioned by group."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc_nulls_last(), F.col(tie_key).asc_nulls_last())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
