"""Combine report sections into one sparse mart table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_mart(section: DataFrame, section_name: str, mart_schema: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Tag a section with report_section and pad it to the mart's columns with NULLs."""
    present = set(section.columns)
    cols = []
    for name, dtype in mart_schema:
        if name == "report_section":
            cols.append(F.lit(section_name).alias(name))
        elif name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return section.select(*cols)


def union_sections(
    sections: Sequence[tuple[str, DataFrame]], mart_schema: Sequence[tuple[str, T.DataType]]
) -> DataFrame:
    """Union all sections of a mart, each padded to the mart schema."""
    parts = [to_mart(df, name, mart_schema) for name, df in sections]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
