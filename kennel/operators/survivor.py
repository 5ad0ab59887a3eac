"""Deterministic survivor choice for attributes of a natural key.

When the rows of one natural key disagree, the dimension keeps the attributes
of one row. The rule is reproducible under any partitioning: required
attributes come together from the row smallest by (id, attributes in order);
each optional attribute takes its value from the smallest (id, value) among
rows where it is present.

Both are plain ``min`` aggregates over structs, so Spark combines them
partially on the map side before the shuffle; a hot key is reduced to one
partial row per task instead of travelling whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROW = "_survivor_row"


def survivor_aggregates(
    required: Sequence[str],
    optional: Sequence[str] = (),
    order_col: str = "id",
) -> list[Column]:
    """Aggregate expressions yielding one struct per rule (see ``survivor_columns``)."""
    aggs = [F.min(F.struct(F.col(order_col), *[F.col(c) for c in required])).alias(_ROW)]
    for c in optional:
        aggs.append(
            F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(order_col), F.col(c)))).alias(
                f"_survivor_{c}"
            )
        )
    return aggs


def survivor_columns(required: Sequence[str], optional: Sequence[str] = ()) -> list[Column]:
    """Project the aggregated survivor structs back to plain attribute columns."""
    cols = [F.col(f"{_ROW}.{c}").alias(c) for c in required]
    cols += [F.col(f"_survivor_{c}.{c}").alias(c) for c in optional]
    return cols
