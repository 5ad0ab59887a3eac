"""Dense, ordered surrogate keys without funnelling rows through one task.

``row_number() OVER (ORDER BY k)`` is what a surrogate key means, but Spark
evaluates an unpartitioned window in a single task. ``dense_key`` gives the
same numbers with the work spread out:

1. range-partition on the order columns and sort inside each partition;
2. record each row's partition and its position inside it, and write that
   result once as Parquet under the checkpoint folder (shared storage on a
   cluster), so both later passes see the same partition boundaries: range
   bounds are sampled and need not repeat if the input were recomputed;
3. count rows per partition (one row per partition, a bound fixed by the
   partition count, so it is safe to broadcast) and turn the counts into
   starting offsets;
4. key = offset of the partition + position + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kennel.session import scratch_path

_PART = "_key_part"
_POS = "_key_pos"


def _ordering(cols: Sequence[str | Column]) -> list[Column]:
    # Binary (code point) order with NULLs last, as in the warehouse contract.
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_last())
    return out


def dense_key(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    key_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add key_col numbering the rows 1..N without gaps in order_cols order.

    Rows tied on every order column get consecutive numbers in an unspecified
    order. The input is range-partitioned, so tied rows spread only as far as
    the order columns allow; add a distinguishing column to order_cols to split
    large groups of ties.
    """
    spark = df.sparkSession
    ordering = _ordering(order_cols)
    # Without an explicit count the range exchange takes the session's shuffle
    # partitions, and adaptive execution may merge adjacent small ranges, which
    # keeps the order; partition ids are read after that, inside the same stage.
    ranged = df.repartitionByRange(num_partitions, *ordering) if num_partitions else df.repartitionByRange(*ordering)
    placed = (
        ranged
        .sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id = (partition << 33) + position in partition.
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    folder = scratch_path(spark, "keys")
    placed.write.parquet(folder)
    placed = spark.read.parquet(folder)
    offsets = (
        placed.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(_PART, "_start")
    )
    return (
        placed.join(F.broadcast(offsets), _PART)
        .withColumn(key_col, (F.col("_start") + F.col(_POS) + 1).cast("long"))
        .drop(_PART, _POS, "_start")
    )
