"""Comparing the rows of a group with each other when a group may be of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, key: str, item: str, block: int) -> DataFrame:
    """rows dealt into tasks such that every two items of a key meet in one, with columns task, side and whole.

    A key with up to `block` rows is one task. A larger one is cut into blocks
    by a hash of the item, and every two blocks form a task: side tells them
    apart, and whole is true for the task of a block with itself.
    """
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block).select(
        key, F.ceil(F.col("_n") / block).cast("int").alias("_blocks")
    )
    own = F.pmod(F.xxhash64(item), F.coalesce("_blocks", F.lit(1))).cast("int")
    others = F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)
    return (
        rows.join(large, key, "left")
        .withColumn("side", own)
        .withColumn("_other", F.explode(others))
        .withColumn("task", F.xxhash64(key, F.least("side", "_other"), F.greatest("side", "_other")))
        .withColumn("whole", F.col("side") == F.col("_other"))
        .drop("_blocks", "_other")
    )


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of one task each, from batches sorted by a first column named task."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        task = table.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest


def by_task(rows: DataFrame, function, schema: str, *columns: str) -> DataFrame:
    """function(table of one task) -> RecordBatch, for each task of in_blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(function, whole_tasks(batches))

    return rows.select("task", *columns).repartition("task").sortWithinPartitions("task").mapInArrow(run, schema)
