"""Memory of the Python worker processes: the size of batches, and what stays between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

S = TypeVar("S")
T = TypeVar("T")

_held: list = []

_BATCH_ROWS, _DEFAULT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def send_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send whole texts to Python in small batches, unless the session sets a number of rows.

    Spark's default suits narrow rows; that many texts take tens of megabytes
    in every copy that the executor and its workers hold.
    """
    if spark.conf.get(_BATCH_ROWS, _DEFAULT_ROWS) == _DEFAULT_ROWS:
        spark.conf.set(_BATCH_ROWS, str(rows))


def held(source: S, build: Callable[[S], T]) -> T:
    """build(source), kept for as long as the same source object is asked for.

    Only the last result is kept, and it is dropped before another one is
    built: worker processes outlive the stages that use them.
    """
    if not (_held and _held[0] is source and _held[1] is build):
        _held.clear()
        _held[:] = [source, build, build(source)]
    return _held[2]


def release_held() -> None:
    """Free what held keeps, before a task loads large tables in another way."""
    _held.clear()
