"""Words of whole texts as flat numpy arrays, for operators that compare or count them.

A word is a run of bytes other than white space (space, tab, line feed,
vertical tab, form feed, carriage return), which in UTF-8 never splits a
character. The functions work on the flat byte buffer of an Arrow string
column, so no Python object is made per word. Columns are cut into slices of
whole texts to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 500_000
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of base and of its inverse modulo 2**64."""

    def series(b: int) -> np.ndarray:
        out = np.full(size, b, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    return series(base), series(pow(base, -1, 1 << 64))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair; equal ranges get equal hashes wherever they stand."""
    size = 1 << max(16, int(len(values)).bit_length())
    power, inverse = _powers(size, base)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts: text i has words first[i]:first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Word boundaries of the texts data[offsets[i]:offsets[i + 1]]."""
    inside = ~_SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def text_slices(column: pa.Array, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) of consecutive whole texts; null texts are empty.

    lower folds A-Z to a-z. A slice holds at most `size` bytes, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part = data[offsets[row] : offsets[end]]
        yield row, end, _LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row]
        row = end


def count_values(texts: DataFrame, values_of, lower: bool = False) -> DataFrame:
    """(value, n) over the whole texts in a column named text.

    values_of maps bytes and offsets of some texts to 64-bit integers. They are
    counted within each slice before the counts are added up by Spark.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), lower):
                value, n = np.unique(values_of(data, offsets), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value.astype(np.int64)), pa.array(n)], ["value", "n"])

    return texts.select("text").mapInArrow(count, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))


#: Steps in which counts are told apart between a number and its double.
_STEPS = 16


def most_frequent(counts: DataFrame, size: int, word: str = "value") -> DataFrame:
    """The `size` rows with the largest n, of equal ones those with the smallest word.

    counts is a stored table, as it is read twice. Sorting it as it is would
    bring the largest rows of every task to the driver. So rows are first
    counted by steps of n, and only those from the step of the last wanted row
    upwards are sorted: few more than `size`.
    """
    step = F.floor(F.log2("n") * _STEPS)
    left, lowest = size, None
    for row in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect():
        lowest, left = row.step, left - row.words
        if left <= 0:
            break
    rows = counts if lowest is None else counts.where(step >= lowest)
    return rows.orderBy(F.desc("n"), word).limit(size)
