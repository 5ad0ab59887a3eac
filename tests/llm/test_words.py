"""The most frequent words of small made-up counts."""

from __future__ import annotations

import random

import pytest

from kennel.llm.words import most_frequent


@pytest.mark.parametrize("size", [1, 7, 100, 5000])
def test_most_frequent_are_those_of_a_full_sort(spark, size):
    rng = random.Random(size)
    rows = [(v, int(rng.paretovariate(0.8))) for v in rng.sample(range(-(10**9), 10**9), 3000)]
    got = most_frequent(spark.createDataFrame(rows, "value long, n long"), size).collect()
    assert [tuple(r) for r in got] == sorted(rows, key=lambda r: (-r[1], r[0]))[:size]


def test_no_counts(spark):
    assert most_frequent(spark.createDataFrame([], "value long, n long"), 5).count() == 0
