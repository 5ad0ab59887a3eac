"""Surrogate keys and survivors against brute-force definitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kennel.operators.keys import dense_key
from kennel.operators.survivor import survivor_aggregates, survivor_columns


def test_dense_key_equals_row_number(spark):
    rng = random.Random(3)
    names = ["b", "a", "B", "ä", "a ", "zz", "", "Zeta", "éclair", "éclair"] + [f"k{i}" for i in range(300)]
    rows = [(n, rng.randint(0, 5)) for n in names]
    df = spark.createDataFrame(rows, "name string, grp int").repartition(7)
    got = {r.name: r.k for r in dense_key(df, ["name"], "k").collect()}
    expected = {r.name: r.k for r in df.withColumn("k", F.row_number().over(Window.orderBy("name"))).collect()}
    assert got == expected
    assert sorted(got.values()) == list(range(1, len(names) + 1))


def test_dense_key_with_fewer_rows_than_partitions(spark):
    df = spark.createDataFrame([("x",), ("y",)], "name string")
    got = sorted((r.name, r.k) for r in dense_key(df, ["name"], "k", num_partitions=16).collect())
    assert got == [("x", 1), ("y", 2)]


def test_dense_key_numbers_ties_consecutively(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(0,)] * 3 + [(2,)], "v int")
    got = sorted((r.v, r.k) for r in dense_key(df, ["v"], "k").collect())
    assert [k for _, k in got] == list(range(1, 10))
    assert {v for v, k in got if k <= 3} == {0}


def test_survivor_is_independent_of_partitioning(spark):
    rows = [
        (3, "acme", "x3", None),
        (1, "acme", "x1", None),
        (1, "acme", "x0", None),
        (2, "acme", "x2", "s2"),
        (5, "acme", "x5", "s1"),
    ]
    df = spark.createDataFrame(rows, "id int, key string, attr string, opt string")
    for parts in (1, 3, 5):
        out = (
            df.repartition(parts)
            .groupBy("key")
            .agg(*survivor_aggregates(["attr"], ["opt"]))
            .select("key", *survivor_columns(["attr"], ["opt"]))
            .collect()
        )
        assert [(r.attr, r.opt) for r in out] == [("x0", "s2")]
