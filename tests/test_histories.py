"""Histories, name pairs and recommendations against brute force on small made-up sales."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from kennel.plans.histories import level_breaks, purchase_sequences, returns_matched_to_purchases, store_revenue_breaks
from kennel.plans.names import similar_names

FACT = "customer_id long, product_id long, store_id long, sale_date date, quantity int, total_price decimal(18,2)"


def day(n: int) -> dt.date:
    return dt.date(2022, 1, 1) + dt.timedelta(n)


def members(spark, what: str, n: int, column: str):
    return spark.createDataFrame([(i, f"{what}{i}") for i in range(n)], f"{what}_id long, {column} string")


def test_returns_take_the_earliest_purchase_still_there(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(6), rng.randrange(3), 0, day(rng.randrange(12)), rng.choice([1, 2, 5, -1, -2, -4, 0]), 1) for _ in range(250)]
    expected = Counter()
    for key in {r[:2] for r in rows}:
        own, line = [r for r in rows if r[:2] == key], []
        for now in sorted({r[3] for r in own}):
            line += [now] * sum(r[4] for r in own if r[3] == now and r[4] > 0)
            for _ in range(-sum(r[4] for r in own if r[3] == now and r[4] < 0)):
                expected[(*key, now, line.pop(0) if line else None)] += 1
    got = returns_matched_to_purchases(
        spark.createDataFrame(rows, FACT.replace("decimal(18,2)", "int")), members(spark, "customer", 6, "customer_email"), members(spark, "product", 3, "product_name")
    ).collect()
    assert len(got) == len(expected)
    assert {(int(r.customer_email[8:]), int(r.product_name[7:]), r.return_date, r.purchase_date): r.units for r in got} == expected


def test_breaks_minimise_the_total_over_all_cuts():
    rng = random.Random(2)

    def total(series, cuts):
        edges, n = [0, *cuts, len(series)], len(series)
        parts = [series[a:b] for a, b in zip(edges, edges[1:])]
        noise = sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (2 * (n - 1))
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 4 * math.log(n) * noise * len(cuts)

    for _ in range(60):
        n = rng.randrange(2, 10)
        series = [rng.choice([0, 0, 900]) + rng.randrange(40) for _ in range(n)]
        every = [c for k in range(n) for c in combinations(range(1, n), k)]
        best = min(every, key=lambda c: (round(total(series, c), 6), len(c), c))
        assert tuple(level_breaks(series)) == best
    assert level_breaks([7] * 30) == level_breaks([3]) == []
    # A planted step of made-up revenue, at any scale.
    step = [100 + i % 3 for i in range(12)] + [300 + i % 3 for i in range(12)]
    assert level_breaks(step) == level_breaks([x * 1000 for x in step]) == [12]


def test_breaks_count_months_without_sales(spark):
    months = [dt.date(2021 + m // 12, m % 12 + 1, 5) for m in range(20)]
    rows = [(0, 0, 0, d, 1, 50) for d in months] + [(0, 0, 1, d, 1, 80) for d in months[3:11]]
    got = store_revenue_breaks(spark.createDataFrame(rows, FACT.replace("decimal(18,2)", "int")), members(spark, "store", 2, "store_name")).collect()
    assert [tuple(r) for r in got] == [("store1", dt.date(2021, 12, 1), 80.0, 0.0)]


def test_sequences_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(40), rng.randrange(4), 0, day(rng.randrange(5)), rng.choice([1, 1, -1]), 1) for _ in range(170)]
    histories = defaultdict(lambda: defaultdict(set))
    for customer, item, _, when, quantity, _ in rows:
        if quantity > 0:
            histories[customer][when].add("ABC"[item % 3])

    def follows(history, wanted):
        days = [history[d] for d in sorted(history)]
        for category in wanted:
            while days and category not in days[0]:
                days.pop(0)
            if not days:
                return False
            days.pop(0)
        return True

    counts = {w: sum(follows(h, w) for h in histories.values()) for k in range(1, 6) for w in product("ABC", repeat=k)}
    expected = {w: (n, n / counts[w[:-1]]) for w, n in counts.items() if len(w) > 1 and n and n >= 0.1 * len(histories)}
    products = spark.createDataFrame([(i, "ABC"[i % 3]) for i in range(4)], "product_id long, product_category string")
    fact = spark.createDataFrame(rows + rows[:20], FACT.replace("decimal(18,2)", "int"))
    got = purchase_sequences(fact, products, min_share=0.1).collect()
    assert {tuple(r.categories): (r.customers, r.follow_rate) for r in got} == expected and len(got) == len(expected)
    assert purchase_sequences(fact.limit(0), products).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_name_pairs_match_a_comparison_of_all_names(spark):
    rng = random.Random(4)
    names = {"".join(rng.choice("abÉé ") for _ in range(rng.randrange(9))) for _ in range(150)} | {"Paws & Co", "paws & co ", "Paws&Co.", "\U0001f43epaws", "paws"}
    rows = [(e, n, i) for e in ("store", "supplier") for i, n in enumerate(sorted(names), 1)] + [("store", None, 5)]
    number = {n: i for i, n in enumerate(sorted(names), 1)}
    expected = {}
    for a, b in combinations(sorted(names, key=str.encode), 2):
        n = _edits(a.strip().lower(), b.strip().lower())
        if n <= 2:
            expected[a, b] = (n, number[a], number[b])
    got = similar_names(spark.createDataFrame(rows, "entity string, name string, rows long")).collect()
    assert len(got) == 2 * len(expected)
    assert {(r.name_a, r.name_b): (r.edits, r.rows_a, r.rows_b) for r in got if r.entity == "store"} == expected
