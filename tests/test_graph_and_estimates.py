"""Jobs without reference SQL, checked against brute force, exact values or held-out error."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kennel import jobs
from kennel.plans import analytics as A
from kennel.plans import approx as AP
from kennel.plans import conform as C
from kennel.plans import graph as G
from kennel.schemas import TEXT_LANDING_SCHEMA
from tests.feed_rows import typed_frame, typed_row


def _union_find(emails, rows):
    parent = {e: e for e in emails}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_token = {}
    for email, first, last, postal in rows:
        by_token.setdefault(("e", email.strip().lower()), []).append(email)
        if postal is not None:
            by_token.setdefault(("p", first, last, postal), []).append(email)
    for members in by_token.values():
        for m in members[1:]:
            union(members[0], m)
    comps = {}
    for e in emails:
        comps.setdefault(find(e), []).append(e)
    return {e: (min(c), len(c)) for c in comps.values() for e in c}


def test_identity_resolution_links_transitively(spark):
    # Made-up customers: A~B by case, B~C by name and postal code, D alone, E~F by name and postal code.
    rows = [
        ("a@x", "Ann", "Lee", "001"),
        ("A@X ", "Ann", "Other", None),
        ("c@x", "Ann", "Other", None),
        ("b2@x", "Ann", "Other", "777"),
        ("A@X ", "Ann", "Other", "777"),
        ("d@x", "Dan", "Solo", "002"),
        ("e@x", "Eve", "Pair", "003"),
        ("f@x", "Eve", "Pair", "003"),
    ]
    typed = typed_frame(
        spark,
        [
            typed_row(id=i, customer_email=e, customer_first_name=f, customer_last_name=l, customer_postal_code=p)
            for i, (e, f, l, p) in enumerate(rows)
        ],
    )
    staging = C.stage_conformed_feed(typed, spark.createDataFrame([], TEXT_LANDING_SCHEMA))
    got = {r.customer_email: (r.identity_email, r.identity_size) for r in G.customer_identity_resolution(staging).collect()}
    assert got == _union_find({e for e, *_ in rows}, rows)
    assert got["b2@x"] == ("A@X ", 3) and got["d@x"] == ("d@x", 1) and got["f@x"] == ("e@x", 2)


def test_identity_resolution_matches_union_find_on_landed_data(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    staging = jobs.stage_conformed_feed(spark, folder)
    rows = [tuple(r) for r in staging.select("customer_email", "customer_first_name", "customer_last_name", "customer_postal_code").collect()]
    got = {r.customer_email: (r.identity_email, r.identity_size) for r in jobs.customer_identity_resolution(spark, folder).collect()}
    assert got == _union_find({r[0] for r in rows}, rows)


def test_copurchase_rank_solves_the_random_walk_equation(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = jobs._wh(spark, folder)
    pairs = A.product_pairs(t["fact_sales"]).collect()
    nodes = sorted({p.a for p in pairs} | {p.b for p in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for p in pairs:
        w[index[p.a], index[p.b]] = w[index[p.b], index[p.a]] = p.baskets
    transition = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    exact = np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n))
    names = {r.product_id: r.product_name for r in t["dim_products"].collect()}
    got = {r.product_name: r.score for r in jobs.product_copurchase_rank(spark, folder).collect()}
    assert len(got) == n
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for node, i in index.items():
        assert math.isclose(got[names[node]], exact[i], rel_tol=1e-6)


def test_sketches_stay_within_their_error_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    staging = jobs.stage_conformed_feed(spark, folder)
    exact = {r.store_name: r.n for r in staging.groupBy("store_name").agg(F.countDistinct("customer_email").alias("n")).collect()}
    for r in AP.approx_distinct_customers_by_store(staging).collect():
        assert abs(r.approx_customers - exact[r.store_name]) <= math.ceil(0.05 * exact[r.store_name])
    amounts = {}
    for r in staging.select("store_name", "sale_total_price").collect():
        amounts.setdefault(r.store_name, []).append(r.sale_total_price)
    for r in AP.approx_sale_value_quantiles(staging).collect():
        values = sorted(amounts[r.store_name])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack
    units = {r.product_name: int(r.u) for r in staging.groupBy("product_name").agg(F.sum("sale_quantity").alias("u")).collect()}
    total = sum(units.values())
    hitters = {r.product_name: r.approx_units for r in AP.approx_heavy_hitter_products(staging).collect()}
    for name, u in units.items():
        if u >= 0.01 * total:
            assert name in hitters and abs(hitters[name] - u) <= 0.002 * total
        if u < 0.008 * total:
            assert name not in hitters


@pytest.mark.parametrize("folder_name", ["sf0.01"])
def test_rating_model_beats_the_mean_on_later_sales(spark, data_root, folder_name):
    (r,) = jobs.rating_regression_model(spark, os.path.join(data_root, folder_name)).collect()
    assert r.test_rows > 0
    assert r.rmse_model <= 0.9 * r.rmse_baseline
