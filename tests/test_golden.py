"""The six-row golden case: warehouse and all nineteen report sections by hand.

The people, shops and products are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kennel.plans import conform as C
from kennel.plans import reports as R
from kennel.plans import warehouse as W
from tests.feed_rows import text_frame, text_row, typed_frame, typed_row

D = Decimal
PEOPLE = {"ann": "PL", "bob": "DE", "cy": "PL"}
STORES = {"North": ("Oslo", "NO"), "South": ("Rome", "IT")}
SUPPLIERS = {"Acme": "US", "Core": "US", "Bolt": "CN"}
# id, typed?, sale_date, customer, pet, seller, store, state, product, category, price, supplier, qty, total, rating, reviews
GOLDEN = [
    (1, True, dt.date(2021, 1, 5), "ann", "Rex", "s1", "North", None, "Ball", "Toy", "10.00", "Acme", 2, "20.00", "4.0", 10),
    (2, True, dt.date(2021, 1, 20), "bob", "Tom", "s1", "South", "RM", "Ball", "Food", "12.00", "Bolt", 3, "30.01", "5.0", 20),
    (3, True, dt.date(2021, 3, 7), "ann", "Rex", "s2", "North", "OS", "Cage", "Home", "50.00", "Bolt", 1, "50.00", "2.0", 5),
    (4, False, "3/7/2022", "cy", "Tom", "s2", "South", " ", "Kibble", "Food", "5.00", "Acme", 5, "25.00", "3.0", 30),
    (5, False, " 12/31/2022 ", "ann", "Max", "s1", "North", "", "Cage", "Home", "55.00", "Core", 1, "55.01", "1.0", 5),
    (6, False, "01/05/2022", "bob", "Tom", "s2", "South", "RM", "Leash", "Toy", "8.00", "Bolt", 1, "8.00", "4.5", 0),
]


def _values(g):
    (i, _, date, cust, pet, seller, store, state, product, cat, price, supplier, qty, total, rating, reviews) = g
    return dict(
        id=i,
        sale_date=date,
        customer_email=f"{cust}@example.com",
        customer_first_name=cust.title(),
        customer_country=PEOPLE[cust],
        customer_pet_name=pet,
        seller_email=f"{seller}@example.com",
        store_name=store,
        store_city=STORES[store][0],
        store_country=STORES[store][1],
        store_state=state,
        product_name=product,
        product_category=cat,
        product_price=price,
        supplier_name=supplier,
        supplier_country=SUPPLIERS[supplier],
        sale_quantity=qty,
        sale_total_price=total,
        product_rating=rating,
        product_reviews=reviews,
    )


@pytest.fixture(scope="module")
def wh(spark):
    typed_rows, text_rows = [], []
    for g in GOLDEN:
        v = _values(g)
        if g[1]:
            for k in ("product_price", "sale_total_price", "product_rating"):
                v[k] = D(v[k])
            typed_rows.append(typed_row(**v))
        else:
            text_rows.append(text_row(**{k: ("" if x is None else str(x)) for k, x in v.items()}))
    staging = C.stage_conformed_feed(typed_frame(spark, typed_rows), text_frame(spark, text_rows)).cache()
    t = {"staging": staging}
    t["dim_suppliers"] = W.dim_suppliers(staging).cache()
    t["dim_stores"] = W.dim_stores(staging).cache()
    t["dim_customers"] = W.dim_customers(staging).cache()
    t["dim_sellers"] = W.dim_sellers(staging, t["dim_stores"]).cache()
    t["dim_products"] = W.dim_products(staging, t["dim_suppliers"]).cache()
    t["dim_pets"] = W.dim_pets(staging, t["dim_customers"]).cache()
    t["fact_sales"] = W.fact_sales(
        staging, t["dim_customers"], t["dim_sellers"], t["dim_products"], t["dim_stores"]
    ).cache()
    return t


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions(wh):
    assert rows(wh["dim_suppliers"], "supplier_name", "supplier_id") == [("Acme", 1), ("Bolt", 2), ("Core", 3)]
    assert rows(wh["dim_stores"], "store_name", "store_id", "store_state") == [("North", 1, "OS"), ("South", 2, "RM")]
    assert rows(wh["dim_customers"], "customer_email", "customer_id") == [
        ("ann@example.com", 1), ("bob@example.com", 2), ("cy@example.com", 3)
    ]
    assert rows(wh["dim_sellers"], "seller_email", "seller_id", "store_id") == [
        ("s1@example.com", 1, 1), ("s2@example.com", 2, 1)
    ]
    assert rows(wh["dim_products"], "product_id", "product_name", "product_category", "product_price", "supplier_id") == [
        (1, "Ball", "Toy", D("10.00"), 1), (2, "Cage", "Home", D("50.00"), 2),
        (3, "Kibble", "Food", D("5.00"), 1), (4, "Leash", "Toy", D("8.00"), 2),
    ]
    assert rows(wh["dim_pets"], "pet_id", "customer_id", "pet_name") == [
        (1, 1, "Max"), (2, 1, "Rex"), (3, 2, "Tom"), (4, 3, "Tom")
    ]


def test_fact_numbering(wh):
    fact = rows(wh["fact_sales"], "sale_id", "total_price")
    # sale_id 1..6 are feed rows 1, 2, 3, 6, 4, 5
    assert [t for _, t in fact] == [D("20.00"), D("30.01"), D("50.00"), D("8.00"), D("25.00"), D("55.01")]


def test_product_sections(wh):
    f, p, s = wh["fact_sales"], wh["dim_products"], wh["staging"]
    assert rows(R.product_top10_units(f, p), "rank_in_section", "product_name", "total_quantity", "revenue") == [
        (1, "Ball", 5, D("50.01")), (2, "Kibble", 5, D("25.00")), (3, "Cage", 2, D("105.01")), (4, "Leash", 1, D("8.00"))
    ]
    assert rows(R.product_category_revenue(f, p), "product_category", "total_quantity", "revenue") == [
        ("Food", 5, D("25.00")), ("Home", 2, D("105.01")), ("Toy", 6, D("58.01"))
    ]
    assert rows(R.product_rating_reviews(s), "product_name", "avg_product_rating", "total_reviews") == [
        ("Ball", 4.5, 30), ("Cage", 1.5, 10), ("Kibble", 3.0, 30), ("Leash", 4.5, 0)
    ]


def test_customer_sections(wh):
    f, c = wh["fact_sales"], wh["dim_customers"]
    expected = [
        (1, "ann@example.com", D("125.01"), 3, D("41.67")),
        (2, "bob@example.com", D("38.01"), 2, D("19.01")),
        (3, "cy@example.com", D("25.00"), 1, D("25.00")),
    ]
    assert rows(R.customer_top10_spend(f, c), "rank_in_section", "customer_email", "total_revenue", "order_count", "avg_check") == expected
    shares = rows(R.customer_country_share(c), "customer_country", "country_customer_count", "country_share_pct")
    assert [(k, n, round(x, 6)) for k, n, x in shares] == [("DE", 1, 0.333333), ("PL", 2, 0.666667)]


def test_time_sections(wh):
    f = wh["fact_sales"]
    assert rows(R.time_monthly_trend(f), "cal_year", "cal_month", "revenue", "order_count", "avg_order_value") == [
        (2021, 1, D("50.01"), 2, D("25.01")), (2021, 3, D("50.00"), 1, D("50.00")),
        (2022, 1, D("8.00"), 1, D("8.00")), (2022, 3, D("25.00"), 1, D("25.00")),
        (2022, 12, D("55.01"), 1, D("55.01")),
    ]
    assert rows(R.time_yearly_trend(f), "cal_year", "revenue", "order_count", "avg_order_value") == [
        (2021, D("100.01"), 3, D("33.34")), (2022, D("88.01"), 3, D("29.34"))
    ]
    (r,) = R.time_first_last_year(f).collect()
    assert (r.compare_year_low, r.compare_year_high, r.revenue_year_low, r.revenue_year_high) == (
        2021, 2022, D("100.01"), D("88.01")
    )
    assert round(r.revenue_change_pct, 6) == -11.9988


def test_store_sections(wh):
    f, s = wh["fact_sales"], wh["dim_stores"]
    assert rows(R.store_top5_revenue(f, s), "rank_in_section", "store_name", "store_city", "revenue", "order_count", "avg_check") == [
        (1, "North", "Oslo", D("125.01"), 3, D("41.67")), (2, "South", "Rome", D("63.01"), 3, D("21.00"))
    ]
    assert rows(R.store_geo_sales(f, s), "geo_city", "geo_country", "revenue") == [
        ("Oslo", "NO", D("125.01")), ("Rome", "IT", D("63.01"))
    ]


def test_supplier_sections(wh):
    f, p, s = wh["fact_sales"], wh["dim_products"], wh["dim_suppliers"]
    assert rows(R.supplier_top5_revenue(f, p, s), "rank_in_section", "supplier_name", "revenue", "avg_product_price") == [
        (1, "Bolt", D("113.01"), D("36.00")), (2, "Acme", D("75.01"), D("8.33"))
    ]
    assert rows(R.supplier_catalog_price(p, s), "supplier_name", "avg_product_price") == [
        ("Acme", D("7.50")), ("Bolt", D("29.00"))
    ]
    mix = rows(R.supplier_country_mix(f, p, s), "supplier_country", "revenue", "revenue_share_in_country_pct")
    assert [(c, r, round(x, 6)) for c, r, x in mix] == [("CN", D("113.01"), 60.105308), ("US", D("75.01"), 39.894692)]


def test_quality_sections(wh):
    s = wh["staging"]
    assert rows(R.quality_rating_extremes(s), "product_name", "avg_rating", "extreme_kind") == [
        ("Ball", 4.5, "highest_avg_rating"), ("Cage", 1.5, "lowest_avg_rating"), ("Leash", 4.5, "highest_avg_rating")
    ]
    (r,) = R.quality_rating_volume_corr(s).collect()
    assert round(r.corr_rating_vs_units, 6) == 0.12666
    assert rows(R.quality_top10_reviews(s), "rank_in_section", "product_name", "total_reviews") == [
        (1, "Ball", 30), (2, "Kibble", 30), (3, "Cage", 10), (4, "Leash", 0)
    ]
    assert rows(R.quality_quadrants(s), "product_name", "rating_popularity_bucket") == [
        ("Ball", "high_rating_high_volume"), ("Cage", "low_rating_low_volume"),
        ("Kibble", "low_rating_high_volume"), ("Leash", "high_rating_low_volume"),
    ]


def test_equal_ratings_all_count_as_high(spark):
    rows_ = [typed_row(id=i, product_name=f"P{i}", product_rating=D("4.10"), sale_quantity=1) for i in range(7)]
    staging = C.stage_conformed_feed(typed_frame(spark, rows_), text_frame(spark, []))
    buckets = {r.rating_popularity_bucket for r in R.quality_quadrants(staging).collect()}
    assert buckets == {"high_rating_high_volume"}
    (r,) = R.quality_rating_volume_corr(staging).collect()
    assert r.corr_rating_vs_units is None
    kinds = {r.extreme_kind for r in R.quality_rating_extremes(staging).collect()}
    assert kinds == {"highest_avg_rating"}


def test_rating_equal_to_a_rounded_mean_counts_as_high(spark):
    # Mean ratings of 5/3, 5/3, 7/6 and 3/2, whose own mean is exactly 3/2.
    ratings = {"A": (1, 2, 2), "B": (1, 2, 2), "C": (1, 1, 1, 1, 1, 2), "D": (1, 2)}
    rows_ = [typed_row(id=i, product_name=p, product_rating=D(r)) for p, own in ratings.items() for i, r in enumerate(own)]
    staging = C.stage_conformed_feed(typed_frame(spark, rows_), text_frame(spark, []))
    buckets = {r.product_name: r.rating_popularity_bucket for r in R.quality_quadrants(staging).collect()}
    assert buckets["D"].startswith("high_rating") and buckets["C"].startswith("low_rating")
