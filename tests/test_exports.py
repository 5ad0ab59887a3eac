"""Deliveries of small made-up sales, read back as their receivers would."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import hashlib
import hmac
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from kennel.plans.exports import export_pseudonymised_sales, pseudonymous_customers, write_supplier_files

FACT = "sale_id long, customer_id long, product_id long, store_id long, sale_date date, quantity int, total_price decimal(18,2)"
ODD_NAMES = ["plain", "PLAIN", " outer ", 'a "quoted", one', "two\nlines", "../up/*?:", "", "été", "#x"]


@pytest.fixture(scope="module")
def sales(spark):
    rng = random.Random(4)
    rows = [
        (i, rng.randrange(200), rng.randrange(20), rng.randrange(9), dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(40)), rng.choice([1, 2, -1]), Decimal(rng.randrange(-500, 9000)) / 100)
        for i in range(3000)
    ]
    products = [(i, f"{ODD_NAMES[i % 9]}{i}", "toys", i % 9) for i in range(20)]
    return {
        "rows": rows,
        "names": products,
        "fact": spark.createDataFrame(rows, FACT),
        "products": spark.createDataFrame(products, "product_id long, product_name string, product_category string, supplier_id long"),
        "stores": spark.createDataFrame(list(enumerate(ODD_NAMES)), "store_id long, store_name string"),
        "suppliers": spark.createDataFrame(list(enumerate(ODD_NAMES)), "supplier_id long, supplier_name string"),
    }


@pytest.fixture(scope="module")
def customers(spark):
    """200 customers: Chile has few of each age, Peru only three in all, Malta one age with many and one with few."""
    rng = random.Random(5)
    of = lambda i: ("Peru", 30 + i) if i < 3 else ("Chile", 20 + i) if i < 60 else ("Malta", 41 if i % 20 else 88) if i < 120 else ("Fiji", rng.choice([19, 20, 29, None]))
    rows = [(i, f"Person{i}@example.com", *of(i)) for i in range(200)]
    return rows, spark.createDataFrame(rows, "customer_id long, customer_email string, customer_country string, customer_age int")


def test_no_rare_country_and_age_is_left(customers):
    rows, table = customers
    got = {r.customer_id: r for r in pseudonymous_customers(table, "s" * 80).collect()}
    decade = lambda age: None if age is None else age // 10 * 10
    both = Counter((c, decade(a)) for _, _, c, a in rows)
    age = {i: decade(a) if both[c, decade(a)] >= 10 else None for i, _, c, a in rows}
    ageless = Counter(c for i, _, c, _ in rows if age[i] is None)
    key = ("s" * 80).encode()
    for i, email, country, _ in rows:
        assert got[i].age_from == age[i]
        assert got[i].customer_country == (country if age[i] is not None or ageless[country] >= 10 else None)
        assert got[i].customer_token == hmac.new(key, email.encode(), hashlib.sha256).hexdigest()
    shown = Counter((r.customer_country, r.age_from) for r in got.values() if r.customer_country)
    assert min(shown.values()) >= 10 and len({r.customer_token for r in got.values()}) == 200


def test_export_has_every_sale_and_no_secret(customers, sales, tmp_path):
    out = export_pseudonymised_sales(sales["fact"], customers[1], sales["products"], sales["stores"], "made-up secret", f"{tmp_path}/out")
    expected = Counter((r[4], sales["names"][r[2]][1], ODD_NAMES[r[3]], r[5], r[6]) for r in sales["rows"])
    assert Counter((r.sale_date, r.product_name, r.store_name, r.quantity, r.total_price) for r in out.collect()) == expected
    for file in glob.glob(f"{tmp_path}/out/*.parquet"):
        with open(file, "rb") as stored:
            content = stored.read()
        assert b"made-up secret" not in content and b"example.com" not in content
    assert not [c for c in out.columns if "email" in c or c.endswith("_id")]


def test_files_hold_exactly_the_sales_of_their_supplier(sales, tmp_path):
    manifest = write_supplier_files(sales["fact"], sales["products"], sales["suppliers"], sales["stores"], f"{tmp_path}/out", file_rows=100).collect()
    expected = defaultdict(Counter)
    for _, _, product, store, day, quantity, price in sales["rows"]:
        expected[ODD_NAMES[product % 9]][str(day), sales["names"][product][1], ODD_NAMES[store], str(quantity), str(price.quantize(Decimal("0.01")))] += 1
    assert len({r.folder.lower() for r in manifest}) == len(manifest) == len(expected)
    for r in manifest:
        found, files = Counter(), glob.glob(f"{glob.escape(r.folder)}/*.csv")
        for file in files:
            with open(file, newline="", encoding="utf-8") as text:
                header, *lines = csv.reader(text)
            assert header == ["sale_date", "product_name", "store_name", "quantity", "total_price"]
            found.update(map(tuple, lines))
        assert found == expected[r.supplier_name]
        assert r.sale_rows == found.total() and r.revenue == sum(Decimal(line[4]) * n for line, n in found.items())
