"""CSV landing round trips: quoted commas, doubled quotes, line breaks, header order.

All values are made up for the test.
"""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from kennel.schemas import FEED_NAMES
from kennel.sources.landing import read_text_csv, read_typed_csv


def _write(path, header, rows, quoting=csv.QUOTE_MINIMAL):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, quoting=quoting)
        w.writerow(header)
        for r in rows:
            w.writerow([r[h] for h in header])


def _text_values(i):
    row = {n: f"{n}{i}" for n in FEED_NAMES}
    row["product_description"] = f'Ball {i}, "red"\nsecond line'
    row["customer_postal_code"] = "" if i % 2 else "00123"
    row["sale_quantity"] = "2.5"
    return row


def test_text_csv_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="kennel-csv-")
    rows = [_text_values(i) for i in range(3)]
    _write(os.path.join(folder, "a.csv"), FEED_NAMES, rows[:2])
    _write(os.path.join(folder, "b.csv"), list(reversed(FEED_NAMES)), rows[2:])
    df = read_text_csv(spark, [os.path.join(folder, "a.csv"), os.path.join(folder, "b.csv")], base_dir=folder)
    got = {r.id: r for r in df.collect()}
    assert set(got) == {"id0", "id1", "id2"}
    for i in range(3):
        r = got[f"id{i}"]
        assert r.product_description == f'Ball {i}, "red"\nsecond line'
        assert r.customer_postal_code == ("" if i % 2 else "00123")
        assert r.supplier_country == f"supplier_country{i}"
    assert {r.source_file for r in got.values()} == {"a.csv", "b.csv"}


def test_typed_csv_reads_declared_types(spark):
    folder = tempfile.mkdtemp(prefix="kennel-csv-")
    row = {n: f"{n}" for n in FEED_NAMES}
    numbers = {
        "id": "7", "customer_age": "30", "product_price": "12.50", "product_quantity": "4", "sale_date": "3/7/2021",
        "sale_customer_id": "1", "sale_seller_id": "2", "sale_product_id": "3", "sale_quantity": "2",
        "sale_total_price": "25.00", "product_weight": "1.25", "product_rating": "4.50", "product_reviews": "9",
        "product_release_date": "1/1/2020", "product_expiry_date": "12/31/2022",
    }
    row.update(numbers)
    row["product_description"] = 'Say "hi", then\nstop'
    row["store_state"] = ""
    _write(os.path.join(folder, "t.csv"), FEED_NAMES, [row])
    (r,) = read_typed_csv(spark, [os.path.join(folder, "t.csv")], base_dir=folder).collect()
    assert r.id == 7 and str(r.sale_date) == "2021-03-07" and str(r.product_price) == "12.50"
    assert r.product_description == 'Say "hi", then\nstop'
    assert r.source_file == "t.csv"
    assert r.store_state is None
    _write(os.path.join(folder, "quoted.csv"), FEED_NAMES, [row], csv.QUOTE_ALL)
    (r,) = read_typed_csv(spark, [os.path.join(folder, "quoted.csv")]).collect()
    assert r.store_state == "" and r.customer_age == 30


def test_text_csv_with_quoted_or_missing_header(spark):
    folder = tempfile.mkdtemp(prefix="kennel-csv-")
    quoted, headless = os.path.join(folder, "quoted.csv"), os.path.join(folder, "headless.csv")
    _write(quoted, FEED_NAMES, [_text_values(i) for i in range(3)], csv.QUOTE_ALL)
    assert read_text_csv(spark, [quoted]).count() == 3
    row = _text_values(1)
    _write(headless, [row[n] for n in FEED_NAMES], [])
    with pytest.raises(Exception, match="no header"):
        read_text_csv(spark, [quoted, headless]).collect()


def test_text_csv_rows_are_not_shuffled_to_their_headers(spark):
    folder = tempfile.mkdtemp(prefix="kennel-csv-")
    _write(os.path.join(folder, "a.csv"), FEED_NAMES, [_text_values(0)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the file were large
    try:
        plan = read_text_csv(spark, [folder])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
