"""The incrementally loaded warehouse against a full refresh of the same files."""

from __future__ import annotations

import os

import pytest

from kennel.plans import incremental as I
from kennel.plans import incremental_warehouse as IW
from kennel.plans.refresh import Refresh
from kennel.schemas import MART_TABLES, WAREHOUSE_TABLES
from kennel.sources.landing import read_feed_text, read_feed_typed

KEYS = {
    "supplier_id": ("dim_suppliers", "supplier_name"),
    "store_id": ("dim_stores", "store_name"),
    "customer_id": ("dim_customers", "customer_email"),
    "seller_id": ("dim_sellers", "seller_email"),
    "product_id": ("dim_products", "product_name"),
}


def named(tables, name: str):
    """A table's rows with surrogate keys replaced by the names they stand for."""
    df = tables[name].drop("sale_id", "pet_id")
    for key, (dimension, natural) in KEYS.items():
        if key in df.columns:
            if dimension == name:
                df = df.drop(key)
            else:
                df = df.join(tables[dimension].selectExpr(key, f"{natural} AS _{natural}"), key).drop(key)
    return df


def same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


@pytest.fixture(scope="module")
def full(spark, data_root, tmp_path_factory):
    refresh = Refresh(spark, os.path.join(data_root, "sf0.001"), root=str(tmp_path_factory.mktemp("full")))
    refresh.marts()
    return refresh


def test_loads_add_up_to_a_full_refresh(spark, full, tmp_path, monkeypatch):
    monkeypatch.setattr(IW, "MOST_PARTS", 2)
    typed, text = read_feed_typed(spark, full.source_dir), read_feed_text(spark, full.source_dir)
    times = [r.t for r in typed.selectExpr("loaded_at AS t").union(text.selectExpr("loaded_at AS t")).distinct().orderBy("t").collect()]
    keys = {}
    for cutoff in [*times[1::2], None]:
        # Each load opens the warehouse anew, as after a restart.
        warehouse = IW.IncrementalWarehouse(spark, str(tmp_path))
        warehouse.load(typed, text, loaded_before=cutoff)
        now = {r.customer_email: r.customer_id for r in warehouse.tables()["dim_customers"].collect()}
        assert keys.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
        keys = now
    assert warehouse.load(typed, text) == 0
    tables, expected = warehouse.tables(), full.warehouse()
    for name in WAREHOUSE_TABLES:
        assert same(named(tables, name), named(expected, name)), name
    ids = tables["fact_sales"].selectExpr("count(DISTINCT sale_id) AS n", "max(sale_id) AS top").first()
    assert ids.n == ids.top == expected["fact_sales"].count()
    for mart in MART_TABLES:
        assert same(rounded(warehouse.marts()[mart]), rounded(full.marts()[mart])), mart

    report = warehouse.load_report().collect()
    staged = full.staging().selectExpr("count(*) AS n", "sum(sale_total_price) AS revenue").first()
    assert (sum(r.sale_rows for r in report), sum(r.revenue for r in report)) == (staged.n, staged.revenue)
    for name in ("customers", "sellers", "products", "stores", "suppliers", "pets"):
        assert sum(r[f"new_{name}"] for r in report) == expected[f"dim_{name}"].count()


def rounded(df):
    """Correlations add up in any order, so their last digits may differ."""
    return df.selectExpr(*[f"round({c}, 9) AS {c}" if t == "double" else c for c, t in df.dtypes])


def test_a_stopped_load_is_done_again(spark, full, tmp_path, monkeypatch):
    typed, text = read_feed_typed(spark, full.source_dir), read_feed_text(spark, full.source_dir)
    (cutoff,) = I.load_cutoffs(typed, text, 2)
    IW.IncrementalWarehouse(spark, str(tmp_path)).load(typed, text, loaded_before=cutoff)
    with monkeypatch.context() as patch:
        patch.setattr(IW.IncrementalWarehouse, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            IW.IncrementalWarehouse(spark, str(tmp_path)).load(typed, text)
    again = IW.IncrementalWarehouse(spark, str(tmp_path))
    assert again.load(typed, text) == 0  # staged before the stop, applied now
    assert same(named(again.tables(), "fact_sales"), named(full.warehouse(), "fact_sales"))


def test_nothing_loaded_yet(spark, tmp_path):
    with pytest.raises(LookupError):
        IW.IncrementalWarehouse(spark, str(tmp_path)).tables()
