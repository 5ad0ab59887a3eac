"""The full refresh: validation before any write, and reruns that replace rather than append."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from kennel.plans.conform import FeedValidationError
from kennel.plans.refresh import Refresh, register_views
from kennel.session import output_root
from kennel.sources.tables import TableStore
from tests.feed_rows import text_frame, text_row, typed_frame, typed_row


def _landed_folder(spark, typed_rows, text_rows) -> str:
    folder = tempfile.mkdtemp(prefix="kennel-landed-")
    typed_frame(spark, typed_rows).write.parquet(f"{folder}/feed_typed.parquet")
    text_frame(spark, text_rows).write.parquet(f"{folder}/feed_text.parquet")
    spark.createDataFrame(
        [("typed/test.csv", "typed", None, 2, 10, None), ("text/test.csv", "text", None, 1, 10, None)],
        "file_name string, source_system string, landed_at timestamp, declared_rows bigint, byte_size bigint, checksum string",
    ).write.parquet(f"{folder}/feed_files.parquet")
    return folder


def test_invalid_typed_feed_writes_nothing(spark):
    # A made-up typed row missing its required customer e-mail.
    folder = _landed_folder(spark, [typed_row(id=1), typed_row(id=2, customer_email=None)], [text_row(id="3")])
    root = tempfile.mkdtemp(prefix="kennel-out-")
    refresh = Refresh(spark, folder, root=root)
    with pytest.raises(FeedValidationError, match="customer_email=1"):
        refresh.run()
    assert os.listdir(root) == []


def test_second_run_leaves_the_same_tables(spark):
    rows = [typed_row(id=i, customer_email=f"c{i % 2}@x", sale_quantity=i) for i in range(1, 4)]
    folder = _landed_folder(spark, rows, [text_row(id="9", sale_quantity="2.5")])
    root = tempfile.mkdtemp(prefix="kennel-out-")
    one, two = Refresh(spark, folder, root=root), Refresh(spark, folder, root=root)
    first = {r.table_name: r.row_count for r in one.run().collect()}
    fact_before = sorted(one.store.read("dwh", "fact_sales").collect())
    second = {r.table_name: r.row_count for r in two.run().collect()}
    store = two.store
    assert first == second == {"feed_typed": 3, "feed_text": 1, "text_rejected": 0, "staging": 4, "fact_sales": 4}
    assert sorted(store.read("dwh", "fact_sales").collect()) == fact_before
    assert store.list_tables("reports") == sorted(
        ["rpt_product_quality", "rpt_sales_by_customer", "rpt_sales_by_product", "rpt_sales_by_store",
         "rpt_sales_by_supplier", "rpt_sales_by_time"]
    )


def test_store_lists_and_previews_tables(spark):
    root = tempfile.mkdtemp(prefix="kennel-store-")
    store = TableStore(spark, root)
    store.write(spark.range(12).withColumnRenamed("id", "n"), "reports", "numbers")
    assert store.list_tables("reports") == ["numbers"]
    assert store.row_count("reports", "numbers") == 12
    assert store.preview("reports", "numbers", 5).count() == 5
    assert store.exists("reports", "numbers") and not store.exists("reports", "missing")


def test_interleaved_refreshes_stay_readable_and_are_reused(spark):
    folder = _landed_folder(spark, [typed_row(id=i) for i in (1, 2)], [text_row(id="9")])
    root = tempfile.mkdtemp(prefix="kennel-out-")
    one, two = Refresh(spark, folder, root=root), Refresh(spark, folder, root=root)
    one.feed_typed()
    two.feed_typed()
    held = one.staging()
    two.run()
    assert held.count() == one.warehouse()["fact_sales"].count() == 3

    later = Refresh(spark, folder, root=root, reuse=True)
    assert later.warehouse()["fact_sales"].count() == 3
    assert not os.path.exists(later.store.root)  # read, not rebuilt

    typed_frame(spark, [typed_row(id=3)]).write.mode("append").parquet(f"{folder}/feed_typed.parquet")
    assert Refresh(spark, folder, root=root, reuse=True).staging().count() == 4


def test_published_tables_answer_sql_by_name(spark):
    folder = _landed_folder(spark, [typed_row(id=1)], [text_row(id="9")])
    names = register_views(Refresh(spark, folder, root=tempfile.mkdtemp(prefix="kennel-out-")))
    assert "rpt_sales_by_product" in names
    assert spark.sql("SELECT count(*) AS n FROM fact_sales").first().n == 2


def test_tables_of_a_cluster_go_to_its_warehouse_unless_set_otherwise():
    settings = {"spark.sql.warehouse.dir": "hdfs://shared/warehouse/"}
    session = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077"), conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))
    assert output_root(session, "/landed").startswith("hdfs://shared/warehouse/kennel/")
    settings["spark.kennel.outputRoot"] = "hdfs://shared/tables"
    assert output_root(session, "/landed").startswith("hdfs://shared/tables/")
