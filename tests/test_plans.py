"""Physical plans: no Python UDFs, distributed numbering, pushed-down scans, top-k."""

from __future__ import annotations

import os

import pytest

from kennel import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["product_top10_units", "customer_avg_check", "time_monthly_trend", "quality_quadrants", "store_geo_sales"],
)
def test_reports_use_no_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_plans_as_take_ordered(spark, folder):
    df = jobs.product_top10_units(spark, folder)
    assert "TakeOrderedAndProject" in _plan(df)


def test_staging_scan_prunes_columns(spark, folder):
    staging = jobs.stage_conformed_feed(spark, folder)
    plan = _plan(staging.select("product_name", "sale_quantity").where("sale_quantity > 3"))
    assert "ReadSchema: struct<product_name:string,sale_quantity:decimal(38,0),is_rejected:boolean>" in plan
    assert "PushedFilters" in plan


def test_surrogate_keys_avoid_a_single_partition_window(spark, folder):
    from pyspark.sql import functions as F

    from kennel.operators.keys import dense_key

    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    numbered = dense_key(df, ["k"], "key")
    lines = _plan(numbered).splitlines()
    # Only the per-partition row counts (one row per partition) are gathered in one place.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert any("HashAggregate(keys=[_key_part" in nxt for nxt in lines[i + 1 : i + 3]), line
    placed = df.repartitionByRange(4, "k")
    assert "rangepartitioning" in _plan(placed)
