"""Streams over the landing tables equal the batch results, and reruns add nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kennel import jobs
from kennel.plans import conform as C
from kennel.schemas import FEED_NAMES
from kennel.sources.landing import read_feed_files, read_feed_text, read_feed_typed


def test_streams_go_on_after_a_restart_and_read_each_file_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    typed, text = read_feed_typed(spark, folder), read_feed_text(spark, folder)
    land = tempfile.mkdtemp(prefix="kennel-landed-")
    noon = typed.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    for part in (F.col("loaded_at") >= noon, F.col("loaded_at") < noon):
        # The later half lands first, so the earliest copies of repeated rows arrive last.
        typed.where(part).write.mode("append").parquet(f"{land}/feed_typed.parquet")
        text.where(part).write.mode("append").parquet(f"{land}/feed_text.parquet")
        read_feed_files(spark, folder).write.mode("overwrite").parquet(f"{land}/feed_files.parquet")
        got = {name: getattr(jobs, name)(spark, land) for name in ("stream_ingest_to_staging", "stream_late_rows", "stream_dedup_rows")}
        daily = jobs.stream_store_daily_revenue(spark, land)
    C.stage_conformed_feed(typed, text).write.parquet(f"{land}/staging")
    batch = spark.read.parquet(f"{land}/staging")
    assert same_rows(got["stream_ingest_to_staging"], batch)
    assert daily.agg(F.sum("rows")).first()[0] + got["stream_late_rows"].count() == batch.count()
    first = batch.groupBy(*FEED_NAMES).agg(F.min(F.struct("loaded_at", "source_file")).alias("f"))
    assert same_rows(got["stream_dedup_rows"], first.select(*FEED_NAMES, "f.source_file", "f.loaded_at"))


def same_rows(left, right) -> bool:
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()
