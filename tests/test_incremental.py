"""Incremental loads: restarts neither lose nor double files; keys and history by rule."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kennel.plans import conform as C
from kennel.plans import incremental as I
from kennel.schemas import TEXT_LANDING_SCHEMA
from kennel.sources.landing import read_feed_text, read_feed_typed
from tests.feed_rows import typed_frame, typed_row


def day(d: int) -> dt.datetime:
    return dt.datetime(2023, 1, d, 8, 0)


def test_loader_restarts_without_loss_or_duplicates(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    typed, text = read_feed_typed(spark, folder), read_feed_text(spark, folder)
    loader = I.IncrementalLoader(spark, tempfile.mkdtemp(prefix="kennel-inc-"))
    cutoffs = I.load_cutoffs(typed, text, 3)
    loader.run(typed, text, loaded_before=cutoffs[0])
    # A run stopped after writing its batch but before committing: the rerun replaces it.
    staged = C.typed_to_staging(typed).withColumn("_source_system", F.lit("typed"))
    staged.write.mode("overwrite").parquet(f"{loader.batches_path}/batch=2")
    for cutoff in cutoffs[1:]:
        loader.run(typed, text, loaded_before=cutoff)
    loader.run(typed, text)
    assert loader.run(typed, text) == 0
    expected = C.stage_conformed_feed(typed, text)
    got = loader.staging()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def staged(spark, rows: list[dict]):
    return C.stage_conformed_feed(typed_frame(spark, rows), spark.createDataFrame([], TEXT_LANDING_SCHEMA))


def test_customer_keys_stay_when_later_loads_are_merged(spark):
    rows = [
        typed_row(id=1, customer_email="m@x", loaded_at=day(1)),
        typed_row(id=2, customer_email="b@x", loaded_at=day(1)),
        typed_row(id=3, customer_email="z@x", loaded_at=day(2)),
        typed_row(id=4, customer_email="b@x", loaded_at=day(3)),
        typed_row(id=5, customer_email="a@x", loaded_at=day(3)),
    ]
    expected = {"b@x": 1, "m@x": 2, "z@x": 3, "a@x": 4}
    at_once = I.CustomerTables(spark, tempfile.mkdtemp(prefix="kennel-keys-"))
    assert {r.customer_email: r.customer_id for r in at_once.merge_keys(staged(spark, rows)).collect()} == expected
    root = tempfile.mkdtemp(prefix="kennel-keys-")
    first = I.CustomerTables(spark, root).merge_keys(staged(spark, rows[:2]))
    # Each run opens the stored tables anew, as after a restart.
    for _ in range(2):
        merged = I.CustomerTables(spark, root).merge_keys(staged(spark, rows))
        assert {r.customer_email: r.customer_id for r in merged.collect()} == expected
    assert {r.customer_email: r.customer_id for r in first.collect()} == {"b@x": 1, "m@x": 2}


def test_history_is_the_same_merged_in_parts_or_at_once(spark):
    rows = [
        typed_row(id=1, customer_email="a@x", customer_country="PL", loaded_at=day(1)),
        typed_row(id=9, customer_email="b@x", customer_country="PL", loaded_at=day(1)),
        typed_row(id=2, customer_email="a@x", customer_country="PL", loaded_at=day(2)),
        typed_row(id=4, customer_email="a@x", customer_country="DE", loaded_at=day(3)),
        # Lands later on a day that was merged already, and decides that day's values.
        typed_row(id=3, customer_email="a@x", customer_country="FR", loaded_at=day(3)),
        typed_row(id=5, customer_email="a@x", customer_country="PL", loaded_at=day(4)),
    ]
    expected = [
        ("a@x", "2023-01-01", "2023-01-03", "PL", False),
        ("a@x", "2023-01-03", "2023-01-04", "FR", False),
        ("a@x", "2023-01-04", "None", "PL", True),
        ("b@x", "2023-01-01", "None", "PL", True),
    ]

    def versions(df):
        return sorted((r.customer_email, str(r.valid_from), str(r.valid_to), r.customer_country, r.is_current) for r in df.collect())

    root = tempfile.mkdtemp(prefix="kennel-history-")
    for n in (1, 4, 6, 6):
        merged = I.CustomerTables(spark, root).merge_history(staged(spark, rows[:n]))
    assert versions(merged) == expected
    at_once = I.CustomerTables(spark, tempfile.mkdtemp(prefix="kennel-history-"))
    assert versions(at_once.merge_history(staged(spark, rows))) == expected
