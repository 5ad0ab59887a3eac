"""The corpus pipeline on small made-up tables with one planted case per stage."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest

_DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeinstlo") for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up labels, and a benchmark with a long item and one of a single common word."""
    folder = tempfile.mkdtemp(prefix="kennel-corpus-")
    spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, _prose(random.Random(1), 20)), (2, "why"), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    rng = random.Random(2)
    a, b, c, d = (_prose(rng, 80) for _ in range(4))
    rows = [(7, a), (7, a), (3, a), (None, a), (5, b), (5, b), (5, c), (None, d), (None, d), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", str(n), 1) for n, (i, t) in enumerate(rows)], _DOCUMENTS)
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs.withColumn("component_id", docs.source), folder)
    assert kept.columns == [*docs.columns, "component_id"]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [(3, a), (5, b), (5, c), (None, d), (8, "")]))


def test_only_rows_that_hold_a_long_item_leave(spark, folder):
    item = _prose(random.Random(1), 20)
    rows = [(1, "and why not"), (2, f"so {item} there"), (2, "another text"), (None, item), (None, "why"), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 1) for i, t in rows], _DOCUMENTS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "and why not"), (2, "another text"), (None, "why"), (3, None)}


def test_stages_take_tables_without_rows(spark, folder):
    docs = spark.createDataFrame([], _DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_each_stage_takes_effect(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeinstlo") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", word(), word()]) for _ in range(n))
    texts = {d: prose(150) for d in range(60)}
    item, passage = prose(30), prose(70)
    texts[60] = texts[3] + " more"  # near copy
    texts[61] = f"{prose(80)} {item} {prose(80)}"  # quotes the benchmark
    texts[62], texts[63] = f"{prose(90)} {passage}", f"{passage} {prose(90)}"
    texts[64] = "BUY!! CHEAP!! " * 50
    texts[65] = prose(150)  # labelled toxic
    folder = tempfile.mkdtemp(prefix="kennel-corpus-")
    rows = [(d, t, "en", "made up", len(t)) for d, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d, int(d != 64), int(d == 65)) for d in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(texts) - set(out) == {60, 61, 64, 65}
    assert out[63] < 0.75 * out[62]
