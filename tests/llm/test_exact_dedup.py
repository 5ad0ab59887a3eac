"""Groups of identical texts against a plain dictionary, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kennel.llm.exact_dedup import document_copies, duplicate_groups

SCHEMA = "doc_id long, text string, digest int, row string, stays int"


def _expected(rows, pick):
    groups = defaultdict(list)
    for d, t, *_ in rows:
        groups[t or ""].append(d)
    out = []
    for text, ids in groups.items():
        known = [d for d in ids if d is not None]
        stays = pick(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(d, stays, len(ids), digest) for d in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("fan_in", [2, 16])
def test_matches_a_dictionary(spark, keep, pick, fan_in):
    rng = random.Random(8)
    # Copies of every size, one of them a third of all rows, in any partition.
    texts = ["hot text"] * 70 + [f"text {rng.randrange(60)}" for _ in range(100)]
    texts += ["", None, " ", "Hot text", "hot text ", "é", "é", "long " * 50_000, "long " * 50_000 + "x"]
    rng.shuffle(texts)
    rows = [(i * 7 % 1000 - 300, t, 1, "r", 2) for i, t in enumerate(texts)]
    rows += rows[:5] + [(None, "hot text", 1, "r", 2), (None, "alone", 1, "r", 2), (None, "alone", 1, "r", 2)]
    got = duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(13), keep, fan_in).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=repr) == _expected(rows, pick)
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table_and_unknown_rule(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(none).count() == 0
    with pytest.raises(ValueError, match="newest"):
        duplicate_groups(none, keep="newest")


def test_documents_keep_their_largest_id(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (3, "a"), (2, "a"), (4, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in document_copies(spark, str(tmp_path)).collect()}
    assert got == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 1, True)}
