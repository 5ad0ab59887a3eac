"""Passage removal against a direct comparison of all windows, on small made-up texts."""

from __future__ import annotations

import random

from kennel.llm.substring_dedup import remove_shared_passages


def _brute_force(rows, window):
    texts = [(d, (t or "").split()) for d, t in rows]
    first = {}
    for d, words in texts:
        for i in range(len(words) - window + 1):
            if d is not None:
                key = tuple(words[i : i + window])
                first[key] = min(first.get(key, d), d)
    out = []
    for d, words in texts:
        gone = set()
        for i in range(len(words) - window + 1):
            if d is not None and first[tuple(words[i : i + window])] < d:
                gone.update(range(i, i + window))
        out.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "bé", "the", "of", "x1", "längt"])
    passages = [[word() for _ in range(rng.randrange(8, 40))] for _ in range(6)]
    rows = [(None, " ".join(passages[0])), (900, None), (901, ""), (902, "short text"), (903, "a " * 60), (904, "a " * 70)]
    for d in range(80):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choice(passages)[rng.randrange(4) :] if rng.random() < 0.5 else [word() for _ in range(rng.randrange(30))]
        rows.append((d, "\n ".join(words)))
    rows += rows[-3:]  # repeated rows
    rows.append((rows[10][0], "another text under a known id " + " ".join(passages[1])))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, cell string, n_words int")
    got = remove_shared_passages(documents, window=8, anchor=3)
    assert got.columns == ["doc_id", "text", "cell", "n_words", "n_removed", "kept_text"]
    found = sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()], key=str)
    assert found == _brute_force(rows, 8)


def test_empty_table(spark):
    assert remove_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
