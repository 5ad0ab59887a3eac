"""Leak search against a direct comparison of shingle sets, on small made-up texts."""

from __future__ import annotations

import random
import re

from kennel.llm.decontamination import leaked_items


def _set(text, size=5):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _size(item):
    return min(5, len(re.findall(r"\w+", item or ""))) or 5


def test_matches_brute_force(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "Über", "cat", "ran", "x9", "of", "sol", "été"])
    items = [(i, " ".join(word() for _ in range(rng.randrange(3, 30)))) for i in range(25)] + [(90, None), (91, ""), (92, "a b")]
    items.append((93, items[5][1]))
    docs = [(900, None), (901, ""), (None, "so " + items[6][1].upper())]
    for d in range(120):
        quoted = rng.choice(items)[1] or ""
        words = quoted.split()
        for _ in range(rng.randrange(3)):
            if words:
                words[rng.randrange(len(words))] = word()
        docs.append((d, " ".join([word() for _ in range(rng.randrange(200))] + ["--".join(words)] + [word()])))
    docs += docs[:5]
    got = leaked_items(
        spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(i, t, "z") for i, t in items], "item_id long, text string, doc_id string"),
    ).collect()
    expected = {
        (d, i, len(_set(q, _size(q))), len(_set(q, _size(q)) & _set(t, _size(q))))
        for d, t in docs
        for i, q in items
        if _set(q, _size(q)) and len(_set(q, _size(q)) & _set(t, _size(q))) >= 0.8 * len(_set(q, _size(q))) - 1e-9
    }
    assert expected
    assert sorted([(r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in got], key=str) == sorted(expected, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert leaked_items(docs, items).count() == 0
    assert leaked_items(spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string"), items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Name the capital"), (2, "\u6c34\u306e\u5316\u5b66\u5f0f\u306f\u4f55\u3067\u3059\u304b"), (3, "Why?")]
    docs = [(1, "so name: the capital!"), (2, "\u554f\u984c" + items[1][1] + "\u7b54\u3048"), (3, "name a capital"), (4, "\u6c34\u306f\u4f55\u3067\u3059\u304b")]
    got = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (2, 2)]
