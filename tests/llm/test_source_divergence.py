"""Distances between sources against a dense computation over all terms, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from kennel.llm import source_divergence as S

SCHEMA = "lang string, source string, text string, term string, n int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(term: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)


def _expected(rows, least, top):
    docs = [(lang or "", source or "", [_lower(t) for t in TERM.findall(text or "")]) for lang, source, text, *_ in rows]
    out = []
    for lang in {d[0] for d in docs}:
        counts, seen = defaultdict(Counter), Counter()
        for other, source, terms in docs:
            if other == lang:
                counts[source].update(terms)
                seen.update(set(terms))
        kept = sorted(t for t in seen if seen[t] >= least)

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def distance(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum(distance(p[s][t], p[o][t]) for t in kept), o) for o in counts if o != s]
            terms = [(-distance(p[s][t], q[t]), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def _got(df):
    return sorted((r.lang, r.source, r.part, r.item, r.value, r.rank) for r in df.collect())


def _rows():
    rng = random.Random(3)
    words = ["the", "The", "cat", "ÉTÉ", "été", "x9y", "don't", "水の", "rare", "zz", "a_b", " "]
    rows = []
    for _ in range(150):
        text = " ".join(rng.choice(words[: rng.randrange(3, len(words))]) for _ in range(rng.randrange(30)))
        rows.append((rng.choice(["en", "de", "en", None]), rng.choice(["a", "b", "c", "é", None, ""]), text, "t", 1))
    rows += [("en", rng.choice("abc"), "one hot text of the corpus", "t", 1) for _ in range(80)]
    rows += [("fr", "a", None, "t", 1), ("fr", "b", "", "t", 1), ("it", "only", "uno due " * 20_000, "t", 1), ("en", "d", "123 !", "t", 1)]
    return rows + rows[:10]


def test_matches_a_dense_computation(spark):
    rows = _rows()
    assert _got(S.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5))) == _expected(rows, 10, 10)


def test_small_slices_and_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(S, "_CELLS", 20)
    monkeypatch.setattr(S, "_BLOCK", 2)
    rows = _rows()
    assert _got(S.source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=1, top=2)) == _expected(rows, 1, 2)


def test_empty_table(spark):
    assert S.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
