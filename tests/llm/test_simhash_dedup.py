"""SimHash groups against all-pairs comparison, on small made-up texts and fingerprints."""

from __future__ import annotations

import random

import xxhash

from kennel.llm.simhash_dedup import fingerprint_groups, near_duplicates


def _slow_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _components(prints, distance):
    comp = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance and comp[a] is not comp[b]:
                comp[a] |= comp[b]
                for x in comp[b]:
                    comp[x] = comp[a]
    return comp


def test_documents_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (None, "one two"), (905, "É é ß")]
    for d in range(60):
        words = [rng.choice("the of cat Dog läuft 17 x".split()) for _ in range(rng.randrange(1, 60))]
        rows += [(3 * d, " ".join(words)), (3 * d + 1, "\t".join(words)), (3 * d + 2, " ".join(words[:-1] + ["new"]))]
    rows += rows[:4]
    got = near_duplicates(spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, component int")).collect()
    slow = {(d, t): _slow_fingerprint(t) for d, t in rows}
    comp = _components(set(slow.values()), 4)
    smallest = lambda p: min(d for (d, _), q in slow.items() if d is not None and q in comp[p])
    assert sorted([(r.doc_id, r.fingerprint, r.component_id) for r in got], key=str) == sorted(
        [(d, f"{slow[d, t]:016x}", smallest(slow[d, t])) for d, t in rows], key=str
    )


def test_large_cells_are_cut_into_blocks(spark):
    rng = random.Random(2)
    prints = {0}
    for _ in range(8):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))) & (1 << 64) - 1 for _ in range(50)}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    found = fingerprint_groups(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), block=10).collect()
    label = {r.node: r.component for r in found}
    comp = _components(prints, 4)
    for s, p in signed.items():
        assert label.get(s, s) == min(t for t, q in signed.items() if q in comp[p])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
