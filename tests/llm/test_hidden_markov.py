"""Hidden Markov scores against direct formulas, on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kennel.llm.chains import Lockstep
from kennel.llm.hidden_markov import score_texts


def test_recursions_match_enumeration():
    rng = np.random.default_rng(3)
    start, change = rng.dirichlet([1, 1, 1]), rng.dirichlet([1, 1, 1], 3)
    lengths = np.array([3, 1, 4, 2])
    weights = rng.random((lengths.sum(), 3))
    steps = Lockstep(lengths)
    emission = np.empty_like(weights)
    emission[steps.position] = weights
    state, scale = steps.forward(emission, start, change)
    later = steps.backward(emission, scale, change)
    moves = steps.changes(emission, state, later, scale, change)
    posterior, first, expected_moves = (state * later)[steps.position], 0, np.zeros((3, 3))
    for n in lengths.tolist():
        w, total, share = weights[first : first + n], 0, np.zeros((n, 3))
        own_moves = np.zeros((3, 3))
        for path in product(range(3), repeat=n):
            p = start[path[0]] * math.prod(w[i, s] for i, s in enumerate(path)) * math.prod(change[a, b] for a, b in zip(path, path[1:]))
            total += p
            share[range(n), path] += p
            for a, b in zip(path, path[1:]):
                own_moves[a, b] += p
        expected_moves += own_moves / total
        assert np.isclose(np.log(scale[steps.position][first : first + n]).sum(), np.log(total))
        assert np.allclose(posterior[first : first + n], share / total)
        first += n
    assert np.allclose(moves, expected_moves)


def test_base_scores_and_held_out_gain(spark):
    rng = random.Random(5)
    speech = [["the", "Cat", "of", "runs"], ["der", "Hund", "und", "läuft"]]
    rows = [(d, " ".join(rng.choice(speech[d % 2] + [f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(80)))) for d in range(300)]
    rows += [(900, None), (901, ""), (None, "the cat"), (902, "the " * 3000)] + rows[:2]
    frame = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, score int")
    got = score_texts(frame, F.col("doc_id") % 5 == 2).collect()
    tokens = lambda t: (t or "").lower().split() + ["</end>"]
    train = Counter(w for d, t in rows if d is None or d % 5 != 2 for w in tokens(t))
    n, v = sum(train.values()), len(train)
    expected = {}
    for d, t in rows:
        own = tokens(t)
        expected[d] = (len(own), sum(w in train for w in own), sum(math.log10((train[w] + 1) / (n + v + 1)) for w in own))
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known) == expected[r.doc_id][:2] and r.train_tokens == n
        assert r.base_score == pytest.approx(expected[r.doc_id][2])
        assert r.held_out == (r.doc_id is not None and r.doc_id % 5 == 2) and r.score < 0
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
