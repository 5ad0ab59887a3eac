"""Documents of flat token files against splitting them in memory; tokens are made up."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest

from kennel.llm.token_files import document_lengths, list_files


def test_matches_splitting_in_memory(spark):
    rng, folder, expected = random.Random(3), tempfile.mkdtemp(prefix="kennel-tokens-"), []
    for name in ("a", "b", "c", "d"):
        docs = [[rng.randrange(3, 60_000) for _ in range(rng.choice([0, 1, 5, 40]))] for _ in range(30)] if name != "d" else []
        flat = [t for doc in docs for t in [*doc, 2]]
        if name == "b":
            flat, docs = [*flat, 7, 8], [*docs, [7, 8]]
        np.array(flat, "<u2").tofile(f"{folder}/{name}.bin")
        start = 0
        for i, doc in enumerate(docs):
            expected.append((name, i, start, len(doc), not (name == "b" and i == len(docs) - 1)))
            start += len(doc) + 1
    got = document_lengths(spark, list_files(spark, folder), separator=2, block=17).collect()
    assert sorted((r.path[-5], r.document, r.start, r.n_tokens, r.terminated) for r in got) == expected


def test_no_files_and_broken_files(spark):
    assert document_lengths(spark, [], separator=2).count() == 0
    with pytest.raises(ValueError, match="whole number"):
        document_lengths(spark, [("x", 3)], separator=2)
