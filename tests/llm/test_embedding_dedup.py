"""Embedding links against all-pairs cosines, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from kennel.llm.embedding_dedup import _audit, link_embeddings


@pytest.mark.parametrize("shard", [4096, 25])
def test_matches_all_pairs(spark, shard):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(90, 16))
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(base)]
    for i in range(90, 260):
        near = base[rng.integers(12)] + rng.normal(size=16) * 0.15
        rows.append((i, near.tolist(), int(rng.integers(3))))
    rows += [(300, rows[5][1], 2), (301, rows[5][1], 2), (302, rows[5][1], None), (303, None, 1), (304, [0.0] * 16, 1), (305, [float("nan")] * 16, 1), (306, [None] * 16, 1), (307, [1.0], 1), (308, [], 1)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame([(*r, True) for r in rows], "vec_id long, embedding array<float>, label int, kept boolean"), shard=shard).collect()}
    ok = [r for r in rows if r[0] < 302]
    unit = np.float32([r[1] for r in ok]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in ok])
    link = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(link, False)
    component = np.arange(len(ok))
    for _ in ok:
        component = np.minimum(component, np.where(link, component, len(ok)).min(axis=1))
    for i, r in enumerate(ok):
        assert (got[r[0]].n_links, got[r[0]].component_id) == (link[i].sum(), ok[component[i]][0])
        assert got[r[0]].kept == (r[0] == got[r[0]].component_id)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(302, 309))
    assert got[0].audited_recall == pytest.approx(1)


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_audit_shows_lost_links(spark):
    """Ten pairs of near vectors among forty single ones; every vector has three copies."""
    vectors = np.eye(60)
    vectors[1:20:2] = vectors[0:20:2] + 0.1 * vectors[1:20:2]
    nodes = spark.createDataFrame([(i, "a", v.tolist(), 3) for i, v in enumerate(vectors)], "node long, kind string, embedding array<double>, copies long")

    def recall(pairs_found: int) -> float:
        links = [(i, 2 + 3 * (i < 2 * pairs_found)) for i in range(60)]
        return _audit(nodes, spark.createDataFrame(links, "node long, n_links long"), 0.93, 100)

    assert [recall(n) for n in (10, 5, 0)] == pytest.approx([1, 0.5, 0])
