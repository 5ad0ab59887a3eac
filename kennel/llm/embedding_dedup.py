"""Near-duplicate embeddings by a pruned neighbour graph.

Vectors with equal labels are dealt to overlapping shards, those of their
nearest pivots. In each shard every vector is joined to neighbours that no
closer neighbour already stands for (robust pruning), and the adjacency lists of
all shards are united into one flat graph. A greedy search walks it from each
shard's medoid towards every vector, widening its range until it arrives, and
then spreads over all vectors within the threshold. Connected vectors form
components, in which all links are counted exactly by double-precision cosines.
A bounded sample is compared with all vectors to audit the recall.

Equal vectors are handled once, and a crowded shard or component is cut into
blocks of which every two meet.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm.blocks import by_task, in_blocks
from kennel.operators.components import connected_components
from kennel.session import scratch_path

#: A close neighbour stands for a farther one if it is nearer to it by this factor.
_SLACK = 1.2
_DEGREE, _CANDIDATES = 24, 64


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a list column as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pruned(near: np.ndarray, order: np.ndarray, vectors: np.ndarray, threshold: float) -> list[int]:
    """Neighbours to keep among candidates in falling similarity; those over the threshold are never cut short."""
    kept: list[int] = []
    far = 1 - near
    while len(order) and (len(kept) < _DEGREE or near[0] >= threshold):
        best = order[0]
        kept.append(int(best))
        stay = _SLACK * (1 - vectors[order] @ vectors[best]) > far
        stay[0] = False
        order, near, far = order[stay], near[stay], far[stay]
    return kept


def _neighbours(threshold: float):
    def build(shard: pa.Table) -> pa.RecordBatch:
        node, vectors = shard.column("node").to_numpy(), _matrix(shard.column("embedding"))
        left, right = [], []
        for start in range(0, len(node), 512):
            near = vectors[start : start + 512] @ vectors.T
            near[np.arange(len(near)), start + np.arange(len(near))] = -2
            for i, row in enumerate(near):
                size = min(len(row) - 1, max(_CANDIDATES, int((row >= threshold).sum())))
                if size > 0:
                    top = np.argpartition(-row, size - 1)[:size]
                    top = top[np.argsort(-row[top], kind="stable")]
                    kept = _pruned(row[top], top, vectors, threshold)
                    left += [start + i] * len(kept)
                    right += kept
        at = [np.array(x, np.int64) for x in (left, right)]
        return pa.RecordBatch.from_arrays([pa.array(node[x]) for x in at], ["node", "neighbour"])

    return build


def _walk(goal: int, start: int, vectors: np.ndarray, graph: list[np.ndarray], threshold: float) -> list[int]:
    """Greedy search from the medoid for a vector; returns the vectors within the threshold met on the way.

    The search keeps its `reach` best finds and doubles that range until it
    arrives or has seen all it can. The vector itself always ends the list.
    """
    target, seen, reach, close = vectors[goal], {start}, 8, []
    first = float(vectors[start] @ target)
    open_, best = [(-first, start)], [first]
    while open_:
        distance, at = heapq.heappop(open_)
        if -distance >= threshold and at != goal:
            close.append(at)
        if at == goal:
            break
        if len(best) >= reach and -distance < best[0]:
            reach *= 2
        new = [v for v in graph[at].tolist() if v not in seen]
        if new:
            seen.update(new)
            for v, near in zip(new, (vectors[new] @ target).tolist(), strict=True):
                heapq.heappush(open_, (-near, v))
                heapq.heappush(best, near)
            while len(best) > reach:
                heapq.heappop(best)
    return [*close, goal]


def _links(threshold: float):
    def search(shard: pa.Table) -> pa.RecordBatch:
        node, vectors = shard.column("node").to_numpy(), _matrix(shard.column("embedding"))
        order = np.argsort(node)
        lists = shard.column("neighbours").combine_chunks()
        flat, ends = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
        at = np.minimum(np.searchsorted(node[order], flat), len(node) - 1)
        here, place = node[order][at] == flat, order[at]  # neighbours outside this shard are met in another
        graph = [place[a:b][here[a:b]] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
        group = list(range(len(node)))

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return i

        found = []
        for goal in range(len(node)):
            spread = _walk(goal, medoid, vectors, graph, threshold)
            while spread:  # only vectors that are not yet connected to the goal lead on
                at = spread.pop()
                near = np.append(graph[at], at)
                for v in near[vectors[near] @ vectors[goal] >= threshold].tolist():
                    if (a := root(goal)) != (b := root(v)):
                        group[b] = a
                        found.append((goal, v))
                        spread.append(v)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])

    return search


def _counts(threshold: float):
    def count(task: pa.Table) -> pa.RecordBatch:
        vectors, copies = _matrix(task.column("embedding")), task.column("copies").to_numpy()
        side, whole = task.column("side").to_numpy(), task.column("whole").to_numpy()[0]
        links = np.zeros(len(vectors), np.int64)
        for start in range(0, len(vectors), 1024):
            near = vectors[start : start + 1024] @ vectors.T >= threshold
            if whole:
                near[np.arange(len(near)), start + np.arange(len(near))] = False
            else:
                near &= side[start : start + 1024, None] != side
            links[start : start + 1024] = near @ copies
        return pa.RecordBatch.from_arrays([task.column("node").combine_chunks(), pa.array(links)], ["node", "links"])

    return count


def _shards(pivots: dict[str, np.ndarray], overlap: int):
    """Function of (group, embedding) columns: numbers of the nearest pivots of the same group."""

    def nearest(groups: pa.Array, embeddings: pa.Array) -> pa.Array:
        out = []
        for group, vector in zip(groups.to_pylist(), embeddings, strict=True):
            near = pivots.get(group)
            out.append([0] if near is None else np.argsort(-(near @ vector.values.to_numpy()), kind="stable")[:overlap].tolist())
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(nearest, "array<int>")


def _audit(nodes: DataFrame, found: DataFrame, threshold: float, size: int) -> float:
    """Share of the true links of `size` vectors, chosen by hash, that were found; 1 if they have none.

    Only links between different vectors count, as copies are linked without a search.
    """
    sample = nodes.orderBy(F.xxhash64("node")).limit(size).select("node", "kind", "embedding", "copies").toPandas()
    wanted = {k: (g["node"].to_numpy(), np.stack([np.asarray(e, float) / np.linalg.norm(np.asarray(e, float)) for e in g["embedding"]])) for k, g in sample.groupby("kind")}

    def links(kinds: pa.Array, embeddings: pa.Array, copies: pa.Array) -> pa.Array:
        out = []
        for kind, vector, n in zip(kinds.to_pylist(), embeddings, copies.to_pylist(), strict=True):
            if kind not in wanted:
                out.append(0)
                continue
            v = vector.values.to_numpy().astype(float)
            out.append(int((wanted[kind][1] @ (v / np.linalg.norm(v)) >= threshold).sum()) * n)
        return pa.array(out, pa.int64())

    met = nodes.agg(F.sum(F.arrow_udf(links, "bigint")("kind", "embedding", "copies"))).first()[0] or 0
    # Each audited vector has met itself and its copies, too.
    copies = int(sample["copies"].sum())
    ids = nodes.sparkSession.createDataFrame([(int(i),) for i in sample["node"]], "node long")
    linked = found.join(F.broadcast(ids), "node").agg(F.sum("n_links")).first()[0] or 0
    return (linked - (copies - len(sample))) / (met - copies) if met > copies else 1.0


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.93, shard: int = 4096, overlap: int = 3, audited: int = 256
) -> DataFrame:
    """vec_id, n_links, component_id, kept and audited_recall for every row of vectors.

    vectors needs vec_id, embedding and label. Rows link when their labels are
    equal and their cosine reaches the threshold. Vectors that are null, zero or
    hold null or non-finite components link with nothing, nor do rows without
    label or with a different number of components. component_id is the smallest
    vec_id reachable over links; repeated rows count as vectors of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    kind = F.concat_ws(":", "label", F.size("embedding"))
    keyed = rows.select("vec_id", kind.alias("kind"), "embedding", usable.alias("usable"), F.xxhash64("label", "embedding").alias("same"))
    nodes_path = scratch_path(spark, "vectors")
    keyed.where("usable").groupBy("same").agg(
        F.first("kind").alias("kind"), F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
    ).withColumnRenamed("same", "node").write.parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)

    chosen = nodes.where(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shard)) == 0).select("kind", "embedding").toPandas()
    pivots = {k: np.stack([np.asarray(e) / np.linalg.norm(e) for e in g["embedding"]]) for k, g in chosen.groupby("kind")}
    members = nodes.select("node", "kind", "embedding", F.explode(_shards(pivots, overlap)("kind", "embedding")).alias("pivot"))
    members = in_blocks(members.withColumn("shard", F.xxhash64("kind", "pivot")), "shard", "node", 4 * shard)
    members_path, graph_path = scratch_path(spark, "shards"), scratch_path(spark, "neighbours")
    members.select("task", "node", "embedding").write.parquet(members_path)
    members = spark.read.parquet(members_path)
    edges = by_task(members, _neighbours(threshold), "node bigint, neighbour bigint", "node", "embedding")
    edges.groupBy("node").agg(F.collect_set("neighbour").alias("neighbours")).write.parquet(graph_path)
    graph = members.join(spark.read.parquet(graph_path), "node", "left")
    links = by_task(graph, _links(threshold), "a bigint, b bigint", "node", "embedding", "neighbours")
    components = connected_components(links, "a", "b")

    grouped = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped_path, found_path = scratch_path(spark, "components-of-vectors"), scratch_path(spark, "links-of-vectors")
    grouped.write.parquet(grouped_path)
    grouped = spark.read.parquet(grouped_path)
    crowd = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("size"))
    linked = grouped.join(crowd.where("size > 1").select("component"), "component", "left_semi")
    counted = by_task(
        in_blocks(linked, "component", "node", shard), _counts(threshold), "node bigint, links bigint", "node", "embedding", "copies", "side", "whole"
    )
    counted = counted.groupBy("node").agg(F.sum("links").alias("links"))
    grouped.join(crowd, "component").join(counted, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    recall = _audit(nodes, found, threshold, audited)

    own = F.when(F.col("usable"), F.col("same")).alias("node")
    return keyed.select("vec_id", own).join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("bigint").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def embedding_components(spark, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
