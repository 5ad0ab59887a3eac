"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at a small bit distance are found by embedding each one into
counts: the fingerprint is cut into two-bit segments and each segment is
replaced by its number of set bits. Flipping one bit moves one count by one, so
the Manhattan distance of two count vectors is at most the bit distance. The
range join runs over a grid of these vectors: with the segments dealt into
groups, two vectors at Manhattan distance d agree in all but d groups, so they
meet in a grid cell of at least one choice of the remaining groups. Pairs that
meet are filtered by Manhattan distance first and then by exact bit distance.

Only distinct fingerprints are compared, so exact copies cost nothing, and a
cell returns one link per fingerprint joined to others, never all its pairs. A
cell too large for one task is cut into blocks, and every two blocks meet in a
task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.operators.components import connected_components
from kennel.llm.worker import send_small_batches
from kennel.session import scratch_path

_LOW_BITS = 0x5555555555555555
_PAIRS_HELD = 1_000_000


def _fingerprint(text: bytes, shingle: int) -> int:
    """Majority of each bit over the hashes of all word shingles; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s : e - 1], 42) for s, e in zip(starts, ends[shingle - 1 :] or ends[-1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(text, shingle: int = 4):
    """Column of 64-bit SimHash fingerprints of a text column.

    A-Z are lower-cased; words are runs of bytes other than white space;
    shingles are joined by a space and hashed by XXH64 with seed 42. A text
    with fewer words than a shingle is one shingle.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint((t.as_py() or "").encode(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(of, "bigint")(text)


def _counts(fingerprint):
    """The two-bit segments' numbers of set bits, written as 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    high = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(high).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(high).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(groups: int, distance: int) -> list[int]:
    """For each choice of groups - distance groups, the mask of their segments (signed)."""
    parts = [sum(3 << (2 * s) for s in range(g, 32, groups)) for g in range(groups)]
    masks = [sum(chosen) for chosen in combinations(parts, groups - distance)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _joined(key: np.ndarray, code: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is connected to within its cell.

    key is sorted; fingerprints are compared at growing offsets while keys agree.
    """
    label = np.arange(len(key))
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def connect() -> None:
        nonlocal label
        a, b = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        while True:
            la, lb = label[a], label[b]
            open_ = la != lb
            if not open_.any():
                return
            a, b, la, lb = a[open_], b[open_], la[open_], lb[open_]
            np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
            while (label[label] != label).any():
                label = label[label]

    offset, at, pairs = 1, np.arange(len(key)), 0
    while True:
        at = at[at < len(key) - offset]
        at = at[key[at] == key[at + offset]]
        if not len(at):
            break
        near = at[np.bitwise_count(code[at] ^ code[at + offset]) <= distance]
        near = near[np.bitwise_count(value[near] ^ value[near + offset]) <= distance]
        near = near[label[near] != label[near + offset]]
        if len(near):
            held.append((near, near + offset))
            pairs += len(near)
        if pairs > _PAIRS_HELD:
            connect()
            pairs = 0
        offset += 1
    if held:
        connect()
    return label


def _cell_links(distance: int):
    """Links inside the cells of sorted (cell, code, fingerprint) rows, each cell kept whole."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]

        def found(rows: list[np.ndarray]) -> pa.RecordBatch:
            label = _joined(*rows, distance)
            moved = np.flatnonzero(label != np.arange(len(label)))
            value = rows[2].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(value[moved]), pa.array(value[label[moved]])], ["a", "b"])

        for batch in batches:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy().view(np.uint64)]
            rows = [np.concatenate(x) for x in zip(rest, new, strict=True)]
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            rest = [x[cut:] for x in rows]
            yield found([x[:cut] for x in rows])
        yield found(rest)

    return links


def fingerprint_groups(prints: DataFrame, distance: int = 4, groups: int = 7, block: int = 2048) -> DataFrame:
    """(node, component) of fingerprints linked to others within `distance` bits.

    prints holds one distinct bigint column, fingerprint. More groups make
    smaller cells for larger corpora and write more rows per fingerprint.
    """
    masks = F.array(*[F.lit(m) for m in _cell_masks(groups, distance)])
    coded = prints.select("fingerprint", _counts(F.col("fingerprint")).alias("code"))
    cells = coded.select(F.explode(masks).alias("mask"), "code", "fingerprint").select(
        F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("code"))).alias("cell"), "code", "fingerprint"
    )
    large = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block).select(
        "cell", F.ceil(F.col("n") / block).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = cells.join(large, "cell", "left").withColumn("_other", other).select(
        F.when(F.col("_other") < 0, F.col("cell"))
        .otherwise(F.xxhash64("cell", F.least(own, "_other"), F.greatest(own, "_other")))
        .alias("cell"),
        "code",
        "fingerprint",
    )
    links = tasks.repartition("cell").sortWithinPartitions("cell").mapInArrow(_cell_links(distance), "a bigint, b bigint")
    return connected_components(links, "a", "b")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of documents.

    documents needs doc_id and text. Documents link when their fingerprints
    differ in at most `distance` bits; component_id is the smallest doc_id
    reachable over links, the document's own included. Null and empty texts
    share fingerprint zero. A null doc_id is never chosen as component_id.
    """
    spark = documents.sparkSession
    send_small_batches(spark)
    path = scratch_path(spark, "fingerprints")
    documents.select("doc_id", fingerprints("text", shingle).alias("fingerprint")).write.parquet(path)
    prints = spark.read.parquet(path)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = fingerprint_groups(first.select("fingerprint"), distance).withColumnRenamed("node", "fingerprint")
    grouped = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_components(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
