"""Token counts of the documents in flat token files.

Such a file holds token ids of a fixed width one after the other, with an
end-of-document id after each document and no index. Files are read in blocks by
many tasks; each finds the end-of-document ids of its block with one array
comparison. A document may span blocks, so a running maximum over the blocks'
last ends and a running sum of their numbers of ends (a prefix scan over one
small row per block) tell each block where its first document began and which
one it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kennel.session import scratch_path


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    files = [(f.getPath(), f.getLen()) for f in found if f.isFile()]
    return sorted((p.toString(), size) for p, size in files if not p.getName().startswith(("_", ".")))


def _ends(separator: int, width: int):
    """Positions of the end-of-document ids in blocks of files."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", row["path"]))
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(row["tokens"] * width, row["first"] * width), f"<u{width}")
                ends = np.flatnonzero(tokens == separator) + row["first"]
                after = row["first"] + len(tokens)
                # The last document of a file may lack its end.
                open_end = row["last"] and (not len(tokens) or tokens[-1] != separator)
                ends = np.append(ends, after) if open_end else ends
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["first"]]), pa.array([ends.tolist()], pa.list_(pa.int64())), pa.array([bool(open_end)])],
                    ["path", "first", "ends", "open_end"],
                )

    return scan


def document_lengths(
    spark: SparkSession, files: list[tuple[str, int]], separator: int, width: int = 2, block: int = 4_000_000
) -> DataFrame:
    """path, document, start, n_tokens and terminated of every document in (path, bytes) files.

    width is the number of bytes of a token id (little-endian, unsigned), block
    the number of tokens that a task reads at once. document counts from 0 in
    each file; n_tokens leaves out the end-of-document id, so an empty document
    has 0. terminated is false for a last document without that id. Empty files
    hold no document; a file that ends within a token is an error.
    """
    if broken := [path for path, size in files if size % width]:
        raise ValueError(f"not a whole number of {width}-byte tokens: {broken[0]}")
    tokens = F.col("size") / width
    blocks = (
        spark.createDataFrame(files, "path string, size long")
        .where("size > 0")
        .select("path", tokens.cast("bigint").alias("all"), F.explode(F.sequence(F.lit(0), (tokens - 1).cast("bigint"), F.lit(block))).alias("first"))
        .select("path", "first", F.least(F.lit(block), F.col("all") - F.col("first")).alias("tokens"), (F.col("first") + block >= F.col("all")).alias("last"))
    )
    path = scratch_path(spark, "document-ends")
    tasks = max(1, sum(-(-size // (width * block)) for _, size in files))
    scan = _ends(separator, width)
    blocks.repartition(tasks, "path", "first").mapInArrow(scan, "path string, first bigint, ends array<bigint>, open_end boolean").write.parquet(path)
    found = spark.read.parquet(path)
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last_end"))
    offsets = summary.select(
        "path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.coalesce(F.max("last_end").over(before), F.lit(-1)).alias("end_before")
    )
    placed = found.join(offsets, ["path", "first"])
    starts = F.concat(F.array("end_before"), F.col("ends"))
    documents = placed.select("path", "earlier", "open_end", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(starts.alias("before"), F.col("ends").alias("end"))).alias("i", "d"))
    return documents.where("d.end IS NOT NULL").select(
        "path",
        (F.col("earlier") + F.col("i")).alias("document"),
        (F.col("d.before") + 1).alias("start"),
        (F.col("d.end") - F.col("d.before") - 1).alias("n_tokens"),
        (~F.col("open_end") | (F.col("i") < F.col("n") - 1)).alias("terminated"),
    )
