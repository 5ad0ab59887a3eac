"""Removal of long passages that documents share.

A window is a fixed number of consecutive words. Every word covered by a
window that also starts in a document with a smaller id is removed, so the
first document keeps the passage. Windows are judged on the input as it came.

Comparing every window would move about as many rows as the corpus has words,
so the comparison works in two passes:

1. Each window is represented by its anchor, the smallest hash among its
   shorter word sequences. Neighbouring windows mostly share their anchor and
   form one run, so a text has about one run per twenty words, and equal
   windows always have equal anchors. Anchors are counted in a count-min
   sketch: each partition counts into cells, and the partial sketches are
   merged by addition. A cell can only overestimate, so a window whose cell
   counts one document occurs in one document.
2. Runs whose cell was counted more than once are grouped exactly. A run whose
   words all recur in a smaller document goes as a whole; only where two
   different runs share a cell are single windows hashed and grouped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm.words import find_words, range_hashes, text_slices
from kennel.llm.worker import send_small_batches
from kennel.session import scratch_path

# Two independent bases: window hashes are 128 bits wide.
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_RUNS = "array<struct<cell:bigint,run:bigint,start:int,windows:int>>"
_WINDOWS = "array<struct<a:bigint,b:bigint,start:int>>"
_KEPT = "struct<n_words:bigint,n_removed:bigint,kept_text:string>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, by doubling."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out


def _lists(counts: np.ndarray, fields: dict[str, np.ndarray]) -> pa.Array:
    """A list column of structs with counts[i] structs in row i."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields)))


def _anchor_runs(window: int, anchor: int, cells: int):
    """Function of a text column: the runs of windows that share an anchor."""

    def runs(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets)
            n, rows = len(words.starts), len(offsets) - 1
            if n < window:
                parts.append(_lists(np.zeros(rows, int), {"cell": np.zeros(0, np.int64), "run": np.zeros(0, np.int64), "start": np.zeros(0, np.int32), "windows": np.zeros(0, np.int32)}))
                continue
            hashes, position = words.hashes(), np.arange(n - anchor + 1)
            smallest = _smallest(range_hashes(hashes, position, position + anchor, _BASES[0]), window - anchor + 1)
            text = words.text_of_word()
            at = np.flatnonzero(text[: n - window + 1] == text[window - 1 :])  # windows inside one text
            new = np.ones(len(at), bool)
            new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(at)))
            start = at[first]
            run = range_hashes(hashes, start, start + count + window - 1, _BASES[1])
            parts.append(
                _lists(
                    np.bincount(text[start], minlength=rows),
                    {
                        "cell": (smallest[start] % np.uint64(cells)).astype(np.int64),
                        "run": run.view(np.int64),
                        "start": (start - words.first[text[start]]).astype(np.int32),
                        "windows": count.astype(np.int32),
                    },
                )
            )
        return pa.concat_arrays(parts) if parts else pa.array([], _list_type(("cell", "run"), ("start", "windows")))

    return runs


def _list_type(longs: tuple[str, ...], ints: tuple[str, ...]) -> pa.DataType:
    return pa.list_(pa.struct([(n, pa.int64()) for n in longs] + [(n, pa.int32()) for n in ints]))


def _window_hashes(window: int):
    """Function of texts and their contested runs: both hashes of every window of those runs."""

    def hashes(texts: pa.Array, runs: pa.Array) -> pa.Array:
        parts, row = [], 0
        for first, last, data, offsets in text_slices(texts):
            words = find_words(data, offsets)
            values = words.hashes()
            part = runs.slice(first, last - first)
            flat, counts = part.flatten(), np.diff(part.offsets.to_numpy())
            size = flat.field("windows").to_numpy()
            start = flat.field("start").to_numpy().astype(np.int64)
            text = np.repeat(np.arange(last - first), counts)
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            begin = np.repeat(start, size) + within
            at = begin + np.repeat(words.first[text], size)
            a, b = (range_hashes(values, at, at + window, base) for base in _BASES)
            per_text = np.bincount(np.repeat(text, size), minlength=last - first)
            parts.append(_lists(per_text, {"a": a.view(np.int64), "b": b.view(np.int64), "start": begin.astype(np.int32)}))
        return pa.concat_arrays(parts) if parts else pa.array([], _list_type(("a", "b"), ("start",)))

    return hashes


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Words of each text outside its spans of (start, words), joined by one space."""
    total, removed, kept = [], [], []
    for text, cuts in zip(texts, spans, strict=True):
        words = (text.as_py() or "").encode().split()
        total.append(len(words))
        if cuts.is_valid and len(cuts):
            keep = np.ones(len(words), bool)
            for cut in cuts.as_py():
                keep[cut["start"] : cut["start"] + cut["words"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept_text"])


def remove_shared_passages(documents: DataFrame, window: int = 50, anchor: int = 10, cells: int = 1 << 48) -> DataFrame:
    """documents with n_words, n_removed and kept_text: its words outside shared windows.

    documents needs doc_id and text; other columns pass through, except ones
    named like the three results, which are replaced. A null text counts as
    empty and a text shorter than the window keeps all its words. Rows with
    the same doc_id never remove each other's words, and a row without doc_id
    is neither cut nor compared. anchor is the length of the sequences that
    represent a window, cells the width of the sketch.
    """
    spark = documents.sparkSession
    send_small_batches(spark)
    documents = documents.drop("n_words", "n_removed", "kept_text")
    row = F.xxhash64("doc_id", "text")
    texts = documents.select(row.alias("_row"), "doc_id", "text")

    runs_path = scratch_path(spark, "runs")
    runs = F.arrow_udf(_anchor_runs(window, anchor, cells), _RUNS)
    texts.where("doc_id IS NOT NULL").select("_row", "doc_id", F.inline(runs("text"))).write.parquet(runs_path)
    runs = spark.read.parquet(runs_path)

    sketch = runs.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    repeated_path = scratch_path(spark, "repeated-runs")
    runs.join(sketch, "cell").write.parquet(repeated_path)
    repeated = spark.read.parquet(repeated_path)

    # The smallest document of each run, and whether other runs share its cell.
    groups = repeated.groupBy("cell", "run").agg(F.min("doc_id").alias("first_doc"))
    cell_runs = groups.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    judged_path = scratch_path(spark, "judged-runs")
    repeated.join(groups, ["cell", "run"]).join(
        cell_runs.withColumn("contested", F.lit(True)), "cell", "left"
    ).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    whole = judged.where("first_doc < doc_id").select(
        "_row", F.struct("start", (F.col("windows") + window - 1).alias("words")).alias("span")
    )

    # Runs that no smaller document repeats as a whole may still share single windows.
    open_runs = judged.where("first_doc = doc_id AND contested").groupBy("_row", "doc_id").agg(
        F.collect_set(F.struct("start", "windows")).alias("_runs")
    )
    hashed = F.arrow_udf(_window_hashes(window), _WINDOWS)
    windows_path = scratch_path(spark, "windows")
    texts.select("_row", "text").join(open_runs, "_row").select(
        "_row", "doc_id", F.inline(hashed("text", "_runs"))
    ).write.parquet(windows_path)
    windows = spark.read.parquet(windows_path)
    first = windows.groupBy("a", "b").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where(
        "first_doc < last_doc"
    )
    single = windows.join(first, ["a", "b"]).where("first_doc < doc_id").select(
        "_row", F.struct("start", F.lit(window).alias("words")).alias("span")
    )

    spans = whole.unionByName(single).groupBy("_row").agg(F.collect_set("span").alias("_spans"))
    cut = F.arrow_udf(_cut, _KEPT)
    joined = documents.withColumn("_row", row).join(spans, "_row", "left")
    return joined.withColumn("_kept", cut("text", "_spans")).select(
        *[joined[c] for c in documents.columns], "_kept.n_words", "_kept.n_removed", "_kept.kept_text"
    )


def shared_passages(spark, sf_dir: str) -> DataFrame:
    """Words of every document that remain once passages of smaller documents are removed, as a digest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
