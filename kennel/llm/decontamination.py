"""Benchmark items quoted inside training documents.

An item counts as leaked when at least a given share of its word shingles
(0.8 by default) occurs in one document, however long the document is. Items
are partitioned by size, their number of distinct shingles: of an item with n
shingles, the k smallest hashes form its MinHash sketch, where k is one more
than the number of shingles a leak may lack. An item shorter than a shingle is
one by itself: its whole word sequence. At least one sketch hash of every
leaked item therefore occurs in the document, so the search over the small
sketches misses none. Candidates are then verified on the shingles themselves.

Everything is made of built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A letter, with its marks, of a script that puts no spaces between words.
_UNSPACED = r"([\p{L}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]\p{M}*)"


def _words(text: str) -> Column:
    """Lower-cased runs of letters, marks and digits, or single letters of unspaced scripts; an empty array for null."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    return F.coalesce(F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), ""), F.array().cast("array<string>"))


def word_count(text: str) -> Column:
    """Number of words in a text column, as items and documents are compared by them; 0 for null."""
    return F.size(_words(text))


def _runs(words: Column, size: int, combine) -> Column:
    """combine(word, next word, ...) for every `size` consecutive words."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: combine(word, *[F.get(words, i + j) for j in range(1, size)]))


def _shingles(text: str, sizes: list[int], combine) -> Column:
    """Runs of each of the sizes in a text.

    The words are bound as a lambda variable: as a plain column the optimizer
    would inline them, and split the text again for every word.
    """

    def of(words: Column) -> Column:
        return F.concat(*[_runs(words, size, combine) for size in sizes])

    return F.get(F.transform(F.array(_words(text)), of), F.lit(0))


def _item_shingles(text: str, size: int, combine) -> Column:
    """Runs of `size` words, or the one run of all words if there are fewer."""

    def of(words: Column) -> Column:
        runs = _runs(words, size, combine)
        for fewer in range(1, size):
            runs = F.when(F.size(words) == fewer, _runs(words, fewer, combine)).otherwise(runs)
        return runs

    return F.get(F.transform(F.array(_words(text)), of), F.lit(0))


def leaked_items(documents: DataFrame, benchmark: DataFrame, shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, n_shingles, n_shared, containment) of items found in documents.

    documents needs doc_id and text, benchmark item_id and text; other columns
    are ignored. Letter case, punctuation and white space do not matter.
    n_shingles counts an item's distinct shingles, n_shared those the document
    holds; an item shorter than a shingle has one, and matches wherever all its
    words stand in a row. Null or empty texts match nothing. A document row without doc_id is
    reported with a null doc_id; repeated rows and pairs are reported once.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("_row"), "doc_id", "text")
    joined = lambda *words: F.concat_ws(" ", *words)
    items = benchmark.select(
        "item_id",
        F.array_distinct(_item_shingles("text", shingle, joined)).alias("_item"),
        F.array_sort(F.array_distinct(_item_shingles("text", shingle, F.xxhash64))).alias("_hashes"),
    ).where(F.size("_item") > 0)
    lengths = benchmark.select(word_count("text").alias("n")).where(F.col("n").between(1, shingle - 1)).distinct()
    sizes = [shingle, *sorted(row.n for row in lengths.collect())]
    may_lack = F.floor(F.size("_item") * F.lit(1 - containment) + 1e-9).cast("int")
    sketches = items.select("item_id", F.explode(F.slice("_hashes", F.lit(1), may_lack + 1)).alias("_hash"))
    hashes = texts.select("_row", F.explode(_shingles("text", sizes, F.xxhash64)).alias("_hash"))
    candidates = hashes.join(sketches, "_hash").select("_row", "item_id").distinct()
    held = (
        texts.join(candidates, "_row")
        .join(items, "item_id")
        .select(
            "doc_id",
            "item_id",
            F.size("_item").alias("n_shingles"),
            F.size(F.array_intersect("_item", _shingles("text", sizes, joined))).alias("n_shared"),
        )
    )
    return (
        held.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(F.col("containment") >= containment - 1e-9)
        .distinct()
    )


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it that was found."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
