"""How far the vocabulary of each source of a language is from the others.

Texts that occur more than once in a language are collapsed first: a text is
split into terms once, and its counts are added for every source that has it,
weighted by how many copies each source holds. Sources are then compared on the
terms that at least one of the two uses: what all other terms add depends only
on the totals of both sources and is added as one product.

All figures are whole numbers. A term's share in a source is its smoothed
frequency in parts of SHARE_UNIT, and the distance of two shares p and q is
(p - q)^2 / (p + q), rounded down.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.llm.worker import send_small_batches
from kennel.session import scratch_path

SHARE_UNIT = 1_000_000_000
#: Added to every count before shares are taken.
_SMOOTHING = 2
#: Terms counted in a task before their counts are handed on.
_HELD_TERMS = 400_000
#: Cells of a table of terms by sources in one task, and sources that it compares with all others.
_CELLS, _BLOCK = 100_000, 512

# Bytes that belong to a term (letters and everything beyond ASCII), with A-Z lower-cased; others become spaces.
_TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def distinct_texts(documents: DataFrame) -> DataFrame:
    """(lang, text, sources) with each text once per language; sources holds (source, copies) pairs.

    Copies are counted from digests alone, and meet their text afterwards.
    """
    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    digested = named.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (
        digested.groupBy("lang", "digest", "source")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("lang", "digest")
        .agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    )
    texts = digested.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "sources")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within a task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in counts.items():
            n = len(occurrences)
            columns = {
                "lang": pa.array([lang] * n, pa.string()),
                "source": pa.array([source] * n, pa.string()),
                "term": pa.array(occurrences.keys(), pa.binary()).cast(pa.string()),
                "n": pa.array(occurrences.values(), pa.int64()),
                "documents": pa.array([documents[term] for term in occurrences], pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)
        counts.clear()

    held = 0
    for batch in batches:
        for lang, text, sources in zip(*(batch.column(name) for name in ("lang", "text", "sources")), strict=True):
            terms = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
            once, pairs = None, sources.as_py()
            for pair in pairs:
                occurrences, documents = counts.setdefault((lang.as_py(), pair["source"]), (Counter(), Counter()))
                before = len(occurrences)
                if len(pairs) == 1 and pair["copies"] == 1:
                    occurrences.update(terms)
                    documents.update(set(terms))
                else:
                    once = once or Counter(terms)
                    for term, n in once.items():
                        occurrences[term] += n * pair["copies"]
                        documents[term] += pair["copies"]
                held += len(occurrences) - before
            if held > _HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def _shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of counts, by long division in three steps, none of which exceeds 64 bits."""
    whole = totals + _SMOOTHING * terms
    share, rest = np.divmod(counts + _SMOOTHING, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


_FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _comparer(top: int):
    """Function that compares a block of sources with all others over one slice of a language's terms."""

    def compare(terms: pa.Table, heads: pa.Table) -> pa.Table:
        head = heads.to_pylist()[0]
        names, totals = pa.array(head["names"], pa.string()), np.array(head["totals"], np.int64)
        uses = terms["uses"].combine_chunks()
        row = np.repeat(np.arange(len(terms)), np.diff(uses.offsets.to_numpy()))
        source = pc.index_in(uses.flatten().field("source"), names).to_numpy()
        counts = np.zeros((len(terms), len(names)), np.int64)
        counts[row, source] = uses.flatten().field("n").to_numpy()
        used, share = counts > 0, _shares(counts, totals, max(head["terms"], 1))
        absent = _shares(np.zeros_like(totals), totals, max(head["terms"], 1))
        overall = _shares(terms["in_lang"].to_numpy(), head["lang_total"], max(head["terms"], 1))
        found = []
        for s in range(head["block"] * _BLOCK, min(len(names), (head["block"] + 1) * _BLOCK)):
            mine = np.flatnonzero(used[:, s])
            neither = _distance(absent[s], absent)
            # Each pair is added up from both of its sources, so a term counts twice where only this one uses it.
            more = (_distance(share[mine, s, None], share[mine]) - neither) * (2 - used[mine])
            others = np.flatnonzero(np.arange(len(names)) != s)
            value = (more.sum(axis=0) + neither * len(terms))[others]
            others, here = names.take(pa.array(others)), pa.repeat(names[s], len(others))
            found += [("pair", here, others, value), ("pair", others, here, value)]
            telling = mine[share[mine, s] > overall[mine]]
            value = _distance(share[telling, s], overall[telling])
            if len(value) > top:
                best = value >= np.partition(value, -top)[-top]
                telling, value = telling[best], value[best]
            found.append(("term", pa.repeat(names[s], len(value)), terms["term"].take(pa.array(telling)).combine_chunks(), value))
        parts = [
            pa.table([pa.repeat(head["lang"], len(value)), sources, pa.repeat(part, len(value)), items, value], schema=_FOUND)
            for part, sources, items, value in found
        ]
        return pa.concat_tables(parts).combine_chunks()

    return compare


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language differ, and by which terms.

    Part "pair" lists for every source its distance from each other source of
    its language, largest first. Part "term" lists the `top` terms that set it
    apart from the language as a whole: terms it uses more often, by their
    distance. Terms are runs of letters and non-ASCII characters, with A-Z
    lower-cased; a language keeps those in at least min_documents of its
    documents.

    documents needs lang, source and text; other columns are ignored and nulls
    count as empty strings. Repeated rows count each time. A source whose texts
    hold no kept term still has its pairs; a language with one source has none.
    An empty table gives no rows. The sources of a language must be few enough
    to list all their pairs.
    """
    spark = documents.sparkSession
    send_small_batches(spark)
    counted = distinct_texts(documents).mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
    folder = scratch_path(spark, "source-terms")
    # Counts are added up within each task already; dealt by term, they need no second shuffle.
    (
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("documents") >= min_documents)
        .drop("documents")
        .write.parquet(folder)
    )
    terms = spark.read.parquet(folder)
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = terms.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    occurring = documents.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
    groups = F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total"))))
    heads_folder = scratch_path(spark, "source-totals")
    (
        occurring.join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(groups.alias("groups"))
        .join(languages, "lang", "left")
        .fillna(0, ["terms", "lang_total"])
        .withColumn("slices", F.greatest(F.ceil(F.col("terms") * F.size("groups") / _CELLS), F.lit(1)).cast("int"))
        .withColumn("blocks", F.ceil(F.size("groups") / _BLOCK).cast("int"))
        .write.parquet(heads_folder)
    )
    heads = spark.read.parquet(heads_folder)
    slices, blocks = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("slices", "blocks"))
    names, sizes = F.col("groups.source").alias("names"), F.col("groups.total").alias("totals")
    heads_of_parts = heads.select("lang", names, sizes, "terms", "lang_total", "slices", blocks.alias("block")).select(
        "*", slices.alias("slice")
    )
    slice_of_term = F.pmod(F.xxhash64("term"), "slices").cast("int").alias("slice")
    parts = terms.join(heads.select("lang", "slices", "blocks"), "lang").select(*terms.columns, slice_of_term, blocks.alias("block"))
    key = ["lang", "block", "slice"]
    found = parts.groupBy(*key).cogroup(heads_of_parts.groupBy(*key)).applyInArrow(_comparer(top), "lang string, source string, part string, item string, value bigint")
    # Both sources of a pair have added up its distance.
    both = F.when(F.col("part") == "pair", 2).otherwise(1)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("value", F.call_function("div", "value", both))
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark, sf_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
