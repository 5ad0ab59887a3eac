"""Languages of the words of a text, also where it switches between them.

A linear-chain conditional random field labels every word. A word's features
are its character trigrams, with the white space around it as their edge so that
affixes count as such, and its language shares in a lexicon of frequent words.
Learned transitions between labels carry a language over words that say little.
Label probabilities come from the forward-backward recursions over the whole
text, and a text takes the language with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kennel.llm.chains import Lockstep
from kennel.llm.symbols import find_sorted
from kennel.llm.words import Words, find_words, most_frequent, text_slices
from kennel.llm.worker import send_small_batches
from kennel.session import scratch_path

_CODES = 1 << 18
_BYTES = 3_000_000
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space before the first one and after each."""
    out = np.full(len(data) + len(offsets), 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1] = data
    return out, offsets + np.arange(len(offsets)) + 1


@dataclass
class Features:
    """What the model sees of some texts: trigram codes, the span of each word's codes, lexicon entries."""

    words: Words
    codes: np.ndarray
    spans: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> Features:
        spaced, offsets = _spaced(data, offsets)
        words = find_words(spaced, offsets)
        entries = find_sorted(lexicon, words.hashes().view(np.int64))
        wide = np.where(spaced < 33, 32, spaced).astype(np.uint32)
        packed = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) if len(wide) > 2 else np.zeros(0, np.uint32)
        codes = ((packed * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int32)
        return cls(words, codes, np.column_stack((words.starts - 1, words.ends - 1)).ravel(), entries)


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray  # sorted hashes
    shares: np.ndarray  # log share of each language by lexicon word; a last row for other words
    trigrams: np.ndarray
    trust: np.ndarray  # weight of the lexicon, by language
    moves: np.ndarray

    def posteriors(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of every word, and the expected moves between labels."""
        if not len(features.words.starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros_like(self.moves)
        # Values between a word's end and the next one's start are summed up too, and left out.
        codes = np.append(features.codes, 0)
        scores = np.add.reduceat(self.trigrams[codes], features.spans)[::2] + self.trust * self.shares[features.entries]
        scores -= scores.max(axis=1, keepdims=True)
        steps = Lockstep(np.diff(features.words.first))
        emission = np.empty_like(scores)
        emission[steps.position] = np.exp(np.maximum(scores, -30))
        change = np.exp(self.moves)
        state, scale = steps.forward(emission, np.ones(len(self.languages), np.float32), change)
        later = steps.backward(emission, scale, change)
        return (state * later)[steps.position], steps.changes(emission, state, later, scale, change)


def _lexicon(labelled: DataFrame, languages: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words of labelled texts (sorted hashes), and their log shares by language."""
    numbers = F.array_position(F.array(*[F.lit(x) for x in languages]), F.col("lang")) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy()
            for first, _, data, offsets in text_slices(batch.column(0)):
                words = find_words(data, offsets)
                pairs = np.stack((words.hashes().view(np.int64), language[first + words.text_of_word()]))
                order = np.lexsort(pairs)
                pairs = pairs[:, order]
                new = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))) if len(order) else order
                n = np.diff(np.append(new, len(order)))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0][new]), pa.array(pairs[1][new]), pa.array(n)], ["word", "language", "n"])

    rows = labelled.select("text", numbers.alias("language")).mapInArrow(count, "word bigint, language bigint, n bigint")
    by_language = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]
    path = scratch_path(labelled.sparkSession, "lexicon")
    rows.groupBy("word").agg(F.sum("n").alias("n"), *by_language).write.parquet(path)
    top = most_frequent(labelled.sparkSession.read.parquet(path), size, "word").toPandas().sort_values("word")
    counts = top[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float32) + 0.5
    return top["word"].to_numpy(np.int64), np.log(counts / counts.sum(axis=1, keepdims=True))


def train(labelled: DataFrame, texts_each: int = 200, longest: int = 50_000, lexicon: int = 50_000, rounds: int = 25) -> Model | None:
    """Model learned from doc_id, text and lang of labelled texts; None if there are none.

    The lexicon counts all of them. Weights are fitted on a bounded sample: at
    most texts_each texts of each language, none over `longest` bytes.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return None
    keys, shares = _lexicon(labelled, languages, lexicon)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "doc_id"))
    short = labelled.where(F.octet_length("text") <= longest).select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
    chosen = short.withColumn("rank", rank).where(F.col("rank") <= texts_each).select("doc_id")
    sample = labelled.where(F.octet_length("text") <= longest).join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").toArrow()
    size = len(languages)
    model = Model(
        languages, keys, np.vstack((shares, np.full(size, -np.log(size)))).astype(np.float32),
        np.zeros((_CODES, size), np.float32), np.ones(size, np.float32), np.zeros((size, size), np.float32),
    )
    truth = np.searchsorted(languages, sample.column("lang").to_pylist())
    parts = []
    for first, last, data, offsets in text_slices(sample.column("text").combine_chunks(), size=_BYTES):
        features = Features.of(data, offsets, keys)
        parts.append((features, truth[first:last][features.words.text_of_word()]))
    squares = [np.full_like(x, 1e-6) for x in (model.trigrams, model.trust, model.moves)]
    for _ in range(rounds):
        slopes = [-1e-3 * model.trigrams, np.zeros(size, np.float32), -1e-3 * model.moves]
        for features, labels in parts:
            found, moves = model.posteriors(features)
            error = np.eye(size, dtype=np.float32)[labels] - found
            count = np.diff(features.spans)[::2]
            own = np.repeat(features.spans[::2] - np.cumsum(count) + count, count) + np.arange(count.sum())
            for i in range(size):
                slopes[0][:, i] += np.bincount(features.codes[own], np.repeat(error[:, i], count), _CODES)
            slopes[1] += (error * model.shares[features.entries]).sum(axis=0)
            inner = np.bincount(labels, minlength=size) - np.bincount(labels[features.words.first[:-1][np.diff(features.words.first) > 0]], minlength=size)
            slopes[2] += np.diag(inner) - moves
        for weights, slope, square in zip((model.trigrams, model.trust, model.moves), slopes, squares, strict=True):
            square += slope**2
            weights += 0.3 * slope / np.sqrt(square)
    return model


_LABELS = "struct<lang_pred:string,score:double,spans:array<struct<lang:string,start:int,words:int>>>"


def _labeller(spark, model: Model):
    shared = spark.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        model, parts = shared.value, []
        names = pa.array(model.languages)
        for _, _, data, offsets in text_slices(texts, size=_BYTES):
            features = Features.of(data, offsets, model.lexicon)
            words, rows = features.words, len(offsets) - 1
            found, _ = model.posteriors(features)
            letters = np.concatenate(([0], np.cumsum(_LETTER[words.data])))
            speaks = letters[words.ends] > letters[words.starts]
            text = words.text_of_word()
            share = np.stack([np.bincount(text, found[:, i] * speaks, rows) for i in range(len(names))], axis=1)
            share /= np.maximum(np.bincount(text, speaks, rows), 1)[:, None]
            best = found.argmax(axis=1) if len(found) else np.zeros(0, int)
            new = np.ones(len(best), bool)
            new[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
            at = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays(
                [names.take(pa.array(best[at])), pa.array((at - words.first[text[at]]).astype(np.int32)), pa.array(np.diff(np.append(at, len(best))).astype(np.int32))],
                ["lang", "start", "words"],
            )
            ends = np.concatenate(([0], np.cumsum(np.bincount(text[at], minlength=rows)))).astype(np.int32)
            parts.append(
                pa.StructArray.from_arrays(
                    [names.take(pa.array(share.argmax(axis=1))), pa.array(np.minimum(share.max(axis=1), 1).astype(float)), pa.ListArray.from_arrays(pa.array(ends), spans)],
                    ["lang_pred", "score", "spans"],
                )
            )
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return F.arrow_udf(label, _LABELS).asNondeterministic()


def identify_languages(documents: DataFrame, held_out) -> DataFrame:
    """doc_id, held_out, lang_pred, score and spans of every row of documents.

    documents needs doc_id, text and lang. Only rows that are not held out (a
    boolean column, null counting as false) and have a lang are learned from;
    predictions use the text alone. spans lists runs of words in one language.
    score is the share of the text's words in lang_pred. A text that is null or
    has no letter, or any text if nothing was learned, is `und` with score 0.
    """
    spark = documents.sparkSession
    send_small_batches(spark)
    texts = documents.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = train(texts.where("NOT held_out"))
    if model is None:
        spans = F.array().cast("array<struct<lang:string,start:int,words:int>>")
        return texts.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), spans.alias("spans"))
    found = texts.select("doc_id", "held_out", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_speaks"), _labeller(spark, model)("text").alias("_found"))
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("_speaks"), F.col("_found.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("_speaks"), F.col("_found.score")).otherwise(0.0).alias("score"),
        F.col("_found.spans").alias("spans"),
    )


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every document; those whose id has checksum remainder 2 of 4 are held out of training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(documents, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    return found.select("doc_id", "held_out", "lang_pred", "score")
