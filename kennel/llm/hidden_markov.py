"""A hidden Markov language model that scores whole texts.

A text is generated by moving through latent states, each emitting one symbol:
a frequent word, the shape of any other word, or the end of the text. A shape is
then filled in by one of its words, by smoothed counts over all training text,
so every text has an exact probability.

Baum-Welch training starts from a fit on a bounded sample and then runs over
all training text: each partition works out its expected counts, and only
their sums, whose number is fixed by the model's size, reach the driver. The
vocabulary has no bound: counts of the most frequent words travel with the
tasks, and the rare words of the texts are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm.chains import Lockstep
from kennel.llm.symbols import SHAPES, find_sorted, word_shapes
from kennel.llm.words import count_values, find_words, most_frequent, text_slices
from kennel.llm.worker import send_small_batches
from kennel.session import scratch_path

#: Words with a symbol of their own, and words whose counts travel with the tasks.
FREQUENT, LEXICON = 2_000, 1 << 17
END = FREQUENT + SHAPES
SYMBOLS = END + 1
#: Training texts are cut into pieces of so many tokens; scoring takes them whole.
_PIECE = 256
_SHAPE_BITS = 127


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each word whose low bits are the word's shape."""
    words = find_words(data, offsets)
    return _keys(words)


def _keys(words) -> np.ndarray:
    return ((words.hashes() & ~np.uint64(_SHAPE_BITS)) | word_shapes(words).astype(np.uint64)).view(np.int64)


@dataclass
class Vocabulary:
    """Frequent words in key order, with their counts and symbols, and totals over all words."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    #: Tokens plus distinct words plus one, of the words behind each shape.
    shape_totals: np.ndarray
    texts: int
    tokens: int
    distinct: int


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Vocabulary from a stored table of (value, n) counts of all words in a number of training texts."""
    top = most_frequent(counts, LEXICON).toPandas()
    shape = F.col("value").bitwiseAND(F.lit(_SHAPE_BITS)).alias("shape")
    totals = counts.groupBy(shape).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    keys, n = top["value"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    behind = np.ones(SHAPES)
    np.add.at(behind, totals["shape"].to_numpy(np.int64), (totals["n"] + totals["words"]).to_numpy(float))
    np.subtract.at(behind, keys[:FREQUENT] & _SHAPE_BITS, n[:FREQUENT] + 1.0)
    symbols = np.where(np.arange(len(keys)) < FREQUENT, np.arange(len(keys)), FREQUENT + (keys & _SHAPE_BITS))
    order = np.argsort(keys)
    return Vocabulary(
        keys[order], n[order], symbols[order], behind, texts, int(totals["n"].sum()) + texts, int(totals["words"].sum()) + (texts > 0)
    )


_ENCODED = "struct<n_tokens:bigint,n_known:bigint,known_log:double,filled_log:double,symbols:binary,rare:array<bigint>>"


def _encoder(vocabulary):
    """Function of a text column: its symbols, and what its frequent words add to the scores."""

    def encode(texts: pa.Array) -> pa.Array:
        v, parts = vocabulary.value, []
        for _, _, data, offsets in text_slices(texts, lower=True):
            words = find_words(data, offsets)
            keys, text, rows = _keys(words), words.text_of_word(), len(offsets) - 1
            at = find_sorted(v.keys, keys)
            known = at >= 0
            shape = keys & _SHAPE_BITS
            symbol, log = FREQUENT + shape, np.zeros(len(keys))
            symbol[known], log[known] = v.symbols[at[known]], np.log10(v.counts[at[known]] + 1.0)
            behind = symbol >= FREQUENT
            filled = np.where(behind, log - np.log10(v.shape_totals[shape]), 0)
            n = np.diff(words.first)
            out = np.full(len(symbol) + rows, END, np.int16)
            out[np.arange(len(symbol)) + text] = symbol
            ends = 2 * (words.first + np.arange(rows + 1))
            rare = np.concatenate(([0], np.cumsum(np.bincount(text[~known], minlength=rows))))
            columns = {
                "n_tokens": pa.array(n + 1),
                "n_known": pa.array(np.bincount(text[known], minlength=rows) + (v.texts > 0)),
                "known_log": pa.array(np.bincount(text, log, rows) + np.log10(v.texts + 1)),
                "filled_log": pa.array(np.bincount(text, filled, rows)),
                "symbols": pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)]),
                "rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(keys[~known])),
            }
            parts.append(pa.StructArray.from_arrays(list(columns.values()), list(columns)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([]))

    return F.arrow_udf(encode, _ENCODED).asNondeterministic()


@dataclass
class Model:
    start: np.ndarray
    change: np.ndarray
    emission: np.ndarray  # symbol by state

    def expected(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts of starts, moves and emissions, laid end to end."""
        whole = np.repeat(np.arange(len(lengths)), -(-lengths // _PIECE))
        nth = np.arange(len(whole)) - np.searchsorted(whole, whole)
        steps = Lockstep(np.minimum(lengths[whole] - nth * _PIECE, _PIECE))
        ordered = np.empty(len(symbols), np.int64)
        ordered[steps.position] = symbols
        emission = self.emission[ordered]
        state, scale = steps.forward(emission, self.start, self.change)
        later = steps.backward(emission, scale, self.change)
        moves = steps.changes(emission, state, later, scale, self.change)
        state *= later
        emitted = [np.bincount(ordered, state[:, s], SYMBOLS) for s in range(len(self.start))]
        first = state[: steps.bounds[0][1]].sum(axis=0)
        return np.concatenate((first, moves.ravel(), np.array(emitted).T.ravel()))


def fitted(expected: np.ndarray, states: int, prior: np.ndarray) -> Model:
    """Model from expected counts; every state may emit every symbol, by a small prior."""
    start, change, emission = np.split(expected, [states, states + states * states])
    change, emission = change.reshape(states, states) + 0.1, emission.reshape(-1, states) + prior[:, None]
    return Model((start + 0.1) / (start + 0.1).sum(), change / change.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def _symbol_batch(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts end to end, and the number of each text's symbols."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.int16)[ends[0] // 2 : ends[-1] // 2], np.diff(ends) // 2


def _pieces(column: pa.Array, tokens: int = 250_000) -> Iterator[pa.Array]:
    """Consecutive parts of a symbol column that hold so many tokens, or one longer text."""
    _, lengths = _symbol_batch(column)
    group = np.cumsum(lengths) // tokens
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    yield from (column.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def baum_welch(encoded: DataFrame, model: Model, prior: np.ndarray) -> Model:
    """One round of training over all encoded texts."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for part in _pieces(batch.column(0)):
                total = total + shared.value.expected(*_symbol_batch(part))
        cells = np.flatnonzero(total)
        values = total[cells] if len(cells) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(values)], ["cell", "n"])

    sums = encoded.select("symbols").mapInArrow(expected, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(model.start) * (1 + len(model.start) + SYMBOLS))
    out[sums["cell"]] = sums["n"]
    return fitted(out, len(model.start), prior)


def train(encoded: DataFrame, states: int, rounds: int, sample: int, sample_rounds: int) -> Model:
    """Model of encoded texts: first fitted to `sample` of them, then to all in each round."""
    rng = np.random.default_rng(0)
    # Chosen by numbers alone, as every task offers as many rows as are wanted.
    chosen = encoded.select("row", F.xxhash64("symbols").alias("place")).orderBy("place", "row").limit(sample)
    texts = encoded.select("row", "symbols").join(F.broadcast(chosen), "row").orderBy("place", "row")
    rows = texts.select("symbols").toArrow().column(0).combine_chunks()
    symbols, lengths = _symbol_batch(rows) if len(rows) else (np.zeros(0, np.int16), np.zeros(0, np.int64))
    prior = np.bincount(symbols, minlength=SYMBOLS) + 1.0
    prior /= prior.sum()
    noise = prior[:, None] * rng.uniform(0.5, 1.5, (SYMBOLS, states))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.3 / states) + 0.7 * np.eye(states), noise / noise.sum(axis=0))
    if len(rows):
        for _ in range(sample_rounds):
            model = fitted(model.expected(symbols, lengths), states, prior)
        for _ in range(rounds):
            model = baum_welch(encoded, model, prior)
    return model


def _scorer(spark, model: Model):
    """Function of a symbol column: log10 probability of the whole sequence."""
    shared = spark.sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        out = []
        for part in _pieces(column):
            symbols, lengths = _symbol_batch(part)
            steps = Lockstep(lengths)
            ordered = np.empty(len(symbols), np.int64)
            ordered[steps.position] = symbols
            _, scale = steps.forward(shared.value.emission[ordered], shared.value.start, shared.value.change)
            logs = np.log10(scale)[steps.position]
            out.append(np.add.reduceat(logs, np.cumsum(lengths) - lengths))
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return F.arrow_udf(score, "double")


def score_texts(
    documents: DataFrame, held_out, states: int = 8, rounds: int = 2, sample: int = 400, sample_rounds: int = 30
) -> DataFrame:
    """Scores of every row of documents by a model of the rows that are not held out.

    documents needs doc_id and text; held_out is a boolean column, null counting
    as false. Returns doc_id, held_out, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (log10 probability by
    smoothed word counts alone) and score (by the model). A-Z are lower-cased;
    a null text counts as empty.
    """
    spark = documents.sparkSession
    send_small_batches(spark)
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("NOT held_out")
    counts_path, encoded_path = scratch_path(spark, "word-counts"), scratch_path(spark, "symbols")
    count_values(training, _word_keys, lower=True).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    v = read_vocabulary(counts, training.count())

    encode = _encoder(spark.sparkContext.broadcast(v))
    texts.select("doc_id", "held_out", encode("text").alias("e")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "e.*"
    ).write.parquet(encoded_path)
    encoded = spark.read.parquet(encoded_path)
    model = train(encoded.where("NOT held_out"), states, rounds, sample, sample_rounds)

    rare = (
        encoded.select("row", F.explode("rare").alias("value"))
        .join(counts, "value")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_known", "known_log", "filled_log", _scorer(spark, model)("symbols").alias("chain"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("bigint").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * float(np.log10(v.tokens + v.distinct + 1))).alias("base_score"),
        (F.col("chain") + F.col("filled_log") + rare_log).alias("score"),
    )


def language_model_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of every document; those whose id has checksum remainder 2 of 7 are held out of training."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
