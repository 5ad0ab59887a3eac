"""SentencePiece BPE encoding and decoding of text columns.

Byte-pair encoding repeatedly merges the best-scored neighbours. The same
result can be read off a table with one entry per prefix of the text, holding
the last token of that prefix's encoding:

* An automaton over the vocabulary lists the pieces that end at each position.
* A piece can be that last token only if the prefix before it ends in a token
  with which it is compatible, meaning that encoding the two pieces' joint text
  gives these two pieces back. Exactly one piece passes.
* Walking the table backwards from the end of the text recovers the ids.

Models with byte fallback, an identity normalizer and a leading dummy space are
supported; others are refused. Pieces never reach across the start of a run of
spaces, so texts are encoded word by word and recent words are remembered.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kennel.llm.worker import held, send_small_batches

SPACE = "▁"
#: Words and pairs of pieces that a worker process remembers.
_WORDS_HELD, _PAIRS_HELD = 120_000, 250_000
#: Characters of the longest word it remembers. Text without spaces makes whole paragraphs one word.
_LONGEST_HELD = 32
#: What an unknown id decodes to.
_UNKNOWN = " ⁇ ".encode()


def read_vocabulary(model_file: str) -> list[tuple[str, float, str]]:
    """(piece, score, kind) by id; kind is piece, byte, control or unknown."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize("Ａ é  b ") != f"{SPACE}Ａ{SPACE}é{SPACE}{SPACE}b{SPACE}":
        raise ValueError("only models that keep the text as it is and add a leading space are supported")
    kinds = ((model.is_byte, "byte"), (model.is_control, "control"), (model.is_unknown, "unknown"), (model.is_unused, "control"))
    vocabulary = [
        (model.id_to_piece(i), model.get_score(i), next((kind for test, kind in kinds if test(i)), "piece"))
        for i in range(model.get_piece_size())
    ]
    if sum(kind == "byte" for _, _, kind in vocabulary) != 256:
        raise ValueError("only models with byte fallback are supported")
    if any(SPACE in piece.lstrip(SPACE) for piece, _, kind in vocabulary if kind == "piece"):
        raise ValueError("only models whose pieces start at white space are supported")
    return vocabulary


class Codec:
    """Encodes and decodes with one vocabulary; built once per worker process."""

    def __init__(self, vocabulary: list[tuple[str, float, str]]):
        self.encoded = {piece: np.int32(i).tobytes() for i, (piece, _, kind) in enumerate(vocabulary) if kind == "piece"}
        self.scores = {piece: score for piece, score, kind in vocabulary if kind == "piece"}
        self.bytes = {int(piece[3:5], 16): i for i, (piece, _, kind) in enumerate(vocabulary) if kind == "byte"}
        self.surface = [
            bytes([int(piece[3:5], 16)]) if kind == "byte"
            else piece.replace(SPACE, " ").encode() if kind == "piece"
            else _UNKNOWN if kind == "unknown" else b""
            for piece, _, kind in vocabulary
        ]
        characters = set("".join(self.encoded))
        self.known = re.compile(f"[{re.escape(''.join(sorted(characters)))}]+|.", re.DOTALL)
        # Cut words where no piece goes on: before spaces, and around these marks if pieces keep them apart.
        pairs = {piece[i : i + 2] for piece in self.encoded for i in range(len(piece) - 1)}
        cuts = "".join(c for c in "\n\r\t.,!?;:" if not any(c in pair and pair != c + c for pair in pairs))
        self.chunks = re.compile(f" *[^ {cuts}]+| +" + "".join(f"|{re.escape(c)}+" for c in cuts))
        self.automaton = ahocorasick.Automaton()
        # Characters inside pieces take part in merges even if they are no piece themselves.
        for piece in self.encoded.keys() | characters:
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # For each piece, whether it may be followed by another one.
        self.compatible: dict[str, dict[str, bool]] = {piece: {} for piece in self.automaton}
        self.pairs_held = 0
        self.at_start = dict.fromkeys(self.automaton, True)
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text by its definition."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                ((self.scores[pair], -i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.scores),
                default=None,
            )
            if best is None:
                break
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their joint text is encoded."""
        crossing = any(left[i:] + right[:j] in self.scores for i in range(len(left)) for j in range(1, len(right) + 1))
        fits = not crossing or self.merge(left + right) == [left, right]
        if self.pairs_held >= _PAIRS_HELD:
            self.pairs_held = 0
            for followers in self.compatible.values():
                followers.clear()
        self.pairs_held += 1
        self.compatible[left][right] = fits
        return fits

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text of known characters, by the table of last tokens."""
        # By position of a prefix's last character: its last token, and what may
        # follow that token. The entry past the end serves the empty prefix, at -1.
        last: list[str] = [""] * len(text)
        followers = [self.at_start] * (len(text) + 1)
        for end, piece in self.automaton.iter(text):
            if last[end]:
                continue
            before = end - len(piece)
            fits = followers[before].get(piece)
            if fits or fits is None and self.fits(last[before], piece):
                last[end] = piece
                followers[end] = self.compatible[piece]
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def encode_word(self, word: str) -> bytes:
        out = []
        for part in self.known.findall(word.replace(" ", SPACE)):
            out += self.pieces(part) if part[0] in self.at_start else [part]
        return b"".join([self.encoded.get(piece) or self.spell(piece) for piece in out])

    def spell(self, piece: str) -> bytes:
        """Ids of a character that is no piece: one for each of its bytes."""
        return np.array([self.bytes[b] for b in piece.encode()], np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as consecutive 32-bit integers."""
        if not text:
            return b""
        words, out = self.words, []
        for word in self.chunks.findall(" " + text.replace(SPACE, " ")):
            ids = words.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= _LONGEST_HELD:
                    if len(words) >= _WORDS_HELD:
                        words.clear()
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """Text of some ids, without the leading dummy space."""
        return b"".join(map(self.surface.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


def _encoded(codec: Codec, texts: pa.Array) -> pa.Array:
    parts = [codec.encode(t.as_py() or "") for t in texts]
    offsets = np.cumsum([0, *[len(p) // 4 for p in parts]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _decoded(codec: Codec, ids: pa.Array) -> pa.Array:
    return pa.array([codec.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in ids], pa.string())


def _column_function(spark, model_file: str, convert, schema: str):
    send_small_batches(spark)
    vocabulary = spark.sparkContext.broadcast(tuple(read_vocabulary(model_file)))

    def run(column: pa.Array) -> pa.Array:
        return convert(held(vocabulary.value, Codec), column)

    # Declared nondeterministic so that several uses of a result don't compute it again.
    return F.arrow_udf(run, schema).asNondeterministic()


def encoder(spark, model_file: str):
    """Function from a text column to its array<int> of ids; null counts as empty."""
    return _column_function(spark, model_file, _encoded, "array<int>")


def decoder(spark, model_file: str):
    """Function from an array<int> column of ids to its text; null counts as empty."""
    return _column_function(spark, model_file, _decoded, "string")


def round_trip(spark, model_file: str):
    """Function from a text column to its ids and the text decoded from them, in one pass."""

    def convert(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = _encoded(codec, texts)
        return pa.StructArray.from_arrays([ids, _decoded(codec, ids)], ["ids", "text"])

    return _column_function(spark, model_file, convert, "struct<ids:array<int>,text:string>")


def piece_round_trip(spark, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document.

    tokenizers is the folder of piece_bpe_32k.model, by default $TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = documents.select("doc_id", round_trip(spark, model_file)("text").alias("r"))
    return found.select(
        "doc_id",
        F.size("r.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("r.text", 256).alias("decoded_sha256"),
    )
