"""Cheapest repair of conversations whose roles or texts are damaged.

A conversation is read as a sequence of symbols, one per row: who speaks, and
whether the text is whole, cut off or useless. Repairing it means finding the
cheapest edits after which roles alternate properly.

How a run of symbols changes the state of the conversation is a 4 x 4 matrix of
costs, each with the edits that reach it. Matrices of neighbouring runs combine
by the min-plus product. Frequent neighbours are replaced by rules, pair by pair
(Re-Pair), so that runs which recur within or across conversations have their
matrix worked out once per task.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kennel.session import scratch_path

#: States by what stands last: nothing, system, user, assistant. A repaired conversation ends in the first or last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES, _FINAL = range(4), (_START, _ASSISTANT)
#: State after a speaker, and the states in which that speaker may follow.
_AFTER = {"s": (_SYSTEM, (_START,)), "u": (_USER, (_START, _SYSTEM, _ASSISTANT)), "a": (_ASSISTANT, (_USER,))}
_REROLE, _DELETE, _INSERT, _CUT_OFF = 2, 3, 2, 1
#: Rows read before their conversations are repaired together, and the least times a pair occurs to become a rule.
_HELD_ROWS, _LEAST = 50_000, 2

#: Edits as a rope: a string, or a pair of ropes.
Rope = str | tuple
#: Cost and edits by state before and after; None where there is no way.
Matrix = list[list[tuple[int, Rope] | None]]


def rope_text(rope: Rope) -> Iterator[str]:
    """The pieces of a rope, in order."""
    rest = [rope]
    while rest:
        top = rest.pop()
        if isinstance(top, str):
            yield top
        else:
            rest += (top[1], top[0])


def _before(a: Rope, b: Rope) -> bool:
    """Whether the text of one rope sorts before that of another."""
    if a is b:
        return False
    left, right = rope_text(a), rope_text(b)
    x = y = ""
    while True:
        x, y = x or next((p for p in left if p), ""), y or next((p for p in right if p), "")
        n = min(len(x), len(y))
        if not n or x[:n] != y[:n]:
            return x < y
        x, y = x[n:], y[n:]


def _better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return a if a[0] < b[0] else b
    return b if _before(b[1], a[1]) else a


def product(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest way through two runs of rows; of equally cheap ones, the edits that sort first."""
    out: Matrix = [[None] * 4 for _ in _STATES]
    for i in _STATES:
        for k in _STATES:
            if first[i][k] is None:
                continue
            cost, edits = first[i][k]
            for j in _STATES:
                if second[k][j] is not None:
                    more, then = second[k][j]
                    out[i][j] = _better(out[i][j], (cost + more, (edits, then)))
    return out


def _inserts() -> Matrix:
    """States reached by inserting rows only."""
    out: Matrix = [[None] * 4 for _ in _STATES]
    for i in _STATES:
        state, n = i, 0
        while out[i][state] is None:
            out[i][state] = (_INSERT * n, "I" * n)
            state, n = (_ASSISTANT if state == _USER else _USER), n + 1
    return out


_INSERTS = _inserts()


def row_matrix(symbol: str) -> Matrix:
    """Ways to edit one row, after any inserts before it.

    The symbol is the speaker's initial, in upper case if the text is cut off;
    "-" is a row that must go and "?" or "!" one with any other role.
    """
    out: Matrix = [[None] * 4 for _ in _STATES]
    for i in _STATES:
        out[i][i] = (_DELETE, "D")
    if symbol != "-":
        cut = _CUT_OFF * (symbol.isupper() or symbol == "!")
        for speaker, (state, allowed) in _AFTER.items():
            for i in allowed:
                if speaker == symbol.lower():
                    out[i][state] = _better(out[i][state], (cut, "K"))
                elif speaker != "s":
                    out[i][state] = _better(out[i][state], (_REROLE + cut, "R"))
    return product(_INSERTS, out)


class Grammar:
    """Rules for pairs of neighbouring symbols, each with its matrix.

    Symbols of rows are strings, those of rules whole numbers.
    """

    def __init__(self):
        self.rules: dict[tuple, int] = {}
        self.matrices: dict[str | int, Matrix] = {}

    def compress(self, sequences: Iterable[str]) -> dict[str, list]:
        """Each sequence after replacing frequent pairs by rules, until no pair is frequent.

        Every pass replaces all pairs that occur at least half as often as the
        most frequent one, so long sequences take few passes.
        """
        out = {s: list(s) for s in sequences}
        while True:
            pairs = Counter()
            for s in out.values():
                pairs.update(zip(s, s[1:]))
            most = max(pairs.values(), default=0)
            if most < _LEAST:
                return out
            rules = {pair: self._rule(pair) for pair, n in pairs.items() if 2 * n >= most}
            for name, s in out.items():
                new, i = [], 0
                while i < len(s):
                    rule = rules.get((s[i], s[i + 1])) if i + 1 < len(s) else None
                    new.append(s[i] if rule is None else rule)
                    i += 1 if rule is None else 2
                out[name] = new

    def _rule(self, pair: tuple) -> int:
        if pair not in self.rules:
            rule = self.rules[pair] = len(self.rules)
            self.matrices[rule] = product(self._matrix(pair[0]), self._matrix(pair[1]))
        return self.rules[pair]

    def _matrix(self, symbol: str | int) -> Matrix:
        if symbol not in self.matrices:
            self.matrices[symbol] = row_matrix(symbol)
        return self.matrices[symbol]

    def repair(self, symbols: list) -> tuple[int, str]:
        """Cost and edits of the cheapest repair of a compressed sequence."""
        level = [self._matrix(s) for s in symbols]
        while len(level) > 1:
            level = [product(*level[i : i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        whole = product(level[0], _INSERTS) if level else _INSERTS
        best = None
        for state in _FINAL:
            best = _better(best, whole[_START][state])
        return best[0], "".join(rope_text(best[1]))


#: Faults of a row, in the order in which they are looked for.
_WHOLE, _BLANK, _DUPLICATE, _TRUNCATED = range(4)
_NOT_SPACE = r"[^\x20\x09-\x0D]"


def find_faults(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, place, fault) of every row; null roles and texts count as empty.

    place orders rows of one turn. A row is at fault if its text is blank, if
    the same role said the same earlier in the conversation, or if the text does
    not end in ".", "!" or "?".
    """
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(_NOT_SPACE), _BLANK)
        .when(repeat, _DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), _TRUNCATED)
        .otherwise(_WHOLE)
    )
    return rows.withColumn("place", F.xxhash64("role", "text")).withColumn("fault", fault)


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with those of a conversation next to each other."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType | None, Iterator[tuple[object, Iterator[tuple]]]]:
    """The type of conversation ids, and each id with its rows, which are read as they are asked for."""
    first = next(batches, None)
    if first is None:
        return None, iter(())
    rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    return first.schema.field(0).type, groupby(rows, key=itemgetter(0))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _symbol(initial: str, fault: int) -> str:
    if fault in (_BLANK, _DUPLICATE):
        return "-"
    if initial in _AFTER:
        return initial.upper() if fault == _TRUNCATED else initial
    return "!" if fault == _TRUNCATED else "?"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest repair of each conversation, from its rows in order."""
    id_type, conversations = _by_conversation(batches)
    held: list[tuple] = []

    def repaired() -> pa.RecordBatch:
        grammar = Grammar()
        found = {s: grammar.repair(short) for s, short in grammar.compress({row[-1] for row in held}).items()}
        ids, *figures = zip(*((*row[:-1], *found[row[-1]]) for row in held), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, figures)], ["conv_id", *_COUNTS, "cost", "audit"])

    n = 0
    for conversation, rows in conversations:
        symbols, faults, turns, illegal = [], [0] * 4, 0, 0
        low = last = before = None
        for _, turn, initial, fault in rows:
            if turn is not None and turn != last:
                low, last, turns = turn if low is None else low, turn, turns + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            symbols.append(_symbol(initial, fault))
        gaps = int(last - low) + 1 - turns if turns else 0
        held.append((conversation, gaps, *faults[1:], illegal, "".join(symbols)))
        n += len(symbols)
        if n > _HELD_ROWS:
            yield repaired()
            held, n = [], 0
    if held:
        yield repaired()


def repair_plans(faults: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) from the rows of find_faults."""
    counts = [T.StructField(c, T.LongType()) for c in (*_COUNTS, "cost")]
    schema = T.StructType([T.StructField("conv_id", faults.schema["conv_id"].dataType), *counts, T.StructField("audit", T.StringType())])
    rows = faults.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "role", "place")
    ordered = _in_order(rows, "turn", "role", "place").select("conv_id", "turn", "initial", "fault")
    return ordered.mapInArrow(_plan, schema)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to its rows; the edits come with its first row."""
    id_type, conversations = _by_conversation(batches)
    out: list[tuple] = []

    def done() -> pa.RecordBatch:
        ids, positions, roles, texts = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, id_type), pa.array(positions), pa.array(roles), pa.array(texts)], ["conv_id", "position", "role", "text"]
        )

    size = 0
    for conversation, rows in conversations:
        audit, position, spoken = next(rows)[1], 0, ""
        for edit in audit:
            _, _, role, text = (None, None, None, "") if edit == "I" else next(rows)
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if spoken == "u" else "user"
            spoken, position = role[:1], position + 1
            out.append((conversation, position, role, text))
            size += len(text)
            if len(out) >= 1000 or size > 1_000_000:
                yield done()
                out.clear()
                size = 0
    if out:
        yield done()


def repaired_rows(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations, those of one in order within a partition."""
    schema = T.StructType(
        [T.StructField("conv_id", faults.schema["conv_id"].dataType), T.StructField("position", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in ("role", "text")]
    )
    rows = faults.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "place", F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", F.lit(0).alias("kind"), "audit")
    both = _in_order(rows.unionByName(heads, allowMissingColumns=True), "kind", "turn", "role", "place")
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_edit, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's rows as lines of role and text, fed in row by row."""
    id_type, conversations = _by_conversation(batches)
    for conversation, rows in conversations:
        digest = hashlib.sha256()
        for _, position, role, text in rows:
            digest.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([conversation], id_type), pa.array([digest.hexdigest()])], ["_conv_id", "sha256"])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text digest of every conversation.

    Columns: conv_id; gaps (turn numbers missing between the first and last),
    blank, duplicate and truncated (rows by first fault), illegal (neighbours
    whose roles may not follow each other), cost, audit, repaired_sha256.

    A repaired conversation is empty, or has an optional system row followed by
    user and assistant in turn, ending with the assistant. audit has one letter
    per edit, in order: K keeps a row, R gives it the role user or assistant
    (cost 2), D deletes it (3), I inserts a row without text (2). Blank and
    duplicate rows must go; each truncated row that stays costs 1. Of equally
    cheap repairs, the one whose audit sorts first is taken. ``repaired_rows``
    gives the repaired rows themselves.

    conversations needs conv_id, turn, role and text; other columns are ignored.
    Rows are taken by turn, those without turn first, and those of one turn by
    role and text. Null roles and texts count as empty, and rows without conv_id
    as one conversation. Conversations of any length are read row by row.
    """
    faults = find_faults(conversations)
    folder = scratch_path(conversations.sparkSession, "repair-plans")
    repair_plans(faults).write.parquet(folder)
    plans = conversations.sparkSession.read.parquet(folder)
    digests = repaired_rows(faults, plans).mapInArrow(
        _digest, T.StructType([T.StructField("_conv_id", faults.schema["conv_id"].dataType), T.StructField("sha256", T.StringType())])
    )
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
