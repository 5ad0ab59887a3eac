"""Cheapest repairs against a search over all edit sequences, on small made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from kennel.llm.conversation_repair import Grammar, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, fault int"
SPACE = " \t\n\r\x0b\x0c"


def _cheapest(rows):
    """(cost, audit, repaired rows) by trying edits in order of cost, then of their letters."""
    seen_text, faults = set(), []
    for role, text in rows:
        body = text.strip(SPACE)
        faults.append("gone" if not body or (role, text) in seen_text else "cut" if body[-1] not in ".!?" else "")
        seen_text.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        shape = "".join(role[:1] or "?" for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, audit, out
        if not re.fullmatch("s?(ua)*u?", shape) or (at, shape[-1:], audit) in done:
            continue
        done.add((at, shape[-1:], audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if faults[at] != "gone":
                more = faults[at] == "cut"
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, (*out, (new, text))))


def _expected(rows):
    chats = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn, role or "", text or ""))
    out = {}
    for conv, chat in chats.items():
        chat.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        turns = {t for t, *_ in chat if t is not None}
        spoken = [role[:1] for _, role, _ in chat]
        cost, audit, repaired = _cheapest([row[1:] for row in chat])
        out[conv] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            sum(a + b not in ("su", "ua", "au") for a, b in zip(spoken, spoken[1:])),
            cost,
            audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
        )
    return out


def test_matches_a_search_over_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        for turn in rng.sample(range(9), rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "system", "tool", "user", "assistant", None])
            rows.append((conv, rng.choice([turn] * 9 + [turn + 20]), role, rng.choice(["Hi.", "So?", "and then", " ", None, "Oh! \n", "Yes."]), 7))
    # At most one row without a turn, as the order of several is not fixed by their conversation.
    rows += [(200, None, "user", "First."), (200, 3, "assistant", "Then."), (None, None, "system", "Only.")]
    rows = [(*r[:4], 7) for r in {(r[0], r[1]): r for r in rows}.values()]
    got = {r.conv_id: (r.gaps, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows)


def test_counts_each_row_by_its_first_fault(spark):
    rows = [(1, 1, "user", " "), (1, 2, "user", " "), (1, 3, "user", "so"), (1, 4, "user", "so"), (1, 9, "user", "So."), (1, 9, "user", "So.")]
    row = repair_conversations(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (4, 2, 2, 1, 5)


def test_long_conversations_and_empty_table(spark):
    n = 60_001
    long = spark.range(n).selectExpr("1L AS conv_id", "int(id) AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    row = repair_conversations(long).first()
    assert (row.cost, row.audit) == (2, "K" * n + "I")
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(n)) + "\nassistant:"
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rules_leave_the_repair_as_it_is():
    rng = random.Random(6)
    for _ in range(200):
        sequence = "".join(rng.choice("suaUA-?!") for _ in range(rng.randrange(40))) * rng.randrange(1, 4)
        grammar = Grammar()
        assert grammar.repair(grammar.compress([sequence])[sequence]) == Grammar().repair(list(sequence))
