"""Language labels: held-out accuracy on made-up languages, and switches inside a text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kennel.llm.language_id import identify_languages

# Made-up languages: syllables and function words of their own.
SPEECH = {"aa": (["ing", "the", "ea", "sh"], ["of", "and"]), "bb": (["chen", "ung", "ie", "pf"], ["der", "und"]), "cc": (["ción", "rro", "ez", "ña"], ["de", "y"])}


def _text(rng, lang, n):
    syllables, small = SPEECH[lang]
    return " ".join(rng.choice(small) if rng.random() < 0.3 else "".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_switches(spark):
    rng = random.Random(9)
    rows = [(d, _text(rng, lang := rng.choice(list(SPEECH)), rng.randrange(3, 90)), lang) for d in range(400)]
    mixed = _text(rng, "aa", 30) + " " + _text(rng, "bb", 60)
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 -- 7!", None), (902, mixed, None), (None, _text(rng, "cc", 9), "cc")]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:2]], "doc_id long, text string, lang string, lang_pred string")
    got = identify_languages(frame, F.col("doc_id") % 4 == 2).collect()
    assert len(got) == len(rows) + 7
    truth = {d: lang for d, _, lang in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if r.doc_id in (900, 901)} == {"und"}
    switched = next(r for r in got if r.doc_id == 902 and r.lang_pred != "und")
    assert switched.lang_pred == "bb" and [s.lang for s in switched.spans] == ["aa", "bb"]
    assert abs(switched.spans[1].start - 30) <= 2


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(frame, F.lit(False)).collect()] == ["und"]
    assert identify_languages(frame.limit(0), F.lit(False)).count() == 0
