"""Language identification: held-out accuracy and odd rows.  All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import random

from basketlens.llm import language_id as L

WORDS = {
    "en": "the of and house water with from morning bread which through would night",
    "de": "der die und haus wasser mit vom morgen brot welche durch würde nacht",
    "fr": "le la et maison eau avec matin pain lequel serait nuit été où",
    "es": "el los y casa agua con mañana pan cual sería noche niño aquí",
}


def _rows(n: int, seed: int) -> list:
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[l].split(), k=draw.randrange(4, 40))), l) for i in range(n) for l in WORDS]


def test_held_out_accuracy(spark):
    model = L.learn_languages(spark.createDataFrame(_rows(200, 1), "doc_id long, text string, lang string"))
    found = L.identify(spark.createDataFrame(_rows(100, 2), "doc_id long, text string, lang string"), model).collect()
    assert np.mean([r.lang_pred == r.row.lang for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 7, 12, 40):
        code = L.codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert min(apart) >= max(1, code.shape[1] // 4)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "12 !?", "x"), (3, "", "x"), (3, "the house", "x"), (4, "a" * 100_000, "x")], "doc_id long, text string, score string")
    one = L.learn_languages(spark.createDataFrame([("the water", "en"), (None, "en"), ("la", None)], "text string, lang string"))
    assert [r.lang_pred for r in L.identify(docs, one).collect()] == ["und", "und", "und", "en", "en"]
    none = L.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert none is None and {r.lang_pred for r in L.identify(docs, none).collect()} == {"und"}


def test_copies_do_not_starve_their_language(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(L, "fit_languages", lambda x, labels: seen.extend(labels))
    rows = [(f"the water {i}", "en") for i in range(300)] + [(f"das wasser {i}", "de") for i in range(300)]
    rows += [("das wasser", "de")] * 30_000
    L.learn_languages(spark.createDataFrame(rows, "text string, lang string"), rows=200)
    assert 60 < seen.count("de") < 140 and 60 < seen.count("en") < 140


def test_predictions_do_not_depend_on_batches(spark):
    """Rows without text between the others, in one long batch and in many short ones."""
    model = L.learn_languages(spark.createDataFrame(_rows(100, 1), "doc_id long, text string, lang string"))
    rows = [(n, None if n % 7 == 0 else text, lang) for n, (_, text, lang) in enumerate(_rows(300, 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one, many = ({r.row: (r.lang_pred, round(r.score, 4)) for r in L.identify(d, model).collect()} for d in (docs.coalesce(1), docs.repartition(40)))
    assert one == many and set(one) == set(docs.collect())
    assert np.mean([label == r.lang for r, (label, _) in one.items() if r.text]) > 0.97
