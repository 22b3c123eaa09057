"""Languages of held-out and code-switched texts."""

import random

import numpy as np

from starmart.llm.language_id import LanguageField, WORD, fit_languages, predict_languages

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"a": ["the", "ing", "th", "er", "on"], "b": ["eau", "que", "ou", "é", "ch"]}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def _train(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, "ab"[i % 2], 60), "ab"[i % 2], "x") for i in range(80)]
    return rng, fit_languages(spark.createDataFrame([*rows, (None, None, "a", None), (1, "", "b", None), (2, "q", None, None)], SCHEMA))


def test_new_and_odd_texts(spark):
    rng, field = _train(spark)
    texts = {i: _text(rng, "ab"[i % 2], rng.randint(5, 80)) for i in range(20)}
    texts |= {20: None, 21: "", 22: "123 $$$", 23: "½ ² ①", 24: _text(rng, "a", 30_000), 26: "the" * 50_000}
    rows = predict_languages(spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()], SCHEMA), field).collect()
    got = {r.doc_id: r.lang_pred for r in rows}
    assert got == {i: "und" if i in (20, 21, 22, 23) else "ab"[i % 2] for i in texts}
    assert all(0 <= r.score <= 1 for r in rows)


def test_reads_the_middle_of_a_long_run(spark):
    rng, field = _train(spark)
    text = "thering" * 6 + _text(rng, "b", 200).replace(" ", "") + "thering" * 6
    docs = spark.createDataFrame([(1, text, None, None)], SCHEMA)
    assert predict_languages(docs, field).first().lang_pred == "b"


def test_words_of_switched_text(spark):
    rng, field = _train(spark)
    words = WORD.findall(_text(rng, "a", 30) + " " + _text(rng, "b", 30))
    labels = field.label_words([words])[0].argmax(axis=1)
    assert (labels == np.repeat([0, 1], 30)).mean() > 0.95


def test_learns_a_rare_language_despite_copies(spark):
    rng = random.Random(3)
    texts = [_text(rng, "a", 30) for _ in range(1500)]
    rows = [(i, t, "a", None) for i, t in enumerate(texts)] + [(i, t, "a", None) for t in texts[:5] for i in range(400)]
    field = fit_languages(spark.createDataFrame([*rows, (-1, _text(rng, "b", 30), "b", None)], SCHEMA), most_rows=100)
    assert field.labels == ["a", "b"]
    docs = spark.createDataFrame([(1, _text(rng, "a", 30), None, None), (2, _text(rng, "b", 30), None, None)], SCHEMA)
    assert {r.doc_id: r.lang_pred for r in predict_languages(docs, field).collect()} == {1: "a", 2: "b"}


def test_tells_texts_in_no_learned_language(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, "ab"[i % 2], rng.randint(3, 90)), "ab"[i % 2], None) for i in range(200)]
    field = fit_languages(spark.createDataFrame(rows[:100], SCHEMA), reject_foreign=True)
    # Made up for the test: random letters, another script, and a code inside a learned language.
    noise = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(40))
    texts = {1000: noise, 1001: "Все люди рождаются свободными и равными", 1002: "5fa9bc07dd1ce8fab3ced9 " + _text(rng, "a", 12)}
    found = predict_languages(spark.createDataFrame([*rows, *((i, t, None, None) for i, t in texts.items())], SCHEMA), field).collect()
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1000, 1001}


def test_marginals_equal_enumeration():
    field = LanguageField(["a", "b"])
    rng = np.random.default_rng(1)
    field.transitions = rng.normal(size=(2, 2))
    scores = rng.normal(size=(1, 4, 2))
    weights = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        total = sum(scores[0, t, y] for t, y in enumerate(path)) + sum(field.transitions[path[t], path[t + 1]] for t in range(3))
        for t, y in enumerate(path):
            weights[t, y] += np.exp(total)
    padded = np.concatenate([scores, np.ones((1, 3, 2))], axis=1)
    found, moves = field.marginals(padded, np.array([4]))
    assert np.allclose(found[0, :4], weights / weights.sum(axis=1, keepdims=True))
    assert np.isclose(moves.sum(), 3)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert fit_languages(empty) is None
    assert predict_languages(empty, None).collect() == []
