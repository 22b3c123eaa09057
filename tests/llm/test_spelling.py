"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from starmart.llm import spelling
from starmart.llm.spelling import count_words, group_variants, near_words


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _vocabulary(seed, size, letters="abé"):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(6, 9))) for _ in range(size)})


@pytest.mark.parametrize("frequent", [3, 10_000])
def test_near_words_equal_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    words = _vocabulary(1, 350) + ["xxxxxx", "xxxxxxx", "xxxxxxxx", "hahahaha", "ahahahah", "hahahah"]
    df = spark.createDataFrame([(w, 1) for w in words], "word string, affected long")
    got = {tuple(r) for r in near_words(df).collect()}
    assert got == {(a, b) for a in words for b in words if a < b and _near(a, b)}


def test_forms_and_roots(spark):
    rng = random.Random(2)
    counts = {w: rng.choice([5, 6, 25, 30, 160, 900, 5000]) for w in _vocabulary(4, 120)}
    rows = [*counts.items(), ("short", 99), ("rareword", 4), (None, 50)]
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    form = {}
    for w, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _near(w, o))
        form[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        assert got.pop(w) == (form[w], root, n, sum(_near(w, o) for o in counts), counts.get(form[w]))
    assert not got


def test_counts_words_of_whole_texts(spark):
    texts = [None, "", "Ärger ärger ÄRGER x÷y", "don't Don", "1a2b", "long " * 50_000, "Ānd"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    want = Counter({"long": 50_000, "don": 2, "Ärger": 2, "ärger": 1, "x÷y": 1, "t": 1, "a": 1, "b": 1, "nd": 1})
    assert {r.word: r.n for r in count_words(df).collect()} == want


def test_short_words_and_empty_tables(spark):
    with pytest.raises(ValueError):
        near_words(spark.createDataFrame([("abc",)], "word string"))
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert count_words(spark.createDataFrame([], "text string")).collect() == []
