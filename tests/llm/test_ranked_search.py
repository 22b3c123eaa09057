"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from starmart.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(docs, items, k):
    held = {d: Counter(_terms(t)) for d, t in docs if d is not None}
    held = {d: c for d, c in held.items() if c}
    n_docs, total = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in held.items():
            m = 75 + 25 * sum(c.values()) * n_docs // total
            s = 0
            for t in _terms(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    s += w * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if s > 0:
                scores.append((-s, d))
        out += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("shard", "block"), [(16384, 512), (37, 5)])
def test_equals_scores_of_every_document(spark, tmp_path, shard, block):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Éa", "éa", "İx", "A9", "a9"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60), weights=[1 / (i + 1) for i in range(65)])) for _ in range(200)]
    texts += [None, "", " -_- ", "w3 " * 70_000, *["w1, w2; w50"] * 30]
    docs = list(enumerate(texts)) + [(None, "w1")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(50, "w1 W1 w1 w2"), (51, "none"), (52, None), (53, "w50")]
    rows = spark.createDataFrame([(t, d, 0) for d, t in docs], "text string, doc_id long, shard int")
    path = str(tmp_path / "index")
    build_index(rows, shard).write.parquet(path)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    got = search(spark.read.parquet(path), asked, 7, block).collect()
    assert sorted(map(tuple, got)) == _expected(docs, items, 7)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    build_index(docs).write.parquet(str(tmp_path / "none"))
    index = spark.read.parquet(str(tmp_path / "none"))
    assert search(index, spark.createDataFrame([(1, "a")], "item_id long, text string")).collect() == []
    assert search(index, spark.createDataFrame([], "item_id long, text string")).collect() == []
