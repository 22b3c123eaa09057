"""The lattice's sum over segmentations and the scores built on it."""

import math
import os

import pytest
from pyspark.sql import functions as F

from starmart.llm.language_model import Lattice, score_texts, vocabulary_scores

SCHEMA = "doc_id long, text string, score string, word string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _all_ways(text, chances):
    if not text:
        return 1.0
    return sum(p * _all_ways(text[len(piece) :], chances) for piece, p in chances.items() if text.startswith(piece))


def test_sums_all_segmentations():
    chances = {"▁": 0.2, "a": 0.2, "b": 0.1, "ab": 0.2, "▁a": 0.1, "ba": 0.1, "b▁": 0.1}
    lattice = Lattice({p: math.log(c) for p, c in chances.items()})
    for word in ("a", "ab", "abab", "bbaab"):
        assert math.exp(lattice.log_probability(word)) == pytest.approx(_all_ways(f"▁{word}▁", chances))


def test_sums_many_words_at_once():
    lattice = Lattice(vocabulary_scores(VOCABULARY))
    words = ["the", "", "cat", "zqj", "éa", "🙂", "internationalisation", "a" * 64, "b" * 65, "the"]
    assert lattice.log_probabilities(words) == pytest.approx([lattice.log_probability(w) for w in words])


def test_scores(spark):
    texts = {0: "the cat sat on the mat", 1: "The dog sat", 2: None, 3: "", 4: "x" * 20_000, 5: "the cat", 6: "zqj cat", 7: "the " * 5000}
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()] + [(0, texts[0], "x", "y")], SCHEMA)
    rows = score_texts(docs, F.col("doc_id") < 4, VOCABULARY).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 9
    words = [w for i in (0, 0, 1, 2, 3) for w in [*(texts[i] or "").lower().split(), ""]]
    assert {r.train_tokens for r in rows} == {len(words)}
    base = sum(math.log10((words.count(w) + 0.1) / (len(words) + 0.1 * (len(set(words)) + 1))) for w in ("zqj", "cat", ""))
    assert (got[6].n_tokens, got[6].n_known) == (3, 2)
    assert got[6].base_score == pytest.approx(base)
    assert got[6].score < got[5].score < got[2].score < 0
    assert got[2].score == got[3].score
    assert all(math.isfinite(r.score) for r in rows)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True), VOCABULARY).collect() == []
