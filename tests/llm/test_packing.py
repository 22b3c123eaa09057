"""Packing: every token placed once, without gaps, in few sequences."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm.packing import pack_documents, plan_sequences

SCHEMA = "doc_id long, text string, piece string, length string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("histogram", [{}, {100: 1000}, {2047: 3, 1: 2}, {1025: 5}, {700: 300, 648: 300, 5: 9}])
def test_plan_uses_every_piece_once(histogram):
    used = Counter()
    for filling, copies in plan_sequences(histogram):
        assert sum(length * k for length, k in filling.items()) <= 2048
        for length, k in filling.items():
            used[length] += k * copies
    assert used == Counter(histogram)


def test_plan_is_tight():
    lengths = np.random.default_rng(1).integers(20, 1500, 5000).tolist()
    assert sum(k for _, k in plan_sequences(Counter(lengths))) <= 1.005 * sum(lengths) / 2048 + 1


def test_sequences_have_no_gaps(spark):
    texts = [None, "", "a b c", "a b c", "word " * 5000, *("one two three " * n for n in range(1, 60))]
    docs = spark.createDataFrame([(i // 2, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "x", "y")], SCHEMA)
    rows = pack_documents(docs, TOKENIZER).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert sorted(r.length for r in rows if r.doc_id == 0) == [1, 1]
    assert [(r.piece, r.start, r.length) for r in sorted(rows, key=lambda r: r.piece) if r.length == 2048] == [(0, 0, 2048), (1, 2048, 2048)]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).collect() == []
