"""Encoding by distinct pieces gives the ids of encoding whole texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.tokenizing import PieceEncoder

PARTS = ["don't", "we'll", "'S", "Word", "Écart", "naïve", "straße", "ÿ", "×", "a", "é", "é", "ﬁn", "Σ", "12", "x1", ",", ".", "?!", " ", "  ", "\n", "\t", "\r\n", "\x1c", " ", " ", "<|endoftext|>", "東京", "🙂", "_", "İ"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return plain, PieceEncoder(path)


@settings(max_examples=1500, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), max_size=3))
def test_same_ids_as_whole_texts(both, texts):
    plain, pieces = both
    want = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert [memoryview(x).cast("I").tolist() for x in pieces.encode(texts)] == want
