"""Simple-8b coding and token files as exact round trips."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.token_files import BLOCK, pack, read_token_files, unpack, write_token_files
from starmart.session import new_run_dir

SCHEMA = "doc_id long, text string, words string"


@pytest.mark.parametrize("size", [0, 1, 7, BLOCK, 3 * BLOCK + 5])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**63])
def test_coding_round_trip(size, top):
    ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint64)
    ids[3::500] = 2**64 - 1  # needs an escape
    words, offsets = pack(ids)
    assert (unpack(words) == ids).all()
    for block, first in enumerate(offsets):
        assert (unpack(words[first:]) == ids[block * BLOCK :]).all()


def test_files_hold_documents_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {9: "one two", 3: None, 5: "", 1: "long " * 30_000, 7: "one two", 8: "é\x00 <|endoftext|>"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "lost", "x")], SCHEMA)
    out = new_run_dir(spark, "test")
    write_token_files(docs, out, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    rows = read_token_files(spark, out).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert unpack(np.frombuffer(row.words, dtype="<u8")).tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_table(spark):
    out = new_run_dir(spark, "test")
    write_token_files(spark.createDataFrame([], SCHEMA), out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert read_token_files(spark, out).collect() == []
