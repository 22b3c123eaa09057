"""Token-id files in Simple-8b coding.

A 64-bit word holds a selector in its top four bits and, below, as many ids as
fit at one width: 60 ids of one bit up to one id of 60 bits. Selector 15 is the
escape: it holds the bits above the 60th of the id that follows. A document's
ids are coded in blocks of BLOCK ids, and ``offsets`` gives each block's first
word, so a reader can start at any block and decode all words at once.

A folder of token files is a Parquet table of shards in ascending doc_id order.
Each row is a document with its place in the shard.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tokenizing import encode_groups
from starmart.session import new_run_dir

BLOCK = 4096
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # ids per word, by selector
WIDTHS = 60 // COUNTS  # bits per id
ESCAPE = 15


def pack(ids: np.ndarray, sizes=None) -> tuple[np.ndarray, np.ndarray]:
    """Code unsigned ids as 64-bit words; also returns the first word of each block.

    ``sizes`` are the numbers of ids of the documents that ``ids`` holds one after
    another (default: a single document). Each document begins a block.
    """
    ids, n = ids.astype(np.uint64), len(ids)
    if not n:
        return np.empty(0, dtype="<u8"), np.empty(0, dtype="<i4")
    ends = np.cumsum([n] if sizes is None else sizes)
    blocks = np.unique(np.concatenate([np.arange(end - size, end, BLOCK) for end, size in zip(ends, np.diff(ends, prepend=0), strict=True)]))
    room = np.repeat(np.append(blocks[1:], n), np.diff(np.append(blocks, n))) - np.arange(n)
    # The narrowest selector for each id, then for ever longer runs from each id on.
    need = np.searchsorted(np.uint64(1) << WIDTHS.astype(np.uint64), ids, side="right").astype(np.uint8)
    widest, run, selector = need.copy(), 1, np.full(n, len(COUNTS) - 1, dtype=np.uint8)
    for s in range(len(COUNTS) - 2, -1, -1):
        while run < min(COUNTS[s], n):
            np.maximum(widest[:-run], need[run:], out=widest[:-run])
            run += 1
        selector[(widest <= s) & (room >= COUNTS[s])] = s
    steps, starts, place = COUNTS[selector].tolist(), [], 0
    while place < n:
        starts.append(place)
        place += steps[place]
    starts = np.array(starts)
    chosen, escaped = selector[starts], need[starts] == len(COUNTS)
    position = np.cumsum(1 + escaped) - 1
    words = np.zeros(position[-1] + 1, dtype="<u8")
    low = ids & np.uint64((1 << 60) - 1)
    for s in np.unique(chosen):
        here = chosen == s
        first, held = starts[here], np.full(here.sum(), int(s) << 60, dtype=np.uint64)
        for i in range(COUNTS[s]):
            held |= low[first + i] << np.uint64(i * WIDTHS[s])
        words[position[here]] = held
    words[position[escaped] - 1] = (ids[starts[escaped]] >> np.uint64(60)) | np.uint64(ESCAPE << 60)
    first = np.searchsorted(starts, blocks)
    return words, (position[first] - escaped[first]).astype("<i4")


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of a run of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 0])[selector]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), dtype=np.uint64)
    for s in np.unique(selector[selector < len(COUNTS)]):
        here = selector == s
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        ids[starts[here][:, None] + np.arange(COUNTS[s])] = (words[here][:, None] >> shifts) & np.uint64((1 << int(WIDTHS[s])) - 1)
    escaped = selector == ESCAPE
    ids[starts[escaped]] |= words[escaped] << np.uint64(60)
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode (doc_id, text) rows and write them to ``path`` in ascending doc_id order.

    Every document ends with id 0, so null and empty texts hold that id alone.
    Rows without doc_id are left out, since they have no place in the order;
    rows repeated under one doc_id are all written. Other columns are ignored.
    """

    def coded(batches):
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, docs = [], iter(batch["doc_id"])
            for group in encode_groups(batch["text"], tokenizer):
                sizes = np.array([len(ids) for ids in group])
                words, blocks = pack(np.concatenate(group), sizes)
                last = np.cumsum(-(-sizes // BLOCK))
                edges = np.append(blocks, len(words))
                for size, first, end in zip(sizes.tolist(), np.append(0, last), last, strict=False):
                    held = words[edges[first] : edges[end]].tobytes()
                    rows.append((next(docs), size, (blocks[first:end] - blocks[first]).tolist(), held, shard, before))
                    before += size
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "offsets", "words", "shard", "shard_start"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "doc_id long, n_tokens long, offsets array<int>, words binary, shard int, shard_start long"
    ordered.mapInPandas(coded, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, offsets, words."""
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")  # one row per shard
    return files.join(F.broadcast(totals.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "offsets", "words"
    )


def _checksums(batches):
    for batch in batches:
        sums = [zlib.crc32(unpack(np.frombuffer(w, dtype="<u8")).astype("<u4").tobytes()) for w in batch["words"]]
        yield batch[["doc_id", "start", "n_tokens"]].assign(ids_crc32=sums)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents table as token files and report each document as read back."""
    path = new_run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "words").mapInPandas(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
