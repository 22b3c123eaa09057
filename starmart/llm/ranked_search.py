"""Ranked lexical search: short posting lists are summed first, long ones are skipped through.

The documents are indexed once, in shards of bounded size. In a shard, the short lists of
an item's terms are added up term by term. Their sums then act as one more list with a
known maximum while the long lists are read document by document: a document is looked
up in them only if its sum and the long lists' maxima can still reach the best found so
far. Each shard hands on its best documents, and the best of those are the result.
All scores are whole numbers, so every plan gives the same ranking.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir

SHARD_DOCUMENTS = 1 << 14  # a shard ends at so many documents
SHARD_TERMS = 1 << 21  # or at so many term occurrences
ITEM_BLOCK = 4096  # items searched together in one task
BLOCK = 512  # documents between two looks at the long lists' maxima
LONG_SHARE = 16  # lists with at least one document in so many count as long
LENGTHS = ""  # the row of a shard that holds its documents' ids and lengths; no term is empty

INDEX_SCHEMA = "shard long, term string, documents long, occurrences long, places binary, counts binary"
_SEPARATORS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_TABLE = bytes(0x20 if i in _SEPARATORS else i for i in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode().translate(_TABLE).split()


def _shard_rows(shard: int, ids: list[int], codes: list[np.ndarray], vocabulary: dict[bytes, int]) -> pd.DataFrame:
    lengths = np.array([len(c) for c in codes], dtype=np.int64)
    found = np.concatenate(codes).astype(np.int64) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
    found, counts = np.unique(found, return_counts=True)
    code, places = np.divmod(found, len(ids))
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    names = list(vocabulary)
    lists = zip(starts.tolist(), [*starts[1:].tolist(), len(code)], strict=True)
    places, counts = places.astype("<u4"), counts.astype("<u4")
    rows = [(LENGTHS, int((lengths > 0).sum()), int(lengths.sum()), np.array(ids, dtype="<i8").tobytes(), lengths.tobytes())]
    for a, b in lists:
        name = names[code[a]].decode()
        rows.append((name, b - a, int(counts[a:b].sum()), places[a:b].tobytes(), counts[a:b].tobytes()))
    frame = pd.DataFrame(rows, columns=["term", "documents", "occurrences", "places", "counts"])
    frame.insert(0, "shard", shard)
    return frame


def _index(most_documents: int):
    def indexed(batches):
        shards = count(TaskContext.get().partitionId() << 32)  # the same when a lost task runs again
        ids, codes, size, vocabulary = [], [], 0, defaultdict(count().__next__)
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = terms(text)
                codes.append(np.fromiter(map(vocabulary.__getitem__, found), dtype=np.uint32, count=len(found)))
                ids.append(doc)
                size += len(found)
                if len(ids) >= most_documents or size >= SHARD_TERMS:
                    yield _shard_rows(next(shards), ids, codes, vocabulary)
                    ids, codes, size, vocabulary = [], [], 0, defaultdict(count().__next__)
        if ids:
            yield _shard_rows(next(shards), ids, codes, vocabulary)

    return indexed


def build_index(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Posting lists of doc_id and text, one row per shard and term.

    places numbers the shard's documents that hold the term (unsigned 32-bit, ascending) and
    counts its occurrences in each. The row with an empty term holds all doc_ids and
    lengths (signed 64-bit). Rows without doc_id are left out; null texts have no terms.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return docs.mapInPandas(_index(shard_documents), INDEX_SCHEMA)


def _item_terms(batches):
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["text"], strict=True):
            rows += [(item, t.decode(), n) for t, n in Counter(terms(text)).items()]
        yield pd.DataFrame(rows, columns=["item_id", "term", "repeats"])


def _best(sums: np.ndarray, ids: np.ndarray, long_lists: list, k: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents, given the short lists' sums and the long lists.

    A long list is (repeats in the item, score per document, maximum per block).
    """
    places, scores, least = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 1
    for i, start in enumerate(range(0, len(sums), block)):
        ceiling = sum(repeats * int(tops[i]) for repeats, _, tops in long_lists)
        near = start + np.flatnonzero(sums[start : start + block] + ceiling >= least)
        if not len(near):
            continue
        found = sums[near]
        for repeats, values, _ in long_lists:
            found = found + repeats * values[near]
        reach = found >= least
        places, scores = np.concatenate([places, near[reach]]), np.concatenate([scores, found[reach]])
        if len(places) >= k:
            order = np.lexsort((ids[places], -scores))[:k]
            places, scores = places[order], scores[order]
            least = int(scores[-1])  # an equal score may still win by its smaller id
    return places, scores


def _search(k: int, block: int, documents: int, occurrences: int):
    def best_of_shard(lists: pd.DataFrame) -> pd.DataFrame:
        lengths = lists[lists["term"] == LENGTHS].iloc[0]
        ids = np.frombuffer(lengths["places"], dtype="<i8")
        size = np.frombuffer(lengths["counts"], dtype="<i8")
        damping = 12 * (75 + 25 * size * documents // max(1, occurrences))
        short, long_lists = defaultdict(list), defaultdict(list)
        for row in lists[lists["term"] != LENGTHS].itertuples():
            places = np.frombuffer(row.places, dtype="<u4")
            counts = np.frombuffer(row.counts, dtype="<u4").astype(np.int64)
            values = row.weight * (1_000_000_000 * counts // (1000 * counts + damping[places]))
            if len(places) * LONG_SHARE >= len(ids):
                dense = np.zeros(len(ids), dtype=np.int64)
                dense[places] = values
                tops = np.maximum.reduceat(dense, np.arange(0, len(ids), block))
                for use in row.uses:
                    long_lists[use["item_id"]].append((use["repeats"], dense, tops))
            else:
                for use in row.uses:
                    short[use["item_id"]].append((use["repeats"], places, values))
        found = []
        for item in short.keys() | long_lists.keys():
            sums = np.zeros(len(ids), dtype=np.int64)
            for repeats, places, values in short.get(item, []):
                sums[places] += repeats * values
            places, scores = _best(sums, ids, long_lists.get(item, []), k, block)
            found.append(pd.DataFrame({"item_id": item, "doc_id": ids[places], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"item_id": [], "doc_id": [], "score": []})

    return best_of_shard


def search(index: DataFrame, items: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: item_id, rank (from 1), doc_id, score.

    With N documents that hold a term, L terms in them, and df documents holding a term, the
    term weighs floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms scores, for each
    occurrence of the term in the item, that weight times 10^9 tf div (1000 tf + 12 m), where
    m = 75 + 25 n N div L. Scores above 0 are ranked, ties by the smaller doc_id.

    ``index`` comes from ``build_index`` and should be read from a written table. Items without
    id, text or a known term give no rows; equal rows count once, and the terms of different
    rows with one item_id make up one item. Further columns are ignored.
    """
    spark = index.sparkSession
    total = index.where(F.col("term") == LENGTHS).agg(F.sum("documents"), F.sum("occurrences")).first()
    documents, occurrences = total[0] or 0, total[1] or 0
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL").distinct()
    blocks = -(-items.count() // ITEM_BLOCK) or 1
    wanted = items.mapInPandas(_item_terms, "item_id long, term string, repeats long")
    wanted = wanted.groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats"))
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int"))
    uses = wanted.groupBy("block", "term").agg(F.collect_list(F.struct("item_id", "repeats")).alias("uses"))
    held = index.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    lengths = wanted.select("block").distinct().select(
        "block", F.lit(LENGTHS).alias("term"), F.array().cast("array<struct<item_id:long,repeats:long>>").alias("uses"),
        F.lit(0).cast("long").alias("weight"),
    )
    weighted = uses.join(held, "term").select("block", "term", "uses", weight.alias("weight")).unionByName(lengths)
    # Written, so that Spark knows its size when it chooses how to join the index with it.
    path = new_run_dir(spark, "item-terms")
    weighted.write.parquet(path)
    lists = index.join(spark.read.parquet(path), "term")
    best = lists.groupBy("block", "shard").applyInPandas(
        _search(k, block, documents, occurrences), "item_id long, doc_id long, score long"
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    path = new_run_dir(spark, "search-index")
    build_index(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(path)
    return search(spark.read.parquet(path), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
