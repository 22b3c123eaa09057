"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only the histogram of piece lengths, at most one entry per length, reaches the
driver. There a configuration linear program is solved by multiplicative
weights: each round prices the lengths, finds the most valuable way to fill one
sequence by knapsack dynamic programming, and lowers the prices of what that
covers. The solution is rounded to whole sequences, what remains is filled as
tightly as it can be, and the executors place every piece by its rank.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starmart.llm.tokenizing import encode
from starmart.session import new_run_dir

CAPACITY = 2048
ROUNDS = 600
RATE = 0.5
PARTS = 4096  # parts of one length's pieces that are ranked on their own


def _best_filling(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Counter:
    """The multiset of lengths of greatest total price that fits one sequence."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        k = fitting[room]
        value = prices[:k] + best[room - lengths[:k]]
        j = int(value.argmax())
        best[room], last[room] = value[j], j
    filling, room = Counter(), capacity
    while last[room] >= 0:
        filling[int(last[room])] += 1
        room -= int(lengths[last[room]])
    return filling


def _fullest(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Counter:
    """The longest piece left, and the pieces that fill the rest best, long ones first."""
    order = np.flatnonzero(left)[::-1]
    target = capacity - int(lengths[order[0]])
    reach, steps, mask = 1, [], (1 << (target + 1)) - 1
    for i in order:
        size = int(lengths[i])
        for _ in range(min(int(left[i]) - int(i == order[0]), target // size)):
            steps.append((i, reach))
            reach |= (reach << size) & mask
        if reach >> target:
            break
    filling, filled = Counter({int(order[0]): 1}), reach.bit_length() - 1
    for i, before in reversed(steps):
        if not before >> filled & 1:
            filling[int(i)] += 1
            filled -= int(lengths[i])
    return filling


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Fillings ({length: pieces}, number of such sequences) that use every piece exactly once."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    left = np.array([histogram[x] for x in lengths])
    covered, asked = np.zeros(len(lengths)), Counter()
    for _ in range(ROUNDS):
        filling = _best_filling(lengths, lengths * np.exp(-RATE * covered), capacity)
        amount = min(left[i] / k for i, k in filling.items())
        for i, k in filling.items():
            covered[i] += amount * k / left[i]
        asked[tuple(sorted(filling.items()))] += amount
    scale = (covered * left * lengths).sum() / (left * lengths).sum()
    plan = []

    def take(filling, most):
        copies = min(most, *(int(left[i]) // k for i, k in filling))
        if copies > 0:
            for i, k in filling:
                left[i] -= copies * k
            plan.append(({int(lengths[i]): k for i, k in filling}, copies))

    for filling, amount in sorted(asked.items(), key=lambda x: (-sum(lengths[i] * k for i, k in x[0]), x[0])):
        take(filling, int(amount / max(scale, 1)))
    while left.any():
        take(list(_fullest(lengths, left, capacity).items()), int(left.sum()))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` and a unique ``piece_id``.

    Pieces of the full capacity take a sequence each and are never ranked.
    """
    full, rest = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    part = F.pmod(F.xxhash64("piece_id"), F.lit(PARTS))
    counts = rest.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    slots, used, sequence = [], Counter(), 0
    for filling, copies in plan:
        offset = 0
        for length, k in filling.items():
            slots.append((length, used[length], k, sequence, offset))
            used[length] += k * copies
            offset += k * length
        sequence += copies
    slots = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            slot = slots[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            copy, turn = np.divmod(rank - slot[:, 1], slot[:, 2])
            yield batch.assign(sequence_id=slot[:, 3] + copy, offset=slot[:, 4] + turn * length)

    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("piece_id")) - 1
    ranked = rest.withColumn("part", part).withColumn("inside", inside)
    ranked = ranked.join(counts.select("length", "part", before.alias("before")), ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("inside") + F.col("before")).alias("rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    placed = ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")
    return placed.unionByName(full.withColumns({"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("long")}))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its ids and an end id 0; only one longer than ``capacity`` is
    cut. Null and empty texts are one piece of length 1. Repeated rows and rows
    without doc_id are packed like any other. Other columns are ignored.
    """

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"], tokenizer), strict=True):
                for i, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    rows.append((doc, i, start, len(piece), zlib.crc32(piece.tobytes())))
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    path = new_run_dir(docs.sparkSession, "pieces")
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )
    pieces.withColumn("piece_id", F.monotonically_increasing_id()).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), capacity).drop("piece_id")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of at most 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
