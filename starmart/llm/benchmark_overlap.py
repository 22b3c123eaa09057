"""Find benchmark items inside documents despite small edits.

An item of m characters that appears with at most e edits keeps at least
m - q + 1 - q*e of its q-grams, all within e + 1 neighbouring diagonals (place
in the document minus place in the item). So q-gram hits are counted in
overlapping bands of diagonals, bands that reach the bound are kept, and
a banded alignment gives each one's exact number of edits. Long items are also
searched for in overlapping windows, so that a quoted part is found.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tokenizing import groups

Q = 8
ONE = 1 << 40  # an edit, in values that also carry where an alignment starts
BLOCK_CHARS = 4_000_000  # benchmark text searched for in one pass over the documents
WINDOW, STEP = 50, 10  # words of a window of a long item, and from one window to the next
SEPARATOR = "\n"


def normalise(text: str | None) -> str:
    """Lower case, with every run of other than letters and digits as one space."""
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at every place."""
    n = max(0, len(codes) - Q + 1)
    found = np.zeros(n, dtype=np.uint64)
    for i in range(Q):
        found = found * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return found ^ (found >> np.uint64(29))


def _windows(text: str) -> list[tuple[int, str]]:
    """Start and text of each window of a normalised item; none if it is no longer than one."""
    starts = [0, *(m.end() for m in re.finditer(" ", text))]
    if len(starts) <= WINDOW:
        return []
    ends = [*(s - 1 for s in starts[1:]), len(text)]
    first = [*range(0, len(starts) - WINDOW, STEP), len(starts) - WINDOW]
    return [(starts[i], text[starts[i] : ends[i + WINDOW - 1]]) for i in first]


class BenchmarkIndex:
    """The q-grams of a block of normalised items and their windows, and the edits each may have.

    Windows follow all whole items; ``whole`` is the place of the item each belongs to.
    """

    def __init__(self, items: list[tuple[object, str]], edit_percent: int):
        parts = [(n, start, t) for n, (_, text) in enumerate(items) for start, t in _windows(text)]
        self.whole = [*range(len(items)), *(n for n, _, _ in parts)]
        self.offsets = [*(0 for _ in items), *(start for _, start, _ in parts)]
        items = [*items, *((items[n][0], t) for n, _, t in parts)]
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        self.codes = [_codes(t) for t in self.texts]
        sizes = np.array([len(c) for c in self.codes])
        self.edits = np.minimum(sizes * edit_percent // 100, (sizes - Q) // Q)  # at least one q-gram must survive
        self.least = sizes - Q + 1 - Q * self.edits
        grams = [_grams(c) for c in self.codes]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << 24, dtype=bool)
        self.maybe[self.keys & np.uint64((1 << 24) - 1)] = True

    def bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first diagonals of the bands of a text with enough q-gram hits."""
        grams = _grams(codes)
        at = np.flatnonzero(self.maybe[grams & np.uint64((1 << 24) - 1)])
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        same = self.keys[key] == grams[at]
        at, key = at[same], key[same]
        n = self.count[key]
        hit = np.repeat(self.first[key] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = self.item[hit]
        width = self.edits[item] + 1
        cell = (np.repeat(at, n) - self.place[hit]) // width + (1 << 30)
        cells, hits = np.unique((item << 32) + cell, return_counts=True)
        after = np.searchsorted(cells, cells + 1)
        has_next = (after < len(cells)) & (cells[np.minimum(after, len(cells) - 1)] == cells + 1)
        joined = hits + np.where(has_next, hits[np.minimum(after, len(cells) - 1)], 0)
        kept = cells[joined >= self.least[cells >> 32]]
        item = kept >> 32
        return item, ((kept & 0xFFFFFFFF) - (1 << 30)) * (self.edits[item] + 1)

    def align(self, item: int, codes: np.ndarray, diagonal: int) -> tuple[int, int, int]:
        """Fewest edits between an item and part of a text near a band, with that part's start and end.

        Edits before the first or after the last hit may leave the band, so it is widened by as many.
        """
        wanted, edits = self.codes[item], int(self.edits[item])
        diagonal, width = diagonal - edits, 2 * (edits + 1) + 2 * edits
        area = np.full(len(wanted) + width, ord(SEPARATOR), dtype=np.int64)
        low, high = max(0, diagonal), min(len(codes), diagonal + len(area))
        area[low - diagonal : high - diagonal] = codes[low:high]
        steps = np.arange(width) * ONE
        cost = np.arange(width, dtype=np.int64)
        for i, letter in enumerate(wanted):
            new = cost + (area[i : i + width] != letter) * ONE
            new[:-1] = np.minimum(new[:-1], cost[1:] + ONE)
            cost = np.minimum.accumulate(new - steps) + steps
            if i % 16 == 15 and cost.min() >= (edits + 1) * ONE:  # costs never fall again
                break
        end = int(cost.argmin())
        edits, start = divmod(int(cost[end]), ONE)
        return edits, diagonal + start, diagonal + len(wanted) + end

    def search(self, texts: list[str]):
        """Yield (text number, item id, edits, start, end, item start, item end).

        That is the best place of each item in each text, or of each of its windows where only parts are found.
        """
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        codes = _codes(SEPARATOR.join(texts))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, diagonal in zip(*(x.tolist() for x in self.bands(codes)), strict=True):
            middle = min(max(0, diagonal + len(self.codes[item]) // 2), len(codes) - 1)
            # A band may touch two texts; the middle of the item lies in one of them or at its edge.
            for text in {int(np.searchsorted(starts, m, side="right")) - 1 for m in (middle, max(0, middle - len(self.codes[item]) // 2), min(len(codes) - 1, middle + len(self.codes[item]) // 2))}:
                if best.get((text, item), (1,))[0] == 0 or (self.whole[item] != item and (text, self.whole[item]) in best):
                    continue
                own, inside = codes[starts[text] : starts[text + 1] - 1], diagonal - int(starts[text])
                size, reach = len(self.codes[item]), 2 * (int(self.edits[item]) + 1)
                same = texts[text].find(self.texts[item], max(0, inside), max(0, inside + reach + size))
                found = (0, same, same + size) if same >= 0 else self.align(item, own, inside)
                if found[0] <= self.edits[item]:
                    best[text, item] = min(found, best.get((text, item), found))
        for (text, item), (edits, start, end) in best.items():
            offset = self.offsets[item]
            yield text, self.ids[item], edits, max(0, start), min(end, len(texts[text])), offset, offset + len(self.codes[item])


def _blocks(benchmark: DataFrame):
    """Distinct items in lists of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().toLocalIterator():
        text = normalise(row.text)
        if len(text) >= Q:
            block.append((row.item_id, text))
            size += len(text) + sum(len(t) for _, t in _windows(text))
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 10) -> DataFrame:
    """Per document and item found in it: doc_id, item_id, edits, start, end, item_start, item_end.

    An item is found where its normalised text appears with edits of at most
    ``edit_percent`` of its length; the place with the fewest edits is given, in
    characters of the normalised document. Where an item of more than WINDOW words
    is not found as a whole, each of its windows found gives a row; item_start and
    item_end tell which characters of the normalised item it holds. So every
    quote of WINDOW + STEP - 1 words is found. Items shorter than Q characters or
    null are too short to tell and are not searched for. Null and empty texts
    hold no item. Rows repeated under one doc_id, or without one, each report
    their own. Other columns are ignored. A benchmark beyond BLOCK_CHARS takes
    one pass over the documents per block, so its size is never a task's.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {item_type}, edits int, start int, end int, item_start int, item_end int"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):

        def searched(batches, block=block):
            index = BenchmarkIndex(block, edit_percent)
            for batch in batches:
                rows, at = [], 0
                for group in groups(batch["text"]):
                    for i, *match in index.search([normalise(t) for t in group]):
                        rows.append((batch["doc_id"].iloc[at + i], *match))
                    at += len(group)
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "start", "end", "item_start", "item_end"])

        found = found.union(docs.mapInPandas(searched, schema))
    return found


def document_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)
