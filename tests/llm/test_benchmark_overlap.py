"""Benchmark items in documents against a plain edit-distance search."""

import random

from starmart.llm.benchmark_overlap import find_benchmark_items, normalise

DOCS, ITEMS = "doc_id long, text string, item_id string, edits string", "item_id long, text string, doc_id string"


def _fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (a != b)))
    return min(row)


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def _edited(rng, text, n):
    letters = list(text)
    for _ in range(n):
        i = rng.randrange(len(letters))
        letters[i] = rng.choice(["", "z", letters[i] + "y"])
    return "".join(letters)


def test_equals_plain_search(spark):
    rng = random.Random(4)
    items = {i: _words(rng, rng.randint(15, 30)) for i in range(6)}
    texts = {100: None, 101: "", 102: items[0], 103: items[1].upper().replace(" ", ", "), 104: items[2][5:]}
    for i in range(40):
        inner = _edited(rng, items[i % 6], rng.randint(0, 14))
        texts[i] = rng.choice(["", _words(rng, 20)]) + " " + inner + " " + rng.choice(["", _words(rng, 20)])
    expected = set()
    for d, text in texts.items():
        for i, item in items.items():
            wanted = normalise(item)
            edits = _fewest_edits(wanted, normalise(text))
            if edits <= min(len(wanted) // 10, (len(wanted) - 8) // 8):
                expected.add((d, i, edits))
    docs = spark.createDataFrame([(d, t, "x", "x") for d, t in texts.items()], DOCS)
    benchmark = spark.createDataFrame([*((i, t, "x") for i, t in items.items()), (9, None, "x"), (8, "abc", "x"), (0, items[0], "x")], ITEMS)
    rows = find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in rows) == sorted(expected)
    exact = next(r for r in rows if (r.doc_id, r.item_id) == (102, 0))
    assert (exact.start, exact.end) == (0, len(items[0]))


def test_finds_a_quoted_part_of_a_long_item(spark):
    rng = random.Random(5)
    item = _words(rng, 140)
    words = item.split()
    half = _edited(rng, " ".join(words[:70]), 5)
    texts = {1: _words(rng, 30) + " " + half, 2: " ".join(words[75:]) + " " + _words(rng, 30), 3: item, 4: _words(rng, 200)}
    docs = spark.createDataFrame([(d, t, "x", "x") for d, t in texts.items()], DOCS)
    rows = find_benchmark_items(docs, spark.createDataFrame([(7, item, "x")], ITEMS)).collect()
    assert {r.doc_id for r in rows} == {1, 2, 3}
    assert [(r.item_start, r.item_end) for r in rows if r.doc_id == 3] == [(0, len(item))]
    exact = [r for r in rows if r.doc_id == 2 and r.edits == 0]
    assert exact
    assert all(texts[2][r.start : r.end] == item[r.item_start : r.item_end] for r in exact)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_benchmark_items(docs, items).collect() == []
    assert find_benchmark_items(docs, spark.createDataFrame([(1, "a benchmark question", "x")], ITEMS)).collect() == []
