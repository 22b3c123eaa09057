"""Near-duplicate groups against a comparison of all pairs."""

import random

from starmart.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def _expected(texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two WORDS", 5: "x " * 3000}
    base = [f"w{i}" for i in range(120)]
    for i in range(10, 50):  # a group of edited copies around the threshold
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(120)] = f"e{rng.randrange(9)}"
        texts[i] = " ".join(words)
    for i in range(60, 75):
        texts[i] = " ".join(f"z{rng.randrange(40)}" for _ in range(60))
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "a", "x")], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == _expected(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_are_read_twice_at_most(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base[: 60 - i % 7], f"e{i}"]), "x") for i in range(40)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    near_duplicates(spark.createDataFrame(rows, SCHEMA).mapInPandas(counted, SCHEMA)).collect()
    assert read.value <= 2 * len(rows)
