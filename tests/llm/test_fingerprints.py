"""Document fingerprints: equal texts, containment against full shingle sets, odd texts."""

import random

from pyspark.sql import functions as F

from starmart.llm.fingerprints import as_text, containment, fingerprint, likeness, merged

SCHEMA = "doc_id long, text string, hashes string"


def _prints(spark, texts, kept=8):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r.f for r in df.select("doc_id", fingerprint(F.col("text"), kept).alias("f")).collect()}


def _sets(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_all_hashes_count_shingles(spark):
    texts = ["a b c d e f a b c d e f", "one two", "x " * 40, "A b\tc\n d  e"]
    got = _prints(spark, texts, kept=1)
    assert [len(got[i]) for i in range(4)] == [len(_sets(t)) for t in texts]
    assert got[3] == _prints(spark, ["a B c d E"], kept=1)[0]


def test_odd_texts(spark):
    got = _prints(spark, [None, "", " \n\t ", "word", "word", "½ é", "w" * 200_000, "v " * 200_000])
    assert [len(got[i]) for i in range(8)] == [0, 0, 0, 1, 1, 1, 1, 1]
    assert got[3] == got[4]


def test_estimates_follow_full_sets(spark):
    rng = random.Random(3)
    long = [f"w{rng.randrange(5000)}" for _ in range(8000)]
    part = long[1000:3000]
    mixed = part[:1000] + [f"v{i}" for i in range(1000)]
    df = spark.createDataFrame([(" ".join(long), " ".join(part), " ".join(mixed))], "long string, part string, mixed string")
    df = df.select(*[fingerprint(F.col(c)).alias(c) for c in df.columns])
    got = df.select(
        containment(F.col("part"), F.col("long")),
        containment(F.col("mixed"), F.col("long")),
        likeness(F.col("long"), F.col("part")),
        likeness(F.col("mixed"), F.col("part")),
        F.size("part") * 8.0,
        merged(F.col("part"), F.col("long")) == F.col("long"),
    ).first()
    assert got[0] == got[2] == 1 and got[5]
    assert abs(got[1] - 0.5) < 0.1 and abs(got[3] - 0.5) < 0.1
    assert abs(got[4] - 1996) < 400


def test_likeness_of_empty_texts_and_empty_table(spark):
    df = spark.createDataFrame([("", None), ("", "a b")], "a string, b string")
    assert [r[0] for r in df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()] == [1.0, 0.0]
    assert df.limit(0).select(as_text(fingerprint(F.col("a")))).collect() == []


def test_text_form_lists_the_hashes(spark):
    row = spark.createDataFrame([("a b c",)], "t string").select(
        fingerprint(F.col("t")).alias("h"), as_text(fingerprint(F.col("t"))).alias("s")
    ).first()
    assert row.s == "".join(f"{h % 2**64:016x}" for h in row.h)
