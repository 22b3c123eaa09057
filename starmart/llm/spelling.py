"""Spelling variants of words, found through an index of grams of varying length.

A gram starts at every place of a word and grows while it is frequent, so common beginnings
give long, selective grams. What a gram is depends on its own letters alone. One edit
therefore changes only the grams that hold the edited place: two words one edit apart
agree in all others, at the same distance from the start or from the end. Ordered by
rarity, the first common gram comes among the first ``affected + 1`` of either word, and
only those are indexed. Each pair of words that meets in a list is verified.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LONGEST = 2, 5  # characters of a gram, the marks ^ and $ of a word's ends included
FREQUENT = 200  # a gram held by more words than this grows, unless the dictionary would outgrow its bound
DICTIONARY = 200_000  # frequent grams at most; every task holds them
COUNTED = 200_000  # different words counted in a task before they are handed on
MUCH_COMMONER = 5  # a word's form occurs at least so many times as often


def _lowered(word: str) -> str:
    return word.encode().lower().decode()  # of bytes, only A-Z have a lower case


def _word_counts(batches):
    counts: Counter[str] = Counter()

    def handed_on():
        merged: Counter[str] = Counter()
        for word, n in counts.items():
            merged[_lowered(word)] += n
        counts.clear()
        return pd.DataFrame(list(merged.items()), columns=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(RUN.findall(text or ""))
            if len(counts) >= COUNTED:
                yield handed_on()
    yield handed_on()


def count_words(docs: DataFrame) -> DataFrame:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in all texts, A-Z in lower case: word, n."""
    found = docs.select("text").mapInPandas(_word_counts, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _grams(frequent: frozenset[str]):
    def decomposed(batches):
        for batch in batches:
            rows = []
            for word in batch["word"]:
                marked = f"^{word}$"
                ends = []
                for start in range(len(marked) - SHORTEST + 1):
                    end = start + SHORTEST
                    while end < len(marked) and end - start < LONGEST and marked[start:end] in frequent:
                        end += 1
                    ends.append(end)
                # The most grams that one edited letter can lie in; they start at most LONGEST - 1 before it.
                affected = max(
                    sum(ends[start] > i for start in range(max(0, i - LONGEST + 1), min(i + 1, len(ends))))
                    for i in range(1, len(marked) - 1)
                )
                rows += [(word, marked[s:e], s, len(marked) - e, affected) for s, e in enumerate(ends)]
            yield pd.DataFrame(rows, columns=["word", "gram", "start", "rest", "affected"])

    return decomposed


def _frequent_grams(words: DataFrame) -> frozenset[str]:
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    cuts = [
        F.transform(F.sequence(F.lit(1), F.length(marked) - size + 1), lambda i, size=size: F.substring(marked, i, F.lit(size)))
        for size in range(SHORTEST, LONGEST)
    ]
    grams = words.select(F.explode(F.flatten(F.array(*cuts))).alias("gram"))
    # Fewer than total / k grams can occur more than k times, which bounds the dictionary.
    least = max(FREQUENT, grams.count() // DICTIONARY)
    return frozenset(r.gram for r in grams.groupBy("gram").count().where(F.col("count") > least).collect())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one inserted, deleted or replaced character apart: a, b with a < b.

    ``words`` has one row per word (column word), each of at least LONGEST characters; shorter
    ones could lose all their grams to one edit, so they raise an error.
    """
    spark = words.sparkSession
    words = words.select("word")
    if words.where(F.length("word") < LONGEST).limit(1).count():
        raise ValueError(f"words need at least {LONGEST} characters")
    grams = words.mapInPandas(
        _grams(_frequent_grams(words)), "word string, gram string, start int, rest int, affected int"
    )
    path = new_run_dir(spark, "word-grams")
    grams.write.parquet(path)
    grams = spark.read.parquet(path)
    sizes = grams.groupBy("gram").agg(F.count("*").alias("size"))
    rarest = Window.partitionBy("word").orderBy("size", "gram", "start")
    indexed = grams.join(sizes, "gram").withColumn("place", F.row_number().over(rarest)).where("place <= affected + 1")
    from_start, from_end = F.xxhash64("gram", "start"), F.xxhash64("gram", -1 - F.col("rest"))
    lists = indexed.select("word", F.length("word").alias("size"), F.explode(F.array(from_start, from_end)).alias("key"))
    # Comparing costs more than the rows' bytes suggest, so the lists are spread by number, not size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = lists.repartition(parts, "key")
    near = (
        (F.col("x.key") == F.col("y.key"))
        & (F.abs(F.col("x.size") - F.col("y.size")) <= 1)
        & (F.col("x.word") < F.col("y.word"))
        & (F.levenshtein("x.word", "y.word", 1) == 1)
    )
    return lists.alias("x").join(lists.alias("y"), near).select(F.col("x.word").alias("a"), F.col("y.word").alias("b")).distinct()


def group_variants(counts: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """Each word with the common word it is a variant of: word, form, root, n, n_near, form_n.

    ``counts`` has one row per word, with its number of occurrences n. Words of at least
    ``min_chars`` characters and ``min_count`` occurrences take part. n_near counts the
    words one edit away. The most frequent of them (ties: the first by code points) is the
    word's form if it occurs at least five times as often. root is the end of the chain of
    forms, the word itself if it has none. Null words are left out; an empty table gives no rows.
    """
    spark = counts.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = new_run_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    words = written(counts.where((F.length("word") >= min_chars) & (F.col("n") >= min_count)).select("word", "n"), "words")
    pairs = near_words(words)
    ends = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    ends = ends.select(F.col("p.a").alias("word"), F.col("p.b").alias("other"))
    known = ends.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    nearest = known.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= MUCH_COMMONER * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    found = written(found, "forms")

    # Each form is five times as frequent, so chains are short; every join doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.floor(math.log(max(1, most / min_count), MUCH_COMMONER)) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = written(roots, "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
