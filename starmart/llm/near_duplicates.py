"""Near-duplicate documents by MinHash banding, exact confirmation and connected components.

Documents with equal shingle sets collapse into one class first, so copies cost
one row each. Class representatives that share a band are linked to the
smallest one of their band, which stays linear in the band's size. Where a band still
spans several components, its members are linked to the plainest one, which has
the fewest shingles of its own: of many edited copies of a text, it is the one that most
others resemble. Pairs that are still apart are compared inside the join by signatures and
maps of their shingles; few are left to leave it.
Every link is confirmed on full shingle sets. Those are made and stored once, for the documents
that share a band with another, so texts are not moved again for every comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import written

WORDS = 5
BANDS, ROWS = 32, 4  # a pair at similarity 0.75 misses every band once in 190,000 times
MINIMA = BANDS * ROWS
SIGNATURE = MINIMA // 32  # 64-bit words that hold two bits of every minimum
MAP = [f"m{i}" for i in range(8)]  # 64 bits each; a longer join condition would no longer be compiled to machine code
LOW_BITS = 0x5555555555555555  # the lower bit of each pair of bits


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word windows (all words, if fewer)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    windows = (b" ".join(words[i : i + WORDS]) for i in range(max(1, len(words) - WORDS + 1)))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, windows), dtype=np.uint64))


def _coefficients(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``n`` universal hash functions, the same in every task."""
    seeds = [xxhash.xxh3_64_intdigest(i.to_bytes(4, "little")) for i in range(2 * n)]
    return np.array(seeds[:n], dtype=np.uint64) | np.uint64(1), np.array(seeds[n:], dtype=np.uint64)


def _minima(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, taken in blocks that fit the processor's cache."""
    least = np.full(len(a), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(found), 512):
        mixed = found[i : i + 512] * a[:, None]
        mixed += b[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def _sketch(batches):
    a, b = _coefficients(MINIMA)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = shingles(text)
            bands = bits = None
            if len(found):
                least = _minima(found, a, b)
                bands = [xxhash.xxh3_64_intdigest(x.tobytes(), i) - 2**63 for i, x in enumerate(least.reshape(BANDS, ROWS))]
                pairs = (least.reshape(SIGNATURE, 32) >> np.uint64(17)) & np.uint64(3)
                bits = np.bitwise_or.reduce(pairs << np.arange(0, 64, 2, dtype=np.uint64), axis=1).view(np.int64).tolist()
            rows.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), bands, bits))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "bands", "bits"])


def _sets(batches):
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [shingles(t).tobytes() for t in batch["text"]]})


def _hashes(batches):
    for batch in batches:
        for doc, found in zip(batch["doc_id"], batch["found"], strict=True):
            yield pd.DataFrame({"doc_id": doc, "hash": np.frombuffer(found, dtype=np.int64)})


def _maps(batches):
    for batch in batches:
        filled = np.zeros((len(batch), 64 * len(MAP)), dtype=bool)
        for places, found in zip(filled, batch["found"], strict=True):
            places[np.frombuffer(found, dtype=np.uint64) % np.uint64(len(places))] = True
        rows = pd.DataFrame(np.packbits(filled, axis=1).view(np.int64), columns=MAP)
        yield rows.assign(doc_id=batch["doc_id"].to_numpy(), filled=filled.sum(axis=1))


def _confirm(percent: int):
    def linked(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch["found_u"], batch["found_v"], strict=True):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[keep, ["u", "v"]]

    return linked


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of the links (u, v) with the smallest node it can reach.

    Alternates large-star and small-star until the links no longer change. Both
    only aggregate and join, so no node's neighbours are gathered in one place.
    """
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    links = written(links, "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = written(small.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = now


def _may_link(percent: int):
    """Whether the set sizes and signatures of the rows x and y allow the wanted similarity.

    Unequal minima differ in their two bits three times out of four. Pairs are let
    through up to five standard deviations above the number expected at the threshold.
    """
    share = 0.75 * (100 - percent) / 100
    most = int(MINIMA * share + 5 * (MINIMA * share * (1 - share)) ** 0.5) + 1
    differing = F.lit(0)
    for i in range(SIGNATURE):
        both = F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])
        differing += F.bit_count(both.bitwiseOR(F.shiftrightunsigned(both, 1)).bitwiseAND(F.lit(LOW_BITS)))
    least, greatest = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return (100 * least >= percent * greatest) & (differing <= most)


def _maps_allow(percent: int):
    """Whether the shingle maps of the rows x and y allow the wanted similarity.

    Each place filled in one map only stands for at least one shingle that the other set
    lacks, so no pair that reaches the threshold is turned away.
    """

    both = sum((F.bit_count(F.col(f"x.{m}").bitwiseAND(F.col(f"y.{m}"))) for m in MAP), F.lit(0))
    # What is not shared is lacking on one side; the smaller set of what may be shared counts.
    shared = F.least(*[F.col(f"{row}.n_shingles") - (F.col(f"{row}.filled") - both) for row in ("x", "y")])
    return 100 * shared >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles") - shared)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets share ``percent`` of their
    union; component_id is the smallest doc_id reachable over links and kept
    marks that document. Null, empty and blank texts have no shingles and stay
    alone. Rows without doc_id are left out, since no result could name them;
    rows repeated under one doc_id are each returned. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")

    schema = "doc_id long, n_shingles long, content binary, bands array<long>, bits array<long>"
    sketches = written(docs.mapInPandas(_sketch, schema), "sketches")
    same = [F.first(c).alias(c) for c in ("n_shingles", "bands", "bits")]  # equal wherever the content is
    classes = sketches.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"), *same)
    classes = written(classes, "classes")
    signatures = classes.select("doc_id", "n_shingles", "bits", "bands")
    buckets = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("doc_id").alias("v"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = written(buckets.join(shared, "key"), "shared-bands")

    # Every pair compared below shares a band. The few ids are stored first: with their size known,
    # Spark sends them to the texts instead of shuffling the texts.
    sharing = written(buckets.select("doc_id").distinct(), "sharing")
    sets = written(docs.join(sharing, "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, found binary"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs.distinct(), "pairs")
        for end in ("u", "v"):
            ends = written(pairs.select(F.col(end).alias("doc_id")).distinct(), "ends")
            found = sets.join(ends, "doc_id", "left_semi")
            pairs = pairs.join(found.select(F.col("doc_id").alias(end), F.col("found").alias(f"found_{end}")), end)
        return written(pairs.mapInPandas(_confirm(percent), "u long, v long").distinct(), "confirmed")

    def linked(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
        """Confirmed links among the pairs (u, v)."""
        pairs = pairs.join(signatures.alias("x"), F.col("u") == F.col("x.doc_id"))
        pairs = pairs.join(signatures.alias("y"), F.col("v") == F.col("y.doc_id"))
        return confirmed(pairs.where(_may_link(percent)).select("u", "v"))

    def apart(nodes: DataFrame) -> DataFrame:
        """Members of the bands that still span several components, with theirs."""
        placed = buckets.join(nodes, F.col("doc_id") == F.col("node"), "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
        )
        several = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
        return placed.join(several.select("key"), "key", "left_semi")

    links = linked(buckets.where("doc_id <> v").select(F.col("doc_id").alias("u"), "v").distinct(), signatures)

    nodes = connected_components(links)
    rest = written(apart(nodes), "apart")
    others = sets.join(written(rest.select("doc_id").distinct(), "ends"), "doc_id", "left_semi")
    own = others.mapInPandas(_hashes, "doc_id long, hash long")
    own = own.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
    own = own.groupBy("doc_id").agg(F.count("*").alias("own"))
    maps = others.mapInPandas(_maps, "doc_id long, filled long, " + ", ".join(f"{m} long" for m in MAP)).dropDuplicates(["doc_id"])
    signatures = signatures.join(maps, "doc_id").join(own, "doc_id", "left")
    signatures = written(signatures.withColumn("own", F.coalesce("own", F.lit(0))), "shingle-maps")
    plainest = F.min_by(F.struct("doc_id", "component"), F.struct(F.col("own") / F.col("n_shingles"), "doc_id"))
    rest = rest.join(signatures.select("doc_id", "own", "n_shingles"), "doc_id")
    centres = rest.groupBy("key").agg(plainest.alias("centre"))
    pairs = rest.join(centres, "key").where("component <> centre.component")
    links = linked(pairs.select(F.col("doc_id").alias("u"), F.col("centre.doc_id").alias("v")).distinct(), signatures)
    nodes = connected_components(nodes.toDF("u", "v").union(links))

    # Two rows are compared in the first band that they share.
    earlier = F.slice("bands", 1, (F.array_position("bands", F.col("key")) - 1).cast("int"))
    rest = apart(nodes).join(signatures, "doc_id").withColumn("earlier", earlier).drop("bands")
    across = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.doc_id") > F.col("y.doc_id"))
        & (F.col("x.component") != F.col("y.component"))
        & _may_link(percent)
        & _maps_allow(percent)
        & ~F.arrays_overlap("x.earlier", "y.earlier")
    )
    more = rest.alias("x").join(rest.alias("y"), across).select(F.col("x.doc_id").alias("u"), F.col("y.doc_id").alias("v"))
    nodes = connected_components(nodes.toDF("u", "v").union(confirmed(more)))

    groups = classes.join(nodes, F.col("doc_id") == F.col("node"), "left").select(
        "content", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketches.join(groups, "content", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
