"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term the model learns a vector per term, whose products
weigh pairs of terms: two words that are harmless alone can count together.
Only terms whose presence depends on the label enter the model, so long clean
texts do not gather noise from their many words.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import freeze

WORD = re.compile(r"\w+")
FACTORS = 4
STEPS = 400


def _terms(text: str | None) -> list[int]:
    """Signed 64-bit hashes of the distinct lower-case words of a text."""
    return [xxhash.xxh3_64_intdigest(w) - 2**63 for w in set(WORD.findall((text or "").lower()))]


def _hashed(batches):
    for batch in batches:
        yield pd.DataFrame({"toxic": batch["toxic"], "terms": [_terms(t) for t in batch["text"]]})


class FactorizationMachine:
    """Term hashes with their weights and factors; ``score`` gives a probability."""

    def __init__(self, terms: list[int]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.bias = np.zeros(1)
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(7).normal(0, 0.05, (len(terms), FACTORS))

    def _probability(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x @ self.factors
        pairs = 0.5 * ((sums**2).sum(axis=1) - x @ (self.factors**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30))), sums

    def matrix(self, rows) -> np.ndarray:
        x = np.zeros((len(rows), len(self.place)))
        for i, terms in enumerate(rows):
            x[i, [self.place[t] for t in terms if t in self.place]] = 1
        return x

    def fit(self, rows, labels: np.ndarray) -> FactorizationMachine:
        """Minimise the logistic loss with Adam over all given rows."""
        x, params = self.matrix(rows), (self.bias, self.weights, self.factors)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, STEPS + 1):
            p, sums = self._probability(x)
            off = (p - labels) / len(labels)
            slopes = (
                off.sum(keepdims=True),
                x.T @ off + 1e-5 * self.weights,
                x.T @ (off[:, None] * sums) - (x.T @ off)[:, None] * self.factors + 1e-4 * self.factors,
            )
            for value, slope, (m, v) in zip(params, slopes, moments, strict=True):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def score(self, texts) -> np.ndarray:
        return self._probability(self.matrix([_terms(t) for t in texts]))[0]


def fit_toxicity(labelled: DataFrame, most_terms: int = 400, least_chi2: float = 15.0) -> FactorizationMachine:
    """Fit the machine on rows of (text, toxic); rows without a label are ignored.

    Takes the ``most_terms`` terms that depend most on the label by chi-squared.
    Without any such term every text gets the share of toxic rows. The caller
    bounds the number of rows, which are gathered as lists of chosen terms.
    """
    rows = freeze(labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(_hashed, "toxic int, terms array<long>"))
    n, bad = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("d"), F.sum("toxic").alias("t"))
    chi2 = F.expr(f"try_divide(double({n}) * pow(double(t) * {n} - double(d) * {bad}, 2), double(d) * ({n} - d) * {bad} * {n - bad})")
    chosen = [r.term for r in counts.where("d >= 3").withColumn("c", chi2).where(F.col("c") >= least_chi2).orderBy(F.desc("c"), "term").limit(most_terms).collect()]
    if not chosen:
        machine = FactorizationMachine([])
        machine.bias[0] = np.log((bad + 0.5) / (n - bad + 0.5))
        return machine
    known = F.array(*[F.lit(t) for t in chosen])
    sample = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).toPandas()
    return FactorizationMachine(chosen).fit(sample["terms"], sample["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """Per row: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    Whole texts count; null and empty texts get the score of no terms. Every
    input row, repeated ones too, gives one row; other columns are ignored.
    """

    def scored(batches):
        for batch in batches:
            s = np.concatenate([machine.score(batch["text"][i : i + 500]) for i in range(0, len(batch), 500)] or [[]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": s, "predicted": (s >= threshold).astype("int32")})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scored, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str, most_rows: int = 20000) -> DataFrame:
    """Toxicity of every document, learned from at most ``most_rows`` labelled ones.

    A third of the documents, by a checksum of their id, is held out of training.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~held_out)
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    machine = fit_toxicity(docs.select("doc_id", "text").join(sample, "doc_id"))
    return score_toxicity(docs, machine).select("doc_id", held_out.alias("held_out"), "score", "predicted")
