"""Log-probability of texts under a subword lattice model.

A text's probability is that of its words and an end. Each word sums over every
way to write it: as one whole word seen in training, or as any sequence of
pieces of an existing subword vocabulary, weighed by the vocabulary's scores. The
whole words and the share of words written in pieces are learned from the training
texts. A text also grows more
likely to repeat its own words, like draws from an urn that returns each word
drawn twice, which adapts the model to a text's language and subject.
"""

from __future__ import annotations

import math
import os
from collections import Counter, deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir

END = ""  # the end of a text, counted as a word; no real word is empty
FREQUENT = 100_000  # words with at least 1/FREQUENT of all tokens; there can't be more of them
URN = 1600  # how many draws of its own weigh as much in a text as the whole model
TEXTS = 500  # texts whose words a task holds at a time
LONG = 64  # longer words are summed one by one, in memory that their length doesn't multiply


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    return [*(w.decode("utf-8", "surrogatepass") for w in data.split()), END]


def vocabulary_scores(path: str) -> dict[str, float]:
    """Natural log-probabilities of a sentencepiece vocabulary's pieces.

    Scores of merge-based vocabularies are ranks, not probabilities, so a piece's
    weight falls with its rank. "\\u2581" opens a word.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    weights = {}
    for rank, i in enumerate(pieces):
        piece = model.id_to_piece(i)
        if piece == piece.lower():
            weights[piece] = 1 / (rank + 100)
    total = sum(weights.values())
    return {piece: float(np.log(weight / total)) for piece, weight in weights.items()}


class Lattice:
    """All segmentations of a word into pieces, weighed by the pieces' log-probabilities.

    A character outside the vocabulary is spelled at ``unknown``, which stands for
    an even choice among all Unicode characters after a rare escape.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = float(np.log(1e-5 / 0x110000))
        # Pieces by a hash of their characters, and a quick test for hashes that no piece has.
        hashes = {self._hash(np.array([[*map(ord, piece)]]))[0]: score for piece, score in scores.items()}
        self.hashes = np.array(sorted(hashes), dtype=np.uint64)
        self.values = np.array([hashes[h] for h in self.hashes.tolist()])
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _longer(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Hashes of texts that are one character longer; 64-bit products wrap around."""
        return (hashes ^ characters) * np.uint64(0x9E3779B97F4A7C15) + (hashes >> np.uint64(29))

    def _hash(self, characters: np.ndarray) -> list[int]:
        found = np.zeros(len(characters), dtype=np.uint64)
        for column in characters.T.astype(np.uint64):
            found = self._longer(found, column)
        return found.tolist()

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations."""
        text = "▁" + word + "▁"  # the second mark closes the word
        total = deque([0.0], maxlen=self.longest)  # the sums of the last places, newest last
        for end in range(1, len(text) + 1):
            parts = []
            for size, before in enumerate(reversed(total), 1):
                score = self.scores.get(text[end - size : end], self.unknown if size == 1 else None)
                if score is not None:
                    parts.append(before + score)
            top = max(parts)
            total.append(top + math.log(sum(math.exp(p - top) for p in parts)))
        return total[-1]

    def _equally_long(self, words: list[str]) -> np.ndarray:
        """``log_probability`` of words of one length, a place of all words at a time."""
        text = np.array([[0x2581, *map(ord, word), 0x2581] for word in words], dtype=np.uint64).T
        places, n = text.shape
        sizes = min(self.longest, places)
        score = np.full((places + 1, sizes, n), -np.inf)  # by the piece's end and size
        hashes = np.zeros_like(text)
        for size in range(1, sizes + 1):
            hashes = self._longer(hashes[: places - size + 1], text[size - 1 :])
            at = np.nonzero(self.maybe[hashes >> np.uint64(44)])
            slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            score[at[0] + size, size - 1, at[1]] = np.where(self.hashes[slot] == hashes[at], self.values[slot], -np.inf)
        single = score[1:, 0]
        single[np.isneginf(single)] = self.unknown
        total = np.zeros((places + 1, n))
        for end in range(1, places + 1):
            size = min(end, sizes)
            parts = total[end - size : end][::-1] + score[end, :size]
            top = parts.max(axis=0)
            total[end] = top + np.log(np.exp(parts - top).sum(axis=0))
        return total[-1]

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """``log_probability`` of every word."""
        found, by_length = np.zeros(len(words)), {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for length, places in by_length.items():
            for start in range(0, len(places), 2000):
                some = places[start : start + 2000]
                these = [words[i] for i in some]
                found[some] = self._equally_long(these) if length <= LONG else [*map(self.log_probability, these)]
        return found


def _drawn(k: int, score: float) -> float:
    """log10 weight of drawing a word ``k`` times from the urn, given the model's log10 probability."""
    balls = URN * 10**score
    return math.log10(URN) + score + (math.lgamma(k + balls) - math.lgamma(1 + balls)) / math.log(10)


def score_texts(docs: DataFrame, training, vocabulary: str) -> DataFrame:
    """Score (doc_id, text) rows, learning from those where the column ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-0.1 word
    counts) and score (this model), both log10. Null and empty texts are an end
    alone. Every row, repeated or without doc_id, is scored; only rows where
    ``training`` is true are learned from. Without training texts all words are written in
    pieces. Other columns are ignored.
    """
    spark = docs.sparkSession
    scores = vocabulary_scores(vocabulary)
    scores["▁"] = scores.get("▁", float(np.log(0.1)))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))

    def counted(batches):
        for batch in batches:
            counts = Counter()
            for text, training in zip(batch["text"], batch["training"], strict=True):
                words = words_of(text)
                counts.update(words if training else dict.fromkeys(words, 0))
            yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})

    path = new_run_dir(spark, "word-counts")
    docs.select("text", "training").mapInPandas(counted, "word string, c long").groupBy("word").agg(F.sum("c").alias("c")).write.parquet(path)
    counts = spark.read.parquet(path)
    n, v, once, twice = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)
    ).first()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    spelled = discount * v / n if n else 1.0  # the share of words written in pieces
    lattice = Lattice(scores)

    def valued(batches):
        for batch in batches:
            c = batch["c"].to_numpy()
            pieces = lattice.log_probabilities(batch["word"].tolist()) / np.log(10) + np.log10(spelled)
            whole = np.log10(np.maximum(c - discount, 1e-300) / max(n, 1))
            score = np.where(c > 0, np.logaddexp2(whole / np.log10(2), pieces / np.log10(2)) * np.log10(2), pieces)
            yield batch.assign(base=np.log10((c + 0.1) / (n + 0.1 * (v + 1))), score=score)

    path = new_run_dir(spark, "word-scores")
    counts.mapInPandas(valued, "word string, c long, base double, score double").write.parquet(path)
    table = spark.read.parquet(path)
    frequent = {r.word: (r.base, r.score) for r in table.where((F.col("c") > 0) & (F.col("c") * FREQUENT >= n)).collect()}

    def summed(batches):
        for batch in (batch[i : i + TEXTS] for batch in batches for i in range(0, len(batch), TEXTS)):
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words, known, base, score, rare = Counter(words_of(text)), 0, 0.0, 0.0, []
                for word, k in words.items():
                    value = frequent.get(word)
                    if value is None:
                        rare.append(word)
                    else:
                        known, base, score = known + k, base + k * value[0], score + _drawn(k, value[1])
                score -= (math.lgamma(URN + words.total()) - math.lgamma(URN)) / math.log(10)
                rows.append((doc, words.total(), known, base, score, rare, [words[word] for word in rare]))
            found = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "base", "score", "rare", "times"])
            yield found.astype({"doc_id": "Int64"})

    path = new_run_dir(spark, "text-scores")
    docs.select("doc_id", "text").mapInPandas(
        summed, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<string>, times array<long>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    texts = spark.read.parquet(path)
    balls = URN * F.pow(F.lit(10.0), F.col("score"))
    again = F.when(F.col("k") > 1, F.aggregate(F.sequence(F.lit(1), F.col("k") - 1), F.lit(0.0), lambda total, j: total + F.log10(j + balls)))
    rest = texts.select("row", F.inline(F.arrays_zip("rare", "times")).alias("word", "k")).join(table, "word").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("k")).otherwise(0)).alias("more_known"),
        F.sum(F.col("k") * F.col("base")).alias("more_base"),
        F.sum(math.log10(URN) + F.col("score") + F.coalesce(again, F.lit(0.0))).alias("more_score"),
    )

    def with_rest(column, more):
        return F.col(column) + F.coalesce(F.col(more), F.lit(0))

    return texts.drop("rare", "times").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        with_rest("n_known", "more_known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        with_rest("base", "more_base").alias("base_score"),
        with_rest("score", "more_score").alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score the documents table; a tenth, by a checksum of the id, is held out of training."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out, vocabulary)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
