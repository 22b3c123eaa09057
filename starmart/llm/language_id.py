"""Language of each word and text by a linear-chain conditional random field.

A word speaks for a language through its affixes, its letter n-grams and itself
as a lexicon entry; learned transitions say how likely the language is to
change between words. Forward-backward gives each word's probabilities in the
context of the whole text, so texts that switch languages are labelled too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]{1,40}")  # longer runs, as in scripts without spaces, are read piece by piece
WHOLE_WORD = re.compile(r"\b[^\W\d_]+\b")  # not the letters inside codes such as 3fa9c
BUCKETS = 1 << 16
SPAN, SPANS = 25, 8  # words of one text in a row, and such spans in a training sequence
STEPS = 40
LEAST_TEXTS = 20  # different texts per language to learn from, where there are so many
UNKNOWN = "und"
TRIGRAMS = 1 << 18
MOST_KNOWN = 100_000  # words whose scores a task keeps


def _letters(words) -> np.ndarray:
    """Code points of the words, with a space around each."""
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """A bucket for the three letters from every place on."""
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    return (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(14)


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words in a row, and where each word's begin.

    From every place of a word, the space before it included, start a letter, two, three and
    four; those that hold a space are its affixes. The word itself is one more.
    """
    codes = _letters(words)
    starts = np.flatnonzero(codes == ord(" "))
    places = np.arange(len(codes) - 1)
    stops = np.repeat(starts[1:], np.diff(starts))  # the space after each place's word
    found = np.empty((len(places), 4), dtype=np.uint32)
    mixed = np.zeros(len(places), dtype=np.uint32)
    for n in range(4):
        mixed = (mixed + codes[np.minimum(places + n, stops)] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        found[:, n] = mixed
    inside = (codes[:-1] + np.uint32(7)) * np.uint32(0x85EBCA77) * (places - np.repeat(starts[:-1], np.diff(starts)) + 1).astype(np.uint32)
    inside ^= inside >> np.uint32(13)
    found[starts[:-1], 0] = np.add.reduceat(inside * np.uint32(0xC2B2AE3D), starts[:-1])
    return (found * np.uint32(0xC2B2AE3D) >> np.uint32(16)).ravel().astype(np.int64), 4 * starts[:-1]


class WordEvidence:
    """How much the words of a text look like learned words rather than letters drawn at random.

    A word's evidence is the mean log ratio of its letter trigrams in labelled
    texts and in the same texts with their letters shuffled; a trigram that is in neither
    speaks for chance. A text is foreign if the mean of its distinct words lies further
    below the usual one of its language than their number explains. How far is
    measured on labelled texts that were not counted, so that such texts stay.
    """

    def __init__(self, texts: list[str], labels: np.ndarray, languages: int):
        words = [list(dict.fromkeys(WHOLE_WORD.findall(t.lower()))) for t in texts]
        labels = labels[[bool(w) for w in words]]
        words = [w for w in words if w]
        half = np.zeros(len(words), dtype=int)
        for y in range(languages):
            half[labels == y] = np.arange((labels == y).sum()) % 2
        means, spreads, sizes = np.zeros(len(words)), np.zeros(len(words)), np.array([len(w) for w in words])
        for h in (0, 1):
            self._count([w for w, own in zip(words, half, strict=True) if own != h])
            for i in np.flatnonzero(half == h):
                found = self._of_words(words[i])
                means[i], spreads[i] = found.mean(), found.var()
        self._count(words)
        # A language with a single text has no other to be measured on, so nothing is foreign to it.
        self.usual = np.array([np.median(means[labels == y]) if (labels == y).sum() > 1 else -np.inf for y in range(languages)])
        measured = np.isfinite(self.usual[labels])
        low = self.usual[labels[measured]] - means[measured]
        self.within, self.between, self.most = 1e-3, 1e-3, 8.0
        if len(low):
            self.within += np.average(spreads[measured], weights=sizes[measured])
            self.between += 2.2 * np.median(np.abs(low)) ** 2  # the variance, untouched by a few odd texts
            self.most = max(self.most, 2 * np.quantile(low / self._deviation(sizes[measured]), 0.99))

    def _count(self, words: list[list[str]]) -> None:
        codes = _letters(w for text in words for w in text)
        shuffled, letters = codes.copy(), codes != ord(" ")
        shuffled[letters] = np.random.default_rng(5).permutation(codes[letters])
        real, chance = (np.bincount(_trigrams(c), minlength=TRIGRAMS) for c in (codes, shuffled))
        self.ratios = np.log((real + 0.1) / (chance + 1.0))

    def _of_words(self, words: list[str]) -> np.ndarray:
        codes = _letters(words)
        starts = np.flatnonzero(codes[:-2] == ord(" "))
        return np.add.reduceat(self.ratios[_trigrams(codes)], starts) / np.diff(np.append(starts, len(codes) - 1))

    def _deviation(self, words):
        """How far the mean of so many words usually lies from that of its language."""
        return np.sqrt(self.within / words + self.between)

    def foreign(self, text: str, words: list[str], label: int) -> bool:
        """Whether a text, given with its words, is too unlike those of its most likely language."""

        def too_low(words):
            words = list(dict.fromkeys(words))
            return self.usual[label] - self._of_words(words).mean() > self.most * self._deviation(len(words))

        # Letters inside codes look random, so what they made foreign is judged again without them.
        return bool(too_low(words) and too_low(WHOLE_WORD.findall(text.lower()) or words))


class LanguageField:
    """The random field: ``labels``, a weight per feature and label, and transitions.

    With ``evidence``, texts in none of the languages can be told.
    """

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.evidence: WordEvidence | None = None
        self.weights = np.zeros((BUCKETS, len(labels)))
        self.transitions = np.zeros((len(labels), len(labels)))

    def emissions(self, words: list[str]) -> np.ndarray:
        """One row of label scores per word."""
        found = [np.empty((0, len(self.labels)))]
        for i in range(0, len(words), 20_000):
            buckets, starts = _features(words[i : i + 20_000])
            found.append(np.add.reduceat(self.weights[buckets], starts))
        return np.concatenate(found)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray):
        """Forward-backward over padded sequences (sequence, place, label).

        Returns each word's label probabilities and the expected transitions.
        """
        n, steps, k = scores.shape
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        moves = np.exp(self.transitions - self.transitions.max())
        ahead, behind = np.empty_like(local), np.ones((n, k))
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            a = ahead[:, t - 1] @ moves * local[:, t]
            ahead[:, t] = a / a.sum(axis=1, keepdims=True)
        expected = np.zeros((k, k))
        for t in range(steps - 1, -1, -1):
            onward = local[:, t] * behind
            ahead[:, t] *= behind
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            if t:
                inside = (lengths > t)[:, None]
                before = ahead[:, t - 1]
                total = ((before @ moves) * onward).sum(axis=1, keepdims=True)
                expected += before.T @ (onward / total * inside) * moves
                back = onward @ moves.T
                behind = np.where(inside, back / back.sum(axis=1, keepdims=True), 1.0)
        return ahead, expected

    def fit(self, texts: list[list[str]], labels: np.ndarray) -> LanguageField:
        """Maximise the likelihood of sequences that join spans of different texts."""
        spans = [(t[i : i + SPAN], y) for t, y in zip(texts, labels, strict=True) for i in range(0, len(t) - SPAN + 1, SPAN)]
        spans += [((t * SPAN)[:SPAN], y) for t, y in zip(texts, labels, strict=True) if 0 < len(t) < SPAN]
        if not spans:
            return self
        rng = np.random.default_rng(3)
        order = rng.permutation(-(-len(spans) // SPANS) * SPANS) % len(spans)
        vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for s, _ in spans for w in s))}
        words = np.array([[vocabulary[w] for w in s] for s, _ in spans])[order].reshape(-1, SPAN * SPANS)
        gold = np.repeat(np.array([y for _, y in spans])[order], SPAN).reshape(words.shape)
        flat, starts = _features(list(vocabulary))
        sizes, k = np.diff(np.append(starts, len(flat))), len(self.labels)
        truth = np.bincount((gold[:, :-1] * k + gold[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
        lengths = np.full(len(words), words.shape[1])
        params = (self.weights, self.transitions)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, STEPS + 1):
            chances, expected = self.marginals(np.add.reduceat(self.weights[flat], starts)[words], lengths)
            slope = np.empty_like(self.weights)
            for y in range(k):
                off = np.bincount(words.ravel(), (chances[:, :, y] - (gold == y)).ravel(), minlength=len(vocabulary))
                slope[:, y] = np.bincount(flat, np.repeat(off, sizes), minlength=BUCKETS)
            slopes = (slope / words.size + 1e-7 * self.weights, (expected - truth) / words.size + 1e-5 * self.transitions)
            for value, s, (m, v) in zip(params, slopes, moments, strict=True):
                m += 0.1 * (s - m)
                v += 0.01 * (s**2 - v)
                value -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def label_words(self, texts: list[list[str]], known: KnownWords | None = None) -> list[np.ndarray]:
        """Label probabilities of every word; ``known`` keeps the scores of words met before."""
        known = known or KnownWords(self)
        lengths = np.array([len(t) for t in texts])
        scores = np.zeros((len(texts), lengths.max(), len(self.labels)))
        scores[np.arange(lengths.max()) < lengths[:, None]] = known.scores([w for t in texts for w in t])
        chances, _ = self.marginals(scores, lengths)
        return [c[:n] for c, n in zip(chances, lengths, strict=True)]


class KnownWords:
    """The label scores of all words met so far."""

    def __init__(self, field: LanguageField):
        self.field = field
        self.places: defaultdict[str, int] = defaultdict(count().__next__)
        self.rows = np.empty((0, len(field.labels)))

    def scores(self, words: list[str]) -> np.ndarray:
        at = np.fromiter(map(self.places.__getitem__, words), dtype=np.int64, count=len(words))
        new = list(islice(self.places, len(self.rows), None))
        if new:
            self.rows = np.concatenate([self.rows, self.field.emissions(new)])
        return self.rows[at]


def fit_languages(labelled: DataFrame, most_rows: int = 800, reject_foreign: bool = False) -> LanguageField | None:
    """Fit the field on (text, lang) rows, so that every language in them is learned.

    Each language gives the same number of different texts at most, the first by
    a hash: its part of ``most_rows``, but never fewer than LEAST_TEXTS. Rows without text or language are ignored; with none left there is no field.
    With ``reject_foreign`` the field also learns to tell texts in none of the languages.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    languages = rows.select("lang").distinct().count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    most = max(LEAST_TEXTS, most_rows // max(1, languages))
    # Only hashes are shuffled; the texts of the chosen ones are fetched afterwards, once each.
    chosen = rows.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= most).drop("place")
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).orderBy("hash", "lang").collect()
    if not sample:
        return None
    labels = sorted({r.lang for r in sample})
    texts = [WORD.findall(r.text.lower()) for r in sample]
    truth = np.array([labels.index(r.lang) for r in sample])
    field = LanguageField(labels).fit(texts, truth)
    if reject_foreign:
        field.evidence = WordEvidence([r.text for r in sample], truth, len(labels))
    return field


def predict_languages(docs: DataFrame, field: LanguageField | None) -> DataFrame:
    """Per row: doc_id, lang_pred, score and languages (each language's share of the words).

    The language with the greatest share is predicted, and that share is the
    score. Texts that are null or have no letter are ``und`` with score 0, as is
    every text when there is no field, and texts in no learned language when the
    field can tell them. Repeated rows are each predicted; other columns are ignored.
    """

    def predicted(batches):
        known = KnownWords(field) if field else None
        for batch in batches:
            names, scores, shares = [UNKNOWN] * len(batch), np.zeros(len(batch)), [{} for _ in range(len(batch))]

            texts = batch["text"].fillna("")

            def label(group, known, texts=texts, names=names, scores=scores, shares=shares):
                for (i, words), chances in zip(group, field.label_words([w for _, w in group], known), strict=True):
                    share = chances.mean(axis=0)
                    best = int(share.argmax())
                    if field.evidence and field.evidence.foreign(texts.iloc[i], words, best):
                        continue
                    names[i], scores[i] = field.labels[best], min(1.0, share[best])
                    shares[i] = dict(zip(field.labels, share.tolist(), strict=True))

            if field is not None:
                group = []
                for i in np.argsort(texts.str.len().to_numpy(), kind="stable"):  # like lengths need little padding
                    words = WORD.findall(texts.iloc[i].lower())
                    if any(c.isalpha() for w in words for c in w):  # numerals such as ½ are in words, too
                        if group and (len(group) + 1) * max(len(words), len(group[-1][1])) > 200_000:
                            label(group, known)
                            group = []
                        group.append((i, words))
                    if len(known.places) > MOST_KNOWN:
                        known = KnownWords(field)
                if group:
                    label(group, known)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores, "languages": shares})

    schema = "doc_id long, lang_pred string, score double, languages map<string, double>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(predicted, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    field = fit_languages(docs.where(~held_out))
    return predict_languages(docs, field).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
