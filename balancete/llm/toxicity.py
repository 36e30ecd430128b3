"""Toxicity of documents and of the sentences in them, learnt from document labels.

A label says that a document is toxic, not where. The model therefore scores
sentences and combines them by noisy-or: a document is toxic unless every one
of its sentences is harmless. Fitting that product to document labels teaches
the sentence scores, which then point at the offending sentences.

A sentence is described by its words and by how they begin, so that a word
seen for the first time can be recognised by its stem.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(3, 9)
MAX_CACHED_WORDS = 300_000
# Stems of fewer toxic documents are not weighed; the penalty keeps weights small.
MIN_TOXIC_DOCS, PENALTY = 4, 0.02


def _stems(word: str) -> list[str]:
    """The beginnings of a word, and the whole word with its end marked."""
    return [word + "$", *(word[:n] for n in STEM_LENGTHS if n <= len(word))]


def _sentences(text: str) -> Iterator[tuple[str, set[str]]]:
    for sentence in SENTENCE.split(text):
        if words := set(WORD.findall(sentence.lower())):
            yield sentence, words


class ToxicityModel:
    """Log-odds of a sentence to be toxic: a bias and a weight for each stem of its distinct words."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.words: dict[str, float] = {}

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def _log_odds(self, words: set[str]) -> float:
        known, total = self.words, self.bias
        for word in words:
            value = known.get(word)
            if value is None:
                if len(known) >= MAX_CACHED_WORDS:
                    known.clear()
                value = known[word] = sum(self.weights.get(s, 0.0) for s in _stems(word))
            total += value
        return total

    def score(self, text: str) -> tuple[float, str | None]:
        """Probability that the text is toxic, and the sentence that speaks most for it."""
        harmless, worst, highest = 0.0, None, -math.inf
        for sentence, words in _sentences(text):
            z = min(self._log_odds(words), 30.0)
            harmless -= math.log1p(math.exp(z))
            if z > highest:
                worst, highest = sentence.strip(), z
        return -math.expm1(harmless), worst


def fit_toxicity(texts: list[str], labels: list[int], most_stems: int = 4_000, rounds: int = 400) -> ToxicityModel:
    """Fit sentence weights to document labels by maximum likelihood under noisy-or.

    Only stems that occur in several toxic documents, and there more often than
    elsewhere, are weighed. A sample without both classes gives a model that
    scores every text by the share of toxic labels alone.
    """
    toxic = np.array(labels, dtype=float)
    n1, n0 = toxic.sum(), (1 - toxic).sum()
    if not n1 or not n0:
        return ToxicityModel({}, 30.0 if n1 else -30.0)
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels):
        seen[int(label)].update({s for w in set(WORD.findall(text.lower())) for s in _stems(w)} if label else ())
    candidates = {s for s, n in seen[1].items() if n >= MIN_TOXIC_DOCS}
    for text, label in zip(texts, labels):
        if not label:
            seen[0].update({s for w in set(WORD.findall(text.lower())) for s in _stems(w)} & candidates)
    excess = {s: (seen[1][s] / n1 - seen[0][s] / n0) / math.sqrt(seen[1][s] + seen[0][s]) for s in candidates}
    chosen = sorted((s for s, x in excess.items() if x > 0), key=lambda s: (-excess[s], s))[:most_stems]
    number = {s: i for i, s in enumerate(chosen)}

    doc_of, row, column, quiet = [], [], [], np.zeros(len(texts))
    for d, text in enumerate(texts):
        for _, words in _sentences(text):
            found = [number[s] for w in words for s in _stems(w) if s in number]
            if found:
                row += [len(doc_of)] * len(found)
                column += found
                doc_of.append(d)
            else:
                quiet[d] += 1
    doc_of, row, column = (np.array(x, dtype=np.int64) for x in (doc_of, row, column))

    w, bias = np.zeros(len(chosen)), -4.0
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, rounds + 1):
        z = np.clip(bias + np.bincount(row, w[column], len(doc_of)), -30, 30)
        p, p_quiet = 1 / (1 + np.exp(-z)), 1 / (1 + math.exp(-bias))
        harmless = np.bincount(doc_of, np.log1p(-p), len(texts)) + quiet * math.log1p(-p_quiet)
        whole = np.clip(-np.expm1(harmless), 1e-9, 1)
        pull = np.where(toxic > 0, (1 - whole) / whole, -1.0)
        by_sentence = pull[doc_of] * p
        slope = np.append(np.bincount(column, by_sentence[row], len(chosen)) - PENALTY * w, by_sentence.sum() + (pull * quiet).sum() * p_quiet)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w + move[:-1], float(np.clip(bias + move[-1], -15, 5))
    return ToxicityModel({s: float(x) for s, x in zip(chosen, w)}, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_per_class: int = 4_000) -> tuple[list[str], list[int]]:
    """Texts and labels of a fixed pseudo-random choice of labelled documents, at most so many of either class.

    ``labels`` has doc_id and toxic; rows without either are passed over.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for c in (0, 1)]
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    table = rows.select("text", "toxic").toArrow()
    return table.column("text").to_pylist(), table.column("toxic").to_pylist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, worst_sentence) for every row of ``docs``, from the whole text alone.

    A text without words, or a NULL text, scores 0 and has no worst sentence.
    Repeated rows and NULL ids are returned as they come.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([w for _, w in found], pa.string())],
                names=["doc_id", "score", "worst_sentence"],
            )

    wanted = docs.select("doc_id", F.col("text").cast("string"))
    return wanted.mapInArrow(score, f"doc_id {dict(wanted.dtypes)['doc_id']}, score double, worst_sentence string")
