"""Toxicity by multiple-instance learning: sentences scored, documents labelled.

Only documents carry labels.  A document is taken to be toxic if at least one
of its sentences is, so sentence probabilities are combined by noisy-or, and
the sentence model is fitted through that combination.  The fitted sentence
scores then point to the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORD = re.compile(r"[^\W\d_]+")
TOXIC_FROM = 0.7  # score from which a document counts as toxic
SHORTEST_STEM, LONGEST_STEM = 4, 6


def sentences_of(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split(text or "") if s]


def word_features(word: str) -> list[str]:
    """The word itself and its first letters, so that inflected forms count."""
    return [word, *(word[:n] + "*" for n in range(SHORTEST_STEM, min(LONGEST_STEM, len(word)) + 1))]


@dataclass
class SentenceModel:
    """Weights of word features, and the logit of a sentence without any."""

    bias: float
    weights: dict[str, float]

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[str, ...]] = {}

    def score_sentences(self, text: str | None) -> list[tuple[str, float]]:
        """The sentences of ``text``, each with its probability to be toxic."""
        if len(self.known) > 1_000_000:  # bounds the memory of looked-up words
            self.known.clear()
        scored = []
        for sentence in sentences_of(text):
            found: set[str] = set()
            for word in WORD.findall(sentence.lower()):
                if (features := self.known.get(word)) is None:
                    features = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
                found.update(features)
            logit = self.bias + sum(self.weights[f] for f in sorted(found))
            scored.append((sentence, 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))))
        return scored


def noisy_or(probabilities: list[float]) -> float:
    """Probability that at least one of independent events happens."""
    return -math.expm1(math.fsum(math.log1p(-min(p, 1 - 1e-12)) for p in probabilities))


def choose_features(words: list[list[set[str]]], toxic: np.ndarray, min_documents: int) -> dict[str, int]:
    """Numbers of the features that toxic documents have clearly more often."""
    seen: Counter = Counter()
    seen_toxic: Counter = Counter()
    for doc, label in zip(words, toxic):
        features = {f for sentence in doc for w in sentence for f in word_features(w)}
        seen.update(features)
        if label:
            seen_toxic.update(features)
    often = 1.5 * toxic.sum() / max(1, len(toxic))
    return {f: i for i, f in enumerate(sorted(
        f for f, n in seen_toxic.items() if n >= min_documents and n > often * seen[f]))}


def fit_noisy_or(texts: list[str], toxic: np.ndarray, min_documents: int = 5, steps: int = 200,
                 penalty: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to document labels (0 or 1) by gradient descent."""
    words = [[set(WORD.findall(s.lower())) for s in sentences_of(t)] for t in texts]
    index = choose_features(words, toxic, min_documents)
    feature, sentence, document = [], [], []
    for d, doc in enumerate(words):
        for s in doc:
            found = {index[f] for w in s for f in word_features(w) if f in index}
            feature.extend(found)
            sentence.extend([len(document)] * len(found))
            document.append(d)
    feature, sentence, document = (np.array(x, dtype=np.int64) for x in (feature, sentence, document))
    values = np.append(np.zeros(len(index)), -4.0)  # the last one is the bias
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        logit = values[-1] + np.bincount(sentence, values[feature], len(document))
        p = np.minimum(1 / (1 + np.exp(-np.clip(logit, -30, 30))), 1 - 1e-12)
        clean = np.exp(np.bincount(document, np.log1p(-p), len(texts)))
        # Derivative of the log-likelihood by each sentence's logit.
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[document] * p
        slope = np.append(np.bincount(feature, pull[sentence], len(index)), pull.sum()) / max(1, len(texts))
        slope[:-1] -= penalty * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2  # Adam steps
        values += 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(float(values[-1]), {f: float(values[i]) for f, i in index.items()})


def fit_model(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> SentenceModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).
    The ``per_label`` documents of each label that come first in a hashed
    order are used, so the driver never holds more, and reruns agree.
    """
    chosen = None
    for label in (0, 1):
        part = (labels.filter(F.col("toxic") == label).filter("doc_id is not null")
                .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label))
        chosen = part if chosen is None else chosen.unionByName(part)
    # Broadcast: at most 2 * per_label rows.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .filter("text is not null").toPandas().sort_values(["doc_id", "text"]))
    return fit_noisy_or(list(sample["text"]), sample["toxic"].to_numpy(np.int64))


def toxicity(text: Column, model: SentenceModel) -> Column:
    """``score`` of the whole text and its ``offending`` sentences.

    The score is 0 for a null text or one without sentences.  Sentences are
    offending from a probability of one half on.
    """
    @F.pandas_udf("score double, offending array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = [model.score_sentences(t) for t in texts]
        return pd.DataFrame({"score": [noisy_or([p for _, p in f]) for f in found],
                             "offending": [[s for s, p in f if p >= 0.5] for f in found]})

    return score(text)
