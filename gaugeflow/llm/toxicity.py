"""Toxicity by category, with a chain of linear classifiers.

The categories are predicted in a fixed order. Each model sees which words a
text has, and the probabilities of all earlier categories. While fitting, those
come from models that did not see the document (out-of-fold predictions), so
later models learn from errors like those that they will meet.

Labels only say whether a text is toxic. The narrower categories are toxic texts
that have a word of the category's list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gaugeflow.llm.labelled import labelled_sample
from gaugeflow.llm.tables import packed, read_corpus

# Words that put a toxic text in a category. The last category is any toxic text.
CATEGORIES = {
    "insult": ("clown", "idiot", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "pathetic", "scum", "trash", "worthless"),
    "toxic": (),
}
# At most so many labelled documents are fitted on, with so many words each as features.
LABELLED_ROWS = 5_000
TERMS = 300
STEM_BYTES = (6, 7)
FOLDS = 3
LEAST_PROBABILITY = 0.5
# ASCII characters other than letters and digits part words.
TO_BLANK = bytes.maketrans(bytes(c for c in range(128) if not chr(c).isalnum()), b" " * 66)


def distinct_words(text: str | None) -> set[bytes]:
    """The words of a text in lower case, and the beginnings of longer ones, marked with ``*``."""
    words = set((text or "").encode("utf-8", "replace").lower().translate(TO_BLANK).split())
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEM_BYTES))


@F.arrow_udf(BinaryType())
def word_list(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([b" ".join(sorted(distinct_words(t.as_py()))) for t in batch], pa.binary())


def fit_linear(features: np.ndarray, labels: np.ndarray, penalty: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method; the last feature is the constant."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(features.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        chance = probability(features, weights)
        slope = features.T @ (chance - labels) + ridge * weights
        curve = (features * (chance * (1 - chance) + 1e-6)[:, None]).T @ features + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


@dataclass(frozen=True)
class Chain:
    """One linear model per category over the words ``terms``, earlier probabilities and a constant."""

    terms: dict[bytes, int]
    models: list[np.ndarray]

    def features(self, texts: list[set[bytes]]) -> np.ndarray:
        table = np.zeros((len(texts), len(self.terms)))
        for row, words in enumerate(texts):
            for word in self.terms.keys() & words:
                table[row, self.terms[word]] = 1
        return table

    def predict(self, texts: list[set[bytes]]) -> np.ndarray:
        known, constant = self.features(texts), np.ones((len(texts), 1))
        chances = np.empty((len(texts), 0))
        for weights in self.models:
            chances = np.column_stack([chances, probability(np.hstack([known, chances, constant]), weights)])
        return chances


def telling_words(texts: list[set[bytes]], toxic: np.ndarray, most: int = TERMS) -> dict[bytes, int]:
    """The words whose share of toxic texts differs most from that of the others, by chi-square."""
    inside = Counter(w for words, label in zip(texts, toxic) if label for w in words)
    overall = Counter(w for words in texts for w in words)
    share = toxic.mean() if len(toxic) else 0
    value = {w: (inside[w] - n * share) ** 2 / n for w, n in overall.items() if n > 2}
    return {w: i for i, w in enumerate(sorted(value, key=lambda w: (-value[w], w))[:most])}


def fit_chain(texts: list[set[bytes]], toxic: np.ndarray, folds: int = FOLDS) -> Chain:
    """Fits the categories in order, each on out-of-fold predictions of the earlier ones."""
    chain = Chain(telling_words(texts, toxic), [])
    known, constant = chain.features(texts), np.ones((len(texts), 1))
    fold, earlier = np.arange(len(texts)) % folds, np.empty((len(texts), 0))
    for words in CATEGORIES.values():
        listed = {w.encode() for w in words}
        labels = np.array([bool(t) and (not listed or not listed.isdisjoint(found)) for t, found in zip(toxic, texts)], float)
        table = np.hstack([known, earlier, constant])
        chain.models.append(fit_linear(table, labels))
        unseen = np.zeros(len(texts))
        for k in range(folds):
            unseen[fold == k] = probability(table[fold == k], fit_linear(table[fold != k], labels[fold != k]))
        earlier = np.column_stack([earlier, unseen])
    return chain


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """Each row of ``docs`` packed as ``row``, with ``chances``: a probability per category.

    A missing text counts as empty. Without usable labels every probability is
    one half. At most ``most`` labelled documents are fitted on.
    """
    sample = labelled_sample(docs, labels, "toxic", most, word_list("text").alias("words"))
    texts = [set(words.split()) for words in sample["words"]]
    model = docs.sparkSession.sparkContext.broadcast(fit_chain(texts, sample["label"].to_numpy(float)))

    @F.pandas_udf(", ".join(f"{name} double" for name in CATEGORIES))
    def chances(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.value.predict([distinct_words(t) for t in batch]), columns=list(CATEGORIES))

    return packed(docs, chances(docs["text"]).alias("chances"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability of each category, and whether it counts as toxic."""
    scored = score_toxicity(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"))
    return scored.select("row.doc_id", "chances.*", (F.col("chances.toxic") >= LEAST_PROBABILITY).alias("is_toxic"))
