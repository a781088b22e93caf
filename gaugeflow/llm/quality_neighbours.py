"""Quality scores by nearest-neighbour voting between latent-semantic vectors.

A text is counted as terms: pairs of neighbouring bytes, which show its script,
letter case, punctuation and markup, and repetitions of the last word or an
earlier line. Weighted by rarity and projected on the main directions of the
labelled sample, the counts become short vectors. Every document's cosine with
every labelled vector is computed in blocks, exactly, and the most similar
labelled documents vote, each with its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from gaugeflow.llm.labelled import labelled_sample
from gaugeflow.llm.tables import packed, read_corpus

# At most so many labelled documents are fitted on and broadcast as vectors.
LABELLED_ROWS = 6_000
PAIR_TERMS = 1_022
DIMENSIONS = 48
NEIGHBOURS = 15
LEAST_SCORE = 0.3
BLOCK = 512
# Byte pairs share the pair terms by a fixed multiplicative hash.
PAIR_TERM = ((np.arange(65_536, dtype=np.uint64) * np.uint64(2_654_435_761) >> np.uint64(7)) % np.uint64(PAIR_TERMS)).astype(np.int64)


def term_counts(text: str | None) -> np.ndarray:
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    counts = np.zeros(PAIR_TERMS + 2, np.float32)
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    for at in range(0, len(codes) - 1, 1 << 20):
        part = codes[at : at + (1 << 20) + 1]
        counts[:PAIR_TERMS] += np.bincount(PAIR_TERM[part[:-1] * 256 + part[1:]], minlength=PAIR_TERMS)
    # Each repetition stands for the bytes that it repeats.
    counts[-2] = sum(map(eq, words, words[1:])) * len(data) / max(1, len(words))
    counts[-1] = (len(lines) - len(set(lines))) * len(data) / max(1, len(lines))
    return counts


@F.arrow_udf(BinaryType())
def packed_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([term_counts(t.as_py()).tobytes() for t in batch], pa.binary())


@dataclass(frozen=True)
class Neighbours:
    """Term weights, projection, and the labelled vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        shares = np.sqrt(counts / np.maximum(counts[:, :PAIR_TERMS].sum(1, keepdims=True), 1)) * self.weights
        vectors = shares @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def vote(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Scores from 0 to 1; the sample's share of label 1 where nothing is similar."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), prior)
        cosines = self.project(counts) @ self.vectors.T
        near = np.argpartition(-cosines, min(neighbours, cosines.shape[1]) - 1, axis=1)[:, :neighbours]
        votes = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(float)
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-12), prior)


def fit_neighbours(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Neighbours:
    """Latent directions of the weighted counts, by decomposing their term-by-term products."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    plain = Neighbours(weights, np.eye(counts.shape[1], dtype=np.float32), counts[:0], labels)
    shares = plain.project(counts)
    _, directions = np.linalg.eigh((shares.T @ shares).astype(float))
    fitted = Neighbours(weights, directions[:, ::-1][:, :dimensions].astype(np.float32), counts[:0], labels)
    return Neighbours(weights, fitted.directions, fitted.project(counts), labels)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, most: int = LABELLED_ROWS) -> DataFrame:
    """Each row of ``docs`` packed as ``row``, with ``score``: how likely its quality label is 1.

    Only the text counts; a missing one is empty. Empty texts, and all texts if
    there are no labels, get the share of label 1. ``learn_from`` picks the rows
    of ``labels`` that may be learned from, of which ``most`` are.
    """
    sample = labelled_sample(docs, labels, "quality", most, packed_counts("text").alias("counts"), where=learn_from)
    counts = np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(-1, PAIR_TERMS + 2)
    model = docs.sparkSession.sparkContext.broadcast(fit_neighbours(counts, sample["label"].to_numpy(float)))

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            blocks = (batch[at : at + BLOCK] for at in range(0, len(batch), BLOCK))
            yield pa.array(np.concatenate([model.value.vote(np.stack([term_counts(t.as_py()) for t in b])) for b in blocks] or [np.empty(0)]))

    return packed(docs, score(docs["text"]).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, by id, kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score and the label it predicts."""
    scored = score_quality(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"), ~held_out())
    predicted = (F.col("score") >= LEAST_SCORE).cast("int")
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", predicted.alias("predicted"))
