"""Aligns the tokens of two tokenizers over the same texts, to carry one vocabulary over to another.

Each text is encoded by a byte-level vocabulary (A) and by a SentencePiece model
(B). Two tokens are linked where their bytes overlap, and places where both end a
token cut the text into groups. How often two ids are linked in all texts tells
which A token is the best partner of a B token.

The links are found by merging the two sequences of token ends in lockstep. One
vector holds a pointer into A and one into B for every document of a batch. Each
step links the tokens pointed at, cuts where they end together, and moves on
whichever ends first. Documents that are through leave the vector. Long documents
have several pointers, each starting at a place where both end a token.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tables import read_corpus
from gaugeflow.session import materialize

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLANK = "▁"
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token of either kind runs on over a single blank between other characters, so words are encoded apart.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Words remembered per Python worker; beyond it, they are forgotten and encoded anew.
REMEMBERED = 250_000
# Documents sent on at once, tokens merged at once, and tokens between two pointers into a document.
SENT, MERGED, STRIDE = 512, 500_000, 128
# Documents handed to a Python worker at once. By Spark's own number, the tokens of one batch would take 100 MB several times over.
RECEIVED = 1_000
# Pairs of ids counted in a task before it passes them on.
COUNTED = 2_000_000
# The most frequent pairs, as 17 bytes each, are broadcast; links of all others are counted by a join.
FREQUENT = 500_000


def byte_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id. Vocabulary files write bytes that aren't printable as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for written, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in written)
    return tokens


class TwoTokenizers:
    """Encodes texts, each with a blank in front, by both vocabularies."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        about = json.loads(byte_file)
        special = {token["content"] for token in about["added_tokens"]}
        vocabulary = {token: i for token, i in about["model"]["vocab"].items() if token not in special}
        joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in about["model"]["merges"]]
        if [vocabulary[token] for token in joined] != sorted(map(vocabulary.get, joined)):
            raise ValueError("ids must follow the order of merges")
        self.bytes_a = byte_tokens(vocabulary)
        ranks = {self.bytes_a[i]: i for i in vocabulary.values()}
        self.model_a = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.model_b = b = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
        pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("a piece holds a blank mark after other characters")
        written = lambda i, piece: bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace(BLANK, " ").encode()
        self.bytes_b = [written(i, piece) for i, piece in enumerate(pieces)]
        self.lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        # The ids of each word as bytes, which take the least memory.
        self.a: dict[str, bytes] = {}
        self.b: dict[str, bytes] = {}
        self.changed: set[str] = set()  # words that a tokenizer does not give back

    def learn(self, words: list[str]) -> None:
        for word, ids_b in zip(words, self.model_b.encode(words, num_threads=1)):
            ids_a, text = self.model_a.encode_ordinary(" " + word), (" " + word).encode("utf-8", "replace")
            self.a[word], self.b[word] = np.array(ids_a, np.int32).tobytes(), np.array(ids_b, np.int32).tobytes()
            if any(b"".join(map(tokens.__getitem__, ids)) != text for tokens, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
                self.changed.add(word)

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Both lists of ids as 4-byte numbers; empty if there is no text, or if its bytes don't come back."""
        if not text:
            return b"", b""
        words = BETWEEN_WORDS.split(text)
        if len(self.a) > REMEMBERED:
            self.forget()
        self.learn(list(set(words).difference(self.a)))
        if not self.changed.isdisjoint(words):
            return b"", b""
        return b"".join(map(self.a.__getitem__, words)), b"".join(map(self.b.__getitem__, words))


@lru_cache(maxsize=1)
def loaded(byte_file: bytes, piece_file: bytes) -> TwoTokenizers:
    """The tokenizers of a Python worker, kept between tasks."""
    return TwoTokenizers(byte_file, piece_file)


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files from ``folder``; by default, from that which TOKENIZER_DIR names."""
    paths = [os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_FILE, PIECE_FILE)]
    return tuple(open(path, "rb").read() for path in paths)


def in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merges two sequences of token ends; ``firsts`` are the A tokens that start a document.

    Returns the A and the B token of every link, and those of every cut, as places in the sequences.
    """
    starts = np.union1d(firsts, np.arange(0, len(ends_a), STRIDE))[1:]
    found = np.searchsorted(ends_b, ends_a[starts - 1])
    together = ends_b[found] == ends_a[starts - 1]
    a, b = np.concatenate([[0], starts[together]]), np.concatenate([[0], found[together] + 1])
    stops = np.append(a[1:], len(ends_a))
    links, cuts = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        links.append((a, b))
        cuts.append((a[cut], b[cut]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    return *map(np.concatenate, zip(*links)), *map(np.concatenate, zip(*cuts))


class Merged:
    """The links and cuts of some documents; ``batch`` holds their ids as columns ``a`` and ``b``."""

    def __init__(self, batch: pa.RecordBatch, lengths: list[np.ndarray]):
        a, b = batch.column("a"), batch.column("b")
        self.n_a, self.n_b = a.value_lengths().to_numpy(), b.value_lengths().to_numpy()
        self.a, self.b = a.flatten().to_numpy(), b.flatten().to_numpy()
        self.links_a = self.links_b = self.cuts_a = self.cuts_b = np.empty(0, np.int64)
        self.document = np.repeat(np.arange(len(batch)), self.n_a)
        if len(self.a):
            firsts = np.flatnonzero(np.diff(self.document, prepend=-1))
            merged = in_lockstep(np.cumsum(lengths[0][self.a]), np.cumsum(lengths[1][self.b]), firsts)
            self.links_a, self.links_b, self.cuts_a, self.cuts_b = merged
        self.pairs = (self.a[self.links_a].astype(np.int64) << 32) | self.b[self.links_b]

    def total(self, tokens_a: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Per document, the number of these A tokens or the sum of their ``values``."""
        if values is None:
            return np.bincount(self.document[tokens_a], minlength=len(self.n_a))
        sums = np.zeros(len(self.n_a), np.int64)
        np.add.at(sums, self.document[tokens_a], values)
        return sums

    def written(self, texts: list[bytes]) -> list[str]:
        """Per document, the SHA-256 of its groups as text; ``texts`` are the ids followed by ',', '|' and ';'."""
        a, b, order = np.sort(self.cuts_a), np.sort(self.cuts_b), np.empty(len(self.a) + len(self.b), np.int64)
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[a], last_b[b] = 1, 1
        # An A token comes after the B tokens of earlier groups, a B token after the A tokens of its own group too.
        earlier_b, own_a = np.append(0, b + 1), np.append(a + 1, 0)
        order[np.arange(len(self.a)) + earlier_b[np.cumsum(last_a) - last_a]] = self.a * 3 + last_a
        order[np.arange(len(self.b)) + own_a[np.cumsum(last_b) - last_b]] = self.b * 3 + 2 * last_b
        ends = np.cumsum(self.n_a + self.n_b)
        texts_of = lambda start, end: b"".join(map(texts.__getitem__, order[start:end].tolist()))[:-1]
        return [hashlib.sha256(texts_of(start, end)).hexdigest() if end > start else "" for start, end in zip(np.append(0, ends[:-1]), ends)]


def merged_documents(batches: Iterator[pa.RecordBatch], lengths: list[np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Merged]]:
    """The batches in parts of about ``MERGED`` tokens, one document at least."""
    for batch in batches:
        part = np.cumsum(batch.column("a").value_lengths().to_numpy()) // MERGED
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start), Merged(batch.slice(start, end - start), lengths)


@contextmanager
def small_batches(spark: SparkSession, rows: int = RECEIVED) -> Iterator[None]:
    """Python workers get at most ``rows`` rows at once in what is run meanwhile."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def encoded(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """Rows (doc_id, a, b, at) with the ids of each text; ``at`` is different for every row."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = loaded(*files)
        for batch in batches:
            for start in range(0, len(batch), SENT):
                part = batch.slice(start, SENT)
                columns = []
                for ids in zip(*[tokenizers.encode(text.as_py()) for text in part.column(1)]):
                    ends = np.cumsum([0, *[len(i) // 4 for i in ids]])
                    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))))
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "a", "b"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(per_partition, "doc_id long, a array<int>, b array<int>").withColumn("at", F.monotonically_increasing_id())


def linked_pairs(tokens: DataFrame, lengths: list[np.ndarray]) -> DataFrame:
    """Rows (pair, n, best): how often two ids are linked, and whether no A id is linked more often with the B id.

    ``pair`` holds the A id in its upper half and the B id in its lower one. Tasks count their own links first.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
        for _, merged in merged_documents(batches, lengths):
            new, n = np.unique(merged.pairs, return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
            if len(pairs) > COUNTED:
                yield rows()
                pairs, counts = pairs[:0], counts[:0]
        yield rows()

    pairs = tokens.select("a", "b").mapInArrow(per_partition, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    with small_batches(tokens.sparkSession):
        pairs = materialize(pairs, "token-pairs")
    id_b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("id_b")
    most = pairs.groupBy(id_b).agg(F.max("n").alias("most"))
    return materialize(pairs.withColumn("id_b", id_b).join(most, "id_b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "linked-pairs")


def most_frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About ``most`` of the pairs at most, those linked most often, sorted: pair, n, best."""
    total = pairs.count()
    if total > most:
        pairs = pairs.where(F.col("n") > pairs.agg(F.percentile_approx("n", 1 - most / total)).first()[0])
    found = pairs.toArrow().sort_by("pair")
    return tuple(found[c].to_numpy() for c in ("pair", "n", "best"))


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], frequent: int = FREQUENT) -> DataFrame:
    """Rows (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one per row of ``docs``.

    ``n_best`` counts the links with a best partner of their B token, and
    ``count_sum`` adds up how often each link's ids are linked in all documents.
    Texts that are missing, empty or not given back by both tokenizers have no
    tokens, zeros, and an empty string for a hash. Repeated rows each count. An
    empty table gives an empty result.
    """
    with small_batches(docs.sparkSession):
        tokens = materialize(encoded(docs, files), "tokens")
    lengths = TwoTokenizers(*files).lengths
    pairs = linked_pairs(tokens, lengths)
    known, times, best = most_frequent(pairs, frequent)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [f"{i}{mark}".encode() for i in range(max(map(len, lengths))) for mark in ",|;"]
        for batch, merged in merged_documents(batches, lengths):
            place = np.minimum(np.searchsorted(known, merged.pairs), len(known) - 1) if len(known) else np.zeros(len(merged.pairs), np.int64)
            hit = known[place] == merged.pairs if len(known) else np.zeros(len(merged.pairs), bool)
            a, place, rare = merged.links_a[hit], place[hit], np.flatnonzero(~hit)
            rare = rare[np.argsort(merged.document[merged.links_a[rare]], kind="stable")]
            columns = [
                merged.n_a.astype(np.int64), merged.n_b.astype(np.int64), merged.total(merged.cuts_a), merged.total(merged.links_a),
                merged.total(a[best[place]]) if len(a) else merged.total(a), merged.total(a, times[place]) if len(a) else merged.total(a),
            ]
            ends = np.cumsum(np.append(0, merged.total(merged.links_a[rare])))
            rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(merged.pairs[rare]))
            columns = [batch.column("doc_id"), batch.column("at"), *map(pa.array, columns), pa.array(merged.written(texts), pa.string()), rest]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    schema = "doc_id long, at long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rare array<long>"
    with small_batches(docs.sparkSession):
        rows = materialize(tokens.mapInArrow(per_partition, schema), "aligned")
    rare = rows.select("at", F.explode("rare").alias("pair")).groupBy("at", "pair").agg(F.count("*").alias("links")).join(pairs, "pair")
    rare = rare.groupBy("at").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more"))
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return rows.join(rare, "at", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"), added("count_sum", "more"), "groups_sha256"
    )


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    return align_tokens(read_corpus(spark, base, "documents"), tokenizer_files())
