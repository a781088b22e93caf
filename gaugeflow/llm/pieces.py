"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

The transducer is compiled from a byte-pair model file. Its normaliser arcs turn
blanks into the model's blank mark and put one in front; its piece arcs read a
piece and write its id; its fallback arcs read a character that no piece covers
and write its bytes. A text composed with it gives a graph whose nodes are the
places in the text, each with the last piece written.

In the tropical semiring, paths add weights and the least one wins. An arc
weighs 0 if merging would leave its piece standing next to the one before, and
infinity if not. Merging gives every text exactly one result, so each place has
at most one path of finite weight, which is the encoding. No piece runs on past
a blank mark after other characters, so words are encoded apart and remembered.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tables import packed, read_corpus

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Bytes of words remembered per Python worker, and pairs of pieces; beyond it, they are forgotten and found anew.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 48 << 20, 200_000
# What Python needs to remember a word beside its characters and ids.
WORD_OVERHEAD = 200


class PieceTransducer:
    """Encodes and decodes with a byte-pair model that has byte fallback and an identity normaliser."""

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = loaded.get_piece_size()
        if loaded.normalize("Å ﬁ") != BLANK + "Å" + BLANK + "ﬁ":
            raise ValueError("only models whose normaliser keeps every character are supported")
        self.bytes_from = loaded.piece_to_id("<0x00>")
        if not loaded.is_byte(self.bytes_from):
            raise ValueError("the model has no byte fallback")
        special = lambda i: loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i)
        self.texts = [loaded.id_to_piece(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(self.texts) if not special(i)}
        self.scores = {piece: loaded.get_score(i) for piece, i in self.ids.items()}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("a piece holds a blank mark after other characters")
        # The length of the longest piece that starts with given two characters.
        self.spans: dict[str, int] = {}
        for piece in self.ids:
            self.spans[piece[:2]] = max(len(piece), self.spans.get(piece[:2], 1))
        written = lambda i: bytes([i - self.bytes_from]) if loaded.is_byte(i) else self.texts[i].replace(BLANK, " ").encode()
        self.written = [b"" if loaded.is_control(i) else written(i) for i in range(size)]
        self.words: dict[str, bytes] = {}  # ids as bytes, which take the least memory
        self.held = 0
        self.fits: dict[int, bool] = {}  # a pair of pieces is kept as one number

    def merged(self, text: str) -> list[str]:
        """The pieces that merging the best-scored neighbours first, then the leftmost, leaves of a short text."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def free(self, last: int, piece: int) -> bool:
        """Whether the arc for ``piece`` after ``last`` (-1: none) weighs 0."""
        known = self.fits.get(last << 32 | piece)
        if known is None:
            before = [self.texts[last]] if last >= 0 else []
            known = self.merged("".join(before) + self.texts[piece]) == [*before, self.texts[piece]]
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            self.fits[last << 32 | piece] = known
        return known

    def shortest_path(self, word: str) -> array:
        """The ids on the path of finite weight through a normalised word.

        Only arcs of weight 0 are followed, those that read most first. A place
        has one finite path to it, so a place from which the end was not reached
        is never entered again.
        """
        ids, spans, fits = self.ids, self.spans, self.fits
        path, at, last, end = [], 0, -1, len(word)
        dead = set()
        while at < end:
            longest = min(spans.get(word[at : at + 2], 1), end - at)
            for size in range(longest, 0, -1):
                piece = ids.get(word[at : at + size])
                if piece is None or at + size in dead:
                    continue
                free = fits.get(last << 32 | piece)
                if free or free is None and self.free(last, piece):
                    path.append((at, last, piece))
                    at, last = at + size, piece
                    break
            else:
                if word[at] not in ids and at + 1 not in dead:
                    path.append((at, last, word[at]))
                    at, last = at + 1, -1
                    continue
                dead.add(at)
                at, last, _ = path.pop()
        found = array("i")
        for _, _, piece in path:
            if isinstance(piece, int):
                found.append(piece)
            else:
                found.extend(self.bytes_from + b for b in piece.encode("utf-8", "replace"))
        return found

    def encode(self, text: str, into: array) -> None:
        """Appends the ids of ``text`` to ``into``; an empty text has none."""
        if not text:
            return
        words, blanks = self.words, ""
        for word in text.replace(BLANK, " ").split(" "):
            if not word:
                blanks += BLANK
                continue
            known = words.get(blanks + word)
            if known is None:
                known = self.shortest_path(blanks + BLANK + word).tobytes()
                if len(word) < 64:
                    if self.held > REMEMBERED_BYTES:
                        words.clear()
                        self.held = 0
                    words[blanks + word] = known
                    self.held += WORD_OVERHEAD + len(known) + 2 * len(word)
            into.frombytes(known)
            blanks = ""
        if blanks:
            into.extend(self.shortest_path(blanks))

    def decode(self, ids: np.ndarray | array) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """One transducer per Python worker, kept between tasks."""
    return PieceTransducer(model)


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``; by default, from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """Piece ids of each text, as array<int>; none for a missing or empty text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled(model)
        for texts in batches:
            ids, ends = array("i"), [0]
            for value in texts:
                transducer.encode(value.as_py() or "", ids)
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for; empty if there are none or they are missing."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled(model)
        for lists in batches:
            lists = lists.fill_null([]) if lists.null_count else lists
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            yield pa.array([transducer.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return decode(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Piece ids of each text and the text that they stand for, as (ids, text), in one pass through Python."""

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = compiled(model)
        for texts in batches:
            ids, ends, back = array("i"), [0], []
            for value in texts:
                transducer.encode(value.as_py() or "", ids)
                back.append(transducer.decode(ids[ends[-1] :]))
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(back, pa.string())], ["ids", "text"])

    return both(text)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Each row of ``docs`` packed as ``row``, with ``piece_ids`` and the ``decoded`` text.

    A missing text is encoded as an empty one. ``decoded`` equals the text, but
    for blank marks in it, which come back as blanks. Repeated rows stay, and an
    empty table gives an empty result.
    """
    both = packed(docs, round_trip(docs["text"], model).alias("both"))
    return both.select("row", F.col("both.ids").alias("piece_ids"), F.col("both.text").alias("decoded"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's piece ids, their number, and the text they decode to."""
    pieces = encode_documents(read_corpus(spark, base, "documents"), model_bytes())
    return pieces.select("row.doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")
