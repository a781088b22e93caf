"""Near-duplicate documents by the share of word shingles that they have in common.

Every distinct text is hashed once (one-permutation hashing): its shingles are
dealt into bins by their hashes, and each bin keeps the least. An empty bin takes
the value of a filled one, tried in an order of its own (optimal densification),
so that short texts can be compared bin by bin too. Bands of bins make the keys of
buckets, in which near copies meet.

A bucket gives candidate edges in the shape of stars, from one text to those
whose bins look alike, and never all pairs. The groups that these edges tie
together hold every link there can be. Their full shingle sets then settle which
texts are linked. A group too large for one task is dealt into blocks, and every
two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.tables import read_corpus
from gaugeflow.operators.common import small
from gaugeflow.session import materialize

SHINGLE_WORDS = 4
LEAST_PERCENT = 80
# Two texts that share 80 % of their shingles share no band with a chance of (1 - 0.8**4)**32, 5 in 100 million.
BINS, BAND_BINS = 128, 4
# The last bits of the bins of such texts differ in over so many places with a chance of 1 in 10 million.
MAX_BITS = 36
# A bucket with more texts than this is not gathered in one task.
CROWDED = 50_000
# Shingles of a group that one task compares at once, as 8 bytes each.
BLOCK_SHINGLES = 2_000_000
# Texts with candidates that are broadcast at most, as three longs each.
BROADCAST_TEXTS = 1_000_000

_random = np.random.default_rng(7)
# For each bin, the order in which it looks for a filled one.
DONORS = np.array([_random.permutation(BINS) for _ in range(BINS)])
MIXERS = _random.integers(1 << 62, 1 << 63, BAND_BINS, np.uint64) | np.uint64(1)
BANDS = _random.integers(0, 1 << 63, BINS // BAND_BINS, np.uint64)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles. A text of fewer words is one shingle; without words there is none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    n = max(1, len(found) - words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    stops = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, stops)), np.uint64, n))


def bins_of(hashes: np.ndarray) -> np.ndarray:
    """The value of every bin for sorted hashes, of which there is at least one."""
    place = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.flatnonzero(np.diff(place, prepend=-1))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[place[least]], filled[place[least]] = hashes[least], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = DONORS[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def shingled(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, node, hashes, at): ``node`` is the same for equal sets, ``at`` different for every row."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, sets)])
            nodes = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            flat = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["doc_id", "node", "hashes"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(per_batch, "doc_id long, node long, hashes array<long>").withColumn("at", F.monotonically_increasing_id())


def banded(sets: DataFrame) -> DataFrame:
    """Rows (key, node, low, high) for every band of every set; ``low`` and ``high`` are the last bits of its bins.

    A task passes copies of a text on only once, so a text with very many copies crowds no bucket.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = []
            for i, node in enumerate(batch.column(0).to_pylist()):
                if node not in seen:
                    seen.add(node)
                    new.append(i)
            flat, ends = batch.column(1).values.to_numpy().view(np.uint64), batch.column(1).offsets.to_numpy()
            bins = np.array([bins_of(flat[ends[i] : ends[i + 1]]) for i in new], np.uint64).reshape(-1, BINS)
            keys = (bins.reshape(-1, BINS // BAND_BINS, BAND_BINS) * MIXERS).sum(axis=2, dtype=np.uint64) + BANDS
            bits = np.packbits((bins & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), BINS // BAND_BINS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(new, pa.int64())), pa.array(bits[:, 0]), pa.array(bits[:, 1]), keys], ["node", "low", "high", "keys"])

    rows = sets.where("size(hashes) > 0").select("node", "hashes").mapInArrow(per_partition, "node long, low long, high long, keys array<long>")
    return rows.select(F.explode("keys").alias("key"), "node", "low", "high")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of rows sorted by their first column that never part equal values, with the places where values change."""

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        changes = np.flatnonzero(np.diff(table.column(0).to_numpy())) + 1
        return table, np.concatenate([[0], changes, [len(table)]])

    held = None
    for batch in batches:
        if not len(batch):
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        if held.column(0)[0] != new.column(0)[-1]:
            first = len(held) - len(new) + int(np.searchsorted(new.column(0).to_numpy(), new.column(0)[-1].as_py()))
            yield cut(held.slice(0, first))
            held = held.slice(first)
    if held is not None:
        yield cut(held)


def stars(nodes: np.ndarray, bits: np.ndarray) -> Iterator[tuple[int, int]]:
    """Candidate edges that tie together all texts of a bucket whose bins look alike, one fewer than the texts at most."""
    rest = np.unique(nodes, return_index=True)[1]
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1) <= MAX_BITS
            yield from ((nodes[at], nodes[other]) for other in rest[near])
            queue.extend(rest[near])
            rest = rest[~near]


def candidate_edges(bands: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Edges (a, b) between texts that share a bucket and look alike.

    In a crowded bucket, all texts are tied to the one with the least node. That
    takes no task that sees them all, and leaves more to the full comparison.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            nodes = table.column(1).to_numpy()
            bits = np.stack([table.column(i).to_numpy() for i in (2, 3)], axis=1).view(np.uint64)
            shared = np.flatnonzero(np.diff(cuts) > 1)
            edges = [edge for i in shared for edge in stars(nodes[cuts[i] : cuts[i + 1]], bits[cuts[i] : cuts[i + 1]])]
            edges = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

    full = bands.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("a")).where(F.col("n") > crowded)
    full = materialize(full.select("key", "a"), "crowded-buckets")
    ties = None
    if not full.isEmpty():
        ties = bands.join(full, "key").select("a", F.col("node").alias("b"))
        bands = bands.join(full, "key", "left_anti")
    edges = bands.repartition("key").sortWithinPartitions("key").mapInArrow(per_partition, "a long, b long")
    return edges if ties is None else edges.unionByName(ties)


def links_between(nodes: np.ndarray, flat: np.ndarray, ends: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that tie together all sets of which two share at least ``percent`` of their union.

    Set i holds the hashes ``flat[ends[i]:ends[i + 1]]``.
    """
    sizes = np.diff(ends)
    known, ids = np.unique(flat, return_inverse=True)
    marked, free, links = np.zeros(len(known), np.int8), np.ones(len(nodes), bool), []
    for first in range(len(nodes)):
        queue = [first] if free[first] else []
        free[first] = False
        while queue and free.any():
            at = queue.pop()
            own = ids[ends[at] : ends[at + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[ids], ends[:-1], dtype=np.int64)
            marked[own] = 0
            found = np.flatnonzero(free & (100 * common >= percent * (sizes + sizes[at] - common)))
            free[found] = False
            links += [(nodes[at], nodes[other]) for other in found]
            queue.extend(found)
    return links


def confirmed_links(sets: DataFrame, edges: DataFrame, percent: int = LEAST_PERCENT, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) that span all texts alike enough, among those that ``edges`` tie together."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches):
            table = table.combine_chunks()
            nodes, links = table.column(1).to_numpy(), []
            for a, b in zip(cuts, cuts[1:]):
                hashes = table.column(2).slice(a, b - a).combine_chunks()
                ends = np.concatenate([[0], np.cumsum(hashes.value_lengths().to_numpy())])
                links += links_between(nodes[a:b], hashes.flatten().to_numpy(), ends, percent)
            links = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    groups = connected_components(edges)
    rows = sets.groupBy("node").agg(F.min("at").alias("at"), F.max(F.size("hashes")).alias("n")).join(groups, "node")
    rows = materialize(rows, "candidate-groups")
    blocks = rows.groupBy("component").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = rows.join(blocks, "component").withColumn("own", own).select(
        "node", "at", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    dealt = dealt.select("node", "at", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    # While the texts that have candidates are few, the sets of all others are left out before anything is shuffled.
    dealt = small(materialize(dealt, "dealt-groups"), BROADCAST_TEXTS)
    meeting = sets.select("at", "hashes").join(dealt, "at").select("key", "node", "hashes")
    return meeting.repartition("key").sortWithinPartitions("key").mapInArrow(per_partition, "a long, b long")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, crowded: int = CROWDED, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one per document.

    Documents are linked if their sets of shingles share at least ``percent`` (80
    or more) of their union. ``component_id`` is the smallest doc_id that links
    lead to, and ``kept`` marks the document that has it. Texts without words,
    missing ones included, are linked with nothing. Documents without doc_id
    take the component_id of those that they are linked with, if any, and are
    never kept. Repeated rows each stay. An empty table gives an empty result.
    """
    if percent < LEAST_PERCENT:
        raise ValueError("the bands find texts that share at least 80 % of their shingles")
    sets = materialize(shingled(docs, words), "shingle-sets")
    edges = candidate_edges(banded(sets), crowded)
    components = connected_components(confirmed_links(sets, edges, percent, block))
    rows = sets.select("doc_id", F.size("hashes").cast("long").alias("n_shingles"), "node")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = nodes.join(components, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    nodes = materialize(nodes, "shingle-nodes")
    least = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = nodes.join(least, "component").select("node", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = rows.where("n_shingles > 0").join(classes, "node").select("doc_id", "n_shingles", "component_id").unionByName(alone)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of shingles and its group of near copies."""
    return near_copies(read_corpus(spark, base, "documents"))
