"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit of one of their halves. So every half is indexed once per bit position with
that bit struck out: fingerprints within reach of each other meet under at least
one such key, and an equality shuffle brings them together. Halves as long as
this make keys that unrelated texts hardly share.

Within a key, each fingerprint is compared with those not yet tied to it, and
only the links of a spanning forest are returned. A thousand variants of one
text thus give thousands of links, not half a million pairs. Copies with equal
fingerprints count as one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.tables import packed, read_corpus
from gaugeflow.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Keys that more fingerprints share than this are split by a second struck-out part.
CROWDED = 50_000


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, 0 when it has no word."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    n = max(1, len(found) - words + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    stops = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, text_hash, print), ``print`` being the fingerprint as a signed long."""

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((simhash(t, words) for t in batch["text"]), np.uint64, len(batch))
            yield batch[["doc_id", "text_hash"]].assign(print=prints.view(np.int64))

    text = docs["text"].cast("string")
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInPandas(per_batch, "doc_id long, text_hash long, print long")


def struck_out(value: Column, bits: int, which: int) -> Column:
    """Keys of part ``which``, of ``bits`` bits: each has one bit cleared, and says which bit and part."""
    whole = (1 << bits) - 1
    tags = [(which * bits + i) << bits for i in range(bits)]
    return F.array(*[value.bitwiseAND(F.lit(whole ^ (1 << i))).bitwiseOR(F.lit(tag)) for i, tag in enumerate(tags)])


def part(column: str, shift: int, bits: int) -> Column:
    return F.shiftrightunsigned(column, shift).bitwiseAND(F.lit((1 << bits) - 1))


def forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (smaller side first found) that tie together all fingerprints within ``max_bits`` of each other."""
    links, rest = [], prints.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                links += [(at, other) for other in found]
                queue.extend(found)
                rest = rest[~near]
    return links


def links_by_key(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Spanning links (a, b) within each key of the rows (key, print)."""

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            keys = np.concatenate([held_keys, batch["key"].to_numpy()])
            prints = np.concatenate([held, batch["print"].to_numpy()])
            last = int(np.searchsorted(keys, keys[-1]))
            yield linked(keys[:last], prints[:last])
            held_keys, held = keys[last:], prints[last:]
        yield linked(held_keys, held)

    def linked(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        shared = stops - starts > 1
        links = [x for a, b in zip(starts[shared], stops[shared]) for x in forest(prints[a:b], max_bits)]
        return pd.DataFrame(np.array(links, np.uint64).view(np.int64).reshape(-1, 2), columns=["a", "b"])

    together = keyed.repartition("key").sortWithinPartitions("key")
    return together.mapInPandas(per_partition, "a long, b long")


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links between the distinct fingerprints in ``prints`` that span all groups within ``max_bits``.

    A key holds 31 known bits of one half. Where over ``crowded`` fingerprints
    share it, the other half is cut in two quarters, one of which again differs
    in at most one bit. A key of both parts leaves 18 bits open, so it never
    holds more than 2**18 fingerprints.
    """
    if max_bits > 3:
        raise ValueError("halves with one struck-out bit find differences of at most 3 bits")
    keys = F.concat(*[struck_out(part("print", 32 * i, 32), 32, i) for i in range(2)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    full = materialize(keyed.groupBy("key").count().where(F.col("count") > crowded).select("key"), "crowded-keys")
    if full.isEmpty():
        return links_by_key(keyed, max_bits)
    low = F.shiftright("key", 37) == 0
    quarters = [F.when(low, part("print", 32 + s, 16)).otherwise(part("print", s, 16)) for s in (0, 16)]
    inner = F.concat(*[struck_out(q, 16, i) for i, q in enumerate(quarters)])
    split = keyed.join(full, "key", "left_semi").select("print", "key", F.explode(inner).alias("inner"))
    # The outer key takes 38 bits and the inner one 21, so both fit in one long.
    split = split.select("print", F.shiftleft("key", 21).bitwiseOR(F.col("inner")).bitwiseOR(F.lit(1 << 62)).alias("key"))
    return links_by_key(keyed.join(full, "key", "left_anti").unionByName(split.select("print", "key")), max_bits)


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, text_hash, print, component, component_id), one per document.

    ``component`` names a group by a fingerprint in it. ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits; it is null if no document there has an id.
    A missing text counts as empty, and texts without words share fingerprint 0.
    Repeated rows each stay. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, words), "simhash")
    nodes = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    links = connected_components(near_links(nodes.select("print"), max_bits))
    linked = nodes.join(links, nodes["print"] == links["node"], "left")
    linked = linked.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = materialize(linked.join(least, "component").select("print", "component", "component_id"), "simhash-classes")
    return prints.join(classes, "print")


def keep_one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each group of near copies: that with the smallest doc_id.

    A document without an id goes by a hash of its text. Of rows that repeat the
    kept id and text, one stays. Different texts that share an id count as
    different documents.
    """
    own_id = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    groups = near_groups(docs.select(own_id.alias("doc_id"), docs["text"]), words, max_bits)
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")).select("kept")
    rows = packed(docs, F.struct(own_id.alias("doc_id"), F.xxhash64(docs["text"].cast("string")).alias("text_hash")).alias("kept"))
    return rows.join(first, "kept", "left_semi").dropDuplicates(["kept"]).select("row.*")


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near copies."""
    groups = near_groups(read_corpus(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
