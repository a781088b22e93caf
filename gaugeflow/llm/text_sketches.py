"""Document fingerprints that tell how many passages two texts differ in.

Passages are a few words long and end where the words themselves say, so an
insertion changes only the passages it touches, also in a text of one line.

A fingerprint is an invertible Bloom lookup sketch. Every distinct passage's
digest is added to three cells; a cell keeps how many digests it holds and the
exclusive or of them and of their checks. Subtracting two sketches cancels what
the texts share. A cell left with a single digest reveals it; taking that digest
out of its other cells reveals more, until nothing is left or no cell is single.
In that case larger sketches are tried.

A larger sketch is several small ones, each for the digests of one hash range,
so the work grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.tables import read_corpus
from gaugeflow.session import materialize

# Words end at blanks. In scripts without blanks, and in runs too long for a word, each character counts as one.
LETTER = r"[!-\x{DFF}\x{10A0}-\x{177F}\x{1800}-\x{2E7F}]"
WORD = rf"(?s){LETTER}{{1,40}}+(?!{LETTER})[ \t]*+|."
# One word in so many, chosen by its hash, ends a passage. So does a line's end. Short texts need fine passages to be
# compared at all, and long texts have enough of either: from the first word on that ends a longer one, all are longer.
PASSAGE_WORDS, LATER_WORDS = 4, 32
# So many words at least are cut finely, unless the line ends.
FIRST_WORDS = 16
# Marks the ends of fine passages. No text holds this code point, which stands for no character.
FINE_END = "\uffff"
# Where no word does, as in endless repetitions, passages end after so many characters.
PASSAGE = r"[^\n]{1,300}"
# A sketch has three rows of four cells. A digest is in one cell of each row.
ROWS, ROW_CELLS = 3, 4
# Digests that one small sketch is meant for, and the most it is searched for.
LOAD = 3
MOST_FOUND = 12
# How often a sketch that fails is replaced by four, each for a part of its digests.
RETRIES = 4


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def passages(text: Column) -> Column:
    """The passages of a text in order; none for an empty text."""
    one_in = lambda word, n: F.xxhash64(word).bitwiseAND(F.lit(n - 1)) == 0
    later = lambda word, i: (i >= FIRST_WORDS) & one_in(word, LATER_WORDS)
    marked_end = lambda word, i: F.when(one_in(word, PASSAGE_WORDS), F.concat(word, F.when(later(word, i), "\n").otherwise(FINE_END))).otherwise(word)
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), marked_end)
    cut = lambda part: F.regexp_extract_all(part, F.lit(PASSAGE), F.lit(0))
    fine = lambda marked: F.translate(F.substring_index(marked, "\n", 1), FINE_END, "\n")
    rest = lambda marked: F.translate(F.substr(marked, F.length(F.substring_index(marked, "\n", 1)) + 1), FINE_END, "")
    return bound(F.array_join(words, ""), lambda marked: F.concat(cut(fine(marked)), cut(rest(marked))))


def passage_digests(text: Column) -> Column:
    """The distinct digests of a text's passages."""
    return F.array_distinct(F.transform(passages(text), lambda p: F.xxhash64(p)))


def cells_of(digest: Column) -> Column:
    """The cells of a digest, as bits."""
    at = [F.shiftrightunsigned(digest, 8 * row).bitwiseAND(F.lit(ROW_CELLS - 1)) for row in range(ROWS)]
    bits = [F.get(F.array(*[F.lit(1 << (row * ROW_CELLS + i)) for i in range(ROW_CELLS)]), place.cast("int")) for row, place in enumerate(at)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def xor_all(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(of(b)))


def marked(digests: Column) -> Column:
    """Digests with what a sketch needs of each: its check and its cells."""
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), F.xxhash64(d).alias("check"), cells_of(d).alias("cells")))


def small_sketch(added: Column, taken: Column | None = None) -> Column:
    """The cells (bit, n, digest, check) that a few marked digests fill, less those that ``taken`` fill."""

    def cell(bit: Column) -> Column:
        held = lambda side: F.filter(side, lambda m: m["cells"].bitwiseAND(bit) != 0)
        n = lambda sides: F.size(sides["added"]) - (0 if taken is None else F.size(sides["taken"]))
        both = lambda sides: sides["added"] if taken is None else F.concat(sides["added"], sides["taken"])
        sides = F.struct(held(added).alias("added"), *([] if taken is None else [held(taken).alias("taken")]))
        return bound(sides, lambda h: bound(F.struct(n(h).alias("n"), both(h).alias("all")), lambda c: F.struct(
            bit.alias("bit"), c["n"].alias("n"), xor_all(c["all"], lambda m: m["digest"]).alias("digest"), xor_all(c["all"], lambda m: m["check"]).alias("check")
        )))

    return F.transform(F.array(*[F.lit(1 << i) for i in range(ROWS * ROW_CELLS)]), cell)


def less(a: Column, b: Column) -> Column:
    """Cell ``a`` without what ``b`` holds."""
    digest, check = a["digest"].bitwiseXOR(b["digest"]), a["check"].bitwiseXOR(b["check"])
    return F.struct(a["bit"].alias("bit"), (a["n"] - b["n"]).alias("n"), digest.alias("digest"), check.alias("check"))


def peeled(cells: Column, most: Column) -> Column:
    """How many digests, ``most`` at most, a subtracted sketch holds, or null if some can't be recovered."""

    def take_out(state: Column, single: Column) -> Column:
        rest = bound(cells_of(single["digest"]), lambda own: F.transform(
            state["cells"], lambda c: F.when(c["bit"].bitwiseAND(own) != 0, less(c, single)).otherwise(c)
        ))
        return F.struct(rest.alias("cells"), (state["found"] + 1).alias("found"))

    def step(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["digest"])))
        return bound(single, lambda s: F.when(F.size(s) > 0, take_out(state, F.get(s, F.lit(0)))).otherwise(state))

    def search(subtracted: Column) -> Column:
        # Every digest taken out empties a cell, so there are no more steps than full cells.
        full = F.size(F.filter(subtracted, lambda c: c["digest"] != 0))
        steps = F.slice(F.array(*[F.lit(i) for i in range(MOST_FOUND)]), F.lit(1), F.least(full, most))
        start = F.struct(subtracted.alias("cells"), F.lit(0).alias("found"))
        empty = lambda s: F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0))
        return F.aggregate(steps, start, step, lambda s: F.when(empty(s), s["found"]))

    return bound(cells, search)


def in_parts(sets: Column, parts: Column, shift: int, count: Callable[[Column], Column]) -> Column:
    """The sum of ``count`` over ``parts`` parts (a power of two) of the marked digests in ``sets`` (left, right)."""

    def part(i: Column) -> Column:
        own = lambda side: F.filter(side, lambda m: F.shiftrightunsigned(m["digest"], shift).bitwiseAND(parts - 1) == i)
        return bound(F.struct(own(sets["left"]).alias("left"), own(sets["right"]).alias("right")), count)

    return F.aggregate(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), part), F.lit(0), lambda a, b: a + b)


def unchanged(sets: Column) -> Column:
    """0 if sketches of a single cell cancel each other, else null: the first and smallest size to try."""
    cell = lambda side: F.struct(F.size(side), xor_all(side, lambda m: m["digest"]), xor_all(side, lambda m: m["check"]))
    return F.when(cell(sets["left"]) == cell(sets["right"]), F.lit(0))


def differing(sets: Column, retries: int = RETRIES) -> Column:
    """How many digests are in one of two sets only, by subtracting their sketches; null on failure."""
    found = peeled(small_sketch(sets["left"], sets["right"]), F.size(sets["left"]) + F.size(sets["right"]))
    if retries == RETRIES:
        found = F.coalesce(unchanged(sets), found)
    if not retries:
        return found
    finer = in_parts(sets, F.lit(4).cast("long"), 24 + 2 * retries, lambda part: differing(part, retries - 1))
    return F.coalesce(found, finer)


def likeness(left: Column, right: Column) -> Column:
    """Shared passages over all passages of two digest sets, from 0 to 1; two empty texts are alike.

    The digests are dealt into groups and each group into parts, so that no
    step goes through all of them for every part. In the rare case that all
    finer sketches fail too, the sets are compared.
    """
    both = F.size(left) + F.size(right)
    halvings = F.greatest(F.lit(0), F.round(F.log2(F.greatest(both, F.lit(1)) / LOAD))).cast("int")
    groups, parts = (F.pow(F.lit(2), F.floor((halvings + i) / 2)).cast("long") for i in (0, 1))
    sets = F.struct(marked(left).alias("left"), marked(right).alias("right"), groups.alias("groups"), parts.alias("parts"))
    found = bound(sets, lambda s: in_parts(s, s["groups"], 49, lambda group: in_parts(group, s["parts"], 34, lambda part: differing(part))))
    apart = F.coalesce(found, both - 2 * F.size(F.array_intersect(left, right)))
    return F.when(both == 0, 1.0).otherwise(bound(apart, lambda d: (both - d) / (both + d)))


def fingerprint(digests: Column) -> Column:
    """The smallest sketch of a text as hexadecimal digits: 4 for the number in a cell, 16 for its digests."""
    digits = lambda c: F.concat(F.lpad(F.hex(c["n"]), 4, "0"), F.lpad(F.hex(c["digest"]), 16, "0"))
    return F.lower(F.array_join(bound(marked(digests), lambda m: F.transform(small_sketch(m), digits)), ""))


def following_ids(ids: DataFrame) -> DataFrame:
    """Adds ``next_id`` to rows with distinct ``doc_id``: the next larger one, and after the last the first.

    The ids are sorted over many tasks. Only one row per task, with its first
    id, is looked at together.
    """
    runs = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("run", F.spark_partition_id())
    runs = materialize(runs, "sorted-ids")
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first"))
    starts = firsts.select("run", F.lead("first").over(Window.orderBy("run")).alias("later"), F.min("first").over(Window.partitionBy()).alias("lowest"))
    onward = F.lead("doc_id").over(Window.partitionBy("run").orderBy("doc_id"))
    return runs.withColumn("onward", onward).join(F.broadcast(starts), "run").select(*ids.columns, F.coalesce("onward", "later", "lowest").alias("next_id"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """For each document: its fingerprint, and how alike it is to an edited version and to the next document.

    The edited version has the last quarter of the characters replaced by as
    many from the start of the document with the next larger doc_id. A missing
    text is empty. Of rows that share a doc_id, all have the same next document,
    and that with the lowest text stands for them where they are the next one.
    Rows without a doc_id are left as they are, and compared with an empty text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    texts = docs.select(docs["doc_id"], text.alias("text"), passage_digests(text).alias("own"))
    known = texts.where("doc_id is not null")
    lengths = known.groupBy("doc_id").agg(F.max(F.length("text")).alias("longest"))
    order = materialize(following_ids(lengths), "next-ids")
    wanted = order.select(F.col("doc_id").alias("reader"), F.col("next_id").alias("doc_id"), F.floor(F.col("longest") / 4).cast("int").alias("n"))
    starts = known.join(wanted, "doc_id").select(
        "reader", F.struct(F.substr("text", F.lit(1), F.col("n")).alias("start"), F.col("own").alias("digests")).alias("next")
    )
    starts = starts.groupBy("reader").agg(F.min("next").alias("next"))
    # Both joins deal the texts out by doc_id alike, so Spark shuffles them once.
    pairs = known.join(starts.withColumnRenamed("reader", "doc_id"), "doc_id")
    pairs = pairs.unionByName(texts.where("doc_id is null"), allowMissingColumns=True)
    n = F.length("text")
    replaced = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - replaced), F.substr("next.start", F.lit(1), replaced))
    pairs = pairs.select("doc_id", "own", n.cast("long").alias("n_chars"), F.coalesce(edited, "text").alias("edited"), F.coalesce("next.digests", F.array().cast("array<long>")).alias("next"))
    sets = pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", passage_digests(F.col("edited")).alias("changed"), "next")
    return sets.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to an edited version and to the next document."""
    return compare_with_next(read_corpus(spark, base, "documents"))
