"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering builds the list. Each rule is a conjunction of thresholds
on shares such as "repeated words over 0.4". It grows on two thirds of the
labelled documents by the condition with the largest information gain, is cut
back on the other third, and joins the list if it is precise enough there. The
documents that it covers then leave the sample and the next rule is sought. The
finished list is one ``CASE WHEN`` over the statistics, readable as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gaugeflow.llm.labelled import labelled_sample
from gaugeflow.llm.tables import packed, read_corpus

WINDOW_WORDS = 5
# Distinct words are counted among so many neighbours, as long texts reuse words anyway.
NEARBY_WORDS = 50
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WHITE_SPACE = b" \t\n\r\x0b\x0c"
# At most so many labelled documents are fitted on.
LABELLED_ROWS = 20_000
MOST_RULES = 12
LEAST_PRECISION = 0.95
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbol_share", "dup_line_share", "repeat_word_share", "same_as_last_share", "distinct_word_share", "capital_share", "mark_share", "word_length")


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    ids: dict[bytes, int] = {}
    coded = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words) or len(words) <= window:
        return 0
    # Numbers for ever longer windows: each is a pair of a shorter window and the next word.
    codes = coded
    for n in range(1, window):
        _, codes = np.unique(codes[: len(words) - n] * len(ids) + coded[n:], return_inverse=True)
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def statistics(text: str | None) -> tuple:
    """The counts, then the shares in which learned rules are stated."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, dense = len(words), len(data.translate(None, WHITE_SPACE))
    chars = len(text or "") - (len(data) - dense)
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    dup_lines, repeats = len(lines) - len(set(lines)), repeated_words(words)
    share = lambda part, whole: part / whole if whole else 0.0
    return (
        n, chars, symbols, dup_lines, repeats,
        share(symbols, chars), share(dup_lines, len(lines)), share(repeats, n), share(sum(map(eq, words, words[1:])), n),
        share(sum(len(set(words[i : i + NEARBY_WORDS])) for i in range(0, n, NEARBY_WORDS)), n), share(len(data) - len(data.translate(None, CAPITALS)), chars),
        share(len(data) - len(data.translate(None, b"!?")), chars), share(chars, n),
    )


STATISTICS = StructType([StructField(n, LongType()) for n in COUNTS] + [StructField(n, DoubleType()) for n in SHARES])


@F.pandas_udf(STATISTICS)
def text_statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([statistics(t) for t in batch], columns=STATISTICS.names)


Condition = tuple[str, str, float]


def holds(table: pd.DataFrame, rule: list[Condition]) -> np.ndarray:
    covered = np.ones(len(table), bool)
    for name, sign, bound in rule:
        covered &= table[name].to_numpy() > bound if sign == ">" else table[name].to_numpy() <= bound
    return covered


def best_condition(table: pd.DataFrame, bad: np.ndarray) -> Condition | None:
    """The threshold with the largest information gain over the rows of ``table``."""
    positives, rows = bad.sum(), len(bad)
    best, gain = None, 1e-9
    for name in SHARES:
        values = table[name].to_numpy()
        order = np.argsort(values, kind="stable")
        values, found = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(np.diff(values) > 0)
        for sign in (">", "<="):
            p = positives - found[cuts] if sign == ">" else found[cuts]
            n = rows - cuts - 1 if sign == ">" else cuts + 1
            gains = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(positives / rows))
            if len(gains) and gains.max() > gain:
                at = int(gains.argmax())
                best, gain = (name, sign, float((values[cuts[at]] + values[cuts[at] + 1]) / 2)), gains.max()
    return best


def learn_rules(table: pd.DataFrame, most: int = MOST_RULES, precision: float = LEAST_PRECISION) -> list[list[Condition]]:
    """Rules that reject documents with label 0, in order; none if nothing precise is found."""
    prune = np.arange(len(table)) % 3 == 0
    bad, rules = table["label"].to_numpy() == 0, []
    open_rows = np.ones(len(table), bool)
    while len(rules) < most:
        grow, rule = open_rows & ~prune, []
        if not (grow & bad).any():
            break
        inside = grow.copy()
        while (inside & ~bad).any() and len(rule) < 4:
            condition = best_condition(table[inside], bad[inside])
            if condition is None:
                break
            rule.append(condition)
            inside = grow & holds(table, rule)

        def worth(length: int) -> float:
            covered = open_rows & prune & holds(table, rule[:length])
            good = (covered & ~bad).sum()
            return ((covered & bad).sum() - good) / max(1, covered.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        rule = [c for i, c in enumerate(rule) if c[:2] not in {later[:2] for later in rule[i + 1 :]}]  # later bounds are tighter
        covered = open_rows & holds(table, rule)
        if not rule or (covered & bad).sum() < precision * covered.sum() or worth(len(rule)) < 2 * precision - 1:
            break
        rules.append(rule)
        open_rows &= ~covered
    return rules


def as_text(rule: list[Condition]) -> str:
    return " and ".join(f"{name} {sign} {bound:.4g}" for name, sign, bound in rule)


def first_rule(stats: str, rules: list[list[Condition]]) -> Column:
    """The first rule that the statistics in column ``stats`` meet, as text; null if none."""
    listed = F.lit(None).cast("string")
    for rule in reversed(rules):
        met = F.lit(True)
        for name, sign, bound in rule:
            value = F.col(f"{stats}.{name}")
            met = met & (value > bound if sign == ">" else value <= bound)
        listed = F.when(met, F.lit(as_text(rule))).otherwise(listed)
    return listed


def judge_quality(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """Each row of ``docs`` packed as ``row``, with ``stats``, ``base_failed``, ``rule`` and ``kept``.

    A document fails outright with under 10 words, or if over a fifth of its
    words lie in repeated five-word windows; so missing and empty texts fail.
    ``rule`` is the first learned rule that rejects it. Without usable labels no
    rule is learned. At most ``most`` labelled documents are fitted on.
    """
    sample = labelled_sample(docs, labels, "quality", most, text_statistics("text").alias("stats"))
    table = pd.DataFrame([dict(s.asDict() if hasattr(s, "asDict") else s) for s in sample["stats"]], columns=list(SHARES))
    rules = learn_rules(table.assign(label=sample["label"].astype(int)))
    judged = packed(docs, text_statistics(docs["text"]).alias("stats"))
    n, repeats = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    judged = judged.select("*", ((n < 10) | (100 * repeats > 20 * n)).alias("base_failed"), first_rule("stats", rules).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text statistics, and whether the rules keep it."""
    judged = judge_quality(read_corpus(spark, base, "documents"), read_corpus(spark, base, "labels"))
    return judged.select("row.doc_id", *[f"stats.{name}" for name in COUNTS], "base_failed", "kept", "rule")
