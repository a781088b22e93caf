"""Importance resampling against a plain count, score and sort of every document."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from gaugeflow.llm import importance

WORDS = "rain fell on old roofs while people waited near a bridge until Morning light came 2 ÉTÉ".split()


def features(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target):
    found = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus, wanted = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
    rows = {}
    for doc_id, n_words, runs in found:
        share = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, runs))
        rows[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, n_words]
    order = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, doc_id in enumerate(order[: 5 * len(order) // 100], 1):
        rows[doc_id][3] = rank
    return {i: tuple(row[:4]) for i, row in rows.items()}


def table(spark, docs):
    # The column named score belongs to the caller and is not the operator's.
    return spark.createDataFrame([(i, t, -1) for i, t in docs], "doc_id long, text string, score int")


@pytest.mark.parametrize("accuracy", [importance.SKETCH_ACCURACY, 20])
def test_ranks_equal_a_full_sort(spark, monkeypatch, accuracy):
    monkeypatch.setattr(importance, "BLOCK", 64)
    pick = random.Random(5)
    docs = [(i, " ".join(pick.choice(WORDS) for _ in range(pick.randint(5, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " \n-- "), (303, "one"), (304, "Old Roofs, " * 3000), (305, docs[1][1]), (306, docs[1][1])]
    target = ["people waited near a bridge", None, "", "ÉTÉ 2"]
    got = importance.rank_by_importance(table(spark, docs), table(spark, list(enumerate(target))), accuracy=accuracy).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == expected(docs, target)


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    rows = [(7, " ".join(WORDS * 3))] * 30 + [(None, " ".join(WORDS * 2))] * 10
    docs, none = table(spark, rows), table(spark, []).limit(0)
    ranks = importance.rank_by_importance(docs, none, percent=50).collect()
    assert len(ranks) == 40 and sorted(r.rank for r in ranks if r.rank) == list(range(1, 21))
    assert importance.rank_by_importance(none, docs).count() == 0
    drawn = importance.resample(table(spark, [(i, " ".join(WORDS * 3)) for i in range(40)]), docs)
    assert drawn.columns == docs.columns and drawn.count() == 2
