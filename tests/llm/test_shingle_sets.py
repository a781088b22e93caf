"""Near copies by shared shingles against all pairs compared."""

import random
import re

import pytest

from gaugeflow.llm import shingle_sets

WORDS = [a + b for a in "ba ke li mo nu pra sto".split() for b in "rin tel von dus".split()]


def plain_sets(docs):
    found = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        found[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    return found


def plain_groups(sets):
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in sets:
        before = dict(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return group


@pytest.fixture(scope="module")
def docs():
    """Invented texts, chains of copies that drift apart word by word, copies in other case, and odd ones."""
    pick = random.Random(11)
    texts = []
    for n in (3, 9, 40, 150):
        for _ in range(4):
            words = [pick.choice(WORDS) for _ in range(n)]
            for _ in range(12):
                texts.append(" ".join(words))
                words = list(words)
                words[pick.randrange(n)] = pick.choice(WORDS)
    texts += [texts[60].upper(), texts[60].replace(" ", " \n\t"), None, "", "  ", None, "one", "ONE", "ein É", "ein é"]
    texts += [" ".join(WORDS * 2000), " ".join(WORDS * 2000) + " end"]
    return list(enumerate(texts))


@pytest.mark.parametrize("limits", [{}, {"crowded": 3, "block": 300}])
def test_groups_equal_those_of_all_pairs(spark, docs, limits):
    # The column named node belongs to the caller.
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    sets = plain_sets(docs)
    groups = plain_groups(sets)
    got = shingle_sets.near_copies(table, **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}


def test_repeated_rows_missing_ids_and_an_empty_table(spark, docs):
    text = docs[100][1]
    table = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None), (3, text + " more")], "doc_id long, text string")
    got = sorted(map(tuple, shingle_sets.near_copies(table).select("doc_id", "component_id", "kept").collect()), key=str)
    assert got == [(3, 3, True), (5, 3, False), (5, 3, False), (None, 3, False), (None, None, False)]
    assert shingle_sets.near_copies(table.limit(0)).count() == 0
