"""Token alignment against the tokenizers' own libraries and a plain merge of each text."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from gaugeflow.llm import token_alignment as ta


def plain_alignment(docs):
    """Everything the operator returns, one text and one token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    files = ta.tokenizer_files()
    library = Tokenizer.from_file(os.path.join(folder, ta.BYTE_FILE))
    library.encode_special_tokens = True
    both = ta.TwoTokenizers(*files)
    for i in random.Random(1).sample(range(50_000), 300):
        text = ByteLevel().decode([library.id_to_token(i)])
        assert "�" in text or both.bytes_a[i].decode() == text
    found, linked = {}, Counter()
    for doc_id, text in docs:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = both.model_b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(both.bytes_a[i] for i in a) != whole or b"".join(both.bytes_b[i] for i in b) != whole:
            found[doc_id] = ([], [], [], [])
            continue
        ends_a, ends_b = (list(accumulate(len(tokens[t]) for t in ids)) for ids, tokens in ((a, both.bytes_a), (b, both.bytes_b)))
        links, groups, from_a, from_b, i, j = [], [], 0, 0, 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append("|".join(",".join(map(str, ids)) for ids in (a[from_a:i], b[from_b:j])))
                from_a, from_b = i, j
        found[doc_id] = (a, b, links, groups)
        linked.update(links)
    most = Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    rows = {}
    for doc_id, (a, b, links, groups) in found.items():
        best = sum(linked[link] == most[link[1]] for link in links)
        rows[doc_id] = (len(a), len(b), len(groups), len(links), best, sum(linked[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    return rows


@pytest.mark.parametrize("frequent", [ta.FREQUENT, 40, 0])
def test_alignment_equals_a_plain_merge(spark, monkeypatch, frequent):
    monkeypatch.setattr(ta, "STRIDE", 16)
    pick = random.Random(3)
    words = "Rain's fell über  alte Dächer, 東京都に 雨 😀 naïve 12345 don't \n\n\tx <|endoftext|> <s> antidisestablishmentarianism".split(" ")
    docs = [(i, " ".join(pick.choice(words) for _ in range(pick.randint(1, 60)))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, " "), (83, "  two "), (84, "a ▁ b"), (85, "a b \x1c c\x00"), (86, docs[3][1]), (87, "a" * 300), (88, " ".join(words * 400))]
    # The column named a belongs to the caller.
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, a string")
    got = {r.doc_id: tuple(r)[1:] for r in ta.align_tokens(table, ta.tokenizer_files(), frequent).collect()}
    assert got == plain_alignment(docs)


def test_repeated_rows_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two")], "doc_id long, text string")
    rows = ta.align_tokens(table, ta.tokenizer_files()).collect()
    assert [r.count_sum for r in rows] == [6, 6, 6] and [r.n_best for r in rows] == [2, 2, 2]
    assert ta.align_tokens(table.limit(0), ta.tokenizer_files()).count() == 0


def test_python_workers_get_few_documents_at_once(spark, monkeypatch):
    key, rows, write = "spark.sql.execution.arrow.maxRecordsPerBatch", {}, ta.materialize

    def watched(df, name):
        rows[name] = int(spark.conf.get(key))
        return write(df, name)

    monkeypatch.setattr(ta, "materialize", watched)
    before = spark.conf.get(key)
    table = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert ta.align_tokens(table, ta.tokenizer_files()).count() == 1
    assert max(rows[name] for name in ("tokens", "token-pairs", "aligned")) <= ta.RECEIVED
    assert spark.conf.get(key) == before
