"""The text-corpus operators against brute force, round trips and held-out labels."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import (
    mixing, near_duplicates, personal_data, pieces, quality_neighbours, quality_rules, sharding, text_sketches, toxicity, warc,
)

WORDS = "the rain fell on old roofs while people waited near bridge and river until morning light came back again".split()


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with missing values, empty and very long texts, copies, and a column named like a computed one."""
    texts = [prose(i) for i in range(40)] + [prose(1), prose(1) + " once", None, "", "   \n", prose(99, 20_000)]
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, -1) for i, t in enumerate(texts)] + [(5, texts[5], "en", "s1", -1), (None, "no id", None, None, -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


def test_shards_own_equal_parts_and_keep_most_slots_when_one_is_added(spark, docs):
    names = [f"n{i}" for i in range(7)]
    before, after = sharding.fill_slots(names, 1009), sharding.fill_slots([*names, "n7"], 1009)
    sizes = Counter(before).values()
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.3 * 1009
    placed = sharding.place_on_shards(docs)
    assert placed.count() == docs.count()
    assert placed.where("row.doc_id = 5").select("shard").distinct().count() == 1


def test_targets_are_filled_by_weight_up_to_the_cap(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 190, 1.0)], "source string, source_size long, weight double")
    targets = {r.source: r.target for r in mixing.fill_targets(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 180, "c": 90})


def test_mix_repeats_documents_near_the_targets_and_keeps_columns(spark, docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    again = mixing.mix_documents(docs)
    key = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    assert key(mixed) == key(again)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_personal_data_is_found_and_masked(spark):
    # Invented addresses, numbers and a key.
    text = "é ann@mail.example.org 10.0.0.256 10.0.0.25, card 4111-1111 1111 1111, not 4111111111111112, +1 (555) 010-2030, DE89 3704 0044 0532 0130 00 token " + "ab12" * 10
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.stop]) for s in r.spans] for r in personal_data.find_personal_data(df).select("row.doc_id", "spans").collect()}
    assert found[2] == found[3] == []
    assert found[1] == [
        ("email", "ann@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (555) 010-2030"),
        ("iban", "DE89 3704 0044 0532 0130 00"), ("secret", "ab12" * 10),
    ]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[2] is None and masked[3] == ""
    assert "[EMAIL]" in masked[1] and "ab12" not in masked[1] and "@" not in masked[1]


def test_account_numbers_end_where_their_country_says(spark):
    # Account numbers made up for the test; the last one has a wrong check number.
    valid = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874", "BE68539007547034", "NO93 8601 1117 947"]
    text = " ".join(valid) + " USD 50, BE69 5390 0754 7034 EUR"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(df).select("spans").first().spans
    assert [text[s.start : s.stop] for s in spans if s.kind == "iban"] == valid
    assert personal_data.mask_personal_data(df).first().text == "[IBAN] " * 5 + "USD 50, BE69 5390 0754 7034 EUR"


def test_secrets_of_any_length_are_found(spark):
    # Keys made up for the test.
    keys = ["0123456789abcdef" * n for n in (2, 8, 9, 256)]
    df = spark.createDataFrame([(i, f"token {key} end") for i, key in enumerate(keys)], "doc_id long, text string")
    assert [r.text for r in personal_data.mask_personal_data(df).collect()] == ["token [SECRET] end"] * len(keys)


def test_text_statistics_equal_a_plain_count():
    text = "a b c d e a b c d e\na b\n#x a\n\na b\n" + prose(3)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality_rules.statistics(text)[:5] == (len(words), sum(map(len, words)), 1, 1, len(repeated))
    assert quality_rules.statistics(None)[:5] == (0, 0, 0, 0, 0)


def test_quality_is_learned_from_labels(spark, docs):
    # Clean prose has label 1; the same prose littered with symbols has label 0.
    rows = [(i, prose(i) if i % 2 else prose(i).replace(" ", "### "), i % 2) for i in range(240)]
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(texts, labels).where("rule is null").select("row.doc_id").collect()}
    assert kept == {i for i in range(240) if i % 2}
    learn = ~quality_neighbours.held_out()
    scored = quality_neighbours.score_quality(texts, labels, learn).select("row.doc_id", "score").collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored)
    assert quality_rules.judge_quality(docs, labels.limit(0)).count() == docs.count()


def test_toxic_texts_are_told_from_clean_ones(spark, docs):
    # Insults invented for the test.
    rows = [(i, prose(i) + (" you idiot" if i % 5 == 0 else " fine"), int(i % 5 == 0)) for i in range(200)]
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 150], "doc_id long, toxic int")
    chances = toxicity.score_toxicity(texts, labels).select("row.doc_id", "chances.*").collect()
    assert all((r.toxic > 0.5) == (r.doc_id % 5 == 0) for r in chances)
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == docs.count()


def test_archives_give_every_page_back_even_with_start_lines_inside(spark, tmp_path):
    inner = warc.MAGIC + "Content-Length: 5\r\n\r\nhello\r\n\r\n" + warc.MAGIC
    pages = [(1, "u", "a"), (2, "u\r\nx: y", "a"), (3, None, None), (4, "v", inner), (5, "w", inner * 3), (None, "n", "é")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    got = {(r.payload_digest, r.payload_bytes, r.record_type) for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    sha = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert got == {(sha(h), len((h or "").encode()), "revisit" if i == 1 else "response") for i, _, h in pages}


def test_near_copies_form_the_same_groups_as_all_pairs_compared(spark):
    pick = random.Random(4)
    centre = [pick.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centre for _ in range(12)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "print long")
    group = {v: v for v in signed}
    for _ in range(8):
        for a in signed:
            group[a] = min(group[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    for crowded in (50_000, 2):
        links = near_duplicates.connected_components(near_duplicates.near_links(prints, 3, crowded))
        found = {r.node: r.component for r in links.collect()}
        assert {v: found.get(v, v) for v in signed} == group


def test_one_document_per_group_stays(spark, docs):
    kept = near_duplicates.keep_one_per_group(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and max(ids.values()) == 1
    assert 1 in ids and 40 not in ids and {42, 43, 44} & set(ids) == {42}


def test_texts_that_share_an_id_are_different_documents(spark):
    rows = [(5, prose(1)), (5, prose(1)), (5, prose(2)), (5, prose(2) + " again"), (3, prose(3)), (5, prose(3)), (42, prose(4)), (None, None)]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    groups = [{(5, prose(1))}, {(5, prose(2)), (5, prose(2) + " again")}, {(3, prose(3))}, {(42, prose(4))}, {(None, None)}]
    found = [tuple(r) for r in kept.collect()]
    assert len(found) == len(groups) and all(len(group & set(found)) == 1 for group in groups)


def test_an_archive_cut_off_inside_a_record_is_an_error(spark, tmp_path):
    page = [(1, "u", warc.MAGIC * 3 + "x" * 100)]
    warc.write_warc(spark.createDataFrame(page, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
    (tmp_path / "cut").mkdir()
    whole = b"".join(f.read_bytes() for f in (tmp_path / "w").glob("part-*"))
    (tmp_path / "cut" / "part-0.txt").write_bytes(whole[:-50])
    with pytest.raises(Exception, match="missing"):
        warc.read_warc(spark, str(tmp_path / "cut")).collect()


def test_sketches_count_shared_passages(spark, docs):
    rows = {r.doc_id: r for r in text_sketches.compare_with_next(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    pairs = [(i, text[i][: len(text[i]) - len(text[i]) // 4] + text[(i + 1) % len(text)][: len(text[i]) // 4]) for i in rows]
    every = spark.createDataFrame([(t,) for t in {*text.values(), *(e for _, e in pairs)}], "text string")
    cut = {r.text: set(r.parts) for r in every.select("text", text_sketches.passages(F.col("text")).alias("parts")).collect()}
    parts = cut.__getitem__
    for i, row in rows.items():
        other = text[(i + 1) % len(text)]
        n = len(text[i]) // 4
        edited = text[i][: len(text[i]) - n] + other[:n]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for near, against in ((row.near_edited, edited), (row.near_next, other)):
            a, b = parts(text[i]), parts(against)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    assert rows[1].fingerprint == rows[40].fingerprint


def test_passages_end_where_the_words_say(spark):
    line = prose(7, 2000)
    texts = [line, "Well, " + line, prose(8, 20), prose(9, 20), "東京都に雨が降り、古い屋根の上で朝まで光っていた。", "x" * 1000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = [r.parts for r in df.orderBy("doc_id").select(text_sketches.passages(F.col("text")).alias("parts")).collect()]
    assert ["".join(parts) for parts in cut] == texts
    assert len(set(cut[0]) ^ set(cut[1])) <= 3
    assert all(len(parts) > 3 for parts in cut)
    # A text of one short line still shares most of itself with its edited version.
    near = {r.doc_id: r.near_edited for r in text_sketches.compare_with_next(df).collect()}
    assert near[2] > 0.3


def test_pieces_equal_the_library_and_decode_to_the_text(spark, docs):
    import sentencepiece

    model = pieces.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = spark.createDataFrame([(1, "  two  blanks \n\té中😀<s> １2"), (2, None), (3, " ")], "doc_id long, text string")
    for row in pieces.encode_documents(docs.select("doc_id", "text").unionByName(odd), model).select("row.*", "piece_ids", "decoded").collect():
        assert row.piece_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "")
